"""Links between embeddings against a comparison of all pairs, on small built vectors."""

import math

import numpy as np
import pytest

from reviewhouse.llm import embedding_links

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"


def table(spark, rows):
    """Vectors with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)


def expected(rows, threshold=0.93):
    links, group = [0] * len(rows), list(range(len(rows)))
    fit = lambda vector: vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)
    for a, (_, one, label, *_) in enumerate(rows):
        for b, (_, other, same, *_) in enumerate(rows[:a]):
            if label is not None and label == same and fit(one) and fit(other) and len(one) == len(other):
                one_, other_ = np.array(one, np.float32).astype(float), np.array(other, np.float32).astype(float)
                if one_ @ other_ / np.linalg.norm(one_) / np.linalg.norm(other_) >= threshold:
                    links[a], links[b] = links[a] + 1, links[b] + 1
                    group = [group[b] if g == group[a] else g for g in group]
    least = [min(row[0] for row, g in zip(rows, group) if g == own) for own in group]
    return sorted((row[0], n, first, row[0] == first) for row, n, first in zip(rows, links, least))


@pytest.mark.parametrize("block, tile", [(8192, 512), (20, 3)])
def test_links_match_all_pairs(spark, monkeypatch, block, tile):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    monkeypatch.setattr(embedding_links, "TILE", tile)
    chance, rows = np.random.default_rng(3), []
    centres = chance.normal(size=(12, 16))
    for vec_id in range(240):
        near = centres[vec_id % 12] + chance.normal(size=16) * 0.25
        rows.append((1000 - vec_id, near.tolist(), [0, 0, 0, 1, None][vec_id % 5]))
    rows += [(2000 + i, rows[0][1], 0) for i in range(40)]
    rows += [(1, [0.0] * 16, 0), (2, None, 0), (3, [math.nan] * 16, 0), (4, [None, 1.0], 0), (5, [math.inf, 1.0], 0), (6, [], 0),
             (7, [3.0, 4.0], 0), (8, [6.0, 8.0], 0), (9, [1e-30, 0.0], 0), (9, [1e-30, 0.0], 0)]
    found = sorted(tuple(row) for row in embedding_links.linked(table(spark, rows)).collect())
    assert found == expected(rows)
    assert sum(row[1] for row in found) > 500


def test_tiles_are_given_up_only_without_links():
    chance = np.random.default_rng(4)
    a = embedding_links.unit(chance.normal(size=(300, 24)) * np.linspace(3, 0.1, 24))
    row, column = embedding_links.tile_links(a, a, 0.8)
    assert set(zip(*np.nonzero(a @ a.T >= 0.8))) <= set(zip(row.tolist(), column.tolist()))


def test_no_vectors(spark):
    none = table(spark, [(1, [1.0], 0)]).where("vec_id > 1")
    assert embedding_links.linked(none).count() == 0
    assert embedding_links.linked(table(spark, [(None, None, None)])).collect()[0].n_links == 0
