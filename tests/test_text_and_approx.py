"""Text, similarity, approximate and sampling jobs, checked against reference
SQL, brute force, or the error bounds each job promises."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from reviewhouse import jobs
from reviewhouse.plans import cleaning, nearby

from oracle import assert_same, duckdb_rows

SQL_CASES = {
    "nearby_businesses": nearby.NEARBY_BUSINESSES_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), SQL_CASES[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), SQL_CASES[name], odd_dir)


def _current(folder):
    return duckdb_rows(f"SELECT * FROM ({cleaning.LATEST_REVIEW_VERSIONS_SQL})", folder)[1]


def _shingles(t):
    if t is None:
        return set()
    words = [w for w in t.lower().split() if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_all_pairs(spark, odd_dir):
    rows = _current(odd_dir)
    sets = {r[0]: _shingles(r[4]) for r in rows}
    sets = {k: v for k, v in sets.items() if v}
    by_shingle = defaultdict(set)
    for rid, sh in sets.items():
        for s in sh:
            by_shingle[s].add(rid)
    close = set()
    for rid, sh in sets.items():
        others = set().union(*(by_shingle[s] for s in sh)) - {rid}
        for o in others:
            if rid < o:
                j = len(sh & sets[o]) / len(sh | sets[o])
                if j >= 0.9:
                    close.add((rid, o))
    got = {(r.review_id_a, r.review_id_b): r.jaccard for r in jobs.near_duplicate_reviews(spark, odd_dir).collect()}
    assert close, "the sample has near-duplicate reviews"
    assert len(close & set(got)) >= 0.95 * len(close)
    for (a, b), j in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert j >= 0.5 and abs(j - exact) < 1e-9


def _key(v):
    if v is None:
        return ""
    return " ".join(unicodedata.normalize("NFKC", v).lower().split())


def test_duplicate_business_candidates_brute_force(spark, odd_dir):
    rows = duckdb.sql(f"SELECT business_id, name, address, postal_code FROM "
                      f"read_parquet('{os.path.join(odd_dir, 'business.parquet')}')").fetchall()
    groups = defaultdict(set)
    for bid, name, addr, pc in rows:
        nk, ak = _key(name), _key(addr)
        if nk and ak and pc:
            groups[(nk, ak, pc)].add(bid)
    expected = set()
    for (nk, ak, _), ids in groups.items():
        for a in ids:
            for b in ids:
                if a < b:
                    expected.add((a, b, nk, ak))
    got = {tuple(r) for r in jobs.duplicate_business_candidates(spark, odd_dir).collect()}
    assert got == expected


def test_approx_distinct_reviewers_within_bounds(spark, sf01):
    exact = dict(duckdb_rows("SELECT business_id, count(DISTINCT user_id) FROM review GROUP BY 1", sf01)[1])
    got = {r.business_id: r.reviewers for r in jobs.approx_distinct_reviewers(spark, sf01).collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[b] - e) <= 0.05 * e + 1 for b, e in exact.items())
    assert within >= 0.99 * len(exact)
    assert all(abs(got[b] - e) <= 0.15 * e + 1 for b, e in exact.items())


def test_length_quantiles_rank_bounds(spark, sf01):
    lengths = defaultdict(list)
    for r in _current(sf01):
        if r[4] is not None:
            lengths[r[1]].append(len(r[4]))
    got = jobs.approx_review_length_quantiles(spark, sf01).collect()
    assert {r.business_id for r in got} == set(lengths)
    for r in got:
        xs = sorted(lengths[r.business_id])
        n = len(xs)
        assert r.reviews == n
        for value, q in ((r.p50_chars, 0.5), (r.p90_chars, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_categories_within_bounds(spark, sf01):
    exact = {r.category_name: r.total_reviews for r in jobs.reviews_per_category_all(spark, sf01).collect()}
    m = sum(exact.values())
    got = jobs.approx_top_categories(spark, sf01).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.estimated_reviews - exact[r.category_name]) <= 0.001 * m
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    must = {c for c, v in exact.items() if v > tenth + 0.002 * m}
    assert must <= {r.category_name for r in got}


def test_sample_is_reproducible_and_balanced(spark, sf01):
    first = jobs.review_sample_by_stars(spark, sf01, seed=5).collect()
    again = jobs.review_sample_by_stars(spark, sf01, seed=5).collect()
    assert sorted(first) == sorted(again)
    ids = [r.review_id for r in first]
    assert len(ids) == len(set(ids))
    per_star = Counter(r[6] for r in _current(sf01) if r[6] is not None)
    kept = Counter(r.stars for r in first)
    for stars, n in per_star.items():
        assert abs(kept[stars] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_nearby_with_crowded_address(spark):
    """Eight made-up businesses share one address; others lie around it."""
    from reviewhouse.functions.geo import EARTH_RADIUS_KM
    pts = [(f"c{i}", 40.0, -75.0) for i in range(8)]
    pts += [(f"p{i}", 40.0 + 0.003 * i, -75.0 - 0.002 * i) for i in range(1, 12)]
    pts += [("far", 10.0, 100.0), ("far2", 10.5, 100.2)]
    df = spark.createDataFrame(pts, "business_id string, latitude double, longitude double")

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))

    expected = set()
    for a in pts:
        near = sorted((hav(a, b), b[0]) for b in pts if b[0] != a[0])[:5]
        expected |= {(a[0], i + 1, n) for i, (_, n) in enumerate(near)}
    got = {(r.business_id, r.rank, r.neighbor_id) for r in nearby.nearest_neighbours(df).collect()}
    assert got == expected
