"""Exact top-k overlap: the items that most often share a set with each item.

Listing all pairs of a set with d members takes d^2 rows, which no job
survives once one set holds a large share of all rows.  So the common sets are
counted in tiles, and each tile gives only the best ``k`` of its others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators import tiles
from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.session import staged

#: Where no set has more members, all pairs are listed by a plain join.
SMALL_SET = 10


def shared_sets(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """(item, other, shared): in how many sets of ``members`` (item, set_id; no row twice) both of each pair are.

    A pair is looked up from the side with fewer sets, so an item that is in most of them is not unfolded for
    each partner.
    """
    held = members.groupBy("item").agg(F.count(F.lit(1)).alias("held"))
    first = F.col("held") <= F.col("other_held")
    sided = pairs.select("item", "other").join(held, "item").join(held.toDF("other", "other_held"), "other").select(
        "item", "other", F.when(first, F.col("item")).otherwise(F.col("other")).alias("fewer"),
        F.when(first, F.col("other")).otherwise(F.col("item")).alias("more"))
    sets = sided.join(members.select(F.col("item").alias("fewer"), "set_id"), "fewer")
    return (sets.join(members.select(F.col("item").alias("more"), "set_id"), ["more", "set_id"])
            .groupBy("item", "other").agg(F.count(F.lit(1)).alias("shared")))


def _best(k: int):
    def work(tile: tiles.Tile) -> Iterator[tuple[int, ...]]:
        others = tile.second[1]
        for item, sets, barred in tile.reached():
            met = np.concatenate([others[members] for members in sets])
            # Few partners are sorted, many are counted in place.
            names, shared = np.unique(met, return_counts=True) if len(met) < tile.width // 16 else (None, np.bincount(met, minlength=tile.width + 1))
            left_out = np.append(tile.direct[1][barred], tile.own(item))
            shared[left_out if names is None else np.isin(names, left_out)] = 0
            for _ in range(k):
                best = int(shared.argmax())
                if not shared[best]:
                    break
                yield item, int(tile.number(best if names is None else names[best])), int(shared[best])
                shared[best] = 0
    return work


def most_shared(members: DataFrame, k: int, barred: DataFrame | None = None, small_set: int = SMALL_SET) -> DataFrame:
    """(item, rank, other, shared): for each item the ``k`` others that share most sets with it, ties by least ``other``.

    ``members`` (item, set_id) may repeat rows.  Pairs in ``barred`` (item, other) are left out; they must be listed both ways.
    """
    members = members.select("item", "set_id").where("item IS NOT NULL AND set_id IS NOT NULL").distinct()
    sizes = members.groupBy("set_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = staged(members.join(sizes, "set_id"), "set-members")
    best = lambda found: top_k_per_group(found, ["item"], [F.desc("shared"), F.asc("other")], k)
    if members.where(F.col("size") > small_set).isEmpty():
        listed = (members.select("item", "set_id").join(members.select(F.col("item").alias("other"), "set_id"), "set_id")
                  .where("item != other").groupBy("item", "other").agg(F.count(F.lit(1)).alias("shared")))
        return best(listed if barred is None else listed.join(barred, ["item", "other"], "left_anti")).select("item", "rank", "other", "shared")
    items, sets = tiles.numbers(members.select("item")), tiles.numbers(members.select("set_id"))
    steps = staged(tiles.numbered(members.select("item", "set_id"), item=items, set_id=sets).withColumnRenamed("set_id", "via"), "steps")
    direct = None if barred is None else tiles.numbered(barred.select("item", "other").distinct(), item=items, other=items)
    found = tiles.in_tiles(_best(k), "item long, other long, shared long", steps, steps.withColumnRenamed("item", "other"), direct)
    return tiles.named(best(found), item=items, other=items).select("item", "rank", "other", "shared")
