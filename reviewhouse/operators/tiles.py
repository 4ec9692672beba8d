"""Paths of two steps, counted in tiles.

Many questions follow paths item - via - other: two businesses with a common
reviewer, friends of friends.  A via with d neighbours lies on d^2 of them, so
paths must not become rows.  Here items and others are dealt into equally many
blocks.  A tile has one block of each, with all steps that touch them, and walks
the paths of one item at a time, in arrays.  Only what is found leaves it.

The steps are sent once for each block of the other side.  There are as many tiles as
``TILE_STEPS`` fit into all steps, so a tile grows with the square root of the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.keys import add_dense_key
from reviewhouse.session import staged

TILE_STEPS = 200_000


def numbers(ids: DataFrame) -> DataFrame:
    """(id, number): the different values of the only column, numbered in their order; NULL has none."""
    ids = ids.toDF("id").where("id IS NOT NULL").distinct()
    return staged(add_dense_key(ids, "number", ["id"]), "numbers")


def numbered(df: DataFrame, **columns: DataFrame) -> DataFrame:
    """``df`` with the named columns replaced by their numbers; rows whose value has none are left out."""
    for name, known in columns.items():
        df = df.join(known.toDF(name, f"{name}_number"), name).drop(name).withColumnRenamed(f"{name}_number", name)
    return df


def named(df: DataFrame, **columns: DataFrame) -> DataFrame:
    """``df`` with numbers in the named columns turned back into ids."""
    for name, known in columns.items():
        df = df.join(known.toDF(f"{name}_id", name), name).drop(name).withColumnRenamed(f"{name}_id", name)
    return df


@dataclass
class Tile:
    """Steps (item, via, at), steps (via, other, at) and direct pairs (item, other, at) of one tile, each sorted by its first column.

    ``other`` is numbered within its block, below ``width``.
    """

    first: tuple[np.ndarray, ...]
    second: tuple[np.ndarray, ...]
    direct: tuple[np.ndarray, ...]
    stride: int
    block: int
    width: int

    def number(self, other: np.ndarray) -> np.ndarray:
        """The numbers that ``other`` has in the whole table."""
        return other * self.stride + self.block

    def own(self, item: int) -> int:
        """The item's own place among the others, or ``width`` if it is in another block."""
        return min(item // self.stride, self.width) if item % self.stride == self.block else self.width

    def items(self) -> Iterator[tuple[int, slice, slice]]:
        """Each item with the place of its first steps and of its direct pairs."""
        items, starts = np.unique(self.first[0], return_index=True)
        ends = np.append(starts[1:], len(self.first[0]))
        sides = [np.searchsorted(self.direct[0], items, side) for side in ("left", "right")]
        for item, a, b, c, d in zip(*(column.tolist() for column in (items, starts, ends, *sides))):
            yield item, slice(a, b), slice(c, d)

    def reached(self) -> Iterator[tuple[int, list[slice], slice]]:
        """Each item that has paths, with the places of their second steps and of its direct pairs."""
        via = self.second[0]
        low, high = (np.searchsorted(via, self.first[1], side) for side in ("left", "right"))
        for item, steps, direct in self.items():
            found = [slice(a, b) for a, b in zip(low[steps].tolist(), high[steps].tolist()) if a < b]
            if found:
                yield item, found, direct


def in_tiles(work: Callable[[Tile], Iterator[tuple[int, ...]]], schema: str, first: DataFrame, second: DataFrame,
             direct: DataFrame | None = None) -> DataFrame:
    """Rows that ``work`` finds in each tile, for the columns of ``schema`` (all long).

    ``first`` has (item, via), ``second`` (via, other) and ``direct`` (item, other), all numbers, each with an optional column
    ``at``.  An item's first steps are complete in each of its tiles, and so are an other's second steps.
    """
    sides = [df if df is None or "at" in df.columns else df.withColumn("at", F.lit(0).cast("long")) for df in (first, second, direct)]
    blocks = max(1, math.ceil(math.sqrt(max(first.count(), second.count()) / TILE_STEPS)))
    every, block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), lambda name: F.pmod(name, F.lit(blocks)).cast("int")
    sent = sides[0].select(F.lit(0).alias("side"), block("item").alias("row"), every.alias("col"), F.col("item").alias("a"), F.col("via").alias("b"), "at")
    sent = sent.unionByName(sides[1].select(F.lit(1).alias("side"), every.alias("row"), block("other").alias("col"), F.col("via").alias("a"),
                                            F.col("other").alias("b"), "at"))
    if direct is not None:
        sent = sent.unionByName(sides[2].select(F.lit(2).alias("side"), block("item").alias("row"), block("other").alias("col"),
                                                F.col("item").alias("a"), F.col("other").alias("b"), "at"))
    names = [part.split()[0] for part in schema.split(",")]

    def walk(table: pa.Table) -> pa.Table:
        side, tile, a, b, at = (table.column(name).to_numpy() for name in ("side", "tile", "a", "b", "at"))
        column = int(tile[0]) % blocks

        def part(which: int) -> list[np.ndarray]:
            rows = np.flatnonzero(side == which)
            rows = rows[np.argsort(a[rows], kind="stable")]
            return [a[rows], b[rows] // blocks if which else b[rows], at[rows]]

        parts = [part(which) for which in range(3)]
        width = max([int(part[1].max()) + 1 for part in parts[1:] if len(part[1])], default=1)
        rows = list(zip(*work(Tile(*map(tuple, parts), blocks, column, width)))) or [()] * len(names)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, rows)})

    tiles = sent.select((F.col("row") * blocks + F.col("col")).alias("tile"), F.col("side").cast("byte").alias("side"), "a", "b", "at")
    # One task for each tile: their work is far larger than their rows.
    return tiles.repartitionById(blocks * blocks, F.col("tile")).groupBy("tile").applyInArrow(walk, schema)
