"""Near-duplicate embeddings by cosine, within each label.

Unit vectors are turned to the principal axes of all vectors, so that their
first dimensions carry most of their length.  Tiles of vectors are compared a
few dimensions at a time.  What the dimensions left can still add to a cosine is
at most the product of the lengths left, and a tile is given up as soon as no
pair in it can reach the threshold.

Labels are cut into blocks of bounded size, and each pair of blocks of a label
is one piece of work, so a label that holds most vectors is shared by many
tasks.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.common import table
from reviewhouse.operators.graph import connected_components
from reviewhouse.session import staged

THRESHOLD = 0.93
#: Vectors in a block, about, and in a tile of a pair of blocks.
BLOCK, TILE = 8192, 512
#: The share of the dimensions after which a tile is looked at again.
STEPS = (1 / 8, 1 / 4, 1 / 2, 1)
#: More than rounding can change in a cosine, so that no link is given up by it.
SLACK = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not NULL or zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    # Divided by the greatest component first, so that no square is out of range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of any two dimensions, for each length of vectors."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = np.diff(batch["vector"].offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            vectors = unit(matrix(batch["vector"].filter(pa.array(sizes == size))))
            sums[size] = sums.get(size, 0) + vectors.T @ vectors
    for size, products in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(list(products))],
                                         ["size", "row", "products"])


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors, the axes along which they are longest, longest first.

    The driver gets one matrix of size x size for each length."""
    sums = (vectors.select("vector").mapInArrow(_moments, "size long, row long, products array<double>")
            .select("size", "row", F.posexplode("products").alias("column", "product"))
            .groupBy("size", "row", "column").agg(F.sum("product").alias("product")).toPandas())
    axes = {}
    for size, group in sums.groupby("size"):
        products = np.zeros((size, size))
        products[group["row"], group["column"]] = group["product"]
        axes[int(size)] = np.linalg.eigh((products + products.T) / 2)[1][:, ::-1]
    return axes


def tile_links(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose product may reach ``threshold``, dimension by dimension."""
    rows, columns, at = np.arange(len(a)), np.arange(len(b)), 0
    products = np.zeros((len(a), len(b)))
    for share in STEPS:
        upto = max(at + 1, round(share * a.shape[1]))
        products += a[rows, at:upto] @ b[columns, at:upto].T
        left = np.linalg.norm(a[rows, upto:], axis=1)[:, None] * np.linalg.norm(b[columns, upto:], axis=1)
        possible = products + left >= threshold - SLACK
        if upto >= a.shape[1] or not possible.any():
            break
        some, any_ = possible.any(axis=1), possible.any(axis=0)
        rows, columns, products, at = rows[some], columns[any_], products[some][:, any_], upto
    row, column = np.nonzero(possible)
    return rows[row], columns[column]


def roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent``, which names the group of each row, after joining the groups of ``a`` and ``b``."""
    while True:
        one, other = parent[a], parent[b]
        apart = one != other
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]


def comparison(axes: dict[int, np.ndarray], threshold: float):
    """Compare two blocks, or one with itself: for each vector with links in
    them the number of rows it is linked to, and a vector of the same group."""

    def compare(pair: pa.Table) -> pa.Table:
        given = matrix(pair["vector"])
        size = given.shape[1]
        vectors = unit(given)
        turned = vectors @ axes[size]
        first = pair["first"].to_numpy()
        copies = pair["copies"].to_numpy()
        # Vectors near each other come into the same tiles.
        order = np.argsort(turned[:, 0], kind="stable")
        ours, theirs = order[first[order]], order[~first[order]]
        alone = not len(theirs)
        if alone:
            theirs = ours
        linked, group = np.zeros(len(given), np.int64), np.arange(len(given))
        for i in range(0, len(ours), TILE):
            for j in range(i if alone else 0, len(theirs), TILE):
                a, b = ours[i:i + TILE], theirs[j:j + TILE]
                row, column = tile_links(turned[a], turned[b], threshold)
                a, b = a[row], b[column]
                if alone and i == j:
                    a, b = a[row < column], b[row < column]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
                a, b = a[near], b[near]
                np.add.at(linked, a, copies[b])
                np.add.at(linked, b, copies[a])
                group = roots(group, a, b)
        some = np.flatnonzero(linked)
        ids = pair["id"].combine_chunks()
        return pa.table({"id": ids.take(pa.array(some)), "links": linked[some], "near": ids.take(pa.array(group[some]))})

    return compare


def linked(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two rows are linked if their labels are equal and the cosine of their
    embeddings is at least ``threshold``, in double precision.  ``n_links`` counts
    the other rows linked to a row.  ``component_id`` is the least vec_id that
    links lead to, and ``kept`` tells whether it is the row's own.  A row links with nothing
    if its label is NULL or its vector is NULL, empty, zero, or has a component
    that is NULL or not finite, nor do vectors of different length.  Repeated rows are
    linked like any others.
    """
    vector = F.col("embedding").cast("array<double>")
    half = lambda seed: F.lpad(F.hex(F.xxhash64(F.lit(seed), "label", vector)), 16, "0")
    rows = staged(vectors.select("vec_id", "label", vector.alias("vector"),
                                 F.when(F.col("label").isNotNull() & usable(vector), F.unhex(F.concat(half(1), half(2)))).alias("id")), "vectors")
    distinct = staged(rows.where("id IS NOT NULL").groupBy("id").agg(
        F.any_value("label").alias("label"), F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("copies"),
        F.min("vec_id").alias("first_id")).withColumn("size", F.size("vector")), "distinct-vectors")
    blocks = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own, other = F.col("block"), F.col("other")
    placed = (distinct.join(blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("label", "size", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"),
                      (own <= other).alias("first"), "id", "vector", "copies"))
    id_type = "id binary, links long, near binary"
    found = staged(placed.groupBy("label", "size", "low", "high")
                   .applyInArrow(comparison(principal_axes(distinct), threshold), id_type), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id != near").select(F.col("id").alias("src"), F.col("near").alias("dst")))
    members = staged(distinct.select("id", "copies", "first_id").join(links, "id", "left").join(groups, "id", "left")
                     .select("id", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "id").alias("component")), "members")
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "component").select("id", "n_links", "component_id")
    alone = rows.where("id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where("id IS NOT NULL").join(named, "id").select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of embeddings that are nearly the same, and which one of each group stays."""
    return linked(table(spark, source_dir, "embeddings"))
