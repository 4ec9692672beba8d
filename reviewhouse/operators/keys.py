"""Numbering rows in the order of a key.

``add_dense_key`` numbers rows 1..n in the order of a natural key, without
moving all rows through one partition as a global ``row_number()`` would:

1. range-partition on the natural key, so partition ``i`` holds only keys
   below those of partition ``i + 1``, and tag rows with their partition;
2. checkpoint, which fixes the partition contents (range bounds are sampled,
   so a recomputation could draw them differently);
3. number the rows within each partition (a window per partition);
4. count rows per partition, turn the counts into running offsets, and add
   the offset of a row's partition to its position.

``add_prefix_sum`` does the same with a weight per row instead of 1.

The offsets table has one row per partition, so broadcasting it is safe at
any data size.  Keys are reproducible: the same rows always get the same
numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.session import checkpoint_root


def _sort_columns(order: Sequence[str], nulls_last: bool):
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c in order]


def add_prefix_sum(df: DataFrame, name: str, order: Sequence[str], weight: str | None = None,
                   nulls_last: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Append column ``name``: the sum of ``weight`` (1 when omitted) over all
    rows strictly before each row in ascending ``order`` (0 for the first).

    ``order`` should identify rows; rows that tie on it are ordered
    arbitrarily among themselves.
    """
    spark = df.sparkSession
    sort_cols = _sort_columns(order, nulls_last)
    w = F.col(weight) if weight else F.lit(1)
    before = Window.unboundedPreceding, -1
    checkpoint_root(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(num_partitions, *sort_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy(*sort_cols).rowsBetween(*before)
    local = ranged.withColumn("_local", F.coalesce(F.sum(w).over(within), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.coalesce(F.sum(w), F.lit(0)).alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(*before)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(name))


def add_dense_key(df: DataFrame, name: str, order: Sequence[str], nulls_last: bool = True,
                  num_partitions: int | None = None) -> DataFrame:
    """Append column ``name``: 1..n in ascending ``order`` (NULL last by default)."""
    keyed = add_prefix_sum(df, "_before", order, None, nulls_last, num_partitions)
    return keyed.select(*df.columns, (F.col("_before") + F.lit(1)).cast("long").alias(name))
