"""Keyed upsert into a bucketed Parquet table.

The table is partitioned by ``bucket = pmod(xxhash64(key), buckets)``.  A
merge reads only the buckets the batch touches (partition pruning), keeps
the winning version per key among the stored and incoming rows, and replaces
exactly those buckets with dynamic partition overwrite; all other buckets are
untouched.  Because the winner is chosen by a total order, applying the same
batch again reproduces the same buckets: the merge is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.dedup import first_row_per_key
from reviewhouse.session import checkpoint_root

BUCKET = "bucket"


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def write_keyed_table(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Create (or replace) a keyed table from ``df``."""
    with_bucket(df, key, buckets).write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET)


def upsert_latest(spark: SparkSession, path: str, batch: DataFrame, key: str, order: Sequence[str],
                  buckets: int) -> None:
    """Merge ``batch`` into the keyed table at ``path``: new keys are inserted,
    and a stored row is replaced when the incoming version is later under
    ``order`` (descending, NULL lowest)."""
    checkpoint_root(spark)
    incoming = with_bucket(batch, key, buckets)
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return
    stored = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
    merged = first_row_per_key(stored.unionByName(incoming.select(*stored.columns)), [key], order, latest=True)
    # The checkpoint detaches the result from the files it is about to replace.
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
