"""The stored log of a continuous review feed, and its compaction.

Each micro-batch is one partition of ``delivered``.  Compaction folds all
batches so far into the current version of every review and stores them as one
partition of ``compacted``, named by the last batch in it.  That partition
appears only once it is complete, and readers then take it in place of the
batches.  A compaction that stops halfway therefore changes nothing, and
the feed may go on meanwhile: later batches have higher numbers, and a
batch delivered again after a restart is either overwritten or folded already.

Folded batches and earlier compactions are never read again.  They are left to
the retention rules of the storage, as readers may still be using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewhouse.functions.time import utc_month_start
from reviewhouse.plans.cleaning import latest_review_versions
from reviewhouse.schemas import REVIEW
from reviewhouse.session import staged
from reviewhouse.streaming.pipelines import BATCH, changelog_writer

_LOGGED = T.StructType(REVIEW.fields + [T.StructField(BATCH, T.LongType())])


def _delivered(path: str) -> str:
    return path.rstrip("/") + "/delivered"


def _compacted(path: str) -> str:
    return path.rstrip("/") + "/compacted"


def _last_batch(spark: SparkSession, table: str) -> int:
    """The highest batch number among the partitions of ``table``; -1 if there is none."""
    location = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{BATCH}=*")
    found = location.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(location)
    return max((int(status.getPath().getName().split("=")[1]) for status in found or []), default=-1)


def log_reviews(reviews: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append every row of the stream ``reviews`` to the log at ``path``."""
    return (reviews.writeStream.foreachBatch(changelog_writer(_delivered(path)))
            .option("checkpointLocation", checkpoint).start())


def _read(spark: SparkSession, path: str, folded: int, last: int) -> DataFrame:
    """The compaction that ends with batch ``folded`` and the batches after it up to ``last``."""
    rows = spark.createDataFrame([], REVIEW)
    if folded >= 0:
        rows = rows.unionByName(spark.read.schema(_LOGGED).parquet(_compacted(path)).where(F.col(BATCH) == folded).drop(BATCH))
    if last > folded:
        new = spark.read.schema(_LOGGED).parquet(_delivered(path)).where((F.col(BATCH) > folded) & (F.col(BATCH) <= last))
        rows = rows.unionByName(new.drop(BATCH))
    return rows


def read_review_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows that the log holds now."""
    return _read(spark, path, _last_batch(spark, _compacted(path)), _last_batch(spark, _delivered(path)))


def removals(log: DataFrame) -> DataFrame:
    """What compaction does to ``log``, by UTC month of the rows' date: rows
    delivered, copies, superseded versions and rows kept."""
    versions = log.groupBy("review_id", "date").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("review_id").orderBy(F.desc_nulls_last("date")))
    return (versions.withColumn("place", place).groupBy(utc_month_start(F.col("date")).alias("month"))
            .agg(F.sum("n").alias("delivered"), F.sum(F.col("n") - 1).alias("repeats"),
                 F.count_if(F.col("place") > 1).alias("superseded"), F.count_if(F.col("place") == 1).alias("kept")))


def compact_review_log(spark: SparkSession, path: str) -> DataFrame:
    """Reduce the log at ``path`` to the current version of every review; returns what was removed, by month.

    Without new batches the stored log stays as it is.
    """
    folded, last = _last_batch(spark, _compacted(path)), _last_batch(spark, _delivered(path))
    log = _read(spark, path, folded, last)
    report = staged(removals(log), "compaction-report")
    if last > folded:
        changelog_writer(_compacted(path))(latest_review_versions(log), last)
    return report


REVIEW_LOG_REMOVALS_SQL = """
WITH versions AS (SELECT review_id, date, count(*) AS n FROM review GROUP BY ALL),
judged AS (SELECT *, NOT EXISTS (SELECT 1 FROM versions l WHERE l.review_id = v.review_id AND l.date IS NOT NULL
                                 AND (v.date IS NULL OR l.date > v.date)) AS latest FROM versions v)
SELECT CAST(date_trunc('month', date AT TIME ZONE 'UTC') AS DATE) AS month, CAST(sum(n) AS BIGINT) AS delivered,
       CAST(sum(n - 1) AS BIGINT) AS repeats, count(*) FILTER (NOT latest) AS superseded, count(*) FILTER (latest) AS kept
FROM judged GROUP BY 1
"""
