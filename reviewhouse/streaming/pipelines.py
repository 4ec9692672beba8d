"""Structured Streaming jobs over review, tip and check-in deliveries.

Pattern shared by the counting jobs: a stateful streaming aggregate emits, in
update mode, the current value of every key it changed; ``foreachBatch``
writes those rows into a changelog table partitioned by ``batch_id``.  A
replayed batch (after a restart from the checkpoint) rewrites exactly its own
partition, so nothing is counted twice, and the current table is the latest
row per key.  Watermarks bound the event-time state: deliveries may arrive
up to 93 days after later-dated ones, so state is kept ``LATE_DAYS`` days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewhouse.functions.text import drop_prefix
from reviewhouse.functions.time import SECONDS_PER_DAY, epoch_days, parse_utc_timestamp, utc_date, utc_month_start, utc_year
from reviewhouse.operators.dedup import first_row_per_key
from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.plans.analytics import checkin_times
from reviewhouse.plans.quality import TIP_COLUMNS, tip_reason
from reviewhouse.schemas import REVIEW
from reviewhouse.session import staged

LATE_DAYS = 95
BATCH = "batch_id"


# Changelog sink

def changelog_writer(path: str):
    """``foreachBatch`` function appending a micro-batch as partition ``batch_id``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))
    return write


def _create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """An empty changelog at ``path``, unless there is one."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(BATCH).parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current table of a changelog: for every key, its row of the latest batch."""
    log = spark.read.parquet(path)
    return first_row_per_key(log, list(keys), [BATCH], latest=True).drop(BATCH)


def _start(df: DataFrame, path: str, checkpoint: str, mode: str = "update") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(changelog_writer(path))
            .option("checkpointLocation", checkpoint).start())


# Review deliveries per business and day

def start_review_daily_counts(reviews: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Deliveries per (business, UTC day, review id), event-time state kept
    ``LATE_DAYS`` days past the latest date seen."""
    dated = reviews.where(F.col("date").isNotNull()).withWatermark("date", f"{LATE_DAYS} days")
    counts = dated.groupBy("business_id", F.window("date", "1 day").alias("day"), "review_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return _start(counts.select("business_id", F.col("day.start").alias("day_start"), "review_id", "rows"),
                  path, checkpoint)


def review_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    current = latest_per_key(spark, path, ["business_id", "day_start", "review_id"])
    return current.groupBy("business_id", utc_date(F.col("day_start")).alias("day")).agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("reviews"))


# First posting of every review

def first_version_writer(path: str):
    """``foreachBatch`` function appending the earliest version of every review
    id that no earlier batch has emitted."""
    log = changelog_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        emitted = (batch.sparkSession.read.schema(_EMITTED).parquet(path).where(F.col(BATCH) < batch_id)
                   .select(F.col("review_id").alias("emitted_id")))
        new = batch.join(emitted, F.col("review_id").eqNullSafe(F.col("emitted_id")), "left_anti")
        # Least date with NULL first; the rest of the row breaks ties.
        order = Window.partitionBy("review_id").orderBy(
            "date", "business_id", "user_id", "stars", "text", "funny")
        firsts = new.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")
        log(staged(firsts, "first-versions"), batch_id)
    return write


_EMITTED = T.StructType(REVIEW.fields + [T.StructField(BATCH, T.LongType())])


def start_review_first_versions(reviews: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Emit every review id once, as its earliest version of the batch that
    brings it first, into an append-only table."""
    _create(reviews.sparkSession, path, _EMITTED)
    return (reviews.writeStream.foreachBatch(first_version_writer(path))
            .option("checkpointLocation", checkpoint).start())


def review_first_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_EMITTED).parquet(path).drop(BATCH)


# Business ratings kept current under edits

_VERSIONS = T.StructType([REVIEW["review_id"], REVIEW["date"], REVIEW["stars"], REVIEW["business_id"],
                          T.StructField(BATCH, T.LongType())])
_RATINGS = T.StructType([REVIEW["business_id"], T.StructField("reviews", T.LongType()),
                         T.StructField("rated", T.LongType()), T.StructField("stars", T.LongType()),
                         T.StructField(BATCH, T.LongType())])


def _latest_versions(reviews: DataFrame, name: str) -> DataFrame:
    """(``name``_id, ``name``): the latest version of every review id."""
    return reviews.groupBy(F.col("review_id").alias(f"{name}_id")).agg(
        F.max(F.struct("date", "stars", "business_id")).alias(name))


def rating_upsert_writer(reviews_path: str, ratings_path: str):
    """``foreachBatch`` function that logs new review versions, and by how much
    each business's review count, rated count and stars change with them.

    A later version takes its earlier one off the business that had it, also
    when the review moves to another.  A batch reads only what earlier batches
    logged and writes only its own changes, so repeating it changes nothing."""
    versions_log, ratings_log = changelog_writer(reviews_path), changelog_writer(ratings_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _latest_versions(batch, "new")
        stored = batch.sparkSession.read.schema(_VERSIONS).parquet(reviews_path).where(F.col(BATCH) < batch_id)
        known = stored.join(new, F.col("review_id").eqNullSafe(F.col("new_id")), "left_semi")
        changes = new.join(_latest_versions(known, "old"), F.col("new_id").eqNullSafe(F.col("old_id")), "left")
        changes = staged(changes.where(F.col("old").isNull() | (F.col("new") > F.col("old"))), "review-changes")
        versions_log(changes.select(F.col("new_id").alias("review_id"), "new.*"), batch_id)

        added = changes.select("new.*", F.lit(1).alias("sign"))
        removed = changes.where(F.col("old").isNotNull()).select("old.*", F.lit(-1).alias("sign"))
        ratings_log(added.unionByName(removed).groupBy("business_id").agg(
            F.sum("sign").alias("reviews"),
            F.sum(F.when(F.col("stars").isNotNull(), F.col("sign")).otherwise(0)).alias("rated"),
            F.sum(F.coalesce(F.col("stars") * F.col("sign"), F.lit(0))).alias("stars")), batch_id)
    return write


def start_business_ratings(reviews: DataFrame, reviews_path: str, ratings_path: str,
                           checkpoint: str) -> StreamingQuery:
    """Keep the logs of review versions and business ratings up to date."""
    _create(reviews.sparkSession, reviews_path, _VERSIONS)
    _create(reviews.sparkSession, ratings_path, _RATINGS)
    return (reviews.writeStream.foreachBatch(rating_upsert_writer(reviews_path, ratings_path))
            .option("checkpointLocation", checkpoint).start())


def business_ratings(spark: SparkSession, ratings_path: str) -> DataFrame:
    """Review count, rated count and mean stars of every business that has reviews now."""
    totals = spark.read.schema(_RATINGS).parquet(ratings_path).groupBy("business_id").agg(
        *[F.sum(c).alias(c) for c in ("reviews", "rated", "stars")])
    return totals.where("reviews > 0").select(
        "business_id", "reviews", "rated", F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("average_stars"))


# Tips per business and month

def tip_writer(counts_path: str, quarantine_path: str):
    """``foreachBatch`` function: per-batch tip counts per (business, month)
    into one changelog, unparsable tips into a quarantine changelog."""
    counts_log = changelog_writer(counts_path)
    quarantine_log = changelog_writer(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        reason = tip_reason()
        checked = batch.select(*TIP_COLUMNS, reason.alias("reason")).persist()
        parsed = checked.where(F.col("reason").isNull() | (F.col("reason") == "bad_compliment_count"))
        counts = parsed.groupBy("business_id", utc_month_start(parse_utc_timestamp(F.col("date"))).alias("month")) \
            .agg(F.count(F.lit(1)).alias("tips"))
        counts_log(counts, batch_id)
        quarantine_log(checked.where(F.col("reason") == "bad_date"), batch_id)
        checked.unpersist()
    return write


def start_tip_counts(tips: DataFrame, counts_path: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    return (tips.writeStream.foreachBatch(tip_writer(counts_path, quarantine_path))
            .option("checkpointLocation", checkpoint).start())


def tip_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.parquet(counts_path).groupBy("business_id", "month").agg(
        F.sum("tips").cast("long").alias("tips"))


# Check-ins per business and year

def start_checkin_counts(checkins: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Distinct check-in times per (business, UTC year); repeated deliveries
    of a time are removed by streaming deduplication before counting."""
    shaped = checkins.select(drop_prefix(F.col("business_id")).alias("business_id"), "date")
    times = checkin_times(shaped).dropDuplicates(["business_id", "ts"])
    counts = times.groupBy("business_id", utc_year(F.col("ts")).alias("year")).agg(F.count(F.lit(1)).alias("checkins"))
    return _start(counts, path, checkpoint)


def checkin_counts(spark: SparkSession, path: str) -> DataFrame:
    return latest_per_key(spark, path, ["business_id", "year"]).select(
        "business_id", "year", F.col("checkins").cast("long").alias("checkins"))


# Trending businesses in sliding windows

WINDOW_DAYS = 7


def trending(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed businesses of each week, for weeks starting on any day, from the log of
    ``start_review_daily_counts``.

    A review delivered on several days of a week counts once.  A later day of a review adds only the
    weeks that the day before it does not reach, so reviews are counted per day and only those counts
    are unfolded into weeks.
    """
    # Dealt by review once, which serves the distinct rows and the window.
    days = (spark.read.parquet(path).select("business_id", "review_id", epoch_days(F.col("day_start")).alias("day"))
            .repartition("business_id", "review_id").distinct())
    since = F.col("day") - F.lag("day").over(Window.partitionBy("business_id", "review_id").orderBy("day"))
    added = days.withColumn("weeks", F.least(since, F.lit(WINDOW_DAYS))).groupBy("business_id", "day", "weeks").agg(
        F.count(F.lit(1)).alias("n"))
    starts = F.explode(F.sequence(F.col("day") - F.col("weeks") + 1, F.col("day"))).alias("start")
    counts = added.select("business_id", "n", starts).groupBy("start", "business_id").agg(F.sum("n").alias("reviews"))
    ranked = top_k_per_group(counts, ["start"], [F.desc("reviews"), F.asc("business_id")], k)
    return ranked.select(F.timestamp_seconds(F.col("start").cast("long") * SECONDS_PER_DAY).alias("window_start"),
                         F.col("rank").cast("int").alias("rank"), "business_id", "reviews")
