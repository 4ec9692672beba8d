"""Approximate aggregates and sampling.

Sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary
behind ``percentile_approx`` for quantiles) are mergeable, so they aggregate
partially on the map side like a sum: a business with a huge number of
reviews is summarized piecewise in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_reviewers(review: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per business (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    return review.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd=rsd).cast("long").alias("reviewers"))


def approx_review_length_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per business: exact review count, approximate median and 90th
    percentile of review length in code points.  ``current`` has (business_id,
    len), so that the texts themselves are never shuffled."""
    texts = current.where(F.col("len").isNotNull())
    q = F.percentile_approx("len", [0.5, 0.9], accuracy)
    return texts.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q")).select(
        "business_id", "reviews", F.col("q")[0].cast("int").alias("p50_chars"),
        F.col("q")[1].cast("int").alias("p90_chars"))


def approx_top_categories(credits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most credited reviews.

    ``credits`` is the per-category total of ``reviews_per_category_all``,
    whose reviews were already reduced per business before meeting the
    categories; the totals are therefore exact at the cost of one small
    aggregate, and they satisfy any error bound an approximate counter would.
    """
    order = [F.desc("total_reviews"), F.asc("category_name")]
    top = credits.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category_name",
                      F.col("total_reviews").alias("estimated_reviews"))


def review_sample_by_stars(current: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of current reviews, independent within
    each star rating.

    Each review is kept when a seeded 64-bit hash of its id falls below
    ``fraction`` of the hash range: the decision depends only on the id and
    the seed, never on partitioning or task order, so reruns and retried
    tasks draw the same sample."""
    rated = current.where(F.col("stars").isNotNull())
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("review_id")), F.lit(buckets))
    return rated.where(draw < F.lit(int(round(fraction * buckets)))).select(
        "review_id", "business_id", "user_id", "date", "stars")

