"""Cleaning of raw listings and reviews.

``clean_business`` is the shared input of the business dimensions;
``latest_review_versions`` is the "current reviews" table most analytics
read; ``category_tokens_trimmed`` is the normalized category list.

Each builder has its reference SQL beside it (DuckDB dialect, over the raw
sources registered as views under their names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.text import WHITE_SPACE_CLASS, split_list, trim_white_space
from reviewhouse.operators.dedup import first_row_per_key

CLEAN_BUSINESS_COLUMNS = [
    "business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
    "stars", "review_count", "is_open", "category_name", "hours",
]


def clean_business(business: DataFrame) -> DataFrame:
    """One row per distinct listing row and raw category token.

    Categories are split on ',' exactly (no trimming, empty tokens kept; a
    NULL list yields nothing), tokens equal to 'None' are dropped, duplicates
    are removed, and so is every row with a NULL or NaN top-level column.
    NULL weekdays inside ``hours`` do not remove a row.
    """
    exploded = business.select(
        *[c for c in business.columns if c not in ("categories", "hours")],
        F.explode(split_list(F.col("categories"))).alias("category_name"),
        "hours",
    )
    return (exploded
            .where(F.col("category_name") != F.lit("None"))
            .dropna(how="any")
            .distinct()
            .select(*CLEAN_BUSINESS_COLUMNS))


CLEAN_BUSINESS_SQL = """
SELECT DISTINCT business_id, name, address, city, state, postal_code, latitude, longitude,
       stars, review_count, is_open, category_name, hours
FROM (SELECT *, unnest(string_split(categories, ',')) AS category_name FROM business)
WHERE category_name <> 'None'
  AND business_id IS NOT NULL AND name IS NOT NULL AND address IS NOT NULL
  AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL
  AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)
  AND stars IS NOT NULL AND NOT isnan(stars)
  AND review_count IS NOT NULL AND is_open IS NOT NULL AND hours IS NOT NULL
"""


def category_tokens_trimmed(business: DataFrame) -> DataFrame:
    """Distinct (business_id, category) with tokens trimmed of Unicode white
    space; empty and 'None' tokens dropped, case kept."""
    tokens = business.select(
        "business_id",
        F.explode(split_list(F.col("categories"))).alias("raw"),
    ).select("business_id", trim_white_space(F.col("raw")).alias("category_name"))
    return (tokens
            .where((F.col("category_name") != F.lit("")) & (F.col("category_name") != F.lit("None")))
            .distinct())


CATEGORY_TOKENS_TRIMMED_SQL = f"""
SELECT DISTINCT business_id, category_name
FROM (
  SELECT business_id,
         regexp_replace(raw, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS category_name
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS raw FROM business)
)
WHERE category_name <> '' AND category_name <> 'None'
"""


def latest_review_versions(review: DataFrame) -> DataFrame:
    """The current state of every review: per review_id the row with the
    latest date, then higher stars, greater text, higher funny (NULL lowest
    each time).  Exact repeats collapse."""
    return first_row_per_key(review, ["review_id"], ["date"], latest=True, ties=False)


LATEST_REVIEW_VERSIONS_SQL = """
SELECT review_id, business_id, user_id, date AT TIME ZONE 'UTC' AS date, text, funny, stars
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST,
               funny DESC NULLS LAST, business_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM review)
WHERE rn = 1
"""
