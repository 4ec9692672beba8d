"""Reports over the warehouse tables.

Reviews are always reduced per business (or per business and month) before
they meet the category tables: one business holds a large share of all
reviews, and a partial aggregate collapses it to one row per task before the
shuffle, after which every join pairs one row per business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.time import utc_date


def _reviews_per_business(review: DataFrame) -> DataFrame:
    return review.groupBy("business_id").agg(F.count("review_id").alias("n_reviews"))


def reviews_per_category(category: DataFrame, review: DataFrame) -> DataFrame:
    """Reviews per category, using each business's single category; largest
    first, ties by name."""
    counted = (_reviews_per_business(review)
               .join(category.select("business_id", "category_name"), "business_id")
               .groupBy("category_name").agg(F.sum("n_reviews").cast("long").alias("total_reviews")))
    return counted.orderBy(F.desc("total_reviews"), F.asc("category_name"))


def reviews_per_category_all(tokens: DataFrame, review: DataFrame) -> DataFrame:
    """Reviews per trimmed category, each review credited to every category
    of its business, with the number of reviewed businesses."""
    counted = (_reviews_per_business(review)
               .join(tokens.select("business_id", "category_name"), "business_id")
               .groupBy("category_name")
               .agg(F.sum("n_reviews").cast("long").alias("total_reviews"),
                    F.count("business_id").alias("businesses")))
    return counted.orderBy(F.desc("total_reviews"), F.asc("category_name"))


def _year_month(review: DataFrame) -> DataFrame:
    return review.select(F.year("a_date").alias("year"), F.month("a_date").alias("month"), "review_id")


def reviews_by_date(review: DataFrame) -> DataFrame:
    """Review counts by (year, month) with yearly subtotals and a grand total;
    NULL years and months sort first."""
    rolled = _year_month(review).rollup("year", "month").agg(F.count("review_id").alias("total_reviews"))
    return rolled.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def reviews_by_date_with_level(review: DataFrame) -> DataFrame:
    """As ``reviews_by_date`` plus ``level`` (grouping id: 0 month row,
    1 year subtotal, 3 grand total), which tells subtotals from NULL dates."""
    rolled = _year_month(review).rollup("year", "month").agg(
        F.grouping_id().cast("int").alias("level"), F.count("review_id").alias("total_reviews"))
    return rolled.select("year", "month", "level", "total_reviews").orderBy(
        F.asc_nulls_first("year"), F.asc_nulls_first("month"), "level")


def _review_groups(category: DataFrame, review: DataFrame) -> DataFrame:
    """Reviews with a date, per (business, year, month): count, star sum and
    rated count, paired with the business's category."""
    monthly = (review.where(F.col("a_date").isNotNull())
               .groupBy("business_id", F.year("a_date").alias("year_full"), F.month("a_date").alias("month_number"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars_sum"),
                    F.count("stars").alias("rated")))
    return monthly.join(category.select("business_id", "category_name"), "business_id")


def business_analysis(category: DataFrame, review: DataFrame, tip: DataFrame, checkin: DataFrame) -> DataFrame:
    """Reviews, mean stars, tips and check-ins per (year, month, category)."""
    groups = _review_groups(category, review)
    checkins = checkin.select("business_id", F.greatest(F.col("total_checkin"), F.lit(0)).alias("checkins"))
    by_business = groups.join(checkins, "business_id", "left")
    reviewed = by_business.groupBy("year_full", "month_number", "category_name").agg(
        F.sum("n").cast("long").alias("total_reviews"),
        F.try_divide(F.sum("stars_sum"), F.sum("rated")).alias("average_stars"),
        F.coalesce(F.sum("checkins"), F.lit(0)).cast("long").alias("total_checkins"))
    tip_day = utc_date(F.col("date"))
    tips = (tip.where(F.col("date").isNotNull())
            .groupBy("business_id", F.year(tip_day).alias("year_full"), F.month(tip_day).alias("month_number"))
            .agg(F.count(F.lit(1)).alias("n_tips"))
            .join(category.select("business_id", "category_name"), "business_id")
            .groupBy("year_full", "month_number", "category_name").agg(F.sum("n_tips").alias("total_tips")))
    return (reviewed.join(tips, ["year_full", "month_number", "category_name"], "left")
            .select("year_full", "month_number", "category_name", "total_reviews", "average_stars",
                    F.coalesce("total_tips", F.lit(0)).cast("long").alias("total_tips"), "total_checkins"))


def business_analysis_cube(category: DataFrame, review: DataFrame) -> DataFrame:
    """Review counts and mean stars over all 8 grouping sets of (year, month,
    category); ``level`` is the grouping-id bit mask (4 year, 2 month,
    1 category absent).  The cube runs on the per-business monthly partials,
    not on single reviews."""
    groups = _review_groups(category, review)
    return (groups.cube("year_full", "month_number", "category_name")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.sum("n").cast("long").alias("total_reviews"),
                 F.try_divide(F.sum("stars_sum"), F.sum("rated")).alias("average_stars")))


# Reference SQL (DuckDB, over the raw sources).

def _with(*names: str) -> str:
    from reviewhouse.plans import cleaning, dimensions as d
    sql = {
        "dim_category": d.DIM_CATEGORY_SQL, "dim_review": d.DIM_REVIEW_SQL, "dim_tip": d.DIM_TIP_SQL,
        "dim_checkin": d.DIM_CHECKIN_SQL, "category_tokens_trimmed": cleaning.CATEGORY_TOKENS_TRIMMED_SQL,
    }
    return "WITH " + ",\n".join(f"{n} AS ({sql[n]})" for n in names)


REVIEWS_PER_CATEGORY_SQL = _with("dim_category", "dim_review") + """
SELECT category_name, count(review_id) AS total_reviews
FROM dim_category JOIN dim_review USING (business_id)
GROUP BY category_name ORDER BY total_reviews DESC, category_name
"""

REVIEWS_PER_CATEGORY_ALL_SQL = _with("category_tokens_trimmed", "dim_review") + """
SELECT category_name, count(review_id) AS total_reviews, count(DISTINCT business_id) AS businesses
FROM category_tokens_trimmed JOIN dim_review USING (business_id)
GROUP BY category_name ORDER BY total_reviews DESC, category_name
"""

# One count for each level, stated apart: months, years and everything.
REVIEWS_BY_DATE_WITH_LEVEL_SQL = _with("dim_review") + """,
posted AS (SELECT CAST(year(a_date) AS INTEGER) AS y, CAST(month(a_date) AS INTEGER) AS m FROM dim_review)
SELECT y AS year, m AS month, 0 AS level, count(*) AS total_reviews FROM posted GROUP BY y, m
UNION ALL SELECT y, NULL, 1, count(*) FROM posted GROUP BY y
UNION ALL SELECT NULL, NULL, 3, count(*) FROM posted HAVING count(*) > 0
"""

REVIEWS_BY_DATE_SQL = f"SELECT year, month, total_reviews FROM ({REVIEWS_BY_DATE_WITH_LEVEL_SQL})"

_REVIEW_GROUPS_SQL = """
groups AS (
  SELECT CAST(year(a_date) AS INTEGER) AS year_full, CAST(month(a_date) AS INTEGER) AS month_number,
         c.category_name, v.business_id, v.stars
  FROM dim_review v JOIN dim_category c USING (business_id) WHERE a_date IS NOT NULL)
"""

BUSINESS_ANALYSIS_SQL = _with("dim_category", "dim_review", "dim_tip", "dim_checkin") + "," + _REVIEW_GROUPS_SQL + """,
reviewed AS (
  SELECT year_full, month_number, category_name, count(*) AS total_reviews, avg(stars) AS average_stars
  FROM groups GROUP BY ALL),
checkins AS (
  SELECT g.year_full, g.month_number, g.category_name, sum(greatest(coalesce(k.total_checkin, 0), 0)) AS total_checkins
  FROM (SELECT DISTINCT year_full, month_number, category_name, business_id FROM groups) g
  LEFT JOIN dim_checkin k USING (business_id) GROUP BY ALL),
tips AS (
  SELECT CAST(year(t.date) AS INTEGER) AS year_full, CAST(month(t.date) AS INTEGER) AS month_number,
         c.category_name, count(*) AS total_tips
  FROM dim_tip t JOIN dim_category c USING (business_id) WHERE t.date IS NOT NULL GROUP BY ALL)
SELECT r.year_full, r.month_number, r.category_name, r.total_reviews, r.average_stars,
       coalesce(t.total_tips, 0) AS total_tips, k.total_checkins
FROM reviewed r JOIN checkins k USING (year_full, month_number, category_name)
LEFT JOIN tips t USING (year_full, month_number, category_name)
"""

BUSINESS_ANALYSIS_CUBE_SQL = _with("dim_category", "dim_review") + "," + _REVIEW_GROUPS_SQL + """
SELECT year_full, month_number, category_name,
       CAST(grouping(year_full, month_number, category_name) AS INTEGER) AS level,
       count(*) AS total_reviews, avg(stars) AS average_stars
FROM groups GROUP BY CUBE (year_full, month_number, category_name)
"""
