"""Data-quality checks on the raw sources and the warehouse inputs.

These jobs explain what the cleaning removes, set unparsable rows aside with
a reason, profile each source, and check references and column widths before
anything is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.functions.text import ascii_digits, split_list, utf8_bytes
from reviewhouse.functions.time import parse_utc_timestamp
from reviewhouse.schemas import BUSINESS

# Tips

TIP_COLUMNS = ["business_id", "user_id", "text", "date", "compliment_count"]


def tip_reason():
    """Why a raw tip is unusable, or NULL when it is fine."""
    bad_date = parse_utc_timestamp(F.col("date")).isNull()
    bad_count = F.col("compliment_count").isNull() | ~ascii_digits(F.col("compliment_count"))
    return F.when(bad_date, F.lit("bad_date")).when(bad_count, F.lit("bad_compliment_count"))


def tip_quarantine(tip: DataFrame) -> DataFrame:
    """Raw tips whose date or compliment count does not parse, with the reason."""
    return tip.select(*TIP_COLUMNS, tip_reason().alias("reason")).where(F.col("reason").isNotNull())


def typed_tips(tip: DataFrame) -> DataFrame:
    """The usable tips, with a parsed time and an integer compliment count."""
    good = tip.where(tip_reason().isNull())
    return good.select("business_id", "user_id", "text", parse_utc_timestamp(F.col("date")).alias("date"),
                       F.col("compliment_count").try_cast("int").alias("compliment_count"))


def split_tips(tip: DataFrame, good_path: str, quarantine_path: str, fmt: str = "parquet") -> None:
    """Write usable tips (typed) and quarantined tips (as delivered, with reason)."""
    typed_tips(tip).write.mode("overwrite").format(fmt).save(good_path)
    tip_quarantine(tip).write.mode("overwrite").format(fmt).save(quarantine_path)


TIP_QUARANTINE_SQL = """
SELECT business_id, user_id, text, date, compliment_count,
       CASE WHEN coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%dT%H:%M:%S')) IS NULL
            THEN 'bad_date' ELSE 'bad_compliment_count' END AS reason
FROM tip
WHERE coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%dT%H:%M:%S')) IS NULL
   OR compliment_count IS NULL OR NOT regexp_full_match(compliment_count, '[0-9]+')
"""

# Listings

_CHECKED = [f.name for f in BUSINESS.fields if f.name != "categories"]


def _missing(name: str):
    col = F.col(name)
    if isinstance(BUSINESS[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def business_quarantine(business: DataFrame) -> DataFrame:
    """Raw listing rows that yield no cleaned row, with the first rule broken."""
    tokens = split_list(F.col("categories"))
    only_none = F.forall(tokens, lambda t: t == F.lit("None"))
    first_missing = F.coalesce(*[F.when(_missing(c), F.lit(c)) for c in _CHECKED])
    reason = (F.when(F.col("categories").isNull(), F.lit("no_categories"))
              .when(only_none, F.lit("only_none"))
              .when(first_missing.isNotNull(), F.lit("missing_column")))
    flagged = business.select("business_id", "name", reason.alias("reason"),
                              F.when(reason == "missing_column", first_missing).alias("missing_column"))
    return flagged.where(F.col("reason").isNotNull())


def _missing_sql(name: str) -> str:
    if isinstance(BUSINESS[name].dataType, (T.DoubleType, T.FloatType)):
        return f"({name} IS NULL OR isnan({name}))"
    return f"{name} IS NULL"


BUSINESS_QUARANTINE_SQL = f"""
SELECT business_id, name, reason, CASE WHEN reason = 'missing_column' THEN first_missing END AS missing_column
FROM (
  SELECT business_id, name,
         CASE WHEN categories IS NULL THEN 'no_categories'
              WHEN list_bool_and(list_transform(string_split(categories, ','), lambda t: t = 'None')) THEN 'only_none'
              WHEN first_missing IS NOT NULL THEN 'missing_column' END AS reason,
         first_missing
  FROM (SELECT *, coalesce({", ".join(f"CASE WHEN {_missing_sql(c)} THEN '{c}' END" for c in _CHECKED)}) AS first_missing
        FROM business))
WHERE reason IS NOT NULL
"""

# Source profile

SOURCE_KEYS = {
    "business": "business_id", "review": "review_id", "reviewer": "user_id", "tip": "business_id",
    "checkin": "business_id", "friend": "user_id", "elite": "user_id", "calendar": "IS_WORKDAY",
}


def profile_source(name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct rows, distinct keys, repeated rows and NULL keys of one table.

    Rows are first grouped by their whole value (a partial aggregate, so
    repeats collapse before the shuffle); every figure then comes from that
    grouped table."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_copies"))), F.lit(0)).cast("long").alias("null_keys"),
    ).select(F.lit(name).alias("table_name"), F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
             "distinct_rows", "distinct_keys",
             (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
             "null_keys")


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One profile row per raw source."""
    parts = [profile_source(name, df, SOURCE_KEYS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _profile_sql(name: str) -> str:
    key = SOURCE_KEYS[name]
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
            f"(SELECT count(DISTINCT {key}) FROM {name}) AS distinct_keys, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows, "
            f"(SELECT count(*) FROM {name} WHERE {key} IS NULL) AS null_keys")


SOURCE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(n) for n in SOURCE_KEYS)

# References

def orphan_reviews(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Reviews naming a business or a user that no source lists.

    Missing ids are found on the distinct ids first (one row per id on both
    sides); only reviews of those ids are then looked up, so the join with
    all reviews never pairs a popular business with anything."""
    rb = review.select("business_id").distinct()
    ru = review.select("user_id").distinct()
    missing_b = rb.join(business.select("business_id").distinct(), "business_id", "left_anti") \
        .withColumn("missing_business", F.lit(True))
    missing_u = ru.join(reviewer.select("user_id").distinct(), "user_id", "left_anti") \
        .withColumn("missing_user", F.lit(True))
    flagged = (review.select("review_id", "business_id", "user_id")
               .join(missing_b, "business_id", "left")
               .join(missing_u, "user_id", "left"))
    return flagged.where(F.col("missing_business") | F.col("missing_user")).select(
        "review_id", "business_id", "user_id",
        F.coalesce("missing_business", F.lit(False)).alias("missing_business"),
        F.coalesce("missing_user", F.lit(False)).alias("missing_user"))


def _orphan_sql() -> str:
    from reviewhouse.plans.dimensions import DIM_REVIEW_SQL
    return f"""
WITH dim_review AS ({DIM_REVIEW_SQL})
SELECT review_id, business_id, user_id,
       NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = r.business_id) AS missing_business,
       NOT EXISTS (SELECT 1 FROM reviewer u WHERE u.user_id = r.user_id) AS missing_user
FROM dim_review r
WHERE NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = r.business_id)
   OR NOT EXISTS (SELECT 1 FROM reviewer u WHERE u.user_id = r.user_id)
"""


ORPHAN_REVIEWS_SQL = _orphan_sql()


def review_count_reconcile(business: DataFrame, review: DataFrame) -> DataFrame:
    """Listed review count against the distinct reviews received per business."""
    listed = business.groupBy("business_id").agg(F.max("review_count").alias("listed_review_count"))
    counted = review.groupBy("business_id").agg(F.count_distinct("review_id").alias("counted_reviews"))
    joined = listed.join(counted, "business_id", "left")
    counted_col = F.coalesce("counted_reviews", F.lit(0)).cast("long")
    return joined.select("business_id", "listed_review_count", counted_col.alias("counted_reviews"),
                         (counted_col - F.col("listed_review_count")).alias("difference"))


REVIEW_COUNT_RECONCILE_SQL = """
WITH l AS (SELECT business_id, max(review_count) AS listed_review_count FROM business GROUP BY 1),
c AS (SELECT business_id, count(DISTINCT review_id) AS counted_reviews FROM review GROUP BY 1)
SELECT business_id, listed_review_count, coalesce(counted_reviews, 0) AS counted_reviews,
       coalesce(counted_reviews, 0) - listed_review_count AS difference
FROM l LEFT JOIN c USING (business_id)
"""

# Warehouse column widths

WAREHOUSE_TEXT_BYTES = 4000


def _width_rows(df: DataFrame, table: str, column: str, key, limit: int) -> DataFrame:
    value = F.col(column)
    return df.where(utf8_bytes(value) > limit).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), key.alias("row_key"),
        F.char_length(value).cast("int").alias("n_chars"), utf8_bytes(value).cast("int").alias("n_bytes"))


def text_width_violations(tip: DataFrame, checkin: DataFrame, review: DataFrame,
                          limit: int = WAREHOUSE_TEXT_BYTES) -> DataFrame:
    """Stored text values whose UTF-8 length exceeds ``limit`` bytes."""
    parts = [_width_rows(tip, "dim_tip", "text", F.concat_ws("|", "business_id", "user_id"), limit),
             _width_rows(checkin, "dim_checkin", "date", F.col("business_id"), limit),
             _width_rows(review, "dim_review", "text", F.col("review_id"), limit)]
    return reduce(DataFrame.unionByName, parts)


def source_tables(sources) -> dict[str, DataFrame]:
    return {name: sources.get(name) for name in SOURCE_KEYS}



def _width_sql() -> str:
    from reviewhouse.plans.dimensions import DIM_CHECKIN_SQL, DIM_REVIEW_SQL, DIM_TIP_SQL
    return f"""
WITH dim_tip AS ({DIM_TIP_SQL}), dim_checkin AS ({DIM_CHECKIN_SQL}), dim_review AS ({DIM_REVIEW_SQL})
SELECT 'dim_tip' AS table_name, 'text' AS column_name, business_id || '|' || user_id AS row_key,
       CAST(length(text) AS INTEGER) AS n_chars, CAST(strlen(text) AS INTEGER) AS n_bytes
FROM dim_tip WHERE strlen(text) > 4000
UNION ALL
SELECT 'dim_checkin', 'date', business_id, CAST(length(date) AS INTEGER), CAST(strlen(date) AS INTEGER)
FROM dim_checkin WHERE strlen(date) > 4000
UNION ALL
SELECT 'dim_review', 'text', review_id, CAST(length(text) AS INTEGER), CAST(strlen(text) AS INTEGER)
FROM dim_review WHERE strlen(text) > 4000
"""


TEXT_WIDTH_VIOLATIONS_SQL = _width_sql()

# Column types

#: Warehouse types by column type.
WAREHOUSE_TYPES = {"string": "VARCHAR2(4000)", "int": "NUMBER(10)", "bigint": "NUMBER(19)", "double": "NUMBER(19,4)",
                   "decimal": "NUMBER(19,4)", "date": "DATE", "timestamp": "TIMESTAMP"}
#: Measures keep 15 digits before the point and 4 behind it.
MEASURE_LIMIT = 10 ** 15


def _misfit(column: Column, kind: str) -> Column:
    if kind == "string":
        return F.octet_length(column) > WAREHOUSE_TEXT_BYTES
    if kind == "double":
        # Infinite values are beyond the limit too.
        return F.isnan(column) | (F.abs(column) >= MEASURE_LIMIT - 0.00005)
    if kind == "decimal":
        return F.abs(column) >= MEASURE_LIMIT - 0.00005
    return F.lit(False)


def type_check(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, warehouse_type, filled, misfits) for every
    column: how many values it has, and how many its warehouse type cannot hold.

    Those are texts of more than 4,000 UTF-8 bytes, and measures that are not
    finite or, rounded to 4 decimals, have more than 15 digits before the
    point.  All columns of a table are counted in one pass.
    """
    reports = []
    for name, table in tables.items():
        kinds = {column: kind.split("(")[0] for column, kind in table.dtypes}
        counts = [F.struct(F.lit(column.lower()).alias("column_name"), F.lit(WAREHOUSE_TYPES[kind]).alias("warehouse_type"),
                           F.count(column).alias("filled"), F.count_if(_misfit(F.col(column), kind)).alias("misfits"))
                  for column, kind in kinds.items()]
        reports.append(table.agg(F.array(*counts).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)


#: (table, column, referenced table, referenced column) of the stored warehouse.
REFERENCES = [
    ("fact_business", "id_rating", "dim_rating", "rating_id"),
    ("fact_business", "id_category", "dim_category", "category_id"),
    ("fact_business", "location_id", "dim_location", "location_id"),
    ("fact_business", "hours_id", "dim_hours", "hours_id"),
    ("fact_business", "business_id_checkin", "dim_checkin", "business_id"),
    ("fact_business", "a_date", "dim_temps", "a_date"),
    *[(name, "business_id", "dim_location", "business_id") for name in ("dim_review", "dim_tip", "dim_checkin")],
    *[(name, "user_id", "dim_user", "user_id") for name in ("dim_review", "dim_tip", "dim_friend", "dim_elite", "fact_user")],
    ("dim_friend", "friend_id", "dim_user", "user_id"),
]


def reference_check(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, referenced_table, filled, missing, ambiguous)
    for every reference between ``tables``: how many values it has, how many of
    those the referenced table lacks, and how many it has in several rows.

    Both sides are counted per value before they meet, so an id that many rows
    name is one row of the join."""
    def per_value(table: str, column: str, count: str) -> DataFrame:
        value = F.col(column).cast("date") if column == "a_date" else F.col(column)
        return tables[table].select(value.alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias(count))

    def rows(condition: Column | None = None) -> Column:
        return F.coalesce(F.sum("uses" if condition is None else F.when(condition, F.col("uses"))), F.lit(0)).cast("long")

    return reduce(DataFrame.unionByName, [
        per_value(table, column, "uses").join(per_value(referenced, key, "found"), "value", "left")
        .agg(rows().alias("filled"), rows(F.col("found").isNull()).alias("missing"), rows(F.col("found") > 1).alias("ambiguous"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(referenced).alias("referenced_table"),
                "filled", "missing", "ambiguous")
        for table, column, referenced, key in REFERENCES])
