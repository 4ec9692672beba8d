"""Declared schemas of the eight raw sources.

Sources are read with these schemas rather than inferred ones: inference
costs an extra scan, varies between files, and would let one malformed JSON
line add a ``_corrupt_record`` column that changes the cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

HOURS = T.StructType([T.StructField(day, T.StringType()) for day in WEEKDAYS])

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", HOURS),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("stars", T.IntegerType()),
])

REVIEWER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("fans", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("compliment_note", T.IntegerType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("member_since", T.DateType()),
])

TIP = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("compliment_count", T.StringType()),
])

CHECKIN = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

FRIEND = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("friend_id", T.StringType()),
    T.StructField("spark_partition", T.IntegerType()),
])

ELITE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

# The supplied calendar's 28 columns, in file order, all strings.
CALENDAR_COLUMNS = [
    "IS_WORKDAY", "IS_HOLIDAY", "IS_HOLIDAY_LEAVE", "A_DATE", "DAY_FULL",
    "DAY_FULL_CAPITAL_CASE", "DAY_FULL_LOWER_CASE", "DAY_ABBREV", "IS_WEEKDAY",
    "IS_WEEKDAY_BY_REGEX", "DAY_OF_WEEK", "DAY_OF_MONTH", "DAY_OF_YEAR", "WEEK_OF_MONTH",
    "MONTH_FULL", "MONTH_ABBREV", "MONTH_NUMBER", "QUARTER", "YEAR_SHORT", "YEAR_FULL",
    "FISCAL_QUARTER", "FISCAL_YEAR", "FISCAL_YEAR_FULL", "TOMORROW", "ONE_WEEK_LATER",
    "ONE_MONTH_LATER", "THREE_MONTHS_LATER", "ONE_YEAR_LATER",
]

CALENDAR = T.StructType([T.StructField(c, T.StringType()) for c in CALENDAR_COLUMNS])

SOURCES = {
    "business": BUSINESS,
    "review": REVIEW,
    "reviewer": REVIEWER,
    "tip": TIP,
    "checkin": CHECKIN,
    "friend": FRIEND,
    "elite": ELITE,
    "calendar": CALENDAR,
}
