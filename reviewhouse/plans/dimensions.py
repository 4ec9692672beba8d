"""The warehouse dimensions.

Every dimension is a pure function of its source DataFrame(s).  Surrogate ids
are unique but carry no order, and a rebuild may assign them anew; facts are
built from the stored dimensions and so agree with them.  The reference SQL
beside each builder is DuckDB over the raw sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.text import count_list, cut, drop_prefix
from reviewhouse.functions.time import parse_utc_timestamp, utc_date
from reviewhouse.operators.dedup import first_row_per_key
from reviewhouse.plans.cleaning import CLEAN_BUSINESS_SQL
from reviewhouse.schemas import CALENDAR_COLUMNS, WEEKDAYS

CHECKIN_DATE_CHARS = 4000
REVIEW_TEXT_CHARS = 255
CHECKIN_PREFIX_CHARS = 2

_CLEAN = f"clean_business AS ({CLEAN_BUSINESS_SQL})"


def dim_category(clean: DataFrame) -> DataFrame:
    """One row per business: its least category token (code-point order)."""
    picked = clean.groupBy("business_id").agg(F.min("category_name").alias("category_name"))
    return picked.withColumn("category_id", F.monotonically_increasing_id())


DIM_CATEGORY_SQL = f"""
WITH {_CLEAN}
SELECT business_id, min(category_name) AS category_name
FROM clean_business GROUP BY business_id
"""


def dim_category_all(clean: DataFrame) -> DataFrame:
    """Every distinct (business, raw category token) of the cleaned listings."""
    pairs = clean.select("business_id", "category_name").distinct()
    return pairs.withColumn("category_id", F.monotonically_increasing_id())


DIM_CATEGORY_ALL_SQL = f"""
WITH {_CLEAN}
SELECT business_id, category_name
FROM (SELECT DISTINCT business_id, category_name FROM clean_business)
"""


def dim_hours(clean: DataFrame) -> DataFrame:
    """Distinct weekly schedules per business, flattened to seven columns."""
    flat = clean.select("business_id", *[F.col(f"hours.{d}").alias(d) for d in WEEKDAYS]).distinct()
    return flat.withColumn("hours_id", F.monotonically_increasing_id())


DIM_HOURS_SQL = f"""
WITH {_CLEAN}
SELECT DISTINCT business_id, {", ".join(f"hours.{d} AS {d}" for d in WEEKDAYS)} FROM clean_business
"""

LOCATION_FIELDS = ["address", "city", "state", "postal_code"]


def dim_location(clean: DataFrame) -> DataFrame:
    """One address per business: the least (address, city, state, postal_code)."""
    picked = first_row_per_key(clean.select("business_id", *LOCATION_FIELDS), ["business_id"], LOCATION_FIELDS)
    keyed = picked.withColumn("location_id", F.monotonically_increasing_id())
    return keyed.select("location_id", "business_id", *LOCATION_FIELDS)


DIM_LOCATION_SQL = f"""
WITH {_CLEAN}
SELECT business_id,
       loc.address AS address, loc.city AS city, loc.state AS state, loc.postal_code AS postal_code
FROM (SELECT business_id, min({{'address': address, 'city': city, 'state': state, 'postal_code': postal_code}}) AS loc
      FROM clean_business GROUP BY business_id)
"""

RATING_COLUMNS = ["business_id", "name", "stars", "review_count"]


def dim_rating(clean: DataFrame) -> DataFrame:
    """Name, stars and listing review count for every cleaned row (one per
    category token, no deduplication)."""
    keyed = clean.select(*RATING_COLUMNS).withColumn("rating_id", F.monotonically_increasing_id())
    return keyed.select("rating_id", *RATING_COLUMNS)


DIM_RATING_SQL = f"""
WITH {_CLEAN}
SELECT business_id, name, stars, review_count
FROM clean_business
"""


def dim_checkin(checkin: DataFrame) -> DataFrame:
    """Per business: visit count and visit list, id prefix removed.

    The count is taken before the list is cut to 4,000 characters.  Several
    rows of one business keep the least list (NULL last), then the least count.
    """
    shaped = checkin.select(
        drop_prefix(F.col("business_id"), CHECKIN_PREFIX_CHARS).alias("business_id"),
        count_list(F.col("date")).alias("total_checkin"),
        cut(F.col("date"), CHECKIN_DATE_CHARS).alias("date"),
    )
    picked = first_row_per_key(shaped, ["business_id"], ["date", "total_checkin"])
    keyed = picked.withColumn("checkin_id", F.monotonically_increasing_id())
    return keyed.select("checkin_id", "business_id", "total_checkin", "date")


DIM_CHECKIN_SQL = """
SELECT business_id,
       CAST(total_checkin AS INTEGER) AS total_checkin, date
FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY date NULLS LAST, total_checkin) AS rn
  FROM (SELECT substr(business_id, 3, 99) AS business_id,
               CASE WHEN date IS NULL THEN -1 ELSE len(string_split(date, ',')) END AS total_checkin,
               substr(date, 1, 4000) AS date
        FROM checkin))
WHERE rn = 1
"""

TIP_ORDER = ["date", "text", "compliment_count"]


def dim_tip(tip: DataFrame) -> DataFrame:
    """One tip per (business, user): the earliest by parsed time, then text,
    then compliment count (NULL last)."""
    parsed = tip.select("business_id", "user_id", "compliment_count", "text",
                        parse_utc_timestamp(F.col("date")).alias("date"))
    return first_row_per_key(parsed, ["business_id", "user_id"], TIP_ORDER)


TIP_DATE_SQL = "coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%dT%H:%M:%S'))"

DIM_TIP_SQL = f"""
SELECT business_id, user_id, compliment_count, text, date
FROM (
  SELECT business_id, user_id, compliment_count, text, {TIP_DATE_SQL} AS date, row_number() OVER (
      PARTITION BY business_id, user_id
      ORDER BY {TIP_DATE_SQL} NULLS LAST, text NULLS LAST, compliment_count NULLS LAST) AS rn
  FROM tip)
WHERE rn = 1
"""


def dim_temps(calendar: DataFrame) -> DataFrame:
    """The supplied calendar with exact duplicate rows removed, names lower-cased."""
    return calendar.select(*[F.col(c).alias(c.lower()) for c in CALENDAR_COLUMNS]).distinct()


DIM_TEMPS_SQL = f"""
SELECT DISTINCT {", ".join(f"{c} AS {c.lower()}" for c in CALENDAR_COLUMNS)} FROM calendar
"""

USER_ORDER = ["name", "cool", "fans", "funny", "compliment_note", "average_stars", "review_count", "member_since"]
USER_COLUMNS = ["user_id", "cool", "fans", "funny", "compliment_note", "name", "average_stars",
                "review_count", "member_since"]


def _one_profile_per_user(reviewer: DataFrame) -> DataFrame:
    return first_row_per_key(reviewer, ["user_id"], USER_ORDER)


def dim_user(reviewer: DataFrame) -> DataFrame:
    """One profile per user: the least version (so lower counters win)."""
    return _one_profile_per_user(reviewer).select(*USER_COLUMNS)


_USER_PICK = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {", ".join(c + " NULLS LAST" for c in USER_ORDER)}) AS rn
  FROM reviewer) WHERE rn = 1
"""

DIM_USER_SQL = f"SELECT {', '.join(USER_COLUMNS)} FROM ({_USER_PICK})"


def fact_user_base(reviewer: DataFrame) -> DataFrame:
    """One row per user with a surrogate rating id and profile measures."""
    picked = _one_profile_per_user(reviewer).select("user_id", "name", "average_stars", "review_count", "member_since")
    keyed = picked.withColumn("user_rating_id", F.monotonically_increasing_id())
    return keyed.select("user_id", "user_rating_id", "name", "average_stars", "review_count", "member_since")


FACT_USER_BASE_SQL = f"""
SELECT user_id, name, average_stars, review_count, member_since
FROM ({_USER_PICK})
"""


def dim_friend(friend: DataFrame) -> DataFrame:
    """Each distinct directed edge once; the load bucket is ignored."""
    return friend.select("friend_id", "user_id").distinct()


DIM_FRIEND_SQL = "SELECT DISTINCT friend_id, user_id FROM friend"


def dim_elite(elite: DataFrame) -> DataFrame:
    """Each distinct (user, elite year) once; years kept as given."""
    return elite.select("user_id", "year").distinct()


DIM_ELITE_SQL = "SELECT DISTINCT user_id, year FROM elite"


def dim_review(review: DataFrame) -> DataFrame:
    """One row per review id: the first posted version, text cut to 255
    characters, with its UTC calendar date.

    Rows equal in review id and time are copies, so the time alone picks the
    survivor, and the text is only read where it is used.
    """
    shaped = review.select("review_id", "business_id", "user_id", "date", "stars",
                           cut(F.col("text"), REVIEW_TEXT_CHARS).alias("text"))
    picked = first_row_per_key(shaped, ["review_id"], ["date"], ties=False)
    return picked.select("user_id", "business_id", "review_id", "date",
                         utc_date(F.col("date")).alias("a_date"), "text", "stars")


DIM_REVIEW_SQL = """
SELECT user_id, business_id, review_id, date AT TIME ZONE 'UTC' AS date,
       CAST(date AT TIME ZONE 'UTC' AS DATE) AS a_date, text, stars
FROM (
  SELECT review_id, business_id, user_id, date, stars, substr(text, 1, 255) AS text,
         row_number() OVER (PARTITION BY review_id
             ORDER BY date NULLS LAST, business_id NULLS LAST, user_id NULLS LAST,
                      stars NULLS LAST, substr(text, 1, 255) NULLS LAST) AS rn
  FROM review)
WHERE rn = 1
"""
