"""Analytics over listings, current reviews, tips, check-ins and the calendar.

Conventions shared by every builder here:

* reviews are the *current* reviews (latest version per review id);
* dates and times are on the UTC calendar;
* reviews are reduced per business (or per user, per day) with a partial
  aggregate before any join, so a business or user holding a large share of
  the reviews never concentrates in one task;
* windows are only ever partitioned by keys whose groups stay bounded as the
  data grows: a business's days (at most one row per calendar day), or one
  business on one day.

Each builder has its reference SQL beside it (DuckDB, over the raw sources).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions import hours as H
from reviewhouse.functions.geo import grid_cell
from reviewhouse.functions.text import WHITE_SPACE_CLASS, drop_prefix, split_list, trim_white_space
from reviewhouse.functions.time import (
    SECONDS_PER_DAY, epoch_days, iso_date, iso_weekday, parse_utc_timestamp, utc_date, utc_hour,
    utc_month_start, utc_year,
)
from reviewhouse.operators.dedup import first_row_per_key
from reviewhouse.operators.overlap import most_shared
from reviewhouse.operators.topk import top_k_per_group
from reviewhouse.plans.cleaning import CATEGORY_TOKENS_TRIMMED_SQL, LATEST_REVIEW_VERSIONS_SQL
from reviewhouse.schemas import WEEKDAYS

MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_CURRENT = f"current_reviews AS ({LATEST_REVIEW_VERSIONS_SQL})"
_TOKENS = f"tokens AS ({CATEGORY_TOKENS_TRIMMED_SQL})"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def _review_totals(reviews: DataFrame, keys: list) -> DataFrame:
    """Per ``keys``: reviews, rated reviews and the star sum."""
    return reviews.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"),
                                      F.sum("stars").alias("stars_sum"))


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total, count).cast("double")


# Places, categories and cities

def business_places(business: DataFrame) -> DataFrame:
    """Each business's (state, city key): the least such pair among its rows
    with both present; the city key is the city trimmed and lower-cased."""
    pairs = business.select("business_id", "state", F.lower(trim_white_space(F.col("city"))).alias("city"))
    pairs = pairs.where(F.col("state").isNotNull() & F.col("city").isNotNull())
    return pairs.groupBy("business_id").agg(F.min(F.struct("state", "city")).alias("p")).select(
        "business_id", F.col("p.state").alias("state"), F.col("p.city").alias("city"))


_PLACES_SQL = f"""
places AS (
  SELECT business_id, min({{'state': state, 'city': city_key}}) AS p
  FROM (SELECT business_id, state, lower({_trim_sql('city')}) AS city_key FROM business)
  WHERE state IS NOT NULL AND city_key IS NOT NULL GROUP BY business_id),
place AS (SELECT business_id, p.state AS state, p.city AS city FROM places)
"""


def city_category_stats(business: DataFrame, tokens: DataFrame, current: DataFrame) -> DataFrame:
    """Businesses, current reviews and mean stars per (state, city, trimmed category)."""
    per_business = _review_totals(current, ["business_id"])
    placed = business_places(business).join(tokens, "business_id").join(per_business, "business_id", "left")
    return placed.groupBy("state", "city", "category_name").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"),
        _mean(F.sum("stars_sum"), F.sum("rated")).alias("average_stars"))


CITY_CATEGORY_STATS_SQL = f"""
WITH {_CURRENT}, {_TOKENS}, {_PLACES_SQL}
SELECT p.state, p.city, t.category_name, count(DISTINCT p.business_id) AS businesses,
       count(r.review_id) AS reviews, avg(r.stars) AS average_stars
FROM place p JOIN tokens t USING (business_id) LEFT JOIN current_reviews r USING (business_id)
GROUP BY ALL
"""


def top_businesses_per_city(business: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed businesses per (state, city), ties by id."""
    counts = current.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    names = business.groupBy("business_id").agg(F.min("name").alias("name"))
    placed = (business_places(business).join(names, "business_id")
              .join(counts, "business_id", "left")
              .withColumn("reviews", F.coalesce("reviews", F.lit(0)).cast("long")))
    ranked = top_k_per_group(placed, ["state", "city"], [F.desc("reviews"), F.asc("business_id")], k)
    return ranked.select("state", "city", F.col("rank").cast("int").alias("rank"), "business_id", "name", "reviews")


TOP_BUSINESSES_PER_CITY_SQL = f"""
WITH {_CURRENT}, {_PLACES_SQL},
counts AS (SELECT business_id, count(*) AS reviews FROM current_reviews GROUP BY business_id),
names AS (SELECT business_id, min(name) AS name FROM business GROUP BY business_id),
ranked AS (
  SELECT p.state, p.city, p.business_id, n.name, coalesce(c.reviews, 0) AS reviews,
         row_number() OVER (PARTITION BY p.state, p.city ORDER BY coalesce(c.reviews, 0) DESC, p.business_id) AS rank
  FROM place p JOIN names n USING (business_id) LEFT JOIN counts c USING (business_id))
SELECT state, city, CAST(rank AS INTEGER) AS rank, business_id, name, reviews FROM ranked WHERE rank <= 10
"""


# Check-ins

CHECKIN_PATTERNS = ("yyyy-MM-dd HH:mm:ss",)


def checkin_times(checkin: DataFrame) -> DataFrame:
    """(business_id, time) for every parsable piece of the check-in lists.

    The list is split on ',' and each piece trimmed; pieces that do not parse
    and NULL lists give nothing."""
    pieces = checkin.select("business_id", F.explode(split_list(F.col("date"))).alias("piece"))
    parsed = pieces.select("business_id", parse_utc_timestamp(trim_white_space(F.col("piece")),
                                                              CHECKIN_PATTERNS).alias("ts"))
    return parsed.where(F.col("ts").isNotNull())


_CHECKIN_TIMES_SQL = f"""
times AS (
  SELECT business_id, try_strptime({_trim_sql('piece')}, '%Y-%m-%d %H:%M:%S') AS ts
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece FROM SOURCE_TABLE))
"""


def checkin_hour_of_week(checkin: DataFrame) -> DataFrame:
    """Check-ins per (weekday 1 = Monday .. 7, hour 0-23), repeated rows once."""
    times = checkin_times(checkin.distinct())
    return times.groupBy(iso_weekday(utc_date(F.col("ts"))).alias("day_of_week"),
                         utc_hour(F.col("ts")).alias("hour")).agg(F.count(F.lit(1)).alias("checkins"))


CHECKIN_HOUR_OF_WEEK_SQL = "WITH distinct_checkin AS (SELECT DISTINCT * FROM checkin), " + \
    _CHECKIN_TIMES_SQL.replace("SOURCE_TABLE", "distinct_checkin") + """
SELECT CAST(isodow(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS checkins
FROM times WHERE ts IS NOT NULL GROUP BY ALL
"""


def checkin_daily_counts(checkin: DataFrame) -> DataFrame:
    """Distinct check-in times per (business, UTC day); business ids lose their
    2-character prefix, so all rows of a business combine."""
    shaped = checkin.select(drop_prefix(F.col("business_id")).alias("business_id"), "date")
    times = checkin_times(shaped)
    return times.groupBy("business_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count_distinct("ts").alias("checkins"))


CHECKIN_DAILY_COUNTS_SQL = "WITH stripped AS (SELECT substr(business_id, 3, 99) AS business_id, date FROM checkin), " + \
    _CHECKIN_TIMES_SQL.replace("SOURCE_TABLE", "stripped") + """
SELECT business_id, CAST(ts AS DATE) AS day, count(DISTINCT ts) AS checkins
FROM times WHERE ts IS NOT NULL GROUP BY ALL
"""


# Opening hours

def business_schedules(business: DataFrame) -> DataFrame:
    """Each business's schedule: its least non-NULL ``hours`` value, comparing
    Monday..Sunday in order with NULL last; columns Monday..Sunday."""
    flat = business.where(F.col("hours").isNotNull()).select(
        "business_id", *[F.col(f"hours.{d}").alias(d) for d in WEEKDAYS])
    return first_row_per_key(flat, ["business_id"], WEEKDAYS)


_SCHEDULE_SQL = """
schedule AS (
  SELECT * FROM (
    SELECT business_id, hours.Monday AS Monday, hours.Tuesday AS Tuesday, hours.Wednesday AS Wednesday,
           hours.Thursday AS Thursday, hours.Friday AS Friday, hours.Saturday AS Saturday, hours.Sunday AS Sunday,
           row_number() OVER (PARTITION BY business_id ORDER BY hours.Monday NULLS LAST, hours.Tuesday NULLS LAST,
               hours.Wednesday NULLS LAST, hours.Thursday NULLS LAST, hours.Friday NULLS LAST,
               hours.Saturday NULLS LAST, hours.Sunday NULLS LAST) AS rn
    FROM business WHERE hours IS NOT NULL) WHERE rn = 1)
"""

_DAY_RE = H.DAY_HOURS_PATTERN


def _minutes_sql(day: str) -> str:
    o = f"(CAST(regexp_extract({day}, '{_DAY_RE}', 1) AS INTEGER) * 60 + CAST(regexp_extract({day}, '{_DAY_RE}', 2) AS INTEGER))"
    c = f"(CAST(regexp_extract({day}, '{_DAY_RE}', 3) AS INTEGER) * 60 + CAST(regexp_extract({day}, '{_DAY_RE}', 4) AS INTEGER))"
    return (f"(CASE WHEN NOT coalesce(regexp_full_match({day}, '{_DAY_RE}'), false) THEN 0 "
            f"WHEN {c} > {o} THEN {c} - {o} ELSE {c} - {o} + 1440 END)")


def weekly_open_minutes(business: DataFrame) -> DataFrame:
    """Minutes open per week, days open, and days with unknown hours."""
    sched = business_schedules(business)
    minutes = [H.open_minutes(F.col(d)) for d in WEEKDAYS]
    unknown = [F.when(H.is_parsable(F.col(d)), 0).otherwise(1) for d in WEEKDAYS]
    opened = [F.when(m > 0, 1).otherwise(0) for m in minutes]
    return sched.select("business_id",
                        sum(minutes[1:], minutes[0]).cast("int").alias("open_minutes"),
                        sum(opened[1:], opened[0]).cast("int").alias("days_open"),
                        sum(unknown[1:], unknown[0]).cast("int").alias("days_unknown"))


WEEKLY_OPEN_MINUTES_SQL = f"""
WITH {_SCHEDULE_SQL}
SELECT business_id,
       CAST({" + ".join(_minutes_sql(d) for d in WEEKDAYS)} AS INTEGER) AS open_minutes,
       CAST({" + ".join(f"(CASE WHEN {_minutes_sql(d)} > 0 THEN 1 ELSE 0 END)" for d in WEEKDAYS)} AS INTEGER) AS days_open,
       CAST({" + ".join(f"(CASE WHEN coalesce(regexp_full_match({d}, '{_DAY_RE}'), false) THEN 0 ELSE 1 END)" for d in WEEKDAYS)} AS INTEGER) AS days_unknown
FROM schedule
"""


def open_at_time(business: DataFrame, weekday: str = "Saturday", time: str = "22:30") -> DataFrame:
    """Businesses open at ``weekday`` ``time`` (open inclusive, close
    exclusive), counting the previous day's hours that run past midnight."""
    hh, mm = (int(x) for x in time.split(":"))
    t = F.lit(hh * 60 + mm)
    day = F.col(weekday)
    prev = F.col(WEEKDAYS[(WEEKDAYS.index(weekday) - 1) % 7])
    today = (H.open_minute(day) <= t) & ((t < H.close_minute(day)) | H.wraps(day))
    carried = H.wraps(prev) & (t < H.close_minute(prev))
    is_open = F.coalesce(today, F.lit(False)) | F.coalesce(carried, F.lit(False))
    names = business.groupBy("business_id").agg(F.min("name").alias("name"))
    return business_schedules(business).where(is_open).select("business_id").join(names, "business_id")


def open_at_time_sql(weekday: str = "Saturday", time: str = "22:30") -> str:
    hh, mm = (int(x) for x in time.split(":"))
    t = hh * 60 + mm
    prev = WEEKDAYS[(WEEKDAYS.index(weekday) - 1) % 7]

    def om(d, i):
        return f"CAST(regexp_extract({d}, '{_DAY_RE}', {i}) AS INTEGER)"

    def ok(d):
        return f"coalesce(regexp_full_match({d}, '{_DAY_RE}'), false)"

    def o(d):
        return f"({om(d, 1)} * 60 + {om(d, 2)})"

    def c(d):
        return f"({om(d, 3)} * 60 + {om(d, 4)})"

    return f"""
WITH {_SCHEDULE_SQL}, names AS (SELECT business_id, min(name) AS name FROM business GROUP BY business_id)
SELECT s.business_id, n.name FROM schedule s JOIN names n USING (business_id)
WHERE ({ok(weekday)} AND {o(weekday)} <= {t} AND ({t} < {c(weekday)} OR {c(weekday)} <= {o(weekday)}))
   OR ({ok(prev)} AND {c(prev)} <= {o(prev)} AND {t} < {c(prev)})
"""


OPEN_AT_TIME_SQL = open_at_time_sql()


# Users and elite status

def elite_review_share(current: DataFrame, elite: DataFrame) -> DataFrame:
    """Per UTC year: current reviews, those by users elite that year, and the share."""
    per_user_year = (current.where(F.col("date").isNotNull())
                     .groupBy("user_id", utc_year(F.col("date")).alias("year")).agg(F.count(F.lit(1)).alias("n")))
    flagged = per_user_year.join(elite.select("user_id", "year").distinct().withColumn("elite", F.lit(1)),
                                 ["user_id", "year"], "left")
    out = flagged.groupBy("year").agg(F.sum("n").cast("long").alias("reviews"),
                                      F.sum(F.when(F.col("elite") == 1, F.col("n")).otherwise(0)).cast("long")
                                      .alias("elite_reviews"))
    return out.select("year", "reviews", "elite_reviews",
                      (F.col("elite_reviews") / F.col("reviews")).cast("double").alias("share"))


ELITE_REVIEW_SHARE_SQL = f"""
WITH {_CURRENT}, e AS (SELECT DISTINCT user_id, year FROM elite)
SELECT CAST(year(r.date) AS INTEGER) AS year, count(*) AS reviews,
       count(e.user_id) AS elite_reviews, count(e.user_id) / count(*) AS share
FROM current_reviews r LEFT JOIN e ON e.user_id = r.user_id AND e.year = year(r.date)
WHERE r.date IS NOT NULL GROUP BY 1
"""


def user_cohort_activity(users: DataFrame, current: DataFrame) -> DataFrame:
    """Per (joining year, review year): cohort size, active users, their reviews."""
    cohorts = users.where(F.col("member_since").isNotNull()).select("user_id", F.year("member_since").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_user_year = (current.where(F.col("date").isNotNull())
                     .groupBy("user_id", utc_year(F.col("date")).alias("year")).agg(F.count(F.lit(1)).alias("n")))
    active = (per_user_year.join(cohorts, "user_id")
              .groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("active_users"),
                                             F.sum("n").cast("long").alias("reviews")))
    return active.join(sizes, "cohort").select("cohort", "year", "cohort_size", "active_users", "reviews")


USER_COHORT_ACTIVITY_SQL = f"""
WITH {_CURRENT},
users AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY name NULLS LAST, cool NULLS LAST,
            fans NULLS LAST, funny NULLS LAST, compliment_note NULLS LAST, average_stars NULLS LAST,
            review_count NULLS LAST, member_since NULLS LAST) AS rn FROM reviewer) WHERE rn = 1),
cohorts AS (SELECT user_id, CAST(year(member_since) AS INTEGER) AS cohort FROM users WHERE member_since IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, CAST(year(r.date) AS INTEGER) AS year, s.cohort_size,
       count(DISTINCT r.user_id) AS active_users, count(*) AS reviews
FROM current_reviews r JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort)
WHERE r.date IS NOT NULL GROUP BY c.cohort, 2, s.cohort_size
"""


# Review timing

def review_gap_per_business(current: DataFrame) -> DataFrame:
    """Review count, mean and largest gap (days) between consecutive reviews.

    Gaps are found in two levels so no window holds a whole business: first
    within each (business, UTC day), then between the consecutive non-empty
    days of a business (at most one row per calendar day).
    """
    timed = current.where(F.col("date").isNotNull()).select(
        "business_id", F.unix_micros("date").alias("us"), epoch_days(F.col("date")).alias("day"))
    in_day = Window.partitionBy("business_id", "day").orderBy("us")
    days = (timed.withColumn("gap", F.col("us") - F.lag("us").over(in_day))
            .groupBy("business_id", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.min("us").alias("first"), F.max("us").alias("last"),
                 F.max("gap").alias("gap")))
    across = Window.partitionBy("business_id").orderBy("day")
    days = days.withColumn("gap", F.greatest(F.coalesce("gap", F.lit(0)),
                                             F.coalesce(F.col("first") - F.lag("last").over(across), F.lit(0))))
    per = days.groupBy("business_id").agg(F.sum("n").alias("reviews"), F.min("first").alias("first"),
                                          F.max("last").alias("last"), F.max("gap").alias("max_gap"))
    return per.where(F.col("reviews") >= 2).select(
        "business_id", F.col("reviews").cast("long").alias("reviews"),
        ((F.col("last") - F.col("first")) / F.lit(MICROS_PER_DAY) / (F.col("reviews") - 1)).alias("mean_gap_days"),
        (F.col("max_gap") / F.lit(MICROS_PER_DAY)).alias("max_gap_days"))


REVIEW_GAP_PER_BUSINESS_SQL = f"""
WITH {_CURRENT},
g AS (SELECT business_id, epoch_us(date) AS us,
             epoch_us(date) - lag(epoch_us(date)) OVER (PARTITION BY business_id ORDER BY date) AS gap
      FROM current_reviews WHERE date IS NOT NULL)
SELECT business_id, count(*) AS reviews,
       (max(us) - min(us)) / {MICROS_PER_DAY} / (count(*) - 1) AS mean_gap_days,
       max(gap) / {MICROS_PER_DAY} AS max_gap_days
FROM g GROUP BY business_id HAVING count(*) >= 2
"""


def rolling_business_rating(current: DataFrame, days: int = 90) -> DataFrame:
    """For every review: the business's review count and mean stars over
    ``[date - days, date]``, both ends included.

    The window is split at UTC day boundaries: the whole days strictly inside
    it come from per-day totals (a window over one business's days), and the
    two partial days at its ends from a window over one business-day, where
    the reviews of the day ``days`` earlier are shifted forward to line up.
    No window ever holds all reviews of a business.
    """
    rated = current.where(F.col("date").isNotNull() & F.col("stars").isNotNull()).select(
        "review_id", "business_id", "date", "stars",
        F.unix_micros("date").alias("us"), epoch_days(F.col("date")).alias("day"))
    daily = rated.groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("dn"), F.sum("stars").alias("ds"))
    inner = Window.partitionBy("business_id").orderBy("day").rangeBetween(-(days - 1), -1)
    whole_days = daily.select("business_id", "day", F.sum("dn").over(inner).alias("wn"),
                              F.sum("ds").over(inner).alias("ws"))

    now = rated.select("business_id", "day", "us", "stars", "review_id", "date", F.lit(1).alias("cur"))
    shift = days * MICROS_PER_DAY
    past = rated.select("business_id", (F.col("day") + days).alias("day"), (F.col("us") + shift).alias("us"),
                        "stars", F.lit(None).cast("string").alias("review_id"),
                        F.lit(None).cast("timestamp").alias("date"), F.lit(0).alias("cur"))
    both = now.unionByName(past)
    is_cur, is_past = F.col("cur"), F.lit(1) - F.col("cur")
    part = Window.partitionBy("business_id", "day")
    upto = part.orderBy("us").rangeBetween(Window.unboundedPreceding, 0)
    before = part.orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    edges = both.select(
        "review_id", "business_id", "date", "day", "cur",
        (F.sum(is_cur).over(upto) + F.sum(is_past).over(part)
         - F.coalesce(F.sum(is_past).over(before), F.lit(0))).alias("en"),
        (F.sum(is_cur * F.col("stars")).over(upto) + F.sum(is_past * F.col("stars")).over(part)
         - F.coalesce(F.sum(is_past * F.col("stars")).over(before), F.lit(0))).alias("es"),
    ).where(F.col("cur") == 1)
    out = edges.join(whole_days, ["business_id", "day"], "left")
    n = F.col("en") + F.coalesce("wn", F.lit(0))
    s = F.col("es") + F.coalesce("ws", F.lit(0))
    return out.select("review_id", "business_id", "date", n.cast("long").alias("rolling_reviews"),
                      (s / n).cast("double").alias("rolling_average"))


ROLLING_BUSINESS_RATING_SQL = f"""
WITH {_CURRENT}
SELECT review_id, business_id, date,
       count(*) OVER w AS rolling_reviews, avg(stars) OVER w AS rolling_average
FROM current_reviews WHERE date IS NOT NULL AND stars IS NOT NULL
WINDOW w AS (PARTITION BY business_id ORDER BY date RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW)
"""


def user_rating_bias(current: DataFrame) -> DataFrame:
    """Per user: reviews and the mean of (stars - that business's mean stars)."""
    rated = current.where(F.col("stars").isNotNull())
    means = rated.groupBy("business_id").agg(F.avg("stars").alias("bmean"))
    pairs = rated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    joined = pairs.join(means, "business_id")
    return joined.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("reviews"),
        (F.sum(F.col("s") - F.col("n") * F.col("bmean")) / F.sum("n")).alias("bias"))


USER_RATING_BIAS_SQL = f"""
WITH {_CURRENT}, rated AS (SELECT * FROM current_reviews WHERE stars IS NOT NULL),
means AS (SELECT business_id, avg(stars) AS bmean FROM rated GROUP BY business_id)
SELECT user_id, count(*) AS reviews, avg(stars - bmean) AS bias
FROM rated JOIN means USING (business_id) GROUP BY user_id
"""


# The supplied calendar

def _reviews_per_day(current: DataFrame) -> DataFrame:
    dated = current.where(F.col("date").isNotNull()).select(utc_date(F.col("date")).alias("day"), "stars")
    return _review_totals(dated, ["day"])


def holiday_review_profile(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reviews and mean stars on holidays, other workdays and other days."""
    days = calendar.groupBy(iso_date(F.col("A_DATE")).alias("day")).agg(
        F.max((F.col("IS_HOLIDAY") == "1").cast("int")).alias("holiday"),
        F.max((F.col("IS_WORKDAY") == "1").cast("int")).alias("workday"))
    day_type = (F.when(F.col("holiday") == 1, "holiday").when(F.col("workday") == 1, "workday")
                .otherwise("other"))
    typed = days.select("day", day_type.alias("day_type"))
    joined = _reviews_per_day(current).join(typed, "day")
    return joined.groupBy("day_type").agg(F.sum("n").cast("long").alias("reviews"),
                                          _mean(F.sum("stars_sum"), F.sum("rated")).alias("average_stars"))


HOLIDAY_REVIEW_PROFILE_SQL = f"""
WITH {_CURRENT},
days AS (SELECT TRY_CAST(A_DATE AS DATE) AS day,
                CASE WHEN bool_or(IS_HOLIDAY = '1') THEN 'holiday' WHEN bool_or(IS_WORKDAY = '1') THEN 'workday'
                     ELSE 'other' END AS day_type
         FROM calendar GROUP BY 1)
SELECT d.day_type, count(*) AS reviews, avg(r.stars) AS average_stars
FROM current_reviews r JOIN days d ON CAST(r.date AS DATE) = d.day
WHERE r.date IS NOT NULL GROUP BY 1
"""


def fiscal_quarter_reviews(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reviews and mean stars per fiscal (year, quarter) of the calendar."""
    quarters = calendar.select(iso_date(F.col("A_DATE")).alias("day"),
                               F.col("FISCAL_YEAR_FULL").try_cast("int").alias("fiscal_year"),
                               F.col("FISCAL_QUARTER").try_cast("int").alias("fiscal_quarter")).distinct()
    joined = _reviews_per_day(current).join(quarters, "day")
    return joined.groupBy("fiscal_year", "fiscal_quarter").agg(
        F.sum("n").cast("long").alias("reviews"), _mean(F.sum("stars_sum"), F.sum("rated")).alias("average_stars"))


FISCAL_QUARTER_REVIEWS_SQL = f"""
WITH {_CURRENT},
q AS (SELECT DISTINCT TRY_CAST(A_DATE AS DATE) AS day, TRY_CAST(FISCAL_YEAR_FULL AS INTEGER) AS fiscal_year,
             TRY_CAST(FISCAL_QUARTER AS INTEGER) AS fiscal_quarter FROM calendar)
SELECT q.fiscal_year, q.fiscal_quarter, count(*) AS reviews, avg(r.stars) AS average_stars
FROM current_reviews r JOIN q ON CAST(r.date AS DATE) = q.day
WHERE r.date IS NOT NULL GROUP BY 1, 2
"""


# Tips with reviews, listing stars, geography, monthly ratings

def tip_and_review_pairs(tip: DataFrame, current: DataFrame) -> DataFrame:
    """(business, user) pairs with both tips and current reviews."""
    tips = tip.groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("tips"), F.min(parse_utc_timestamp(F.col("date"))).alias("first_tip"))
    reviews = current.groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("date").alias("first_review"))
    return tips.join(reviews, ["business_id", "user_id"]).select(
        "business_id", "user_id", "tips", "reviews", "first_tip", "first_review")


TIP_AND_REVIEW_PAIRS_SQL = f"""
WITH {_CURRENT},
t AS (SELECT business_id, user_id, count(*) AS tips,
             min(coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%dT%H:%M:%S'))) AS first_tip
      FROM tip GROUP BY ALL),
r AS (SELECT business_id, user_id, count(*) AS reviews, min(date) AS first_review FROM current_reviews GROUP BY ALL)
SELECT business_id, user_id, tips, reviews, first_tip, first_review FROM t JOIN r USING (business_id, user_id)
"""


def rating_drift(business: DataFrame, current: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Listed stars against the mean of at least ``min_reviews`` rated current reviews."""
    listed = business.groupBy("business_id").agg(F.max("stars").alias("listed_stars"))
    rated = (current.where(F.col("stars").isNotNull()).groupBy("business_id")
             .agg(F.count(F.lit(1)).alias("rated_reviews"), F.avg("stars").alias("review_stars"))
             .where(F.col("rated_reviews") >= min_reviews))
    return listed.join(rated, "business_id").select(
        "business_id", "listed_stars", "rated_reviews", "review_stars",
        (F.col("review_stars") - F.col("listed_stars")).alias("drift"))


RATING_DRIFT_SQL = f"""
WITH {_CURRENT},
l AS (SELECT business_id, max(stars) AS listed_stars FROM business GROUP BY 1),
r AS (SELECT business_id, count(*) AS rated_reviews, avg(stars) AS review_stars
      FROM current_reviews WHERE stars IS NOT NULL GROUP BY 1 HAVING count(*) >= 5)
SELECT business_id, listed_stars, rated_reviews, review_stars, review_stars - listed_stars AS drift
FROM l JOIN r USING (business_id)
"""


def business_points(business: DataFrame) -> DataFrame:
    """Each business at its least (latitude, longitude) among rows with both."""
    located = business.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy("business_id").agg(F.min(F.struct("latitude", "longitude")).alias("p")).select(
        "business_id", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))


def geo_grid_density(business: DataFrame) -> DataFrame:
    """Businesses per 0.1-degree cell."""
    pts = business_points(business)
    return pts.groupBy(grid_cell(F.col("latitude")).alias("cell_lat"),
                       grid_cell(F.col("longitude")).alias("cell_lon")).agg(F.count(F.lit(1)).alias("businesses"))


GEO_GRID_DENSITY_SQL = """
WITH pts AS (SELECT business_id, min({'lat': latitude, 'lon': longitude}) AS p FROM business
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1)
SELECT CAST(floor(p.lat * 10) AS INTEGER) AS cell_lat, CAST(floor(p.lon * 10) AS INTEGER) AS cell_lon,
       count(*) AS businesses
FROM pts GROUP BY 1, 2
"""


def business_monthly_rating(current: DataFrame) -> DataFrame:
    """Per (business, UTC month): reviews, rated reviews and mean stars."""
    dated = current.where(F.col("date").isNotNull()).select(
        "business_id", utc_month_start(F.col("date")).alias("month"), "stars")
    return dated.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("stars").alias("rated"), F.avg("stars").alias("average_stars"))


BUSINESS_MONTHLY_RATING_SQL = f"""
WITH {_CURRENT}
SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews,
       count(stars) AS rated, avg(stars) AS average_stars
FROM current_reviews WHERE date IS NOT NULL GROUP BY 1, 2
"""


def category_monthly_trend(tokens: DataFrame, current: DataFrame) -> DataFrame:
    """Per (trimmed category, UTC month): reviews and mean stars, and their
    change against the same month a year earlier, NULL where that has no row.

    Reviews are added up per business and month before they meet categories."""
    month = utc_month_start(F.col("date")).alias("month")
    per_business = _review_totals(current.where(F.col("date").isNotNull()), ["business_id", month])
    totals = per_business.join(tokens, "business_id").groupBy("category_name", "month").agg(
        F.sum("n").alias("reviews"), _mean(F.sum("stars_sum"), F.sum("rated")).alias("average_stars"))
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("category_name").orderBy(number).rangeBetween(-12, -12)
    change = lambda c: (F.col(c) - F.first(c).over(year_before)).alias(c.replace("average_", "") + "_change")
    return totals.select("category_name", "month", "reviews", "average_stars", change("reviews"), change("average_stars"))


CATEGORY_MONTHLY_TREND_SQL = f"""
WITH {_CURRENT}, {_TOKENS},
t AS (SELECT category_name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews, avg(stars) AS average_stars
      FROM current_reviews JOIN tokens USING (business_id) WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT t.category_name, t.month, t.reviews, t.average_stars, t.reviews - p.reviews AS reviews_change,
       t.average_stars - p.average_stars AS stars_change
FROM t LEFT JOIN t p ON p.category_name = t.category_name AND p.month = CAST(t.month - INTERVAL 1 YEAR AS DATE)
"""


def also_reviewed_businesses(current: DataFrame, k: int = 5) -> DataFrame:
    """For each business the ``k`` others that most of its reviewers also
    reviewed, ties by id, with their share of its reviewers."""
    pairs = current.select("business_id", "user_id").distinct()
    reviewers = pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviewers"))
    top = most_shared(pairs.toDF("item", "set_id"), k)
    return top.join(reviewers, F.col("item") == F.col("business_id")).select(
        "business_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("other_business_id"),
        F.col("shared").alias("shared_reviewers"), (F.col("shared") / F.col("reviewers")).alias("share"))


ALSO_REVIEWED_BUSINESSES_SQL = f"""
WITH {_CURRENT},
m AS (SELECT DISTINCT business_id, user_id FROM current_reviews),
n AS (SELECT business_id, count(*) AS reviewers FROM m GROUP BY 1),
p AS (SELECT a.business_id, b.business_id AS other_business_id, count(*) AS shared_reviewers
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY shared_reviewers DESC, other_business_id) AS rank FROM p)
SELECT business_id, CAST(rank AS INTEGER) AS rank, other_business_id, shared_reviewers, shared_reviewers / reviewers AS share
FROM r JOIN n USING (business_id) WHERE rank <= 5
"""
