"""What happened over time: versions of reviews, what was known when a review was
posted, friends who came first, elite runs, gapless monthly activity, and visits
against opening hours.

Reviews are reduced to one row per user, business, month or year before they
meet anything else.  Windows run over groups that stay small as the data grows:
the versions of a review, the years of a user, the months of a business.

Each builder has its reference SQL beside it (DuckDB, over the raw sources).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.functions import hours as H
from reviewhouse.functions.text import drop_prefix
from reviewhouse.functions.time import (
    SECONDS_PER_DAY, iso_weekday, parse_utc_timestamp, utc_date, utc_month_start, utc_year,
)
from reviewhouse.operators import tiles
from reviewhouse.plans.analytics import _CHECKIN_TIMES_SQL, _CURRENT, _SCHEDULE_SQL, _mean, business_schedules, checkin_times
from reviewhouse.plans.dimensions import DIM_REVIEW_SQL, TIP_DATE_SQL
from reviewhouse.schemas import WEEKDAYS
from reviewhouse.session import staged

HISTORY_COLUMNS = ["review_id", "version", "valid_from", "valid_to", "is_current", "business_id", "user_id", "text", "funny", "stars"]


def review_version_history(review: DataFrame) -> DataFrame:
    """Every version of every review with the time span in which it was valid.

    Rows equal in review id and date are copies.  Versions follow each other by
    date, NULL first; the last one has no end.
    """
    # Dealt by review once, which serves both windows.
    dealt = review.repartition("review_id")
    copies = Window.partitionBy("review_id", "date").orderBy(F.lit(0))
    versions = dealt.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    timeline = Window.partitionBy("review_id").orderBy(F.asc_nulls_first("date"))
    return (versions.withColumn("version", F.row_number().over(timeline)).withColumn("valid_from", F.col("date"))
            .withColumn("valid_to", F.lead("date").over(timeline))
            .withColumn("is_current", F.lead(F.lit(False), 1, True).over(timeline)).select(*HISTORY_COLUMNS))


def valid_at(history: DataFrame, moment: Column) -> DataFrame:
    """The version of each review that was valid at ``moment``; reviews not yet posted are left out."""
    return history.where((F.col("valid_from") <= moment) & F.coalesce(moment < F.col("valid_to"), F.lit(True)))


REVIEW_VERSION_HISTORY_SQL = """
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, date AT TIME ZONE 'UTC' AS valid_from,
       lead(date AT TIME ZONE 'UTC') OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current, business_id, user_id, text, funny, stars
FROM (SELECT DISTINCT ON (review_id, date) * FROM review)
WINDOW w AS (PARTITION BY review_id ORDER BY date NULLS FIRST)
"""


def totals_before(events: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """``events`` with the sum of each measure over the strictly earlier events of the same ``key``, as ``before_<measure>``.

    Whole days are added up first and each day then runs on its own, so a key with a large share of all events is
    spread over as many tasks as it has days.  Events without a key are left out.
    """
    events = events.where(F.col(key).isNotNull()).withColumn("day", utc_date(F.col("at")))
    earlier_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(key, "day").agg(*[F.sum(name).alias(name) for name in measures]).select(
        key, "day", *[F.sum(name).over(earlier_days).alias(f"days_{name}") for name in measures])
    earlier = Window.partitionBy(key, "day").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    before = {f"before_{name}": F.coalesce(f"days_{name}", F.lit(0)) + F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in measures}
    return events.join(days, [key, "day"]).withColumns(before)


def review_context_as_posted(review: DataFrame, checkin: DataFrame) -> DataFrame:
    """Each review as first posted, with what was known of its business and author just before.

    A version counts from its date until the next one replaces it, so it adds to the totals at its start and takes
    itself off at its end.  Nothing dated later changes a row.  Versions without date take no part, nor do reviews
    that name no business or no user.
    """
    versions = review_version_history(review.where("date IS NOT NULL"))
    starts = F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("reviews"), (F.col("version") == 1).alias("posting"))
    ends = F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("reviews"), F.lit(False).alias("posting"))
    changes = (versions.select("review_id", "business_id", "user_id", "stars", F.inline(F.array(starts, ends))).where("at IS NOT NULL")
               .withColumn("rated", F.when(F.col("stars").isNotNull(), F.col("reviews")).otherwise(0))
               .withColumn("points", F.coalesce("stars", F.lit(0)) * F.col("reviews")))
    visits = checkin_times(checkin.select(drop_prefix(F.col("business_id")).alias("business_id"), "date")).distinct()
    visits = visits.select("business_id", F.col("ts").alias("at"), F.lit(1).alias("checkins"))

    measures = ["reviews", "rated", "points"]
    mean = _mean(F.col("before_points"), F.col("before_rated"))
    of_business = totals_before(changes.unionByName(visits, allowMissingColumns=True), "business_id", [*measures, "checkins"]).where("posting").select(
        "review_id", F.col("at").alias("posted"), "business_id", "user_id", "stars", F.col("before_reviews").alias("business_reviews"),
        mean.alias("business_stars"), F.col("before_checkins").alias("business_checkins"))
    of_user = totals_before(changes, "user_id", measures).where("posting").select(
        "review_id", F.col("before_reviews").alias("user_reviews"), mean.alias("user_stars"))
    return of_business.join(of_user, "review_id").select(
        "review_id", "posted", "business_id", "user_id", "stars", "business_reviews", "business_stars", "user_reviews", "user_stars",
        "business_checkins")


REVIEW_CONTEXT_AS_POSTED_SQL = "WITH v AS (" + REVIEW_VERSION_HISTORY_SQL.replace("FROM review)", "FROM review WHERE date IS NOT NULL)") + """),
stripped AS (SELECT substr(business_id, 3, 99) AS business_id, date FROM checkin), """ + \
    _CHECKIN_TIMES_SQL.replace("SOURCE_TABLE", "stripped") + """,
p AS (SELECT * FROM v WHERE version = 1 AND business_id IS NOT NULL AND user_id IS NOT NULL),
b AS (SELECT p.review_id, count(*) AS n, avg(v.stars) AS stars FROM p JOIN v ON v.business_id = p.business_id
        AND v.valid_from < p.valid_from AND (v.valid_to IS NULL OR v.valid_to >= p.valid_from) GROUP BY 1),
u AS (SELECT p.review_id, count(*) AS n, avg(v.stars) AS stars FROM p JOIN v ON v.user_id = p.user_id
        AND v.valid_from < p.valid_from AND (v.valid_to IS NULL OR v.valid_to >= p.valid_from) GROUP BY 1),
c AS (SELECT p.review_id, count(DISTINCT ts) AS n FROM p JOIN times t ON t.business_id = p.business_id AND t.ts < p.valid_from GROUP BY 1)
SELECT p.review_id, p.valid_from AS posted, p.business_id, p.user_id, p.stars, coalesce(b.n, 0) AS business_reviews, b.stars AS business_stars,
       coalesce(u.n, 0) AS user_reviews, u.stars AS user_stars, coalesce(c.n, 0) AS business_checkins
FROM p LEFT JOIN b USING (review_id) LEFT JOIN u USING (review_id) LEFT JOIN c USING (review_id)
"""


def _led(tile: tiles.Tile) -> Iterator[tuple[int, int]]:
    _, businesses, times = tile.second
    never = np.iinfo(np.int64).min
    own = np.full(tile.width, never)
    for user, friends, reviewed in tile.reached():
        mine = tile.direct[1][reviewed]
        if len(mine):
            own[mine] = tile.direct[2][reviewed]
            led = [businesses[theirs][times[theirs] < own[businesses[theirs]]] for theirs in friends]
            yield user, len(np.unique(np.concatenate(led)))
            own[mine] = never


def friend_led_reviews(review: DataFrame, friend: DataFrame) -> DataFrame:
    """Per user: businesses reviewed, and those that a friend had reviewed before.

    Each user's reviews of a business are reduced to the earliest time.  What friends
    reviewed is compared with the user's own businesses where both lie together, in tiles,
    since all businesses of all friends are far more rows than the reviews.
    """
    firsts = staged(review.where("date IS NOT NULL AND business_id IS NOT NULL").groupBy("user_id", "business_id")
                    .agg(F.unix_micros(F.min("date")).alias("at")), "first-reviews")
    users, businesses = tiles.numbers(firsts.select("user_id")), tiles.numbers(firsts.select("business_id"))
    own = staged(tiles.numbered(firsts, user_id=users, business_id=businesses).select("user_id", "business_id", "at"), "first-reviews")
    links = tiles.numbered(friend.where("user_id != friend_id").select("user_id", "friend_id").distinct(), user_id=users, friend_id=users)
    found = tiles.in_tiles(_led, "user_id long, led long", links.select(F.col("user_id").alias("item"), F.col("friend_id").alias("via")),
                           own.toDF("via", "other", "at"), own.toDF("item", "other", "at"))
    led = tiles.named(found.groupBy("user_id").agg(F.sum("led").alias("friend_led")), user_id=users)
    return (firsts.groupBy("user_id").agg(F.count(F.lit(1)).alias("businesses")).join(led, "user_id", "left")
            .select("user_id", "businesses", F.coalesce("friend_led", F.lit(0)).cast("long").alias("friend_led"))
            .withColumn("share", F.col("friend_led") / F.col("businesses")))


FRIEND_LED_REVIEWS_SQL = f"""
WITH firsts AS (SELECT user_id, business_id, min(date) AS first FROM ({DIM_REVIEW_SQL})
                WHERE date IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL),
led AS (SELECT u.user_id, u.business_id, EXISTS (
          SELECT 1 FROM friend f JOIN firsts o ON o.user_id = f.friend_id
          WHERE f.user_id = u.user_id AND f.friend_id <> u.user_id AND o.business_id = u.business_id AND o.first < u.first) AS led
        FROM firsts u)
SELECT user_id, count(*) AS businesses, count(*) FILTER (led) AS friend_led, count(*) FILTER (led) / count(*) AS share
FROM led GROUP BY user_id
"""


def user_elite_transitions(elite: DataFrame, current: DataFrame) -> DataFrame:
    """Each user's unbroken runs of elite years, with the reviews inside the run and outside all runs."""
    years = elite.where("year IS NOT NULL").select("user_id", "year").distinct()
    # Within a run, years and their numbers grow in step.
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("year"))
    years = years.withColumn("run", F.col("year") - place)
    written = (current.where("date IS NOT NULL").groupBy("user_id", utc_year(F.col("date")).alias("year"))
               .agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars")))
    measures = ["n", "rated", "stars"]
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    runs = years.join(written, ["user_id", "year"], "left").groupBy("user_id", "run").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).cast("int").alias("elite_years"),
        *[total(name).alias(name) for name in measures])
    everything = written.groupBy("user_id").agg(*[total(name).alias(f"all_{name}") for name in measures])
    inside = Window.partitionBy("user_id")
    outside = {name: F.coalesce(f"all_{name}", F.lit(0)) - F.sum(name).over(inside) for name in measures}
    return runs.join(everything, "user_id", "left").select(
        "user_id", "first_year", "last_year", "elite_years", F.col("n").alias("reviews_inside"),
        _mean(F.col("stars"), F.col("rated")).alias("stars_inside"), outside["n"].alias("reviews_outside"),
        _mean(outside["stars"], outside["rated"]).alias("stars_outside"))


USER_ELITE_TRANSITIONS_SQL = f"""
WITH {_CURRENT},
e AS (SELECT DISTINCT user_id, year FROM elite WHERE year IS NOT NULL),
starts AS (SELECT user_id, year AS first_year,
                  (SELECT min(l.year) FROM e l WHERE l.user_id = s.user_id AND l.year >= s.year
                   AND NOT EXISTS (SELECT 1 FROM e n WHERE n.user_id = l.user_id AND n.year = l.year + 1)) AS last_year
           FROM e s WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.user_id = s.user_id AND p.year = s.year - 1)),
r AS (SELECT c.user_id, year(c.date) AS year, c.stars, e.user_id IS NOT NULL AS inside
      FROM current_reviews c LEFT JOIN e ON e.user_id = c.user_id AND e.year = year(c.date) WHERE c.date IS NOT NULL)
SELECT s.user_id, s.first_year, s.last_year, CAST(s.last_year - s.first_year + 1 AS INTEGER) AS elite_years,
       (SELECT count(*) FROM r WHERE r.user_id = s.user_id AND r.year BETWEEN s.first_year AND s.last_year) AS reviews_inside,
       (SELECT avg(stars) FROM r WHERE r.user_id = s.user_id AND r.year BETWEEN s.first_year AND s.last_year) AS stars_inside,
       (SELECT count(*) FROM r WHERE r.user_id = s.user_id AND NOT inside) AS reviews_outside,
       (SELECT avg(stars) FROM r WHERE r.user_id = s.user_id AND NOT inside) AS stars_outside
FROM starts s
"""

PANEL_COUNTS = ["reviews", "tips", "checkins", "rated", "stars"]


def business_activity_panel(current: DataFrame, tip: DataFrame, checkin: DataFrame) -> DataFrame:
    """Reviews, tips and check-ins of each business for every month from its
    first to its last, with running totals over months without any."""
    def monthly(df: DataFrame, month: Column, **counts: Column) -> DataFrame:
        found = df.groupBy("business_id", month.alias("month")).agg(*[column.alias(name) for name, column in counts.items()])
        return found.select("business_id", "month", *[F.col(name) if name in counts else F.lit(0).cast("long").alias(name) for name in PANEL_COUNTS])

    one = F.count(F.lit(1))
    reviews = monthly(current.where("date IS NOT NULL"), utc_month_start(F.col("date")), reviews=one, rated=F.count("stars"),
                      stars=F.coalesce(F.sum("stars"), F.lit(0)))
    tips = tip.distinct().withColumn("ts", parse_utc_timestamp(F.col("date"))).where("ts IS NOT NULL")
    visits = checkin_times(checkin.select(drop_prefix(F.col("business_id")).alias("business_id"), "date")).distinct()
    known = (reviews.unionByName(monthly(tips, utc_month_start(F.col("ts")), tips=one))
             .unionByName(monthly(visits, utc_month_start(F.col("ts")), checkins=one)))
    panel = known.groupBy("business_id", "month").agg(*[F.sum(name).alias(name) for name in PANEL_COUNTS])
    by_month = Window.partitionBy("business_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    active = panel.select("*", F.lead("month").over(by_month).alias("next"), F.sum("reviews").over(so_far).alias("reviews_to_date"),
                          _mean(F.sum("stars").over(so_far), F.sum("rated").over(so_far)).alias("average_stars_to_date"))
    # Months without any follow the last active one and repeat its running totals, so they are never grouped or shuffled.
    last = F.coalesce(F.add_months("next", -1), "month")
    every = active.select("*", F.posexplode(F.sequence("month", last, F.expr("INTERVAL 1 MONTH"))).alias("gap", "each"))
    own = F.col("gap") == 0
    return every.select("business_id", F.col("each").alias("month"), *[F.when(own, F.col(name)).otherwise(0).alias(name) for name in ("reviews", "tips", "checkins")],
                        F.when(own, _mean(F.col("stars"), F.col("rated"))).alias("average_stars"), "reviews_to_date", "average_stars_to_date")


BUSINESS_ACTIVITY_PANEL_SQL = "WITH " + _CURRENT + """,
stripped AS (SELECT substr(business_id, 3, 99) AS business_id, date FROM checkin), """ + \
    _CHECKIN_TIMES_SQL.replace("SOURCE_TABLE", "stripped") + f""",
acts AS (SELECT business_id, date_trunc('month', date) AS month, 'r' AS kind, stars FROM current_reviews WHERE date IS NOT NULL
         UNION ALL SELECT business_id, date_trunc('month', {TIP_DATE_SQL}), 't', NULL FROM (SELECT DISTINCT * FROM tip) WHERE {TIP_DATE_SQL} IS NOT NULL
         UNION ALL SELECT business_id, date_trunc('month', ts), 'c', NULL FROM (SELECT DISTINCT * FROM times) WHERE ts IS NOT NULL),
months AS (SELECT business_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM acts GROUP BY business_id)
SELECT m.business_id, CAST(m.month AS DATE) AS month, count(a.kind) FILTER (a.kind = 'r' AND a.month = m.month) AS reviews,
       count(a.kind) FILTER (a.kind = 't' AND a.month = m.month) AS tips, count(a.kind) FILTER (a.kind = 'c' AND a.month = m.month) AS checkins,
       avg(a.stars) FILTER (a.month = m.month) AS average_stars, count(a.kind) FILTER (a.kind = 'r') AS reviews_to_date,
       avg(a.stars) AS average_stars_to_date
FROM months m JOIN acts a ON a.business_id IS NOT DISTINCT FROM m.business_id AND a.month <= m.month GROUP BY ALL
"""


def checkin_business_hours_match(checkin: DataFrame, business: DataFrame) -> DataFrame:
    """Share of each business's check-ins that fall inside its listed hours.

    Hours open and close on whole minutes, so check-ins are first counted per
    minute of the week; a business has at most 10,080 of those.
    """
    times = checkin_times(checkin.select(drop_prefix(F.col("business_id")).alias("business_id"), "date")).distinct()
    minute = F.floor(F.pmod(F.unix_seconds("ts"), F.lit(SECONDS_PER_DAY)) / 60).cast("int")
    counts = (times.groupBy("business_id", iso_weekday(utc_date(F.col("ts"))).alias("weekday"), minute.alias("minute"))
              .agg(F.count(F.lit(1)).alias("n")))
    spans = F.array(*[F.struct(H.open_minute(day).alias("open"), H.close_minute(day).alias("close"), H.wraps(day).alias("wraps"))
                      for day in map(F.col, WEEKDAYS)])
    schedules = business_schedules(business).select("business_id", spans.alias("spans"))
    today, before, at = F.get("spans", F.col("weekday") - 1), F.get("spans", (F.col("weekday") + 5) % 7), F.col("minute")
    inside = (F.coalesce((today["open"] <= at) & (today["wraps"] | (at < today["close"])), F.lit(False))
              | F.coalesce(before["wraps"] & (at < before["close"]), F.lit(False)))
    return (counts.join(schedules, "business_id").groupBy("business_id")
            .agg(F.sum("n").alias("checkins"), F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("inside_hours"))
            .withColumn("share", F.col("inside_hours") / F.col("checkins")))


def _minute_sql(day: str, hour: int) -> str:
    part = lambda group: f"CAST(nullif(regexp_extract({day}, '{H.DAY_HOURS_PATTERN}', {group}), '') AS INTEGER)"
    return f"({part(hour)} * 60 + {part(hour + 1)})"


CHECKIN_BUSINESS_HOURS_MATCH_SQL = "WITH stripped AS (SELECT substr(business_id, 3, 99) AS business_id, date FROM checkin), " + \
    _CHECKIN_TIMES_SQL.replace("SOURCE_TABLE", "stripped") + f", {_SCHEDULE_SQL}, " + "spans AS (" + " UNION ALL ".join(
        f"SELECT business_id, {number} AS day, {_minute_sql(day, 1)} AS opens, {_minute_sql(day, 3)} AS closes FROM schedule"
        for number, day in enumerate(WEEKDAYS, 1)) + """),
visits AS (SELECT DISTINCT business_id, ts, isodow(ts) AS day, hour(ts) * 60 + minute(ts) AS clock FROM times WHERE ts IS NOT NULL)
SELECT v.business_id, count(*) AS checkins, count(*) FILTER (inside) AS inside_hours, count(*) FILTER (inside) / count(*) AS share
FROM (SELECT v.business_id, coalesce(t.opens <= clock AND (clock < t.closes OR t.closes <= t.opens), false)
             OR coalesce(y.closes <= y.opens AND clock < y.closes, false) AS inside
      FROM visits v JOIN spans t ON t.business_id = v.business_id AND t.day = v.day
           JOIN spans y ON y.business_id = v.business_id AND y.day = (v.day + 5) % 7 + 1) v
GROUP BY v.business_id
"""
