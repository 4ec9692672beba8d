"""Named jobs: each reads the raw sources from a folder and returns a DataFrame.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds the
eight raw sources as Parquet tables (``business.parquet`` and so on).  The
returned DataFrame is lazy; the caller decides how to materialize it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reviewhouse.plans import (
    analytics, approximate, cleaning, companions, dimensions, facts, graph, histories, models, nearby, quality, reports, text,
)
from reviewhouse.plans import warehouse
from reviewhouse.plans.warehouse import WarehouseTables
from reviewhouse.session import scratch_path
from reviewhouse.sources.warehouse import ParquetWarehouse
from reviewhouse.sources.tables import SourceSet


def _wh(spark: SparkSession, source_dir: str) -> WarehouseTables:
    return WarehouseTables(SourceSet(spark, source_dir))


# Cleaning and normalized inputs

def clean_business(spark, source_dir):
    return _wh(spark, source_dir).clean_business()


def category_tokens_trimmed(spark, source_dir):
    return _wh(spark, source_dir).category_tokens_trimmed()


def latest_review_versions(spark, source_dir):
    return _wh(spark, source_dir).current_reviews()


# Dimensions

def dim_category(spark, source_dir):
    return _wh(spark, source_dir).dim_category()


def dim_category_all(spark, source_dir):
    return _wh(spark, source_dir).dim_category_all()


def dim_hours(spark, source_dir):
    return _wh(spark, source_dir).dim_hours()


def dim_location(spark, source_dir):
    return _wh(spark, source_dir).dim_location()


def dim_rating(spark, source_dir):
    return _wh(spark, source_dir).dim_rating()


def dim_checkin(spark, source_dir):
    return _wh(spark, source_dir).dim_checkin()


def dim_tip(spark, source_dir):
    return _wh(spark, source_dir).dim_tip()


def dim_temps(spark, source_dir):
    return _wh(spark, source_dir).dim_temps()


def dim_user(spark, source_dir):
    return _wh(spark, source_dir).dim_user()


def fact_user_base(spark, source_dir):
    return _wh(spark, source_dir).fact_user_base()


def dim_friend(spark, source_dir):
    return _wh(spark, source_dir).dim_friend()


def dim_elite(spark, source_dir):
    return _wh(spark, source_dir).dim_elite()


def dim_review(spark, source_dir):
    return _wh(spark, source_dir).dim_review()


# Facts

def fact_user(spark, source_dir):
    return _wh(spark, source_dir).fact_user()


def fact_user_left(spark, source_dir):
    wh = _wh(spark, source_dir)
    return facts.fact_user_left(wh.fact_user_base(), wh.dim_review(), wh.dim_tip(), wh.dim_friend(), wh.dim_elite())


def fact_business(spark, source_dir):
    return _wh(spark, source_dir).fact_business()


def fact_business_no_fanout(spark, source_dir):
    wh = _wh(spark, source_dir)
    return facts.fact_business_no_fanout(wh.dim_rating(), wh.dim_tip(), wh.dim_review(), wh.dim_checkin())


def fact_review(spark, source_dir):
    wh = _wh(spark, source_dir)
    return facts.fact_review(wh.dim_review(), wh.dim_rating(), wh.dim_category(), wh.dim_location(), wh.dim_user(),
                             wh.dim_elite(), wh.dim_temps())


# Reports

def reviews_per_category(spark, source_dir):
    wh = _wh(spark, source_dir)
    return reports.reviews_per_category(wh.dim_category(), wh.dim_review())


def reviews_per_category_all(spark, source_dir):
    wh = _wh(spark, source_dir)
    return reports.reviews_per_category_all(wh.category_tokens_trimmed(), wh.dim_review())


def reviews_by_date(spark, source_dir):
    return reports.reviews_by_date(_wh(spark, source_dir).dim_review())


def reviews_by_date_with_level(spark, source_dir):
    return reports.reviews_by_date_with_level(_wh(spark, source_dir).dim_review())


def business_analysis(spark, source_dir):
    wh = _wh(spark, source_dir)
    return reports.business_analysis(wh.dim_category(), wh.dim_review(), wh.dim_tip(), wh.dim_checkin())


def business_analysis_cube(spark, source_dir):
    wh = _wh(spark, source_dir)
    return reports.business_analysis_cube(wh.dim_category(), wh.dim_review())


# Analytics

def city_category_stats(spark, source_dir):
    wh = _wh(spark, source_dir)
    return analytics.city_category_stats(wh.src.business, wh.category_tokens_trimmed(), wh.current_reviews())


def top_businesses_per_city(spark, source_dir):
    wh = _wh(spark, source_dir)
    return analytics.top_businesses_per_city(wh.src.business, wh.current_reviews())


def checkin_hour_of_week(spark, source_dir):
    return analytics.checkin_hour_of_week(SourceSet(spark, source_dir).checkin)


def checkin_daily_counts(spark, source_dir):
    return analytics.checkin_daily_counts(SourceSet(spark, source_dir).checkin)


def weekly_open_minutes(spark, source_dir):
    return analytics.weekly_open_minutes(SourceSet(spark, source_dir).business)


def open_at_time(spark, source_dir, weekday: str = "Saturday", time: str = "22:30"):
    return analytics.open_at_time(SourceSet(spark, source_dir).business, weekday, time)


def elite_review_share(spark, source_dir):
    wh = _wh(spark, source_dir)
    return analytics.elite_review_share(wh.current_reviews(), wh.dim_elite())


def user_cohort_activity(spark, source_dir):
    wh = _wh(spark, source_dir)
    return analytics.user_cohort_activity(wh.dim_user(), wh.current_reviews())


def review_gap_per_business(spark, source_dir):
    return analytics.review_gap_per_business(_wh(spark, source_dir).current_reviews())


def rolling_business_rating(spark, source_dir):
    return analytics.rolling_business_rating(_wh(spark, source_dir).current_reviews())


def user_rating_bias(spark, source_dir):
    return analytics.user_rating_bias(_wh(spark, source_dir).current_reviews())


def holiday_review_profile(spark, source_dir):
    wh = _wh(spark, source_dir)
    return analytics.holiday_review_profile(wh.current_reviews(), wh.src.calendar)


def fiscal_quarter_reviews(spark, source_dir):
    wh = _wh(spark, source_dir)
    return analytics.fiscal_quarter_reviews(wh.current_reviews(), wh.src.calendar)


def tip_and_review_pairs(spark, source_dir):
    wh = _wh(spark, source_dir)
    return analytics.tip_and_review_pairs(wh.src.tip, wh.current_reviews())


def rating_drift(spark, source_dir):
    wh = _wh(spark, source_dir)
    return analytics.rating_drift(wh.src.business, wh.current_reviews())


def geo_grid_density(spark, source_dir):
    return analytics.geo_grid_density(SourceSet(spark, source_dir).business)


def business_monthly_rating(spark, source_dir):
    return analytics.business_monthly_rating(_wh(spark, source_dir).current_reviews())


# Histories

def category_monthly_trend(spark, source_dir):
    wh = _wh(spark, source_dir)
    return analytics.category_monthly_trend(wh.category_tokens_trimmed(), wh.current_reviews())


def also_reviewed_businesses(spark, source_dir):
    return analytics.also_reviewed_businesses(_wh(spark, source_dir).current_reviews())


def review_version_history(spark, source_dir):
    return histories.review_version_history(SourceSet(spark, source_dir).review)


def review_context_as_posted(spark, source_dir):
    src = SourceSet(spark, source_dir)
    return histories.review_context_as_posted(src.review, src.checkin)


def friend_led_reviews(spark, source_dir):
    wh = _wh(spark, source_dir)
    return histories.friend_led_reviews(wh.dim_review(), wh.dim_friend())


def review_companions(spark, source_dir):
    return companions.review_companions(_wh(spark, source_dir).dim_review())


def user_elite_transitions(spark, source_dir):
    wh = _wh(spark, source_dir)
    return histories.user_elite_transitions(wh.dim_elite(), wh.current_reviews())


def business_activity_panel(spark, source_dir):
    wh = _wh(spark, source_dir)
    return histories.business_activity_panel(wh.current_reviews(), wh.src.tip, wh.src.checkin)


def checkin_business_hours_match(spark, source_dir):
    src = SourceSet(spark, source_dir)
    return histories.checkin_business_hours_match(src.checkin, src.business)


# Data quality

def tip_quarantine(spark, source_dir):
    """Store usable tips with typed columns apart from the others, and return the others."""
    good, aside = scratch_path(spark, "tips"), scratch_path(spark, "tip-quarantine")
    quality.split_tips(SourceSet(spark, source_dir).tip, good, aside)
    return spark.read.parquet(aside)


def business_quarantine(spark, source_dir):
    return quality.business_quarantine(SourceSet(spark, source_dir).business)


def source_quality_report(spark, source_dir):
    return quality.source_quality_report(quality.source_tables(SourceSet(spark, source_dir)))


def orphan_reviews(spark, source_dir):
    wh = _wh(spark, source_dir)
    return quality.orphan_reviews(wh.dim_review(), wh.src.business, wh.src.reviewer)


def review_count_reconcile(spark, source_dir):
    src = SourceSet(spark, source_dir)
    return quality.review_count_reconcile(src.business, src.review)


def text_width_violations(spark, source_dir):
    wh = _wh(spark, source_dir)
    return quality.text_width_violations(wh.dim_tip(), wh.dim_checkin(), wh.dim_review())


def warehouse_type_check(spark, source_dir):
    """How many values of each warehouse column its warehouse type cannot hold."""
    wh = _wh(spark, source_dir)
    return quality.type_check({name: getattr(wh, name)() for name in warehouse.WAREHOUSE_TABLES})


# Friendship graph

def friend_components(spark, source_dir):
    return graph.friend_components(SourceSet(spark, source_dir).friend)


def friend_pagerank(spark, source_dir):
    return graph.friend_pagerank(_wh(spark, source_dir).dim_friend())


def friend_triangles(spark, source_dir):
    return graph.friend_triangles(SourceSet(spark, source_dir).friend)


def friend_recommendations(spark, source_dir):
    return graph.friend_recommendations(SourceSet(spark, source_dir).friend)


def friend_degree_distribution(spark, source_dir):
    wh = _wh(spark, source_dir)
    return graph.friend_degree_distribution(wh.dim_friend(), wh.dim_user())


def two_hop_reach(spark, source_dir):
    wh = _wh(spark, source_dir)
    return graph.two_hop_reach(wh.dim_friend(), wh.dim_user())


def friend_communities(spark, source_dir):
    return graph.friend_communities(SourceSet(spark, source_dir).friend)


# Text, similarity, approximation, geography

def top_terms_per_star(spark, source_dir):
    return text.top_terms_per_star(_wh(spark, source_dir).current_reviews())


def near_duplicate_reviews(spark, source_dir):
    return text.near_duplicate_reviews(_wh(spark, source_dir).current_reviews())


def duplicate_business_candidates(spark, source_dir):
    return text.duplicate_business_candidates(SourceSet(spark, source_dir).business)


def category_cooccurrence(spark, source_dir):
    return text.category_cooccurrence(_wh(spark, source_dir).category_tokens_trimmed())


def approx_distinct_reviewers(spark, source_dir):
    return approximate.approx_distinct_reviewers(SourceSet(spark, source_dir).review)


def approx_review_length_quantiles(spark, source_dir):
    review = SourceSet(spark, source_dir).review
    lengths = review.select("review_id", "business_id", "date", F.char_length("text").alias("len"))
    return approximate.approx_review_length_quantiles(cleaning.latest_review_versions(lengths))


def approx_top_categories(spark, source_dir):
    return approximate.approx_top_categories(reviews_per_category_all(spark, source_dir))


def review_sample_by_stars(spark, source_dir, fraction: float = 0.01, seed: int = 17):
    return approximate.review_sample_by_stars(_wh(spark, source_dir).current_reviews(), fraction, seed)


def nearby_businesses(spark, source_dir):
    return nearby.nearest_neighbours(analytics.business_points(SourceSet(spark, source_dir).business))


# The whole warehouse

def warehouse_build(spark, source_dir, warehouse_root: str | None = None):
    """Build and write all 13 warehouse tables as Parquet under
    ``warehouse_root`` (default: a new folder under the checkpoint root) and
    return the stored row count of each."""
    root = warehouse_root or scratch_path(spark, "warehouse")
    return warehouse.build_warehouse(SourceSet(spark, source_dir), ParquetWarehouse(spark, root)).row_counts


def warehouse_reference_check(spark, source_dir, warehouse_root: str | None = None):
    """Build the warehouse as ``warehouse_build`` does, and count the ids in its
    stored tables that the table they refer to lacks or has several times."""
    stored = ParquetWarehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    warehouse.build_warehouse(SourceSet(spark, source_dir), stored)
    return quality.reference_check({name: stored.read(name) for name in warehouse.WAREHOUSE_TABLES})


# Models

def review_star_classifier(spark, source_dir):
    return models.review_star_classifier(_wh(spark, source_dir).current_reviews())


def user_business_recommender(spark, source_dir):
    return models.user_business_recommender(_wh(spark, source_dir).current_reviews())


def business_rating_regression(spark, source_dir):
    wh = _wh(spark, source_dir)
    return models.business_rating_regression(wh.src.business, wh.category_tokens_trimmed(), wh.current_reviews())


def review_topic_clusters(spark, source_dir):
    return models.review_topic_clusters(_wh(spark, source_dir).current_reviews())
