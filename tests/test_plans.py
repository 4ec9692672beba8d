"""Physical-plan shape of key jobs: survivors are chosen before the shuffle,
reviews are pre-aggregated before joins, scans read only the needed columns,
and filters reach the Parquet scan."""

from reviewhouse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_dedup_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.dim_review(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "funny" not in scan.split("ReadSchema:")[1]


def test_reviews_are_counted_per_business_before_meeting_categories(spark, sf001):
    plan = _plan(jobs.reviews_per_category(spark, sf001))
    assert "partial_count" in plan


def test_coordinate_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.geo_grid_density(spark, sf001))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "categories" not in scan.split("ReadSchema:")[1]


def test_top_k_per_city_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_businesses_per_city(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_months_without_activity_are_neither_grouped_nor_shuffled(spark, sf001):
    plan = _plan(jobs.business_activity_panel(spark, sf001))
    assert plan.index("sequence(month") < min(plan.index("Exchange"), plan.index("Aggregate"))


def test_words_of_reviews_are_counted_before_topics_are_learned(spark, sf001):
    plan = _plan(jobs.review_topic_clusters(spark, sf001))
    schemas = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line]
    assert schemas and not any("text:" in schema for schema in schemas)
