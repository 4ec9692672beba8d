"""Each warehouse job equals its reference SQL on the small tables and on the
copy with NULLs, repeated rows and repeated keys."""

import pytest

from reviewhouse import jobs

from oracle import desc_count_then_name, year_month

SURROGATES = {"dim_category": "category_id", "dim_category_all": "category_id", "dim_hours": "hours_id",
              "dim_location": "location_id", "dim_rating": "rating_id", "dim_checkin": "checkin_id",
              "fact_user_base": "user_rating_id"}

ORDER = {
    "reviews_per_category": desc_count_then_name,
    "reviews_per_category_all": desc_count_then_name,
    "reviews_by_date": year_month,
    "reviews_by_date_with_level": year_month,
}


def test_dense_keys_follow_the_order(spark, odd_dir):
    from reviewhouse.operators.keys import add_dense_key
    clean = jobs.clean_business(spark, odd_dir)
    rows = add_dense_key(clean, "k", ["business_id", "category_name"], num_partitions=5).select("k", "business_id").collect()
    assert [r.k for r in sorted(rows)] == list(range(1, clean.count() + 1))
    assert [r.business_id for r in sorted(rows)] == sorted(r.business_id for r in rows)
