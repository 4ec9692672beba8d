"""The whole-warehouse build: 13 tables with the rows each job defines, and
every surrogate key in a fact present in its stored dimension."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse import jobs
from reviewhouse.plans.warehouse import WAREHOUSE_TABLES


def test_build_counts_and_foreign_keys(spark, sf001):
    root = tempfile.mkdtemp(prefix="warehouse-test-")
    counts = {r.table_name: r.row_count for r in jobs.warehouse_build(spark, sf001, root).collect()}
    assert list(counts) == WAREHOUSE_TABLES
    for name in WAREHOUSE_TABLES:
        assert counts[name] == getattr(jobs, name)(spark, sf001).count(), name
    def read(name):
        return spark.read.parquet(f"{root}/{name}")

    fact = read("fact_business")
    for fk, dim, key in [("id_rating", "dim_rating", "rating_id"), ("id_category", "dim_category", "category_id"),
                         ("location_id", "dim_location", "location_id"), ("hours_id", "dim_hours", "hours_id")]:
        keys = fact.select(fk).where(f"{fk} IS NOT NULL").distinct()
        stored = read(dim).select(F.col(key).alias(fk))
        assert keys.join(stored, fk, "left_anti").count() == 0, fk
    assert fact.select("id_fact_business").distinct().count() == counts["fact_business"]
    users = read("fact_user").select("user_id")
    assert users.join(read("dim_review").select("user_id").distinct(), "user_id", "left_anti").count() == 0
    for name in WAREHOUSE_TABLES:
        for field in read(name).schema.fields:
            assert not isinstance(field.dataType, (T.DoubleType, T.FloatType)), (name, field)
            if isinstance(field.dataType, T.DecimalType):
                assert (field.dataType.precision, field.dataType.scale) == (19, 4), (name, field)
    for name in ("reviews_per_category", "reviews_by_date", "text_width_violations"):
        assert sorted(read(name).collect(), key=str) == sorted(getattr(jobs, name)(spark, sf001).collect(), key=str), name
    assert spark.sql("SELECT count(*) FROM dim_review").collect()[0][0] == counts["dim_review"]


def test_surrogate_references_are_whole(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in jobs.warehouse_reference_check(spark, sf001).collect()}
    for column in ("id_rating", "id_category", "location_id", "hours_id"):
        row = rows["fact_business", column]
        assert row.filled > 0 and (row.missing, row.ambiguous) == (0, 0), row
    users = jobs.dim_user(spark, sf001)
    strangers = jobs.dim_review(spark, sf001).join(users, "user_id", "left_anti").count()
    assert rows["dim_review", "user_id"].missing == strangers > 0
