"""A warehouse after a change equals a full build of the changed sources, ids aside."""

import os
import tempfile

from pyspark.sql import functions as F

from oracle import normalize
from reviewhouse.plans import changes
from reviewhouse.plans.warehouse import WAREHOUSE_TABLES, build_warehouse
from reviewhouse.session import scratch_path
from reviewhouse.sources.tables import SourceSet


def plain(warehouse, name):
    df = warehouse.read(name)
    return df.drop(*changes.SURROGATES & set(df.columns)) if name != "fact_business" else df.drop("id_rating", "id_category", "location_id", "hours_id", "id_fact_business")


def contents(warehouse):
    return {name: normalize(plain(warehouse, name).collect()) for name in WAREHOUSE_TABLES}


def files(root):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names
                  if name.endswith(".parquet") and any(f"/{table}/" in folder + "/" for table in WAREHOUSE_TABLES))


def check_keys(warehouse):
    """Every key of a fact is one of the stored dimension, and ids stay unique."""
    fact = warehouse.read("fact_business")
    for column, dimension, key in [("id_rating", "dim_rating", "rating_id"), ("id_category", "dim_category", "category_id"),
                                   ("location_id", "dim_location", "location_id"), ("hours_id", "dim_hours", "hours_id")]:
        stored = warehouse.read(dimension).select("business_id", F.col(key).alias(column))
        assert stored.select(column).distinct().count() == stored.count()
        assert fact.where(F.col(column).isNotNull()).join(stored, ["business_id", column], "left_anti").count() == 0
    assert fact.select("id_fact_business").distinct().count() == fact.count()


def stored(spark, sources):
    warehouse = changes.changeable_warehouse(spark, tempfile.mkdtemp(prefix="changed-warehouse-"))
    warehouse.BUCKET_ROWS = 1000
    build_warehouse(sources, warehouse)
    return warehouse


def test_delivery_gives_what_a_full_build_gives(spark, odd_dir):
    """Some rows of every source arrive later, among them other versions of stored keys."""
    sources = SourceSet(spark, odd_dir)
    late = {name: F.pmod(F.xxhash64(*[c for c in sources.get(name).columns if c != "hours"]), F.lit(10)) == 0 for name in changes.SOURCES}
    earlier = SourceSet(spark, tables={name: sources.get(name).where(~rule) for name, rule in late.items()})
    delivery = {name: sources.get(name).where(rule) for name, rule in late.items()}
    warehouse, full = stored(spark, earlier), stored(spark, sources)
    before = contents(warehouse)
    report = {row.table_name: row for row in changes.add_delivery(warehouse, earlier, delivery).collect()}
    after, expected = contents(warehouse), contents(full)
    for name in WAREHOUSE_TABLES:
        assert after[name] == expected[name], name
        row, common = report[name], 0
        left = {}
        for value in before[name]:
            left[value] = left.get(value, 0) + 1
        for value in after[name]:
            if left.get(value):
                left[value], common = left[value] - 1, common + 1
        assert tuple(row)[1:] == (len(before[name]), len(after[name]) - common, len(before[name]) - common, len(after[name])), name
    check_keys(warehouse)
    known = files(warehouse.root)
    again = changes.add_delivery(warehouse, earlier, delivery).collect()
    assert all(row.rows_added == row.rows_removed == 0 for row in again) and files(warehouse.root) == known


def test_erased_users_leave_no_trace(spark, sf001):
    sources = SourceSet(spark, sf001)
    users = sources.reviewer.where(F.year("member_since") == 2015).select("user_id")
    ids = {row.user_id for row in users.collect()}
    warehouse = stored(spark, sources)
    before = contents(warehouse)
    report = {row.table_name: row for row in changes.erase_users(warehouse, sources, users).collect()}
    kept = {name: changes.naming(sources.get(name), users, "left_anti") for name in changes.SOURCES if "user_id" in sources.get(name).columns}
    after, expected = contents(warehouse), contents(stored(spark, SourceSet(spark, sources.folder, tables=kept)))
    for name in WAREHOUSE_TABLES:
        assert after[name] == expected[name], name
        columns = warehouse.read(name).columns
        named = [i for i, column in enumerate(plain(warehouse, name).columns) if column in ("user_id", "friend_id")]
        assert report[name].rows_naming_users == sum(any(row[i] in ids for i in named) for row in before[name]), columns
        assert not any(row[i] in ids for i in named for row in after[name])
        assert (report[name].rows_before, report[name].rows_after) == (len(before[name]), len(after[name]))
    check_keys(warehouse)
    known = files(warehouse.root)
    again = changes.erase_users(warehouse, sources, users).collect()
    assert all(row.rows_naming_users == 0 and row.rows_before == row.rows_after for row in again) and files(warehouse.root) == known


def test_changed_buckets_are_written_once(spark):
    """Rows go from the old files to the new ones without a copy in between, and a bucket may end up empty."""
    warehouse = changes.BucketedWarehouse(spark, tempfile.mkdtemp(prefix="changed-buckets-"), {"sizes": "name"})
    warehouse.BUCKET_ROWS = 2
    table = lambda *rows: spark.createDataFrame(rows, "name string, size long")
    warehouse.write("sizes", table(*[(f"n{k}", k) for k in range(9)]))
    scratch = os.path.dirname(scratch_path(spark, "x").removeprefix("file:"))
    known, names = set(os.listdir(scratch)), [f"n{k}" for k in range(8)]
    warehouse.replace("sizes", lambda rows: rows.where(~F.col("name").isin(names)), table(("n1", 1)),
                      table(*[(name, k) for k, name in enumerate(names) if k != 1]), table(("n0", 10)))
    assert sorted(map(tuple, warehouse.read("sizes").collect())) == [("n0", 10), ("n1", 1), ("n8", 8)]
    warehouse.replace("sizes", lambda rows: rows.where("name = 'none'"), table(), table(("n0", 10), ("n1", 1), ("n8", 8)), table())
    assert warehouse.read("sizes").count() == 0
    assert set(os.listdir(scratch)) == known


def test_rows_are_matched_without_lists_of_ids(spark, monkeypatch):
    """Matching rows keep their ids and others get new ones; only tables with equal rows need all ids of each row."""
    plans = []
    monkeypatch.setattr(changes, "staged", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    old = spark.createDataFrame([(7, "a"), (8, "b"), (9, "b")], "id long, name string")
    new = spark.createDataFrame([(0, "b"), (1, "b"), (2, "c")], "id long, name string")
    found = changes.difference(old.where("id < 9"), new.where("id > 0"), "id").select("row.name", "stored", "rebuilt", "id").collect()
    assert {row.name: row.id for row in found if row.stored} == {"a": 7, "b": 8}
    assert "collect_list" not in plans[0] and "SortAggregate" not in plans[0]
    found = changes.difference(old, new, "id", repeats=True, last_id=9).select("row.name", "stored", "rebuilt", "id").collect()
    assert sorted(row.id for row in found if row.stored and row.rebuilt) == [8, 9]
    assert [row.name for row in found if row.id > 9] == ["c"]
