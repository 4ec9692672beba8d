"""Carrying changed source rows into a stored warehouse.

A change names the source rows that are new or gone.  Each dimension keeps one
choice among the source rows of a key, so only the keys of those rows can
change: their rows are built again from the sources and compared with the
stored ones.  Facts follow in the same way, for the users and businesses that
the change touches.  What is equal stays as it is, with its surrogate ids, and
only the difference is written.

Which keys are affected depends on the sources alone.  A change that was stopped
halfway is completed by applying it again, and applying one again that is
complete writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.text import cut, drop_prefix
from reviewhouse.functions.time import iso_date
from reviewhouse.plans import cleaning, dimensions, facts
from reviewhouse.plans.warehouse import BUSINESS_FACT_INPUTS, WAREHOUSE_TABLES, write_reports
from reviewhouse.session import staged
from reviewhouse.sources.tables import SourceSet
from reviewhouse.sources.warehouse import BucketedWarehouse, conform_types


@dataclass(frozen=True)
class Dimension:
    """How a dimension's rows follow from a source: those of one ``key`` depend on the source rows of that key alone.

    With ``repeats``, rows may be equal but for their ``surrogate`` ids.
    """

    source: str
    key: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    surrogate: str | None = None
    repeats: bool = False


def _listing(build: Callable[[DataFrame], DataFrame], surrogate: str, repeats: bool = False) -> Dimension:
    return Dimension("business", ("business_id",), lambda business: build(cleaning.clean_business(business)), surrogate, repeats)


DIMENSIONS = {
    "dim_rating": _listing(dimensions.dim_rating, "rating_id", repeats=True),
    "dim_category": _listing(dimensions.dim_category, "category_id"),
    "dim_hours": _listing(dimensions.dim_hours, "hours_id"),
    "dim_location": _listing(dimensions.dim_location, "location_id"),
    "dim_checkin": Dimension("checkin", ("business_id",), dimensions.dim_checkin, "checkin_id"),
    "dim_tip": Dimension("tip", ("business_id", "user_id"), dimensions.dim_tip),
    "dim_temps": Dimension("calendar", ("a_date",), dimensions.dim_temps),
    "dim_friend": Dimension("friend", ("friend_id", "user_id"), dimensions.dim_friend),
    "dim_elite": Dimension("elite", ("user_id", "year"), dimensions.dim_elite),
    "dim_review": Dimension("review", ("review_id",), dimensions.dim_review),
    "dim_user": Dimension("reviewer", ("user_id",), dimensions.dim_user),
}
#: Sources in the order of their dimensions.
SOURCES = list(dict.fromkeys(dimension.source for dimension in DIMENSIONS.values()))
#: Ids without a meaning of their own; a full build may assign them otherwise.
SURROGATES = {"rating_id", "category_id", "hours_id", "location_id", "checkin_id", "id_rating", "id_category", "id_fact_business"}

BUCKET_BY = {name: "business_id" for name in ("dim_rating", "dim_category", "dim_hours", "dim_location", "dim_checkin", "fact_business")} | {
    name: "user_id" for name in ("dim_tip", "dim_friend", "dim_elite", "dim_review", "dim_user", "fact_user")} | {"dim_temps": "a_date"}


def changeable_warehouse(spark, root: str) -> BucketedWarehouse:
    """A warehouse under ``root`` whose tables take changes in part."""
    return BucketedWarehouse(spark, root, BUCKET_BY)


def _source_key(source: str, name: str) -> Column:
    if source == "checkin" and name == "business_id":
        return drop_prefix(F.col(name), dimensions.CHECKIN_PREFIX_CHARS)
    return F.col(name)


def among(df: DataFrame, keys: DataFrame, columns: Sequence[Column], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``columns`` are (or with ``left_anti`` are not) a row of ``keys``; NULL is a value like any other."""
    named = keys.toDF(*[f"key_{k}" for k in range(len(columns))])
    return df.join(named, reduce(Column.__and__, [column.eqNullSafe(F.col(f"key_{k}")) for k, column in enumerate(columns)]), how)


def difference(old: DataFrame, new: DataFrame, surrogate: str | None, repeats: bool = False, last_id: int = 0) -> DataFrame:
    """(row, stored, rebuilt) and the ``surrogate`` id: which rows ``old`` and ``new`` have, ids aside.

    Repeated rows get numbers, so that as many of them match as both sides have.  Both sides are grouped together, so
    each row is sent once.  Matching rows keep their ids, others get new ones above ``last_id``.  Only with ``repeats``
    are all ids of equal rows listed: a list for each row costs far more than the least id.
    """
    values = [name for name in old.columns if name != surrogate]
    known = F.col(surrogate) if surrogate else F.lit(None)
    sides = old.select(*values, F.lit(True).alias("was"), known.alias("id")).unionByName(
        new.select(*values, F.lit(False).alias("was"), F.lit(None).alias("id")))
    ids = [(F.collect_list("id") if repeats else F.array(F.min("id"))).alias("ids")] if surrogate else []
    found = sides.groupBy(*values).agg(F.count_if("was").alias("before"), F.count_if(~F.col("was")).alias("after"), *ids)
    copies = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("before", "after").cast("int"))))
    new_id = F.monotonically_increasing_id() + last_id + 1
    own = [F.coalesce(F.get("ids", F.col("copy") - 1), new_id).alias(surrogate)] if surrogate else []
    return staged(copies.select(F.struct(*values, "copy").alias("row"), F.when(F.col("copy") <= F.col("before"), True).alias("stored"),
                                F.when(F.col("copy") <= F.col("after"), True).alias("rebuilt"), *own), "difference")


def _apply(warehouse: BucketedWarehouse, name: str, keys: DataFrame, columns: Sequence[str], new: DataFrame,
           surrogate: str | None, repeats: bool = False, renumbered: bool = False) -> tuple[int, int, int, int]:
    """Bring the stored rows of ``keys`` to ``new``.  Returns rows before, added, removed and after.

    With ``renumbered``, ids of other tables in these rows may have changed; rows that differ in nothing else do not
    count as added and removed.
    """
    stored = warehouse.read(name)
    columns = [F.col(column) for column in columns]
    before, last_id = stored.agg(F.count(F.lit(1)), F.max(surrogate) if surrogate else F.lit(0)).first()
    found = difference(among(stored, keys, columns), conform_types(new), surrogate, repeats, last_id or 0)
    gone, more = found.agg(F.count_if(F.col("rebuilt").isNull()), F.count_if(F.col("stored").isNull())).first()
    same = 0
    if gone or more:
        ids = [surrogate] if surrogate else []
        part = lambda rule: found.where(rule).select("row.*", *ids).select(stored.columns)
        removed, added = part("rebuilt IS NULL"), part("stored IS NULL")
        plain = [column for column in stored.columns if column not in SURROGATES]
        if gone and more and renumbered:
            same = gone - removed.select(plain).exceptAll(added.select(plain)).count()
        warehouse.replace(name, lambda rows: among(rows, keys, columns, "left_anti"), part("stored AND rebuilt"), removed, added)
    return before, more - same, gone - same, before - gone + more


def _short_texts(source: str, df: DataFrame) -> DataFrame:
    """Reviews with as much text as the warehouse keeps, so that joins need not send the rest."""
    return df.withColumn("text", cut(F.col("text"), dimensions.REVIEW_TEXT_CHARS)) if source == "review" else df


def apply_change(warehouse: BucketedWarehouse, changed: dict[str, DataFrame], after: SourceSet) -> DataFrame:
    """Bring a stored warehouse to what a full build of ``after`` gives, ids aside.

    ``changed`` has, by source, the rows that ``after`` has and the warehouse
    did not know, and those that are no longer in it.  Returns one row for each
    table: (table_name, rows_before, rows_added, rows_removed, rows_after).
    """
    spark = after.spark
    report, users, businesses = {}, [], []
    for source in [source for source in SOURCES if source in changed]:
        own = {name: dimension for name, dimension in DIMENSIONS.items() if dimension.source == source}
        key = next(iter(own.values())).key
        columns = [_source_key(source, name) for name in key]
        keys = staged(changed[source].select(*[column.alias(name) for column, name in zip(columns, key)]).distinct(), "changed-keys")
        rows = among(_short_texts(source, after.get(source)), keys, columns)
        for name, dimension in own.items():
            report[name] = _apply(warehouse, name, keys, key, dimension.build(rows), dimension.surrogate, dimension.repeats)
        # Versions of a changed row may name others than the row itself.
        for ids, column in ((users, "user_id"), (businesses, "business_id")):
            if column in after.get(source).columns:
                ids += [df.select(_source_key(source, column).alias(column)) for df in (changed[source], rows)]
    if "calendar" in changed:
        dates = changed["calendar"].select(iso_date(F.col("a_date")).alias("a_date")).distinct()
        businesses.append(warehouse.read("dim_review").join(dates, "a_date", "left_semi").select("business_id"))

    def rebuilt(name: str, ids: list[DataFrame], column: str, build: Callable[[Callable[[str], DataFrame]], DataFrame], surrogate: str | None,
                renumbered: bool = False):
        if ids:
            keys = staged(reduce(DataFrame.unionByName, ids).distinct(), "changed-keys")
            stored = lambda table: among(warehouse.read(table), keys, [F.col(column)]) if table != "dim_temps" else warehouse.read(table)
            report[name] = _apply(warehouse, name, keys, [column], build(stored), surrogate, renumbered=renumbered)

    rebuilt("fact_user", users, "user_id",
            lambda stored: facts.fact_user(*map(stored, ("dim_user", "dim_review", "dim_tip", "dim_friend", "dim_elite"))), None)
    rebuilt("fact_business", businesses, "business_id",
            lambda stored: facts.fact_business(*map(stored, BUSINESS_FACT_INPUTS)), "id_fact_business", renumbered="business" in changed)
    write_reports(warehouse)
    rows = []
    for name in WAREHOUSE_TABLES:
        if name not in report:
            count = warehouse.read(name).count()
            report[name] = count, 0, 0, count
        rows.append((name, *report[name]))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_added long, rows_removed long, rows_after long")


def add_delivery(warehouse: BucketedWarehouse, earlier: SourceSet, delivery: dict[str, DataFrame]) -> DataFrame:
    """Bring the warehouse of the ``earlier`` sources up to date with the rows of a new delivery."""
    after = {name: earlier.get(name).unionByName(rows) for name, rows in delivery.items()}
    return apply_change(warehouse, delivery, SourceSet(earlier.spark, earlier.folder, earlier.fmt, earlier.tables | after))


def naming(df: DataFrame, users: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows that hold one of ``users`` (user_id) in user_id or friend_id, or with ``left_anti`` those that do not."""
    ids = users.select(F.col("user_id").alias("wanted")).where("wanted IS NOT NULL").distinct()
    columns = [name for name in ("user_id", "friend_id") if name in df.columns]
    if how == "left_anti":
        return reduce(lambda rows, name: rows.join(ids, F.col(name) == F.col("wanted"), how), columns, df)
    if len(columns) == 1:
        return df.join(ids, F.col(columns[0]) == F.col("wanted"), how)
    # Rows that name two of them come once.
    first = df.join(ids, F.col(columns[0]) == F.col("wanted"), "left_semi")
    rest = df.join(ids, F.col(columns[0]) == F.col("wanted"), "left_anti")
    return first.unionByName(rest.join(ids, F.col(columns[1]) == F.col("wanted"), "left_semi"))


def erase_users(warehouse: BucketedWarehouse, sources: SourceSet, users: DataFrame) -> DataFrame:
    """Remove ``users`` (user_id) from every table of the warehouse that was
    built from ``sources``, and correct all figures that they contributed to.

    Rows are found in the stored tables as well as in the sources, so a user is
    also erased if the sources no longer have all of their rows.  Returns one
    row for each table: (table_name, rows_before, rows_naming_users, rows_after).
    """
    users = staged(users.select("user_id").distinct(), "erased-users")
    changed, after, named = {}, {}, {}
    for name, dimension in DIMENSIONS.items():
        source = _short_texts(dimension.source, sources.get(dimension.source))
        if "user_id" in source.columns:
            stored = staged(naming(warehouse.read(name), users), "stored-rows-naming-users")
            named[name] = stored.count()
            ids = [column for column in source.columns if column in (*dimension.key, "user_id", "business_id")]
            changed[dimension.source] = staged(naming(source, users).select(ids).unionByName(stored.select(ids)), "rows-naming-users")
            after[dimension.source] = naming(source, users, "left_anti")
    named["fact_user"] = naming(warehouse.read("fact_user"), users).count()
    report = apply_change(warehouse, changed, SourceSet(sources.spark, sources.folder, sources.fmt, sources.tables | after))
    counts = sources.spark.createDataFrame([(name, named.get(name, 0)) for name in WAREHOUSE_TABLES], "table_name string, rows_naming_users long")
    return report.join(F.broadcast(counts), "table_name").select("table_name", "rows_before", "rows_naming_users", "rows_after")
