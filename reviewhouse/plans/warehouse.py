"""Building the whole warehouse.

``WarehouseTables`` builds each warehouse table lazily from one set of
sources, once.  ``build_warehouse`` stages the 11 dimensions and builds the two
facts from the *staged* ones, so every surrogate key a fact carries is one the
dimension table holds.  It then checks every column's type, writes all tables,
registers them as SQL views, and produces the two reports.

Every write is an overwrite and every table is a pure function of the
sources, so a run stopped at any point is repaired by running again: the
rerun replaces partly written or stale tables with exactly the rows an
uninterrupted run writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewhouse.plans import cleaning, dimensions, facts, quality, reports
from reviewhouse.session import staged
from reviewhouse.sources.tables import SourceSet
from reviewhouse.sources.warehouse import conform_types


class WarehouseTables:
    """Lazily built warehouse tables over one set of sources.

    Each table is built once per instance, so a job that needs several of
    them (the facts, the reports) shares one plan for each dimension.
    """

    def __init__(self, sources: SourceSet):
        self.src = sources
        self._tables: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    def clean_business(self):
        return self._get("clean_business", lambda: cleaning.clean_business(self.src.business))

    def dim_category(self):
        return self._get("dim_category", lambda: dimensions.dim_category(self.clean_business()))

    def dim_category_all(self):
        return self._get("dim_category_all", lambda: dimensions.dim_category_all(self.clean_business()))

    def dim_hours(self):
        return self._get("dim_hours", lambda: dimensions.dim_hours(self.clean_business()))

    def dim_location(self):
        return self._get("dim_location", lambda: dimensions.dim_location(self.clean_business()))

    def dim_rating(self):
        return self._get("dim_rating", lambda: dimensions.dim_rating(self.clean_business()))

    def dim_checkin(self):
        return self._get("dim_checkin", lambda: dimensions.dim_checkin(self.src.checkin))

    def dim_tip(self):
        return self._get("dim_tip", lambda: dimensions.dim_tip(self.src.tip))

    def dim_temps(self):
        return self._get("dim_temps", lambda: dimensions.dim_temps(self.src.calendar))

    def dim_user(self):
        return self._get("dim_user", lambda: dimensions.dim_user(self.src.reviewer))

    def fact_user_base(self):
        return self._get("fact_user_base", lambda: dimensions.fact_user_base(self.src.reviewer))

    def dim_friend(self):
        return self._get("dim_friend", lambda: dimensions.dim_friend(self.src.friend))

    def dim_elite(self):
        return self._get("dim_elite", lambda: dimensions.dim_elite(self.src.elite))

    def dim_review(self):
        return self._get("dim_review", lambda: dimensions.dim_review(self.src.review))

    def category_tokens_trimmed(self):
        return self._get("category_tokens_trimmed", lambda: cleaning.category_tokens_trimmed(self.src.business))

    def current_reviews(self):
        return self._get("current_reviews", lambda: cleaning.latest_review_versions(self.src.review))

    def fact_user(self):
        return self._get("fact_user", lambda: facts.fact_user(
            self.fact_user_base(), self.dim_review(), self.dim_tip(), self.dim_friend(), self.dim_elite()))

    def fact_business(self):
        return self._get("fact_business", lambda: facts.fact_business(
            self.dim_rating(), self.dim_category(), self.dim_tip(), self.dim_location(), self.dim_review(),
            self.dim_checkin(), self.dim_hours(), self.dim_temps()))



DIMENSION_TABLES = ["dim_rating", "dim_category", "dim_hours", "dim_location", "dim_checkin", "dim_tip",
                    "dim_temps", "dim_friend", "dim_elite", "dim_review", "dim_user"]
FACT_TABLES = ["fact_user", "fact_business"]
WAREHOUSE_TABLES = DIMENSION_TABLES + FACT_TABLES
#: In the order in which the fact's builder takes them.
BUSINESS_FACT_INPUTS = ["dim_rating", "dim_category", "dim_tip", "dim_location", "dim_review", "dim_checkin", "dim_hours", "dim_temps"]


@dataclass
class WarehouseRun:
    row_counts: DataFrame
    reviews_per_category: DataFrame
    reviews_by_date: DataFrame


def build_warehouse(sources: SourceSet, sink) -> WarehouseRun:
    """Write all 13 warehouse tables to ``sink`` by overwrite and return the
    stored row counts and the two reports (computed from the stored tables).

    Every table is built once into a staged copy.  Before the first write, all
    columns are checked against their warehouse types; the sink gets the
    result, the list of texts that are too wide, and both reports."""
    spark = sources.spark
    tables = WarehouseTables(sources)
    # Four dimensions are cut from the cleaned listings: keep that scan in
    # memory (spilling to disk) until they are staged.
    shared = tables.clean_business().persist()
    try:
        built = {name: staged(getattr(tables, name)(), name) for name in DIMENSION_TABLES}
    finally:
        shared.unpersist()
    fitted = {name: conform_types(df) for name, df in built.items()}
    built["fact_user"] = staged(facts.fact_user(conform_types(tables.fact_user_base()), fitted["dim_review"], fitted["dim_tip"],
                                                fitted["dim_friend"], fitted["dim_elite"]), "fact_user")
    built["fact_business"] = staged(facts.fact_business(*[fitted[name] for name in BUSINESS_FACT_INPUTS]), "fact_business")

    check = staged(quality.type_check(built), "type-check")
    sink.write("warehouse_type_check", check)
    sink.write("text_width_violations", quality.text_width_violations(built["dim_tip"], built["dim_checkin"], built["dim_review"]))
    for name in WAREHOUSE_TABLES:
        sink.write(name, conform_types(built[name]))
    stored = {name: sink.read(name) for name in WAREHOUSE_TABLES}
    for name, df in stored.items():
        df.createOrReplaceTempView(name)
    counts = [(name, stored[name].count()) for name in WAREHOUSE_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return WarehouseRun(spark.createDataFrame(counts, schema), *write_reports(sink))


def write_reports(sink) -> tuple[DataFrame, DataFrame]:
    """Store reviews per category and reviews by date, computed from the stored tables."""
    found = (reports.reviews_per_category(sink.read("dim_category"), sink.read("dim_review")),
             reports.reviews_by_date(sink.read("dim_review")))
    for name, report in zip(("reviews_per_category", "reviews_by_date"), found):
        sink.write(name, report)
    return found
