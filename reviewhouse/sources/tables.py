"""Reading the eight raw sources from a folder of Parquet tables.

``SourceSet`` hands out lazily built DataFrames, one per source, each read
with its declared schema.  Nothing is scanned until a job runs an action, and
Catalyst prunes every scan to the columns the job actually uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewhouse import schemas


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read source ``name`` from ``folder/<name>.<fmt>`` with its declared schema."""
    schema = schemas.SOURCES[name]
    path = os.path.join(folder, f"{name}.{fmt}")
    return spark.read.schema(schema).format(fmt).load(path)


class SourceSet:
    """The eight raw sources found in one folder, or given as ``tables``."""

    def __init__(self, spark: SparkSession, folder: str = "", fmt: str = "parquet", tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.tables = dict(tables or {})

    def get(self, name: str) -> DataFrame:
        if name not in self.tables:
            self.tables[name] = read_source(self.spark, self.folder, name, self.fmt)
        return self.tables[name]

    @property
    def business(self) -> DataFrame:
        return self.get("business")

    @property
    def review(self) -> DataFrame:
        return self.get("review")

    @property
    def reviewer(self) -> DataFrame:
        return self.get("reviewer")

    @property
    def tip(self) -> DataFrame:
        return self.get("tip")

    @property
    def checkin(self) -> DataFrame:
        return self.get("checkin")

    @property
    def friend(self) -> DataFrame:
        return self.get("friend")

    @property
    def elite(self) -> DataFrame:
        return self.get("elite")

    @property
    def calendar(self) -> DataFrame:
        return self.get("calendar")
