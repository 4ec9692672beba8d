"""JSON-lines and CSV sources.

Readers declare their schema (JSON) or take every column as a string (CSV),
so no inference scan runs and one odd file cannot change the types.

CSV with quoted line breaks must be read with ``multiLine``, which makes each
file one task: such exports should arrive as many files, not one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse import schemas

CORRUPT_COLUMN = "_corrupt_record"

# CSV dialect of the exports: fields holding a comma, quote or line break are
# enclosed in double quotes with inner quotes doubled; NULL is an empty
# unquoted field and an empty string a quoted empty field.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "emptyValue": '""',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read JSON lines with a declared schema.

    Returns ``(rows, rejected)``: the well-formed rows with exactly the
    declared columns, and the malformed lines as text (column ``line``).  A malformed
    line never nulls out or drops a good one."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    raw = (spark.read.schema(with_corrupt)
           .options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN)
           .json(path))
    rows = raw.where(F.col(CORRUPT_COLUMN).isNull()).select(*schema.fieldNames())
    # Spark refuses a scan that needs only the corrupt-record column, so the
    # rejected lines carry the (usually NULL) parsed key beside their text.
    key = schema.fieldNames()[0]
    rejected = raw.where(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("line"), key)
    return rows, rejected


def read_business_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Business listings from JSON lines, nested ``hours`` kept as a struct."""
    return read_json_lines(spark, path, schemas.BUSINESS)


def load_business_json(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """The well-formed business listings of ``path``; malformed lines are
    written to the table at ``quarantine_path``, their text in column ``line``."""
    rows, rejected = read_business_json(spark, path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return rows


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; NULL fields are omitted."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def read_headed_csv(spark: SparkSession, path: str, columns: Sequence[str],
                    rename=lambda c: c) -> DataFrame:
    """Read a headed CSV export with every column as a string.

    Header names are matched to ``columns`` case-insensitively, so the order
    and case of the header do not matter; ``rename`` gives the output name."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    return raw.select(*[F.col(f"`{by_lower[c.lower()]}`").cast("string").alias(rename(c)) for c in columns])


def write_headed_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_tip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Tips from a headed CSV export: five string columns."""
    return read_headed_csv(spark, path, schemas.TIP.fieldNames())


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """The supplied calendar from a headed CSV export: 28 string columns,
    named in lower case."""
    return read_headed_csv(spark, path, schemas.CALENDAR_COLUMNS, rename=str.lower)
