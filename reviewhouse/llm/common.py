"""Reading input tables and shared expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: A word is a run of characters other than the blank and the five ASCII controls from tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``; NULL is an id like any other."""
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def one_each(docs: DataFrame, kept: DataFrame, digest: Column) -> DataFrame:
    """One row of ``docs`` for each doc_id and text in ``kept``.

    The columns of ``kept`` are a doc_id and the ``digest`` of a text.  Rows of
    another text with the same doc_id go, and repeated rows come once.
    """
    kept = kept.toDF("kept_id", "kept_text").groupBy("kept_id", "kept_text").agg(F.count(F.lit(1)).alias("kept_rows"))
    same = docs["doc_id"].eqNullSafe(F.col("kept_id")) & (digest == F.col("kept_text"))
    repeated = docs.join(kept.where("kept_rows > 1"), same).dropDuplicates(["kept_id", "kept_text"])
    return docs.join(kept.where("kept_rows = 1"), same, "left_semi").unionByName(repeated.select(docs.columns))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(seed: int, *columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends only on the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))
