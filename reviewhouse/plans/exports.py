"""Everything the sources hold about a user, as one document each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_FIELDS = ["name", "cool", "fans", "funny", "compliment_note", "average_stars", "review_count", "member_since"]
REVIEW_FIELDS = ["review_id", "business_id", "date", "text", "funny", "stars"]
TIP_FIELDS = ["business_id", "text", "date", "compliment_count"]
#: Keeps microseconds, which Spark's own JSON format drops.
JSON_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def user_documents(requested: DataFrame, reviewer: DataFrame, review: DataFrame, tip: DataFrame,
                   friend: DataFrame, elite: DataFrame) -> DataFrame:
    """One row per ``user_id`` in ``requested``, with sorted lists of that user's distinct rows in every source.

    Users of whom a source knows nothing have an empty list.  All sources are stacked and grouped once; copies
    of a row are dropped before the shuffle.  A document holds all of a user's rows, so it must fit one Spark row (2 GB).
    """
    requested = requested.where("user_id IS NOT NULL").select("user_id").distinct()
    row = lambda fields: F.struct(*fields)
    parts: list[tuple[str, DataFrame, str, Column]] = [
        ("profiles", reviewer, "user_id", row(PROFILE_FIELDS)), ("reviews", review, "user_id", row(REVIEW_FIELDS)),
        ("tips", tip, "user_id", row(TIP_FIELDS)), ("friends", friend, "user_id", F.col("friend_id")),
        ("listed_by", friend, "friend_id", F.col("user_id")), ("elite_years", elite, "user_id", F.col("year"))]
    stacked = requested
    for name, source, owner, entry in parts:
        entries = source.select(F.col(owner).alias("user_id"), entry.alias(name)).join(requested, "user_id", "left_semi")
        stacked = stacked.unionByName(entries, allowMissingColumns=True)
    return stacked.groupBy("user_id").agg(*[F.sort_array(F.collect_set(name)).alias(name) for name, *_ in parts])


def write_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write each row as one JSON object, a line each, into the new folder ``path``; returns the rows read back from there."""
    documents.write.json(path, timestampFormat=JSON_TIMES, ignoreNullFields=False)
    return documents.sparkSession.read.schema(documents.schema).json(path, timestampFormat=JSON_TIMES)


def _rows_sql(table: str, fields: list[str]) -> str:
    values = ", ".join(f"{field} := {field}" for field in fields)
    order = ", ".join(f"{field} NULLS FIRST" for field in fields)
    distinct = f"SELECT DISTINCT user_id, {', '.join(fields)} FROM {table}"
    return f"SELECT user_id, list(struct_pack({values}) ORDER BY {order}) AS entries FROM ({distinct}) GROUP BY user_id"


def _ids_sql(table: str, owner: str, entry: str) -> str:
    return f"SELECT {owner} AS user_id, list(DISTINCT {entry} ORDER BY {entry}) AS entries FROM {table} WHERE {entry} IS NOT NULL GROUP BY 1"


def user_documents_sql(requested: str) -> str:
    """Reference SQL (DuckDB, over the raw sources) for the users that the query ``requested`` lists."""
    parts = {"profiles": _rows_sql("reviewer", PROFILE_FIELDS),
             "reviews": _rows_sql("(SELECT * REPLACE (date AT TIME ZONE 'UTC' AS date) FROM review)", REVIEW_FIELDS),
             "tips": _rows_sql("tip", TIP_FIELDS), "friends": _ids_sql("friend", "user_id", "friend_id"),
             "listed_by": _ids_sql("friend", "friend_id", "user_id"), "elite_years": _ids_sql("elite", "user_id", "year")}
    joins = " ".join(f"LEFT JOIN ({sql}) AS {name} ON {name}.user_id = u.user_id" for name, sql in parts.items())
    lists = ", ".join(f"coalesce({name}.entries, []) AS {name}" for name in parts)
    return f"SELECT u.user_id, {lists} FROM (SELECT DISTINCT user_id FROM ({requested})) u {joins}"
