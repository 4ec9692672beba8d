"""Exact deduplication by naming blocks.

Texts are cut into blocks of fixed size.  Equal blocks get the same integer
name, then equal pairs of adjacent names get the same name, and so on until
one name is left per text.  Two texts end with the same name exactly when they
are identical (Karp, Miller and Rosenberg, 1972).  No text is moved whole: the
texts cross the network once, as blocks, and everything after handles names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.common import table
from reviewhouse.session import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_BYTES = 4096


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; NULL is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _sorted_names(distinct: DataFrame, *keys: str) -> DataFrame:
    """Distinct rows with an integer name each, in sorted order within a partition."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _block_names(blocks: DataFrame) -> DataFrame:
    """(row, pos, blocks, name) from (row, pos, blocks, print, block).

    Blocks are sorted by a fingerprint.  If the least and the greatest block
    of a fingerprint are the same, all its blocks are, and the fingerprint
    stands for them.  Blocks that share one without being equal are named by
    their content instead.
    """
    prints = staged(_sorted_names(
        blocks.groupBy("print").agg((F.min("block") != F.max("block")).alias("shared")), "print"), "block-names")
    spots = blocks.select("row", "pos", "blocks", "print")
    named = (spots.join(prints.where(~F.col("shared")), "print").select("row", "pos", "blocks", "name"))
    shared = prints.where("shared").select("print")
    if shared.isEmpty():
        return named
    clashing = staged(blocks.join(shared, "print", "left_semi"), "clashing-blocks")
    # Names below 0 stay apart from those of the fingerprints.
    apart = staged(_sorted_names(clashing.select("print", "block").distinct(), "print", "block"), "clashing-names")
    return named.unionByName(clashing.join(apart, ["print", "block"])
                             .select("row", "pos", "blocks", (-F.col("name") - 1).alias("name")))


def identities(texts: DataFrame, block_bytes: int = BLOCK_BYTES,
               fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(row, identity) from (row, text): equal texts, and only they, get equal
    identities.  ``row`` may be any value that tells different texts apart;
    rows equal in both columns give one result."""
    cut = (texts.select("row", F.col("text").cast("binary").alias("bytes"))
           .withColumn("blocks", F.greatest(F.ceil(F.octet_length("bytes") / block_bytes), F.lit(1)).cast("int"))
           .select("row", "blocks", "bytes", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("pos"))
           .withColumn("block", F.substring(F.col("bytes"), F.col("pos") * block_bytes + 1, F.lit(block_bytes))))
    names = staged(_block_names(cut.select("row", "pos", "blocks", "block", fingerprint(F.col("block")).alias("print"))),
                   "names")
    longest = names.agg(F.max("blocks")).first()[0] or 1
    # Repeated rows are still apart here; pairs are formed once for them.
    done, level = names.where("blocks = 1").select(
        "row", F.struct(F.lit(0).alias("level"), "name").alias("identity")).distinct(), 0
    names = names.where("blocks > 1")
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        side = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = staged(names.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos"),
                                     F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"))
                       .agg(side(0).alias("left"), F.struct(side(1).alias("name")).alias("right")), "name-pairs")
        pair_names = staged(_sorted_names(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        names = staged(pairs.join(pair_names, ["left", "right"]).select("row", "pos", "blocks", "name"), "names")
        done = done.unionByName(names.where("blocks = 1").select(
            "row", F.struct(F.lit(level).alias("level"), "name").alias("identity")))
        names = names.where("blocks > 1")
    return done


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                 fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of
    ``docs`` (doc_id, text; other columns are ignored).

    Texts are compared after lower-casing A-Z.  Of equal texts the row with
    the greatest doc_id stays.  A NULL text counts as empty, and all empty
    texts are equal.  Repeated rows count in ``group_size`` and share one
    verdict, as do rows that repeat a doc_id and a text.  A NULL doc_id is
    below all others.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("print")).alias("row")
    texts = docs.select("doc_id", normalized(F.col("text")).alias("text"))
    named = identities(texts.select(row, "text"), block_bytes, fingerprint)
    rows = staged(texts.select(row, F.sha2(F.col("text"), 256).alias("text_sha256")).join(named, "row"), "identities")
    groups = staged(rows.groupBy("identity").agg(F.max("row.doc_id").alias("keep_id"),
                                                 F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return rows.join(groups, "identity").select(
        F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size",
        F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies of which, and which one of each group stays."""
    return exact_copies(table(spark, source_dir, "documents"))


COPIES_SQL = """
WITH d AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
           FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER g AS kept, sha256(t) AS text_sha256
FROM d WINDOW g AS (PARTITION BY t)
"""
