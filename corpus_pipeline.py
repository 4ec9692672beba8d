"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Stages are
written as tables, so a failed run can go on from the last one that is whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.common import one_each, only, table
from reviewhouse.llm.exact_dedup import exact_copies, normalized
from reviewhouse.llm.mixing import mixed
from reviewhouse.llm.order_minhash import near_duplicates
from reviewhouse.llm.packing import packed
from reviewhouse.llm.quality_classifier import resampled
from reviewhouse.session import staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good.  Rows with the same doc_id stay if one of them does."""
    return only(docs, resampled(docs, table(spark, sf_dir, "labels")).where("kept"))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, also where rows or ids repeat or are NULL."""
    kept = exact_copies(docs).where("kept").select("doc_id", "text_sha256")
    return one_each(docs, kept, F.sha2(normalized(F.col("text")), 256))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of nearly equal texts, also where rows or ids repeat or are NULL."""
    kept = near_duplicates(docs).where("kept").select("doc_id", "text_id")
    return one_each(docs, kept, F.unhex(F.md5(normalized(F.col("text")).cast("binary"))))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of each source up to its share of the mix, repeated where it is larger than the source."""
    return mixed(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences, with their token ids."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", different_documents),
    ("near dedup", dissimilar_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table to training sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
