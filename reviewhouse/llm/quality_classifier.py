"""Quality classifier by importance resampling.

Two generative models describe a text as a bag of hashed tokens and token
pairs: one of known good documents, one of the whole corpus.  The logarithm of
their ratio is a document's importance weight, and the corpus is resampled
without replacement by the Gumbel top-k trick (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.common import table
from reviewhouse.llm.prints import WORDS_AND_MARKS, followed, portions, summed, tokens
from reviewhouse.llm.races import arrives_in_time, finish_lines, log_arrival
from reviewhouse.session import staged

#: Hash buckets of the two models.
BUCKETS = 1 << 16
#: Counts by which each bucket of the target model is drawn towards the corpus model.
PRIOR = 20.0
#: Known good documents that are used at most; a fifth of them only sets the bar.
GOOD_DOCUMENTS = 25_000
#: Share of the known good documents above the bar.
RECALL = 0.998
#: Weights are those of a text with this many tokens and pairs; a text with
#: few of its own stays close to weight 1.
LENGTH, CAUTION = 500.0, 50.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all tokens and token pairs, text after text, and the text bounds."""
    single, bounds = tokens(texts, WORDS_AND_MARKS)
    pair, room = followed(single, bounds, 2)
    both = np.stack([single, pair], axis=1) % np.uint64(BUCKETS)
    taken = np.stack([np.ones(len(room), bool), room], axis=1)
    ends = np.concatenate([[0], np.cumsum(taken.sum(axis=1))])[bounds]
    return both[taken].astype(np.int64), ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in portions(batches, 0):
        found, ends = features(batch.column(0))
        corpus += np.bincount(found, minlength=BUCKETS)
        good = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(ends))
        target += np.bincount(found[good], minlength=BUCKETS)
    seen = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(corpus[seen]), pa.array(target[seen])],
                                     ["bucket", "corpus", "target"])


def known_good(labels: DataFrame) -> DataFrame:
    """(good_id, held_out) of the documents labelled good, GOOD_DOCUMENTS at most."""
    order = F.xxhash64("doc_id")
    return (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(order, "doc_id").limit(GOOD_DOCUMENTS)
            .select(F.col("doc_id").alias("good_id"), (F.pmod(order, F.lit(5)) == 0).alias("held_out")))


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Logarithm of target over corpus probability of each bucket.

    The corpus model counts every document, the target model those of ``good``
    that are not held out.
    """
    marked = (docs.join(F.broadcast(good), F.col("doc_id") == F.col("good_id"), "left")
              .select("text", F.coalesce(~F.col("held_out"), F.lit(False)).alias("good")))
    counts = (marked.mapInArrow(_count, "bucket long, corpus long, target long")
              .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    corpus[counts["bucket"]], target[counts["bucket"]] = counts["corpus"], counts["target"]
    expected = corpus * (target.sum() / max(corpus.sum(), 1))
    return np.log((target + PRIOR) / (expected + PRIOR))


def scored(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_weight): each document's importance for its length."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            found, ends = features(batch.column(1))
            weight = LENGTH * summed(shared.value[found], ends) / (np.diff(ends) + CAUTION)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weight)], ["doc_id", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, log_weight double")


def resampled(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, kept) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) names good documents by quality 1.  The
    sample has as many documents as lie above the bar, which RECALL of the
    held-out good ones do.  A NULL or empty text has weight 1, and without
    known good documents every text has; weight 1 is above the bar.  Rows that
    repeat a doc_id and text share one verdict.
    """
    good = staged(known_good(labels), "known-good")
    rows = staged(scored(docs, log_ratios(docs, good)), "weights")
    held_out = rows.join(F.broadcast(good.where("held_out")), F.col("doc_id") == F.col("good_id"))
    bar = held_out.agg(F.percentile("log_weight", F.lit(1 - RECALL))).first()[0]
    bar = min(bar, 0.0) if bar is not None else 0.0
    size = rows.where(F.col("log_weight") >= bar).count()
    arrival = log_arrival(F.col("log_weight"), seed, F.col("doc_id"))
    runners = rows.select(F.lit(0).alias("team"), arrival.alias("arrival"), F.col("doc_id").alias("id"),
                          F.lit(1).alias("amount"))
    budget = docs.sparkSession.range(1).select(F.lit(0).alias("team"), F.lit(size).alias("budget"))
    line = staged(finish_lines(runners, budget), "finish-line")
    return (rows.join(F.broadcast(line), F.lit(True), "left")
            .select("doc_id", "log_weight",
                    arrives_in_time(arrival, F.col("doc_id"), F.col("last_slice"), F.col("last")).alias("kept")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents resemble those labelled good enough to be kept."""
    return resampled(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
