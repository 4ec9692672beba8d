"""Quality rules from how a public tokenizer cuts a text.

A vocabulary learnt from ordinary prose cuts such prose into few, varied
pieces.  Noise, code, broken encodings and shouting take more pieces for each
character, fall back on single bytes, or repeat the same pieces.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.common import table
from reviewhouse.llm.prints import portions
from reviewhouse.session import staged

SEPARATORS, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
#: Texts with fewer words, or a greater share of repeated ones, fail without their tokens being judged.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: Words remembered with their pieces.
REMEMBERED = 1 << 20
#: How far from the median of its language a text may lie, in units of the
#: distance between the median and the quartile on that side.
REACH = 6.0
#: The distance allowed where that quartile equals the median, in units of each measure.
LEEWAY = {"chars_per_token": 0.3, "byte_share": 0.02, "token_entropy": 1.0}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "chars_per_token double, byte_share double, token_entropy double")


class Pieces(dict):
    """Piece ids of the words met so far, as 32-bit numbers."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def __missing__(self, word: bytes) -> bytes:
        found = self[word] = np.array(self.model.encode(word.decode()), np.uint32).tobytes()
        return found


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, inside = Counter(windows), bytearray(len(words))
    for at, window in enumerate(windows):
        if counts[window] > 1:
            inside[at:at + 3] = b"\1\1\1"
    return inside.count(1)


def measures(text: str, pieces: Pieces) -> tuple:
    """The values of MEASURES for one text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    chars = len(text) - sum(map(text.count, SEPARATORS))
    ids = np.frombuffer(b"".join(map(pieces.__getitem__, words)), np.uint32)
    share = np.bincount(ids)
    share = share[share > 0] / max(len(ids), 1)
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            chars / max(len(ids), 1), float(pieces.is_byte[ids].mean()) if len(ids) else 0.0,
            float(-(share * np.log2(share)).sum()))


def measured(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, lang) and MEASURES for every row of ``docs`` (doc_id, lang, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in portions(batches, 2):
            if len(pieces) > REMEMBERED:
                pieces.clear()
            found = zip(*[measures(text or "", pieces) for text in batch.column(2).to_pylist()])
            names = ["doc_id", "lang", *(field.split()[0] for field in MEASURES.split(", "))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, found)], names)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", "text").mapInArrow(measure, f"doc_id {doc_type}, lang string, {MEASURES}")


def bands(rows: DataFrame) -> DataFrame:
    """Accepted range of each measure per language, from the quartiles of all its texts.

    Values are rounded first, so that quartiles need one counter for each
    distinct value however many texts there are.  The rounding is far finer than
    the spread of characters per token, whose quartiles lie about 0.02 from the median.
    """
    def band(name: str) -> Column:
        low, middle, high = (F.percentile(F.round(name, 4), F.lit(q)) for q in (0.25, 0.5, 0.75))
        reach = lambda spread: F.when(spread > 0, spread * REACH).otherwise(F.lit(LEEWAY[name]))
        return F.struct((middle - reach(middle - low)).alias("low"), (middle + reach(high - middle)).alias("high")).alias(name)

    return rows.groupBy("lang").agg(*map(band, LEEWAY)).select(F.col("lang").alias("b_lang"), F.struct(*LEEWAY).alias("band"))


def judged(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, lang, base measures, token measures, base_failed, kept) for
    every row of ``docs`` (doc_id, lang, text).

    A text is kept if it passes the base rules and its characters per token,
    share of byte pieces and token entropy lie within the bands of its
    language, which all texts that pass the base rules set.  NULL is a language
    of its own.  A NULL or empty text has no words and fails the base rules.
    """
    with open(model_file, "rb") as file:
        rows = staged(measured(docs, file.read()), "fertility")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    ranges = bands(rows.where("NOT base_failed"))
    inside = [F.col(name).between(F.col(f"band.{name}.low"), F.col(f"band.{name}.high")) for name in LEEWAY]
    verdict = F.coalesce(~F.col("base_failed") & inside[0] & inside[1] & inside[2], F.lit(False))
    return (rows.join(ranges, F.col("lang").eqNullSafe(F.col("b_lang")), "left")
            .withColumn("kept", verdict).drop("b_lang", "band"))


def document_fertility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents a public tokenizer cuts like ordinary prose of their language."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return judged(table(spark, source_dir, "documents"), model_file).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "chars_per_token", "byte_share", "token_entropy")
