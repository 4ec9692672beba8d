"""Language identification by character language models.

Each language has a Kneser-Ney model of order 4, interpolated down to single
characters (Chen and Goodman, 1999).  A text's language is the one whose model
needs the fewest bits per character.

Letters seen in training are numbered with 16 bits, so a run of four is one
64-bit key.  The
keys of all languages share one sorted array per order with a column of
log-probabilities per language, and one search finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.llm.common import table
from reviewhouse.llm.prints import portions, utf8
from reviewhouse.session import staged

ORDER = 4
#: Documents of each language that its model learns from, at most; a fifth of
#: them only calibrates what is rejected.
DOCUMENTS_PER_LANGUAGE = 2_000
#: Share of a language's own texts that calibration accepts.
ACCEPTED = 0.995
#: Letters beyond which more text no longer raises the confidence.
CONFIDENT_LETTERS = 20
UNDETERMINED = "und"
BLANK = np.uint64(32)
#: The number of the first letter, and that of all letters not seen in training.
FIRST_LETTER, UNSEEN = 33, 0xFFFF
#: How many more rows than needed pass the threshold that comes before ranking teachers.
MARGIN = 2


def letter_table(seen: np.ndarray) -> np.ndarray:
    """For each code point its number as a letter, or 0.  Letters outside ``seen`` share one."""
    table = np.fromiter((chr(point).isalpha() for point in range(0x110000)), np.int64, 0x110000) * UNSEEN
    seen = seen[table[seen] > 0][:UNSEEN - FIRST_LETTER]
    table[seen] = np.arange(FIRST_LETTER, FIRST_LETTER + len(seen))
    return table


def code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(utf8(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4")


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 0):
        found = np.unique(code_points(pc.utf8_lower(pc.fill_null(batch.column(0), ""))))
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["point"])


def runs(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run of ORDER characters that ends at each character, the bounds of
    each text in them, and its number of letters.

    Letters count in lower case.  Anything between two words is one blank, and
    so is what comes before a text.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    numbers = letters[code_points(texts)]
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    letter = numbers > 0
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    kept[starts] = letter[starts]
    place = np.concatenate([[0], np.cumsum(kept)])
    ends, counts = place[bounds], np.diff(np.concatenate([[0], np.cumsum(letter)])[bounds])
    codes = np.where(letter[kept], numbers[kept], 32).astype(np.uint64)
    keys = codes.copy()
    since = np.arange(len(codes)) - np.repeat(ends[:-1], np.diff(ends))
    for back in range(1, ORDER):
        earlier = np.full(len(codes), BLANK)
        earlier[back:] = codes[:-back]
        earlier[since < back] = BLANK
        keys |= earlier << np.uint64(16 * back)
    return keys, ends, counts


def suffix(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * length) - 1)


class Level:
    """Probabilities of one order for all languages, falling back on the order below.

    ``seen`` has for each language its sorted keys and their counts.  Below the
    highest order these count the different characters before a run.
    """

    def __init__(self, length: int, seen: list[tuple[np.ndarray, np.ndarray]], below: Level | None):
        self.length, self.below = length, below
        self.keys = np.unique(np.concatenate([keys for keys, _ in seen]))
        contexts = [np.unique(keys >> np.uint64(16), return_inverse=True) for keys, _ in seen]
        self.contexts = np.unique(np.concatenate([own for own, _ in contexts]))
        own_share = np.zeros((len(self.keys), len(seen)))
        # A context that a language lacks leaves everything to the order below.
        self.left = np.zeros((len(self.contexts), len(seen)))
        for k, ((keys, counts), (own, which)) in enumerate(zip(seen, contexts)):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            total = np.bincount(which, counts, minlength=len(own))
            own_share[np.searchsorted(self.keys, keys), k] = (counts - discount) / total[which]
            self.left[np.searchsorted(self.contexts, own), k] = np.log(discount * np.bincount(which, minlength=len(own)) / total)
        context = np.searchsorted(self.contexts, self.keys >> np.uint64(16))
        self.logs = np.log(own_share + np.exp(self.left[context] + self.lower(self.keys))).astype(np.float32)

    def lower(self, keys: np.ndarray) -> np.ndarray:
        """Log-probabilities one order below; below single characters all are alike."""
        return self.below(suffix(keys, self.length - 1)) if self.below else np.full((len(keys), 1), -np.log(1 << 16))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of each run's last character in each language."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        logs = self.logs[at]
        missing = np.flatnonzero(self.keys[at] != keys)
        if len(missing):
            rest = keys[missing]
            context = np.minimum(np.searchsorted(self.contexts, rest >> np.uint64(16)), len(self.contexts) - 1)
            known = (self.contexts[context] == rest >> np.uint64(16))[:, None]
            logs[missing] = np.where(known, self.left[context], 0) + self.lower(rest)
        return logs


def fitted(counts: pd.DataFrame, languages: list[str]) -> Level:
    """The models from (lang, run, n), counts of runs of ORDER characters."""
    seen = {ORDER: []}
    for language in languages:
        own = counts[counts["lang"] == language].sort_values("run", key=lambda run: run.to_numpy().view(np.uint64))
        seen[ORDER].append((own["run"].to_numpy().view(np.uint64), own["n"].to_numpy()))
    for length in range(ORDER - 1, 0, -1):
        seen[length] = [np.unique(suffix(keys, length), return_counts=True) for keys, _ in seen[length + 1]]
    level = None
    for length in range(1, ORDER + 1):
        level = Level(length, seen[length], level)
    return level


def run_counts(taught: DataFrame, seen: np.ndarray) -> DataFrame:
    """(lang, run, n) of all runs in ``taught`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table(seen)
        for batch in portions(batches, 1):
            keys, ends, _ = runs(batch.column(1), letters)
            frame = pd.DataFrame({"lang": np.repeat(batch.column(0).to_numpy(zero_copy_only=False), np.diff(ends)),
                                  "run": keys.view(np.int64)})
            yield pa.RecordBatch.from_pandas(frame.groupby(["lang", "run"], as_index=False).size()
                                             .rename(columns={"size": "n"}), preserve_index=False)

    return taught.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def scored(docs: DataFrame, model: Level, languages: list[str], seen: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score, letters, entropy) of each document."""
    names = np.array([*languages, UNDETERMINED], object)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table(seen)
        for batch in portions(batches, 1, 2 << 20):
            keys, ends, counts = runs(batch.column(1), letters)
            sums = np.zeros((len(keys) + 1, len(names) - 1))
            np.cumsum(model(keys), axis=0, out=sums[1:], dtype=np.float64)
            entropy = -np.diff(sums[ends], axis=0) / np.maximum(np.diff(ends), 1)[:, None]
            best = entropy.argmin(axis=1)
            lead = (entropy - entropy.min(axis=1, keepdims=True)) * np.minimum(counts, CONFIDENT_LETTERS)[:, None]
            none = counts == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(none, len(names) - 1, best)], pa.string()),
                 pa.array(np.where(none, 0.0, 1 / np.exp(-lead).sum(axis=1))), pa.array(counts),
                 pa.array(entropy.min(axis=1))], ["doc_id", "lang_pred", "score", "letters", "entropy"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
               "letters long, entropy double")


def identified(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row of ``docs`` (doc_id, text, lang).

    Rows where ``learn`` holds and lang is not NULL teach the models, up to
    DOCUMENTS_PER_LANGUAGE of each language.  ``score`` is the share of the
    chosen language among all, from 0 to 1.  ``accepted`` is false where a text
    fits even that language worse than ACCEPTED of its own texts do.  A text
    that is NULL or has no letter is ``und`` with score 0, as is every text if
    there is nothing to learn from.
    """
    order = F.xxhash64("doc_id")
    first = Window.partitionBy("lang").orderBy(order, "doc_id")
    known = docs.where(learn & F.col("lang").isNotNull()).select("doc_id", "lang")
    # The hash is even over all 64-bit numbers, so this leaves about MARGIN times as many rows as are ranked.
    limits = known.groupBy("lang").agg((F.lit(MARGIN * DOCUMENTS_PER_LANGUAGE) / F.count(F.lit(1))).alias("share"))
    early = order / F.lit(2.0 ** 64) + 0.5 <= F.col("share")
    # One row for each language; the model has a column for each anyway.
    chosen = staged(known.join(F.broadcast(limits), "lang").where(early)
                    .withColumn("place", F.row_number().over(first)).where(F.col("place") <= DOCUMENTS_PER_LANGUAGE)
                    .select(F.col("doc_id").alias("known_id"), F.col("lang").alias("known"),
                            (F.col("place") % 5 == 0).alias("held_out")), "teachers")
    taught = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("known_id"))
    learnt = taught.where(~F.col("held_out"))
    # At most as many rows as there are characters.
    seen = learnt.select("text").mapInArrow(_points, "point long").distinct().orderBy("point").toPandas()["point"].to_numpy(np.int64)
    counts = run_counts(learnt.select("known", "text"), seen).toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"))
    model = fitted(counts, languages)
    # Short texts stray further from their language's mean, by the root of their length.
    own = (scored(taught.where("held_out").select("doc_id", "text"), model, languages, seen)
           .where("letters > 0").select("lang_pred", "entropy", "letters").toPandas())
    bars = []
    for language, group in own.groupby("lang_pred"):
        mean = float(np.average(group["entropy"], weights=group["letters"]))
        stray = (group["entropy"] - mean) * np.sqrt(group["letters"])
        bars.append((language, mean, float(np.quantile(stray, ACCEPTED))))
    bars = docs.sparkSession.createDataFrame(bars, "lang string, mean double, stray double")
    fits = (F.col("entropy") - F.col("mean")) * F.sqrt("letters") <= F.col("stray")
    return (scored(docs, model, languages, seen).join(F.broadcast(bars), F.col("lang_pred") == F.col("lang"), "left")
            .select("doc_id", "lang_pred", "score", F.coalesce(fits, F.lit(False)).alias("accepted")))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, learnt from four fifths of the labelled ones."""
    docs = table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return (identified(docs, learn=~held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"))
