"""Token counts of a unigram tokenizer, without building the tokens.

A unigram tokenizer cuts a word into the pieces with the highest total score.
An Aho-Corasick automaton finds all vocabulary pieces in a word in one pass,
and dynamic programming carries only the best score and the number of pieces
up to each character.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from reviewhouse.llm.common import table
from reviewhouse.llm.prints import portions

#: Stands for a blank, and begins every word.
BLANK = "▁"
#: By how much an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words remembered with their counts.
REMEMBERED = 1 << 20


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log-probabilities.

    The file ranks its pieces by frequency; by Zipf's law a piece's
    probability is inverse to its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [model.id_to_piece(i) for i in range(model.vocab_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(plain, 1)]


class Counter(dict):
    """Best score and number of tokens of the words met so far.

    Ties follow the tokenizer: among equal scores the longest last piece wins.
    A character that is no piece itself may also be unknown; it then counts a
    token for each of its bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[float, int]:
        text = BLANK + word
        best, count = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        done = 0
        # Matches come by their end, the longest first.
        for last, (length, score) in self.automaton.iter(text):
            if last > done:
                self._unknown(text, best, count, done, last)
                done = last
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1], count[last + 1] = score, count[last + 1 - length] + 1
        self._unknown(text, best, count, done, len(text))
        found = self[word] = best[-1], count[-1]
        return found

    def _unknown(self, text: str, best: list[float], count: list[int], start: int, stop: int) -> None:
        """Offer the characters from ``start`` up to ``stop`` as unknown ones."""
        for at in range(start, stop):
            if text[at] not in self.single and best[at] + self.unknown > best[at + 1]:
                best[at + 1], count[at + 1] = best[at] + self.unknown, count[at] + len(text[at].encode())

    def total(self, text: str) -> tuple[float, int]:
        """Score and number of tokens of a whole text."""
        if not text:
            return 0.0, 0
        words = text.replace(BLANK, " ").removeprefix(" ").split(" ")
        if len(self) > REMEMBERED:
            self.clear()
        scores, counts = zip(*map(self.__getitem__, words))
        return math.fsum(scores), sum(counts)


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens, score) for every row of ``docs`` (doc_id, text).

    ``score`` is the log-probability of the best tokens.  A NULL or empty text
    has none.  Repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in portions(batches, 1):
            scores, counts = zip(*[counter.total(text or "") for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(scores, pa.float64())],
                                             ["doc_id", "n_tokens", "score"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {doc_type}, n_tokens long, score double")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of unigram tokens of each document."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(table(spark, source_dir, "documents"), vocabulary)
