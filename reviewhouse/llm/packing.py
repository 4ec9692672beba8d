"""Packing documents into training sequences of equal attention cost.

A sequence costs the work of its tokens, and attention within each piece of a
document costs the square of the piece's length.  Sequences full of short
pieces are thus cheaper than one long piece.  Longer pieces are placed first,
each in the cheapest sequence that has room for it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.common import table
from reviewhouse.llm.prints import portions

#: Tokens of a full sequence.
CAPACITY = 1024
#: Documents whose pieces are packed together.
BLOCK_DOCUMENTS = 4096
#: Tokens of a piece at which attention costs as much as everything else.
BALANCE = 24_576.0
#: The id that ends each document.
END = np.zeros(1, np.uint32)

#: How the byte-level vocabulary splits a text before merging, and its special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: White space before a blank may share a token with it or with other white space.
LOOSE = re.compile(r"\s ")
#: Words remembered with their tokens.
REMEMBERED = 1 << 20

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Vocabulary(dict):
    """Token ids, as little-endian 32-bit numbers, of the words met so far.

    A token never reaches over a blank between two words, so a text's tokens
    are those of its words, each with the blank before it.
    """

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, special_tokens=SPECIAL,
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str) -> bytes:
        if any(token in text for token in SPECIAL):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.encode(" " + word)
        return found

    def tokens(self, text: str) -> np.ndarray:
        """Token ids of a text and the id that ends it."""
        if LOOSE.search(text):
            return np.frombuffer(self.encode(text) + END.tobytes(), "<u4")
        if len(self) > REMEMBERED:
            self.clear()
        first, *words = text.split(" ")
        return np.frombuffer(b"".join([self.encode(first), *map(self.__getitem__, words), END.tobytes()]), "<u4")


def cost(length: np.ndarray | float) -> np.ndarray | float:
    """Cost of a piece: one for each token, and attention by the square."""
    return length + length * length / BALANCE


def capacities(tokens: int) -> np.ndarray:
    """Sizes of the sequences that hold exactly so many tokens: full ones, and
    powers of two, which need no padding either."""
    rest = [1 << k for k in range(CAPACITY.bit_length() - 1) if tokens % CAPACITY >> k & 1]
    return np.array([CAPACITY] * (tokens // CAPACITY) + rest[::-1], np.int64)


def placed(lengths: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """(piece, start, length, sequence, offset) for pieces of these lengths.

    A piece that no sequence has room for is cut to fill the roomiest one.
    """
    size = capacities(sum(lengths))
    room, costs = size.copy(), np.zeros(len(size))
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[piece]
        while left:
            fits = np.where(room >= left, costs, np.inf)
            at = int(fits.argmin())
            if fits[at] == np.inf:
                at = int(room.argmax())
            taken = min(left, int(room[at]))
            yield piece, start, taken, at, int(size[at] - room[at])
            costs[at] += cost(taken)
            room[at] -= taken
            start, left = start + taken, left - taken


def packed(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids): every
    piece of every document of ``docs`` (doc_id, text).

    ``ids`` are the piece's token ids as little-endian 32-bit numbers and
    ``start`` the number of its document's tokens before it.  Each document
    ends with id 0, so a NULL or empty text has one token.  Whole sequences are
    cut from long documents first.  What remains of BLOCK_DOCUMENTS documents
    is packed together, within a task; no text is shuffled.  Every sequence
    is full or has a power of two of tokens.  Repeated rows are packed once for
    each row.  ``ranks_file`` is a byte-level vocabulary in tiktoken's format.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks.value)
        # Sequences are numbered within the task, whose number fills the upper bits.
        number = TaskContext.get().partitionId() << 33
        owners, rests = [], []

        def batch_of(ids: list, rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(column) for column in zip(*rows)]
            return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *columns],
                                              ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def rest_of_block() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows, ids = [], []
            for piece, start, length, sequence, offset in placed([len(tokens) for _, tokens in rests]):
                before, tokens = rests[piece]
                rows.append((before + start, length, before + len(tokens), number + sequence, offset,
                             tokens[start:start + length].tobytes()))
                ids.append(owners[piece])
            number += len(capacities(sum(len(tokens) for _, tokens in rests)))
            owners.clear()
            rests.clear()
            if rows:
                yield batch_of(ids, rows)

        for batch in portions(batches, 1):
            rows, ids = [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                tokens = vocabulary.tokens(text or "")
                owner = batch.column(0).slice(k, 1)
                whole = len(tokens) // CAPACITY * CAPACITY
                for start in range(0, whole, CAPACITY):
                    rows.append((start, CAPACITY, len(tokens), number, 0, tokens[start:start + CAPACITY].tobytes()))
                    ids.append(owner)
                    number += 1
                if len(tokens) > whole:
                    owners.append(owner)
                    rests.append((whole, tokens[whole:]))
                if len(rests) == BLOCK_DOCUMENTS:
                    yield from rest_of_block()
            if rows:
                yield batch_of(ids, rows)
        yield from rest_of_block()

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {doc_type}, {PIECES}")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences, with a
    checksum of each piece."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return checksums(packed(table(spark, source_dir, "documents"), ranks_file))


def checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
