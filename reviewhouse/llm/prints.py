"""Fingerprints of the tokens of many texts at once.

Texts arrive as Arrow columns.  Their UTF-8 bytes are treated as one long
array, so hashing costs a few array operations per byte instead of a Python
call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier and its inverse modulo 2**64; the step between byte positions.
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes handled at once.
STRIDE = 1 << 17

#: Kinds of bytes: 0 separates tokens, and a token is a run of one other kind.
WORDS = np.ones(256, np.uint8)
WORDS[[32, 9, 10, 11, 12, 13]] = 0
#: Letters and digits (with all non-ASCII characters) apart from punctuation.
WORDS_AND_MARKS = WORDS * 2
WORDS_AND_MARKS[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = 1


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins and ends; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def tokens(texts: pa.Array, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all tokens in order, and the bounds of each text in them."""
    data, bounds = utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    first = np.zeros(len(data), bool)
    kind = kinds[data]
    first[1:] = kind[1:] != kind[:-1]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    first &= kind > 0
    starts = np.flatnonzero(first)
    found = np.zeros(len(starts), np.uint64)
    for lo, hi, a, b in _strides(starts, len(data)):
        up, down = _powers(STEP, hi - lo), _powers(BACK, hi - lo)
        value = np.where(kind[lo:hi] > 0, data[lo:hi].astype(np.uint64) + np.uint64(1), np.uint64(0)) * up
        own = starts[a:b] - lo
        found[a:b] = mixed(np.add.reduceat(value, own) * down[own])
    return found, np.searchsorted(starts, bounds)


def _strides(starts: np.ndarray, end: int) -> Iterator[tuple[int, int, int, int]]:
    """Byte and token ranges that together hold every token, cut between tokens."""
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + STRIDE)))
        yield int(starts[a]), int(starts[b]) if b < len(starts) else end, a, b
        a = b


def followed(prints: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``length`` tokens within a text, and whether
    a run starts at each token (near a text's end none does)."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(prints)) >= length
    joined = prints.copy()
    for k in range(1, length):
        joined[:-k or None] = joined[:-k or None] * STEP + prints[k:]
    return mixed(joined), room


def summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[bounds])


def portions(batches: Iterator[pa.RecordBatch], column: int, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of text in
    ``column`` (one text at least), so that work on them needs little memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        place = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-2)) if len(place) else np.zeros(1, int)
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(lo, hi - lo)
