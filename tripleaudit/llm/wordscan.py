"""Vectorised word hashing over Arrow string columns.

A worker gets documents in Arrow batches. These helpers cut a batch into blocks
of whole documents, find the words of a block in its UTF-8 bytes and hash words
and word n-grams with prefix sums, so the cost per byte does not depend on the
number of words and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is a block of its own.
BLOCK_BYTES = 1 << 20

#: Every byte but ASCII white space belongs to a word.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20_24).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """The words of one block of documents.

    ``first`` is the row of the block's first document in its batch; ``doc`` gives
    each word's document within the block, ``bounds`` the first word of each
    document (one entry more than documents), ``start`` and ``end`` byte positions.
    """

    first: int
    data: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1


def freed(batches: Iterator) -> Iterator:
    """The batches one by one, with what the last one took given back before the next: idle workers stay small."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 2), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = False) -> Iterator[Words]:
    """Words of the texts, a block of whole documents at a time. A null text has no words."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        own = offsets[first : last + 1] - offsets[first]
        block = data[offsets[first] : offsets[last]]
        if lower:
            block = LOWER[block]
        yield _words(first, block, own, word_bytes)
        first = last


def _words(first: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets < len(data))]
    begins[edges] = inside[edges]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    bounds = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(first, data, doc, bounds, start, end)


def hash_runs(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``codes[start:end]``; equal runs have equal hashes wherever they lie."""
    n = len(codes)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * powers(_BASE_INVERSE, n + 1)[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(_BASE, n + 1)[end])


def hash_words(words: Words, length: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word's bytes, or of its first ``length`` ones."""
    end = words.end if length is None else np.minimum(words.end, words.start + length)
    return hash_runs(_BYTE_CODES[words.data], words.start, end)


def hash_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of ``n`` consecutive word hashes, whatever their documents."""
    start = np.arange(max(0, len(hashes) - n + 1))
    return hash_runs(hashes, start, start + n)


def gram_docs(words: Words, n: int) -> np.ndarray:
    """Whether the run of ``n`` words from each word on lies in one document."""
    count = len(words.doc) - n + 1
    return words.doc[:count] == words.doc[n - 1 :] if count > 0 else np.zeros(0, dtype=bool)


def rolling_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first least value among each ``width`` consecutive ones, in log2(width) passes."""
    at = np.arange(len(values))
    covered = 1
    while covered < width and len(values):
        step = min(covered, width - covered)
        right = values[step:] < values[:-step]
        at = np.where(right, at[step:], at[:-step])
        values = np.where(right, values[step:], values[:-step])
        covered += step
    return at
