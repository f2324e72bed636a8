"""Vectorised work on the bytes of many texts at once.

Functions that run in Spark tasks get Arrow batches. :func:`chunks` cuts a
batch into runs of whole texts whose bytes lie in one NumPy array, so words,
n-grams and their 64-bit fingerprints are computed without a Python loop over
words. A text is never cut: one that is longer than the chunk size is a chunk
of its own.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_KEYS = np.random.default_rng(20230101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Lower-cases A-Z and keeps every other byte.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


class Chunk(NamedTuple):
    """Texts ``first`` to ``last - 1`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk in text order; ``counts`` holds the number of words of each text."""

    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Runs of whole texts of at most ``limit`` bytes, or of one longer text; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = column.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finalizer of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the fingerprint base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def prefix_keys(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_keys` reads the fingerprint of any span of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def span_keys(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each span; equal spans have equal ones wherever they lie."""
    down = powers(len(prefix))[1]
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def byte_keys(data: np.ndarray) -> np.ndarray:
    return _BYTE_KEYS[data]


def words(chunk: Chunk, breaks: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that ``breaks`` does not mark, text by text."""
    inside = ~breaks[chunk.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    if len(inside):
        edge[0], edge[-1] = inside[0], inside[-1]
    begins, ends = edge[:-1] & inside, edge[1:] & inside
    filled = chunk.offsets[:-1] < chunk.offsets[1:]
    heads, tails = chunk.offsets[:-1][filled], chunk.offsets[1:][filled] - 1
    begins[heads] = inside[heads]
    ends[tails] = inside[tails]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(start, chunk.offsets)))


def word_keys(chunk: Chunk, found: Words, fold: np.ndarray | None = FOLD) -> np.ndarray:
    """Fingerprints of words, by default regardless of the case of A-Z."""
    data = chunk.data if fold is None else fold[chunk.data]
    return span_keys(prefix_keys(byte_keys(data)), found.start, found.end)


def windows(keys: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words within a text, and the position of its first word."""
    ends = np.cumsum(counts)
    at = np.arange(len(keys))
    at = at[at + size <= np.repeat(ends, counts)]
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        total = mix(total + keys[at + i] + np.uint64(i + 1))
    return total, at


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``counts`` values; 0 for an empty group."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype != np.float64 else np.float64)
    np.cumsum(values, out=total[1:])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
