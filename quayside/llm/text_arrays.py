"""Array-at-a-time work on the UTF-8 bytes of a batch of texts.

An Arrow string column keeps all its texts in one buffer, so hashes of words,
windows and spans of a whole batch are a few NumPy passes over that buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20250602)
BYTE_VALUES = _RNG.integers(1, 2 ** 64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
WORD_FACTORS = _RNG.integers(1, 2 ** 64, 64, dtype=np.uint64) | np.uint64(1)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and each text's start (and the last end). NULL is empty."""
    if pa.types.is_string(texts.type) or pa.types.is_binary(texts.type):
        texts = texts.cast(pa.large_binary())
    elif pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    data = texts.buffers()[2]
    all_bytes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return all_bytes[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs_of_texts(starts: np.ndarray, limit: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts of about ``limit`` bytes; a longer text is a run of its own."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 2 ** 64)
    up, down = np.full(size, BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class SpanHashes:
    """64-bit hashes of any spans of one byte array, each at constant cost."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of ``length`` bytes."""
        n = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words between ASCII white space, and each text's first word (and the last end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < starts[1:]]
    begins[edges] = inside[edges]
    first = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    last = np.flatnonzero(ends) + 1
    return SpanHashes(_LOWER[data]).of(first, last), np.searchsorted(first, starts)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words (or NULL) has none.
    """
    data, starts = text_buffer(texts)
    for first, last in runs_of_texts(starts):
        at = starts[first:last + 1] - starts[first]
        hashes, word_at = words(data[starts[first]:starts[last]], at)
        n = max(0, len(hashes) - size + 1)
        grams = np.zeros(n, np.uint64)
        for j in range(size):
            grams += hashes[j:j + n] * WORD_FACTORS[j]
        grams = mixed(grams)
        for a, b in zip(word_at[:-1].tolist(), word_at[1:].tolist()):
            if b - a >= size:
                yield np.unique(grams[a:b - size + 1])
            elif b > a:
                total = np.array([b - a], np.uint64) * WORD_FACTORS[-1]
                for j in range(b - a):
                    total += hashes[a + j:a + j + 1] * WORD_FACTORS[j]
                yield mixed(total)
            else:
                yield np.zeros(0, np.uint64)
