"""Word hashes of whole Arrow batches, computed on their bytes without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
CHUNK_BYTES = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, word bounds per text) for runs of texts.

    Text ``i`` of a run has the hashes between bounds ``i`` and ``i + 1``.  Words are split at spaces and
    the characters tab to carriage return; NULL counts as empty.  ``lower`` folds A-Z only.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        chars, edges = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        yield first, *_hashes(chars, edges, lower)
        first = last


def _hashes(chars: np.ndarray, edges: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    if not len(chars):
        return np.empty(0, np.uint64), np.zeros(len(edges), np.int64)
    if lower:
        chars = np.where((chars >= 65) & (chars <= 90), chars + np.uint8(32), chars)
    inside = ~((chars == 32) | ((chars >= 9) & (chars <= 13)))
    begins = np.zeros(len(chars) + 1, bool)
    begins[edges] = True  # a word never runs from one text into the next
    start = inside.copy()
    start[1:] &= ~inside[:-1] | begins[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | begins[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return run_hashes(chars, starts, ends), np.searchsorted(starts, edges)


def run_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end."""
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(chars))[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(chars))[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words; a shorter text is one run, one without words none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1]
    for i in range(1, size):
        out = mixed(out * np.uint64(3) + words[i : len(words) - size + 1 + i])
    return np.unique(out)
