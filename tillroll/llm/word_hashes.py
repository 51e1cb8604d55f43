"""Hashes of the words and word shingles of many texts at once, with numpy.

A word is a run of bytes other than blank and tab to carriage return, with A-Z
lower-cased on request.  Texts are hashed straight from Arrow's UTF-8 buffer:
one polynomial prefix sum over the bytes gives the hash of every word, so no
Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are hashed in slices of about this size, to bound the scratch arrays

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


_powers_kept: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), kept for the next slice."""
    if len(_powers_kept.get(base, ())) < n:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        _powers_kept[base] = np.cumprod(steps)
    return _powers_kept[base][:n]


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, bounds) per slice of texts.

    The words of row ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``;
    null texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    codes = _CODES[_LOWER] if lower else _CODES
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        edges = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        if not len(part):
            yield first, np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64)
            first = last
            continue
        word = ~_SPACE[part]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = edges[(edges > 0) & (edges < len(part))]
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * _powers(_BASE, len(part)), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(part))[starts])
        yield first, hashes, np.searchsorted(starts, edges)
        first = last


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k hashes, by its first position; rows are not told apart here."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    n = len(hashes) - k + 1
    out = hashes[:n].copy()
    for i in range(1, k):
        out = out * _BASE + hashes[i:i + n]
    return mix(out)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct k-word shingles of each lower-cased text.

    A text of fewer words has its whole sequence as one shingle, a text
    without words has none.
    """
    for _, hashes, bounds in word_hashes(texts, lower=True):
        all_grams = grams(hashes, k)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= k:
                yield np.unique(all_grams[a:b - k + 1])
            else:
                yield grams(hashes[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)
