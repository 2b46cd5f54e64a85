"""Word shingles of many texts at once, as 64-bit hashes, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20_240_501)
_LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of ``texts``, and where each text's words begin in that array.

    Words are runs of anything but blanks and the control characters tab to
    carriage return; A-Z count as a-z. Null texts have no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    letters = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~_BLANK[letters]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][np.diff(bounds) > 0]
    begins[firsts] = inside[firsts]
    at = np.flatnonzero(begins)
    words_before = np.searchsorted(at, bounds)
    if not len(at):
        return np.zeros(0, np.uint64), words_before
    letters, starts = letters[inside], np.flatnonzero(begins[inside])
    offset = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    powers = np.cumprod(np.full(int(offset.max()) + 1, _BASE))
    return mixed(np.add.reduceat(_LETTER[letters] * powers[offset], starts)), words_before


def shingle_hashes(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin in that array.

    A text with fewer words has one shingle, the whole of it; one without words has none.
    """
    words, first = word_hashes(texts)
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    length = np.repeat(np.minimum(count, size), runs)
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        more = length > i
        out[more] = mixed(out[more] * _BASE + words[at[more] + i] + np.uint64(i))
    return out, begin


def distinct_sets(texts: pa.StringArray, size: int) -> list[np.ndarray]:
    """Each text's sorted set of shingle hashes."""
    hashes, begin = shingle_hashes(texts, size)
    return [np.unique(hashes[a:b]) for a, b in zip(begin, begin[1:])]
