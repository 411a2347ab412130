"""Words of many texts at once, as 64-bit hashes of their UTF-8 bytes.

Texts arrive as Arrow string columns. The words of a whole batch are cut and
hashed with array operations over the bytes, so no Python object is made for a
word. A byte table says which bytes belong to words and folds A-Z to a-z; two
words are taken as equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
GROUP_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1


class Words(NamedTuple):
    """Words in text order. Those of row ``r`` are ``first[r]:first[r + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_table(in_word: Callable[[int], bool], fold_case: bool = True) -> np.ndarray:
    """A random value for every byte of a word, upper case as lower case if folded; 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[[b for b in range(256) if not in_word(b)]] = 0
    return codes


#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = _byte_table(lambda b: b >= 128 or chr(b).isalnum())
#: Everything but blanks, tabs and line ends.
VISIBLE = _byte_table(lambda b: b not in b" \t\n\v\f\r")
#: The same, with upper and lower case apart.
AS_WRITTEN = _byte_table(lambda b: b not in b" \t\n\v\f\r", fold_case=False)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    def run(base: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def _words_of_piece(data: np.ndarray, breaks: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes, starts and ends of the words in ``data``; no word spans a break."""
    codes = table[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = codes != 0
    begins = inside[1:-1] & ~inside[:-2]
    finish = inside[1:-1] & ~inside[2:]
    begins[breaks] |= inside[1:-1][breaks]
    before = breaks[breaks > 0] - 1
    finish[before] |= inside[1:-1][before]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finish) + 1
    power, inverse = _powers(1 << max(20, (len(data) - 1).bit_length()))
    codes *= power[:len(data)]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), starts, ends


def cut_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """The words of the texts ``data[offsets[r]:offsets[r + 1]]``.

    Long data is worked off in pieces that end at a separator, so memory
    follows the number of words and not eight times the number of bytes.
    """
    found, low, end = [], int(offsets[0]), int(offsets[-1])
    while low < end:
        high, step = min(low + PIECE_BYTES, end), PIECE_BYTES
        while high < end:
            gaps = np.flatnonzero(table[data[high - step:high]] == 0)
            if len(gaps):
                high += int(gaps[-1]) + 1 - step
                break
            high = min(high + step, end)
        inner = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        hashes, starts, ends = _words_of_piece(data[low:high], inner, table)
        found.append((hashes, starts + low, ends + low))
        low = high
    if not found:
        nothing = np.zeros(0, dtype=np.int64)
        return Words(nothing.astype(np.uint64), nothing, nothing, np.zeros(len(offsets), dtype=np.int64))
    hashes, starts, ends = (np.concatenate(part) for part in zip(*found, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def word_groups(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """Cut a column into runs of rows of a few megabytes: (first row, end row, bytes, words)."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + GROUP_BYTES, side="right")) - 1)
        yield low, high, data, cut_words(data, offsets[low:high + 1], table)
        low = high


def word_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a row, and the index of each run's first word."""
    n, total = len(words.hashes), 0
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    for j in range(size):
        total = total + padded[j:j + n] * np.uint64(pow(_BASE, 2 * j + 3, 1 << 64))
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their rows; a shorter text is one shingle."""
    hashes, at = word_runs(words, size)
    rows = words.rows()[at]
    length = np.diff(words.first)
    for k in range(1, size):
        if (short := np.flatnonzero(length == k)).size:
            more, first = word_runs(words, k)
            own = np.isin(first, words.first[short])
            hashes, rows = np.concatenate([hashes, more[own]]), np.concatenate([rows, words.rows()[first[own]]])
    return hashes, rows
