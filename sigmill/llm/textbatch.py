"""Words and word n-grams of whole Arrow batches as 64-bit hashes, with numpy.

A word is a run of characters other than space and the ASCII controls 9 to 13.
Texts are hashed as UTF-8 bytes in slices of bounded size, so a very long text
costs memory in proportion to itself and never to its batch. A null text has no
words. Two different words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(int(_P), -1, 1 << 64))
_NGRAM = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


SPACES = [32, *range(9, 14)]
PUNCTUATION = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]


def _byte_values(ignored: list[int]) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    values[65:91] = values[97:123]
    values[ignored] = 0
    return values


_EXACT = _byte_values(SPACES)
_LETTERS = _byte_values(SPACES + PUNCTUATION)
_IS_SPACE = _EXACT == 0
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_P, _P_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row offsets, UTF-8 bytes) for runs of whole texts."""
    column = column.cast(pa.large_string()).fill_null("")
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    low = 0
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, offsets[low:high + 1] - offsets[low], data[offsets[low]:offsets[high]]
        low = high


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of a batch stays small too."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def word_starts(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and each row's first index among them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = _IS_SPACE[data]
    start = ~space
    start[1:] &= space[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[first] = ~space[first]
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(offsets: np.ndarray, data: np.ndarray,
                letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and each row's first index among them.

    A-Z count as a-z. With ``letters``, punctuation after a word is ignored too.
    """
    starts, rows = word_starts(offsets, data)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LETTERS if letters else _EXACT)[data] * power[:len(data)], out=total[1:])
    ends = np.append(starts[1:], len(data))
    return mix((total[ends] - total[starts]) * inverse[starts]), rows


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` have none."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    h = words[:size].copy()
    for k in range(1, n):
        h = h * _NGRAM + words[k:k + size]
    return mix(h)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct ``width``-word shingles of each text, A-Z lower-cased.

    A text with fewer words is one shingle as a whole; a text without words has none.
    """
    for _, offsets, data in text_slices(column):
        words, rows = word_hashes(offsets, data)
        grams = ngram_hashes(words, width)
        for a, b in zip(rows[:-1], rows[1:]):
            if b - a >= width:
                yield np.unique(grams[a:b - width + 1])
            elif b > a:
                yield ngram_hashes(words[a:b], int(b - a)) + np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)


CLASSES = 64
TRIGRAMS = CLASSES ** 3


def _byte_classes(fold_case: bool) -> np.ndarray:
    """a-z, capitals, digits, stop, comma, other marks, symbols, space, line end, UTF-8 heads and tails."""
    classes = np.zeros(256, np.int32)
    classes[97:123] = np.arange(26)
    classes[65:91] = np.arange(26) if fold_case else 26
    classes[48:58] = 27
    classes[PUNCTUATION] = 31
    for byte, kind in ((".", 28), (",", 29), ("!", 30), ("?", 30), (";", 30), (":", 30), ("'", 30), ("\n", 33)):
        classes[ord(byte)] = kind
    classes[:33] = np.where(np.arange(33) == 10, 33, 32)
    classes[128:192] = 35 + np.arange(64) % 29
    classes[192:] = 34
    return classes


_CLASSES = {fold: _byte_classes(fold) for fold in (False, True)}


def trigram_codes(offsets: np.ndarray, data: np.ndarray,
                  fold_case: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code (below ``TRIGRAMS``) of the three bytes from each position on, and where each row's begin and end."""
    if len(data) < 3:
        none = np.zeros(len(offsets) - 1, np.int64)
        return np.zeros(0, np.int32), none, none
    c = _CLASSES[fold_case][data]
    codes = (c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:]
    begin = np.minimum(offsets[:-1], len(codes))
    return codes, begin, np.maximum(begin, np.minimum(offsets[1:] - 2, len(codes)))


def row_sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each ``begin`` up to ``end``."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:], dtype=np.float64)
    return total[end] - total[begin]
