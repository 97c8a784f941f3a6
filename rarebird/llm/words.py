"""Words and word shingles of a text, as 64-bit hashes computed with array operations.

A word is a run of characters other than space and the control characters
0x09 to 0x0D; only A-Z are lower-cased.
"""

from __future__ import annotations

import numpy as np

#: The same words as a regular expression for Spark's own functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PERIOD = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_POWER = np.cumprod(np.full(_PERIOD, 0xD1342543DE82EF95, dtype=np.uint64))
_PLACE = mix(np.arange(101, 165, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def lowered_bytes(text: str) -> np.ndarray:
    """The UTF-8 bytes of a text with A-Z in lower case."""
    return _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]


def word_spans(data: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in an array of bytes; ``between`` flags the bytes that part words."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~between[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash per span; spans are in order and do not overlap."""
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    size = end - start
    edge = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(edge, size)
    part = _BYTE[data[place + np.repeat(start, size)]] * _POWER[place % _PERIOD]
    return mix(np.add.reduceat(part, edge) + size.astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of the text, in order."""
    data = lowered_bytes(text)
    return span_hashes(data, *word_spans(data))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words, or none at all, has an empty set.
    """
    words = word_hashes(text) if text else np.empty(0, dtype=np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total += words[k:k + n] * _PLACE[k]
    return np.unique(mix(total))
