"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Words are runs of characters other than the space and the five control characters from tab to carriage
return. They are found in the UTF-8 bytes of an Arrow column, without making a string per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_SPACES = np.array([b in b" \t\n\v\f\r" for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random odd value per byte; A to Z share those of a to z if lower."""
    code = np.arange(256, dtype=np.uint64)
    if lower:
        code[65:91] += np.uint64(32)
    return mix(code + STEP) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    bases = (_BASE, pow(_BASE, -1, 1 << 64))
    powers = [np.concatenate([[np.uint64(1)], np.full(size, b, dtype=np.uint64)]) for b in bases]
    return tuple(np.multiply.accumulate(p) for p in powers)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text in them; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    inside = ~_SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(stops) + 1
    power, inverse = _powers(1 << max(21, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower)[data] * power[: len(data)], out=total[1:])
    words = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return words, np.diff(np.searchsorted(starts, offsets))


def windows(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of width words in a text, the text of each, and the index of its first word."""
    starts = np.cumsum(counts) - counts
    n = np.maximum(counts - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + starts[text]
    value = np.zeros(len(first), dtype=np.uint64)
    for k in range(width):
        value = mix(value * STEP + words[first + k])
    return value, text, first
