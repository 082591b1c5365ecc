"""Hashes of words, lines and shingles of many texts at once, as numpy arrays over the texts' bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked through in groups of about so many bytes, which bounds the memory of a task.
GROUP_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums and products of hashes don't cancel out."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def groups(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, start of each text and the end of the last): parts of ``batch``; null texts are empty."""
    column = batch.column(batch.schema.get_field_index(text))
    column = pc.fill_null(column, "") if column.null_count else column
    wide = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    at = np.frombuffer(column.buffers()[1], wide, len(column) + 1, wide.itemsize * column.offset).astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + GROUP_BYTES, "right")) - 1)
        yield batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def table(test) -> np.ndarray:
    return np.array([bool(test(b)) for b in range(256)])


SPACE = table(lambda b: b == 32 or 9 <= b <= 13)
LINE_END = table(lambda b: b == 10)
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def fold(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, all other bytes as they are."""
    return _FOLD[data]


def pieces(data: np.ndarray, at: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes outside ``between``, and for each text the number of runs before it."""
    inside = ~between[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    starts[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, at)


def hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece, equal for equal bytes.

    Prefix sums of ``value[byte] * base^position`` give the polynomial of any piece in two look-ups;
    the inverse power of the base moves it to position 0.
    """
    if not len(begin):
        return np.zeros(0, np.uint64)
    n = len(data)
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    powers = lambda base: np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], (value[data] * powers(_BASE)).cumsum(dtype=np.uint64)])
    back = powers(pow(_BASE, -1, 1 << 64))
    return mix((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; fewer words, but not none, are one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:len(words) - size + 1 + k]
    return mix(total + np.uint64(size))
