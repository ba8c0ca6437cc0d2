"""Text columns as numpy arrays: bytes with offsets, words, and hashes of spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

# A word is a run of bytes other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAK = np.zeros(256, bool)
WORD_BREAK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes as one array, and where each row starts in it (one more entry than rows).

    Null rows are empty.
    """
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    starts = starts.astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        first = 0
        while first < batch.num_rows:
            limit = (ends[first - 1] if first else 0) + size
            last = max(first + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each row (plus the total)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    inside = ~WORD_BREAK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


class SpanHasher:
    """64-bit hashes of any spans of a sequence, each from two running sums.

    A span's hash depends on its items alone, not on where it stands.  Tables grow to the longest sequence.
    """

    def __init__(self, seed: int = 7) -> None:
        self.byte_values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, items: np.ndarray) -> np.ndarray:
        """Running sums over bytes (uint8) or 64-bit item hashes."""
        if items.dtype == np.uint8:
            items = self.byte_values[items]
        n = len(items)
        if len(self.up) <= n:
            size = max(n + 1, 2 * len(self.up))
            base = 0xD1342543DE82EF95
            for name, factor in (("up", base), ("down", pow(base, -1, 1 << 64))):
                table = np.full(size, factor, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(items * self.up[:n], out=total[1:])
        return total

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every span, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
