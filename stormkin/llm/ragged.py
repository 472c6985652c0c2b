"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorized processing of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Ragged:
        """View the bytes of a binary or string column without nulls as rows of ``dtype``."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.cast(pa.large_binary())
        _, byte_offsets, data = column.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        byte_offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            byte_offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(len(self), dtype=np.int64), self.lengths)

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> Ragged:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged(
            self.values.take(concat_ranges(self.offsets[rows], lengths)),
            lengths_to_offsets(lengths),
        )

    def heads(self, lengths: np.ndarray) -> Ragged:
        """Return the first ``lengths[i]`` values of each row ``i``."""
        return Ragged(
            self.values.take(concat_ranges(self.starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def padded(self, value: int, before: int = 0, after: int = 0) -> Ragged:
        """Pad each row with ``value``, ``before`` times at the start and ``after`` times at the end."""
        pad_indices = np.concatenate(
            [np.repeat(self.starts, before), np.repeat(self.offsets[1:], after)]
        )
        return Ragged(
            np.insert(self.values, pad_indices, value),
            lengths_to_offsets(self.lengths + before + after),
        )

    def tallied(self) -> tuple[Ragged, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        # For short integers, NumPy's stable sort is a radix sort.
        kind = "stable" if values.itemsize <= 2 else "quicksort"
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort(kind=kind)
        is_first = np.ones(len(values) + 1, dtype=bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        run_starts = np.flatnonzero(is_first)
        return Ragged(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def as_sets(self) -> Ragged:
        """Return each row's distinct values in ascending order."""
        return self.tallied()[0]
