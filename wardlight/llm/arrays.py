"""NumPy and Arrow helpers for vectorized processing of text batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the text; this size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        column = to_contiguous_array(column)
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.bounds[1:]

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer `weights`, one per value, within each row."""
        return np.diff(
            np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])[self.bounds]
        )

    def tallied(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        starts = np.flatnonzero(is_run_start)
        return Ragged(
            values[starts[:-1]], np.searchsorted(starts, self.bounds)
        ), np.diff(starts)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        value_bytes = self.values.itemsize * int(np.prod(self.values.shape[1:]))
        offsets = pa.array(self.bounds * value_bytes, pa.int32()).buffers()[1]
        data = pa.py_buffer(self.values.tobytes())
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about `CHUNK_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    chunk_starts = run_starts(np.cumsum(sizes) // CHUNK_BYTES).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `CHUNK_BYTES` in its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges defined by `starts`, `lengths` and `step` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - step * offsets, lengths) + np.arange(
        0, step * lengths.sum(), step
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
