"""Split texts into keyed pieces so that identical windows always fall in pieces with the same key.

A window's anchor is its minimizer: the fixed-width substring with the smallest hash (Roberts et
al. 2004). It depends only on the window's bytes, and adjacent windows usually share it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlight.llm.arrays import Ragged, run_starts
from wardlight.llm.fingerprints import splitmix64, window_hashes

_WINDOWS_PER_BATCH = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Pieces:
    """Each piece's row index, global byte offsets, key, and whether the key repeats within it."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class Anchoring:
    window: int
    width: int
    seed: int

    @property
    def windows_per_piece(self) -> float:
        """Expected number of windows per piece for random text."""
        return (self.window - self.width + 2) / 2

    def keys(self, column: pa.Array) -> Ragged:
        """Return each text's keys. A piece that may contain a repeated window emits its key twice."""
        pieces = self.pieces(Ragged.of_bytes(column))
        repeats = 1 + pieces.periodic
        lengths = np.bincount(np.repeat(pieces.rows, repeats), minlength=len(column))
        return Ragged.of_lengths(np.repeat(pieces.keys, repeats), lengths)

    def pieces(self, texts: Ragged) -> Pieces:
        """Split texts into pieces shorter than three windows, with each window in one piece."""
        first_windows, anchors, keys = self._anchor_runs(texts.values)
        rows = np.searchsorted(texts.ends, anchors, side="right")
        last_windows = (
            first_windows + np.diff(first_windows, append=len(texts.values)) - 1
        )
        starts = np.maximum(first_windows, texts.starts[rows])
        ends = np.minimum(last_windows + self.window, texts.ends[rows])
        has_window = ends - starts >= self.window
        rows = rows[has_window]
        starts = starts[has_window]
        ends = ends[has_window]
        keys = keys[has_window]

        # In periodic text, the anchor moves every few bytes while the key stays the same.
        block_ids = (starts - texts.starts[rows]) // self.window
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(keys) != 0) | (np.diff(rows) != 0) | (np.diff(block_ids) != 0)
        )
        boundaries = np.flatnonzero(is_boundary)
        first, last = boundaries[:-1], boundaries[1:] - 1
        return Pieces(rows[first], starts[first], ends[last], keys[first], last > first)

    def _anchor_runs(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the first window, anchor offset and key of each run of windows sharing an anchor.

        Minimum hashes are skewed towards zero, so they are rehashed to distribute keys uniformly.
        """
        runs = []
        for offset in range(0, len(data) + 1, _WINDOWS_PER_BATCH):
            batch = data[offset : offset + _WINDOWS_PER_BATCH + self.window - 1]
            hashes = window_hashes(batch, self.width, self.seed)
            indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _sliding_minimum(indexed_hashes, self.window - self.width + 1)
            first_windows = run_starts(minimizers)
            anchors = (minimizers[first_windows] & _LOW_32_BITS_MASK).view(np.int64)
            runs.append((first_windows + offset, anchors + offset, hashes[anchors]))
        first_windows, anchors, keys = map(np.concatenate, zip(*runs, strict=True))
        run_indices = run_starts(anchors)
        return [
            first_windows[run_indices],
            anchors[run_indices],
            splitmix64(keys[run_indices]),
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
