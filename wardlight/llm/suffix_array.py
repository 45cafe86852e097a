"""Two-stage suffix sorting (Itoh and Tanaka 1999, with the suffix types of Ko and Aluru 2003)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wardlight.llm.arrays import concat_ranges, run_starts


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, sorted by their first `depth` bytes.

    Only S-type suffixes (smaller than their successors) are sorted by comparison. They fill the end
    of their first byte's bucket. L-type suffixes fill the front, in the order of their successors,
    so a left-to-right scan reaches each successor in time to induce its predecessor's position.
    """
    is_s_type = smaller_than_successor(data)
    sorted_s_type = _sort_by_prefix(data, np.flatnonzero(is_s_type), depth)
    bucket_sizes = np.bincount(data, minlength=256)
    l_type_counts = np.bincount(data[~is_s_type], minlength=256)
    next_free = np.cumsum(bucket_sizes) - bucket_sizes
    l_type_ends = next_free + l_type_counts

    order = np.empty(len(data), np.int64)
    order[concat_ranges(l_type_ends, bucket_sizes - l_type_counts)] = sorted_s_type
    follows_l_type = np.concatenate([[False], ~is_s_type])
    scan_pos, successors = 0, np.array([len(data)])
    while (next_free < l_type_ends).any():
        induced = successors[follows_l_type[successors]] - 1
        first_bytes = data[induced]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(next_free, counts)] = induced[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free += counts
        first_gap = next_free[np.argmax(next_free < l_type_ends)]
        scan_pos, successors = first_gap, order[scan_pos:first_gap]
    return order


def smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those lexicographically smaller than the next suffix."""
    runs = run_starts(data)
    is_ascending = np.diff(data[runs].astype(np.int16), append=-1) > 0
    return np.repeat(is_ascending, np.diff(runs, append=len(data)))


def adjacent_lcp_lengths(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix lengths of adjacent suffixes in `order`, capped at `depth`."""
    prefixes = _padded_prefixes(data, order, depth)
    mismatches = prefixes[1:] != prefixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(mismatches)), first_mismatch], first_mismatch, depth
    )
    return np.minimum(lcp, len(data) - np.maximum(order[1:], order[:-1]))


def _sort_by_prefix(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Stable-sort suffixes by padded prefix, reversing the input so shorter ones sort first in ties."""
    starts = starts[::-1]
    buffer = pa.py_buffer(_padded_prefixes(data, starts, depth).ravel())
    prefixes = pa.Array.from_buffers(pa.binary(depth), len(starts), [None, buffer])
    return starts[pc.array_sort_indices(prefixes).to_numpy()]


def _padded_prefixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )[starts]
