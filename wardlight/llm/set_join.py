"""Set similarity join within a bounded tile, using the PPJoin+ filters (Xiao et al. 2008).

Each set is represented by its size and its tokens in ascending frequency order. Tokens unique to
one set would sort first and can never match, so they are omitted and only count towards the size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from wardlight.llm.arrays import Ragged, concat_ranges, run_starts

LINKS_SCHEMA = "doc_id long, other_id long, n_common long, n_either long"
_SUFFIX_PARTS = 8


def join_tile(tile: pa.Table, threshold: Fraction, spanning_only: bool) -> pa.Table:
    """Return the similar pairs within a tile, or across its sides if `side` has two values.

    A pair is left to another tile unless its first common token is at a position listed in `led`.
    It was already compared if both rows have a `former_chunk` and these are equal or parent/child.
    With `spanning_only`, pairs already in the same connected component are not verified.
    """
    tile = tile.sort_by([("side", "ascending"), ("doc_id", "ascending")])
    ids, sizes, sides, prev_chunks = (
        tile[name].to_numpy() for name in ("doc_id", "size", "side", "former_chunk")
    )
    index = PrefixIndex(Ragged.of_lists(tile["tokens"]), sizes, threshold)
    owned_positions = Ragged.of_lists(tile["led"])
    is_owned = np.zeros(len(index.ranks), bool)
    is_owned[
        owned_positions.values + np.repeat(index.starts, owned_positions.lengths)
    ] = True

    component = np.arange(len(tile))
    right_start = int(np.searchsorted(sides, sides[-1]))
    links = []
    for row in range(right_start or len(tile) - 1):
        eligible = component != component[row]
        eligible[: right_start or row] = False
        if chunk := prev_chunks[row]:
            eligible &= (
                (prev_chunks != chunk)
                & (prev_chunks != chunk // 2)
                & (prev_chunks // 2 != chunk)
            )
        matches, overlaps = index.similar(row, eligible, is_owned)
        if spanning_only and len(matches):
            matched_components, first_idx = np.unique(
                component[matches], return_index=True
            )
            component[np.isin(component, matched_components)] = component[row]
            matches = matches[first_idx]
            overlaps = overlaps[first_idx]
        pair = np.minimum(ids[row], ids[matches]), np.maximum(ids[row], ids[matches])
        links.append(
            np.stack([*pair, overlaps, sizes[row] + sizes[matches] - overlaps])
        )
    columns = np.hstack([np.empty((4, 0), np.int64), *links])
    return pa.table(list(columns), ["doc_id", "other_id", "n_common", "n_either"])


class PrefixIndex:
    """Sets with an inverted index of their prefixes. Positions index the flattened token array."""

    def __init__(self, tokens: Ragged, sizes: np.ndarray, threshold: Fraction) -> None:
        self.sizes, self.threshold = sizes, threshold
        self.starts = tokens.starts
        self.ends = tokens.ends
        self.rows = tokens.rows()
        vocabulary, self.ranks = np.unique(tokens.values, return_inverse=True)
        self.n_ranks = len(vocabulary)
        self.cells = self.rows * self.n_ranks + self.ranks
        self.prefix_lengths = tokens.lengths - _ceil_multiply(sizes, threshold) + 1
        positions = concat_ranges(self.starts, self.prefix_lengths)
        self.postings = positions[np.argsort(self.ranks[positions])]
        self.n_postings = np.bincount(self.ranks[positions], minlength=self.n_ranks)
        self.first_posting = np.cumsum(self.n_postings) - self.n_postings

    def similar(
        self, row: int, eligible: np.ndarray, is_owned: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible sets that meet the Jaccard threshold with `row`, and their overlaps."""
        candidates, overlaps, first_pos, probe_pos, match_pos = self._join_prefixes(
            row, eligible
        )
        size = self.sizes[row]
        sizes = self.sizes[candidates]
        required = (
            _ceil_multiply(size + sizes, self.threshold / (1 + self.threshold))
            - overlaps
        )
        length_ok = np.minimum(size, sizes) >= _ceil_multiply(
            np.maximum(size, sizes), self.threshold
        )
        position_ok = (
            np.minimum(self.ends[row] - probe_pos, self.ends[candidates] - match_pos)
            >= required
        )

        selected = np.flatnonzero(is_owned[first_pos] & length_ok & position_ok)
        if len(selected):
            bounds = self._suffix_bounds(
                row, candidates[selected], probe_pos[selected], match_pos[selected]
            )
            selected = selected[bounds >= required[selected]]
            suffix_overlaps = self._suffix_overlaps(
                row, candidates[selected], match_pos[selected]
            )
            overlaps[selected] += suffix_overlaps
            selected = selected[suffix_overlaps >= required[selected]]
        return candidates[selected], overlaps[selected]

    def _join_prefixes(self, row: int, eligible: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each eligible set sharing a prefix token with `row`, return its row, the prefix overlap,
        the first common token's position in `row`, and both sets' positions after the last one.
        """
        prefix = self.starts[row] + np.arange(self.prefix_lengths[row])
        counts = self.n_postings[self.ranks[prefix]]
        match_pos = self.postings[
            concat_ranges(self.first_posting[self.ranks[prefix]], counts)
        ]
        hits = np.flatnonzero(eligible[self.rows[match_pos]])
        hits = hits[np.argsort(match_pos[hits])]
        probe_pos = np.repeat(prefix, counts)[hits]
        match_pos = match_pos[hits]
        first = run_starts(self.rows[match_pos])
        overlaps = np.diff(first, append=len(hits))
        last = first + overlaps - 1
        return (
            self.rows[match_pos[first]],
            overlaps,
            probe_pos[first],
            probe_pos[last] + 1,
            match_pos[last] + 1,
        )

    def _suffix_bounds(
        self,
        row: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        match_pos: np.ndarray,
    ) -> np.ndarray:
        """Return upper bounds on suffix overlap. Pivot tokens, located by binary search, partition
        both suffixes, and each pair of partitions overlaps by at most the shorter one's length.
        """
        steps = np.arange(_SUFFIX_PARTS + 1)
        probe_splits = (
            probe_pos[:, None]
            + (self.ends[row] - probe_pos)[:, None] * steps // _SUFFIX_PARTS
        )
        pivots = self.ranks[np.minimum(probe_splits[:, 1:-1], self.ends[row] - 1)]
        pivot_pos = np.searchsorted(
            self.cells, candidates[:, None] * self.n_ranks + pivots
        )
        match_splits = np.c_[
            match_pos, np.maximum(pivot_pos, match_pos[:, None]), self.ends[candidates]
        ]
        return np.minimum(np.diff(probe_splits), np.diff(match_splits)).sum(axis=1)

    def _suffix_overlaps(
        self, row: int, candidates: np.ndarray, match_pos: np.ndarray
    ) -> np.ndarray:
        in_probe = np.zeros(self.n_ranks, bool)
        in_probe[self.ranks[self.starts[row] : self.ends[row]]] = True
        lengths = self.ends[candidates] - match_pos
        suffixes = Ragged.of_lengths(
            self.ranks[concat_ranges(match_pos, lengths)], lengths
        )
        return suffixes.sums(in_probe[suffixes.values])


def _ceil_multiply(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-values * factor.numerator // factor.denominator)
