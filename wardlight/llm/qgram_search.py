"""Approximate passage search in text using the q-gram lemma (Jokinen and Ukkonen 1991).

An edit changes at most q of a passage's q-grams and shifts the rest by at most one diagonal, so a
match of m characters with k edits has at least m + 1 - q(k + 1) shared q-grams on k + 1 adjacent
diagonals. A passage may start at any character of an indexed section, so each band that meets this
threshold is scanned with a sliding window. Only windows that also meet the threshold are aligned.
The filter has no false negatives.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from wardlight.llm.arrays import concat_ranges, run_starts
from wardlight.llm.fingerprints import window_hashes

_SPACE = 0x20
# A lone surrogate, which never occurs in valid text.
_FILLER = "\ud800"
_CHARACTERS_AT_ONCE = 1 << 17
_HITS_AT_ONCE = 1 << 20
_BANDS_PER_BATCH = 1 << 11
_DIAGONALS_PER_CELL = 8
_DIAGONAL_BITS = 40
# Each alignment cell is packed as edit count * _EDIT_COST + the starting diagonal of its path.
_EDIT_COST = 1 << 12


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    category = unicodedata.category(character)
    return (
        _SPACE
        if category[0] in "PZ" or category in ("Cc", "Cf")
        else ord(character.lower()[0])
    )


_NORMALIZATION_TABLE = np.array(
    [_normalize_code_point(code) for code in range(0x10000)], np.uint16
)


@dataclass(frozen=True)
class Normalised:
    """Lowercased texts, with each run of punctuation and whitespace collapsed to a single space."""

    characters: np.ndarray
    origins: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], gap: int = 0) -> "Normalised":
        """Concatenate and normalise the texts, padding each with `gap` non-matching characters."""
        joined = (_FILLER * gap).join([*texts, ""]).encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(joined, np.uint32)
        codes = np.where(
            codes < len(_NORMALIZATION_TABLE),
            _NORMALIZATION_TABLE.take(codes, mode="clip"),
            codes,
        )
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        origins = np.flatnonzero(keep_mask)
        return cls(
            codes[origins],
            origins,
            np.cumsum([0, *(len(text) + gap for text in texts)]),
        )

    def as_text(self) -> str:
        return self.characters.tobytes().decode("utf-32-le").strip(" ")


class PassageIndex:
    """Inverted q-gram index over normalised sections, each at least q characters long.

    Every window of `passage_chars` characters in a section is a passage. The whole section is a
    single passage if it is shorter than that, or if `passage_chars` is not set.
    """

    def __init__(
        self,
        sections: Sequence[str],
        q: int,
        edit_rate: float,
        passage_chars: int | None = None,
    ) -> None:
        sizes = np.array([len(section) for section in sections])
        self.q, self.longest = q, int(sizes.max())
        self.window = min(passage_chars or self.longest, self.longest)
        self.lengths = np.minimum(sizes, self.window)
        self.characters = np.array(sections).view(np.uint32).reshape(len(sections), -1)
        uncapped_budgets = (self.lengths * edit_rate + 1e-9).astype(int)
        self.budgets = np.minimum(uncapped_budgets, self.lengths // q - 1)
        self.least_hits = self.lengths + 1 - q * (self.budgets + 1)
        self.most_edits = int(self.budgets.max())
        self.band_width = _DIAGONALS_PER_CELL + 2 * self.most_edits

        self.starts_passage = np.zeros(
            (len(sections), self.longest - self.window + 1), bool
        )
        for start_mask, section in zip(self.starts_passage, sections, strict=True):
            start_mask[_distinct_window_starts(section, self.window)] = True

        n_grams = sizes - q + 1
        positions = concat_ranges(self.longest * np.arange(len(sections)), n_grams)
        self.slot_bits = min(len(positions).bit_length() + 3, 23)
        unpadded = self.characters[np.arange(self.longest) < sizes[:, None]]
        slots = self._slots(unpadded)[concat_ranges(np.cumsum(sizes) - sizes, n_grams)]
        section, offset = np.divmod(positions[np.argsort(slots)], self.longest)
        self.postings = (section << _DIAGONAL_BITS) + self.longest - offset
        counts = np.bincount(slots, minlength=1 << self.slot_bits)
        self.is_used = counts > 0
        self.first_posting = np.append(0, np.cumsum(counts)).astype(np.int32)

    def matches(self, text: np.ndarray) -> np.ndarray:
        """Return (section, start, end, min edits) rows, merging overlapping matches per band."""
        bands = np.unique(np.concatenate([*self._promising_bands(text, 0, len(text))]))
        batches = np.array_split(bands, 1 + len(bands) // _BANDS_PER_BATCH)
        return np.vstack([self._band_matches(text, batch) for batch in batches])

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        """Hash q-grams to slots. Collisions only add false positives, which alignment rejects."""
        return (window_hashes(characters, self.q) >> (64 - self.slot_bits)).view(
            np.int64
        )

    def _promising_bands(
        self, text: np.ndarray, start: int, end: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate bands for a range of the text.

        A range that is too long or has too many hits is split into two halves that overlap by the
        maximum match length.
        """
        overlap = self.window + self.most_edits
        hits = None
        if end - start <= max(_CHARACTERS_AT_ONCE, 3 * overlap):
            hits = self._hits(text, start, end, must_fit=end - start > 3 * overlap)
        if hits is None:
            middle = (start + end - overlap) // 2
            yield from self._promising_bands(text, start, middle + overlap)
            yield from self._promising_bands(text, middle, end)
            return

        # Every hit starts a band. Prefilter cheaply using the lowest hit threshold of any passage.
        min_hits = int(self.least_hits.min())
        last_hits = hits[min_hits - 1 :]
        starts = np.flatnonzero(last_hits - hits[: len(last_hits)] <= self.most_edits)
        section = hits[starts] >> _DIAGONAL_BITS
        ends = np.searchsorted(hits, hits[starts] + self.budgets[section], side="right")
        cells = (
            hits[starts[ends - starts >= self.least_hits[section]]]
            & -_DIAGONALS_PER_CELL
        )
        yield cells[run_starts(cells)]

    def _hits(
        self, text: np.ndarray, start: int, end: int, must_fit: bool
    ) -> np.ndarray | None:
        """Return sorted integers that pack the section and diagonal of each shared q-gram.

        Returns None if `must_fit` is set and there are more than `_HITS_AT_ONCE` hits.
        """
        slots = self._slots(text[start:end])
        positions = np.flatnonzero(self.is_used[slots])
        slots = slots[positions]
        offsets = self.first_posting[slots]
        counts = self.first_posting[slots + 1] - offsets
        if must_fit and counts.sum() > _HITS_AT_ONCE:
            return None
        return np.sort(
            self.postings[concat_ranges(offsets, counts)]
            + np.repeat(positions + start, counts)
        )

    def _band_matches(self, text: np.ndarray, bands: np.ndarray) -> np.ndarray:
        section, diagonal = np.divmod(bands, 1 << _DIAGONAL_BITS)
        origin = diagonal - self.longest
        band, offset = self._promising_windows(text, section, origin)
        if not len(band):
            return np.empty((0, 4), np.int64)
        windows = np.column_stack(
            [section[band], offset, origin[band] + offset - self.most_edits]
        )
        batches = np.array_split(windows, 1 + len(windows) // _BANDS_PER_BATCH)
        aligned = np.vstack([self._align(text, *batch.T) for batch in batches])
        within_budget = aligned[:, 2] <= self.budgets[section[band]]
        band, (start, end, edits) = band[within_budget], aligned[within_budget].T

        # A band may extend into the next text, so non-overlapping matches must not be merged.
        is_first = np.ones(len(band), bool)
        is_first[1:] = (band[1:] != band[:-1]) | (start[1:] >= end[:-1])
        first_idx = np.flatnonzero(is_first)
        start = np.minimum.reduceat(start, first_idx)
        edits = np.minimum.reduceat(edits, first_idx)
        end = np.maximum.reduceat(end, first_idx)
        return np.column_stack([section[band[first_idx]], start, end, edits])

    def _promising_windows(
        self, text: np.ndarray, section: np.ndarray, origin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band and offset of each passage that meets its hit threshold in that band."""
        n_diagonals = _DIAGONALS_PER_CELL + self.most_edits
        text_slots = self._slots(
            _window_matrix(text, origin, self.longest + n_diagonals)
        )
        section_slots = self._slots(np.ascontiguousarray(self.characters[section].T))
        is_shared = np.zeros(section_slots.shape, bool)
        for shift in range(n_diagonals):
            is_shared |= text_slots[shift : shift + len(section_slots)] == section_slots
        prefix_sums = np.pad(
            np.cumsum(is_shared, axis=0, dtype=np.int32), ((1, 0), (0, 0))
        )
        n_grams = self.window - self.q + 1
        meets_threshold = (
            prefix_sums[n_grams:] - prefix_sums[:-n_grams] >= self.least_hits[section]
        )
        return np.nonzero(meets_threshold.T & self.starts_passage[section])

    def _align(
        self,
        text: np.ndarray,
        section: np.ndarray,
        offset: np.ndarray,
        origin: np.ndarray,
    ) -> np.ndarray:
        """Align whole passages by banded edit distance and return (start, end, edits) rows."""
        lengths = self.lengths[section]
        text_chars = _window_matrix(text, origin, self.window + self.band_width)
        passages = self.characters[section, offset + np.arange(self.window)[:, None]]

        diagonals = np.arange(self.band_width, dtype=np.int32)[:, None]
        costs = np.tile(diagonals, len(section))
        insertion_costs = diagonals * _EDIT_COST
        for row, expected in enumerate(passages):
            next_costs = costs + (
                text_chars[row : row + self.band_width] != expected
            ) * np.int32(_EDIT_COST)
            np.minimum(next_costs[:-1], costs[1:] + _EDIT_COST, out=next_costs[:-1])
            next_costs = (
                np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
            )
            costs = np.where(row < lengths, next_costs, costs)

        edits, start_diagonal = np.divmod(costs.min(axis=0), _EDIT_COST)
        span = np.clip(
            [origin + start_diagonal, origin + costs.argmin(axis=0) + lengths],
            0,
            len(text),
        )
        return np.column_stack([*span, edits])


def _distinct_window_starts(section: str, width: int) -> list[int]:
    """Return one start offset per distinct passage, since duplicates yield the same matches."""
    starts = range(max(len(section) - width, 0) + 1)
    return list({section[start : start + width]: start for start in starts}.values())


def _window_matrix(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return one column of `length` characters per start offset, zero-padded outside the text."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        (positions >= 0) & (positions < len(text)), text.take(positions, mode="clip"), 0
    )
