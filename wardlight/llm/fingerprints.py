"""64-bit fingerprints of words, word sequences and sliding windows."""

import numpy as np

from wardlight.llm.arrays import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `width` values by repeatedly doubling the window size."""
    multipliers = iter(
        splitmix64(np.arange(1, 65, dtype=np.uint64) * _INCREMENT + seed) | 1
    )
    hashes = values.astype(np.uint64) * next(multipliers)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * next(multipliers)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def word_offsets(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of words, split on ASCII whitespace."""
    data = texts.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[texts.bounds] = False
    return (
        np.flatnonzero(in_word & ~mid_word[:-1]),
        np.flatnonzero(in_word & ~mid_word[1:]) + 1,
    )


def word_hashes(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return the word fingerprints of each text, hashing words in 8-byte blocks."""
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.values), "<u8", padded, strides=(1,))
    n_blocks = (ends - starts + 7) >> 3
    block_offsets = concat_ranges(starts, n_blocks, step=8)
    bytes_left = (np.repeat(ends, n_blocks) - block_offsets).astype(np.uint64)
    blocks = uint64_view[block_offsets] << (64 - 8 * np.minimum(bytes_left, 8))
    prefix_sums = np.cumsum(splitmix64(blocks + bytes_left * _INCREMENT))
    hashes = np.diff(prefix_sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))
    return Ragged(hashes, np.searchsorted(starts, texts.bounds))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Return the fingerprints of each text's `width`-word shingles.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    padded = np.insert(words.values, np.repeat(words.ends, width - 1), 0)
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.starts + (width - 1) * np.arange(len(words))
    return Ragged.of_lengths(
        window_hashes(padded, width)[concat_ranges(starts, counts)], counts
    )
