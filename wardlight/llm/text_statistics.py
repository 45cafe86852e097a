"""Language-agnostic statistics to separate prose from menus, all caps, symbol noise and repetition."""

import string

import numpy as np
import pyarrow as pa

from wardlight.llm.arrays import Ragged, chunk_slices
from wardlight.llm.fingerprints import shingle_hashes, word_hashes, word_offsets

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "loud_marks": "!?",
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION + "!?"
    ),
    "line_ends": "\n",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "sentence_ends",
    "repeated_words",
    "stutters",
    "repeated_trigrams",
    "word_concentration",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` over each full text. Null or empty texts get zeros."""
    chunk_stats = (
        _chunk_statistics(Ragged.of_bytes(texts[chunk]))
        for chunk in chunk_slices(texts)
    )
    return np.vstack([np.empty((0, len(STATISTICS))), *chunk_stats])


def _chunk_statistics(texts: Ragged) -> np.ndarray:
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    classes = byte_to_class[texts.values]
    stats = {
        name: np.diff(
            np.searchsorted(np.flatnonzero(classes == class_id), texts.bounds)
        )
        / np.maximum(texts.lengths, 1)
        for class_id, name in enumerate(_BYTE_CLASSES)
    }

    starts, ends = word_offsets(texts)
    words = word_hashes(texts, starts, ends)
    n_words = np.maximum(words.lengths, 1)
    distinct_words, counts = words.tallied()
    trigrams = shingle_hashes(words, 3)
    repeats_previous = np.append(False, np.append(np.diff(words.values) == 0, False))
    repeats_previous[words.starts] = False
    ends_sentence = np.isin(texts.values[ends - 1], list(b".!?"))
    stats |= {
        "log_words": np.log1p(words.lengths),
        "log_word_length": np.log1p(words.sums(ends - starts) / n_words),
        "short_words": words.sums(ends - starts <= 3) / n_words,
        "sentence_ends": words.sums(ends_sentence) / n_words,
        "repeated_words": (words.lengths - distinct_words.lengths) / n_words,
        "stutters": words.sums(repeats_previous) / n_words,
        "repeated_trigrams": (trigrams.lengths - trigrams.tallied()[0].lengths)
        / n_words,
        "word_concentration": np.sqrt(distinct_words.sums(counts * (counts - 1)))
        / n_words,
    }
    return np.column_stack([stats[name] for name in STATISTICS])
