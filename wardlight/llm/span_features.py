"""Candidate span generation and span-level features for PII detection.

An entity has at most `MAX_TOKENS` tokens. Most entity types contain a trigger: a digit, a plain or
obfuscated at sign, or a title. For those types, only spans with a trigger need to be scored. For
any other type, every span of the text is a candidate.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from wardlight.llm.fingerprints import splitmix64, window_hashes
from wardlight.llm.semi_crf import Segments

MAX_TOKENS = 16
N_FEATURES = 1 << 17

# Honorifics and street suffixes.
TITLES = ("Mr", "Mrs", "Ms", "Mx", "Dr", "Prof")
STREET_WORDS = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Drive",
    "Boulevard",
    "Court",
    "Ave",
    "Rd",
)

# The lookahead rejects most positions with one check instead of one per alternative.
TRIGGER_PATTERN = (
    rf"(?=[0-9@\[(A-Z])(?:[0-9@]+|[\[(](?:at|AT)[\])]|(?:{'|'.join(TITLES)})\.? )"
)
_TOKEN = re.compile(r"[\[(](?:at|AT|dot|DOT|\.)[\])]|[0-9]+|[^\W\d_]+|\S")
_BOUNDARY_TOKEN = "\0"
_SPELLED_SYMBOL_HASHES = [zlib.crc32(word) for word in (b"at", b"dot")]
_TOKENS_PER_BATCH = 1 << 13
_DOUBLED_DIGITS = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


def _token_shape(token: str) -> str:
    if token.isascii() and token.isdigit():
        return "9" * min(len(token), 20)
    if token in TITLES or token in STREET_WORDS:
        return "title" if token in TITLES else "street"
    if token.isalpha():
        return "upper" if token.isupper() else "capital" if token.istitle() else "lower"
    return token if len(token) == 1 else "[@]" if "at" in token.lower() else "[.]"


def _token_features(token: str) -> tuple[int, ...]:
    """Return a token's shape and spelling hashes, then its value for each of `_COUNT_FEATURES`."""
    shape = _token_shape(token)
    n_digits = len(token) if shape[0] == "9" else 0
    is_at_sign = shape in ("@", "[@]")
    return (
        zlib.crc32(shape.encode()),
        zlib.crc32(token.lower().encode()) if token.isalpha() else 0,
        token == _BOUNDARY_TOKEN,
        bool(n_digits) or is_at_sign or shape == "title",
        bool(n_digits),
        n_digits,
        n_digits > 3 or (n_digits == 3 and token > "255"),
        token.isalpha(),
        is_at_sign,
        shape in (".", "[.]"),
        shape in ("[@]", "[.]"),
        token in "+(",
    )


_COUNT_FEATURES = (
    *("edges", "triggers", "numbers", "digits", "large_numbers", "words"),
    *("at_signs", "dots", "disguises", "openers"),
)


class Tokens:
    """The concatenated tokens of several texts, with two boundary tokens on each side of a text.

    With `every_span`, candidates need no trigger, and features include words as well as shapes.
    """

    def __init__(self, texts: Sequence[str], every_span: bool = False) -> None:
        self.every_span = every_span
        separator = f" {_BOUNDARY_TOKEN} {_BOUNDARY_TOKEN} "
        matches = list(_TOKEN.finditer(separator.join(["", *texts, ""])))
        tokens = [match[0] for match in matches]
        self.starts, self.ends = np.array([match.span() for match in matches]).T
        self.piece_starts = np.cumsum(
            [len(separator), *(len(text) + len(separator) for text in texts)]
        )

        self.shapes, self.spellings, *counts = np.array(
            list(map(cache(_token_features), tokens))
        ).T
        if every_span:
            is_spelled_symbol = np.isin(self.spellings, _SPELLED_SYMBOL_HASHES)
            self.shapes = np.where(is_spelled_symbol, self.spellings, self.shapes)
        self.amounts = dict(zip(_COUNT_FEATURES, counts, strict=True))
        self.spaced = self.starts > np.roll(self.ends, 1)
        obfuscated = self.amounts["disguises"]
        self.amounts["spaces"] = self.spaced & (
            obfuscated + np.roll(obfuscated, 1) == 0
        )
        self.before = {
            name: _prefix_sums(values) for name, values in self.amounts.items()
        }
        is_word = self.amounts["words"] > 0
        is_word_or_boundary = is_word | (self.amounts["edges"] > 0)
        self.last_word = np.maximum.accumulate(
            np.arange(len(matches)) * is_word_or_boundary
        )

        digit_string = "".join(
            tokens[i] for i in np.flatnonzero(self.amounts["numbers"])
        )
        digits = np.frombuffer(digit_string.encode(), np.uint8) - ord("0")
        is_even = np.arange(len(digits)) % 2 == 0
        luhn_terms = [
            np.where(mask, digits, _DOUBLED_DIGITS[digits])
            for mask in (~is_even, is_even)
        ]
        self.luhn_before = np.stack([_prefix_sums(values) for values in luhn_terms])

    def candidates(self) -> Iterator[Segments]:
        """Yield batches of spans with a trigger and valid endpoints, or all spans if `every_span`."""
        is_valid_end = (
            self.amounts["words"] + self.amounts["numbers"] > 0
        ) | self.every_span
        valid_starts = np.flatnonzero(is_valid_end | (self.amounts["openers"] > 0))
        for batch in np.array_split(
            valid_starts, 1 + len(valid_starts) // _TOKENS_PER_BATCH
        ):
            starts = np.repeat(batch, MAX_TOKENS)
            ends = np.minimum(
                starts + np.tile(np.arange(MAX_TOKENS), len(batch)) + 1,
                len(is_valid_end),
            )
            n_boundaries, n_triggers = (
                self.before[n][ends] - self.before[n][starts]
                for n in _COUNT_FEATURES[:2]
            )
            valid = (
                is_valid_end[ends - 1]
                & (n_boundaries == 0)
                & ((n_triggers > 0) | self.every_span)
            )
            if valid.any():
                yield Segments(
                    starts[valid],
                    ends[valid],
                    self._features(starts[valid], ends[valid]),
                )

    def _features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        def count(name: str, cap: int, skip: int = 0) -> np.ndarray:
            return np.minimum(
                self.before[name][ends] - self.before[name][starts + skip], cap
            )

        shape = self.shapes
        spaced = self.spaced
        last = ends - 1
        first_digit = self.before["digits"][starts]
        end_digit = self.before["digits"][ends]
        parity = end_digit % 2
        luhn_sum = (
            self.luhn_before[parity, end_digit] - self.luhn_before[parity, first_digit]
        )
        has_words = count("words", 1)
        n_spaces = count("spaces", 6, skip=1)
        templates = (
            (np.zeros_like(starts),),
            (ends - starts,),
            (shape[starts], self._layouts(starts, ends)),
            (spaced[starts], np.where(spaced[starts], 0, shape[starts - 1])),
            (
                spaced[ends],
                np.where(spaced[ends], 0, 2 * shape[ends] + spaced[ends + 1]),
            ),
            (shape[starts - 1], spaced[starts], shape[starts]),
            (shape[last], spaced[ends], shape[ends]),
            (shape[starts], spaced[starts + 1], shape[starts + 1]),
            (shape[last - 1], spaced[last], shape[last]),
            (count("digits", 21), luhn_sum % 10 == 0, has_words),
            (
                count("numbers", 8),
                count("large_numbers", 1),
                count("dots", 5),
                has_words,
            ),
            (count("at_signs", 2), count("dots", 1), n_spaces > 0),
            (count("words", 6), n_spaces),
            (self.spellings[self.last_word[starts - 1]],),
        )
        if self.every_span:
            templates += ((self.spellings[starts],), (self.spellings[last],))
        feature_ids = np.empty((len(starts), len(templates)), np.int32, order="F")
        for template_id, template in enumerate(templates):
            key = np.full(len(starts), template_id, np.uint64)
            for part in template:
                key = key * np.uint64(0x100000001B3) + part.astype(np.uint64)
            feature_ids[:, template_id] = splitmix64(key) % N_FEATURES
        return feature_ids

    def _layouts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the shapes and spacing of each span's tokens, excluding the first token."""
        low, high = starts.min(), ends.max()
        spaced_shapes = 2 * self.shapes[low:high] + self.spaced[low:high]
        layouts = np.zeros(len(starts), np.uint64)
        for width in range(1, MAX_TOKENS):
            span_idx = np.flatnonzero(ends - starts - 1 == width)
            layouts[span_idx] = window_hashes(spaced_shapes, width)[
                starts[span_idx] + 1 - low
            ]
        return layouts


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values, dtype=np.int64))
