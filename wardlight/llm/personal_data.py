"""Detect and mask personal data (PII).

Regex rules with validators detect the four entity kinds that have a strict format. A semi-Markov
conditional random field (CRF) covers what they miss: local phone numbers, obfuscated addresses,
adjacent numbers that run together, social security numbers, street addresses and names with titles.
It can be trained on annotated sentences to detect more, such as names without a title.
"""

import re
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import chunk_slices
from wardlight.llm.corpus import bounded_sample
from wardlight.llm.planted_entities import Example, generate_synthetic_examples
from wardlight.llm.semi_crf import LabelledSequence, Segments, SemiCrf
from wardlight.llm.span_features import MAX_TOKENS, N_FEATURES, TRIGGER_PATTERN, Tokens
from wardlight.llm.spans import SPANS_TYPE, Rule, bind, sort_spans, mask_spans

MAX_EXAMPLES = 2000
_EPOCHS = 3


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)

    return bind(_extract_digits(match), is_valid)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
PATTERN_RULES = (
    Rule(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets),
    Rule("card", r"[0-9](?:[\x20-]?+[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_extract_digits(m)).between(10, 15),
    ),
)


@dataclass(frozen=True)
class EntityTagger:
    """Entity tagger backed by a fitted semi-Markov CRF (`field`).

    `kinds` maps the CRF's type indices to entity kinds. If `every_span` is true, all spans of a
    text are scored; otherwise only those containing a trigger are.
    """

    kinds: tuple[str, ...]
    field: SemiCrf
    every_span: bool = False

    @classmethod
    def fit(cls, examples: Sequence[Example], seed: int = 42) -> "EntityTagger":
        """Train a tagger on short labelled texts.

        Enables `every_span` unless the spans containing a trigger cover all entities. Warns about
        entities that are too long or do not align with token boundaries.
        """
        entities = [
            (kind, text[a:b]) for text, spans in examples for kind, a, b in spans
        ]
        kinds = tuple(sorted({kind for kind, _ in entities}))
        n_spans = sum(
            len({(start, end) for _, start, end in spans}) for _, spans in examples
        )
        every_span = not all(
            re.search(TRIGGER_PATTERN, mention) for _, mention in entities
        )
        labelled = list(_encode_examples(examples, kinds, every_span))
        if not every_span and _count_entities(labelled) < n_spans:
            labelled_all_spans = list(
                _encode_examples(examples, kinds, every_span=True)
            )
            if _count_entities(labelled_all_spans) > _count_entities(labelled):
                every_span, labelled = True, labelled_all_spans
        if n_skipped := n_spans - _count_entities(labelled):
            reason = f"they split a token or have more than {MAX_TOKENS} tokens"
            warnings.warn(
                f"{n_skipped} entities cannot be learned: {reason}", stacklevel=2
            )
        return cls(
            kinds,
            SemiCrf.fit(labelled, N_FEATURES, len(kinds), _EPOCHS, seed),
            every_span,
        )

    def entities(self, texts: Sequence[str | None]) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) entities in each text's highest-scoring labelling."""
        tokens = Tokens([text or "" for text in texts], self.every_span)
        predictions = [[] for _ in texts]
        for start, end, kind_index in self.field.decode(tokens.candidates()):
            row = (
                np.searchsorted(tokens.piece_starts, tokens.starts[start], side="right")
                - 1
            )
            offset = tokens.piece_starts[row]
            span = int(tokens.starts[start] - offset), int(
                tokens.ends[end - 1] - offset
            )
            predictions[row].append((self.kinds[kind_index], *span))
        return predictions

    def spans(self, text: Column) -> Column:
        @F.arrow_udf(SPANS_TYPE)
        def tag_entities(texts: pa.Array) -> pa.Array:
            batches = (
                self.entities(texts[chunk].to_pylist()) for chunk in chunk_slices(texts)
            )
            span_type = pa.struct(
                {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
            )
            return pa.array(
                [spans for batch in batches for spans in batch], pa.list_(span_type)
            )

        return tag_entities(text)


def train_tagger(
    docs: DataFrame,
    annotated: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 42,
) -> EntityTagger:
    """Train a tagger on `max_examples` synthetic examples generated from `docs`, plus a sample of
    up to `max_examples` `annotated` sentences (`text`, `spans`) if provided."""
    examples = generate_synthetic_examples(docs, max_examples, seed)
    if annotated is not None:
        sample = bounded_sample(
            annotated.select("text", "spans").dropna(), max_examples, seed
        )
        for text, spans in sample.collect():
            examples.append(
                (text, [(span.kind, span.start, span.end) for span in spans])
            )
    return EntityTagger.fit(examples, seed)


def find_personal_data(docs: DataFrame, tagger: EntityTagger) -> DataFrame:
    """Detect and mask personal data in each row, without a shuffle.

    Returns `doc_id`, `pattern_spans` (regex matches), `spans` (regex and tagger matches) and the
    `masked` text. Spans are deduplicated and sorted by start, then by kind. Null or empty text has
    no spans and is returned unchanged. Rows with null or duplicate ids are preserved, extra columns
    are ignored, and empty input returns no rows.
    """
    kinds = list(dict.fromkeys([*(rule.kind for rule in PATTERN_RULES), *tagger.kinds]))
    text = F.col("text")
    candidate_text = F.col("suspect")
    utf8_text = F.make_valid_utf8(text)
    has_trigger = text.rlike(TRIGGER_PATTERN)
    pattern_spans = F.concat(*(rule.spans(candidate_text) for rule in PATTERN_RULES))
    tagger_spans = tagger.spans(text if tagger.every_span else candidate_text)
    return (
        docs.select(
            "doc_id",
            utf8_text.alias("text"),
            F.when(has_trigger, utf8_text).alias("suspect"),
        )
        .withColumns(
            {"pattern_spans": sort_spans(pattern_spans, kinds), "tagged": tagger_spans}
        )
        .withColumn("spans", sort_spans(F.concat("pattern_spans", "tagged"), kinds))
        .select(
            "doc_id",
            "pattern_spans",
            "spans",
            mask_spans(text, F.col("spans")).alias("masked"),
        )
    )


def _count_entities(labelled: Sequence[LabelledSequence]) -> int:
    return sum(np.count_nonzero(example.types >= 0) for example in labelled)


def _encode_examples(
    examples: Sequence[Example], kinds: Sequence[str], every_span: bool
) -> Iterator[LabelledSequence]:
    tokens = Tokens([text for text, _ in examples], every_span)
    batches = [
        (batch.starts, batch.ends, batch.features) for batch in tokens.candidates()
    ]
    if not batches:
        return
    starts, ends, features = map(np.concatenate, zip(*batches, strict=True))
    bounds = np.searchsorted(tokens.starts[starts], tokens.piece_starts)
    for i in np.flatnonzero(np.diff(bounds)):
        rows = slice(bounds[i], bounds[i + 1])
        offset = tokens.piece_starts[i]
        char_starts = tokens.starts[starts[rows]] - offset
        char_ends = tokens.ends[ends[rows] - 1] - offset
        types = np.full(len(char_starts), -1)
        for kind, start, end in examples[i][1]:
            types[(char_starts == start) & (char_ends == end)] = kinds.index(kind)
        first_token = starts[rows].min()
        segments = Segments(
            starts[rows] - first_token, ends[rows] - first_token, features[rows]
        )
        yield LabelledSequence(segments.ends.max(), segments, types)
