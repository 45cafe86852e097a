"""Tests for the semi-Markov CRF and PII detection. All names and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    as_tuples,
    collect_by_doc_id,
    make_documents_from_rows,
    make_documents,
    random_text,
    with_invalid_bytes,
)
from tests.support import make_df, physical_plan, collect_rows
from wardlight.llm.personal_data import EntityTagger, find_personal_data, train_tagger
from wardlight.llm.planted_entities import generate_examples_from_snippets
from wardlight.llm.reports import personal_data_report, read_table
from wardlight.llm.semi_crf import LabelledSequence, Segments, SemiCrf
from wardlight.llm.spans import SPANS_TYPE

N_TOKENS, N_TYPES = 5, 2


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_sentences(seed):
    text_pairs = (
        (random_text(5, seed + n), random_text(6, -seed - n)) for n in range(200)
    )
    return [
        f"{first.capitalize()}. {second.capitalize()}," for first, second in text_pairs
    ]


@pytest.fixture(scope="module")
def tagger():
    return EntityTagger.fit(
        generate_examples_from_snippets(generate_sentences(1), 2000, seed=1)
    )


def make_tiny_crf(seed):
    """Build a semi-Markov CRF with a unique feature for each span of up to three tokens."""
    spans = [
        (a, b) for a in range(N_TOKENS) for b in range(a + 1, min(a + 3, N_TOKENS) + 1)
    ]
    rng = np.random.default_rng(seed)
    crf = SemiCrf(
        rng.normal(-1, 2, (len(spans), N_TYPES)), rng.normal(size=(N_TYPES,) * 2)
    )
    return crf, Segments(*np.transpose(spans), np.arange(len(spans))[:, None]), spans


def enumerate_labellings(spans, min_start=0):
    yield []
    for start, end in spans:
        for type_id in range(N_TYPES * (start >= min_start)):
            yield from (
                [(start, end, type_id), *rest]
                for rest in enumerate_labellings(spans, end)
            )


def feature_counts(labelling, spans):
    span_counts = np.zeros((len(spans), N_TYPES))
    transition_counts = np.zeros((N_TYPES, N_TYPES))
    for start, end, type_id in labelling:
        span_counts[spans.index((start, end)), type_id] += 1
    for previous, current in zip(labelling, labelling[1:]):
        transition_counts[previous[2], current[2]] += previous[1] == current[0]
    return np.append(span_counts, transition_counts)


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_and_gradient_match_brute_force(seed):
    crf, segments, spans = make_tiny_crf(seed)
    labellings = list(enumerate_labellings(spans))
    counts = np.array([feature_counts(labelling, spans) for labelling in labellings])
    scores = counts @ np.append(crf.weights, crf.transitions)
    assert crf.decode([segments]) == labellings[scores.argmax()]

    gold = random.Random(seed).choice(labellings)
    types = np.array(
        [{(a, b): type_id for a, b, type_id in gold}.get(span, -1) for span in spans]
    )
    _, *gradients = crf.gradient([LabelledSequence(N_TOKENS, segments, types)])
    expected = (
        feature_counts(gold, spans) - np.exp(scores) @ counts / np.exp(scores).sum()
    )
    assert np.append(*gradients) == pytest.approx(expected, abs=1e-6)


def test_tagger_predicts_exact_spans_and_types_on_held_out_data(tagger):
    texts, entities = zip(
        *generate_examples_from_snippets(generate_sentences(1000), 600, seed=2),
        strict=True,
    )
    expected, predicted = (
        {
            (row_index, *entity)
            for row_index, row_entities in enumerate(rows)
            for entity in row_entities
        }
        for rows in (entities, tagger.entities(texts))
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_tagger_masks_pii_missed_by_regexes_and_preserves_other_numbers(spark, tagger):
    cases = {
        "Ring (212) 555-0147 tomorrow.": "Ring <phone> tomorrow.",
        "😀 write to jo.bloggs [at] example [dot] org now": "😀 write to <email> now",
        "both +1 (212) 555-0147 4111111111111111 here": "both <phone> <card> here",
        "Dr. Alex Example lives at 12 Madeup Street.": "<person> lives at <address>.",
        "the number 900-12-3456 is private": "the number <ssn> is private",
        **{
            text: text
            for text in ("Version 2.0 of 2024-03-15 costs $19.99 on page 12.", "", None)
        },
    }
    result_df = find_personal_data(make_documents(spark, list(cases)), tagger)
    assert collect_by_doc_id(result_df, "masked") == dict(enumerate(cases.values()))


def test_pattern_spans_match_reference_regexes_and_appear_in_final_spans(spark, tagger):
    rng = random.Random(3)
    parts = [
        "a",
        "b_",
        "@",
        "x.org",
        ".",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0007",
        "(",
        "é",
    ]
    parts += ["4111 1111 1111 1111", "10.0.0.", "+44 20 7946"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)] + ["a@b.c_d@e.f"]
    expected = list(map(brute_force, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    actual = collect_by_doc_id(
        find_personal_data(make_documents(spark, texts), tagger),
        "pattern_spans",
        "spans",
    )
    for doc_id, spans in enumerate(expected):
        assert as_tuples(actual[doc_id][0]) == spans
        assert set(as_tuples(actual[doc_id][1])) >= set(spans)


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark, tagger):
    runs = ["a" * 500_000, "7" * 200_000, "1 " * 10_000, "x@" + "y." * 20_000 + "z"]
    result_df = find_personal_data(
        make_documents(spark, [f"{run}, me@example.org" for run in runs]), tagger
    )
    last_spans = {
        doc_id: as_tuples(spans)[-1]
        for doc_id, spans in collect_by_doc_id(result_df, "spans").items()
    }
    assert last_spans == {
        n: ("email", len(run) + 2, len(run) + 16) for n, run in enumerate(runs)
    }


def test_returns_one_result_per_input_row(spark, tagger):
    docs_df = make_documents_from_rows(
        spark, [(None, "at 10.1.2.3"), (1, "at 10.1.2.3"), (1, "clean")]
    )
    actual = collect_rows(find_personal_data(docs_df, tagger), "doc_id", "masked")
    assert set(actual) == {(None, "at <ip>"), (1, "at <ip>"), (1, "clean")}
    assert find_personal_data(make_documents(spark, []), tagger).count() == 0


def test_invalid_bytes_do_not_shift_mask_offsets(spark, tagger):
    docs_df = with_invalid_bytes(make_documents(spark, [" at 10.1.2.3."]))
    assert collect_by_doc_id(find_personal_data(docs_df, tagger), "masked") == {
        0: "\ufffd at <ip>."
    }


def test_learns_new_entity_type_from_annotations_with_empty_corpus(spark):
    span = {"kind": "record", "start": 4, "end": 14}
    rows = [(f"see MRN/{100_000 + 137 * n} today", [span]) for n in range(60)] + [
        (None, None)
    ]
    annotated_df = make_df(spark, f"text string, spans {SPANS_TYPE}", rows)
    tagger = train_tagger(make_documents(spark, []), annotated_df, max_examples=200)
    assert tagger.entities(["filed as MRN/987654 then"]) == [[("record", 9, 19)]]


def test_annotated_entities_without_trigger_are_detected_at_any_position(spark):
    rng, rows = random.Random(4), []
    for i in range(400):
        first, second = ("".join(rng.choices("aeioubdklmnrs", k=6)) for _ in range(2))
        entities = ("person", f"{first} {second}".title()), (
            "email",
            f"{first} at {second} dot com",
        )
        (entity_type, value), prefix = entities[i % 2], f"{random_text(4, i)} "
        span = {"kind": entity_type, "start": len(prefix), "end": len(prefix + value)}
        rows.append((f"{prefix}{value} {random_text(4, 1000 + i)}", [span]))
    annotated_df = make_df(spark, f"text string, spans {SPANS_TYPE}", rows)
    tagger = train_tagger(
        make_documents(spark, generate_sentences(1)), annotated_df, max_examples=400
    )
    filler = random_text(200, seed=5000)
    cases = {
        "we saw Jane Madeup there": "we saw <person> there",
        "write to jane at example dot com today": "write to <email> today",
        f"at 10.1.2.3 {filler} Jane Madeup left": f"at <ip> {filler} <person> left",
        **{text: text for text in (filler, "", None)},
    }
    result_df = find_personal_data(make_documents(spark, list(cases)), tagger)
    assert collect_by_doc_id(result_df, "masked") == dict(enumerate(cases.values()))


def test_entity_extending_far_from_trigger_is_not_truncated(tagger):
    address = f"{'j' * 40}.{'b' * 40} [at] {'e' * 70} [dot] org"
    assert tagger.entities([f"write to {address} now"]) == [
        [("email", 9, 9 + len(address))]
    ]


def test_fit_warns_about_unlearnable_entities():
    examples = [
        ("see 123456 now", [("record", 4, 10)]),
        ("see 123456 now", [("record", 4, 7)]),
    ]
    with pytest.warns(UserWarning, match="1 entities cannot be learned"):
        EntityTagger.fit(examples)


def test_report_matches_reference_regexes_without_shuffle(spark, sample_tables):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == entity_type for span in spans)
            for entity_type in REFERENCE_RULES
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    texts = collect_by_doc_id(read_table(spark, sample_tables, "documents"), "text")
    report_df = personal_data_report(spark, sample_tables)
    expected = {
        doc_id: summarize_spans(brute_force(text)) for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(
            report_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        )
        == expected
    )
    assert "Exchange" not in physical_plan(report_df)
