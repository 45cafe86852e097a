"""Tests for suffix arrays and substring deduplication, checked against brute-force window counts."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    as_tuples,
    collect_by_doc_id,
    make_documents_from_rows,
    make_documents,
    random_text,
)
from wardlight.llm import repeats
from wardlight.llm.anchors import Anchoring
from wardlight.llm.repeats import remove_repeats
from wardlight.llm.reports import read_table, repeated_passage_report
from wardlight.llm.suffix_array import (
    adjacent_lcp_lengths,
    smaller_than_successor,
    suffix_array,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes)


def brute_force_remove_repeats(texts, width):
    """Yield the byte length, removed spans and retained bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        raw[i : i + width] for raw in encoded for i in range(len(raw) - width + 1)
    )
    for raw in encoded:
        removed_mask = np.zeros(len(raw), bool)
        for i in range(len(raw) - width + 1):
            if counts[raw[i : i + width]] > 1:
                removed_mask[i : i + width] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(raw)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(raw, np.uint8)[~removed_mask].tobytes()
        yield len(raw), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def collect_results(df):
    rows = collect_by_doc_id(df, "n_bytes", "removed", "kept")
    return {
        doc_id: (size, as_tuples(spans), kept_bytes)
        for doc_id, (size, spans, kept_bytes) in rows.items()
    }


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_ALPHABET_BYTES, st.sampled_from([1, 3, 64]))
def test_suffix_order_and_lcp_lengths_match_brute_force(raw, depth):
    data = np.frombuffer(raw, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [raw[i : i + depth] for i in order]
    assert sorted(order) == list(range(len(raw)))
    assert prefixes == sorted(prefixes)
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert adjacent_lcp_lengths(data, order, depth).tolist() == lcp_lengths
    is_smaller = [raw[i:] < raw[i + 1 :] for i in range(len(raw))]
    assert smaller_than_successor(data).tolist() == is_smaller


def test_chunk_keys_are_evenly_distributed_across_shards():
    keys = (
        Anchoring(window=200, width=50, seed=0)
        .keys(pa.array([random_text(50_000, seed=1)]))
        .values
    )
    assert np.bincount((keys >> 61).astype(int)) == pytest.approx(
        [len(keys) / 8] * 8, rel=0.2
    )


def test_removes_repeats_of_at_least_200_bytes_without_spanning_document_boundaries(
    spark,
):
    passage, short, split_passage = (
        random_text(80, seed).encode("ascii", "ignore").decode() for seed in (1, 2, 3)
    )
    texts = [
        *(None, "", "tiny", "tiny"),
        *(
            f"<{passage[:200]}>",
            f"[{passage[:200]}]",
            f"<{short[:199]}>",
            f"[{short[:199]}]",
        ),
        *(split_passage[:150], split_passage[150:300], split_passage[:300]),
        *("x" * 200, "y" * 201, "ab" * 5000, "é" + "ü" * 150 + "è"),
        f"{random_text(50, 4)} once more: {random_text(50, 4)}",
        f"{random_text(100_000, 5)} {random_text(60, 6)} {random_text(20_000, 7)}",
        random_text(60, 6),
    ]
    result = collect_results(remove_repeats(make_documents(spark, texts)))
    assert result == dict(enumerate(brute_force_remove_repeats(texts, 200)))
    assert result[4] == (202, [(1, 201)], b"<>")


@pytest.mark.parametrize("width", [1, 12])
def test_finds_all_repeats_when_hot_keys_are_split_across_blocks(spark, width):
    rng = random.Random(width)

    def generate_noise():
        return "".join(rng.choices("abcdefgh", k=rng.randint(0, 25)))

    common_lines = ["a hot line", "a hotter, longer line"]
    texts = [
        generate_noise() + rng.choice(common_lines) + generate_noise()
        for _ in range(150)
    ]
    texts += [texts[0]] * 80 + ["z"]
    result_df = remove_repeats(make_documents(spark, texts), width, pieces_per_block=16)
    assert collect_results(result_df) == dict(
        enumerate(brute_force_remove_repeats(texts, width))
    )


def test_duplicate_input_row_is_not_treated_as_repeated_passage(spark):
    text = "".join(map(str, range(200)))
    result_df = remove_repeats(
        make_documents_from_rows(spark, [(1, text), (1, text), (None, text)])
    )
    assert collect_results(result_df) == {1: (len(text), [], text.encode())}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, sample_tables):
    texts = collect_by_doc_id(read_table(spark, sample_tables, "documents"), "text")
    expected = {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(texts.values(), 200), strict=True
        )
    }
    report_df = repeated_passage_report(spark, sample_tables)
    assert (
        collect_by_doc_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_heavily_duplicated_text_is_not_split_into_one_chunk_per_window(
    spark, monkeypatch
):
    def spy_cut(*args):
        chunks_df = original_cut(*args)
        chunk_counts.append(chunks_df.count())
        return chunks_df

    original_cut = repeats._cut
    chunk_counts = []
    texts = [random_text(150, seed=1)] * 200
    monkeypatch.setattr(repeats, "_cut", spy_cut)
    result_df = remove_repeats(make_documents(spark, texts), pieces_per_block=32)
    assert collect_results(result_df) == dict(
        enumerate(brute_force_remove_repeats(texts, 200))
    )
    assert 0 < sum(chunk_counts[1:]) < chunk_counts[0] / 2


def test_suffix_sort_skips_keys_whose_chunks_are_all_duplicated(monkeypatch):
    def spy_suffix_array(data, depth):
        sort_inputs.append(data.tobytes())
        return suffix_array(data, depth)

    sort_inputs = []
    monkeypatch.setattr(repeats, "suffix_array", spy_suffix_array)
    chunks = [(1, b"abcd"), (1, b"abcd"), (2, b"wxyz"), (2, b"wxyz"), (2, b"vwxy")]
    rows = [
        {"doc_id": n, "start": 0, "key": key, "is_spread": False, "text": text}
        for n, (key, text) in enumerate(chunks)
    ]
    repeated_spans = repeats._find_repeats_in_block(
        pa.Table.from_pylist(rows), 3
    ).drop_columns("text")
    assert sorted(as_tuples(repeated_spans.to_pylist())) == [
        *((n, 0, 4) for n in range(4)),
        (4, 1, 4),
    ]
    assert sort_inputs == [b"wxyz\xffvwxy\xff"]
