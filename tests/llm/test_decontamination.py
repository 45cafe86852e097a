"""Tests comparing the q-gram search with brute-force edit distance on synthetic benchmark items."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_doc_id,
    make_documents_from_rows,
    make_documents,
    random_text,
    with_clashing_columns,
    with_invalid_bytes,
)
from tests.support import make_df, collect_rows
from wardlight.llm import qgram_search
from wardlight.llm.decontamination import (
    ContaminationRule,
    find_benchmark_matches,
    contamination_report,
)
from wardlight.llm.qgram_search import Normalised, PassageIndex
from wardlight.llm.reports import benchmark_leak_report, read_table

BENCHMARK_ITEM = (
    "Which of the seven émigré painters first crossed the northern river by boat?"
)


def items(spark, rows):
    return with_clashing_columns(make_df(spark, "item_id long, text string", rows))


def fewest_edits(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (text_chars != passage_char), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        offset = rng.randrange(len(text))
        text = (
            text[:offset]
            + rng.choice(["", "a", "b" + text[offset]])
            + text[offset + 1 :]
        )
    return text


def test_finds_exactly_the_matches_within_edit_threshold(spark):
    rng = random.Random(1)

    def random_string(length):
        return "".join(rng.choices("abcd", k=length))

    passages = [random_string(rng.randint(20, 60)) for _ in range(9)] + ["ab" * 20]
    texts = [
        random_string(rng.choice([0, 30]))
        + apply_random_edits(rng.choice(passages), rng.randrange(16), rng)
        + random_string(rng.choice([0, 30]))
        for _ in range(200)
    ]
    rule = ContaminationRule(edit_rate=0.15, min_chars=20, q=4, passages_per_block=4)
    benchmark_df = items(spark, list(enumerate(passages)))
    matches_df = find_benchmark_matches(
        make_documents(spark, texts), benchmark_df, rule
    )
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, passage in enumerate(passages)
        if 100 * (edits := fewest_edits(passage, text)) <= 15 * len(passage)
    ]
    assert 50 < len(expected) < 190
    assert sorted(collect_rows(matches_df, "doc_id", "item_id", "edits")) == expected


def test_finds_passage_length_excerpt_at_every_item_offset(spark):
    item = "".join(random.Random(2).choices("abcdefgh", k=750))
    texts = [
        f"{'x' * 40}{item[offset : offset + 100]}{'y' * 40}"
        for offset in range(len(item) - 99)
    ]
    matches_df = find_benchmark_matches(
        make_documents(spark, texts), items(spark, [(1, item)])
    )
    assert collect_by_doc_id(matches_df, "edits") == dict.fromkeys(range(len(texts)), 0)


def test_edited_excerpts_match_brute_force_at_every_offset(spark):
    # The excerpts are synthetic and deliberately corrupted.
    rng = random.Random(3)
    long_items = ["".join(rng.choices("abcd", k=135)), "abc" * 14]
    texts = [
        "x" * rng.randrange(4)
        + apply_random_edits(item[offset : offset + 32], rng.randrange(11), rng)
        for item in long_items
        for offset in range(len(item) - 29)
    ]
    rule = ContaminationRule(
        passage_chars=30, edit_rate=0.15, min_chars=20, q=4, passages_per_block=4
    )
    benchmark_df = items(spark, list(enumerate(long_items)))
    matches_df = find_benchmark_matches(
        make_documents(spark, texts), benchmark_df, rule
    )
    passages_by_item = [
        {item[offset : offset + 30] for offset in range(len(item) - 29)}
        for item in long_items
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, passages in enumerate(passages_by_item)
        if (edits := min(fewest_edits(passage, text) for passage in passages)) <= 4
    ]
    assert 40 < len(expected) < len(texts) - 10
    assert sorted(collect_rows(matches_df, "doc_id", "item_id", "edits")) == expected


def test_adjacent_documents_on_same_diagonal_both_match(spark):
    item = "".join(random.Random(4).choices("abcdefgh", k=300))
    texts = [
        text
        for offset in range(140, 170)
        for text in (item[:100], item[offset : offset + 100])
    ]
    docs = make_documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    matches = collect_by_doc_id(
        find_benchmark_matches(docs, items(spark, [(1, item)])), "start", "end", "edits"
    )
    assert matches == dict.fromkeys(range(len(texts)), (0, 100, 0))


@pytest.mark.parametrize("limit", ["_CHARACTERS_AT_ONCE", "_HITS_AT_ONCE"])
def test_finds_matches_across_chunk_boundaries(monkeypatch, limit):
    monkeypatch.setattr(qgram_search, limit, 1)
    passage = Normalised.of([BENCHMARK_ITEM]).as_text()
    index = PassageIndex([passage], q=8, edit_rate=0.1)
    for start in range(0, 600, 7):
        text = Normalised.of(["x" * start + passage + "y" * (600 - start)])
        assert [0, start, start + len(passage), 0] in index.matches(
            text.characters
        ).tolist()


def test_flags_reformatted_edited_and_partial_items_but_not_short_overlaps(spark):
    long_item = random_text(300, seed=1)
    filler = random_text(100_000, seed=2)
    edge_case_items = [
        (1, BENCHMARK_ITEM),
        (None, long_item),
        (3, "by boat"),
        (4, None),
        (5, ""),
    ]
    benchmark_df = items(spark, [(1, BENCHMARK_ITEM), *edge_case_items])
    rows = [
        (0, f"😀...  {BENCHMARK_ITEM.upper().replace(' ', ',\n')} Yes."),
        (1, BENCHMARK_ITEM.replace("seven", "nine")),
        (2, f"{filler} {long_item[700:900]} {BENCHMARK_ITEM}"),
        *(
            (3, BENCHMARK_ITEM[:40]),
            (4, BENCHMARK_ITEM[40:]),
            (5, None),
            (6, ""),
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
        ),
    ]
    docs = (
        make_documents_from_rows(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    columns = ("contaminated", "n_items", "item_ids", "fewest_edits")
    report = collect_by_doc_id(contamination_report(docs, benchmark_df), *columns)
    assert report == {
        **dict.fromkeys([3, 4, 5, 6], (False, 0, [], None)),
        **dict.fromkeys([0, 7], (True, 1, [1], 0)),
        1: (True, 1, [1], 4),
        2: (True, 2, [None, 1], 0),
    }
    [(start, end)] = collect_rows(
        find_benchmark_matches(docs.filter("doc_id = 0"), benchmark_df), "start", "end"
    )
    assert rows[0][1][start:end] == BENCHMARK_ITEM.upper().replace(" ", ",\n").rstrip(
        "?"
    )


def test_invalid_utf8_does_not_prevent_match(spark):
    docs, benchmark_df = map(
        with_invalid_bytes,
        (make_documents(spark, [BENCHMARK_ITEM]), items(spark, [(1, BENCHMARK_ITEM)])),
    )
    assert collect_by_doc_id(find_benchmark_matches(docs, benchmark_df), "edits") == {
        0: 0
    }


def test_handles_empty_tables(spark):
    assert (
        contamination_report(
            make_documents(spark, []), items(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )
    report_df = contamination_report(
        make_documents(spark, [BENCHMARK_ITEM]), items(spark, [])
    )
    assert collect_by_doc_id(report_df, "contaminated") == {0: False}


def test_report_flags_all_verbatim_matches_and_few_others(spark, sample_tables):
    texts = collect_by_doc_id(read_table(spark, sample_tables, "documents"), "text")
    benchmark_rows = collect_rows(
        read_table(spark, sample_tables, "benchmark"), "item_id", "text"
    )
    verbatim_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in benchmark_rows
        if item in text
    }
    report = collect_by_doc_id(benchmark_leak_report(spark, sample_tables), "item_ids")
    matches = {
        (doc_id, item_id) for doc_id, item_ids in report.items() for item_id in item_ids
    }
    assert report.keys() == texts.keys()
    assert (
        verbatim_matches
        and verbatim_matches <= matches
        and len(matches) <= len(verbatim_matches) + 2
    )
