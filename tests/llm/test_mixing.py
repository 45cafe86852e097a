"""Tests for source mixing: per-source targets, upsampling and Pareto sampling."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import collect_by_doc_id, make_documents_from_rows
from tests.support import physical_plan, collect_rows
from wardlight.llm.mixing import MixConfig, mix_sources, mixed_documents
from wardlight.llm.reports import TRAINING_MIX, source_mix_report


def collect_source_totals(mixed_df):
    """Return the available, target and sampled word counts for each source."""
    totals_df = mixed_df.groupBy("source", "source_size", "target").sum("taken")
    return {source: word_counts for source, *word_counts in collect_rows(totals_df)}


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    sizes = (1 + int(rng.lognormvariate(3, 1)) for _ in range(3000))
    return [(n, "w " * size, rng.choice("aabbcd")) for n, size in enumerate(sizes)]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 90, "b": 300, "é": 400, None: 200}
    rows = [(n, "w\n" * size, source) for n, (source, size) in enumerate(sizes.items())]
    source_totals = collect_source_totals(
        mix_sources(make_documents_from_rows(spark, rows), TRAINING_MIX)
    )
    targets = {source: target for source, (_, target, _) in source_totals.items()}
    assert targets == pytest.approx(
        {"B": 20, "a": 180, "b": 500 / 3, "é": 800, None: 1000 / 3}
    )


def test_sampled_words_meet_targets_regardless_of_partitioning(spark, skewed_rows):
    docs = make_documents_from_rows(spark, skewed_rows)
    mixed_df = mix_sources(docs, TRAINING_MIX)
    for _, target, sampled_words in collect_source_totals(mixed_df).values():
        assert sampled_words == pytest.approx(target, rel=0.01)
    for copies, target, source_size in collect_rows(
        mixed_df, "copies", "target", "source_size"
    ):
        assert abs(copies - target / source_size) < 1

    result_df = mixed_documents(docs.repartition(5), TRAINING_MIX)
    assert result_df.columns == docs.columns
    copies = collect_by_doc_id(mixed_df, "copies")
    expected = [
        (n, 1 + copy, text) for n, text, _ in skewed_rows for copy in range(copies[n])
    ]
    assert sorted(collect_rows(result_df, "doc_id", "copy_number", "text")) == expected


def test_sample_has_fixed_count_and_probability_proportional_to_size(spark):
    # Documents of 32 and 38 words fall into the same stratum.
    text_expr = "repeat('w ', 32 + 6 * int(id % 2)) AS text"
    docs = spark.range(40_000).selectExpr("id AS doc_id", text_expr, "'a' AS source")
    samples = [
        collect_by_doc_id(mix_sources(docs, MixConfig([1], 0.5, seed=seed)), "taken")
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1]
    mean_sampled_size = (32**2 + 38**2) / (32 + 38)
    for sample in samples:
        counts_by_size = Counter(sample.values())
        assert counts_by_size[32] + counts_by_size[38] == round(
            700_000 / mean_sampled_size
        )
        assert sum(sample.values()) == pytest.approx(700_000, rel=0.002)
        assert counts_by_size[38] / counts_by_size[32] == pytest.approx(
            38 / 32, rel=0.04
        )


def test_handles_named_weights_and_edge_case_rows(spark):
    rows = [
        *((1, "x y", None), (1, "x y", None), (2, None, None), (3, " ", "blank")),
        *((4, "x\xa0y", ""), (5, "w " * 500_000, "unnamed"), (None, "x", "")),
    ]
    mixed_df = mix_sources(
        make_documents_from_rows(spark, rows),
        MixConfig({None: 1, "": 1, "blank": 1, "absent": 9}),
    )
    assert collect_by_doc_id(mixed_df, "size", "target", "copies") == {
        1: (2, 4.0, 2),
        2: (0, 4.0, 0),
        3: (0, 0.0, 0),
        4: (1, 2.0, 2),
        5: (500_000, 0.0, 0),
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_from_rows(spark, []), TRAINING_MIX).count() == 0


def test_report_allocates_full_budget_without_python_udfs(spark, sample_tables):
    report_df = source_mix_report(spark, sample_tables)
    total_size, total_target, total_sampled = map(
        sum, zip(*collect_source_totals(report_df).values(), strict=True)
    )
    assert total_target == pytest.approx(1.5 * total_size)
    assert total_sampled == pytest.approx(total_target, rel=0.02)
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))
