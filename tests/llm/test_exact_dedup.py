"""Tests for exact deduplication and its extendible hash index."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_report_matches_sql,
    collect_by_doc_id,
    make_documents_from_rows,
    make_documents,
    max_rows_per_task,
    random_text,
)
from wardlight.llm.__main__ import main
from wardlight.llm.exact_dedup import (
    Directory,
    ExactIndex,
    HashingConfig,
    find_exact_duplicates,
)
from wardlight.llm.reports import exact_duplicate_report, read_table

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force_exact_duplicates(texts):
    lowercased = [(text or "").encode().lower() for text in texts]
    keep_ids = {text: doc_id for doc_id, text in enumerate(lowercased)}
    return {
        n: (
            keep_ids[text],
            lowercased.count(text),
            keep_ids[text] == n,
            hashlib.sha256(text).hexdigest(),
        )
        for n, text in enumerate(lowercased)
    }


def test_directory_splits_only_overfull_buckets_and_doubles_when_needed():
    directory = Directory.grown_for(np.array([9, 9, 2, 2, 1, 1, 1, 1]), capacity=10)
    assert directory.slots.tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]
    assert (
        Directory.of_buckets(directory.buckets()).slots.tolist()
        == directory.slots.tolist()
    )
    assert directory.split(np.array([0b11])).depth == 3
    assert directory.split(np.array([0b1001])).depth == 4
    keys = np.array([0, 1 << 61, 2**64 - 1], np.uint64)
    assert directory.buckets_of(keys).tolist() == [0b1000, 0b1001, 0b11]


def test_ignores_only_ascii_case(spark):
    long_text = random_text(150_000, seed=1)
    texts = [
        None,
        "",
        " ",
        "Hello",
        "hELLO",
        "hello ",
        "É",
        "é",
        "İ",
        "i",
        long_text,
        long_text,
        long_text + ".",
    ]
    assert collect_by_doc_id(
        find_exact_duplicates(make_documents(spark, texts)), *COLUMNS
    ) == brute_force_exact_duplicates(texts)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = [f"text {n % 40}" for n in range(100)]
    groups_df = find_exact_duplicates(
        make_documents(spark, texts), HashingConfig(bucket_bytes=500, key_bits=2)
    )
    assert collect_by_doc_id(groups_df, *COLUMNS) == brute_force_exact_duplicates(texts)


def test_large_group_uses_bounded_overflow_pages_and_supports_lookup(spark, tmp_path):
    texts = ["Hot" if n % 3 else f"text {n}" for n in range(900)]
    ExactIndex.build(
        make_documents(spark, texts), str(tmp_path), HashingConfig(bucket_bytes=1000)
    )
    index = ExactIndex(spark, str(tmp_path))
    assert collect_by_doc_id(index.groups(), *COLUMNS) == brute_force_exact_duplicates(
        texts
    )
    assert len(index.levels) == 3 and index.directory.depth >= 5
    assert all(level.filter(F.size("members") > 40).isEmpty() for level in index.levels)
    probes_df = make_documents(spark, ["HOT", "text 3", "text 4", None])
    assert collect_by_doc_id(index.look_up(probes_df), "keep_id") == {
        0: 899,
        1: 3,
        2: None,
        3: None,
    }


def test_hot_key_lookup_is_spread_across_partitions(spark, tmp_path, large_lookups):
    index = ExactIndex.build(
        make_documents(spark, ["hot", None, "unasked"]), str(tmp_path)
    )
    result_df = index.look_up(make_documents(spark, ["", "new", *["HOT"] * 300]))
    assert collect_by_doc_id(result_df, "keep_id") == {0: 1, 1: None} | dict.fromkeys(
        range(2, 302), 0
    )
    assert max_rows_per_task(result_df) < 300


def test_opening_incomplete_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ExactIndex(spark, str(tmp_path))


def test_handles_duplicate_and_null_ids(spark):
    docs = make_documents_from_rows(
        spark, [(-1, "a"), (-1, "a"), (None, "a"), (-2, "A")]
    )
    assert collect_by_doc_id(find_exact_duplicates(docs), "keep_id", "group_size") == {
        -1: (-1, 2),
        -2: (-1, 2),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, sample_tables):
    assert_report_matches_sql(spark, exact_duplicate_report, sample_tables)


def test_cli_writes_report(spark, sample_tables, tmp_path):
    main(["exact_duplicate_report", sample_tables, str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "exact_duplicate_report"))
    assert output_df.count() == read_table(spark, sample_tables, "documents").count()


def test_grouping_shuffles_only_candidate_duplicate_texts(spark, tmp_path):
    texts = ["Hot" if n % 3 else f"text {n}" for n in range(300)]
    docs = make_documents(spark, texts)
    config = HashingConfig(bucket_bytes=1000)
    index = ExactIndex.build(docs, str(tmp_path), config, for_look_up=False)
    assert collect_by_doc_id(index.groups(), *COLUMNS) == brute_force_exact_duplicates(
        texts
    )
    assert {row.text for row in index.levels[0].collect()} == {b"hot", None}
    with pytest.raises(ValueError, match="without the texts"):
        index.look_up(docs)
