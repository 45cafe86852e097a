"""Tests for helpers shared by the corpus operators."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_doc_id,
    make_documents_from_rows,
    make_documents,
)
from tests.support import make_df, collect_rows
from wardlight.llm.arrays import Ragged
from wardlight.llm.components import connected_components
from wardlight.llm.corpus import (
    WORD_PATTERN,
    bounded_sample,
    deduplicate_by_doc_id,
    exclude_documents,
)
from wardlight.llm.fingerprints import word_hashes, word_offsets
from wardlight.llm.scratch import ScratchDirectory
from wardlight.llm.shared_keys import find_shared_keys
from wardlight.llm.spans import SPANS_TYPE, mask_spans


def test_deduplicate_drops_null_ids_and_keeps_max_text_per_id(spark):
    docs = make_documents_from_rows(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = deduplicate_by_doc_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_doc_id(deduplicated_df, "text") == {1: "b", 2: None}


def test_exclude_documents_preserves_other_rows_and_column_order(spark):
    docs = make_documents(spark, "abc").select("text", "doc_id", "`a.b`")
    remaining_df = exclude_documents(
        docs, make_df(spark, "doc_id long", [(1,), (1,), (None,)])
    )
    assert sorted(collect_rows(remaining_df)) == [("a", 0, "extra"), ("c", 2, "extra")]


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(3000).select(F.greatest("id", F.lit(1000)).alias("id"))
    sample = collect_rows(bounded_sample(df, 50, seed=1))
    assert len(set(sample)) == 50
    assert collect_rows(bounded_sample(df.repartition(7), 50, seed=1)) == sample


def test_scratch_directory_cleans_up_only_its_own_files_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(RuntimeError), ScratchDirectory(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        raise RuntimeError
    assert set(checkpoint_dir.iterdir()) == paths_before


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é \n\x0b\x1c\xa0", max_size=30), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    text_bytes = Ragged.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    hashes = word_hashes(text_bytes, *word_offsets(text_bytes))
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.values.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_find_shared_keys_detects_duplicates_within_and_across_blocks(spark):
    rng = random.Random(1)
    keys_by_text = [
        [rng.randrange(900) << 53 for _ in range(rng.randrange(9))] for _ in range(300)
    ]
    rows = [
        (n - 150, " ".join(map(str, keys)).ljust(20_000))
        for n, keys in enumerate(keys_by_text)
    ]
    texts_df = make_df(spark, "text_id long, text string", rows).repartition(2)

    def parse_keys(column):
        parsed = [[int(key) for key in text.split()] for text in column.to_pylist()]
        return Ragged.of_lengths(
            np.array(sum(parsed, []), np.uint64), list(map(len, parsed))
        )

    counts = Counter(key for keys in keys_by_text for key in keys)
    result = sorted(
        collect_rows(
            find_shared_keys(
                texts_df, parse_keys, expected_keys=1200, keys_per_task=100
            )
        )
    )
    assert len(result) == len(keys_by_text)
    for (_, n_keys, shared_keys, shared_counts), keys in zip(
        result, keys_by_text, strict=True
    ):
        assert n_keys == len(keys)
        expected = sorted((key, counts[key]) for key in keys if counts[key] > 1)
        assert sorted(zip(shared_keys, shared_counts, strict=True)) == expected


def test_connected_components_labels_chains_stars_and_cycles_with_min_id(spark):
    chain = random.Random(2).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((99, n) for n in range(50, 70))]
    edges += [(-1, 2), (2, 3), (3, -1), (3, 2), (7, 7)]
    with ScratchDirectory(spark) as scratch:
        roots_df = connected_components(
            make_df(spark, "doc_id long, other_id long", edges), scratch
        )
        assert collect_by_doc_id(roots_df, "other_id") == {
            **dict.fromkeys(range(101, 140), 100),
            **dict.fromkeys([*range(51, 70), 99], 50),
            **dict.fromkeys([2, 3], -1),
        }


def test_mask_spans_handles_overlapping_nested_and_adjacent_spans(spark):
    span_tuples = [("a", 1, 6), ("b", 2, 3), ("c", 4, 7), ("d", 7, 8)]
    spans = [
        dict(zip(("kind", "start", "end"), span, strict=True)) for span in span_tuples
    ]
    rows = [("😀123456789", spans), ("clean", []), (None, [])]
    df = make_df(spark, f"text string, spans {SPANS_TYPE}", rows)
    masked_df = df.select(mask_spans(F.col("text"), F.col("spans")).alias("masked"))
    assert collect_rows(masked_df) == [("😀<a><d>89",), ("clean",), (None,)]
