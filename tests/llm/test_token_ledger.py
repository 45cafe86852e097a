"""Tests for token counting and incremental totals under inserts, deletes and updates."""

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_doc_id,
    make_documents_from_rows,
    make_documents,
    random_text,
    with_invalid_bytes,
)
from tests.support import get_file_mtimes, collect_rows
from wardlight.llm import token_ledger
from wardlight.llm.reports import read_table, token_totals
from wardlight.llm.token_ledger import TokenLedger, count_tokens
from wardlight.llm.tokenizer_files import FOLDER_ENV_VAR, Tokenizer


def vocabulary_path(name):
    return os.path.join(os.environ[FOLDER_ENV_VAR], name)


@pytest.fixture(scope="module")
def plain_count():
    """Return a reference token counter that uses the default vocabulary with a different library."""
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def recompute_ledger(rows, count_fn):
    n_documents, n_tokens = Counter(), Counter()
    for _, text, *group_key in rows:
        n_documents[*group_key] += 1
        n_tokens[*group_key] += count_fn(text)
    return {
        (*group_key, n, n_tokens[group_key]) for group_key, n in n_documents.items()
    }


def totals(df):
    return set(collect_rows(df, "source", "lang", "n_documents", "n_tokens"))


def test_each_tokenizer_format_counts_tokens_without_truncation(spark, plain_count):
    texts = [
        None,
        "",
        "Héllo  wörld 😀\n",
        "<|endoftext|>",
        random_text(30_000, 1),
        "ab" * 20_000,
    ]
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path("piece_bpe_32k.model")
    )
    reference_counters = {
        "byte_bpe_50k.tiktoken": plain_count,
        "byte_bpe_50k.json": plain_count,
        "piece_bpe_32k.model": lambda text: len(sp_processor.encode(text or "")),
    }
    for name, count_fn in reference_counters.items():
        counts_df = count_tokens(make_documents(spark, texts), Tokenizer.load(name))
        assert collect_by_doc_id(counts_df, "n_tokens") == dict(
            enumerate(map(count_fn, texts))
        )


def test_token_count_is_exact_for_very_long_whitespace_runs(spark, plain_count):
    text = "a" + "\n" * 1_000_001 + " word" + "\n" * 100_000
    counts_df = count_tokens(make_documents(spark, [text]), Tokenizer.load())
    assert collect_by_doc_id(counts_df, "n_tokens") == {0: plain_count(text)}


def test_invalid_bytes_count_as_replacement_characters(spark, plain_count):
    counts_df = count_tokens(
        with_invalid_bytes(make_documents(spark, [" ok"])), Tokenizer.load()
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == {0: plain_count("\ufffd ok")}


def test_incremental_totals_match_full_recompute_after_each_batch(
    spark, tmp_path, plain_count, monkeypatch
):
    monkeypatch.setattr(token_ledger, "BATCHES_PER_SNAPSHOT", 2)
    null_row = (3, None, None, None)
    initial_rows = [
        (1, "one two", "a", "en"),
        (2, "three", "a", "en"),
        null_row,
        (4, "x", "b", "de"),
    ]
    updated_rows = [
        (1, "one two more", "a", "en"),
        (2, "three", "c", "en"),
        null_row,
        (5, "new", "a", None),
    ]
    ledger = TokenLedger(spark, str(tmp_path))
    for batch_id, rows in enumerate([initial_rows, updated_rows, [], initial_rows]):
        docs_df = make_documents_from_rows(
            spark, [*rows, *rows[:1], (None, "no id", "a", "en")]
        )
        assert ledger.synchronize(batch_id, docs_df, Tokenizer.load())
        assert totals(ledger.totals()) == recompute_ledger(rows, plain_count)
    deltas_df = spark.read.parquet(str(tmp_path / "deltas" / "000000002-1"))
    expected_signs = [(1, -1), (1, 1), (2, -1), (2, 1), (4, -1), (5, 1)]
    assert sorted(collect_rows(deltas_df, "doc_id", "sign")) == expected_signs


def test_updates_apply_to_one_tokenizer_and_deletes_apply_to_all(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = count_tokens(make_documents(spark, ["a", "b c", "d"]), Tokenizer.load())
    v1_df, v2_df = (
        counts_df.withColumn("tokenizer", F.lit(version)) for version in ("v1", "v2")
    )
    ledger.commit("load", v1_df.union(v2_df).union(v2_df))
    updates_df = v2_df.filter("doc_id = 1").withColumn("n_tokens", F.lit(10))
    ledger.commit(
        "fix",
        updates_df,
        deleted=make_documents_from_rows(spark, [(n, "") for n in (0, 0, 9, None)]),
    )
    result = sorted(
        collect_rows(ledger.totals(), "tokenizer", "n_documents", "n_tokens")
    )
    assert result == [("v1", 2, 3), ("v2", 2, 11)]


def test_batch_commits_are_idempotent_and_atomic(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    tokenizer = Tokenizer.load()
    assert ledger.totals().count() == 0
    ledger.commit(
        "crashed",
        count_tokens(make_documents_from_rows(spark, [(7, "lost")]), tokenizer),
    )
    (tmp_path / "totals" / "000000001-crashed" / "_SUCCESS").unlink()

    assert ledger.commit(
        "2026-01-01/a b", count_tokens(make_documents(spark, ["a"]), tokenizer)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert not ledger.synchronize(
        "2026-01-01/a b", make_documents(spark, ["a", "b"]), tokenizer
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert totals(ledger.totals()) == {("web", "en", 1, 1)}
    assert collect_by_doc_id(ledger.counts(), "n_tokens") == {0: 1}


def test_report_totals_include_all_documents(spark, sample_tables, plain_count):
    docs_df = read_table(spark, sample_tables, "documents")
    rows = collect_rows(docs_df, "doc_id", "text", "source", "lang")
    assert totals(token_totals(spark, sample_tables)) == recompute_ledger(
        rows, plain_count
    )
