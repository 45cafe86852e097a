"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_report_matches_sql,
    collect_by_doc_id,
    make_documents_from_rows,
    make_documents,
    random_text,
    random_words,
)
from tests.support import collect_rows
from wardlight.llm.corpus import WORD_PATTERN
from wardlight.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from wardlight.llm.reports import near_duplicate_report


def shingles(text, width):
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts_by_id, config):
    shingle_sets = {
        doc_id: shingles(text, config.shingle_words)
        for doc_id, text in texts_by_id.items()
    }
    return [
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(config.threshold))
    ]


def brute_force_components(texts, config=SimilarityConfig()):
    labels = list(range(len(texts)))
    for left_id, right_id, *_ in brute_force_similar_pairs(
        dict(enumerate(texts)), config
    ):
        min_label, max_label = sorted([labels[left_id], labels[right_id]])
        labels = [min_label if label == max_label else label for label in labels]
    shingle_counts = (len(shingles(text, config.shingle_words)) for text in texts)
    return dict(enumerate(zip(shingle_counts, labels, strict=True)))


def generate_near_duplicates(seed):
    """Generate variants of a few texts, with many pairs on both sides of the Jaccard threshold."""
    rng = random.Random(seed)
    texts = []
    for i in range(260):
        words = random_words(24, seed=i % 3)[rng.randrange(4) :]
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = rng.choice(["one", "two", "three"])
        texts.append(" ".join(words))
    return texts + texts[:10]


def test_groups_match_brute_force_for_edge_case_texts(spark):
    base_words = random_words(44, seed=1)
    texts = [
        *(
            None,
            None,
            "",
            " \n",
            " \n",
            "Two Words",
            "two\twords ",
            "two words more",
            "É",
            "é",
        ),
        *(" ".join(base_words[:n]) for n in (44, 34, 27, 21)),
        *(random_text(60_000, 2), f"{random_text(60_000, 2)} {random_text(9000, 3)}"),
        *("la " * 50, "LA " * 7),
    ]
    groups = collect_by_doc_id(
        find_near_duplicate_groups(make_documents(spark, texts)),
        "n_shingles",
        "component_id",
    )
    assert groups == brute_force_components(texts)
    assert [groups[n] for n in (10, 11, 12, 13)] == [
        (40, 10),
        (30, 10),
        (23, 10),
        (17, 13),
    ]


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_groups_stay_connected_across_chunks(spark, threshold):
    config = SimilarityConfig(shingle_words=2, threshold=threshold, sets_per_chunk=6)
    texts = generate_near_duplicates(seed=1)
    groups_df = find_near_duplicate_groups(make_documents(spark, texts), config)
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id"
    ) == brute_force_components(texts, config)


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    config = SimilarityConfig(shingle_words=2, threshold=0.6, sets_per_chunk=16)
    texts = generate_near_duplicates(seed=2)
    pairs_df, membership_df = find_similar_pairs(make_documents(spark, texts), config)
    assert collect_by_doc_id(membership_df, "text_id") == {
        n: texts.index(text) for n, text in enumerate(texts)
    }
    expected = brute_force_similar_pairs(
        {texts.index(text): text for text in texts}, config
    )
    assert len(expected) > 1000
    assert sorted(collect_rows(pairs_df)) == expected


def test_handles_duplicate_and_null_ids(spark):
    docs = make_documents_from_rows(
        spark, [(-5, "a b"), (-5, "a b"), (None, "a b"), (2**62, "A B")]
    )
    assert collect_by_doc_id(find_near_duplicate_groups(docs), "component_id") == {
        -5: -5,
        2**62: -5,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, sample_tables):
    assert_report_matches_sql(spark, near_duplicate_report, sample_tables)
