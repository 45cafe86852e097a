"""Tests for the quality classifier. Low-quality examples are deliberately corrupted prose."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_doc_id,
    make_documents_from_rows,
    make_documents,
    random_text,
    random_words,
)
from tests.support import make_df, collect_rows
from wardlight.llm.quality import (
    KEEP_THRESHOLD,
    FourierFeatures,
    KernelRidgeConfig,
    fit_quality_model,
    fit_isotonic_curve,
)
from wardlight.llm.reports import is_held_out, quality_report, read_table
from wardlight.llm.text_statistics import STATISTICS, text_statistics

CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:5] for _ in range(12)),
)


def generate_labelled_texts(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        words = random_words(rng.randint(20, 200), rng.random())
        is_clean = rng.random() < 0.7
        yield (" ".join(words) if is_clean else rng.choice(CORRUPTIONS)(words)), int(
            is_clean
        )


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def scores(spark, model, texts):
    scores_by_doc_id = collect_by_doc_id(
        make_documents(spark, texts).withColumn("score", model.score("text")), "score"
    )
    return np.array([scores_by_doc_id[n] for n in range(len(texts))])


def test_text_statistics_match_hand_computed_values():
    rows = text_statistics(pa.array(["GO", None, "GO GO GO GO to #1!\n", ""]))
    assert not rows[[1, 3]].any()
    assert dict(zip(STATISTICS, rows[2], strict=True)) == pytest.approx(
        {
            **{
                "upper_case": 8 / 19,
                "digits": 1 / 19,
                "prose_marks": 0,
                "loud_marks": 1 / 19,
            },
            **{"symbols": 1 / 19, "line_ends": 1 / 19, "log_words": np.log(7)},
            **{
                "log_word_length": np.log1p(13 / 6),
                "short_words": 1,
                "sentence_ends": 1 / 6,
            },
            **{"repeated_words": 3 / 6, "stutters": 3 / 6, "repeated_trigrams": 1 / 6},
            "word_concentration": 12**0.5 / 6,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    config = KernelRidgeConfig(n_features=20_000, bandwidth=2)
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), config).of(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_calibration_pools_non_monotonic_bins():
    bins = np.array([[1, 0.0, 0], [1, 0.2, 1], [3, 1.2, 1], [2, 1.8, 2]])
    ridge_scores, probabilities = fit_isotonic_curve(bins)
    assert ridge_scores == pytest.approx([0, 0.2, 0.4, 0.9])
    assert probabilities.tolist() == [0, 0.5, 0.5, 1]


def test_distributed_fit_matches_closed_form_ridge_and_generalises(spark):
    texts, labels = zip(*generate_labelled_texts(300, seed=1), strict=True)
    model = fit_quality_model(
        make_documents(spark, texts), make_labels_df(spark, list(enumerate(labels)))
    )
    features = model.features.of(text_statistics(pa.array(texts)))
    regularised_gram = features.T @ features + KernelRidgeConfig().ridge * np.eye(
        features.shape[1]
    )
    assert model.weights == pytest.approx(
        np.linalg.solve(regularised_gram, features.T @ labels), abs=1e-7
    )

    texts, labels = zip(*generate_labelled_texts(200, seed=2), strict=True)
    assert np.mean((scores(spark, model, texts) >= KEEP_THRESHOLD) == labels) >= 0.97
    edge_case_scores = scores(
        spark, model, [None, "", " ", "😀", random_text(200_000, 3)]
    )
    assert (
        edge_case_scores[0] == edge_case_scores[1]
        and ((0 <= edge_case_scores) & (edge_case_scores <= 1)).all()
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1.0),
        ([(1, 0), (2, 0), (2, None), (None, 1), (9, 1)], 0.0),
        ([(1, 0), (1, 1), (2, 7)], 0.5),
    ],
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    docs_df = make_documents_from_rows(
        spark, [(1, "a"), (1, "a"), (2, None), (None, "b")]
    )
    model = fit_quality_model(docs_df, make_labels_df(spark, labels))
    assert scores(spark, model, ["a", "other text", None]).tolist() == [score] * 3


def test_empty_input_returns_no_scores(spark):
    model = fit_quality_model(
        make_documents(spark, []), make_labels_df(spark, [(1, 0)])
    )
    assert len(scores(spark, model, [])) == 0


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels_df = read_table(spark, sample_tables, "labels")
    report_df = quality_report(spark, sample_tables)
    held_out_rows = collect_rows(
        report_df.join(labels_df, "doc_id").filter("held_out"), "predicted", "quality"
    )
    assert (
        np.mean([predicted == quality for predicted, quality in held_out_rows]) >= 0.9
    )

    read_table(spark, sample_tables, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", labels_df["quality"].bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    flipped_report_df = quality_report(spark, str(tmp_path))
    assert collect_by_doc_id(flipped_report_df, "score") == pytest.approx(
        collect_by_doc_id(report_df, "score")
    )
