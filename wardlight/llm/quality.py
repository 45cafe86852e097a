"""Document quality classifier using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel. This reduces training
to a small linear system whose terms are summed over partitions, so every labelled document is used.
Isotonic regression, fitted on the labelled documents' out-of-fold scores, calibrates the ridge
scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import Ragged
from wardlight.llm.text_statistics import STATISTICS, text_statistics
from wardlight.operators.joins import bitmap_prefilter
from wardlight.sources.folders import materialize

KEEP_THRESHOLD = 0.7

_FOLDS = 4
_ROWS_PER_PARTIAL_SUM = 250_000
_BINS_PER_UNIT_SCORE = 256


@dataclass(frozen=True)
class KernelRidgeConfig:
    """`bandwidth` is in standard deviations of the statistics; `ridge` is the L2 penalty."""

    n_features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatures:
    """Cosine features whose inner products approximate the kernel, followed by an intercept."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, config: KernelRidgeConfig
    ) -> "FourierFeatures":
        rng = np.random.default_rng(config.seed)
        scale = config.bandwidth * np.where(stddev > 0, stddev, 1.0)
        frequencies = (
            rng.standard_normal((len(mean), config.n_features)) / scale[:, None]
        )
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, config.n_features))

    def __len__(self) -> int:
        return len(self.phases) + 1

    def of(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [np.sqrt(2 / len(self.phases)) * cosines, np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted ridge weights and the points that define the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features.of(text_statistics(texts)) @ self.weights
            return pa.array(np.interp(ridge_scores, self.ridge_scores, self.chances))

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: KernelRidgeConfig = KernelRidgeConfig()
) -> QualityModel:
    """Fit a model that predicts `labels` (`doc_id`, `quality` 0 or 1) from document `text` alone.

    Other label values, null ids and extra columns are ignored. Multiple labels for one id are
    averaged, while a duplicate document counts once per row. If all labels agree, every text gets
    that score. With no labels, every text scores 1.
    """
    examples = materialize(_build_training_examples(docs, labels))
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    n_examples, mean, stddev = examples.agg(
        F.count("*"),
        F.array(*(F.zeroifnull(F.avg(col)) for col in stat_cols)),
        F.array(*(F.zeroifnull(F.stddev_pop(col)) for col in stat_cols)),
    ).first()
    features = FourierFeatures.draw(np.array(mean), np.array(stddev), config)
    if not n_examples:
        return QualityModel(features, np.zeros(len(features)), np.zeros(1), np.ones(1))

    fold_equations = _normal_equations(
        examples, features, 1 + n_examples // _ROWS_PER_PARTIAL_SUM
    )
    total_equations = fold_equations.sum(axis=0)
    oof_weights = np.stack(
        [_solve_ridge(total_equations - fold, config.ridge) for fold in fold_equations]
    )
    curve = fit_isotonic_curve(_out_of_fold_bins(examples, features, oof_weights))
    return QualityModel(features, _solve_ridge(total_equations, config.ridge), *curve)


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    `bins` holds (count, sum of scores, sum of labels) rows in ascending score order. Returns each
    bin's mean score and the mean label of its pool.
    """
    pools: list[np.ndarray] = []
    for count, _, label_sum in bins:
        pool = np.array([count, label_sum, 1.0])
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, label_sum, n_bins = np.transpose(pools)
    return bins[:, 1] / bins[:, 0], np.repeat(label_sum / counts, n_bins.astype(int))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join text statistics to labels, computing the statistics first to avoid shuffling text."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        rows = text_statistics(texts)
        return Ragged(
            rows.ravel(), len(STATISTICS) * np.arange(len(rows) + 1)
        ).to_lists()

    labels = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1))
    return (
        bitmap_prefilter(docs.select("doc_id", "text"), labels, "doc_id")
        .select("doc_id", compute_statistics("text").alias("statistics"))
        .join(labels.groupBy("doc_id").agg(F.avg("quality").alias("label")), "doc_id")
        .select(
            F.pmod(F.xxhash64("doc_id"), _FOLDS).alias("fold"), "statistics", "label"
        )
    )


def _statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, n_partitions: int
) -> np.ndarray:
    """Return each fold's feature Gram matrix Z'Z, with Z'y appended as the last column."""
    shape = (_FOLDS, len(features), len(features) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features.of(_statistics_matrix(batch)), batch["label"].to_numpy()]
            )
            for fold in range(_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.coalesce(max(n_partitions, 2)).mapInArrow(
        sum_partition, "cell long, value double"
    )
    cells = partial_sums.groupBy("cell").sum("value").toArrow().sort_by("cell")
    return cells[1].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _out_of_fold_bins(
    examples: DataFrame, features: FourierFeatures, oof_weights: np.ndarray
) -> np.ndarray:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = oof_weights[batch["fold"].to_numpy()]
            scores = (features.of(_statistics_matrix(batch)) * weights).sum(axis=1)
            yield pa.record_batch(
                {"score": scores.clip(-1, 2), "label": batch["label"]}
            )

    bins = (
        examples.mapInArrow(score_batches, "score double, label double")
        .groupBy(F.floor(F.col("score") * _BINS_PER_UNIT_SCORE))
        .agg(F.count("*"), F.sum("score"), F.sum("label"))
    )
    return np.array(sorted(bins.collect()), float)[:, 1:]
