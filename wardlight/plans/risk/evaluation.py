"""Evaluation metrics that compare predicted risks with the true labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.ratios import WIDE_INTEGER_TYPE, ratio
from wardlight.operators.ranking import running_totals
from wardlight.operators.tallies import union_by_name, totals
from wardlight.plans.risk.labels import LABEL
from wardlight.sources.folders import materialize

DECISION_THRESHOLD = 0.5

_COUNTS = ("support", "predicted", "correct")
_SCORES = ("precision_score", "recall_score", "f1_score")


def predicted_label() -> Column:
    return (F.col("risk") >= DECISION_THRESHOLD).cast("int")


def roc_curves(predictions_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each model's exact ROC curve and AUC from its labels and predicted risks.

    Each distinct risk is one point, numbered in descending order after the origin (point 0).
    Nearly every patient can have a distinct risk, so the cumulative counts are distributed.
    """
    prediction_dfs = [
        df.select(
            F.lit(name).alias("model"),
            F.col("risk").alias("threshold"),
            F.col(LABEL).alias("positives"),
            (1 - F.col(LABEL)).alias("negatives"),
        )
        for name, df in predictions_by_model.items()
    ]
    increments = {
        "point_no": F.lit(1),
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    per_threshold = totals(*prediction_dfs, by=["model", "threshold"])
    points = running_totals(
        per_threshold, increments, [F.desc("threshold")], within=["model"]
    )

    height_sum = (2 * F.col("true_positives") - F.col("positives")).cast(
        WIDE_INTEGER_TYPE
    )
    per_model = materialize(
        points.groupBy("model").agg(
            F.sum("positives").alias("all_positives"),
            F.sum("negatives").alias("all_negatives"),
            (F.sum(height_sum * F.col("negatives")).cast("double") / 2).alias("area"),
        )
    )
    origins = per_model.select("model", *(F.lit(0).alias(name) for name in increments))
    max_area = F.col("all_positives").cast("double") * F.col("all_negatives")
    return (
        union_by_name([origins, points])
        .join(F.broadcast(per_model), "model")
        .select(
            "model",
            "point_no",
            "threshold",
            "true_positives",
            "false_positives",
            ratio("true_positives", "all_positives").alias("tpr"),
            ratio("false_positives", "all_negatives").alias("fpr"),
            ratio("area", max_area).alias("roc_auc"),
        )
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, macro and weighted averages, and accuracy."""
    negative = F.col("negative")
    positive = F.col("positive")

    def build_average_row(name: str, positive_weight: Column) -> Column:
        counts = [(negative[count] + positive[count]).alias(count) for count in _COUNTS]
        negative_weight = 1 - positive_weight
        scores = [
            (
                negative[score] * negative_weight + positive[score] * positive_weight
            ).alias(score)
            for score in _SCORES
        ]
        return F.struct(F.lit(name).alias("class_name"), *counts, *scores)

    total_support = negative.support + positive.support
    report_rows = F.array(
        negative,
        positive,
        build_average_row("macro avg", F.lit(0.5)),
        build_average_row(
            "weighted avg", _ratio_or_zero(positive.support, total_support)
        ),
    )
    accuracy = _ratio_or_zero(negative.correct + positive.correct, total_support)
    metrics = predictions.agg(
        _class_metrics(0).alias("negative"), _class_metrics(1).alias("positive")
    )
    return metrics.select(F.inline(report_rows), accuracy.alias("accuracy"))


def _class_metrics(label: int) -> Column:
    is_actual = F.col(LABEL) == label
    is_pred = predicted_label() == label
    support = F.count_if(is_actual)
    predicted = F.count_if(is_pred)
    correct = F.count_if(is_actual & is_pred)
    return F.struct(
        F.lit(str(label)).alias("class_name"),
        support.alias("support"),
        predicted.alias("predicted"),
        correct.alias("correct"),
        _ratio_or_zero(correct, predicted).alias("precision_score"),
        _ratio_or_zero(correct, support).alias("recall_score"),
        _ratio_or_zero(2 * correct, support + predicted).alias("f1_score"),
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(ratio(numerator, denominator))
