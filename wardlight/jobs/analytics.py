"""Analytics jobs that compute and publish scores, risk model results and the telehealth test."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.jobs.extracts import SCORES_EXTRACT
from wardlight.operators.sampling import DEFAULT_SEED
from wardlight.operators.tallies import union_by_name
from wardlight.operators.together import run_concurrently
from wardlight.plans.kpis import retention_matrix
from wardlight.plans.risk import reports
from wardlight.plans.risk.labels import LABEL, label_patients
from wardlight.plans.risk.study import IMPORTANCE_SCHEMA, RiskStudy, SharedRiskStudy
from wardlight.plans.scoring.score import scored_features, tier_shares
from wardlight.plans.scoring.telehealth import adoption_boxplot, adoption_test
from wardlight.sources.calendar import DEFAULT_AS_OF, DEFAULT_CALENDAR, Calendar
from wardlight.sources.csv_files import read_csv, write_csv
from wardlight.sources.folders import materialize, output_folder, store
from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import (
    DOUBLE,
    ENCOUNTERS,
    EVENTS,
    SCORES,
    SURVEYS,
    TEXT,
    schema_of,
)
from wardlight.sources.star import Source, Star, open_star

METRICS_SCHEMA = schema_of(section=TEXT, metric=TEXT, label=TEXT, value=DOUBLE)
_COUNTED_FACTS = {"events": EVENTS, "encounters": ENCOUNTERS, "surveys": SURVEYS}


def analytics_report_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run all analytics as of the calendar's end date, computing the features only once.

    Publishes the scores extract, the data for four charts under `figures`, and the metrics report.
    Returns the report, with one row per section, metric and label. If there are too few patients
    to train on, the model section is omitted and its chart data is empty.
    """
    star = open_star(spark, source)
    folder = output_folder(spark, output)
    scores = scored_features(star, calendar.end)
    write_csv(scores.select(*SCORES.columns), SCORES_EXTRACT.path(folder))
    study = RiskStudy.of(label_patients(scores), seed)
    report = _publish_figures_and_build_report(star, scores, study, calendar, folder)
    return _publish_and_read_back(report, f"{folder}/metrics_report").fillna(
        "", ["label"]
    )


def publish_models(
    star: Star,
    stored_scores: DataFrame,
    calendar: Calendar,
    folder: str,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Publish both models' risk scores, the re-engagement list, the metrics and the chart data.

    All outputs share one train/test split and one fit per model. Returns every output except the
    chart data, read back from storage and keyed by name.
    """
    study = SharedRiskStudy.of(label_patients(stored_scores), seed)
    metrics = _publish_figures_and_build_report(
        star, stored_scores, study, calendar, folder
    )
    patient_reports = {
        "risk_logistic_scores": reports.logistic_scores,
        "risk_forest_scores": reports.forest_scores,
        "reengagement_list": reports.ranking,
    }

    def publish(name: str) -> tuple[str, DataFrame]:
        return name, store(patient_reports[name](star.spark, study), f"{folder}/{name}")

    outputs = dict(
        run_concurrently(
            star.spark, [partial(publish, name) for name in patient_reports]
        )
    )
    return outputs | {
        "model_metrics": _publish_and_read_back(metrics, f"{folder}/model_metrics")
    }


def reengagement_list(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the patient outreach list, ranked by descending risk, and return the stored table."""
    ranking = reports.reengagement_ranking(spark, source, as_of, seed)
    return store(ranking, f"{output_folder(spark, output)}/reengagement_list")


def _publish_figures_and_build_report(
    star: Star,
    scores: DataFrame,
    study: RiskStudy | None,
    calendar: Calendar,
    folder: str,
) -> DataFrame:
    """Publish the data for the four charts and return the metrics report, ready to write."""
    tables = {
        "telehealth_boxplot": adoption_boxplot(scores),
        "retention_matrix": retention_matrix(star.spark, star, calendar),
    }
    write_tasks = [
        partial(write_csv, df, f"{folder}/figures/{name}")
        for name, df in tables.items()
    ]
    metric_tasks = [
        partial(_fit_and_evaluate_models, star.spark, study, folder),
        partial(_population_metric_rows, star, scores),
    ]
    model_metrics, population_metrics, *_ = run_concurrently(
        star.spark, [*metric_tasks, *write_tasks]
    )
    report = union_by_name([population_metrics, *model_metrics])
    return report.repartition(1).sortWithinPartitions("section", "metric", "label")


def _fit_and_evaluate_models(
    spark: SparkSession, study: RiskStudy | None, folder: str
) -> list[DataFrame]:
    """Fit and evaluate both models on one split, publish their chart data and return metrics."""
    roc_curves = (
        study.roc_curves() if study else literal_rows(spark, [], reports.ROC_SCHEMA)
    )
    top_features = (
        study.top_inputs() if study else literal_rows(spark, [], IMPORTANCE_SCHEMA)
    )
    roc_curves = _publish_and_read_back(roc_curves, f"{folder}/figures/roc_curves")
    write_csv(top_features, f"{folder}/figures/feature_importance")
    if study is None:
        return []
    class_report = materialize(study.classification_report())
    class_metrics = ["precision_score", "recall_score", "f1_score", "support"]
    return [
        _unpivot_metrics(
            "model",
            roc_curves.filter(F.col("point_no") == 0),
            ["roc_auc"],
            label="model",
        ),
        _unpivot_metrics("model", top_features, ["importance"], label="feature"),
        _unpivot_metrics("model", class_report, class_metrics, label="class_name"),
        _unpivot_metrics(
            "model", class_report.select("accuracy").distinct(), ["accuracy"]
        ),
    ]


def _population_metric_rows(star: Star, scores: DataFrame) -> DataFrame:
    tables = {"patients": scores} | {
        name: star.without_copies(star.read(fact).select(fact.key))
        for name, fact in _COUNTED_FACTS.items()
    }
    row_count = F.count("*")
    label_stats = label_patients(scores).agg(
        row_count.alias("eligible"), F.avg(LABEL).alias("positive_rate")
    )
    test_result = adoption_test(scores).drop("degrees_of_freedom", "significant")
    metric_dfs = [
        *(
            _unpivot_metrics("run", df.agg(row_count.alias(name)), [name])
            for name, df in tables.items()
        ),
        _unpivot_metrics(
            "tiers", tier_shares(scores), ["share_pct"], label="engagement_tier"
        ),
        _unpivot_metrics("risk", label_stats, label_stats.columns),
        _unpivot_metrics("telehealth", test_result, test_result.columns),
    ]
    return materialize(union_by_name(metric_dfs))


def _unpivot_metrics(
    section: str, df: DataFrame, metrics: list[str], label: str | None = None
) -> DataFrame:
    """Unpivot the `metrics` columns into one report row per input row and metric."""
    values = (F.col(metric).cast("double") for metric in metrics)
    return (
        df.select((F.col(label) if label else F.lit("")).alias("label"), *values)
        .unpivot("label", metrics, "metric", "value")
        .select(F.lit(section).alias("section"), "metric", "label", "value")
    )


def _publish_and_read_back(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
