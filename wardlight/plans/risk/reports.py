"""Risk scores and model diagnostics. Reports are empty if a class has fewer than four patients."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.operators.ranking import row_numbers
from wardlight.operators.sampling import DEFAULT_SEED
from wardlight.plans.risk.evaluation import predicted_label
from wardlight.plans.risk.inputs import assemble_examples
from wardlight.plans.risk.labels import LABEL, INACTIVITY_DAYS, label_patients
from wardlight.plans.risk.models import fit_logistic
from wardlight.plans.risk.study import IMPORTANCE_SCHEMA, RiskStudy
from wardlight.plans.scoring.features import patient_features
from wardlight.plans.scoring.score import scored_features
from wardlight.sources.calendar import DEFAULT_AS_OF, Calendar
from wardlight.sources.folders import materialize
from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import DOUBLE, EVENTS, INT, LONG, TEXT, schema_of
from wardlight.sources.star import Source, open_star

_LOGISTIC_SCORES_SCHEMA = schema_of(
    patient_id=TEXT, disengaged=INT, split=TEXT, risk=DOUBLE
)
_FOREST_SCORES_SCHEMA = schema_of(
    patient_id=TEXT, disengaged=INT, split=TEXT, risk=DOUBLE, predicted=INT
)
_FORECAST_SCHEMA = schema_of(patient_id=TEXT, went_dark=INT, split=TEXT, risk=DOUBLE)
_COEFFICIENTS_SCHEMA = schema_of(term=TEXT, coefficient=DOUBLE, odds_ratio=DOUBLE)
ROC_SCHEMA = schema_of(
    model=TEXT,
    point_no=LONG,
    threshold=DOUBLE,
    true_positives=LONG,
    false_positives=LONG,
    tpr=DOUBLE,
    fpr=DOUBLE,
    roc_auc=DOUBLE,
)
_CLASSIFICATION_SCHEMA = schema_of(
    class_name=TEXT,
    support=LONG,
    predicted=LONG,
    correct=LONG,
    precision_score=DOUBLE,
    recall_score=DOUBLE,
    f1_score=DOUBLE,
    accuracy=DOUBLE,
)
_RANKING_SCHEMA = schema_of(
    patient_id=TEXT,
    primary_department_id=TEXT,
    engagement_tier=TEXT,
    days_since_last_active=INT,
    disengaged=INT,
    risk=DOUBLE,
    risk_rank=LONG,
    department_rank=LONG,
)


def risk_logistic_scores(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the logistic regression risk score for each eligible patient."""
    return logistic_scores(spark, _build_study(spark, source, as_of, seed))


def logistic_scores(spark: SparkSession, study: RiskStudy | None) -> DataFrame:
    if study is None:
        return _empty_dataframe(spark, _LOGISTIC_SCORES_SCHEMA)
    return study.logistic.score(study.patients).select(*_LOGISTIC_SCORES_SCHEMA.names)


def risk_forest_scores(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the random forest risk score and predicted label for each eligible patient."""
    return forest_scores(spark, _build_study(spark, source, as_of, seed))


def forest_scores(spark: SparkSession, study: RiskStudy | None) -> DataFrame:
    if study is None:
        return _empty_dataframe(spark, _FOREST_SCORES_SCHEMA)
    predictions = study.forest_risks.withColumn("predicted", predicted_label())
    return predictions.select(*_FOREST_SCORES_SCHEMA.names)


def risk_logistic_coefficients(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return standardized coefficients and odds ratios, fitted on all eligible patients."""
    examples = assemble_examples(label_patients(patient_features(spark, source, as_of)))
    coefs = fit_logistic(examples).coefficients() if examples.can_train else {}
    rows = [
        (term, coefficient, math.exp(coefficient))
        for term, coefficient in coefs.items()
    ]
    return literal_rows(spark, rows, _COEFFICIENTS_SCHEMA)


def risk_roc_curves(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ROC curves and ROC-AUC of both models on the same holdout set."""
    study = _build_study(spark, source, as_of, seed)
    return study.roc_curves() if study else _empty_dataframe(spark, ROC_SCHEMA)


def risk_feature_importance(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the top ten features by random forest importance."""
    study = _build_study(spark, source, as_of, seed)
    return study.top_inputs() if study else _empty_dataframe(spark, IMPORTANCE_SCHEMA)


def risk_classification_report(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the random forest's precision, recall, F1 and accuracy on the holdout set."""
    study = _build_study(spark, source, as_of, seed)
    return (
        study.classification_report()
        if study
        else _empty_dataframe(spark, _CLASSIFICATION_SCHEMA)
    )


def reengagement_ranking(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank all eligible patients by random forest risk, overall and within their department."""
    patients = label_patients(scored_features(open_star(spark, source), as_of))
    return ranking(spark, RiskStudy.of(patients, seed))


def ranking(spark: SparkSession, study: RiskStudy | None) -> DataFrame:
    """Rank a study's patients by risk. Requires the tier and primary department columns."""
    if study is None:
        return _empty_dataframe(spark, _RANKING_SCHEMA)
    base_columns = [
        name for name in _RANKING_SCHEMA.names if not name.endswith("_rank")
    ]
    risks = materialize(study.forest_risks.select(*base_columns))
    sort_order = [F.desc("risk"), F.asc("patient_id")]
    overall_ranks = row_numbers(risks, "risk_rank", sort_order)
    ranked_df = row_numbers(
        overall_ranks, "department_rank", sort_order, ["primary_department_id"]
    )
    return ranked_df.orderBy("risk_rank")


def risk_forward_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict which patients still active 60 days before `as_of` have no activity after that.

    The other models' feature windows overlap the label window, and this leakage inflates their
    metrics. Here features end at the cutoff and only the label uses later data, so the holdout
    evaluation is free of that leakage.
    """
    star = open_star(spark, source)
    cutoff = as_of - timedelta(days=INACTIVITY_DAYS)
    post_cutoff_events = star.fact(EVENTS, Calendar(cutoff + timedelta(days=1), as_of))
    retained_df = post_cutoff_events.select(
        "patient_id", F.lit(0).alias(LABEL)
    ).distinct()
    active_df = (
        label_patients(patient_features(spark, star, cutoff))
        .filter(F.col(LABEL) == 0)
        .drop(LABEL)
    )
    outcomes = active_df.join(retained_df, "patient_id", "left").fillna({LABEL: 1})
    study = RiskStudy.of(materialize(outcomes), seed)
    if study is None:
        return _empty_dataframe(spark, _FORECAST_SCHEMA)
    predictions = study.logistic.score(study.patients).withColumnRenamed(
        LABEL, "went_dark"
    )
    return predictions.select(*_FORECAST_SCHEMA.names)


def _build_study(
    spark: SparkSession, source: Source, as_of: date, seed: int
) -> RiskStudy | None:
    return RiskStudy.of(label_patients(patient_features(spark, source, as_of)), seed)


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return literal_rows(spark, [], schema)
