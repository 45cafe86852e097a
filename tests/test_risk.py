"""Test disengagement models against brute-force NumPy references and check holdout performance."""

from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.rows import days_ago, enrolled, event
from tests.support import assert_same_rows, make_df, collect_rows, write_tables
from wardlight import jobs
from wardlight.jobs.analytics import publish_models
from wardlight.plans import risk, scoring
from wardlight.plans.risk import evaluation
from wardlight.plans.risk.labels import label_patients, training_size, with_split
from wardlight.plans.risk.models import ForestModel, fit_forest
from wardlight.plans.risk.study import RiskStudy
from wardlight.plans.scoring.score import scored_features
from wardlight.sources.calendar import DEFAULT_CALENDAR
from wardlight.sources.schemas import EVENTS, PATIENTS
from wardlight.sources.star import open_star

SCORED_SCHEMA = "disengaged int, risk double"


def population():
    """Generate synthetic patients with edge-case attributes; less active ones tend to disengage."""
    rng = Random(3)
    patients, events = [], []
    for i in range(900):
        patient_id, n_events = f"p{i:03}", rng.choice([3, 8, 30, 60])
        attributes = {
            "age": rng.choice([None, -1, 25, 50, 75]),
            "region": rng.choice(["North", "north", "South", None]),
            "insurance_type": rng.choice(["Medicare", "Medicaid", "Medicaid "]),
            "primary_department_id": rng.choice(["big", "big", "small", None]),
        }
        patients.append(
            enrolled(patient_id, days_ago(rng.randrange(30, 700)), **attributes)
        )
        events += [
            event(patient_id, days_ago(rng.randrange(400))) for _ in range(n_events)
        ]
    return {PATIENTS: patients, EVENTS: events}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("population"), population())


@pytest.fixture(scope="module")
def study(spark, tables):
    return RiskStudy.of(label_patients(scoring.patient_features(spark, tables)))


def auc(labels, risks):
    """Compute ROC AUC by comparing the risk scores of all positive-negative pairs."""
    labels = np.asarray(labels)
    risks = np.asarray(risks)
    return (np.sign(risks[labels == 1, None] - risks[labels == 0]).mean() + 1) / 2


def assert_auc_meets_active_days_baseline(scored_pdf, label_column="disengaged"):
    holdout_pdf = scored_pdf[scored_pdf.split == "holdout"]
    baseline_auc = auc(
        holdout_pdf[label_column], -holdout_pdf.distinct_active_days_180d
    )
    assert baseline_auc > 0.7
    assert auc(holdout_pdf[label_column], holdout_pdf.risk) >= baseline_auc - 0.05


def fit_newton_logistic(patients_pdf, train_mask):
    """Fit a class-weighted, L2-regularized logistic regression with Newton's method.

    Return the coefficients (intercept first) and the predicted risk for every patient.
    """
    features = np.stack(patients_pdf.inputs)
    labels = patients_pdf.disengaged.to_numpy()[train_mask]
    std = features[train_mask].std(axis=0)
    scaled = (features - features[train_mask].mean(axis=0)) / np.where(
        std > 0, std, np.inf
    )
    design_matrix = np.column_stack([np.ones(len(features)), scaled])
    x = design_matrix[train_mask]
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    beta = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weights * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(
            hessian, x.T @ (weights * (p - labels)) + penalty @ beta
        )
    return beta, 1 / (1 + np.exp(-design_matrix @ beta))


def test_label_and_eligibility_thresholds_are_inclusive_at_sixty_days(spark, tmp_path):
    patients = [enrolled("new", days_ago(59)), enrolled("never", days_ago(60))]
    patients += [enrolled("59"), enrolled("60"), enrolled("undated", None)]
    events = [
        event("59", days_ago(59)),
        event("60", days_ago(60)),
        event("60", days_ago(-1)),
    ]
    tables_dir = write_tables(tmp_path, {PATIENTS: patients, EVENTS: events})
    labels_df = risk.disengagement_labels(spark, tables_dir)
    assert dict(collect_rows(labels_df, "patient_id", "disengaged")) == {
        "never": 1,
        "59": 0,
        "60": 1,
    }
    labels_59d_df = risk.disengagement_labels(spark, tables_dir, silence_days=59)
    assert collect_rows(labels_59d_df, "disengaged") == [(1,)] * 4


def test_split_holds_out_quarter_of_each_class_regardless_of_row_order(
    spark, study, tmp_path
):
    reversed_tables = write_tables(
        tmp_path, {table: rows[::-1] for table, rows in population().items()}
    )
    split_rows = collect_rows(risk.risk_stratified_split(spark, reversed_tables))
    assert_same_rows(
        split_rows, collect_rows(study.patients, "patient_id", "disengaged", "split")
    )
    split_counts = Counter(row[1:] for row in split_rows)
    for label in (0, 1):
        holdout_count = split_counts[label, "holdout"]
        train_count = split_counts[label, "train"]
        assert abs(holdout_count - (holdout_count + train_count) / 4) < 1
        assert study.training.label_counts[label] == train_count


def test_training_size_matches_actual_split_counts(spark):
    class_sizes = range(1, 12)
    rows = [(f"p{size}-{i}", size) for size in class_sizes for i in range(size)]
    split_df = with_split(
        make_df(spark, "patient_id string, disengaged int", rows), seed=1
    )
    train_counts = dict(
        collect_rows(split_df.where("split = 'train'").groupBy("disengaged").count())
    )
    assert train_counts == {size: training_size(size) for size in class_sizes}


def test_logistic_scores_match_reference_fit_on_training_rows(spark, tables, study):
    features_df = study.patients.drop("disengaged", "split")
    scored_pdf = (
        risk.risk_logistic_scores(spark, tables)
        .join(features_df, "patient_id")
        .toPandas()
    )
    _, expected_risks = fit_newton_logistic(
        scored_pdf, (scored_pdf.split == "train").to_numpy()
    )
    assert len(scored_pdf) == study.patients.count()
    assert scored_pdf.risk.to_numpy() == pytest.approx(expected_risks, abs=1e-3)
    assert_auc_meets_active_days_baseline(scored_pdf)


def test_logistic_coefficients_match_reference_fit_on_all_rows(spark, tables, study):
    patients_pdf = study.patients.toPandas()
    expected_coefficients, _ = fit_newton_logistic(
        patients_pdf, np.full(len(patients_pdf), True)
    )
    terms_pdf = (
        risk.risk_logistic_coefficients(spark, tables).toPandas().set_index("term")
    )
    assert list(terms_pdf.index) == ["intercept", *study.training.input_names]
    assert terms_pdf.coefficient.to_numpy() == pytest.approx(
        expected_coefficients, abs=1e-3
    )
    assert terms_pdf.odds_ratio.to_numpy() == pytest.approx(
        np.exp(terms_pdf.coefficient)
    )
    assert terms_pdf.coefficient["no_shows"] == 0


def test_forest_meets_holdout_auc_baseline(spark, tables, study):
    features_df = study.patients.drop("disengaged", "split")
    scored_pdf = (
        risk.risk_forest_scores(spark, tables)
        .join(features_df, "patient_id")
        .toPandas()
    )
    assert scored_pdf.risk.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.risk >= 0.5)).all()
    assert_auc_meets_active_days_baseline(scored_pdf)


def test_forest_does_not_depend_on_partitioning(study):
    repartitioned = replace(study.training, rows=study.training.rows.repartition(3))
    assert (
        fit_forest(repartitioned, study.seed).importances()
        == study.forest.importances()
    )


def test_published_reports_share_single_forest_scoring_pass(
    spark, tables, study, tmp_path, monkeypatch
):
    expected = dict(
        collect_rows(study.forest.score(study.patients), "patient_id", "risk")
    )
    scored_row_count = spark.sparkContext.accumulator(0)
    original_score = ForestModel.score

    def count_batch_rows(batches):
        for batch in batches:
            scored_row_count.add(batch.num_rows)
            yield batch

    def score_and_count_rows(model, df):
        return original_score(model, df.mapInArrow(count_batch_rows, df.schema))

    monkeypatch.setattr(ForestModel, "score", score_and_count_rows)
    star = open_star(spark, tables)
    scores_df = scored_features(star, DEFAULT_CALENDAR.end)
    published = publish_models(star, scores_df, DEFAULT_CALENDAR, str(tmp_path))
    for name in ("risk_forest_scores", "reengagement_list"):
        assert dict(collect_rows(published[name], "patient_id", "risk")) == expected
    assert scored_row_count.value == len(expected)


def test_recent_activity_has_highest_feature_importance(spark, tables):
    ranks, names, importances = zip(
        *collect_rows(risk.risk_feature_importance(spark, tables)), strict=True
    )
    assert ranks == tuple(range(1, 11))
    assert set(names[:2]) == {"events_180d", "distinct_active_days_180d"}
    assert list(importances) == sorted(importances, reverse=True)
    assert sum(importances) <= 1 + 1e-9


def test_roc_points_match_holdout_counts_at_every_threshold(spark, tables, study):
    curves_pdf = risk.risk_roc_curves(spark, tables).orderBy("point_no").toPandas()
    for name, model in {"logistic": study.logistic, "forest": study.forest}.items():
        holdout_pdf = model.score(study.holdout).toPandas()
        counts_pdf = (
            holdout_pdf.groupby("risk").disengaged.agg(["sum", "count"])[::-1].cumsum()
        )
        curve_pdf = curves_pdf[curves_pdf.model == name]
        assert list(curve_pdf.point_no) == list(range(len(counts_pdf) + 1))
        assert list(curve_pdf.threshold[1:]) == pytest.approx(list(counts_pdf.index))
        assert list(curve_pdf.true_positives) == [0, *counts_pdf["sum"]]
        assert list(curve_pdf.false_positives) == [
            0,
            *(counts_pdf["count"] - counts_pdf["sum"]),
        ]
        assert (curve_pdf.tpr.iloc[-1], curve_pdf.fpr.iloc[-1]) == (1, 1)
        assert curve_pdf.roc_auc.to_numpy() == pytest.approx(
            auc(holdout_pdf.disengaged, holdout_pdf.risk)
        )


def test_tied_scores_get_half_credit_in_auc(spark):
    scored_df = make_df(spark, SCORED_SCHEMA, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)])
    assert set(collect_rows(evaluation.roc_curves({"m": scored_df}), "roc_auc")) == {
        (0.875,)
    }


def test_unpredicted_class_has_zero_precision_recall_and_f1(spark):
    scored_df = make_df(spark, SCORED_SCHEMA, [(1, 0.5)] * 3 + [(0, 0.9)])
    expected = [
        ("0", 1, 0, 0, 0.0, 0.0, 0.0, 0.75),
        ("1", 3, 4, 3, 0.75, 1.0, 6 / 7, 0.75),
        ("macro avg", 4, 4, 3, 0.375, 0.5, 3 / 7, 0.75),
        ("weighted avg", 4, 4, 3, 0.5625, 0.75, 9 / 14, 0.75),
    ]
    assert_same_rows(
        collect_rows(evaluation.classification_report(scored_df)), expected
    )


def test_classification_report_covers_holdout_set(spark, tables, study):
    report_pdf = (
        risk.risk_classification_report(spark, tables)
        .toPandas()
        .set_index("class_name")
    )
    assert report_pdf.support["macro avg"] == study.holdout.count()
    assert report_pdf.recall_score["macro avg"] >= 0.7


def test_reengagement_list_is_stored_in_rank_order(spark, tables, study, tmp_path):
    jobs.reengagement_list(spark, tables, str(tmp_path))
    files = sorted((tmp_path / "reengagement_list").glob("*.parquet"))
    stored_rows = [
        row for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (-row.risk, row.patient_id)
    )
    assert [row.risk_rank for row in stored_rows] == list(
        range(1, study.patients.count() + 1)
    )
    department_counts = Counter()
    for row in stored_rows:
        department_counts[row.primary_department_id] += 1
        assert row.department_rank == department_counts[row.primary_department_id]


def test_forecast_has_no_feature_leakage_after_cutoff(spark, tables, tmp_path):
    rows_by_table = population()
    future_events = [
        row for row in rows_by_table[EVENTS] if row["event_date"] > days_ago(60)
    ]
    rows_by_table[EVENTS] += [
        row | {"event_type": "message_sent"} for row in future_events
    ]
    forecast_df = risk.risk_forward_forecast(spark, tables)
    augmented_forecast_df = risk.risk_forward_forecast(
        spark, write_tables(tmp_path, rows_by_table)
    )
    assert_same_rows(collect_rows(augmented_forecast_df), collect_rows(forecast_df))

    cutoff_labels_df = label_patients(
        scoring.patient_features(spark, tables, days_ago(60))
    )
    scored_pdf = (
        cutoff_labels_df.where("disengaged = 0")
        .join(forecast_df, "patient_id", "full")
        .toPandas()
    )
    is_retained = scored_pdf.patient_id.isin(
        {row["patient_id"] for row in future_events}
    )
    assert scored_pdf.disengaged.notna().all()
    assert (scored_pdf.went_dark == ~is_retained).all()
    assert_auc_meets_active_days_baseline(scored_pdf, "went_dark")


@pytest.fixture(scope="module")
def one_label_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("silent"), {PATIENTS: [*map(enrolled, "abcde")]}
    )


@pytest.mark.parametrize(
    "report",
    [
        risk.reengagement_ranking,
        risk.risk_classification_report,
        risk.risk_feature_importance,
        risk.risk_forest_scores,
        risk.risk_forward_forecast,
        risk.risk_logistic_coefficients,
        risk.risk_logistic_scores,
        risk.risk_roc_curves,
    ],
)
def test_model_reports_are_empty_when_class_has_too_few_samples(
    spark, one_label_tables, report
):
    assert collect_rows(report(spark, one_label_tables)) == []


def test_model_inputs_and_analytics_report_handle_single_class(spark, one_label_tables):
    assert (
        collect_rows(risk.risk_model_inputs(spark, one_label_tables), "class_weight")
        == [(0.5,)] * 5
    )
    report_df = jobs.analytics_report_publish(spark, one_label_tables)
    assert {row.section for row in report_df.collect()} == {
        "run",
        "tiers",
        "risk",
        "telehealth",
    }


def test_one_hot_encoding_supports_high_cardinality(spark, tmp_path):
    patients = [enrolled(f"p{i}", region=f"r{i:05}") for i in range(10_001)]
    inputs_df = risk.risk_model_inputs(
        spark, write_tables(tmp_path, {PATIENTS: patients})
    )
    [(values, names)] = collect_rows(
        inputs_df.where("patient_id = 'p7'"), "inputs", "input_names"
    )
    assert len(names) == 11 + 10_000
    assert [names[i] for i, value in enumerate(values) if value == 1] == [
        "region_r00007"
    ]


def test_saved_model_scores_new_data_with_training_preprocessing(
    spark, tables, tmp_path
):
    jobs.risk_model_train(spark, tables, str(tmp_path), days_ago(40))
    scoring_data = population()
    new_patients = [enrolled(f"new{i}", age=99, region="East") for i in range(900)]
    scoring_data = write_tables(
        tmp_path / "later",
        scoring_data | {PATIENTS: scoring_data[PATIENTS] + new_patients},
    )
    scores_pdf = (
        jobs.risk_model_score(spark, scoring_data, str(tmp_path))
        .toPandas()
        .set_index("patient_id")
    )

    train_pdf = risk.risk_model_inputs(spark, tables, days_ago(40)).toPandas()
    features_pdf = (
        scoring.patient_features(spark, scoring_data).toPandas().set_index("patient_id")
    )
    features_pdf = features_pdf.fillna(
        {"age": features_pdf.age[train_pdf.patient_id].median()}
    )
    encoded_pdf = pd.get_dummies(
        features_pdf.loc[scores_pdf.index], columns=["region", "insurance_type"]
    )
    feature_vectors = list(
        encoded_pdf[train_pdf.input_names[0]].astype(float).fillna(0).to_numpy()
    )
    combined_pdf = pd.concat(
        [train_pdf, pd.DataFrame({"inputs": feature_vectors, "disengaged": 0})]
    )
    _, expected_risks = fit_newton_logistic(
        combined_pdf, np.arange(len(combined_pdf)) < len(train_pdf)
    )
    assert scores_pdf.risk.to_numpy() == pytest.approx(
        expected_risks[len(train_pdf) :], abs=1e-3
    )
    assert set(scores_pdf.index[scores_pdf.in_training]) == set(train_pdf.patient_id)


def test_scoring_requires_saved_model_and_returns_no_rows_if_untrained(
    spark, tables, empty_tables, tmp_path
):
    with pytest.raises(FileNotFoundError, match="train one first"):
        jobs.risk_model_score(spark, tables, str(tmp_path))
    assert (
        jobs.risk_saved_model_scoring(spark, empty_tables, str(tmp_path)).count() == 0
    )
    assert jobs.risk_model_score(spark, tables, str(tmp_path)).count() == 0
