"""Portal disengagement risk: inactivity labels, predictions and risk factors."""

from wardlight.plans.risk.inputs import risk_model_inputs
from wardlight.plans.risk.labels import disengagement_labels, risk_stratified_split
from wardlight.plans.risk.reports import (
    reengagement_ranking,
    risk_classification_report,
    risk_feature_importance,
    risk_forest_scores,
    risk_forward_forecast,
    risk_logistic_coefficients,
    risk_logistic_scores,
    risk_roc_curves,
)

__all__ = [
    "disengagement_labels",
    "reengagement_ranking",
    "risk_classification_report",
    "risk_feature_importance",
    "risk_forest_scores",
    "risk_forward_forecast",
    "risk_logistic_coefficients",
    "risk_logistic_scores",
    "risk_model_inputs",
    "risk_roc_curves",
    "risk_stratified_split",
]
