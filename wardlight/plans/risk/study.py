"""A train/holdout split of labelled patients and the models fitted on it."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.sampling import DEFAULT_SEED
from wardlight.operators.together import run_concurrently
from wardlight.plans.risk import evaluation
from wardlight.plans.risk.inputs import Examples, assemble_examples
from wardlight.plans.risk.labels import HOLDOUT, TRAIN, training_size, with_split
from wardlight.plans.risk.models import (
    ForestModel,
    LogisticModel,
    fit_forest,
    fit_logistic,
)
from wardlight.sources.folders import materialize
from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import DOUBLE, INT, TEXT, schema_of

TOP_INPUTS = 10
IMPORTANCE_SCHEMA = schema_of(importance_rank=INT, feature=TEXT, importance=DOUBLE)


class RiskStudy:
    """Fits models lazily on the training set only and evaluates them on the holdout set."""

    def __init__(self, examples: Examples, seed: int) -> None:
        self.seed = seed
        self.patients = materialize(with_split(examples.rows, seed))
        self.training = Examples(
            self.patients.filter(F.col("split") == TRAIN),
            examples.encoding,
            tuple(map(training_size, examples.label_counts)),
        )
        self.holdout = self.patients.filter(F.col("split") == HOLDOUT)

    @classmethod
    def of(cls, materialized_df: DataFrame, seed: int = DEFAULT_SEED) -> Self | None:
        """Build a study from labelled patient features, or return None if a class is too small."""
        examples = assemble_examples(materialized_df)
        return cls(examples, seed) if examples.can_train else None

    @cached_property
    def logistic(self) -> LogisticModel:
        return fit_logistic(self.training)

    @cached_property
    def forest(self) -> ForestModel:
        return fit_forest(self.training, self.seed)

    @property
    def forest_risks(self) -> DataFrame:
        """All patients with the `risk` predicted by the random forest."""
        return self.forest.score(self.patients)

    def roc_curves(self) -> DataFrame:
        scoring_jobs = [
            lambda: self.logistic.score(self.holdout),
            self._holdout_forest_risks,
        ]
        logistic_df, forest_df = run_concurrently(
            self.patients.sparkSession, scoring_jobs
        )
        return evaluation.roc_curves({"logistic": logistic_df, "forest": forest_df})

    def classification_report(self) -> DataFrame:
        return evaluation.classification_report(self._holdout_forest_risks())

    def top_inputs(self, count: int = TOP_INPUTS) -> DataFrame:
        """Return the top features by random forest importance, breaking ties by name."""
        ranked = sorted(
            self.forest.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows = [(rank, *item) for rank, item in enumerate(ranked[:count], start=1)]
        return literal_rows(self.patients.sparkSession, rows, IMPORTANCE_SCHEMA)

    def _holdout_forest_risks(self) -> DataFrame:
        return self.forest_risks.filter(F.col("split") == HOLDOUT)


class SharedRiskStudy(RiskStudy):
    """A study that materializes the random forest predictions once for reuse across reports."""

    @cached_property
    def forest_risks(self) -> DataFrame:
        return materialize(super().forest_risks.drop("inputs"))
