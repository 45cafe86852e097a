"""Train and save the logistic disengagement model, and reuse it for scoring in later runs."""

import json
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.plans.risk.inputs import FeatureEncoding, assemble_examples
from wardlight.plans.risk.labels import LABEL, label_patients
from wardlight.plans.risk.models import LogisticFormula, fit_logistic
from wardlight.plans.scoring import patient_features
from wardlight.sources.calendar import DEFAULT_AS_OF
from wardlight.sources.folders import materialize, output_folder, store
from wardlight.sources.literals import literal_rows
from wardlight.sources.revisions import RevisionLog
from wardlight.sources.schemas import BOOLEAN, DOUBLE, INT, TEXT, schema_of
from wardlight.sources.star import Source

DEFAULT_TRAINING_DATE = date(2026, 6, 30)

_SCORES_SCHEMA = schema_of(
    patient_id=TEXT, disengaged=INT, in_training=BOOLEAN, risk=DOUBLE
)
_TERMS_SCHEMA = schema_of(input_name=TEXT, mean=DOUBLE, spread=DOUBLE, slope=DOUBLE)


@dataclass(frozen=True)
class SavedModel:
    """A model artifact for scoring. `formula` is None if a class had too few training examples."""

    trained_as_of: str
    encoding: FeatureEncoding
    formula: LogisticFormula | None

    @classmethod
    def from_json(cls, text: str) -> Self:
        payload = json.loads(text)
        formula = payload["formula"] and LogisticFormula(**payload["formula"])
        return cls(
            payload["trained_as_of"], FeatureEncoding(**payload["encoding"]), formula
        )


class ModelStore:
    """Versioned model storage in a folder. If a save fails, the previous version stays active."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, folder = spark, f"{output}/risk_model"
        self._models = RevisionLog(spark, f"{folder}/models", schema_of(model=TEXT))
        self._patients = RevisionLog(
            spark, f"{folder}/patients", schema_of(patient_id=TEXT)
        )

    def save(self, model: SavedModel, training_patients: DataFrame) -> None:
        version = max(self._models.revisions(), default=0) + 1
        self._patients.write(training_patients, version)
        model_df = literal_rows(
            self.spark, [(json.dumps(asdict(model)),)], self._models.schema
        )
        self._models.write(model_df, version)

    def load(self) -> tuple[SavedModel, DataFrame]:
        """Return the latest model and the patient IDs in its training set."""
        if not (latest := self._models.revisions()[-1:]):
            raise FileNotFoundError(
                f"{self._models.folder} holds no model; train one first"
            )
        model = SavedModel.from_json(self._models.read_revisions(latest).first().model)
        return model, self._patients.read_revisions(latest).drop("revision")


def risk_model_train(
    spark: SparkSession,
    source: Source,
    output: str,
    as_of: date = DEFAULT_TRAINING_DATE,
) -> DataFrame:
    """Fit the logistic model on all eligible patients and save it with its feature encoding.

    Returns each feature's scaling parameters and coefficient, or an empty DataFrame if either
    class has fewer than four patients.
    """
    patients = label_patients(patient_features(spark, source, as_of))
    examples = assemble_examples(patients)
    encoding = examples.encoding
    formula = None
    terms = []
    if examples.can_train:
        formula = fit_logistic(examples).formula()
        terms = zip(
            encoding.input_names, formula.means, formula.spreads, formula.slopes
        )
    ModelStore(spark, output).save(
        SavedModel(as_of.isoformat(), encoding, formula), patients
    )
    return literal_rows(spark, terms, _TERMS_SCHEMA)


def risk_model_score(
    spark: SparkSession, source: Source, output: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score eligible patients with the saved model, overwriting any existing scores for `as_of`.

    Nothing is refitted: medians, categories and scaling parameters come from the training run.
    """
    model, training_patients = ModelStore(spark, output).load()
    scores = literal_rows(spark, [], _SCORES_SCHEMA)
    if model.formula:
        risk = model.formula.risk(model.encoding.inputs()).alias("risk")
        scores = (
            label_patients(patient_features(spark, source, as_of))
            .select("patient_id", LABEL, risk)
            .join(
                training_patients.withColumn("in_training", F.lit(True)),
                "patient_id",
                "left",
            )
            .fillna({"in_training": False})
            .select(*_SCORES_SCHEMA.names)
        )
    return store(materialize(scores), f"{output}/saved_model_scores/{as_of}")


def risk_saved_model_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    trained_as_of: date = DEFAULT_TRAINING_DATE,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and save the model as of one date, then load it to score patients at a later date."""
    folder = output_folder(spark, output)
    risk_model_train(spark, source, folder, trained_as_of)
    return risk_model_score(spark, source, folder, as_of)
