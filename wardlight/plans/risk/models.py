"""The two disengagement classifiers, fitted with MLlib on rows with `inputs` and a label."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.plans.risk.inputs import Examples, balancing_weight
from wardlight.plans.risk.labels import LABEL
from wardlight.sources.literals import literal_array
from wardlight.sources.schemas import DOUBLE

# Random forest hyperparameters and the logistic regression iteration limit.
FOREST_TREES = 300
FOREST_DEPTH = 6
FOREST_MIN_LEAF_ROWS = 10
LOGISTIC_MAX_ITERATIONS = 1_000

_FOREST_ROWS_PER_TASK = 10_000
_MIN_FOREST_TASKS, _MAX_FOREST_TASKS = 8, 20_000


@dataclass(frozen=True)
class RiskModel:
    """A fitted MLlib pipeline that ends in a classifier, and the names of its inputs."""

    fitted: PipelineModel
    input_names: list[str]

    def score(self, df: DataFrame) -> DataFrame:
        """Add `risk`, the predicted probability of label 1."""
        predictions = self.fitted.transform(
            df.withColumn("features", array_to_vector("inputs"))
        )
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias("risk")
        )


@dataclass(frozen=True)
class LogisticModel(RiskModel):
    """A logistic regression on standardized inputs."""

    training_rows: int

    def coefficients(self) -> dict[str, float]:
        """Return the intercept and coefficients, in log odds per population standard deviation."""
        regression = self.fitted.stages[-1]
        coefs = regression.coefficients.toArray() * math.sqrt(
            1 - 1 / self.training_rows
        )
        coefs_by_name = dict(zip(self.input_names, coefs.tolist(), strict=True))
        return {"intercept": regression.intercept, **coefs_by_name}

    def formula(self) -> "LogisticFormula":
        scaler, regression = self.fitted.stages
        vectors = scaler.mean, scaler.std, regression.coefficients
        return LogisticFormula(
            regression.intercept, *(v.toArray().tolist() for v in vectors)
        )


@dataclass(frozen=True)
class LogisticFormula:
    """Fitted logistic regression parameters that can be serialized and applied without MLlib."""

    intercept: float
    means: list[float]
    spreads: list[float]
    slopes: list[float]

    def risk(self, inputs: Column) -> Column:
        """Compute the probability of label 1. Inputs with zero training variance have no effect."""
        coef_std_pairs = zip(self.slopes, self.spreads, strict=True)
        raw_coefs = [coef / std if std else 0.0 for coef, std in coef_std_pairs]
        centred = F.zip_with(
            inputs, literal_array(self.means, DOUBLE), lambda x, mean: x - mean
        )
        terms = F.zip_with(
            centred, literal_array(raw_coefs, DOUBLE), lambda x, coef: x * coef
        )
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        return 1 / (1 + F.exp(-log_odds))


class ForestModel(RiskModel):
    """A random forest on unscaled inputs."""

    def importances(self) -> dict[str, float]:
        """Return feature importances: each input's share of the total decrease in Gini impurity."""
        importances = self.fitted.stages[-1].featureImportances.toArray().tolist()
        return dict(zip(self.input_names, importances, strict=True))


def fit_logistic(training: Examples) -> LogisticModel:
    """Fit an L2-regularized logistic regression with balanced class weights.

    The objective is the weighted sum of log losses plus half the sum of squared coefficients.
    MLlib minimizes the *mean* loss over weights that sum to n, and scales by the sample rather
    than the population variance. Setting `regParam` to 1/n times (n - 1)/n corrects for both.
    """
    num_rows = sum(training.label_counts)
    scaler = StandardScaler(
        withMean=True, inputCol="features", outputCol="standardized"
    )
    regression = LogisticRegression(
        featuresCol="standardized",
        labelCol=LABEL,
        weightCol="weight",
        regParam=(num_rows - 1) / num_rows**2,
        standardization=False,
        maxIter=LOGISTIC_MAX_ITERATIONS,
    )
    model = Pipeline(stages=[scaler, regression]).fit(
        _prepare_training_rows(training, training.rows)
    )
    return LogisticModel(model, training.input_names, num_rows)


def fit_forest(training: Examples, seed: int) -> ForestModel:
    """Fit a random forest with balanced class weights.

    MLlib's bootstrap sampling depends on row order within partitions. Repartitioning and sorting
    by patient ID makes the model reproducible on any cluster for the same data and seed. Each task
    shuffles statistics for every active tree node, so the partition count is capped and partitions
    grow larger beyond that limit.
    """
    num_rows = sum(training.label_counts)
    num_partitions = min(
        max(num_rows // _FOREST_ROWS_PER_TASK, _MIN_FOREST_TASKS), _MAX_FOREST_TASKS
    )
    sorted_df = training.rows.repartition(
        num_partitions, "patient_id"
    ).sortWithinPartitions("patient_id")
    estimator = RandomForestClassifier(
        labelCol=LABEL,
        weightCol="weight",
        numTrees=FOREST_TREES,
        maxDepth=FOREST_DEPTH,
        minInstancesPerNode=FOREST_MIN_LEAF_ROWS,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )
    model = Pipeline(stages=[estimator]).fit(
        _prepare_training_rows(training, sorted_df)
    )
    return ForestModel(model, training.input_names)


def _prepare_training_rows(training: Examples, df: DataFrame) -> DataFrame:
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return df.select(
        F.col(LABEL).cast("double").alias(LABEL, metadata=label_metadata),
        array_to_vector("inputs").alias("features"),
        balancing_weight(training.label_counts).alias("weight"),
    )
