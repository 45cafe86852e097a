"""Feature encoding that converts labelled patients into numeric inputs for the risk models."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.ratios import ratio
from wardlight.operators.quantiles import exact_quantiles
from wardlight.operators.together import run_concurrently
from wardlight.plans.risk.labels import LABEL, label_patients
from wardlight.plans.scoring.features import patient_features
from wardlight.sources.calendar import DEFAULT_AS_OF
from wardlight.sources.literals import literal_array
from wardlight.sources.schemas import TEXT
from wardlight.sources.star import Source

# Model features. Days since last activity defines the label, so it is excluded to avoid leakage.
NUMERIC_INPUTS = (
    "age",
    "tenure_days",
    "events_180d",
    "avg_session_sec",
    "distinct_active_days_180d",
    "messages_180d",
    "lab_views",
    "telehealth_visits",
    "no_shows",
    "avg_csat",
    "chronic_condition_flag",
)
CATEGORY_INPUTS = ("insurance_type", "region")
MIN_PATIENTS_PER_LABEL = 4

# The other inputs are never null.
_NULLABLE_INPUTS = ("age", "avg_csat", "chronic_condition_flag")


@dataclass(frozen=True)
class FeatureEncoding:
    """Encoding parameters: medians for imputing nulls and category values for one-hot encoding.

    The first value of each category is dropped as the baseline. Each remaining value adds one
    input per row, so the lists are never larger than a single row's `input_names`.
    """

    medians: dict[str, float | None]
    categories: dict[str, list[str]]

    @property
    def input_names(self) -> list[str]:
        one_hot_names = (
            f"{name}_{value}"
            for name, values in self.categories.items()
            for value in values
        )
        return [*NUMERIC_INPUTS, *one_hot_names]

    def inputs(self) -> Column:
        """Build the input array: numeric features followed by one-hot encoded categories.

        A null or unlisted category value is encoded as all zeros.
        """

        def one_hot_encode(name: str) -> Column:
            values = literal_array(self.categories[name], TEXT)
            return F.transform(
                values, lambda value: value.eqNullSafe(F.col(name)).cast("double")
            )

        imputed = (
            F.coalesce(name, F.lit(self.medians.get(name) or 0.0))
            for name in NUMERIC_INPUTS
        )
        return F.concat(F.array(*imputed), *map(one_hot_encode, self.categories))


@dataclass(frozen=True)
class Examples:
    """Labelled patients with their encoded `inputs`, and the row counts for labels 0 and 1."""

    rows: DataFrame
    encoding: FeatureEncoding
    label_counts: tuple[int, ...]

    @property
    def input_names(self) -> list[str]:
        return self.encoding.input_names

    @property
    def can_train(self) -> bool:
        """Whether both classes have enough patients for a train/holdout split."""
        return min(self.label_counts) >= MIN_PATIENTS_PER_LABEL


def risk_model_inputs(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the label, class weight and model inputs for each eligible patient."""
    examples = assemble_examples(label_patients(patient_features(spark, source, as_of)))
    return examples.rows.select(
        "patient_id",
        LABEL,
        balancing_weight(examples.label_counts).alias("class_weight"),
        "inputs",
        literal_array(examples.input_names, TEXT).alias("input_names"),
    )


def assemble_examples(materialized_df: DataFrame) -> Examples:
    """Encode patient features using medians and category values computed from the same data."""
    label_counts = F.array(
        *(F.count_if(F.col(LABEL) == label) for label in (0, 1))
    ).alias(LABEL)
    categories = (
        F.sort_array(F.collect_set(name)).alias(name) for name in CATEGORY_INPUTS
    )
    compute_medians = partial(
        exact_quantiles, materialized_df, dict.fromkeys(_NULLABLE_INPUTS, 0.5)
    )
    medians, stats = run_concurrently(
        materialized_df.sparkSession,
        [compute_medians, materialized_df.agg(label_counts, *categories).first],
    )
    encoding = FeatureEncoding(
        medians, {name: stats[name][1:] for name in CATEGORY_INPUTS}
    )
    encoded_df = materialized_df.withColumn("inputs", encoding.inputs())
    return Examples(encoded_df, encoding, tuple(stats[LABEL]))


def balancing_weight(label_counts: tuple[int, ...]) -> Column:
    """Return a row weight that gives both classes equal total weight and averages 1 per row."""
    class_size = F.when(F.col(LABEL) == 0, label_counts[0]).otherwise(label_counts[1])
    return ratio(F.lit(sum(label_counts)), 2.0 * class_size)
