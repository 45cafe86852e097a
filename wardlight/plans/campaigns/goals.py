"""Campaign results against the goals that the outreach team set."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.versions import latest_per_key
from wardlight.plans.campaigns.lift import LIFT_WINDOW_DAYS, campaign_effectiveness
from wardlight.sources.schemas import CAMPAIGN_GOALS, CAMPAIGNS
from wardlight.sources.star import Source, open_star


@dataclass(frozen=True)
class _Goal:
    """A target column and the published metric that is compared with it."""

    name: str
    target: str
    actual: str

    def gap(self) -> Column:
        """Return actual minus target, using decimals so that equal values give exactly 0."""
        return F.col(self.actual).cast("decimal(30,2)") - F.col(self.target)

    def columns(self) -> list[Column]:
        target = F.col(self.target).cast("double")
        actual = F.col(self.actual)
        return [
            target.alias(self.target),
            actual,
            self.gap().cast("double").alias(f"{self.name}_gap"),
            F.when(target > 0, actual / target).alias(f"{self.name}_attainment"),
        ]


_RATE = _Goal("rate", "target_engagement_rate_pct", "campaign_engagement_rate_pct")
_LIFT = _Goal("lift", "target_lift", "avg_engagement_lift")


def campaign_goal_attainment(
    spark: SparkSession, source: Source, window_days: int = LIFT_WINDOW_DAYS
) -> DataFrame:
    """Compare each campaign's engagement rate and lift with its latest targets.

    A revision overwrites both targets, even with null. Attainment is actual / target, and is null
    unless the target is positive. The status is `no_goal`, `no_actuals`, or one of `met`,
    `partly_met` and `missed` based on the non-null targets.
    """
    star = open_star(spark, source)
    goals = latest_per_key(
        star.read(CAMPAIGN_GOALS), ["campaign_id"], ["set_at", "goal_id"]
    )
    actuals = campaign_effectiveness(spark, star, window_days).drop("campaign_name")
    status = (
        F.when(F.isnull(_RATE.target) & F.isnull(_LIFT.target), "no_goal")
        .when(F.isnull(_RATE.actual), "no_actuals")
        .when(F.least(_RATE.gap(), _LIFT.gap()) >= 0, "met")
        .when(F.greatest(_RATE.gap(), _LIFT.gap()) >= 0, "partly_met")
        .otherwise("missed")
        .alias("goal_status")
    )
    return (
        star.read(CAMPAIGNS)
        .join(goals, "campaign_id", "left")
        .join(actuals, "campaign_id", "left")
        .select(
            "campaign_id", "campaign_name", *_RATE.columns(), *_LIFT.columns(), status
        )
    )
