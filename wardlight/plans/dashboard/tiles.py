"""Headline KPI tiles and monthly status indicators."""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.bands import adoption_band, nps_category
from wardlight.functions.metrics import ADDITIVE_MEASURES
from wardlight.functions.periods import year_month
from wardlight.functions.ratios import growth, percent
from wardlight.operators.tallies import (
    active_months,
    fact_totals,
    union_by_name,
    totals,
)
from wardlight.plans.kpis.activity import panel_arrivals, with_panel
from wardlight.plans.kpis.summary import executive_summary, summary_view
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.folders import materialize
from wardlight.sources.literals import literal_rows
from wardlight.sources.schemas import (
    ENCOUNTERS,
    EVENTS,
    INT,
    RESPONSES,
    SURVEYS,
    TEXT,
    schema_of,
)
from wardlight.sources.star import Source, open_star

SPARKLINE_MONTHS = 12
WHOLE_NUMBER = "%,.0f"
PERCENTAGE = "%.1f%%"
TWO_DECIMALS = "%.2f"


@dataclass(frozen=True)
class Tile:
    """Display settings for a KPI column: label, number format and favourable direction."""

    label: str
    kpi: str
    template: str
    good_direction: str = "up"


# The tiles in display order.
TILES = (
    Tile("Monthly active users", "active_users", WHOLE_NUMBER),
    Tile("Patient participation rate", "participation_rate_pct", PERCENTAGE),
    Tile("Net Promoter Score", "nps_score", WHOLE_NUMBER),
    Tile("Telehealth adoption", "telehealth_adoption_pct", PERCENTAGE),
    Tile("Average CSAT (of 5)", "avg_csat", TWO_DECIMALS),
    Tile(
        "Appointment no-show rate",
        "no_show_rate_pct",
        PERCENTAGE,
        good_direction="down",
    ),
)


def dashboard_tiles(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return six KPIs with their latest value, percent change and twelve-month sparkline.

    The latest month is included even if it is incomplete.
    """
    star = open_star(spark, source)
    sparkline_calendar = calendar.last_months(SPARKLINE_MONTHS)
    unused_measures = {
        name: F.lit(0)
        for fact in (EVENTS, RESPONSES)
        for name in ADDITIVE_MEASURES[fact]
    }
    monthly = totals(
        sparkline_calendar.months(spark).withColumns(unused_measures),
        active_months(star, sparkline_calendar).drop("patient_id"),
        panel_arrivals(star, sparkline_calendar, until=sparkline_calendar.end),
        *(
            fact_totals(star, fact, sparkline_calendar, "month_start")
            for fact in (ENCOUNTERS, SURVEYS)
        ),
        by=["month_start"],
    )
    monthly = materialize(monthly)
    rate = percent("active_patients", "panel_size").alias("participation_rate_pct")
    return build_tiles(
        summary_view(monthly), with_panel(monthly).select(year_month(), rate)
    )


def dashboard_indicators(
    spark: SparkSession, source: Source, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return active-user growth, NPS category and telehealth adoption band for each month."""
    prior_users = F.lag("active_users").over(Window.orderBy("year_month"))
    return (
        executive_summary(spark, source, calendar)
        .select(
            "year_month",
            "active_users",
            prior_users.alias("prior_month_users"),
            growth("active_users", prior_users).alias("mom_growth"),
            "nps_score",
            nps_category(F.col("nps_score")).alias("nps_category"),
            "telehealth_adoption_pct",
            adoption_band(F.col("telehealth_adoption_pct")).alias("adoption_flag"),
        )
        .orderBy("year_month")
    )


def build_tiles(summary: DataFrame, participation: DataFrame) -> DataFrame:
    """Build the KPI tiles from the executive summary and the participation report."""
    layout = literal_rows(
        summary.sparkSession,
        [(position, *astuple(tile)) for position, tile in enumerate(TILES, start=1)],
        schema_of(
            position=INT, label=TEXT, kpi=TEXT, template=TEXT, good_direction=TEXT
        ),
    )
    month = F.col("year_month")
    monthly_values = F.collect_list(F.when(month.isNotNull(), F.struct(month, "value")))
    latest_values = F.slice(
        F.sort_array(monthly_values, asc=False)["value"], 1, SPARKLINE_MONTHS
    )
    kpi_history = (
        union_by_name(
            [layout.select("kpi"), _unpivot_kpis(summary), _unpivot_kpis(participation)]
        )
        .groupBy("kpi")
        .agg(latest_values.alias("recent"))
    )
    current = F.get("recent", 0)
    previous = F.get("recent", 1)
    return (
        layout.join(kpi_history, "kpi")
        .select(
            "position",
            "label",
            current.alias("value"),
            _format_value(current).alias("value_fmt"),
            _percent_change(current, previous).alias("delta_pct"),
            F.reverse("recent").alias("sparkline"),
            "good_direction",
        )
        .withColumn("trend", _trend(F.col("delta_pct")))
        .orderBy("position")
    )


def _unpivot_kpis(report: DataFrame) -> DataFrame:
    kpis = [tile.kpi for tile in TILES if tile.kpi in report.columns]
    return report.unpivot("year_month", kpis, "kpi", "value")


def _format_value(value: Column) -> Column:
    """Format a value with the tile's template.

    Values displayed as integers are rounded first to get half-even rounding and avoid "-0".
    """
    template = F.col("template")
    display_value = F.when(
        template == WHOLE_NUMBER, F.rint(value).cast("long")
    ).otherwise(value)
    return F.when(value.isNotNull(), F.printf(template, display_value))


def _percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from `previous` to `current`.

    Published KPIs have at most two decimals, so scaling them to integers keeps the division exact.
    """
    current_scaled, previous_scaled = (
        F.rint(value * 100).cast("long") for value in (current, previous)
    )
    return percent(
        current_scaled - previous_scaled, F.abs(previous_scaled), half_even=True
    )


def _trend(change: Column) -> Column:
    """Return `up` for a favourable change, `down` for an unfavourable one, otherwise `flat`."""
    improvement = F.when(F.col("good_direction") == "up", change).otherwise(-change)
    return F.when(improvement > 0, "up").when(improvement < 0, "down").otherwise("flat")
