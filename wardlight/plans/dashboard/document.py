"""Build the JSON document rendered by the dashboard page."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from wardlight.operators.tallies import union_by_name
from wardlight.plans.dashboard import charts
from wardlight.plans.dashboard.tiles import build_tiles
from wardlight.plans.scoring.score import tier_shares
from wardlight.sources.schemas import DOUBLE, SCORES, TEXT

DOCUMENT_INPUTS = (
    "participation_rate",
    "department_engagement",
    "cohort_retention",
    "campaign_effectiveness",
    "nps_csat_trends",
    "executive_summary",
    SCORES.name,
)


def dashboard_document(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Build a single row with a nested column for the tiles and for each chart.

    `extracts` maps each name in `DOCUMENT_INPUTS` to its DataFrame.
    """
    summary = extracts["executive_summary"]
    sections = union_by_name(
        [
            _collect_tiles(build_tiles(summary, extracts["participation_rate"])),
            _collect_trend_series(
                charts.trend_series(summary, extracts["nps_csat_trends"])
            ),
            _collect_department_chart(
                charts.department_chart(extracts["department_engagement"])
            ),
            _collect_cohort_chart(charts.cohort_heatmap(extracts["cohort_retention"])),
            _collect_campaign_chart(
                charts.campaign_chart(extracts["campaign_effectiveness"])
            ),
            _collect_tier_chart(tier_shares(extracts[SCORES.name])),
        ]
    )
    return sections.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in sections.columns)
    )


def flatten_document(document: DataFrame) -> DataFrame:
    """Return one row per leaf value, including nulls, keyed by a path like `tiles[0].label`."""
    leaf_arrays = [
        _flatten_value(F.col(f.name), f.dataType, F.lit(f.name))
        for f in document.schema
    ]
    return document.select(F.inline(F.concat(*leaf_arrays)))


def _flatten_value(value: Column, data_type: DataType, path: Column) -> Column:
    if isinstance(data_type, StructType):
        leaf_arrays = [
            _flatten_value(
                value[field.name],
                field.dataType,
                F.concat(path, F.lit(f".{field.name}")),
            )
            for field in data_type
        ]
        return F.concat(*leaf_arrays)
    if isinstance(data_type, ArrayType):

        def flatten_element(item: Column, index: Column) -> Column:
            return _flatten_value(
                item, data_type.elementType, F.format_string("%s[%d]", path, index)
            )

        return F.flatten(F.transform(value, flatten_element))
    number, text = (F.lit(None), value) if data_type == TEXT else (value, F.lit(None))
    leaf = F.struct(
        path.alias("path"),
        number.cast(DOUBLE).alias("number_value"),
        text.cast(TEXT).alias("text_value"),
    )
    return F.array(leaf)


def _listed(order_by: str, **columns: Column | str) -> list[Column]:
    """Return aggregate expressions that collect each column into an array sorted by `order_by`.

    Nulls are preserved, and each array is aliased to its keyword name.
    """
    return [
        F.sort_array(
            F.collect_list(F.named_struct(F.lit("at"), order_by, F.lit("item"), column))
        )
        .getField("item")
        .alias(name)
        for name, column in columns.items()
    ]


def _collect_tiles(tiles: DataFrame) -> DataFrame:
    tile = F.struct(
        "label", "value", "value_fmt", "delta_pct", "sparkline", "good_direction"
    )
    return tiles.agg(*_listed("position", tiles=tile))


def _collect_trend_series(points: DataFrame) -> DataFrame:
    def collect_series(name: str) -> Column:
        series_point = F.when(F.col("series") == name, F.struct("year_month", "value"))
        ordered = F.sort_array(F.collect_list(series_point))
        return F.struct(
            ordered["year_month"].alias("labels"), ordered["value"].alias("values")
        )

    return points.agg(
        *(
            collect_series(name).alias(f"{name}_series")
            for name in ("mau", "nps", "csat")
        )
    )


def _collect_department_chart(bars: DataFrame) -> DataFrame:
    array_cols = _listed("position", labels="department_name", values="total_events")
    return bars.agg(
        F.struct(*array_cols, F.max("year_month").alias("month")).alias("dept_chart")
    )


def _collect_cohort_chart(heatmap: DataFrame) -> DataFrame:
    cohort_rows = heatmap.groupBy("cohort_month").agg(
        *_listed(
            "months_since_signup", months="months_since_signup", row="retention_pct"
        )
    )
    cohorts, matrix = _listed("cohort_month", cohorts="cohort_month", matrix="row")
    months = F.coalesce(F.first("months"), F.array().cast("array<int>")).alias("months")
    return cohort_rows.agg(F.struct(cohorts, months, matrix).alias("cohort_chart"))


def _collect_campaign_chart(bars: DataFrame) -> DataFrame:
    array_cols = _listed(
        "position",
        labels="campaign_id",
        names="campaign_name",
        values="avg_engagement_lift",
        engagement_rate="campaign_engagement_rate_pct",
    )
    return bars.agg(F.struct(*array_cols).alias("campaign_chart"))


def _collect_tier_chart(shares: DataFrame) -> DataFrame:
    array_cols = _listed("tier_order", labels="engagement_tier", values="patients")
    return shares.agg(
        F.struct(*array_cols, F.sum("patients").alias("total")).alias("tier_chart")
    )
