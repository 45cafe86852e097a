"""Command-line interface with a subcommand named after each report, batch job and streaming job.

Help text comes from the function's docstring, and options are derived from its signature.
"""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wardlight import jobs, streaming
from wardlight.jobs.extracts import get_failed_extracts, sql_library
from wardlight.plans import campaigns, dashboard, kpis, measures, quality, risk, scoring
from wardlight.session import build_session
from wardlight.sources import schemas
from wardlight.sources.calendar import DEFAULT_CALENDAR, Calendar
from wardlight.sources.csv_files import write_csv
from wardlight.sources.folders import store
from wardlight.sources.star import open_star

MAX_DISPLAY_ROWS = 50


def _discover_functions(
    *packages: ModuleType, without: Sequence[Callable] = ()
) -> dict[str, Callable]:
    members = (
        getattr(package, name) for package in packages for name in package.__all__
    )
    return {
        m.__name__: m for m in members if inspect.isfunction(m) and m not in without
    }


REPORTS = _discover_functions(
    kpis,
    campaigns,
    quality,
    scoring,
    risk,
    measures,
    dashboard,
    without=[measures.evaluate],
)
COMMANDS = REPORTS | _discover_functions(jobs, streaming, without=[streaming.read_feed])
# Reports whose source supports the dashboard-wide filters.
_FILTERABLE_REPORTS = _discover_functions(
    kpis,
    campaigns,
    scoring,
    measures,
    dashboard,
    without=[kpis.filtered_executive_summary],
)

_WRITERS = {"parquet": store, "csv": write_csv}
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "source": {
        "required": True,
        "help": "a loaded warehouse, or a folder of <table>.parquet",
    },
    "csv_folder": {"required": True, "help": "a folder of <table>.csv"},
    "feed_folder": {
        "required": True,
        "help": "a folder of <table>/ in which Parquet files land",
    },
    "output": {
        "required": True,
        "help": "the folder under which the job keeps its tables",
    },
    "save_under": {
        "help": "write the report into a subfolder of this one instead of showing it"
    },
    "format": {
        "choices": list(_WRITERS),
        "default": "parquet",
        "help": "of the saved report",
    },
    "start": {
        **_DATE_OPTION,
        "default": DEFAULT_CALENDAR.start,
        "help": "the calendar's first day",
    },
    "as_of": {
        **_DATE_OPTION,
        "default": DEFAULT_CALENDAR.end,
        "help": "the last day that counts",
    },
    "trained_as_of": {
        **_DATE_OPTION,
        "help": "the last day that the model is trained on",
    },
    "as_of_dates": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "the dates to refresh the scores for",
    },
    "cutoffs": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "the times that end loads",
    },
    "analytics": {
        "action": "store_true",
        "help": "also build the risk models and their metrics",
    },
    "multiline": {
        "action": BooleanOptionalAction,
        "help": "whether quoted values span lines",
    },
    "grain": {
        "choices": list(measures.GRAINS),
        "help": "the kind of period, if not the month",
    },
    "seed": {"type": int, "help": "of the random choices"},
    "months": {"type": int, "help": "for how long cohorts are followed"},
    "window_days": {
        "type": int,
        "help": "how far activity is counted either side of a touch",
    },
    "silence_days": {
        "type": int,
        "help": "the silence that counts as disengagement, if not 60",
    },
    "wait_days": {"type": int, "help": "how long a day waits for its events"},
    "user": {"help": "the one department lead whose view is wanted"},
    "every": {
        "help": "look for data this often, like '1 minute'; without it, catch up and end"
    },
    "sql_folder": {
        "help": "publish the .sql files of this folder instead of the KPI library"
    },
    "regions": {"nargs": "+", "help": "keep patients of these regions"},
    "department_ids": {
        "nargs": "+",
        "help": "keep patients of these primary departments",
    },
    "insurance_types": {
        "nargs": "+",
        "help": "keep patients with these kinds of insurance",
    },
    "measures": {
        "nargs": "+",
        "choices": [*measures.MEASURES, *measures.TIME_MEASURES],
        "metavar": "MEASURE",
    },
    "by": {
        "nargs": "+",
        "default": [],
        "metavar": "TABLE.COLUMN",
        "help": "group by these",
    },
    "where": {
        "nargs": "+",
        "default": [],
        "metavar": "TABLE.COLUMN=VALUE",
        "help": "keep these",
    },
}


@dataclass(frozen=True)
class _Built:
    """A function parameter whose value is derived from one or more CLI options."""

    options: Sequence[str]
    build: Callable[[SparkSession, Namespace], object]


def _feed_parameter(table: schemas.Table) -> _Built:
    def read_stream(spark: SparkSession, options: Namespace) -> DataFrame:
        return streaming.read_feed(spark, options.feed_folder, table)

    return _Built(["feed_folder"], read_stream)


def _fact_feeds(spark: SparkSession, options: Namespace) -> dict[str, DataFrame]:
    return {
        fact.name: _feed_parameter(fact).build(spark, options) for fact in schemas.FACTS
    }


def _table_parameter(table: schemas.Table) -> _Built:
    return _Built(["source"], lambda spark, o: open_star(spark, o.source).read(table))


def _context(_: SparkSession, options: Namespace) -> measures.Context:
    """Build the measure context, prefixing all grouping names with their table if any collide."""
    aliases = [column.partition(".")[2] for column in options.by]
    if len(set(aliases)) < len(aliases):
        aliases = [column.replace(".", "_") for column in options.by]
    filters: dict[str, list[str]] = {}
    for condition in options.where:
        column, _, value = condition.partition("=")
        filters.setdefault(column, []).append(value)
    return measures.Context(dict(zip(aliases, options.by, strict=True)), filters)


_DERIVED_PARAMETERS = {
    "calendar": _Built(["start", "as_of"], lambda _, o: Calendar(o.start, o.as_of)),
    "patients": _Built(
        ["regions", "department_ids", "insurance_types"],
        lambda _, o: kpis.PatientFilter(o.regions, o.department_ids, o.insurance_types),
    ),
    "context": _Built(["by", "where"], _context),
    "library": _Built(
        ["sql_folder"], lambda _, o: o.sql_folder and sql_library(o.sql_folder)
    ),
    "feeds": _Built(["feed_folder"], _fact_feeds),
    "events": _feed_parameter(schemas.EVENTS),
    "encounters": _feed_parameter(schemas.ENCOUNTERS),
    "responses": _feed_parameter(schemas.RESPONSES),
    "lines": _feed_parameter(schemas.LANDED_LINES),
    "loaded_events": _table_parameter(schemas.EVENTS),
    "departments": _table_parameter(schemas.DEPARTMENTS),
    "campaigns": _table_parameter(schemas.CAMPAIGNS),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "wardlight", description="Patient-engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        for option in _option_names(name):
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if any extract failed, otherwise 0."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    function = COMMANDS[options.command]
    result = function(**_build_arguments(function, build_session(), options))
    if isinstance(result, streaming.LiveJob):
        result = result.wait()
    if options.command in REPORTS and options.save_under:
        _WRITERS[options.format](result, f"{options.save_under}/{options.command}")
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return (
        1
        if function is jobs.kpi_extracts_publish and get_failed_extracts(result)
        else 0
    )


def _option_names(command: str) -> list[str]:
    names = []
    for parameter in inspect.signature(COMMANDS[command]).parameters:
        if parameter in _DERIVED_PARAMETERS:
            names += _DERIVED_PARAMETERS[parameter].options
        elif parameter in _OPTIONS:
            names.append(parameter)
    if command in _FILTERABLE_REPORTS:
        names += _DERIVED_PARAMETERS["patients"].options
    if command in REPORTS:
        names += ["save_under", "format"]
    return list(dict.fromkeys(names))


def _build_arguments(
    function: Callable, spark: SparkSession, options: Namespace
) -> dict[str, object]:
    """Build keyword arguments for `function`, omitting None values so its defaults apply."""
    provided = {"spark": spark, **vars(options)}
    if options.command in _FILTERABLE_REPORTS:
        patient_filter = _DERIVED_PARAMETERS["patients"].build(spark, options)
        provided["source"] = kpis.Filtered(spark, options.source, patient_filter)
    kwargs = {
        name: (
            _DERIVED_PARAMETERS[name].build(spark, options)
            if name in _DERIVED_PARAMETERS
            else provided.get(name)
        )
        for name in inspect.signature(function).parameters
    }
    return {name: value for name, value in kwargs.items() if value is not None}
