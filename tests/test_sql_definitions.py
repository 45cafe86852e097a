"""Check every report expressible in plain SQL against its reference SQL definition."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support import SQL, assert_matches_sql
from wardlight import Calendar, jobs
from wardlight.plans import campaigns, dashboard, kpis, measures, quality, risk, scoring
from wardlight.sources.calendar import DEFAULT_CALENDAR

DEFINED_IN_SQL = [
    getattr(package, name)
    for package in (kpis, campaigns, quality, scoring, risk, measures, dashboard, jobs)
    for name in package.__all__
    if name in SQL and getattr(package, name) is not jobs.load_warehouse
]
OTHER_CALENDAR = Calendar(date(2023, 12, 17), date(2025, 10, 19))


def compare(spark, report, folder):
    assert_matches_sql(report(spark, folder), folder, SQL[report.__name__])


def compare_on_other_dates(spark, report, folder):
    dates = {"calendar": OTHER_CALENDAR, "as_of": OTHER_CALENDAR.end}
    kwargs = {
        name: dates[name]
        for name in inspect.signature(report).parameters
        if name in dates
    }
    sql = SQL[report.__name__]
    if kwargs:
        sql = sql.replace(str(DEFAULT_CALENDAR.start), str(OTHER_CALENDAR.start))
        sql = sql.replace(str(DEFAULT_CALENDAR.end), str(OTHER_CALENDAR.end))
    assert_matches_sql(report(spark, folder, **kwargs), folder, sql)


CASES = {
    "sample": (compare, "sample_tables"),
    "awkward": (compare, "awkward_tables"),
    "empty": (compare, "empty_tables"),
    "other_dates": (compare_on_other_dates, "awkward_tables"),
}


@pytest.fixture(scope="module", params=DEFINED_IN_SQL)
def comparisons(request, spark):
    """Return a future per case for one report, run concurrently as no case saturates the cores."""
    with ThreadPoolExecutor() as pool:
        return {
            case: pool.submit(
                check, spark, request.param, request.getfixturevalue(fixture_name)
            )
            for case, (check, fixture_name) in CASES.items()
        }


@pytest.mark.parametrize("case", CASES)
def test_report_matches_sql(comparisons, case):
    comparisons[case].result()
