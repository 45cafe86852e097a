"""Test data quality reports on defects not covered by the other test tables."""

from tests.rows import department, event, patient
from tests.support import assert_same_rows, collect_rows, write_tables
from wardlight.plans import quality
from wardlight.sources.schemas import DEPARTMENTS, EVENTS, PATIENTS


def test_distinguishes_conflicting_and_null_keys_from_exact_duplicates(spark, tmp_path):
    patients = [
        *[patient("resent", age=1)] * 3,
        *[patient("conflict", age=1), patient("conflict"), patient("conflict")],
        *[patient("case"), patient("CASE"), patient(None)],
    ]
    report_df = quality.dq_duplicate_keys(
        spark, write_tables(tmp_path, {PATIENTS: patients})
    )
    expected = [("resent", 3, 1), ("conflict", 3, 2), (None, 1, 1)]
    assert_same_rows(
        collect_rows(report_df, "key_value", "copies", "versions"), expected
    )


def test_null_profile_fails_only_for_nulls_in_required_columns(spark, tmp_path):
    departments = [department("", None), department("a", "  "), department("b", "\t")]
    profile_df = quality.dq_null_profile(
        spark, write_tables(tmp_path, {DEPARTMENTS: departments})
    )
    expected_failure = (DEPARTMENTS.name, "department_name", 3, 1, 1, True, False)
    assert collect_rows(profile_df.filter("NOT passed")) == [expected_failure]


def test_reports_most_frequent_orphan_key_with_ties_broken_by_lowest_key(
    spark, tmp_path
):
    events = [
        event(key, None) for key in ["known"] * 3 + [None, "c", "c", "b", "b", "a"]
    ]
    tables = write_tables(tmp_path, {PATIENTS: [patient("known")], EVENTS: events})
    orphans_df = quality.dq_orphan_references(spark, tables).filter("orphan_rows > 0")
    assert collect_rows(orphans_df) == [
        (EVENTS.name, "patient_id", PATIENTS.name, 9, 1, 5, 3, "b")
    ]
