"""Tests for campaign audience selection and sampling."""

from collections import defaultdict

from tests.rows import campaign, patient
from tests.support import collect_rows, write_tables
from wardlight.plans import campaigns
from wardlight.sources.schemas import CAMPAIGNS, EVENTS, PATIENTS, RESPONSES


def group_by_campaign(df):
    patients_by_campaign = defaultdict(set)
    for campaign_id, patient_id in collect_rows(df, "campaign_id", "patient_id"):
        patients_by_campaign[campaign_id].add(patient_id)
    return patients_by_campaign


def test_audience_matches_both_target_segment_and_department(spark, tmp_path):
    patients = [
        patient("senior", age=65, primary_department_id="d"),
        patient(
            "uninsured", age=64, insurance_type="Uninsured", chronic_condition_flag=1
        ),
        patient("blank"),
    ]
    campaign_rows = [
        campaign("misspelt", target_segment="chronic condition"),
        campaign("seniors", target_segment="65+"),
        campaign("safety net", target_segment="Medicaid/Uninsured"),
        campaign("ward", target_department_id="d"),
        campaign(
            "nobody", target_segment="Chronic Condition", target_department_id="d"
        ),
    ]
    source_dir = write_tables(tmp_path, {PATIENTS: patients, CAMPAIGNS: campaign_rows})
    assert group_by_campaign(campaigns.campaign_audience(spark, source_dir)) == {
        "misspelt": {"senior", "uninsured", "blank"},
        "seniors": {"senior"},
        "safety net": {"uninsured"},
        "ward": {"senior"},
    }


def test_samples_bounded_fraction_of_each_audience(spark, awkward_tables):
    audiences = group_by_campaign(campaigns.campaign_audience(spark, awkward_tables))
    sample_df = campaigns.campaign_audience_sample(spark, awkward_tables)
    samples = group_by_campaign(sample_df)
    assert samples.keys() == audiences.keys()
    for campaign_id, patient_id, audience_size, sample_size in collect_rows(sample_df):
        assert patient_id in audiences[campaign_id]
        assert (audience_size, sample_size) == (
            len(audiences[campaign_id]),
            len(samples[campaign_id]),
        )
        assert (
            35 * audience_size // 100
            <= sample_size
            <= max(1, 65 * audience_size // 100)
        )


def test_audience_samples_are_deterministic_and_independent(spark, tmp_path):
    patients = [patient(f"p{n:04}") for n in range(2000)]

    def sample_audiences(subdir, patient_rows, **options):
        rows = {PATIENTS: patient_rows, CAMPAIGNS: [campaign("a"), campaign("b")]}
        source_dir = write_tables(tmp_path / subdir, rows)
        return group_by_campaign(
            campaigns.campaign_audience_sample(spark, source_dir, **options)
        )

    samples = sample_audiences("forward", patients)
    assert sample_audiences("backward", patients[::-1]) == samples
    assert sample_audiences("reseeded", patients, seed=1) != samples
    expected_overlap = len(samples["a"]) * len(samples["b"]) / len(patients)
    assert abs(len(samples["a"] & samples["b"]) - expected_overlap) < 50
    assert (
        abs(
            sum(patient_id < "p1000" for patient_id in samples["a"])
            - len(samples["a"]) / 2
        )
        < 50
    )
