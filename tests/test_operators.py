"""Test DataFrame operators against simple Python reference implementations."""

from collections import Counter
from datetime import date
from itertools import accumulate
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, physical_plan, collect_rows
from wardlight.operators import joins
from wardlight.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    bitmap_prefilter,
    look_up,
)
from wardlight.operators.quantiles import exact_quantiles
from wardlight.operators.ranking import row_numbers, running_totals
from wardlight.operators.sampling import draw
from wardlight.operators.tallies import distinct_months, totals
from wardlight.operators.welch import Sample, welch_test
from wardlight.sources.calendar import Calendar


@pytest.fixture(scope="module")
def spark_settings():
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    return {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


def test_totals_group_null_keys_and_fill_missing_values_with_zero(spark):
    spine_df = make_df(spark, "k string", [("a",), ("quiet",)])
    left_df = make_df(spark, "k string, x int", [("a", 1), ("a", 2), (None, 4)])
    right_df = make_df(spark, "k string, y int", [(None, 5), ("a", None)])
    expected = [("a", 3, 0), ("quiet", 0, 0), (None, 4, 5)]
    assert_same_rows(
        collect_rows(totals(spine_df, left_df, right_df, by=["k"])), expected
    )


def test_distinct_months_supports_calendar_longer_than_64_months(spark):
    months = [date(2015, 3, 1), date(2020, 6, 1), date(2020, 7, 1), date(2026, 8, 1)]
    visits = [(month, patient_id) for month in months for patient_id in ("a", None)][1:]
    df = make_df(spark, "month_start date, patient_id string", visits * 3)
    result_df = distinct_months(df, Calendar(date(2015, 3, 20), date(2026, 8, 8)))
    assert_same_rows(
        collect_rows(result_df),
        [(*visit, int(visit[1] is not None)) for visit in visits],
    )


def test_join_null_safe_matches_null_keys(spark):
    left_df = make_df(spark, "k string, x int", [(None, 1), ("a", 2)])
    right_df = make_df(spark, "k string, y int", [(None, 3)])
    joined_df = join_null_safe(left_df, right_df, ["k"], "left")
    assert_same_rows(collect_rows(joined_df), [(None, 1, 3), ("a", 2, None)])


@pytest.mark.parametrize(
    ("max_bytes", "is_broadcast"), [(100_000, True), (1_000, False)]
)
def test_broadcasts_only_within_size_limit(spark, monkeypatch, max_bytes, is_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    long_text_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 500))
    joined_df = spark.range(100).join(broadcast_if_small(long_text_df), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10


@pytest.mark.parametrize(
    ("max_bytes", "max_hot_bytes"), [(100_000, 0), (0, 100_000), (0, 0)]
)
def test_look_up_matches_left_join_for_every_strategy(
    spark, monkeypatch, max_bytes, max_hot_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(joins, "MAX_HOT_BYTES", max_hot_bytes)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    keys = (
        ["hot"] * 50 + [None] * 40 + ["hot unknown"] * 30 + [f"k{n}" for n in range(20)]
    )
    values_by_key = {"hot": -1, "unused": -2} | {f"k{n}": n for n in range(10)}
    df = make_df(spark, "k string", [(key,) for key in keys])
    lookup_df = make_df(spark, "k string, v int", [*values_by_key.items(), (None, -3)])
    joined_df = look_up(df, lookup_df, ["k"])
    assert_same_rows(
        collect_rows(joined_df), [(key, values_by_key.get(key)) for key in keys]
    )


def test_hot_key_is_split_across_partitions_when_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "MAX_HOT_BYTES", 1000)
    df = spark.range(4000, numPartitions=1).withColumn(
        "k", F.least("id", F.lit(1)).cast("int")
    )
    joined_df = look_up(
        df, make_df(spark, "k long, v string", [(1, "x" * 2000)]), ["k"]
    )
    per_partition_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("v").alias("found")
    )
    match_counts = [count for (count,) in collect_rows(per_partition_df, "found")]
    assert sum(match_counts) == 3999 and max(match_counts) < 2000


@pytest.mark.parametrize("probability", [0.0, 0.5, 0.98, 1.0])
def test_exact_quantiles_match_numpy_when_narrowing_search_bounds(spark, probability):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "xxhash64(id) / 1e9D AS spread",
        "if(id % 3 = 0, 15000, id) AS lumpy",
        "if(id < 2, id, NULL) AS sparse",
        "id % 2 AS binary",
    )
    actual = exact_quantiles(df, dict.fromkeys(df.columns, probability), max_values=50)
    expected = np.nanquantile(
        np.array(collect_rows(df), dtype=float), probability, axis=0
    )
    assert list(actual.values()) == pytest.approx(list(expected), rel=1e-12)


def test_quantile_among_tied_values_uses_single_scan(spark):
    spy_df = Mock(wraps=spark.range(3000).selectExpr("id % 3 AS x"))
    assert exact_quantiles(spy_df, {"x": 0.5}) == {"x": 1.0}
    assert spy_df.agg.call_count == 1


def test_quantile_of_all_null_column_is_null(spark):
    assert exact_quantiles(make_df(spark, "x int", [(None,)]), {"x": 0.5}) == {
        "x": None
    }


def test_running_totals_accumulate_across_partitions(spark):
    rng = Random(1)
    rows = [(rng.choice(["big", "big", "small", None]), n, n % 7) for n in range(500)]
    df = make_df(spark, "g string, n int, amount int", rng.sample(rows, len(rows)))
    totals_df = running_totals(
        df, {"total": F.col("amount")}, [F.desc("n")], within=["g"]
    )
    expected = []
    for group in ("big", "small", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        cumulative_sums = accumulate(amount for *_, amount in group_rows)
        expected += [
            (*row, total)
            for row, total in zip(group_rows, cumulative_sums, strict=True)
        ]
    assert_same_rows(collect_rows(totals_df), expected)


def test_row_numbers_have_no_gaps(spark):
    numbered_df = row_numbers(spark.range(1000), "place", [F.desc("id")])
    assert sorted(collect_rows(numbered_df)) == [(n, 1000 - n) for n in range(1000)]


def test_stratified_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    group_sizes = {"one": 1, "three": 3, "many": 20_000}
    df = spark.range(sum(group_sizes.values())).selectExpr(
        "CASE WHEN id < 1 THEN 'one' WHEN id < 4 THEN 'three' ELSE 'many' END AS g",
        "id",
    )
    hash_ordered_rows = collect_rows(df.orderBy(F.xxhash64(F.lit(5), "g", "id")))
    expected = {
        row
        for group, size in group_sizes.items()
        for row in [row for row in hash_ordered_rows if row[0] == group][: size // 3]
    }
    for input_df in (df, df.repartition(5)):
        flagged_df = draw(input_df, "g", "id", lambda size: F.floor(size / 3), seed=5)
        result = collect_rows(flagged_df, "g", "id", "drawn")
        assert {
            (group, row_id) for group, row_id, is_sampled in result if is_sampled
        } == expected
        assert Counter(group for group, *_ in result) == group_sizes


def test_welch_test_matches_manual_calculation_and_is_null_when_undefined(spark):
    samples = {
        "usual": ([1.0, 2.0, 6.0], [0.0, 1.0]),
        "one side constant": ([1.0, 2.0, 3.0], [0.1, 0.1]),
        "both constant": ([0.1] * 30, [0.7] * 30),
        "single": ([1.0], [1.0, 2.0]),
        "far apart": ([100.0, 101.0] * 50, [0.0, 1.0] * 50),
    }
    rows = [
        (g, side, x)
        for g, pair in samples.items()
        for side in (0, 1)
        for x in pair[side]
    ]
    df = make_df(spark, "g string, side int, x double", rows).repartition(3)
    sample_specs = (Sample(F.col("side") == n, f"size{n}", f"mean{n}") for n in (0, 1))
    results = {
        row[0]: row[1:]
        for row in collect_rows(welch_test(df, "x", *sample_specs, by=["g"]))
    }

    squared_se = 7 / 3 + 1 / 4
    dof = squared_se**2 / ((7 / 3) ** 2 / 2 + (1 / 4) ** 2)
    assert results["usual"][:6] == pytest.approx(
        (3, 2, 3.0, 0.5, 2.5 / squared_se**0.5, dof)
    )
    t = 1.9 * 3**0.5
    assert results["one side constant"][4:7] == pytest.approx(
        (t, 2, 1 - t / (2 + t * t) ** 0.5)
    )
    assert results["both constant"][4:] == results["single"][4:] == (None,) * 4
    assert results["far apart"][6:] == (0.0, True)


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-5000, 5000, 10).select(F.col("id").cast("int"))
    candidate_ids = {
        row[0]
        for row in collect_rows(
            bitmap_prefilter(spark.range(-5000, 5000), keys_df, "id")
        )
    }
    assert candidate_ids >= set(range(-5000, 5000, 10))
    assert len(candidate_ids) < 1010
