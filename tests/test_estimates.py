"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, expr, lit

from licentia.model import EXPORT_DATE
from licentia.operators.counting import frequent_values
from licentia.plans.reports import queries
from licentia.plans.reports.sketches import (
    DISTINCT_COUNT_COLUMNS,
    SKEW_CHECK_COLUMNS,
    DistinctCounter,
)
from licentia.sources.tables import read_table
from tests.support import to_multiset, get_reference_rows

STAGES = ("paperwork", "payment", "approval", "issue")
MILESTONES = (
    "application_created_date",
    "application_requirements_complete",
    "payment_date",
    "license_approved_for_issuance",
    "date_issued",
)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    rows = get_reference_rows(data_dir, "clean_license_snapshots")
    estimates = queries.approx_daily_distinct(spark, data_dir).collect()
    days = {
        day
        for (day,) in to_multiset(
            read_table(spark, data_dir, "license_snapshots"), EXPORT_DATE
        )
    }
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, name) for day in days for name in DISTINCT_COUNT_COLUMNS
    )
    for day, name, count, daily_estimate, cumulative_estimate in estimates:
        values = [
            (row[EXPORT_DATE], row[name])
            for row in rows
            if row[EXPORT_DATE] <= day and row[name] is not None
        ]
        daily_values = [value for export_date, value in values if export_date == day]
        assert count == len(daily_values)
        assert daily_estimate == pytest.approx(len(set(daily_values)), rel=0.05)
        assert cumulative_estimate == pytest.approx(
            len({value for _, value in values}), rel=0.05
        )


def test_incremental_sketches_match_full_recompute(spark, awkward_dir, tmp_path):
    snapshots = read_table(spark, awkward_dir, "license_snapshots")
    counter = DistinctCounter(spark, str(tmp_path))
    before_cutoff = col(EXPORT_DATE) < date(2026, 7, 4)
    for batch in (
        snapshots.filter(before_cutoff),
        snapshots.filter(~before_cutoff),
        snapshots,
    ):
        counter.add(batch)
    assert to_multiset(counter.estimates()) == to_multiset(
        queries.approx_daily_distinct(spark, awkward_dir)
    )


def test_stage_quantiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    durations = defaultdict(list)
    for row in get_reference_rows(data_dir, "clean_licenses"):
        for stage, (start, end) in zip(
            STAGES, pairwise(row[name] for name in MILESTONES), strict=True
        ):
            if row["date_issued"] and start and end and start <= end:
                durations[row["date_issued"].year, stage].append((end - start).days)
    estimates = sorted(queries.approx_stage_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in estimates] == [
        (*group, percentile)
        for group in sorted(durations)
        for percentile in (50, 90, 99)
    ]
    for year, stage, percentile, count, days in estimates:
        sorted_days = sorted(durations[year, stage])
        assert count == len(sorted_days) and days in sorted_days
        min_rank = bisect_left(sorted_days, days) + 1
        max_rank = bisect_right(sorted_days, days)
        tolerance = count / 100 + 1
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
    assert all(a.days <= b.days for a, b in pairwise(estimates) if a[:2] == b[:2])


def assert_frequency_estimates(estimates: dict, counts: Counter) -> None:
    total = counts.total()
    assert {
        value
        for value, count in counts.items()
        if value is not None and count >= 0.005 * total
    } <= set(estimates)
    for value, (estimate, reported_total) in estimates.items():
        assert value is not None and reported_total == total
        assert (
            counts[value] >= 0.004 * total
            and abs(estimate - counts[value]) <= 0.001 * total
        )


def test_export_frequent_values_are_within_error_bounds(spark, data_dir):
    rows = get_reference_rows(data_dir, "trim_strings")
    estimates = queries.approx_frequent_values(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == len(estimates)
    for name in SKEW_CHECK_COLUMNS:
        column_estimates = {
            row.value: row[2:] for row in estimates if row.column_name == name
        }
        assert_frequency_estimates(column_estimates, Counter(row[name] for row in rows))


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    # Mix values just above and below the frequency threshold, a hot value and nulls with 100,000 unique values.
    value = expr(
        "CASE WHEN id < 20000 THEN 'just' || id % 20 WHEN id < 35000 THEN 'nearly' || id % 20"
        " WHEN id < 90000 THEN '' WHEN id < 100000 THEN NULL ELSE string(id) END"
    )
    df = (
        spark.range(200_000)
        .repartition(16)
        .select(lit("key").alias("key"), value.alias("value"))
    )
    estimates = {
        row.value: row[2:]
        for row in frequent_values(df, "key", "value", 0.005).collect()
    }
    assert_frequency_estimates(estimates, Counter(df.toArrow()["value"].to_pylist()))
