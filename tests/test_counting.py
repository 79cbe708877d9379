"""Tests for counts, quantiles, intervals and sequences against pure-Python references on random data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from licentia.operators import counting
from licentia.operators.counting import count_distinct_members, describe_integers
from licentia.operators.intervals import (
    count_distinct_per_step,
    assign_coverage_periods,
)
from licentia.operators.joins import fan_out_join
from licentia.operators.profiling import profile_datasets
from licentia.operators.sequences import time_slices, with_previous
from licentia.operators.snapshots import build_versions
from tests.support import to_multiset, create_df, settings


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(offset)


def test_distinct_count_includes_shared_members_once(spark):
    rng = Random(1)
    members = [("giant", i) for i in range(300)]
    members += [(rng.choice("abcdef"), rng.randrange(250, 350)) for _ in range(120)]
    links = [
        (rng.randrange(25), rng.choice([*"abcdef", "giant", "unknown"]))
        for _ in range(70)
    ]
    members_by_group = defaultdict(set)
    for group, join_key in links:
        members_by_group[group] |= {
            member for set_key, member in members if set_key == join_key
        }
    counts_df = count_distinct_members(
        create_df(spark, "group int, via string", *links),
        create_df(spark, "via string, item int", *members),
        "via",
        "item",
    )
    assert to_multiset(counts_df, "group", "members") == Counter(
        (group, len(group_members))
        for group, group_members in members_by_group.items()
        if group_members
    )


@pytest.mark.parametrize("overlap", [0, 5_000])
def test_large_sets_shared_by_many_groups_do_not_cause_skew(
    spark, monkeypatch, overlap
):
    joined_dfs = []
    monkeypatch.setattr(
        counting,
        "fan_out_join",
        lambda *args: joined_dfs.append(fan_out_join(*args)) or joined_dfs[-1],
    )
    members_df = spark.range(40_000).selectExpr(
        "id div 20000 AS via", f"id - id div 20000 * {overlap} AS item"
    )
    links_df = spark.range(400).selectExpr("id div 2 AS group", "id % 2 AS via")
    assert to_multiset(
        count_distinct_members(links_df, members_df, "via", "item"),
        "members",
        "example",
    ) == {(40_000 - overlap, 0): 200}
    rows_per_task = [
        count
        for _, count in joined_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 200 * overlap and max(
        rows_per_task, default=0
    ) <= 0.25 * sum(rows_per_task)


def test_percentiles_use_exact_nearest_rank(spark):
    rng = Random(2)
    sizes = {None: 1, "": 2, "a": 10, "b": 501}
    groups = {
        key: sorted(rng.choices(range(30), k=size)) for key, size in sizes.items()
    }
    df = create_df(
        spark,
        "key string, value int",
        *((key, value) for key in groups for value in groups[key]),
    )
    assert to_multiset(
        describe_integers(df, ["key"], "value", {"median": 50, "high": 90})
    ) == Counter(
        (
            key,
            n,
            sum(values) / n,
            values[math.ceil(n / 2) - 1],
            values[math.ceil(9 * n / 10) - 1],
            values[-1],
        )
        for key, values in groups.items()
        for n in [len(values)]
    )


def test_merges_adjacent_overlapping_and_nested_intervals(spark):
    intervals = [
        (0, 9),
        (2, 3),
        (2, 5),
        (10, 10),
        (12, 30),
        (13, 14),
        (20, 21),
        (40, 40),
    ]
    df = create_df(
        spark,
        "key string, start date, end date",
        *((None, day(start), day(end)) for start, end in intervals),
    )
    assert set(
        to_multiset(
            assign_coverage_periods(df, ["key"], "start", "end"),
            "spell_start",
            "spell_end",
            "lapse_days",
        )
    ) == {
        (day(0), day(10), None),
        (day(12), day(30), 1),
        (day(40), day(40), 9),
    }


def test_counts_distinct_active_values_per_step(spark):
    rng = Random(3)
    starts = rng.choices(range(-20, 200), k=60)
    rows = [
        (rng.choice([None, "a"]), rng.randrange(5), start, start + rng.randint(-1, 15))
        for start in starts
    ]
    active_values = defaultdict(set)
    for key, value, first, last in rows:
        for step in range(first, last + 1):
            active_values[key, step].add(value)
    intervals_df = create_df(spark, "key string, value int, first int, last int", *rows)
    counts_df = count_distinct_per_step(
        intervals_df, ["key"], "first", "last", ["value"], "step"
    )
    assert to_multiset(counts_df) == Counter(
        (*group_key, len(values)) for group_key, values in active_values.items()
    )


def test_finds_previous_event_across_partitions(spark):
    event_times = sorted(Random(4).sample(range(1000), 80))
    events_df = create_df(
        spark,
        "key int, at int, value int",
        *(
            (key, event_time, -event_time)
            for key in (1, None)
            for event_time in event_times
        ),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lagged_df = with_previous(events_df, ["key"], ["at"], ["value"])
    previous_events = [None, *((event_time, -event_time) for event_time in event_times)]
    assert to_multiset(lagged_df, "key", "at", "previous") == Counter(
        (key, event_time, previous)
        for key in (1, None)
        for event_time, previous in zip(event_times, previous_events, strict=False)
    )


def test_time_slices_cover_each_row_exactly_once(spark):
    for day_offsets in ([], [0], [0, 1], range(50)):
        df = create_df(spark, "on date", *((day(offset),) for offset in day_offsets))
        assert sum(
            (
                to_multiset(df.filter(predicate))
                for predicate in time_slices(df, "on", 3)
            ),
            Counter(),
        ) == to_multiset(df)


def test_reappearing_row_starts_new_version(spark):
    export_dates = [day(offset) for offset in (0, 1, 5, 6)]
    offsets_by_name = {None: [0, 0, 1, 5, 6], "gap": [0, 5], "late": [6]}
    df = create_df(
        spark,
        "export_date date, name string",
        *(
            (day(offset), name)
            for name in offsets_by_name
            for offset in offsets_by_name[name]
        ),
    )
    assert to_multiset(build_versions(df, export_dates)) == Counter(
        [
            (None, day(0), None),
            ("gap", day(0), day(1)),
            ("gap", day(5), day(6)),
            ("late", day(6), None),
        ]
    )


def test_versions_span_any_number_of_days(spark):
    export_dates = [day(offset) for offset in range(130)]
    df = create_df(
        spark,
        "export_date date, name string",
        *(
            (export_date, "a")
            for export_date in export_dates
            if export_date not in (day(63), day(100))
        ),
    )
    assert to_multiset(build_versions(df, export_dates)) == Counter(
        [("a", day(0), day(63)), ("a", day(64), day(100)), ("a", day(101), None)]
    )


def test_profiling_distinguishes_null_blank_and_nan(spark):
    df = create_df(
        spark,
        "a string, x double",
        (None, math.nan),
        ("", math.nan),
        ("🍜🍜", -0.0),
        ("", 0.0),
        (None, None),
    )
    assert set(to_multiset(profile_datasets({"some": df, "none": df.limit(0)}))) == {
        ("some", "a", 5, 2, 2, 2, 2),
        ("some", "x", 5, 1, 2, None, None),
        ("none", "a", 0, 0, 0, 0, None),
        ("none", "x", 0, 0, 0, None, None),
    }
