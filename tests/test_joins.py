"""Tests comparing join operators with a reference nested-loop join, with and without hot keys."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, xxhash64

from licentia.operators import joins
from licentia.operators.joins import (
    coalescing_merge,
    fan_out_join,
    left_join,
    skew_join,
    union_by_name,
)
from tests.support import to_multiset, create_df, get_physical_plan, settings

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

keyed_rows = st.lists(
    st.tuples(
        st.sampled_from([None, "", "7", "7", "7", "007"]), st.none() | st.integers(0, 5)
    )
)


def nested_loop_join(left: list[tuple], right: list[tuple], how: str) -> Counter:
    right_by_key = defaultdict(list)
    for key, value in right:
        if key is not None:
            right_by_key[key].append(value)
    no_match = [None] if how == "left" else []
    return Counter(
        (key, value, right_value)
        for key, value in left
        for right_value in right_by_key.get(key, no_match)
    )


@pytest.fixture
def tiny_cells(monkeypatch):
    """Lower the hot-key threshold so that any key producing three or more rows is hot."""
    monkeypatch.setattr(joins, "HOT_ROWS", 2)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("distinct", [False, True])
def test_salting_preserves_results_with_skew_on_either_side(
    spark, tiny_cells, how, distinct
):
    sizes = {
        "both": (40, 30),
        "left": (200, 1),
        "right": (1, 200),
        "lonely": (90, 0),
        "unused": (0, 90),
    }
    sizes |= {None: (50, 50), "cold": (1, 2), "": (1, 0)}
    left, right = (
        [(key, n % 35) for key, size in sizes.items() for n in range(size[side])]
        for side in (0, 1)
    )
    input_dfs = create_df(spark, "`k.ey` string, a int", *left), create_df(
        spark, "`k.ey` string, b int", *right
    )
    joined = fan_out_join(*input_dfs, ["k.ey"], how, distinct)
    assert joined.columns == ["k.ey", "a", "b"]
    assert to_multiset(joined) == nested_loop_join(
        *(set(rows) if distinct else rows for rows in (left, right)), how
    )


@pytest.mark.parametrize("distinct", [False, True])
def test_all_hot_keys_are_salted_when_broadcast_limit_is_exceeded(
    spark, tiny_cells, monkeypatch, distinct
):
    monkeypatch.setattr(joins, "_BROADCAST_KEYS", 2)
    rows = [(str(key), n) for key in range(6) for n in range(key + 3)]
    input_dfs = create_df(spark, "key string, a int", *rows), create_df(
        spark, "key string, b int", *rows
    )
    assert to_multiset(left_join(*input_dfs, ["key"], distinct)) == nested_loop_join(
        rows, rows, "left"
    )
    assert joins._plan_salt_grids(*input_dfs, ["key"]).by_key.count() == 6
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" not in get_physical_plan(
            left_join(*input_dfs, ["key"], distinct)
        )


@examples(max_examples=10, deadline=None)
@given(keyed_rows, keyed_rows)
def test_left_join_matches_nested_loop_join(spark, left, right):
    joined = left_join(
        create_df(spark, "key string, a int", *left),
        create_df(spark, "key string, b int", *right),
        ["key"],
    )
    assert to_multiset(joined) == nested_loop_join(left, right, "left")


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(30_000, 60), (60, 30_000), (1_400, 1_400)]
)
@pytest.mark.parametrize(
    "session_settings", [NO_BROADCAST, {}], ids=["shuffled", "as Spark chooses"]
)
def test_hot_key_rows_are_spread_across_tasks(
    spark, left_rows, right_rows, session_settings
):
    def make_skewed_df(hot_rows: int, column_name: str):
        df = spark.range(1 - hot_rows, 1 + 2 * hot_rows, numPartitions=1).toDF(
            column_name
        )
        return df.withColumn("key", greatest(column_name, lit(0)))

    with settings(spark, session_settings):
        joined = left_join(
            make_skewed_df(left_rows, "a"), make_skewed_df(right_rows, "b"), ["key"]
        )
        rows_per_task = [
            count for _, count in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == left_rows * right_rows + 2 * left_rows
    assert max(rows_per_task) < 0.25 * sum(rows_per_task)


def test_join_without_hot_keys_is_not_salted(spark):
    plan = get_physical_plan(
        left_join(spark.range(100), spark.range(50).withColumn("b", lit(1)), ["id"])
    )
    assert "Generate" not in plan


def test_non_skewed_keys_are_deduplicated_and_joined_with_one_shuffle_per_side(spark):
    left, right = (
        spark.range(200).select((col("id") % 50).alias("key"), (col("id") % 4).alias(n))
        for n in "ab"
    )
    with settings(spark, NO_BROADCAST):
        joined = left_join(left, right, ["key"], distinct=True)
        assert get_physical_plan(joined).count(") Exchange") == 2
        assert joined.count() == 50 * 2 * 2


def test_aqe_splits_skewed_partitions_in_join_after_aggregation(spark):
    key = greatest("id", lit(30_000))
    facts = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("x")
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        joined = skew_join(facts, facts.groupBy("key").count(), ["key"])
        assert joined.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined)


def test_skew_join_is_null_safe(spark):
    left = create_df(spark, "key int", (None,), (1,))
    right = create_df(spark, "key int, b int", (None, 5))
    assert to_multiset(skew_join(left, right, ["key"], "left")) == Counter(
        [(None, 5), (1, None)]
    )


def test_merge_fills_only_nulls_and_orders_its_columns(spark):
    left = create_df(
        spark,
        "own int, name string, key int",
        (1, None, 1),
        (2, "", 1),
        (3, "ours", 1),
        (4, None, 2),
    )
    right = create_df(
        spark, "other int, key int, name string", (9, 1, "theirs"), (8, 3, "unused")
    )
    merged = coalescing_merge(left, right, ["key"], count_filled_as="filled")
    assert merged.columns == ["key", "name", "own", "other", "filled"]
    assert to_multiset(merged) == Counter(
        [
            (1, "theirs", 1, 9, 1),
            (1, "", 2, 9, 0),
            (1, "ours", 3, 9, 0),
            (2, None, 4, None, 0),
        ]
    )


def test_merge_preserves_left_type_of_shared_column(spark):
    left = create_df(spark, "key int, ward int", (1, None), (2, None))
    merged = coalescing_merge(
        left, create_df(spark, "key int, ward string", (1, "n/a"), (2, "7")), ["key"]
    )
    assert merged.dtypes == left.dtypes and to_multiset(merged) == Counter(
        [(1, None), (2, 7)]
    )


def test_union_matches_columns_by_name(spark):
    unioned = union_by_name(
        create_df(spark, "a int, b int", (1, 2)),
        create_df(spark, "c int, a int", (3, 4)),
    )
    assert to_multiset(unioned) == Counter([(1, 2, None), (4, None, 3)])
