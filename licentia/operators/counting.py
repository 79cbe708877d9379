"""Skew-resistant counts and quantiles that never collect a whole group in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from licentia.operators.joins import fan_out_join, skew_join, union_by_name
from licentia.sources.scratch import materialize, materialize_all

# A frequent-items sketch with this many slots overcounts by at most 3.5 / slots of the rows.
_SKETCH_SLOTS = 4096
_SKETCH_ITEMS = _SKETCH_SLOTS * 3 // 4
_SKETCH_MERGERS = 256


def most_frequent(value_col: str, count: str) -> Column:
    """Return an aggregate for the non-null value with the highest ``count``. Ties go to the lowest value."""
    return F.min(when(col(value_col).isNotNull(), struct(-col(count), value_col)))[
        value_col
    ]


def count_distinct_members(
    links: DataFrame, members: DataFrame, set_key: str, member_col: str
) -> DataFrame:
    """Count the distinct members across all sets linked to each group.

    ``links`` maps groups (its other columns) to sets (``set_key``), and ``members`` lists each set's
    ``member_col`` values. Extra columns in ``members`` act as additional grouping keys. The result
    has the group columns, those extra columns, the count as ``members``, and one member as
    ``example``. Both inputs may contain duplicates; ``members`` must not contain nulls.

    A direct join would replicate a large set for every group linked to it. Instead, members exclusive
    to one set are counted per set and summed, along with the shared members of the set that has the most.
    Only the other sets' shared members are expanded, in a salted join, to find those not yet counted.
    """
    extra_cols = [name for name in members.columns if name not in (set_key, member_col)]
    group_cols = [*(name for name in links.columns if name != set_key), *extra_cols]
    links, members = materialize_all(links=links.distinct(), members=members.distinct())
    multi_set_members = (
        members.groupBy(*extra_cols, member_col).count().filter(col("count") > 1)
    )
    shared = materialize(
        skew_join(members, multi_set_members, [*extra_cols, member_col], "semi"),
        "shared",
    )

    set_sizes = (
        union_by_name(
            members, shared.select(set_key, *extra_cols, lit(True).alias("shared"))
        )
        .groupBy(set_key, *extra_cols)
        .agg(
            F.count(member_col).alias("size"),
            F.count("shared").alias("shared"),
            F.min(member_col).alias("example"),
        )
    )
    linked = materialize(skew_join(links, set_sizes, [set_key]), "linked")
    base_counts = linked.groupBy(*group_cols).agg(
        (F.sum(col("size") - col("shared")) + F.max("shared")).alias("members"),
        F.min("example").alias("example"),
        F.max(struct("shared", set_key))[set_key].alias("largest"),
    )

    overlapping_sets = skew_join(
        linked.filter("shared > 0").select(*group_cols, set_key),
        base_counts.select(*group_cols, "largest"),
        group_cols,
    )
    expanded = fan_out_join(
        overlapping_sets.filter(col(set_key) != col("largest")),
        shared,
        [set_key, *extra_cols],
    )
    candidates = expanded.select(*group_cols, col("largest").alias(set_key), member_col)
    uncounted_members = skew_join(
        candidates, shared, [set_key, *extra_cols, member_col], "anti"
    ).distinct()
    return (
        union_by_name(
            base_counts, uncounted_members.select(*group_cols, lit(1).alias("members"))
        )
        .groupBy(*group_cols)
        .agg(F.sum("members").alias("members"), F.min("example").alias("example"))
    )


def describe_integers(
    rows: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``count``, ``mean``, ``max`` and the named exact percentiles of an integer column per group.

    Percentile p is the value at rank ceil(n * p / 100). Rows are pre-aggregated into a histogram,
    so a group's task holds one row per distinct value, regardless of group size.
    """
    window = Window.partitionBy(*keys)
    histogram = rows.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("rows").over(window.orderBy(value_col)),
            "total": F.sum("rows").over(window),
        }
    )
    percentile_exprs = (
        F.min(when(col("up_to") * 100 >= col("total") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("rows").alias("count"),
        (F.sum(col("rows") * col(value_col)) / F.sum("rows")).alias("mean"),
        *percentile_exprs,
        F.max(value_col).alias("max"),
    )


def frequent_values(df: DataFrame, key: str, value_col: str, share: float) -> DataFrame:
    """Find the non-null values in at least ``share`` of each ``key``'s rows, using single-pass frequent-items sketches.

    Returns ``estimated_rows`` and the exact ``total_rows``. Estimates never undercount, and overcount
    by less than 0.09% of the total, so there are no false negatives. Sketches are merged in two
    stages so that no task receives one from every partition.
    """
    max_items_tracked = lit(_SKETCH_ITEMS)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col(value_col), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    sketches = (
        df.withColumn("merger", spark_partition_id() % _SKETCH_MERGERS)
        .groupBy(key, "merger")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(key)
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
    )
    max_candidates = min(math.ceil(2 / share), _SKETCH_ITEMS)
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(max_candidates))
    return sketches.select(
        key,
        inline(top_k).alias(value_col, "estimated_rows"),
        col("rows").alias("total_rows"),
    ).filter(
        col(value_col).isNotNull()
        & (col("estimated_rows") / col("total_rows") >= share)
    )
