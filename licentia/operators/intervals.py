"""Operators for overlapping day or month intervals. Both endpoints are inclusive.

Intervals are aggregated to one row per key and start before any window function runs, so window
size is bounded by the date range even when a key is heavily skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from licentia.operators.joins import union_by_name


def assign_coverage_periods(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Assign each key and ``start`` date to its continuous coverage period (gaps and islands).

    Returns ``spell_start``, ``spell_end`` and ``lapse_days``, the gap in days since the previous period.
    """
    gap_days = datediff(start, "reached") - 1
    period_start = when(
        coalesce(gap_days > 0, lit(True)),
        struct(col(start).alias("on"), gap_days.alias("lapse")),
    )
    window = Window.partitionBy(*keys).orderBy(start)
    periods = _with_previous_max_end(intervals, keys, start, end).withColumn(
        "opening", F.max(period_start).over(window)
    )
    return periods.select(
        *keys,
        start,
        col("opening.on").alias("spell_start"),
        F.max(end).over(Window.partitionBy(*keys, "opening")).alias("spell_end"),
        col("opening.lapse").alias("lapse_days"),
    )


def count_distinct_per_step(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    value_cols: Sequence[str],
    step: str,
) -> DataFrame:
    """Count the distinct values of each of ``value_cols`` per key and covered integer ``step``.

    To avoid exploding the input intervals, each value's intervals are trimmed to be disjoint and
    the counts are computed as a running sum over their endpoints.
    """

    def build_deltas(name: str) -> DataFrame:
        trimmed_start = greatest(col(start), col("reached") + 1)
        endpoints = array(
            struct(trimmed_start.alias(step), lit(1).alias("delta")),
            struct((col(end) + 1).alias(step), lit(-1).alias("delta")),
        )
        disjoint = _with_previous_max_end(intervals, [*keys, name], start, end).filter(
            trimmed_start <= col(end)
        )
        return disjoint.select(*keys, inline(endpoints)).withColumnRenamed(
            "delta", name
        )

    window = Window.partitionBy(*keys).orderBy(step)
    deltas = (
        union_by_name(*map(build_deltas, value_cols))
        .groupBy(*keys, step)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    running_totals = deltas.select(
        *keys,
        step,
        lead(step).over(window).alias("next"),
        *(F.sum(n).over(window).alias(n) for n in value_cols),
    )
    steps = explode(sequence(step, col("next") - 1))
    return running_totals.filter(col(value_cols[0]) > 0).select(
        *keys, steps.alias(step), *value_cols
    )


def _with_previous_max_end(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Keep the longest interval per key and start, and add ``reached``, the max end of earlier intervals."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, start)
        .agg(F.max(end).alias(end))
        .withColumn("reached", F.max(end).over(preceding))
    )
