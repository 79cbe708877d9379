"""Operators for ordered event sequences that scale to any number of events per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from licentia.operators.joins import skew_join
from licentia.operators.ordering import with_row_number


def latest_record(order_by: Sequence[str], value_cols: Sequence[str]) -> Column:
    """Aggregate a group to a struct of the ``order_by`` and ``value_cols`` columns of its latest row.

    Unlike a ranking window, this allows partial aggregation before the shuffle.
    """
    return F.max(struct(*order_by, *value_cols))


def with_previous(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, the ``order_by`` and ``value_cols`` of the key's prior event, or null for its first.

    Equivalent to ``lag`` without a per-key window. Events are numbered in one distributed sort, which
    spreads hot keys across range partitions, and then self-joined on the preceding row number.
    """
    numbered = with_row_number(events, *keys, *order_by)
    lagged = numbered.select(
        *keys,
        (col("number") + 1).alias("number"),
        struct(*order_by, *value_cols).alias("previous")
    )
    return skew_join(numbered, lagged, [*keys, "number"], "left").drop("number")


def time_slices(df: DataFrame, time_col: str, num_slices: int) -> list[Column]:
    """Return predicates that split a date or timestamp column into ``num_slices`` equal-length ranges.

    Each predicate compares the column with literals, so it can be pushed down to the scan.
    """
    dtype = df.schema[time_col].dataType
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None or num_slices == 1:
        return [lit(True)]
    boundaries = [
        lit(str(min_time + (max_time - min_time) * index / num_slices)).cast(dtype)
        for index in range(1, num_slices)
    ]
    lower_bounds = [lit(True), *(col(time_col) > boundary for boundary in boundaries)]
    upper_bounds = [*(col(time_col) <= boundary for boundary in boundaries), lit(True)]
    return [
        lower & upper for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]
