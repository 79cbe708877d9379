"""Derive row versions and change events from daily full snapshots.

Every group and window here holds at most one row per export date, regardless of export size.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    bit_or,
    call_function,
    col,
    floor,
    get,
    getbit,
    greatest,
    inline,
    inline_outer,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from licentia.functions.columns import column
from licentia.model import EXPORT_DATE
from licentia.operators.joins import union_by_name

_DAYS_PER_WORD = 64


def export_dates(*snapshots: DataFrame) -> list[date]:
    """Return the export dates present in all of the given tables, in ascending order."""
    return list(_daily_sums(snapshots, lambda _: lit(1)))


def export_checksums(*snapshots: DataFrame) -> dict[date, list[int]]:
    """Compute a 63-bit checksum per table for each of :func:`export_dates`, in one scan without shuffling input rows.

    Checksums cover all values and duplicate rows. They ignore row order, column order and all-null columns.
    """
    sums = _daily_sums(snapshots, lambda df: _row_hash(df).cast("decimal(38, 0)"))
    return {
        day: [int(total) % (1 << 63) for total in totals]
        for day, totals in sums.items()
    }


def filter_export_dates(snapshots: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to the given export dates. The predicate is pushed down and prunes files for other dates."""
    return snapshots.filter(col(EXPORT_DATE).isin(list(days)))


def date_array(days: Sequence[date]) -> Column:
    """Return the dates as an array literal."""
    return lit(list(days)).cast("array<date>")


def latest_on_or_before(days: Sequence[date], day: Column) -> Column:
    """Return the latest of ``days`` on or before ``day``, or null if there is none."""
    return array_max(F.filter(date_array(days), lambda candidate: candidate <= day))


def build_versions(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build one SCD Type 2 version per distinct row and run of consecutive ``days``, in a single shuffle.

    ``valid_from`` and the exclusive ``valid_to`` replace ``export_date``; ``valid_to`` is null for current
    versions. A row dated before the first day continues an existing version: it counts as present on
    the first day and keeps its own date as ``valid_from``.
    """
    calendar = date_array(days)
    data_cols = [column(name) for name in df.columns if name != EXPORT_DATE]
    day_index = greatest(
        array_position(calendar, col(EXPORT_DATE)).cast("int") - 1, lit(0)
    )
    occurrences = df.groupBy(*data_cols).agg(
        _collect_distinct_indexes(day_index, len(days)).alias("seen_on"),
        F.min(EXPORT_DATE).alias("first_seen"),
    )
    next_indexes = transform("seen_on", lambda index: index + 1)
    validity_ranges = zip_with(
        array_except("seen_on", next_indexes),
        array_except(next_indexes, "seen_on"),
        lambda start, end: struct(
            when(start == 0, col("first_seen"))
            .otherwise(get(calendar, start))
            .alias("valid_from"),
            get(calendar, end).alias("valid_to"),
        ),
    )
    return occurrences.select(*data_cols, inline_outer(validity_ranges))


def to_change_events(versions: DataFrame) -> DataFrame:
    """Convert :func:`build_versions` output to events with ``delta`` 1 at ``valid_from`` and -1 at ``valid_to``."""
    events = array(
        struct(col("valid_from").alias(EXPORT_DATE), lit(1).alias("delta")),
        struct(col("valid_to").alias(EXPORT_DATE), lit(-1).alias("delta")),
    )
    return (
        versions.select("*", inline(events))
        .drop("valid_from", "valid_to")
        .filter(col(EXPORT_DATE).isNotNull())
    )


def running_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``rows_before`` and ``rows_after`` for each key and date in :func:`to_change_events` output."""
    running_total = F.sum("net").over(Window.partitionBy(*keys).orderBy(EXPORT_DATE))
    return (
        events.groupBy(EXPORT_DATE, *keys)
        .agg(F.sum("delta").alias("net"))
        .select(
            EXPORT_DATE,
            *keys,
            (running_total - col("net")).alias("rows_before"),
            running_total.alias("rows_after"),
        )
    )


def _collect_distinct_indexes(index: Column, size: int) -> Column:
    """Aggregate the distinct values of an ``index`` below ``size`` into an ascending array.

    Values are collected in a bitset. The fixed-width buffer lets Spark use hash aggregation instead of sorting wide rows.
    """
    word_index = floor(index / _DAYS_PER_WORD)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), index)
    words = array(
        *(
            bit_or(when(word_index == i, bit_mask))
            for i in range(size // _DAYS_PER_WORD + 1)
        )
    )

    def is_set(value: Column) -> Column:
        return (
            getbit(
                get(words, (value / _DAYS_PER_WORD).cast("int")), value % _DAYS_PER_WORD
            )
            == 1
        )

    return F.filter(sequence(lit(0), lit(size)), is_set)


def _daily_sums(
    snapshots: Sequence[DataFrame], value_fn: Callable[[DataFrame], Column]
) -> dict[date, list]:
    """Sum the ``value_fn`` expression per table for each date present in all tables, in ascending date order."""
    names = [f"table_{index}" for index in range(len(snapshots))]
    value_dfs = (
        df.select(EXPORT_DATE, value_fn(df).alias(name))
        for name, df in zip(names, snapshots, strict=True)
    )
    sums = union_by_name(*value_dfs).groupBy(EXPORT_DATE).sum(*names)
    return {
        day: totals for day, *totals in sorted(sums.collect()) if None not in totals
    }


def _row_hash(df: DataFrame) -> Column:
    """Hash each row. ``xxhash64`` skips nulls, so each non-null value is hashed with its column name."""
    columns = ((name, column(name)) for name in sorted(df.columns))
    return xxhash64(
        *(
            when(value.isNotNull(), xxhash64(lit(name), value))
            for name, value in columns
        )
    )
