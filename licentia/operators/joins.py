"""Equi-joins that handle skewed join keys.

Use :func:`skew_join` when each row has at most a few matches: its cost scales with input size, which
adaptive query execution (AQE) can measure and split. Use :func:`fan_out_join` for many-to-many joins:
its cost per key is the product of both sides' row counts, which AQE doesn't account for.
"""

from collections.abc import Callable, Sequence
from operator import eq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from licentia.functions.columns import all_not_null, column
from licentia.session import SHUFFLE_PARTITIONS
from licentia.sources.scratch import materialize

# A key is hot if it produces more joined rows than this.
HOT_ROWS = 32_768
# Minimum number of salt grid cells per hot key. The count scales with the key's joined rows.
_MIN_GRID_CELLS = 8
# Caps the cells per key. Cells are hash-partitioned, and this many per partition balances the load.
_CELLS_PER_PARTITION = 32
# Maximum number of hot keys to broadcast. Larger sets are materialized and joined normally.
_BROADCAST_KEYS = 10_000
# When a key has more rows than this on both sides, input size no longer predicts its join cost.
_LOW_FAN_OUT_THRESHOLD = 8

_RIGHT_PREFIX = "__right_"
_MATCHED_COLUMN = "__matched"
_LEFT_PARTS = "__left_parts"
_RIGHT_PARTS = "__right_parts"
_LEFT_PART = "__left_part"
_RIGHT_PART = "__right_part"


class _SaltGrids(NamedTuple):
    """Salt bucket counts per hot key, and whether any hot key has high fan-out on both sides."""

    by_key: DataFrame
    multiplying: bool


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left key columns.

    AQE splits a skewed partition only if the join has its own shuffles. It skips the optimization
    when an upstream or downstream aggregation shares their partitioning, which is the usual case.
    Null-safe keys are partitioned differently from plain keys, so this join always qualifies.
    Inner joins are split on both sides; 'left', 'semi' and 'anti' joins only on the left, so their
    right side should have few rows per key.
    """
    return _join(
        left,
        right,
        keys,
        how,
        lambda left_key, right_key: left_key.eqNullSafe(right_key),
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    distinct: bool = False,
) -> DataFrame:
    """Run a many-to-many 'inner' or 'left' join, salting hot keys. Null keys never match.

    An initial job counts rows per key, reading only the key columns. Each hot key then gets a salt
    grid: both sides are bucketed by row hash, and each pair of buckets is joined as a separate cell.
    Hashing keeps the salt deterministic across task retries.

    With ``distinct``, both sides are deduplicated. This is cheaper than deduplicating beforehand,
    because non-hot keys are deduplicated and joined in a single shuffle.
    """
    right = right.filter(all_not_null(keys))
    grids = _plan_salt_grids(left, right, keys)
    if not distinct:
        return (
            skew_join(left, right, keys, how)
            if grids is None
            else _salted_join(left, right, keys, how, grids)
        )
    if grids is None:
        return _join_distinct(left, right, keys, how)

    hot, non_hot = (
        [skew_join(side, grids.by_key, keys, join_type) for side in (left, right)]
        for join_type in ("semi", "anti")
    )
    hot_joined = _salted_join(*(side.distinct() for side in hot), keys, how, grids)
    return _join_distinct(*non_hot, keys, how).union(hot_joined)


def left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Run a left outer :func:`fan_out_join` and put the key columns first."""
    joined = fan_out_join(left, right, keys, "left", distinct)
    return joined.select(
        *map(column, keys),
        *(column(name) for name in joined.columns if name not in keys),
    )


def coalescing_merge(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    distinct: bool = False,
    count_filled_as: str | None = None,
) -> DataFrame:
    """Join like :func:`left_join` and coalesce shared columns, preferring the left value.

    Shared columns keep the left type; right values that can't be cast to it are treated as null.
    Output columns are ordered as keys, shared, left-only and right-only. If ``count_filled_as`` is
    set, a final column with that name counts the nulls filled in each row.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    shared_cols = [
        name for name in left.columns if name in right_types and name not in keys
    ]
    mismatched_cols = [
        name for name in shared_cols if left_types[name] != right_types[name]
    ]
    right = right.withColumns(
        {name: column(name).try_cast(left_types[name]) for name in mismatched_cols}
    )
    other_cols = [
        name
        for name in (*left.columns, *right.columns)
        if name not in shared_cols and name not in keys
    ]
    right = right.withColumnsRenamed(
        {name: _RIGHT_PREFIX + name for name in shared_cols}
    )
    joined = fan_out_join(left, right, keys, "left", distinct)

    col_pairs = {
        name: (column(name), column(_RIGHT_PREFIX + name)) for name in shared_cols
    }
    output_cols = [
        *map(column, keys),
        *(coalesce(*pair).alias(name) for name, pair in col_pairs.items()),
        *map(column, other_cols),
    ]
    if count_filled_as:
        filled_flags = (
            (left_col.isNull() & right_col.isNotNull()).cast("int")
            for left_col, right_col in col_pairs.values()
        )
        output_cols.append(sum(filled_flags, lit(0)).alias(count_filled_as))
    return joined.select(output_cols)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by acts as a full outer join of aggregates with only one shuffle.
    """
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    equal: Callable[[Column, Column], Column] = eq,
) -> DataFrame:
    """Join on ``keys``, keeping the left key columns. Plain equality reuses existing partitioning by the keys."""
    right_keys = {key: _RIGHT_PREFIX + key for key in keys}
    conditions = [
        equal(column(key), column(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> _SaltGrids | None:
    """Return the left and right salt bucket counts for each hot key, or None if no key is hot.

    Bucket counts are proportional to each side's row count, which minimizes replication. A right
    side with at most one row is never split.
    """
    key_columns = [column(key) for key in keys]
    all_keys = union_by_name(
        left.select(*key_columns, lit(1).alias(_LEFT_PART)), right.select(*key_columns)
    )
    left_count, right_count = (
        greatest(count, lit(1.0))
        for count in (F.count(_LEFT_PART), F.count("*") - F.count(_LEFT_PART))
    )
    max_cells = _CELLS_PER_PARTITION * _shuffle_partitions(left)
    num_cells = least(
        ceil(left_count * right_count / HOT_ROWS * _MIN_GRID_CELLS), lit(max_cells)
    )
    left_buckets = least(ceil(sqrt(num_cells * left_count / right_count)), num_cells)
    grids = (
        all_keys.groupBy(*key_columns)
        .agg(
            (left_count * right_count).alias("__work"),
            (least(left_count, right_count) > _LOW_FAN_OUT_THRESHOLD).alias(
                "__multiplying"
            ),
            left_buckets.cast("int").alias(_LEFT_PARTS),
            least(ceil(num_cells / left_buckets), right_count)
            .cast("int")
            .alias(_RIGHT_PARTS),
        )
        .filter(col("__work") > HOT_ROWS)
        .drop("__work")
    )
    hot_keys = grids.limit(_BROADCAST_KEYS + 1).toArrow()
    if not hot_keys.num_rows:
        return None
    if hot_keys.num_rows > _BROADCAST_KEYS:
        materialized = materialize(grids, "hot-keys")
        return _SaltGrids(
            materialized.drop("__multiplying"),
            not materialized.filter("__multiplying").isEmpty(),
        )
    by_key = left.sparkSession.createDataFrame(hot_keys, grids.schema).drop(
        "__multiplying"
    )
    return _SaltGrids(broadcast(by_key), any(hot_keys["__multiplying"].to_pylist()))


def _join_distinct(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Deduplicate and join two inputs that have no hot keys. Both steps share one partitioning by key."""
    return _join(
        *(side.repartition(*map(column, keys)).distinct() for side in (left, right)),
        keys,
        how,
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, grids: _SaltGrids
) -> DataFrame:
    """Join on the keys and both salt columns. Keys without a salt grid use a single cell."""
    left = _add_salt(
        left, grids.by_key, keys, (_LEFT_PARTS, _LEFT_PART), (_RIGHT_PARTS, _RIGHT_PART)
    )
    right = _add_salt(
        right,
        grids.by_key,
        keys,
        (_RIGHT_PARTS, _RIGHT_PART),
        (_LEFT_PARTS, _LEFT_PART),
    )
    right = right.drop(_LEFT_PARTS, _RIGHT_PARTS).withColumn(_MATCHED_COLUMN, lit(True))
    salted_keys = [*keys, _LEFT_PART, _RIGHT_PART]
    if grids.multiplying:
        # Otherwise Spark would broadcast a small input or coalesce its partitions, undoing the salting.
        sides = (
            side.repartition(_shuffle_partitions(left), *map(column, salted_keys))
            for side in (left, right)
        )
        joined = _join(*sides, salted_keys, how)
    else:
        joined = skew_join(left, right, salted_keys, how)
    # A key whose right side was split always has matches, so drop unmatched rows from its empty cells.
    filtered = joined.filter(col(_MATCHED_COLUMN) | (col(_RIGHT_PARTS) == 1))
    return filtered.drop(
        _MATCHED_COLUMN, _LEFT_PARTS, _RIGHT_PARTS, _LEFT_PART, _RIGHT_PART
    )


def _add_salt(
    rows: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    salt_cols: tuple[str, str],
    other_salt_cols: tuple[str, str],
) -> DataFrame:
    """Hash each row into a salt bucket and replicate it for every bucket on the other side."""
    (buckets_col, salt_col), (other_buckets_col, other_salt_col) = (
        salt_cols,
        other_salt_cols,
    )
    row_hash = xxhash64(
        *(column(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    return (
        skew_join(rows, grids, keys, "left")
        .fillna(1, [buckets_col, other_buckets_col])
        .withColumn(
            salt_col,
            when(col(buckets_col) > 1, pmod(row_hash, col(buckets_col)))
            .otherwise(0)
            .cast("int"),
        )
        .withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_buckets_col) - 1))
        )
    )
