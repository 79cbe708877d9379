"""Sharding by consistent hashing with bounded loads."""

import math
from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64
from xxhash import xxh64_intdigest

from licentia.functions.columns import column
from licentia.operators.ordering import with_row_number

# The driver holds a row count per virtual node and sends a lookup table of about that size to the tasks.
MAX_RING_NODES = 1 << 22


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 512,
) -> DataFrame:
    """Assign each row a ``shard`` from 0 to ``n_shards - 1`` and a contiguous, zero-based ``slot`` within it.

    Each shard owns ``virtual_nodes`` nodes on a hash ring, and a row goes to the first node clockwise
    from its key's hash. If that shard is full, the row overflows to the next node. Shard capacity is
    ``1 + slack`` times the mean load; without slack, loads differ by at most one. Adding a shard or a
    few rows reassigns few rows, and more slack reassigns fewer.

    Rows are numbered in ring order with one distributed sort. Overflow is then resolved from per-node
    row counts rather than individual rows, and each row looks up its assignment by row number.

    Null keys are treated like any other key. Rows with equal keys, including duplicate rows, each get
    a slot and overflow as usual. The result is independent of partitioning. Existing ``shard`` and
    ``slot`` columns are replaced, and empty input produces empty output.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"a ring has 1 to {MAX_RING_NODES} virtual nodes in all, and no negative slack"
        )
    node_positions, node_shards = build_hash_ring(n_shards, virtual_nodes)

    @arrow_udf("long")
    def next_node_udf(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_positions, positions.to_numpy()))

    temp_cols = [f"column_{index}" for index in range(len(rows.columns))]
    hashable_cols = [
        name
        for name, (_, dtype) in zip(temp_cols, rows.dtypes, strict=True)
        if "map<" not in dtype
    ]
    hashed = rows.select("*", xxhash64(column(key))).toDF(*temp_cols, "position")
    numbered = with_row_number(hashed, "position", xxhash64(*hashable_cols))
    node_counts = sorted(
        numbered.groupBy(next_node_udf("position").alias("point")).count().collect()
    )
    capacities = _shard_capacities(
        sum(count for _, count in node_counts), n_shards, slack
    )
    start_rows, shard_ids, start_slots = (
        np.array(_allocate_row_ranges(node_counts, node_shards, capacities), np.int64)
        .reshape(-1, 3)
        .T
    )

    @arrow_udf("shard int, slot long")
    def assignment_udf(row_number_batch: pa.Array) -> pa.Array:
        row_numbers = row_number_batch.to_numpy()
        range_indices = np.searchsorted(start_rows, row_numbers, side="right") - 1
        slots = start_slots[range_indices] + row_numbers - start_rows[range_indices]
        return pa.StructArray.from_arrays(
            [shard_ids[range_indices].astype(np.int32), slots], ["shard", "slot"]
        )

    name_pairs = zip(temp_cols, rows.columns, strict=True)
    output_cols = [
        col(temp_name).alias(name)
        for temp_name, name in name_pairs
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.withColumn("place", assignment_udf("number")).select(
        *output_cols, "place.shard", "place.slot"
    )


def build_hash_ring(n_shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted virtual node positions and the shard owning each. A shard's positions never change."""
    node_keys = (
        f"{shard}/{node}".encode()
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    node_positions = np.fromiter(map(xxh64_intdigest, node_keys), np.uint64).view(
        np.int64
    )
    order = np.argsort(node_positions, kind="stable")
    return node_positions[order], order // virtual_nodes


def _shard_capacities(rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * rows / n_shards)] * n_shards
    return [rows // n_shards + (shard < rows % n_shards) for shard in range(n_shards)]


def _allocate_row_ranges(
    node_counts: Sequence[tuple[int, int]],
    node_shards: np.ndarray,
    capacities: Sequence[int],
) -> list[tuple[int, ...]]:
    """Convert per-node row counts into contiguous row ranges of (first row number, shard, first slot).

    All rows try their primary node before any overflow is assigned, so overflow never displaces other rows.
    """
    pending, start_row = deque(), 0
    for node, count in node_counts:
        pending.append((node, start_row, count))
        start_row += count

    ranges, loads = [], [0] * len(capacities)
    while pending:
        node, start_row, count = pending.popleft()
        shard = node_shards[node % len(node_shards)]
        if n_assigned := min(count, capacities[shard] - loads[shard]):
            ranges.append((start_row, shard, loads[shard]))
            loads[shard] += n_assigned
        if n_assigned < count:
            pending.append((node + 1, start_row + n_assigned, count - n_assigned))
    return sorted(ranges)
