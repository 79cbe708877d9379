"""Tests for bounded-load consistent hashing against a sequential reference implementation."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id
from xxhash import xxh64_intdigest

from licentia.llm.queries import ring_shards
from licentia.llm.sharding import assign_shards, build_hash_ring
from licentia.operators.ordering import sort_globally
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, settings


def assign_shards_sequentially(
    keys: range, capacities: list[int], virtual_nodes: int
) -> dict[int, int]:
    ring_hashes, ring_shard_ids = (
        values.tolist() for values in build_hash_ring(len(capacities), virtual_nodes)
    )
    signed_hashes = {
        key: (xxh64_intdigest(key.to_bytes(8, "little"), 42) + 2**63) % 2**64 - 2**63
        for key in keys
    }
    assignments, loads, hops = {}, Counter(), 0
    while unassigned_keys := sorted(
        set(keys) - set(assignments), key=signed_hashes.get
    ):
        for key in unassigned_keys:
            shard = ring_shard_ids[
                (bisect_left(ring_hashes, signed_hashes[key]) + hops) % len(ring_hashes)
            ]
            if loads[shard] < capacities[shard]:
                assignments[key] = shard
                loads[shard] += 1
        hops += 1
    return assignments


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list, {shard: [] for shard in range(num_shards)})
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert len(slots_by_shard) == num_shards and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


def get_shard_assignments(
    spark, num_rows: int, num_shards: int, **options
) -> dict[int, int]:
    return dict(
        assign_shards(spark.range(num_rows), num_shards, "id", **options)
        .select("id", "shard")
        .collect()
    )


@pytest.mark.parametrize(
    "slack, capacities", [(0, [201] * 3 + [200] * 2), (0.1, [221] * 5)]
)
def test_overflow_keys_move_to_next_shard_on_ring(spark, slack, capacities):
    assert get_shard_assignments(
        spark, 1003, 5, slack=slack, virtual_nodes=3
    ) == assign_shards_sequentially(range(1003), capacities, 3)


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    before = get_shard_assignments(spark, 50_000, 24)
    for after, max_moved_fraction in (
        (get_shard_assignments(spark, 50_000, 25), 0.08),
        (get_shard_assignments(spark, 51_000, 24), 0.03),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_sharding_preserves_edge_case_rows_and_is_partition_independent(spark):
    df = documents(
        spark,
        [*make_edge_case_documents(), *((77, f"copy {i % 2}") for i in range(40))],
    )
    df = with_conflicting_columns(df).withColumn("tags", create_map(lit(1), lit(2)))
    single_partition_df, multi_partition_df = (
        assign_shards(df.repartition(num_partitions).withColumn("Shard", lit("old")), 4)
        for num_partitions in (1, 5)
    )
    assert single_partition_df.columns == [*df.columns, "shard", "slot"]
    assert to_multiset(single_partition_df.drop("shard", "slot")) == to_multiset(
        df
    ) and to_multiset(single_partition_df) == to_multiset(multi_partition_df)
    assert_balanced_and_contiguous(single_partition_df.collect(), 4)


def test_global_sort_spreads_hot_key_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_df = sort_globally(
            spark.range(0, 8_000, 1, 16).select((col("id") * 0).alias("key")), "key"
        )
        assert (
            max(to_multiset(sorted_df.select(spark_partition_id())).values()) <= 2_000
        )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), 0, "id")


def test_query_assigns_every_document_to_a_shard(spark, corpus_dir):
    rows = ring_shards(spark, corpus_dir).collect()
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )
    assert (
        Counter(
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in rows
        )
        == expected
    )
    assert_balanced_and_contiguous(rows, 24)
