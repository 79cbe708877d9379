"""Tests for SimHash grouping against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from licentia.llm.queries import simhash_groups
from licentia.llm.simhash import drop_near_duplicates
from licentia.llm.vantage_trees import (
    route_to_leaves,
    grow,
    find_hamming_edges,
    build_slice_metrics,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: frozenset(component) for node, component in components.items()}


def find_close_pairs(fingerprints, max_distance: int):
    return (
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= max_distance
    )


def make_edge_case_fingerprints() -> set[int]:
    """Generate fingerprint chains with steps on either side of the Hamming threshold, plus one dense cluster."""
    rng = Random(2)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(500):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5]))
            )
            fingerprints.add(fingerprint)
    return fingerprints | {0xABCDEF << 20 ^ rng.getrandbits(18) for _ in range(700)}


@pytest.mark.parametrize(
    "trees, max_distance, shard_size",
    [(3, 4, 250_000), (3, 4, 100), (1, 4, 300), (2, 3, 300), (5, 4, 300)],
)
def test_connected_components_match_brute_force(spark, trees, max_distance, shard_size):
    fingerprints = make_edge_case_fingerprints()
    fingerprints_df = create_df(
        spark,
        "fingerprint long",
        *(((fingerprint + 2**63) % 2**64 - 2**63,) for fingerprint in fingerprints),
    )
    edges = find_hamming_edges(
        fingerprints_df, max_distance, trees, shard_size
    ).collect()
    unsigned_edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    assert groups(fingerprints, unsigned_edges) == groups(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    fingerprints = range(1 << 11)
    edges = find_hamming_edges(
        spark.range(len(fingerprints)).toDF("fingerprint"), 4
    ).collect()
    assert set(groups(fingerprints, edges).values()) == {frozenset(fingerprints)}
    assert len(edges) < sum(1 for _ in find_close_pairs(fingerprints, 4)) / 10


def test_triangle_inequality_prunes_most_comparisons():
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=30_000, dtype=np.uint64
    )
    traversals = [
        route_to_leaves(grow(fingerprints, metrics, 32), fingerprints, fingerprints[:0])
        for metrics in build_slice_metrics(3, 4)
    ]
    num_comparisons = sum(
        len(leaf.points) * (len(local) + len(external))
        for traversal in traversals
        for leaf, local, external in traversal
    )
    assert num_comparisons < 0.15 * len(fingerprints) ** 2 / 2


def test_query_groups_match_brute_force(spark, corpus_dir):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = groups(fingerprints, find_close_pairs(fingerprints, 4))
    component_doc_ids = {
        fingerprint: [
            doc_id
            for doc_id, other in rows
            if other in components[fingerprint] and doc_id is not None
        ]
        for fingerprint in fingerprints
    }
    expected = Counter(
        (
            doc_id,
            f"{fingerprint:016x}",
            min(component_doc_ids[fingerprint], default=None),
        )
        for doc_id, fingerprint in rows
    )
    assert to_multiset(simhash_groups(spark, corpus_dir)) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(20, 4_000)
    duplicates = [
        (21, long_text + " the end"),
        (20, long_text.swapcase().lower()),
        (None, long_text),
    ]
    duplicates += [(100 + i, "one") for i in range(500)]
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), *duplicates])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and not to_multiset(
        deduplicated_df
    ) - to_multiset(docs_df)
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 4, 5, 6, 7, 8, 9, 9, None, -12, 13, 20)
    )
