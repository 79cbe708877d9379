"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each node partitions its fingerprints by distance to a vantage point. By the triangle inequality,
close fingerprints have similar distances to it, so only those near the boundary need to probe the
other branch. The top levels of a tree are fitted on a sample, and their leaves define the shards
used as the shuffle key. Each task builds the rest of the tree from its shard's members.

Over all 64 bits, two thirds of random fingerprints lie within 4 bits of any balanced split, so
little is pruned. Several trees are therefore used, each on its own slice of the bits: a pair
within 4 bits is within 1 bit on one of three slices, which halves the fraction near a boundary. With
five trees the pair matches exactly on one slice, and shards overlap only where a slice can't split them further.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from licentia.llm.sampling import bounded_sample
from licentia.session import SHUFFLE_PARTITIONS

_MIN_SHARDS = 8
_SAMPLES_PER_SHARD = 64
_LEAF_SIZE = 256
# Candidate vantage points per node, and the number of sampled fingerprints used to score them.
_VANTAGE_TRIALS, _TRIAL_POINTS = 8, 128
# Batch sizes that bound task memory: probes being routed, probes compared with one leaf, and unreduced edges.
_VISITORS_HELD = 1 << 18
_VISITORS_COMPARED = 1 << 10
_LINKS_HELD = 1 << 18
_EMPTY_POINTS = np.empty(0, np.uint64)


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the search radius."""

    mask: np.uint64
    reach: int


class Leaf(NamedTuple):
    number: int
    points: np.ndarray


class Node(NamedTuple):
    """An internal node. Fingerprints within ``radius`` of the ``vantage`` point belong to the ``inner`` branch."""

    vantage: np.uint64
    radius: int
    ruler: HammingMetric
    inner: "Node | Leaf"
    outer: "Node | Leaf"


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    trees: int = 3,
    shard_size: int = 250_000,
    max_sample: int = 1 << 20,
) -> DataFrame:
    """Return ``source``/``target`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct, non-null longs in its ``fingerprint`` column. Every close pair is
    found, but each task emits star edges to a component's smallest member instead of listing the pairs.

    Each shard has about ``shard_size`` members, even in dense regions; probes from other shards are streamed.
    Shard boundaries are fitted on 64 sampled fingerprints per shard, capped at ``max_sample`` in total; a
    corpus that would need more gets larger shards. Sampling affects only load balance, never correctness.
    """
    num_shards = max(math.ceil(fingerprints.count() / shard_size), _MIN_SHARDS)
    sample_df = bounded_sample(
        fingerprints, min(num_shards * _SAMPLES_PER_SHARD, max_sample), "fingerprint"
    )
    sample_points = _to_fingerprint_array(sample_df.select("fingerprint").toArrow())
    metrics_by_tree = build_slice_metrics(trees, max_distance)
    routing_trees = [
        grow(sample_points, metrics, _SAMPLES_PER_SHARD) for metrics in metrics_by_tree
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _rebatch_arrays(
            map(_to_fingerprint_array, batches), _VISITORS_HELD
        ):
            for tree_id, root in enumerate(routing_trees):
                for leaf, *members_and_probes in route_to_leaves(
                    root, points, _EMPTY_POINTS
                ):
                    for is_probe, leaf_points in zip(
                        (False, True), members_and_probes, strict=True
                    ):
                        keys = (
                            np.full(len(leaf_points), key)
                            for key in (leaf.number * trees + tree_id, is_probe)
                        )
                        yield pa.record_batch(
                            [*keys, leaf_points.view(np.int64)],
                            ["shard", "visiting", "fingerprint"],
                        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, runs in groupby(_runs(batches), itemgetter(0)):
            for pairs in _rebatch_arrays(
                _find_close_pairs(runs, metrics_by_tree[shard % trees], max_distance),
                _LINKS_HELD,
            ):
                yield pa.record_batch(
                    [nodes.view(np.int64) for nodes in _reduce_to_star_edges(pairs)],
                    ["source", "target"],
                )

    routed = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, "shard long, visiting boolean, fingerprint long"
    )
    # Shards are compute-heavy for their size, so set the partition count to stop AQE from coalescing them.
    sharded = routed.repartition(
        int(routed.sparkSession.conf.get(SHUFFLE_PARTITIONS)), "shard"
    )
    return sharded.sortWithinPartitions("shard", "visiting").mapInArrow(
        build_edges, "source long, target long"
    )


def build_slice_metrics(trees: int, max_distance: int) -> list[list[HammingMetric]]:
    """Return each tree's candidate metrics: its bit slice, and all 64 bits for splits where that prunes more."""
    full_metric = HammingMetric(~np.uint64(0), max_distance)
    masks = (
        np.uint64(sum(1 << bit for bit in range(tree_id, 64, trees)))
        for tree_id in range(trees)
    )
    return [[HammingMetric(mask, max_distance // trees), full_metric] for mask in masks]


def grow(
    points: np.ndarray, metrics: Sequence[HammingMetric], leaf_size: int
) -> Node | Leaf:
    """Build a vantage-point tree over distinct fingerprints, with numbered leaves of at most ``leaf_size`` points."""
    leaf_ids = count()

    def build_subtree(members: np.ndarray) -> Node | Leaf:
        if len(members) <= leaf_size:
            return Leaf(next(leaf_ids), members)
        sample = members[:: math.ceil(len(members) / _TRIAL_POINTS)]
        _, vantage, radius, metric = max(
            _best_split(sample, metric) for metric in metrics
        )
        inside = _distances(members, vantage, metric) <= radius
        return Node(
            vantage,
            radius,
            metric,
            build_subtree(members[inside]),
            build_subtree(members[~inside]),
        )

    return build_subtree(points)


def route_to_leaves(
    tree: Node | Leaf, members: np.ndarray, probes: np.ndarray
) -> Iterator[tuple]:
    """Yield each leaf reached, the members assigned to it, and the probes that may have a match in it.

    At a split, only members of the inner branch probe the other branch, so each cross-branch pair is compared once.
    """
    if not len(members) and not len(probes):
        return
    if isinstance(tree, Leaf):
        yield tree, members, probes
        return
    member_dist, probe_dist = (
        _distances(points, tree.vantage, tree.ruler) for points in (members, probes)
    )
    inside = member_dist <= tree.radius
    lower = tree.radius - tree.ruler.reach
    upper = tree.radius + tree.ruler.reach
    yield from route_to_leaves(tree.inner, members[inside], probes[probe_dist <= upper])
    outer_probes = np.concatenate(
        [members[inside & (member_dist > lower)], probes[probe_dist > lower]]
    )
    yield from route_to_leaves(tree.outer, members[~inside], outer_probes)


def _distances(
    points: np.ndarray, vantage: np.ndarray, metric: HammingMetric
) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & metric.mask)


def _best_split(
    points: np.ndarray, metric: HammingMetric
) -> tuple[float, np.uint64, int, HammingMetric]:
    """Return the best split's score, vantage point, radius and metric. The score favors pruning, then balance."""
    vantages = points[:: math.ceil(len(points) / _VANTAGE_TRIALS)]
    radii = np.arange(-metric.reach, 64 + metric.reach)
    cdf = (_distances(points, vantages[:, None], metric)[:, :, None] <= radii).mean(
        axis=1
    )
    cdf_lower, cdf_split, cdf_upper = (
        cdf[:, shift * metric.reach :][:, :64] for shift in range(3)
    )
    scores = (
        cdf_split * (1 - cdf_upper)
        + (1 - cdf_split) * cdf_lower
        + cdf_split * (1 - cdf_split) / 4
    )
    vantage_index, radius = np.unravel_index(scores.argmax(), scores.shape)
    return scores[vantage_index, radius], vantages[vantage_index], int(radius), metric


def _to_fingerprint_array(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches of about ``batch_size`` rows."""
    buffer, num_rows = [], 0
    for array in filter(len, arrays):
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= batch_size:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Split sorted batches into runs of fingerprints with the same ``shard`` and ``visiting`` (probe flag) values."""
    for batch in batches:
        shards, is_probe = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("shard", "visiting")
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(2 * shards + is_probe, prepend=-1)), len(batch)]
        ):
            yield shards[start], is_probe[start], _to_fingerprint_array(batch)[
                start:end
            ]


def _find_close_pairs(
    runs: Iterable[tuple], metrics: Sequence[HammingMetric], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield one shard's close pairs as two-column arrays. Members must precede probes in ``runs``."""
    tree = Leaf(0, _EMPTY_POINTS)
    for is_probe, group in groupby(runs, itemgetter(1)):
        arrays = map(itemgetter(2), group)
        if is_probe:
            traversals = (
                route_to_leaves(tree, _EMPTY_POINTS, probes)
                for probes in _rebatch_arrays(arrays, _VISITORS_HELD)
            )
        else:
            members = np.concatenate(list(arrays))
            tree = grow(members, metrics, _LEAF_SIZE)
            traversals = [route_to_leaves(tree, members, _EMPTY_POINTS)]
        for traversal in traversals:
            for leaf, *members_and_probes in traversal:
                yield from _brute_force_pairs(
                    np.concatenate(members_and_probes), leaf.points, max_distance
                )


def _brute_force_pairs(
    queries: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(queries), _VISITORS_COMPARED):
        batch = queries[start : start + _VISITORS_COMPARED]
        matches = np.flatnonzero(
            np.bitwise_count(batch[:, None] ^ points) <= max_distance
        )
        query_indices, point_indices = np.divmod(matches, max(len(points), 1))
        pairs = np.column_stack([batch[query_indices], points[point_indices]])
        yield pairs[pairs[:, 0] != pairs[:, 1]]


def _reduce_to_star_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each fingerprint to the smallest one in its connected component, excluding self-loops."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    non_root_mask = parents != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parents[non_root_mask]]
