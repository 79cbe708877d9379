"""Graph algorithms implemented as joins and aggregations over ``source``/``target`` edge lists.

Connected components and shortest paths both take a logarithmic number of iterations, and materialize
each iteration's result in the shared scratch directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from licentia.operators.joins import fan_out_join, skew_join, union_by_name
from licentia.sources.scratch import materialize

_ENDS = (("source", "target"), ("target", "source"))


def star_edges(memberships: DataFrame, node_col: str) -> DataFrame:
    """Build edges connecting nodes that match on all other columns, without enumerating every pair.

    Each node is linked to the smallest node in its group, so a group yields one edge per member.
    """
    group_cols = [name for name in memberships.columns if name != node_col]
    hubs = memberships.groupBy(*group_cols).agg(
        F.min(node_col).alias("target"), F.max(node_col).alias("last")
    )
    members_with_hub = skew_join(
        memberships, hubs.filter(col("target") != col("last")), group_cols
    )
    return members_with_hub.select(col(node_col).alias("source"), "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its connected component as ``component``.

    The graph is contracted until no edges remain. Each iteration uses a new random ranking to relabel
    every node as itself or a nearby node, then merges nodes with the same label. A constant fraction
    of the nodes is eliminated per iteration, and fully contracted components need no further work.
    """
    label_maps = []
    edges = materialize(_simple(edges), "edges")
    while not label_maps or not edges.isEmpty():
        label_map = materialize(_choose_names(edges, len(label_maps)), "renaming")
        label_maps.append(label_map)
        for endpoint in ("source", "target"):
            relabeled = skew_join(
                edges.withColumnRenamed(endpoint, "node"), label_map, ["node"]
            )
            edges = relabeled.drop("node").withColumnRenamed("name", endpoint)
        edges = materialize(_simple(edges), "edges")

    labels = label_maps.pop()
    for previous_map in reversed(label_maps):
        labels = _followed(previous_map, labels)
    labels = materialize(labels, "components")
    component_ids = labels.groupBy("name").agg(F.min("node").alias("component"))
    return skew_join(labels, component_ids, ["name"]).select("node", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count (``depth``) from each ``source`` to every other reachable ``target``.

    Edges are directed. The search depth doubles each iteration, since any shortest path longer than d
    starts with a shortest path of length exactly d.
    """
    depth = 1
    paths = frontier = materialize(
        _without_loops(edges).distinct().withColumn("depth", lit(depth)), "paths"
    )
    while not frontier.isEmpty():
        prefixes = frontier.select("source", col("target").alias("middle"))
        extended_paths = (
            _without_loops(
                fan_out_join(
                    prefixes, paths.withColumnRenamed("source", "middle"), ["middle"]
                )
            )
            .groupBy("source", "target")
            .agg((F.min("depth") + depth).alias("depth"))
        )
        new_paths = materialize(
            extended_paths.join(paths, ["source", "target"], "anti"), "paths"
        )
        depth *= 2
        paths = union_by_name(paths, new_paths)
        frontier = new_paths.filter(col("depth") == depth)
    return paths


def _without_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("source") != col("target"))


def _simple(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, treating them as undirected."""
    endpoints = ("source", "target")
    return (
        _without_loops(edges)
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )


def _choose_names(edges: DataFrame, step: int) -> DataFrame:
    """Assign each ``node`` its label (``name``) for one contraction step.

    A node's parent is the top-ranked among itself and its neighbours, and its label is its parent's parent.
    Nodes rank by degree, bucketed by powers of four, so all leaves around a hub merge in one step.
    A hash breaks ties so that no ordering of node IDs along a chain slows convergence.
    """
    both_directions = array(
        *(struct(col(src).alias("node"), col(dst).alias("name")) for src, dst in _ENDS)
    )
    neighbours = edges.select(inline(both_directions))
    rank = struct(
        -floor(log(4.0, col("count") * 2)), xxhash64(lit(step), "name"), "name"
    ).alias("rank")
    ranks = neighbours.groupBy("name").count().select("name", rank)
    candidates = union_by_name(
        skew_join(neighbours, ranks, ["name"]), ranks.withColumn("node", col("name"))
    )
    parents = candidates.groupBy("node").agg(F.min("rank")["name"].alias("name"))
    return _followed(parents, parents)


def _followed(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two label mappings. A ``name`` in ``first`` with no matching ``node`` in ``second`` is unchanged."""
    joined = skew_join(first, second.toDF("name", "final"), ["name"], "left")
    return joined.select("node", coalesce("final", "name").alias("name"))
