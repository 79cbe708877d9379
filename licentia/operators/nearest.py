"""Exact geospatial nearest-neighbour distances at any point density.

Points are indexed in a 3D grid. Distances to points in sparse cells are computed directly. Dense
cells are subdivided, and each query visits only the subcells that could contain a closer point than
its current best. This avoids pairwise comparisons within dense cells.

All intermediate distances are squared chord lengths.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
)

from licentia.functions.geo import chord_to_arc, to_cartesian, arc_to_chord
from licentia.operators.joins import skew_join, union_by_name
from licentia.sources.scratch import materialize

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ("latitude", "longitude")
_SEARCH_COLUMNS = ("spot", "kind", "owner", *_AXES, "bound")
_TARGET_COLUMNS = ("target_owner", "target_x", "target_y", "target_z")
_CELL_KEYS = ("kind", "cube_x", "cube_y", "cube_z")
_SPLITS_PER_AXIS = 4
_MIN_CELL_SIZE_M = 1e-6


def with_nearest_competitor_distance(
    sites: DataFrame,
    category_col: str,
    owner_col: str,
    radius_m: float,
    max_cell_points: int = 256,
) -> DataFrame:
    """Add ``distance_m``, the distance to the nearest site in the same category with a different owner.

    Sites need a valid ``latitude`` and ``longitude`` and a non-null owner. The distance is 0 if a
    competitor has the same coordinates, and null if there is none within ``radius_m`` metres.
    """
    # A point shared by several owners gets a null owner, so it counts as a competitor of every owner.
    points = materialize(
        sites.groupBy(col(category_col).alias("kind"), *_COORDINATE_COLUMNS)
        .agg(
            when(F.min(owner_col) == F.max(owner_col), F.min(owner_col)).alias("owner")
        )
        .withColumns(
            {
                "spot": monotonically_increasing_id(),
                **to_cartesian(*map(col, _COORDINATE_COLUMNS)),
            }
        ),
        "spots",
    )
    candidates = union_by_name(
        *_search_grid_levels(points, arc_to_chord(radius_m), max_cell_points)
    )
    nearest = candidates.groupBy("spot").agg(
        chord_to_arc(sqrt(F.min("distance"))).alias("metres")
    )
    distance = when(col("owner").isNull(), 0.0).otherwise(col("metres"))
    point_distances = points.join(nearest, "spot", "left").select(
        col("kind").alias(category_col),
        *_COORDINATE_COLUMNS,
        distance.alias("distance_m"),
    )
    return skew_join(
        sites, point_distances, [category_col, *_COORDINATE_COLUMNS], "left"
    )


def _search_grid_levels(
    points: DataFrame, chord_radius: float, max_cell_points: int
) -> list[DataFrame]:
    """Return, per grid level, each point's ``distance`` to the competitors in the sparse cells searched."""
    cell_size = 2 * chord_radius
    queries = (
        points.filter(col("owner").isNotNull())
        .withColumn("bound", lit(chord_radius**2))
        .select(*_SEARCH_COLUMNS)
    )
    for axis in _AXES:
        lower = floor(col(axis) / cell_size - 0.5)
        queries = queries.withColumn(f"cube_{axis}", explode(array(lower, lower + 1)))
    targets = points.select("kind", "owner", *_AXES).toDF("kind", *_TARGET_COLUMNS)
    candidates = []
    while True:
        targets = targets.withColumns(_cell_indexes("cube", cell_size))
        cell_counts = targets.groupBy(*_CELL_KEYS).count()
        dense_cells = materialize(
            cell_counts.filter(col("count") > max_cell_points).select(*_CELL_KEYS),
            "crowded",
        )
        if dense_cells.isEmpty() or cell_size < _MIN_CELL_SIZE_M:
            return [*candidates, _compute_candidate_distances(queries, targets)]
        candidates.append(
            _compute_candidate_distances(
                queries, skew_join(targets, dense_cells, _CELL_KEYS, "anti")
            )
        )
        targets = materialize(
            skew_join(targets, dense_cells, _CELL_KEYS, "semi"), "targets"
        )
        cell_size /= _SPLITS_PER_AXIS
        queries = materialize(
            _descend_to_subcells(queries, targets, cell_size), "searches"
        )


def _compute_candidate_distances(queries: DataFrame, targets: DataFrame) -> DataFrame:
    pairs = skew_join(queries, targets, _CELL_KEYS).withColumn(
        "distance", _distance_to_competitor(*map(col, _TARGET_COLUMNS))
    )
    return pairs.filter(col("distance") <= col("bound")).select("spot", "distance")


def _descend_to_subcells(
    queries: DataFrame, targets: DataFrame, cell_size: float
) -> DataFrame:
    """Move queries from dense cells into the subcells that may contain the nearest competitor.

    Each subcell is sampled at the points with the min and max owner. If the subcell has a competitor,
    at least one sample is a competitor, and its distance tightens the query's upper bound. Subcells
    whose bounding box lies beyond that bound are pruned.
    """
    subcell_indexes = _cell_indexes("part", cell_size)
    subcells = (
        targets.withColumns(subcell_indexes)
        .groupBy(*_CELL_KEYS, *subcell_indexes)
        .agg(
            F.min(struct(*_TARGET_COLUMNS)).alias("lowest"),
            F.max(struct(*_TARGET_COLUMNS)).alias("highest"),
            *(F.min(f"target_{axis}").alias(f"start_{axis}") for axis in _AXES),
            *(F.max(f"target_{axis}").alias(f"end_{axis}") for axis in _AXES),
        )
    )
    has_competitor = _is_competitor(col("lowest.target_owner")) | _is_competitor(
        col("highest.target_owner")
    )
    sample_distance = least(
        *(
            _distance_to_competitor(*(col(sample)[name] for name in _TARGET_COLUMNS))
            for sample in ("lowest", "highest")
        )
    )
    bbox_distance = _squared_length(
        greatest(
            col(f"start_{axis}") - col(axis), col(axis) - col(f"end_{axis}"), lit(0.0)
        )
        for axis in _AXES
    )
    within_bound = col("to_box") <= col("bound")
    return (
        skew_join(queries, subcells, _CELL_KEYS)
        .filter(has_competitor)
        .select(
            *_SEARCH_COLUMNS,
            *subcell_indexes,
            bbox_distance.alias("to_box"),
            sample_distance.alias("to_sample"),
        )
        .filter(within_bound)
        .withColumn(
            "bound", least("bound", F.min("to_sample").over(Window.partitionBy("spot")))
        )
        .filter(within_bound)
        .select(
            *_SEARCH_COLUMNS,
            *(col(f"part_{axis}").alias(f"cube_{axis}") for axis in _AXES),
        )
    )


def _cell_indexes(prefix: str, cell_size: float) -> dict[str, Column]:
    """Return the x, y and z indexes of the grid cell containing each target."""
    return {
        f"{prefix}_{axis}": floor(col(f"target_{axis}") / cell_size) for axis in _AXES
    }


def _is_competitor(owner: Column) -> Column:
    return ~owner.eqNullSafe(col("owner"))


def _distance_to_competitor(owner: Column, *point: Column) -> Column:
    """Return the squared distance from the query point to ``point``, or null if they have the same owner."""
    deltas = (
        coordinate - col(axis) for coordinate, axis in zip(point, _AXES, strict=True)
    )
    return when(_is_competitor(owner), _squared_length(deltas))


def _squared_length(components: Iterable[Column]) -> Column:
    x, y, z = (F.pow(component, 2) for component in components)
    return x + y + z
