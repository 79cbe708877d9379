"""Exact 2D nearest-centre search that scales to any number of points and centres.

Centres are indexed in a hierarchical grid, where cells with multiple centres are subdivided. Each point
searches only the subcells whose bounding box is within its best distance so far (branch and bound).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    struct,
    transform,
)

from licentia.functions.columns import evaluate_once
from licentia.operators.joins import skew_join, union_by_name
from licentia.sources.scratch import materialize

_SPLITS_PER_AXIS = 16
# Centre coordinates are rounded to this many decimal places, which bounds the depth of the grid.
_DECIMALS = 9


def nearest_centre(
    points: DataFrame, centres: DataFrame, axes: Sequence[str], label_col: str
) -> DataFrame:
    """Return each distinct position in ``points`` with the label of its nearest centre. Ties go to the lowest label.

    Both inputs must have finite values in the two ``axes`` columns. The result is empty if ``centres`` is empty.
    """
    centres = materialize(
        centres.select(
            label_col, *(F.round(axis, _DECIMALS).alias(axis) for axis in axes)
        ),
        "centres",
    )
    extent = greatest(*(F.max(axis) - F.min(axis) for axis in axes))
    cell_size, *origin = centres.agg(extent, *map(F.min, axes)).first()
    cell_size = 1.01 * (cell_size or 1.0)

    def cell_index(size: float) -> Column:
        offsets = (
            col(axis) - (start or 0.0) for axis, start in zip(axes, origin, strict=True)
        )
        return array(*(floor(offset / size) for offset in offsets))

    def distance_to_sample(subcell: Column) -> Column:
        return hypot(*(col(axis) - subcell["sample"][axis] for axis in axes))

    def may_contain_nearest(subcell: Column) -> Column:
        low, high = subcell["low"], subcell["high"]
        axis_distances = (
            greatest(low[axis] - col(axis), col(axis) - high[axis], lit(0.0))
            for axis in axes
        )
        return hypot(*axis_distances) <= col("bound")

    candidates = []
    frontier = (
        points.select(*axes)
        .distinct()
        .withColumn("cell", lit([0, 0]).cast("array<bigint>"))
    )
    while not candidates or not frontier.isEmpty():
        boxes = centres.groupBy(
            cell_index(cell_size).alias("cell"),
            cell_index(cell_size / _SPLITS_PER_AXIS).alias("index"),
        ).agg(
            F.min(struct(label_col, *axes)).alias("sample"),
            struct(*(F.min(axis).alias(axis) for axis in axes)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in axes)).alias("high"),
        )
        subcells = boxes.groupBy("cell").agg(
            collect_list(struct("index", "sample", "low", "high")).alias("parts")
        )
        visited = materialize(
            skew_join(frontier, subcells, ["cell"])
            .withColumn(
                "bound",
                evaluate_once(array_min(transform("parts", distance_to_sample))),
            )
            .select(
                *axes,
                "bound",
                explode(F.filter("parts", may_contain_nearest)).alias("part")
            )
            .withColumn("bound", F.min("bound").over(Window.partitionBy(*axes)))
            .filter(may_contain_nearest(col("part"))),
            "entered",
        )
        is_leaf = col("part.low") == col("part.high")
        candidates.append(visited.filter(is_leaf))
        frontier = visited.filter(~is_leaf).select(
            *axes, col("part.index").alias("cell")
        )
        cell_size /= _SPLITS_PER_AXIS

    sort_key = struct(
        distance_to_sample(col("part")), col("part.sample")[label_col].alias(label_col)
    )
    return (
        union_by_name(*candidates)
        .groupBy(*axes)
        .agg(F.min(sort_key)[label_col].alias(label_col))
    )
