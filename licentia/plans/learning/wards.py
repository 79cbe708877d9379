"""Predict wards from coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    struct,
    when,
)

from licentia.operators.centres import nearest_centre
from licentia.operators.cleaning import select_from_distinct_rows
from licentia.operators.counting import most_frequent
from licentia.operators.joins import skew_join, union_by_name
from licentia.plans.reports.places import COORDINATE_COLUMNS, filter_valid_coordinates
from licentia.sources.scratch import materialize

_CELL_DEGREES = (0.016, 0.004, 0.001)
_MIN_VOTES = 4
_HOLDOUT_MODULUS = 5


def impute_wards(licenses: DataFrame) -> DataFrame:
    """Return each location with its ``known_ward``, if any, and the ward predicted from its coordinates alone.

    A fifth of the locations are flagged ``held_out`` and excluded from training so accuracy can be measured.
    """
    votes = (
        select_from_distinct_rows(
            filter_valid_coordinates(licenses),
            [*COORDINATE_COLUMNS, "ward", "license_id"],
        )
        .groupBy(*COORDINATE_COLUMNS, when(col("ward") > 0, col("ward")).alias("ward"))
        .agg(count("*").alias("votes"), F.min("license_id").alias("license_id"))
    )
    locations = materialize(
        votes.groupBy(*COORDINATE_COLUMNS).agg(
            most_frequent("ward", "votes").alias("known_ward"),
            (F.min("license_id") % _HOLDOUT_MODULUS == 0).alias("held_out"),
        ),
        "places",
    )
    training = (
        locations.filter(~col("held_out"))
        .select(*COORDINATE_COLUMNS, col("known_ward").alias("ward"))
        .dropna()
    )
    return predict_wards(training, locations)


def predict_wards(training: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``predicted_ward`` to distinct locations, using training locations with a known ``ward``.

    The initial prediction is the ward with the nearest median coordinates. It is overridden by a vote
    among training locations with the same grid cell and initial prediction, using the finest cell with
    enough votes. Predictions therefore follow the actual ward boundaries wherever there is data.
    """
    centres = training.groupBy("ward").agg(
        *(approx_percentile(axis, 0.5).alias(axis) for axis in COORDINATE_COLUMNS)
    )
    nearest = nearest_centre(
        union_by_name(training, locations), centres, COORDINATE_COLUMNS, "ward"
    )
    initial_predictions = materialize(
        nearest.withColumnRenamed("ward", "guess"), "guesses"
    )

    def assign_grid_cells(df: DataFrame) -> DataFrame:
        cells = (
            struct(
                lit(size).alias("size"),
                *(floor(col(axis) / size).alias(axis) for axis in COORDINATE_COLUMNS)
            )
            for size in _CELL_DEGREES
        )
        return df.join(
            initial_predictions, list(COORDINATE_COLUMNS), "left"
        ).withColumn("cell", explode(array(*cells)))

    cell_predictions = (
        assign_grid_cells(training)
        .groupBy("cell", "guess", "ward")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= _MIN_VOTES)
        .groupBy("cell", "guess")
        .agg(most_frequent("ward", "votes").alias("verdict"))
    )
    finest_cell_ward = min_by(
        "verdict", when(col("verdict").isNotNull(), col("cell.size"))
    )
    return (
        skew_join(
            assign_grid_cells(locations), cell_predictions, ["cell", "guess"], "left"
        )
        .groupBy(locations.columns)
        .agg(coalesce(finest_cell_ward, F.min("guess")).alias("predicted_ward"))
    )
