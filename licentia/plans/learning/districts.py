"""K-means clustering of business locations into commercial districts."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    lit,
    struct,
    transform,
)

from licentia.model import ACCOUNT
from licentia.plans.reports.places import COORDINATE_COLUMNS, filter_valid_coordinates
from licentia.sources.scratch import materialize

Centroid = tuple[float, float]

_SEED = 7
# In square degrees. Smaller improvements can come from floating-point error in the means alone.
_MIN_COST_IMPROVEMENT = 1e-20


def cluster_districts(
    licenses: DataFrame, max_clusters: int = 20, tolerance: float = 0.005
) -> DataFrame:
    """Return each location with its account count and the nearest of at most ``max_clusters`` centroids.

    The centroids have converged once another iteration would reduce the sum of squared distances
    by less than the fraction ``tolerance``.
    """
    locations = materialize(
        filter_valid_coordinates(licenses)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(count_distinct(ACCOUNT).alias("accounts")),
        "places",
    )
    centroids = [(0.0, 0.0)]
    if not locations.isEmpty():
        features = locations.select(
            array_to_vector(array(*COORDINATE_COLUMNS)).alias("features")
        )
        model = KMeans(k=max_clusters, maxIter=8, seed=_SEED).fit(features)
        centroids = _refine_centroids(
            locations,
            [tuple(centroid.tolist()) for centroid in model.clusterCenters()],
            tolerance,
        )
    return (
        locations.withColumn("nearest", _nearest_centroid(centroids))
        .select(*locations.columns, "nearest.*")
        .drop("squared")
    )


def _refine_centroids(
    locations: DataFrame, centroids: list[Centroid], tolerance: float
) -> list[Centroid]:
    """Run Lloyd's algorithm until convergence. Each iteration lowers the cost, so the loop terminates."""
    while True:
        cluster_stats = (
            locations.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.cluster")
            .agg(count("*"), F.sum("nearest.squared"), *map(avg, COORDINATE_COLUMNS))
            .collect()
        )
        cost = sum(cluster_cost for _, _, cluster_cost, *_ in cluster_stats)
        improvement = sum(
            size * math.dist(centroids[cluster_id], mean) ** 2
            for cluster_id, size, _, *mean in cluster_stats
        )
        if improvement <= tolerance * cost or improvement < _MIN_COST_IMPROVEMENT:
            return centroids
        centroids = [tuple(mean) for _, _, _, *mean in sorted(cluster_stats)]


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct with the nearest centroid's ``squared`` distance, ``cluster`` id and coordinates."""

    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        lat_diff = col("latitude") - centroid[0]
        lon_diff = col("longitude") - centroid[1]
        return struct(
            (lat_diff * lat_diff + lon_diff * lon_diff).alias("squared"),
            cluster_id.alias("cluster"),
            centroid[0].alias("centre_latitude"),
            centroid[1].alias("centre_longitude"),
        )

    return array_min(
        transform(lit([list(centroid) for centroid in centroids]), build_candidate)
    )
