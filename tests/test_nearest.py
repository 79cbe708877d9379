"""Test nearest-competitor distances against brute-force pairwise haversine distances."""

import math
from random import Random

import pytest

from licentia.functions.geo import EARTH_RADIUS_M
from licentia.operators.nearest import with_nearest_competitor_distance
from tests.support import create_df


def haversine_distance(point_a: tuple, point_b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def make_edge_case_sites() -> set[tuple]:
    """Generate sites covering varied densities, a single-owner cluster, shared coordinates, the antimeridian and a pole."""
    rng = Random(5)

    def make_cluster(
        lat: float,
        lon: float,
        spread: float,
        count: int,
        num_owners: int,
        kinds: str = "ab",
    ):
        for _ in range(count):
            position = (
                lat + rng.uniform(-spread, spread),
                lon + rng.uniform(-spread, spread),
            )
            yield (str(rng.randrange(num_owners)), rng.choice(kinds), *position)

    return {
        *make_cluster(38.2, -101.4, 0.03, 150, num_owners=50),
        *make_cluster(38.2, -101.4, 0.0005, 200, num_owners=50),
        *make_cluster(38.2, -101.4, 0.000002, 100, num_owners=3),
        *make_cluster(38.3, -101.3, 0.001, 150, num_owners=1),
        *make_cluster(38.3, -101.296, 0.0001, 2, num_owners=9, kinds="a"),
        *make_cluster(38.21, -101.41, 0.0, 20, num_owners=5),
        ("1", "a", 10.0, 179.9999),
        ("2", "a", 10.0, -179.9999),
        ("1", "a", 89.9999, 0.0),
        ("2", "a", 89.9999, 180.0),
        ("1", "a", -20.0, 20.0),
    }


@pytest.mark.parametrize("crowd", [8, 256])
def test_distances_are_exact_at_any_density(spark, crowd):
    sites = make_edge_case_sites()
    sites_df = create_df(
        spark, "owner string, kind string, latitude double, longitude double", *sites
    )
    result = with_nearest_competitor_distance(
        sites_df, "kind", "owner", 500.0, crowd
    ).collect()
    assert len(result) == len(sites)
    for owner, kind, *position, distance in result:
        competitor_distances = (
            haversine_distance(position, other[2:])
            for other in sites
            if other[1] == kind and other[0] != owner
        )
        nearest = min(
            (distance_m for distance_m in competitor_distances if distance_m <= 500),
            default=None,
        )
        assert distance == (
            None if nearest is None else pytest.approx(nearest, abs=1e-6)
        )
