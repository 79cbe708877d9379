"""Tests for nearest-centre lookup against brute-force search."""

import math
from collections import Counter
from random import Random

from licentia.operators.centres import nearest_centre
from tests.support import to_multiset, create_df


def test_matches_brute_force_for_clustered_distant_and_tied_centres(spark):
    rng = Random(1)

    def sample_points(count: int, stddev: float) -> list[tuple[float, float]]:
        return [
            (round(rng.gauss(38, stddev), 8), round(rng.gauss(-101, stddev), 8))
            for _ in range(count)
        ]

    centres = [
        *sample_points(300, 0.001),
        *sample_points(100, 1),
        (-80.0, 170.0),
        (0.0, 1.0),
        (0.0, 1.0),
        (0.0, -1.0),
    ]
    points = [
        *sample_points(200, 0.001),
        *sample_points(200, 30),
        (0.0, 0.0),
        (0.0, 0.0),
        *centres[-4:],
    ]
    nearest_df = nearest_centre(
        create_df(spark, "x double, y double", *points),
        create_df(
            spark,
            "name int, x double, y double",
            *((centre_id, *coords) for centre_id, coords in enumerate(centres))
        ),
        ["x", "y"],
        "name",
    )
    assert to_multiset(nearest_df) == Counter(
        (
            *point,
            min(
                range(len(centres)),
                key=lambda centre_id: math.dist(point, centres[centre_id]),
            ),
        )
        for point in set(points)
    )
