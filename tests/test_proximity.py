"""Test grid-based proximity searches against brute-force pairwise distances."""

import random

import pytest

from railtide.functions.geodesy import geodesic_km
from railtide.operators.proximity import count_within_radius, compute_nearest_distance
from tests.support import make_df

SCHEMA = "stop_id long, lat double, lon double"


@pytest.fixture(scope="module")
def points():
    rng = random.Random(3)

    def generate_cluster(num_points, lat, lon, lat_spread, lon_spread):
        return [
            (
                lat + rng.uniform(-1, 1) * lat_spread,
                lon + rng.uniform(-1, 1) * lon_spread,
            )
            for _ in range(num_points)
        ]

    coordinates = [
        *generate_cluster(160, 3, 101.5, 0.05, 0.05),
        *generate_cluster(90, 3.01, 101.52, 1e-4, 1e-4),
        *[(3.02, 101.49)] * 50,
        *generate_cluster(15, -17, 179.99, 0.03, 0.01),
        *generate_cluster(15, -17, -179.99, 0.03, 0.01),
        *generate_cluster(15, 89.97, 0, 0.03, 180),
        *generate_cluster(40, -90, 0, 0, 180),
        *generate_cluster(30, 0, 0, 80, 180),
        # Boundary cases: 0.1 mm inside and outside a 5 km radius around (0, 0).
        (0.0, 0.0),
        (0.0, 0.0449157633),
        (0.0, -0.0449157651),
    ]
    return [(stop_id, *lat_lon) for stop_id, lat_lon in enumerate(coordinates)]


@pytest.fixture(scope="module")
def apart(spark, points):
    stations_df = make_df(spark, points, SCHEMA).repartition(8)
    pairs_df = stations_df.crossJoin(stations_df.toDF("other", "lat2", "lon2"))
    rows = pairs_df.select(
        "stop_id", "other", geodesic_km("lat", "lon", "lat2", "lon2")
    ).collect()
    return {(stop_id, other_id): distance_km for stop_id, other_id, distance_km in rows}


@pytest.mark.parametrize(("radius", "capacity"), [(5.0, 128), (5.0, 32), (0.01, 32)])
def test_neighbour_counts_match_brute_force(spark, points, apart, radius, capacity):
    stations_df = make_df(spark, points, SCHEMA)
    expected = {
        a: sum(apart[a, b] <= radius for b, _, _ in points) for a, _, _ in points
    }
    assert (
        dict(count_within_radius(stations_df, stations_df, radius, capacity).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("chosen", "capacity"),
    [(slice(0, None, 2), 128), (slice(0, None, 2), 32), (slice(0, 250, 2), 32)],
    ids=["world", "world_small_cells", "one_city"],
)
def test_nearest_distances_match_brute_force(spark, points, apart, chosen, capacity):
    targets = points[chosen]
    actual_df = compute_nearest_distance(
        make_df(spark, points, SCHEMA), make_df(spark, targets, SCHEMA), capacity
    )
    expected = {a: min(apart[a, b] for b, _, _ in targets) for a, _, _ in points}
    assert dict(actual_df.collect()) == pytest.approx(expected, abs=1e-8)


def test_nearest_distance_returns_no_rows_without_targets(spark, points):
    assert (
        compute_nearest_distance(
            make_df(spark, points, SCHEMA), make_df(spark, [], SCHEMA)
        ).count()
        == 0
    )
