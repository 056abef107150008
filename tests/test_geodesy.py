import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import sqrt

from railtide.functions import geodesy
from tests.support import make_df

COORDINATE_COLUMNS = ("lat1", "lon1", "lat2", "lon2")
SCHEMA = ", ".join(f"{name} double" for name in COORDINATE_COLUMNS)


def compute_distances(spark, point_pairs):
    df = make_df(spark, [tuple(map(float, pair)) for pair in point_pairs], SCHEMA)
    return [
        km for (km,) in df.select(geodesy.geodesic_km(*COORDINATE_COLUMNS)).collect()
    ]


def dms_to_degrees(degrees, minutes, seconds):
    return degrees + minutes / 60 + seconds / 3600


def integrate_geodesic(lat, azimuth, arc):
    """Numerically integrate a geodesic and return its end latitude, longitude and length in km."""
    f = geodesy.FLATTENING
    beta = math.atan((1 - f) * math.tan(math.radians(lat)))
    sin_alpha = math.sin(azimuth) * math.cos(beta)
    cos_alpha = math.sqrt(1 - sin_alpha**2)
    start = math.atan2(math.sin(beta), math.cos(azimuth) * math.cos(beta))
    end = start + arc
    nodes, weights = np.polynomial.legendre.leggauss(40)
    sigma = start + (nodes + 1) * arc / 2
    length_integrand = np.sqrt(
        1 + (1 / (1 - f) ** 2 - 1) * (cos_alpha * np.sin(sigma)) ** 2
    )
    length = geodesy.POLAR_RADIUS_KM * (weights @ length_integrand) * arc / 2
    lon_correction = (
        f
        * sin_alpha
        * (weights @ ((2 - f) / (1 + (1 - f) * length_integrand)))
        * arc
        / 2
    )
    omega1, omega2 = (
        math.atan2(sin_alpha * math.sin(s), math.cos(s)) for s in (start, end)
    )
    lat2 = math.atan(math.tan(math.asin(cos_alpha * math.sin(end))) / (1 - f))
    return math.degrees(lat2), math.degrees(omega2 - omega1 - lon_correction), length


def test_known_distances(spark):
    flinders_peak = (
        -dms_to_degrees(37, 57, 3.72030),
        dms_to_degrees(144, 25, 29.52440),
    )
    buninyong = (-dms_to_degrees(37, 39, 10.15610), dms_to_degrees(143, 55, 35.38390))
    expected = {
        (*flinders_peak, *buninyong): 54.972271,
        (0, 0, 0, 1): 111.319491,
        (0, 179.5, 0, -179.5): 111.319491,
        (0, 0, 1, 0): 110.574389,
        (3, 101.5, 3.1, 101.5): 11.057742,
        (90, 0, -90, 0): 20003.931459,
        (0, 0, 0, 180): 20003.931459,
        (25, 10, -25, -170): 20003.931459,
        # The nearly antipodal example in Karney, "Algorithms for geodesics" (2013).
        (-30, 0, 29.9, 179.8): 19989.832828,
    }
    assert compute_distances(spark, expected) == pytest.approx(
        list(expected.values()), abs=2e-6
    )


def test_distance_matches_numerical_integration_at_all_scales(spark):
    rng = random.Random(1)
    arcs = [10 ** rng.uniform(-7, 0.49) for _ in range(300)]
    arcs += [math.pi - 10 ** rng.uniform(-12, 0.3) for _ in range(300)]
    point_pairs, expected = [], []
    for arc in arcs:
        lat = rng.choice([0, rng.uniform(-89.9, 89.9), rng.uniform(-89.9, 89.9)])
        lat2, lon2, length = integrate_geodesic(
            lat, rng.uniform(-math.pi, math.pi), arc
        )
        point_pairs.append((lat, 0, lat2, lon2))
        expected.append(length)
    actual = compute_distances(spark, point_pairs)
    assert actual == pytest.approx(expected, abs=1e-6)
    assert (
        compute_distances(spark, [(*pair[2:], *pair[:2]) for pair in point_pairs])
        == actual
    )


def test_distance_is_zero_for_identical_points_and_propagates_nulls(spark):
    assert compute_distances(
        spark, [(3, 101.5, 3, 101.5), (0, 0, 0, 0), (-90, 7, -90, 7)]
    ) == [0, 0, 0]
    df = make_df(spark, [(None, 1.0, 2.0, 3.0), (1.0, 1.0, 2.0, None)], SCHEMA)
    assert df.select(geodesy.geodesic_km(*COORDINATE_COLUMNS)).collect() == [
        (None,),
        (None,),
    ]


def test_distance_is_within_chord_based_bounds(spark):
    rng = random.Random(2)
    point_pairs = []
    for _ in range(500):
        lat = rng.uniform(-90, 90)
        lon = rng.uniform(-180, 180)
        max_offset = 10 ** rng.uniform(-4, 2.5)
        lat2 = max(-90.0, min(90.0, lat + rng.uniform(-max_offset, max_offset)))
        point_pairs.append((lat, lon, lat2, lon + rng.uniform(-max_offset, max_offset)))
        point_pairs.append((lat, lon, -lat2, lon + 180))
    a = geodesy.to_ecef("lat1", "lon1")
    b = geodesy.to_ecef("lat2", "lon2")
    chord = sqrt(sum((a[axis] - b[axis]) ** 2 for axis in a))
    bounds = make_df(spark, point_pairs, SCHEMA).select(
        geodesy.geodesic_lower_bound(chord),
        geodesy.geodesic_km(*COORDINATE_COLUMNS),
        geodesy.geodesic_upper_bound(chord),
    )
    assert all(lower <= km <= upper for lower, km, upper in bounds.collect())


def test_bearings_for_cardinal_directions(spark):
    expected = {
        (1, 0): (0, 1),
        (0, 1): (1, 0),
        (-1, 0): (0, -1),
        (0, -1): (-1, 0),
        (0, 0): (0, 1),
    }
    df = make_df(spark, [(0.0, 0.0, *map(float, end)) for end in expected], SCHEMA)
    assert df.select(*geodesy.bearing(*COORDINATE_COLUMNS).values()).collect() == list(
        expected.values()
    )
