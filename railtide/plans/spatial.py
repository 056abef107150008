"""Jobs that compute distances and bearings between stations."""

from pyspark.sql import DataFrame, SparkSession

from railtide.defaults import DENSITY_RADIUS_KM, OD_PAIR_KEY, TRAIN_SPEED_KMH
from railtide.operators import spatial
from railtide.operators.counts import get_distinct_pairs
from railtide.operators.network import (
    geocode_known_trips,
    select_station_points,
    build_coordinate_lookup,
)
from railtide.sources.tables import Tables


def pair_distance(
    spark: SparkSession, data_dir: str, *, speed_kmh: float = TRAIN_SPEED_KMH
) -> DataFrame:
    """Compute the straight-line distance and estimated trip duration of each observed OD pair."""
    pairs_df = spatial.with_distance(_get_pair_coordinates(Tables(spark, data_dir)))
    return pairs_df.select(
        *OD_PAIR_KEY,
        "straight_line_distance_km",
        spatial.estimate_trip_minutes(speed_kmh)
    )


def trip_bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the bearing of each observed OD pair as its sine and cosine."""
    pairs_df = spatial.with_bearing(_get_pair_coordinates(Tables(spark, data_dir)))
    return pairs_df.select(*OD_PAIR_KEY, "bearing_sin", "bearing_cos")


def distance_to_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each station to the centroid of the central corridor."""
    tables = Tables(spark, data_dir)
    points_df = select_station_points(tables.stations)
    stations_df = spatial.with_center_distance(
        points_df, spatial.compute_centroid(points_df, tables.central)
    )
    return stations_df.select("station", "dist_center_km")


def nearest_interchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each station to its nearest interchange."""
    tables = Tables(spark, data_dir)
    points_df = select_station_points(tables.stations)
    stations_df = spatial.with_interchange_distance(points_df, tables.connections)
    return stations_df.select("station", "dist_to_interchange_km")


def station_density(
    spark: SparkSession, data_dir: str, *, radius_km: float = DENSITY_RADIUS_KM
) -> DataFrame:
    """Count the other stations within ``radius_km`` of each station."""
    stations_df = spatial.with_density(
        select_station_points(Tables(spark, data_dir).stations), radius_km
    )
    return stations_df.select("station", "station_density")


def _get_pair_coordinates(tables: Tables) -> DataFrame:
    return geocode_known_trips(
        get_distinct_pairs(tables.ridership), build_coordinate_lookup(tables.stations)
    )
