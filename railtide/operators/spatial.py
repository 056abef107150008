"""Spatial features: station proximity and density, and trip distance, duration and bearing."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, lit

from railtide.defaults import DENSITY_RADIUS_KM, TRAIN_SPEED_KMH
from railtide.functions.geodesy import bearing, geodesic_km
from railtide.operators.network import COORDINATE_COLUMNS
from railtide.operators.proximity import count_within_radius, compute_nearest_distance


def with_distance(trips: DataFrame) -> DataFrame:
    """Add ``straight_line_distance_km``. This is expensive, so apply it to distinct pairs."""
    return trips.withColumn(
        "straight_line_distance_km", geodesic_km(*COORDINATE_COLUMNS)
    )


def estimate_trip_minutes(speed_kmh: float = TRAIN_SPEED_KMH) -> Column:
    """Estimate trip duration in minutes from the straight-line distance at a constant speed."""
    minutes = col("straight_line_distance_km") * (60 / speed_kmh)
    return minutes.alias("trip_duration_estimate_min")


def with_bearing(trips: DataFrame) -> DataFrame:
    return trips.withColumns(bearing(*COORDINATE_COLUMNS))


def compute_centroid(stations: DataFrame, central_stations: DataFrame) -> Row:
    """Return the mean ``lat`` and ``lon`` of the central stations, or nulls if there are none."""
    # Decimal sums are independent of row order, which keeps the centroid deterministic.
    means = (
        avg(col(name).cast("decimal(20, 14)")).alias(name) for name in ("lat", "lon")
    )
    return stations.join(central_stations, "station", "left_semi").agg(*means).first()


def with_center_distance(stations: DataFrame, centroid: Row) -> DataFrame:
    """Add ``dist_center_km``, the distance to the point returned by ``compute_centroid``."""
    center_columns = {
        f"center_{name}": lit(centroid[name]).cast("double") for name in ("lat", "lon")
    }
    distance = geodesic_km("lat", "lon", *center_columns)
    return stations.withColumns(center_columns).select(
        *stations.columns, distance.alias("dist_center_km")
    )


def with_interchange_distance(stations: DataFrame, connections: DataFrame) -> DataFrame:
    """Add ``dist_to_interchange_km``, the distance to the nearest interchange (null if none)."""
    nearest = compute_nearest_distance(
        stations, stations.join(connections, "station", "left_semi")
    )
    joined = stations.join(nearest, "stop_id", "left")
    return joined.withColumnRenamed("distance_km", "dist_to_interchange_km")


def with_density(
    stations: DataFrame, radius_km: float = DENSITY_RADIUS_KM
) -> DataFrame:
    """Add ``station_density``, the number of other stations within the radius."""
    neighbour_counts = count_within_radius(stations, stations, radius_km)
    density = neighbour_counts.select(
        "stop_id", (col("neighbours") - 1).alias("station_density")
    )
    return stations.join(density, "stop_id", "left")
