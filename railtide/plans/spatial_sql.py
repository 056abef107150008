"""DuckDB reference queries for the spatial jobs."""

from railtide.plans.shared_sql import (
    snap_to_zero,
    pair_distances,
    pairs_with_coordinates,
    with_distance_km,
)

_STATION_PAIRS = with_distance_km("""(
    SELECT a.stop_name AS station, b.stop_name AS other, a.stop_lat AS lat1, a.stop_lon AS lon1,
           b.stop_lat AS lat2, b.stop_lon AS lon2 FROM stations a, stations b)""")

_STATIONS_AND_CENTER = with_distance_km("""(
    SELECT stop_name AS station, stop_lat AS lat1, stop_lon AS lon1, lat2, lon2
    FROM stations, (SELECT avg(stop_lat) AS lat2, avg(stop_lon) AS lon2 FROM stations
                    WHERE stop_name IN (FROM central_stations)))""")

PAIR_DISTANCE = f"""
SELECT origin, destination, km AS straight_line_distance_km,
       km / 120 * 60 AS trip_duration_estimate_min
FROM {pair_distances("ridership")}
"""

TRIP_BEARING = f"""
SELECT origin, destination, {snap_to_zero("sin(angle)")} AS bearing_sin,
       {snap_to_zero("cos(angle)")} AS bearing_cos
FROM (SELECT *, if(lat1 = lat2 AND lon1 = lon2, 0, atan2(
                 sin(radians(lon2 - lon1)) * cos(radians(lat2)),
                 cos(radians(lat1)) * sin(radians(lat2))
                 - sin(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon2 - lon1)))) AS angle
      FROM {pairs_with_coordinates("ridership")})
"""

DISTANCE_TO_CENTER = f"SELECT station, km AS dist_center_km FROM {_STATIONS_AND_CENTER}"

NEAREST_INTERCHANGE = f"""
SELECT station,
       min(km) FILTER (other IN (SELECT c.station FROM station_connections c))
           AS dist_to_interchange_km
FROM {_STATION_PAIRS} GROUP BY station
"""

STATION_DENSITY = f"""
SELECT station, count(*) FILTER (other <> station AND km <= 5) AS station_density
FROM {_STATION_PAIRS} GROUP BY station
"""
