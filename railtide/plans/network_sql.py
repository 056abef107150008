"""DuckDB reference queries for the network jobs."""

from railtide.plans.shared_sql import (
    IS_PEAK,
    COUNTS_WITH_VALID_KEYS,
    LINE_STOPS,
    STATES,
    with_interactions,
    with_interchanges,
    with_line,
    with_states,
)

STATION_DIMENSION = f"""
SELECT stop_name AS station, stop_lat AS lat, stop_lon AS lon, s.state,
       (SELECT count(DISTINCT line_order) FROM {LINE_STOPS} m WHERE m.station = stop_name)
           AS line_count,
       stop_name IN (FROM central_stations) AS is_central,
       c.station IS NOT NULL AS is_interchange,
       coalesce(c.interchange_type, 'none') AS interchange_type
FROM stations LEFT JOIN {STATES} s ON s.station = stop_name
              LEFT JOIN station_connections c ON c.station = stop_name
"""

STATION_LINE_INDEX = f"""
SELECT station, list(line_id ORDER BY line_order, place) AS line_ids,
       last(state ORDER BY line_order, place) AS state
FROM {LINE_STOPS} GROUP BY station
"""

STATION_COORDINATES = """
SELECT row_id, o.stop_lat AS origin_lat, o.stop_lon AS origin_lon,
       d.stop_lat AS destination_lat, d.stop_lon AS destination_lon,
       o.stop_id IS NULL OR d.stop_id IS NULL AS unknown_station
FROM ridership LEFT JOIN stations o ON o.stop_name = origin
               LEFT JOIN stations d ON d.stop_name = destination
"""

STATION_STATES = (
    f"SELECT row_id, origin_state, destination_state FROM {with_states('ridership')}"
)

INTERCHANGE_LOOKUP = f"""
SELECT row_id, origin_is_interch, dest_is_interch, origin_interch_type, dest_interch_type
FROM {with_interchanges("ridership")}
"""

CONNECTION_FLAGS = (
    f"SELECT row_id, COLUMNS('_conn_') FROM {with_interchanges('ridership')}"
)

CENTRAL_FLAGS = f"""
SELECT row_id, is_origin_central, is_dest_central FROM {with_interactions("ridership")}
"""

INTERACTION_FLAGS = f"""
SELECT row_id, is_origin_central, is_dest_central, same_state, both_interch, same_corridor
FROM {with_interactions("ridership")}
"""

PICK_LINE = f"""
SELECT DISTINCT origin, destination, line FROM {with_line("ridership")}
WHERE origin IS NOT NULL AND destination IS NOT NULL
"""

LINE_PEAK_CROSS = f"""
SELECT row_id, line, line || if({IS_PEAK}, '_True', '_False') AS line_peak_combo
FROM {with_line(COUNTS_WITH_VALID_KEYS)}
"""
