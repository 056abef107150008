"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries are deliberately brute force, so that tests can compare the jobs against an
implementation that shares none of their optimizations. Spark never runs them.
"""

CUTOFF = "DATE '2025-05-12'"

_HAS_KEY = """origin IS NOT NULL AND destination IS NOT NULL
    AND date IS NOT NULL AND hour IS NOT NULL"""

BOTH_STATIONS_KNOWN = """(origin IN (SELECT stop_name FROM stations)
    AND destination IN (SELECT stop_name FROM stations))"""

COUNTS_WITH_VALID_KEYS = f"(SELECT * FROM ridership WHERE {_HAS_KEY})"
COMPLETE_COUNTS = (
    f"(SELECT * FROM {COUNTS_WITH_VALID_KEYS} WHERE ridership IS NOT NULL)"
)
USABLE_COUNTS = f"(SELECT * FROM {COMPLETE_COUNTS} WHERE {BOTH_STATIONS_KNOWN})"

HISTORY_DAYS = "(SELECT * REPLACE (date::DATE AS date) FROM ridership_history)"
HISTORY_WITH_VALID_KEYS = f"(SELECT * FROM {HISTORY_DAYS} WHERE {_HAS_KEY})"
HISTORY_THROUGH_CUTOFF = f"(SELECT * FROM {HISTORY_DAYS} WHERE date <= {CUTOFF})"
COMPLETE_HISTORY_THROUGH_CUTOFF = f"(SELECT * FROM {HISTORY_THROUGH_CUTOFF} WHERE {_HAS_KEY} AND ridership IS NOT NULL)"

EVENT_TIME = "(date::TIMESTAMP + to_hours(hour))"
IS_PEAK = "(isodow(date) <= 5 AND hour IN (7, 8, 9, 17, 18, 19))"
PAIR_WINDOW = f"(PARTITION BY origin, destination ORDER BY {EVENT_TIME}, row_id)"
RECENCY_RANK = f"row_number() OVER (PARTITION BY origin, destination ORDER BY {EVENT_TIME} DESC, row_id DESC)"

TYPED_FEED = r"""(
    SELECT record_id, received_at, origin, destination,
           CASE WHEN regexp_full_match(trim(date, ' '), '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?')
                 AND trim(date, ' ') NOT LIKE '0000%'
                THEN try_cast(left(trim(date, ' '), 10) AS DATE) END AS date,
           CASE WHEN regexp_full_match(hour, ' *[0-9]{1,9} *') AND try_cast(hour AS INT) <= 23
                THEN try_cast(hour AS INT) END AS hour,
           CASE WHEN regexp_full_match(ridership, ' *[0-9]{1,9} *')
                THEN try_cast(ridership AS BIGINT) END AS ridership
    FROM (SELECT DISTINCT * FROM ridership_feed))"""
ACCEPTED_FEED = (
    f"(SELECT * FROM {TYPED_FEED} WHERE {_HAS_KEY} AND ridership IS NOT NULL)"
)
LATEST_FEED = f"""(
    SELECT *, count(*) OVER (PARTITION BY origin, destination, date, hour) AS versions
    FROM {ACCEPTED_FEED}
    QUALIFY row_number() OVER (PARTITION BY origin, destination, date, hour
                               ORDER BY received_at DESC, record_id DESC) = 1)"""

LINE_STOPS = """(
    SELECT line_order, line_id, place, stop.name AS station, stop.state AS state
    FROM (SELECT line_order, line_id, unnest(stations) AS stop,
                 generate_subscripts(stations, 1) AS place FROM rail_lines)
    WHERE stop.name IS NOT NULL)"""
STATES = f"""(
    SELECT station, state FROM {LINE_STOPS}
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY line_order DESC, place DESC) = 1)"""


def with_states(relation: str) -> str:
    return f"""(
    SELECT r.*, o.state AS origin_state, d.state AS destination_state
    FROM {relation} r LEFT JOIN {STATES} o ON o.station = r.origin
                  LEFT JOIN {STATES} d ON d.station = r.destination)"""


def with_interchanges(relation: str) -> str:
    connection_flags = ", ".join(
        f"coalesce(list_contains({endpoint[0]}.connections, '{mode}'), false) AS {endpoint}_conn_{mode}"
        for mode in ("bus", "ferry", "metro", "tram")
        for endpoint in ("orig", "dest")
    )
    return f"""(
    SELECT r.*, o.station IS NOT NULL AS origin_is_interch,
           d.station IS NOT NULL AS dest_is_interch,
           coalesce(o.interchange_type, 'none') AS origin_interch_type,
           coalesce(d.interchange_type, 'none') AS dest_interch_type, {connection_flags}
    FROM {relation} r LEFT JOIN station_connections o ON o.station = r.origin
                  LEFT JOIN station_connections d ON d.station = r.destination)"""


def with_interactions(relation: str) -> str:
    return f"""(
    SELECT *, coalesce(origin_state = destination_state, false)::INT AS same_state,
           (origin_is_interch AND dest_is_interch)::INT AS both_interch,
           (is_origin_central AND is_dest_central)::INT AS same_corridor
    FROM (SELECT *, coalesce(origin IN (FROM central_stations), false) AS is_origin_central,
                 coalesce(destination IN (FROM central_stations), false) AS is_dest_central
          FROM {with_interchanges(with_states(relation))}))"""


def with_line(relation: str) -> str:
    return f"""(
    SELECT r.*, coalesce(s.line_id, CASE WHEN r.origin IN (SELECT station FROM {LINE_STOPS})
                                          AND r.destination IN (SELECT station FROM {LINE_STOPS})
                                         THEN 'transfer' ELSE 'unknown' END) AS line
    FROM {relation} r
    LEFT JOIN (SELECT a.station AS origin, b.station AS destination,
                      arg_min(a.line_id, a.line_order) AS line_id
               FROM {LINE_STOPS} a JOIN {LINE_STOPS} b USING (line_order) GROUP BY ALL) s
      ON s.origin = r.origin AND s.destination = r.destination)"""


def with_holidays(relation: str) -> str:
    """Add holiday flags. ``relation`` must have ``origin_state`` and ``destination_state``."""
    return f"""(
    SELECT *, orig_holiday OR dest_holiday AS any_holiday,
           orig_holiday OR dest_holiday AS is_holiday
    FROM (SELECT r.*,
                 EXISTS (FROM holidays h WHERE h.date = r.date
                         AND (h.state IS NULL OR h.state = r.origin_state)) AS orig_holiday,
                 EXISTS (FROM holidays h WHERE h.date = r.date
                         AND (h.state IS NULL OR h.state = r.destination_state)) AS dest_holiday
          FROM {relation} r))"""


def with_next_holiday(relation: str, calendar: str = "holidays") -> str:
    return f"""(
    SELECT r.*, h.date AS next_hol, coalesce(h.date - r.date, 999)::INT AS days_to_next_holiday,
           CASE WHEN days_to_next_holiday = 0 THEN 2 WHEN days_to_next_holiday = 1 THEN 3
                WHEN days_to_next_holiday <= 3 THEN 4 WHEN days_to_next_holiday <= 999 THEN 5
                ELSE -1 END AS holiday_window
    FROM {relation} r ASOF LEFT JOIN (SELECT DISTINCT date FROM {calendar}) h ON h.date >= r.date)"""


def with_distance_km(relation: str) -> str:
    """Add the distance ``km`` from ``lat1, lon1, lat2, lon2`` using Vincenty's inverse formula."""
    relation = f"""(SELECT *, 1 / 298.257223563::DOUBLE AS f,
        atan((1 - f) * tan(radians(lat1))) AS u1, atan((1 - f) * tan(radians(lat2))) AS u2,
        radians(lon2 - lon1) AS lam0 FROM {relation})"""
    for n in range(8):
        relation = f"""(SELECT *,
        sqrt(pow(cos(u2) * sin(lam{n}), 2)
             + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam{n}), 2)) AS ss{n},
        sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam{n}) AS cs{n},
        coalesce(cos(u1) * cos(u2) * sin(lam{n}) / nullif(ss{n}, 0), 0) AS sa{n} FROM {relation})"""
        relation = f"""(SELECT *, 1 - sa{n} * sa{n} AS ca{n},
        coalesce(cs{n} - 2 * sin(u1) * sin(u2) / nullif(ca{n}, 0), 0) AS m{n},
        f / 16 * ca{n} * (4 + f * (4 - 3 * ca{n})) AS c{n},
        lam0 + (1 - c{n}) * f * sa{n} * (atan2(ss{n}, cs{n})
            + c{n} * ss{n} * (m{n} + c{n} * cs{n} * (2 * m{n} * m{n} - 1))) AS lam{n + 1}
        FROM {relation})"""
    return f"""(SELECT *, ca7 * (1 / pow(1 - f, 2) - 1) AS uu,
        1 + uu / 16384 * (4096 + uu * (-768 + uu * (320 - 175 * uu))) AS big_a,
        uu / 1024 * (256 + uu * (-128 + uu * (74 - 47 * uu))) AS big_b,
        6378.137 * (1 - f) * big_a * (atan2(ss7, cs7) - big_b * ss7 * (m7 + big_b / 4 * (
            cs7 * (2 * m7 * m7 - 1)
            - big_b / 6 * m7 * (4 * ss7 * ss7 - 3) * (4 * m7 * m7 - 3)))) AS km
        FROM {relation})"""


def pairs_with_coordinates(relation: str) -> str:
    return f"""(
    SELECT origin, destination, o.stop_lat AS lat1, o.stop_lon AS lon1,
           d.stop_lat AS lat2, d.stop_lon AS lon2
    FROM (SELECT DISTINCT origin, destination FROM {relation})
    JOIN stations o ON o.stop_name = origin JOIN stations d ON d.stop_name = destination)"""


def pair_distances(relation: str) -> str:
    return f"(SELECT origin, destination, km FROM {with_distance_km(pairs_with_coordinates(relation))})"


def build_dense_panel(relation: str) -> str:
    """Zero-fill every series in ``relation`` across all observed dates and add its statistics."""
    return f"""(
    WITH totals AS (SELECT origin, destination, hour, date,
                           coalesce(sum(ridership), 0)::BIGINT AS summed FROM {relation} GROUP BY ALL),
    dense AS (SELECT origin, destination, hour, date, coalesce(summed, 0) AS total,
                     summed IS NOT NULL AS present
              FROM (SELECT DISTINCT origin, destination, hour FROM totals)
              CROSS JOIN (SELECT DISTINCT date FROM totals)
              LEFT JOIN totals USING (origin, destination, hour, date))
    SELECT *, row_number() OVER (series ORDER BY date) AS nth,
           row_number() OVER (series ORDER BY date DESC) AS back,
           coalesce(avg(total) OVER (series ORDER BY date
                                     ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS roll7_mean_od,
           stddev_pop(total) OVER series AS weekly_pattern_std,
           sum(total) OVER (PARTITION BY origin, hour) / count(*) OVER series
               AS avg_ridership_origin_hour
    FROM dense WINDOW series AS (PARTITION BY origin, destination, hour))"""


def with_lags(relation: str) -> str:
    return f"""(
    SELECT *, row_number() OVER pair AS position,
           coalesce(date_diff('hour', lag({EVENT_TIME}) OVER pair, {EVENT_TIME}), 0)::DOUBLE AS time_diff_hours,
           time_diff_hours = 0 AS is_first_record,
           coalesce(lag(ridership) OVER pair, 0)::DOUBLE AS lag1_ridership,
           coalesce(lag(ridership, 24) OVER pair, 0)::DOUBLE AS lag24_ridership,
           ridership - lag24_ridership AS delta_vs_yday
    FROM {relation} WINDOW pair AS {PAIR_WINDOW})"""


def snap_to_zero(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"
