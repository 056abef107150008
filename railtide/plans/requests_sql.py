"""DuckDB reference queries for the request jobs."""

from railtide.plans.shared_sql import (
    BOTH_STATIONS_KNOWN,
    HISTORY_THROUGH_CUTOFF,
    CUTOFF,
    RECENCY_RANK,
    EVENT_TIME,
    USABLE_COUNTS,
    build_dense_panel,
)

VALIDATE_REQUESTS = f"""
SELECT *, CASE WHEN coalesce(origin, '') = '' OR coalesce(destination, '') = ''
                    OR date IS NULL OR hour IS NULL THEN 'missing_field'
               WHEN hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
               WHEN date <= {CUTOFF} THEN 'too_early'
               WHEN NOT {BOTH_STATIONS_KNOWN} THEN 'unknown_station' END AS reject_reason
FROM trip_requests
"""

EXPAND_SERIES_REQUESTS = f"""
WITH offered AS (SELECT origin AS station FROM {HISTORY_THROUGH_CUTOFF} WHERE origin IS NOT NULL),
checked AS (
    SELECT *, CASE WHEN origin IS NULL OR destination IS NULL OR end_date IS NULL OR hour IS NULL
                       THEN 'missing_field'
                   WHEN hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
                   WHEN end_date <= {CUTOFF} THEN 'too_early'
                   WHEN end_date > {CUTOFF} + 14 THEN 'too_late'
                   WHEN NOT {BOTH_STATIONS_KNOWN} THEN 'unknown_station'
                   WHEN origin NOT IN (FROM offered) OR destination NOT IN (FROM offered)
                       THEN 'no_history' END AS reject_reason
    FROM series_requests)
SELECT request_id, n::INT AS step, origin, destination, hour, {CUTOFF} + n::INT AS date,
       reject_reason
FROM checked, range(1, 15) days(n) WHERE reject_reason IS NULL AND {CUTOFF} + n::INT <= end_date
UNION ALL
SELECT request_id, 0, origin, destination, hour, NULL, reject_reason
FROM checked WHERE reject_reason IS NOT NULL
"""

BUILD_REQUESTS = f"""
SELECT origin, destination, {CUTOFF} + n::INT AS date, h::INT AS hour
FROM (SELECT DISTINCT origin, destination FROM ridership WHERE {BOTH_STATIONS_KNOWN}),
     range(1, 8) days(n), range(24) hours(h)
"""

FILTER_PAIR = f"""
SELECT * FROM {HISTORY_THROUGH_CUTOFF} h
WHERE EXISTS (FROM series_requests s WHERE s.origin = h.origin AND s.destination = h.destination)
"""

REQUEST_FEATURES = f"""
WITH past AS (SELECT * FROM {USABLE_COUNTS} WHERE date <= {CUTOFF}),
tails AS (
    SELECT origin, destination, max(ts) AS last_ts, max(ridership) FILTER (recency = 1) AS lag1,
           max(ridership) FILTER (recency = 24) AS lag24
    FROM (SELECT *, {EVENT_TIME} AS ts, {RECENCY_RANK} AS recency FROM past) GROUP BY ALL),
shares AS (SELECT origin || '_' || destination AS pair,
                  count(*) / (SELECT count(*) FROM past) AS share FROM past GROUP BY 1),
days AS {build_dense_panel("past")},
series AS (SELECT origin, destination, hour, avg(total) FILTER (back <= 7) AS recent,
                  stddev_pop(total) AS std FROM days GROUP BY ALL),
leaving AS (SELECT DISTINCT origin, hour, avg_ridership_origin_hour AS average FROM days)
SELECT request_id, coalesce(date_diff('hour', last_ts, {EVENT_TIME}), 0)::DOUBLE AS time_diff_hours,
       coalesce(lag1, 0)::DOUBLE AS lag1_ridership, coalesce(lag24, 0)::DOUBLE AS lag24_ridership,
       coalesce(share, 0) AS pair_freq, coalesce(recent, 0) AS roll7_mean_od,
       coalesce(std, 0) AS weekly_pattern_std, coalesce(average, 0) AS avg_ridership_origin_hour
FROM trip_requests
LEFT JOIN tails USING (origin, destination) LEFT JOIN series USING (origin, destination, hour)
LEFT JOIN leaving USING (origin, hour) LEFT JOIN shares ON pair = origin || '_' || destination
WHERE date > {CUTOFF} AND hour BETWEEN 0 AND 23 AND {BOTH_STATIONS_KNOWN}
"""
