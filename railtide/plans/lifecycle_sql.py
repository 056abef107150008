"""DuckDB reference query for the point-in-time feature stage."""

from railtide.plans.shared_sql import (
    BOTH_STATIONS_KNOWN,
    HISTORY_WITH_VALID_KEYS,
    EVENT_TIME,
    USABLE_COUNTS,
)

POINT_IN_TIME_FEATURES = f"""
WITH counted AS (SELECT *, {EVENT_TIME} AS ts FROM {USABLE_COUNTS}),
asked AS (SELECT *, {EVENT_TIME} AS ts FROM {HISTORY_WITH_VALID_KEYS} WHERE {BOTH_STATIONS_KNOWN}),
earlier AS (
    SELECT a.row_id, date_diff('hour', c.ts, a.ts) AS gap, c.ridership,
           row_number() OVER (PARTITION BY a.row_id ORDER BY c.ts DESC, c.row_id DESC) AS recency
    FROM asked a JOIN counted c USING (origin, destination) WHERE c.ts < a.ts),
lags AS (SELECT row_id, min(gap) AS gap, max(ridership) FILTER (recency = 1) AS lag1,
                max(ridership) FILTER (recency = 24) AS lag24 FROM earlier GROUP BY row_id),
dates AS (SELECT date AS day, count(*) AS all_rows FROM counted GROUP BY ALL),
pairs AS (SELECT origin || '_' || destination AS pair, date AS day, count(*) AS pair_rows
          FROM counted GROUP BY ALL),
series AS (SELECT origin, destination, hour, date AS day, sum(ridership) AS passengers
           FROM counted GROUP BY ALL),
origins AS (SELECT origin, hour, date AS day, sum(ridership) AS leaving FROM counted GROUP BY ALL),
days AS (
    SELECT row_id, all_rows, pair_rows, coalesce(passengers, 0) AS total, leaving,
           row_number() OVER (PARTITION BY row_id ORDER BY day DESC) AS back
    FROM (SELECT *, origin || '_' || destination AS pair FROM asked JOIN dates ON day < date)
    LEFT JOIN pairs USING (pair, day) LEFT JOIN series USING (origin, destination, hour, day)
    LEFT JOIN origins USING (origin, hour, day)),
known AS (SELECT row_id, count(*) AS dates, sum(pair_rows) / sum(all_rows) AS share,
                 avg(total) FILTER (back <= 7) AS recent, stddev_pop(total) AS std,
                 sum(leaving) / count(*) AS average FROM days GROUP BY row_id)
SELECT row_id, coalesce(dates, 0) AS known_dates, coalesce(gap, 0)::DOUBLE AS time_diff_hours,
       coalesce(lag1, 0)::DOUBLE AS lag1_ridership, coalesce(lag24, 0)::DOUBLE AS lag24_ridership,
       coalesce(share, 0) AS pair_freq, coalesce(recent, 0) AS roll7_mean_od,
       coalesce(std, 0) AS weekly_pattern_std, coalesce(average, 0) AS avg_ridership_origin_hour
FROM asked LEFT JOIN lags USING (row_id) LEFT JOIN known USING (row_id)
"""
