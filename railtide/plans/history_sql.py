"""DuckDB reference queries for the history jobs."""

from railtide.plans.shared_sql import (
    COMPLETE_HISTORY_THROUGH_CUTOFF,
    COUNTS_WITH_VALID_KEYS,
    RECENCY_RANK,
    EVENT_TIME,
    build_dense_panel,
    with_lags,
)

_PANEL = build_dense_panel(COUNTS_WITH_VALID_KEYS)
_LAST_SEVEN_TOTALS = ", ".join(
    f"max(total) FILTER (back = {n}) AS back_{n}" for n in range(1, 8)
)

PAIR_FREQUENCY = """
SELECT origin || '_' || destination AS orig_dest_pair, count(*) AS pair_rows,
       count(*) / sum(count(*)) OVER () AS pair_freq
FROM ridership WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1
"""

DAILY_TOTALS = f"""
SELECT origin, destination, hour, date, coalesce(sum(ridership), 0)::BIGINT AS total
FROM {COUNTS_WITH_VALID_KEYS} GROUP BY ALL
"""

DENSE_PANEL = f"SELECT origin, destination, hour, date, total FROM {_PANEL}"

SERIES_STD = f"""
SELECT origin, destination, hour, stddev_pop(total) AS weekly_pattern_std FROM {_PANEL} GROUP BY ALL
"""

ORIGIN_HOUR_AVERAGE = (
    f"SELECT DISTINCT origin, hour, avg_ridership_origin_hour FROM {_PANEL}"
)

ROLLING_MEAN = (
    f"SELECT origin, destination, hour, date, roll7_mean_od FROM {_PANEL} WHERE present"
)

TIME_GAPS = f"""
SELECT row_id, origin, destination, position, time_diff_hours, is_first_record
FROM {with_lags(COUNTS_WITH_VALID_KEYS)}
"""

RIDERSHIP_LAGS = f"""
SELECT row_id, lag1_ridership, lag24_ridership, delta_vs_yday FROM {with_lags(COUNTS_WITH_VALID_KEYS)}
"""

ATTACH_STATISTICS = f"""
SELECT row_id, roll7_mean_od, weekly_pattern_std, avg_ridership_origin_hour
FROM {COUNTS_WITH_VALID_KEYS} JOIN {_PANEL} USING (origin, destination, hour, date)
"""

BUCKETED_HISTORY_FEATURES = f"""
SELECT * EXCLUDE (origin, destination)
FROM ({TIME_GAPS}) JOIN ({RIDERSHIP_LAGS}) USING (row_id) JOIN ({ATTACH_STATISTICS}) USING (row_id)
"""

CLOCK_LAGS = f"""
WITH totals AS (SELECT origin, destination, {EVENT_TIME} AS ts,
                       coalesce(sum(ridership), 0)::BIGINT AS total
                FROM {COUNTS_WITH_VALID_KEYS} GROUP BY ALL)
SELECT t.*, coalesce(h.total, 0) AS hour_before, coalesce(d.total, 0) AS day_before,
       coalesce(w.total, 0) AS week_before
FROM totals t
LEFT JOIN totals h
  ON h.origin = t.origin AND h.destination = t.destination AND h.ts = t.ts - to_hours(1)
LEFT JOIN totals d
  ON d.origin = t.origin AND d.destination = t.destination AND d.ts = t.ts - to_hours(24)
LEFT JOIN totals w
  ON w.origin = t.origin AND w.destination = t.destination AND w.ts = t.ts - to_hours(168)
"""

HISTORY_TAIL = f"""
SELECT origin, destination, ({RECENCY_RANK})::INT AS recency, row_id, {EVENT_TIME} AS ts, ridership
FROM {COMPLETE_HISTORY_THROUGH_CUTOFF} QUALIFY recency <= 24
"""

RECENT_DAILY_MATRIX = f"""
SELECT origin, destination, hour, {_LAST_SEVEN_TOTALS}
FROM {build_dense_panel(COMPLETE_HISTORY_THROUGH_CUTOFF)} GROUP BY ALL
"""
