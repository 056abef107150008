"""DuckDB reference queries for the final output of the ridership count streams."""

from railtide.plans.shared_sql import (
    HISTORY_DAYS,
    HISTORY_WITH_VALID_KEYS,
    RECENCY_RANK,
    EVENT_TIME,
)

STREAM_DAILY_TOTALS = f"""
SELECT origin, destination, hour, date, coalesce(sum(ridership), 0)::BIGINT AS total,
       count(*) AS source_rows
FROM {HISTORY_WITH_VALID_KEYS} GROUP BY ALL
"""

STREAM_ORIGIN_LOAD = f"""
SELECT origin, {EVENT_TIME} - to_hours(back) AS window_start, sum(ridership)::BIGINT AS passengers
FROM {HISTORY_DAYS}, range(3) hours(back)
WHERE origin IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL AND ridership IS NOT NULL
GROUP BY ALL
"""

STREAM_PAIR_LAGS = f"""
SELECT origin, destination, count(*) AS pair_rows, max({EVENT_TIME}) AS last_ts,
       (max(ridership) FILTER (recency = 1))::DOUBLE AS lag1_ridership,
       coalesce(max(ridership) FILTER (recency = 24), 0)::DOUBLE AS lag24_ridership
FROM (SELECT *, {RECENCY_RANK} AS recency FROM {HISTORY_WITH_VALID_KEYS} WHERE ridership IS NOT NULL) GROUP BY ALL
"""
