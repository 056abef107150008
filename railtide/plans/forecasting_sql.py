"""DuckDB reference queries for the forecasts that do not require a trained model."""

from railtide.plans.requests_sql import EXPAND_SERIES_REQUESTS
from railtide.plans.shared_sql import (
    COMPLETE_HISTORY_THROUGH_CUTOFF,
    CUTOFF,
    RECENCY_RANK,
    build_dense_panel,
)

RECURSIVE_MEAN_FORECAST = f"""
WITH RECURSIVE run AS (
    SELECT origin, destination, hour, 1 AS step, list(total::DOUBLE ORDER BY back) AS recent
    FROM {build_dense_panel(COMPLETE_HISTORY_THROUGH_CUTOFF)} WHERE back <= 7 GROUP BY origin, destination, hour
    UNION ALL
    SELECT origin, destination, hour, step + 1, list_prepend(list_avg(recent), recent)[1:7]
    FROM run WHERE step < 14)
SELECT origin, destination, hour, {CUTOFF} + step AS date, list_avg(recent) AS prediction FROM run
"""

RECURSIVE_LINEAR_FORECAST = f"""
WITH RECURSIVE days AS (SELECT * FROM ({EXPAND_SERIES_REQUESTS}) WHERE step > 0),
run AS (
    SELECT request_id, step, coalesce(ridership, 0)::DOUBLE * 0.5 + 1.75 AS direct,
           coalesce(ridership, 0)::DOUBLE * 0.5 + 1.75 AS prediction
    FROM days LEFT JOIN (SELECT origin, destination, ridership FROM {COMPLETE_HISTORY_THROUGH_CUTOFF}
                         QUALIFY {RECENCY_RANK} = 1) USING (origin, destination)
    WHERE step = 1
    UNION ALL
    SELECT request_id, step + 1, direct, prediction * 0.5 + 1.75 FROM run WHERE step < 14)
SELECT request_id, date, direct, prediction, trunc(prediction)::BIGINT AS predicted_ridership
FROM days JOIN run USING (request_id, step)
"""
