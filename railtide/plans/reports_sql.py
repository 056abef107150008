"""DuckDB reference queries for the exact (non-approximate) reports."""

from railtide.plans.shared_sql import (
    COMPLETE_COUNTS,
    IS_PEAK,
    COUNTS_WITH_VALID_KEYS,
    USABLE_COUNTS,
    pair_distances,
    build_dense_panel,
    with_lags,
    with_line,
    with_next_holiday,
    with_states,
)

DEMAND_VS_RECENT = f"""
SELECT origin, destination, hour, date, total, roll7_mean_od,
       total / nullif(roll7_mean_od, 0) AS ratio_to_mean,
       lag(total, 1, 0) OVER (PARTITION BY origin, destination ORDER BY date, hour)
           AS previous_total,
       total - previous_total AS change
FROM {build_dense_panel(COUNTS_WITH_VALID_KEYS)} WHERE present
"""

DEMAND_ANOMALIES = f"""
SELECT origin, destination, hour, date, total, roll7_mean_od,
       (total - roll7_mean_od) / nullif(weekly_pattern_std, 0) AS z
FROM {build_dense_panel(COMPLETE_COUNTS)} WHERE nth > 7 AND abs(z) > 3
"""

BASELINE_ACCURACY = f"""
WITH predicted AS (
    SELECT hour, ridership, lag1_ridership AS lag1, lag24_ridership AS lag24, roll7_mean_od AS roll7
    FROM {with_lags(COMPLETE_COUNTS)}
    JOIN {build_dense_panel(COMPLETE_COUNTS)} USING (origin, destination, hour, date))
SELECT method, hour, count(*) AS count_rows, avg(prediction - ridership) AS bias,
       avg(abs(prediction - ridership)) AS mae, sqrt(avg(pow(prediction - ridership, 2))) AS rmse
FROM predicted UNPIVOT (prediction FOR method IN (lag1, lag24, roll7)) GROUP BY ALL
"""

HOLIDAY_EFFECT = f"""
WITH coded AS {with_next_holiday(COMPLETE_COUNTS)}
SELECT origin, holiday_window, sum(ridership)::BIGINT AS passengers, window_dates,
       sum(ridership) / window_dates AS daily_mean
FROM coded JOIN (SELECT holiday_window, count(DISTINCT date) AS window_dates FROM coded GROUP BY 1)
     USING (holiday_window)
GROUP BY origin, holiday_window, window_dates
"""

LINE_PEAK_DEMAND = f"""
SELECT line, date_trunc('month', date)::DATE AS month_start, {IS_PEAK} AS is_peak,
       sum(ridership)::BIGINT AS passengers, sum(ridership * km) AS passenger_km
FROM {with_line(USABLE_COUNTS)} JOIN {pair_distances("ridership")} USING (origin, destination)
GROUP BY ALL
"""

STATE_FLOW_MATRIX = f"""
SELECT *, passengers / nullif(sum(passengers) OVER (PARTITION BY origin_state), 0) AS origin_share
FROM (SELECT coalesce(origin_state, 'unknown') AS origin_state,
             coalesce(destination_state, 'unknown') AS destination_state,
             sum(ridership)::BIGINT AS passengers, count(DISTINCT (origin, destination)) AS pairs
      FROM {with_states(COMPLETE_COUNTS)} GROUP BY 1, 2)
"""

TOP_DESTINATIONS = f"""
WITH hours AS (SELECT origin, destination, hour, sum(ridership) AS total
               FROM {COMPLETE_COUNTS} GROUP BY ALL),
pairs AS (SELECT origin, destination, sum(total)::BIGINT AS passengers,
                 first(hour ORDER BY total DESC, hour) AS busiest_hour FROM hours GROUP BY ALL)
SELECT origin,
       (row_number() OVER (PARTITION BY origin ORDER BY passengers DESC, destination))::INT
           AS position,
       destination, passengers,
       passengers / nullif(sum(passengers) OVER (PARTITION BY origin), 0) AS origin_share,
       busiest_hour
FROM pairs QUALIFY position <= 3
"""

PASSENGER_COUNT = f"""
SELECT *, round_even(estimate, 0)::BIGINT AS rounded, trunc(estimate)::BIGINT AS truncated
FROM (SELECT origin, destination, hour, avg(ridership) AS estimate
      FROM {COMPLETE_COUNTS} GROUP BY ALL)
"""
