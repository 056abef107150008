"""DuckDB reference queries for the maintenance jobs."""

from railtide.plans.shared_sql import (
    COUNTS_WITH_VALID_KEYS,
    HISTORY_WITH_VALID_KEYS,
    LATEST_FEED,
    build_dense_panel,
)

UPSERT_HISTORY = f"""
SELECT origin, destination, date, hour, coalesce(f.ridership, h.stored) AS ridership,
       CASE WHEN h.stored IS NULL THEN 'inserted' WHEN f.ridership IS NULL THEN 'kept'
            ELSE 'replaced' END AS change
FROM (SELECT origin, destination, date, hour, coalesce(sum(ridership), 0)::BIGINT AS stored
      FROM {HISTORY_WITH_VALID_KEYS} GROUP BY ALL) h
FULL JOIN {LATEST_FEED} f USING (origin, destination, date, hour)
"""

REFRESH_ROLLING_MEANS = f"""
SELECT origin, destination, hour, date, total, roll7_mean_od
FROM {build_dense_panel(f"({UPSERT_HISTORY})")} WHERE present
"""

INCREMENTAL_STATISTICS = f"""
SELECT *, sum(daily_mean) OVER (PARTITION BY origin, hour) AS avg_ridership_origin_hour
FROM (SELECT origin, destination, hour, count(*) AS observed_dates, avg(total) AS daily_mean,
             stddev_pop(total) AS weekly_pattern_std
      FROM {build_dense_panel(COUNTS_WITH_VALID_KEYS)} GROUP BY ALL)
"""
