"""DuckDB reference queries for the final output of the feed streams."""

from railtide.plans.shared_sql import (
    ACCEPTED_FEED,
    IS_PEAK,
    LATEST_FEED,
    EVENT_TIME,
    pair_distances,
    with_next_holiday,
)

STREAM_LATEST_COUNTS = f"""
SELECT origin, destination, date, hour, record_id, ridership, versions FROM {LATEST_FEED}
"""

STREAM_ENRICH_COUNTS = f"""
SELECT record_id, {EVENT_TIME} AS ts, ridership, km AS straight_line_distance_km, {IS_PEAK} AS is_peak,
       days_to_next_holiday
FROM {with_next_holiday(ACCEPTED_FEED)}
JOIN {pair_distances("ridership_feed")} USING (origin, destination)
"""
