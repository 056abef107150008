"""DuckDB reference queries for the feature and encoding jobs."""

from railtide.plans.calendar_sql import (
    CALENDAR_PARTS,
    CYCLIC_ENCODING,
    PEAK_WEEKEND_FLAGS,
)
from railtide.plans.shared_sql import (
    IS_PEAK,
    USABLE_COUNTS,
    build_dense_panel,
    with_holidays,
    with_interactions,
    with_lags,
    with_line,
    with_next_holiday,
)
from railtide.plans.spatial_sql import (
    DISTANCE_TO_CENTER,
    NEAREST_INTERCHANGE,
    PAIR_DISTANCE,
    STATION_DENSITY,
    TRIP_BEARING,
)


def _unpivot_categories(relation: str, key: str) -> str:
    """Return SQL that unpivots ``relation`` to one row per input row and one-hot feature."""
    return f"""(
    SELECT {key}, unnest(range(6)) AS block,
           unnest(['line', 'origin_state', 'destination_state', 'origin_interch_type',
                   'dest_interch_type', 'line_peak_combo']) AS feature,
           unnest([line, origin_state, destination_state, origin_interch_type, dest_interch_type,
                   line || if({IS_PEAK}, '_True', '_False')]) AS category
    FROM {with_line(with_interactions(relation))})"""


_CONNECTION_FLAGS = """orig_conn_bus, dest_conn_bus, orig_conn_ferry, dest_conn_ferry,
    orig_conn_metro, dest_conn_metro, orig_conn_tram, dest_conn_tram"""

_MEASURES = """straight_line_distance_km, year, day_of_mon, quarter, week_of_yr, time_diff_hours,
    hour_sin, hour_cos, dow_sin, dow_cos, month_sin, month_cos, pair_freq, days_to_next_holiday,
    roll7_mean_od, weekly_pattern_std, avg_ridership_origin_hour, lag1_ridership, lag24_ridership,
    hour_weekend, dist_orig_center, dist_dest_center, orig_dist_to_interchange,
    dest_dist_to_interchange, orig_station_density, dest_station_density,
    bearing_sin, bearing_cos"""

_FLAGS = f"""is_first_record, day_of_week, month, orig_holiday, dest_holiday, any_holiday,
    is_holiday, is_origin_central, is_dest_central, origin_is_interch, dest_is_interch,
    {_CONNECTION_FLAGS}, same_state, both_interch, same_corridor, holiday_window, is_peak"""

FEATURE_TABLE = f"""
WITH training AS MATERIALIZED {USABLE_COUNTS},
places AS MATERIALIZED (
    FROM ({DISTANCE_TO_CENTER}) JOIN ({NEAREST_INTERCHANGE}) USING (station)
    JOIN ({STATION_DENSITY}) USING (station)),
described AS MATERIALIZED (
    SELECT *, origin || '_' || destination AS orig_dest_pair,
           line || if({IS_PEAK}, '_True', '_False') AS line_peak_combo,
           count(*) OVER (PARTITION BY origin || '_' || destination) / count(*) OVER () AS pair_freq
    FROM {with_next_holiday(with_holidays(with_line(with_interactions(with_lags("training")))))})
SELECT row_id, origin, destination, date, hour, ridership, orig_dest_pair, line, origin_state,
       destination_state, origin_interch_type, dest_interch_type, line_peak_combo,
       {_MEASURES}, {_FLAGS}, delta_vs_yday
FROM described
JOIN ({CALENDAR_PARTS}) USING (row_id) JOIN ({CYCLIC_ENCODING}) USING (row_id)
JOIN ({PEAK_WEEKEND_FLAGS}) USING (row_id)
JOIN ({PAIR_DISTANCE}) USING (origin, destination) JOIN ({TRIP_BEARING}) USING (origin, destination)
JOIN {build_dense_panel("training")} USING (origin, destination, hour, date)
JOIN places o(origin, dist_orig_center, orig_dist_to_interchange, orig_station_density)
     USING (origin)
JOIN places d(destination, dist_dest_center, dest_dist_to_interchange, dest_station_density)
     USING (destination)
"""

ONE_HOT_VOCABULARY = f"""
SELECT (row_number() OVER (ORDER BY block, category NULLS LAST) - 1)::INT AS position,
       feature, category, count(*) AS category_rows
FROM {_unpivot_categories(USABLE_COUNTS, "row_id")} GROUP BY block, feature, category
"""

ONE_HOT_ENCODING = f"""
WITH vocabulary AS MATERIALIZED ({ONE_HOT_VOCABULARY})
SELECT request_id, (SELECT count(*) FROM vocabulary)::INT AS width,
       coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS hot_positions
FROM {_unpivot_categories("(FROM trip_requests WHERE COLUMNS(*) IS NOT NULL)", "request_id")} c
LEFT JOIN vocabulary v ON v.feature = c.feature AND v.category IS NOT DISTINCT FROM c.category
GROUP BY request_id
"""

TARGET_ENCODING = f"""
SELECT feature, category, category_rows, category_mean,
       weight * category_mean
       + (1 - weight) * (SELECT avg(ridership) FROM {USABLE_COUNTS}) AS encoded
FROM (SELECT feature, category, count(*) AS category_rows, avg(ridership) AS category_mean,
             1 / (1 + exp(-(count(*) - 50) / 10)) AS weight
      FROM (SELECT ridership, unnest(['origin', 'destination', 'orig_dest_pair']) AS feature,
                   unnest([origin, destination, origin || '_' || destination]) AS category
            FROM {USABLE_COUNTS})
      GROUP BY feature, category)
"""


def _with_target_encoding(relation: str) -> str:
    global_mean = f"(SELECT avg(ridership) FROM {USABLE_COUNTS})"
    return f"""(
    WITH targets AS MATERIALIZED ({TARGET_ENCODING})
    SELECT r.*, coalesce(o.encoded, {global_mean}) AS origin_encoded,
           coalesce(d.encoded, {global_mean}) AS destination_encoded,
           coalesce(p.encoded, {global_mean}) AS pair_encoded
    FROM {relation} r
    LEFT JOIN targets o ON o.feature = 'origin' AND o.category = origin
    LEFT JOIN targets d ON d.feature = 'destination' AND d.category = destination
    LEFT JOIN targets p ON p.feature = 'orig_dest_pair'
                       AND p.category = origin || '_' || destination)"""


TARGET_ENCODE_REQUESTS = f"""
SELECT request_id, origin_encoded, destination_encoded, pair_encoded
FROM {_with_target_encoding("trip_requests")}
"""

ASSEMBLE_FEATURES = f"""
WITH vocabulary AS MATERIALIZED ({ONE_HOT_VOCABULARY}),
features AS MATERIALIZED ({FEATURE_TABLE}),
one_hot AS (
    SELECT row_id,
           list((v.category IS NOT DISTINCT FROM c.category)::DOUBLE ORDER BY position) AS hot
    FROM {_unpivot_categories(USABLE_COUNTS, "row_id")} c JOIN vocabulary v USING (feature) GROUP BY row_id)
SELECT row_id, ridership::DOUBLE AS label,
       [coalesce(x, -1) FOR x IN [{_MEASURES}]::DOUBLE[]] || hot
       || [origin_encoded, destination_encoded, pair_encoded] || [{_FLAGS}]::DOUBLE[] AS features
FROM {_with_target_encoding("features")} JOIN one_hot USING (row_id)
"""
