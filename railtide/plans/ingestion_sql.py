"""DuckDB reference queries for the ingestion jobs."""

from railtide.plans.shared_sql import (
    HISTORY_THROUGH_CUTOFF,
    HISTORY_DAYS,
    TYPED_FEED,
    USABLE_COUNTS,
)

SCAN_RIDERSHIP = "SELECT * FROM ridership"

SELECT_TRAINING_COLUMNS = f"SELECT * FROM {USABLE_COUNTS}"

COERCE_TYPES = f"SELECT * FROM {HISTORY_DAYS}"

HISTORY_CUTOFF = f"SELECT * FROM {HISTORY_THROUGH_CUTOFF}"

LOAD_HISTORY = HISTORY_CUTOFF

VALIDATE_RIDERSHIP = """
SELECT *, CASE WHEN origin IS NULL OR destination IS NULL OR date IS NULL OR hour IS NULL
                   THEN 'missing_key'
               WHEN r.ridership IS NULL THEN 'missing_label'
               WHEN origin NOT IN (SELECT stop_name FROM stations) THEN 'unknown_origin'
               WHEN destination NOT IN (SELECT stop_name FROM stations) THEN 'unknown_destination'
          END AS reject_reason
FROM ridership r
"""

INGEST_FEED = f"""
SELECT * EXCLUDE (received_at),
       CASE WHEN origin IS NULL OR destination IS NULL THEN 'missing_station'
            WHEN date IS NULL THEN 'bad_date' WHEN hour IS NULL THEN 'bad_hour'
            WHEN ridership IS NULL THEN 'bad_ridership' END AS reject_reason
FROM {TYPED_FEED}
"""

UNKNOWN_STATIONS = """
SELECT station, count(*) FILTER (leaving) AS origin_rows,
       count(*) FILTER (NOT leaving) AS destination_rows,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT origin AS station, true AS leaving, date FROM ridership
      UNION ALL SELECT destination, false, date FROM ridership)
WHERE station IS NOT NULL AND station NOT IN (SELECT stop_name FROM stations)
GROUP BY station
"""

STATION_LIST = f"""
SELECT origin AS station, row_number() OVER (ORDER BY origin) AS position
FROM (SELECT DISTINCT origin FROM {HISTORY_THROUGH_CUTOFF} WHERE origin IS NOT NULL)
"""
