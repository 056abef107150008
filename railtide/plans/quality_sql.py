"""DuckDB reference queries for the data quality jobs."""

from railtide.plans.ingestion_sql import UNKNOWN_STATIONS
from railtide.plans.shared_sql import (
    ACCEPTED_FEED,
    COMPLETE_COUNTS,
    CUTOFF,
    COUNTS_WITH_VALID_KEYS,
    HISTORY_WITH_VALID_KEYS,
)

# DuckDB's built-in edit distance counts bytes, so check for single-character edits explicitly.
STATION_NAME_REPAIRS = f"""
WITH strays AS MATERIALIZED ({UNKNOWN_STATIONS}),
compared AS (
    SELECT station, stop_name, (a <> b)::INT AS edits
    FROM (SELECT station, lower(trim(station, ' ')) AS a FROM strays),
         (SELECT stop_name, lower(trim(stop_name, ' ')) AS b FROM stations)
    WHERE abs(length(a) - length(b)) <= 1 AND list_bool_or([
        left(a, n) = left(b, n) AND (a[n + 2:] IN (b[n + 1:], b[n + 2:]) OR a[n + 1:] = b[n + 2:])
        FOR n IN range(length(b) + 1)])
    QUALIFY edits = min(edits) OVER (PARTITION BY station))
SELECT station, origin_rows + destination_rows AS mentions,
       CASE WHEN count(stop_name) = 0 THEN 'no_match'
            WHEN count(DISTINCT stop_name) > 1 THEN 'ambiguous'
            WHEN min(edits) = 0 THEN 'same_letters' ELSE 'one_edit' END AS verdict,
       CASE WHEN count(DISTINCT stop_name) = 1 THEN min(stop_name) END AS suggestion
FROM strays LEFT JOIN compared USING (station) GROUP BY 1, 2
"""

REPORTING_GAPS = f"""
WITH days AS (SELECT origin, date, sum(ridership) AS total FROM {COMPLETE_COUNTS} GROUP BY ALL),
silent AS (
    SELECT o.*,
           (SELECT max(date) FROM days WHERE origin = o.origin AND date < d.date) AS last_report,
           (SELECT min(date) FROM days WHERE origin = o.origin AND date > d.date) AS next_report
    FROM (SELECT origin, avg(total) AS usual_passengers FROM days GROUP BY origin) o
    CROSS JOIN (SELECT DISTINCT date FROM days) d ANTI JOIN days USING (origin, date))
SELECT origin, last_report, next_report, count(*)::INT AS silent_dates, usual_passengers
FROM silent GROUP BY ALL
"""


def _totals_in_overlap(relation: str, total_col: str) -> str:
    return f"""(
    SELECT origin, destination, date, hour, coalesce(sum(ridership), 0)::BIGINT AS {total_col}
    FROM {relation} WHERE date BETWEEN DATE '2025-03-18' AND {CUTOFF} GROUP BY ALL)"""


RECONCILE_COUNTS = f"""
SELECT *, coalesce(history_total, 0) - coalesce(training_total, 0) AS difference,
       CASE WHEN history_total IS NULL THEN 'training_only'
            WHEN training_total IS NULL THEN 'history_only' ELSE 'different' END AS status
FROM {_totals_in_overlap(COUNTS_WITH_VALID_KEYS, "training_total")}
FULL JOIN {_totals_in_overlap(HISTORY_WITH_VALID_KEYS, "history_total")}
     USING (origin, destination, date, hour)
WHERE training_total IS DISTINCT FROM history_total
"""

FEED_LATENESS = f"""
SELECT (received_at::DATE - date)::INT AS days_late, count(*) FILTER (nth = 1) AS first_reported,
       count(*) FILTER (nth = versions) AS settled
FROM (SELECT *, row_number() OVER (slot ORDER BY received_at) AS nth, count(*) OVER slot AS versions
      FROM {ACCEPTED_FEED} WINDOW slot AS (PARTITION BY origin, destination, date, hour))
WHERE nth IN (1, versions) GROUP BY 1
"""
