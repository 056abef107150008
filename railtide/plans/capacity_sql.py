"""DuckDB reference queries for the capacity jobs."""

from railtide.plans.shared_sql import COMPLETE_COUNTS, LINE_STOPS, snap_to_zero

# Enumerates all simple paths, which is only feasible for a small or sparse network.
SEGMENT_LOADS = f"""
WITH RECURSIVE counts AS MATERIALIZED {COMPLETE_COUNTS},
neighbours AS (SELECT station AS a, lead(station) OVER (PARTITION BY line_order ORDER BY place) AS b
               FROM {LINE_STOPS} QUALIFY a <> b),
track AS MATERIALIZED (SELECT DISTINCT unnest([a, b]) AS tail, unnest([b, a]) AS head
                       FROM neighbours),
walks AS (
    SELECT DISTINCT origin, origin AS destination, [origin] AS stops FROM counts
    UNION ALL
    SELECT origin, head, stops || [head] FROM walks JOIN track ON tail = destination
    WHERE NOT list_contains(stops, head)),
shortest AS (FROM walks
             QUALIFY len(stops) = min(len(stops)) OVER (PARTITION BY origin, destination)),
shares AS (SELECT origin, destination, unnest(stops[:-2]) AS from_station,
                  unnest(stops[2:]) AS to_station, routes
           FROM (SELECT *, count(*) OVER (PARTITION BY origin, destination) AS routes
                 FROM shortest WHERE origin <> destination)),
days AS (SELECT from_station, to_station, hour, date, sum(ridership / routes) AS carried
         FROM counts JOIN shares USING (origin, destination) GROUP BY ALL)
SELECT from_station, to_station, hour, {snap_to_zero("sum(carried)")} AS passengers,
       {snap_to_zero("sum(carried) / (SELECT count(DISTINCT date) FROM counts)")} AS daily_mean,
       {snap_to_zero("max(carried)")} AS peak_load
FROM days GROUP BY from_station, to_station, hour
"""
