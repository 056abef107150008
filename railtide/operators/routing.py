"""Split each OD pair's trips equally across its shortest routes, measured in segments.

Routes are counted rather than enumerated, since their number can be exponential. Short routes are
found from every station by path doubling, but only while their count stays proportional to the
network size; a hub exceeds that limit immediately. The search then continues with a fixed stride,
for the requested pairs only. Each iteration searches backward from their destinations before
expanding forward from their origins. Finally, backtracking through the iterations splits every trip
into segments.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
)

from railtide.defaults import OD_PAIR_KEY
from railtide.operators.lookup import Lookup, join_lookups
from railtide.sources.workspace import stage

SEGMENT_KEYS = ("from_station", "to_station")
_FIRST_LEG_KEYS = ["from_station", "via"]

# Path doubling stops at this route length, or at this many routes per segment.
_MAX_STRIDE = 16
_ROUTES_PER_SEGMENT = 128


def build_segments(lines: DataFrame) -> DataFrame:
    """Return distinct segments between adjacent stations in both directions, without self-loops."""
    names = array_compact("stations.name")
    next_names = F.slice(names, 2, size(names))
    segments = lines.select(inline(arrays_zip(names, next_names)).alias(*SEGMENT_KEYS))
    valid_segments = segments.filter("from_station != to_station")
    return valid_segments.union(
        valid_segments.select(*reversed(SEGMENT_KEYS))
    ).distinct()


def compute_segment_shares(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the ``share`` of each pair's shortest routes that use each segment.

    ``pairs`` must be distinct. Pairs with identical endpoints or no route are omitted.
    """
    legs = pairs.filter("origin != destination").selectExpr(
        *OD_PAIR_KEY,
        "origin AS from_station",
        "destination AS to_station",
        "1D AS share"
    )
    for routes in reversed(
        _search_shortest_routes(legs.select(*SEGMENT_KEYS), segments)
    ):
        legs = stage(_split_legs(legs, routes))
    return legs.join(segments, list(SEGMENT_KEYS), "left_semi")


def _search_shortest_routes(pending: DataFrame, segments: DataFrame) -> list[DataFrame]:
    """Return the ``_aggregate_shortest_routes`` result of each search iteration.

    The search stops when every pair is routed or the frontier is empty.
    """
    self_routes = segments.selectExpr(
        "from_station", "from_station", "0", "1D"
    ).distinct()
    visited = segments.selectExpr("*", "1 AS length", "1D AS routes").union(self_routes)
    frontier = visited.filter("length = 1")
    next_legs = _build_next_leg_lookup(visited)
    pending = _find_unrouted_pairs(pending, visited)
    iterations = []
    depth = 1
    max_rows = _ROUTES_PER_SEGMENT * segments.count()
    while (
        depth < _MAX_STRIDE
        and not pending.isEmpty()
        and _estimate_expansion_rows(frontier, next_legs) <= max_rows
    ):
        iterations.append(stage(_expand_frontier(frontier, next_legs, visited)))
        visited = visited.union(_ends(iterations[-1]))
        depth = 2 * depth
        frontier = visited.filter(col("length") == depth)
        next_legs = _build_next_leg_lookup(visited)
        pending = _find_unrouted_pairs(pending, visited)

    stride = depth
    reverse_lookup = replace(next_legs, keys=["to_station"])
    while not (pending.isEmpty() or frontier.isEmpty()):
        last_legs = join_lookups(pending, reverse_lookup, how="inner")
        completed = stage(
            _aggregate_shortest_routes(
                last_legs.join(_as_first_leg(frontier), _FIRST_LEG_KEYS)
            )
        )
        pending = _find_unrouted_pairs(pending, completed)
        frontier = frontier.join(
            pending.select("from_station"), "from_station", "left_semi"
        )
        expanded = stage(_expand_frontier(frontier, next_legs, visited))
        iterations.append(
            expanded.union(completed).dropDuplicates([*SEGMENT_KEYS, "via"])
        )
        # Drop older routes: one stride cannot reach back past the previous frontier.
        visited = frontier.union(_ends(expanded))
        depth = depth + stride
        frontier = _ends(expanded).filter(col("length") == depth)
    return iterations


def _find_unrouted_pairs(pending: DataFrame, routes: DataFrame) -> DataFrame:
    return stage(pending.join(routes, list(SEGMENT_KEYS), "left_anti"))


def _as_first_leg(routes: DataFrame) -> DataFrame:
    return routes.withColumnRenamed("to_station", "via")


def _build_next_leg_lookup(routes: DataFrame) -> Lookup:
    return Lookup.of(routes.toDF("via", "to_station", "rest", "rest_routes"), "via")


def _estimate_expansion_rows(frontier: DataFrame, next_legs: Lookup) -> int:
    """Return the row count of a full frontier expansion without materializing it."""
    arrivals = _as_first_leg(frontier).groupBy("via").agg(count("*").alias("arrivals"))
    via_counts = arrivals.join(next_legs.table.groupBy("via").count(), "via")
    return via_counts.agg(F.sum(col("arrivals") * col("count"))).first()[0] or 0


def _expand_frontier(
    frontier: DataFrame, next_legs: Lookup, visited: DataFrame
) -> DataFrame:
    candidates = join_lookups(_as_first_leg(frontier), next_legs, how="inner")
    return _aggregate_shortest_routes(
        candidates.join(visited, list(SEGMENT_KEYS), "left_anti")
    )


def _aggregate_shortest_routes(candidates: DataFrame) -> DataFrame:
    """Count shortest routes per endpoint pair; ``part`` is the fraction through each ``via``."""
    pair_window = Window.partitionBy(*SEGMENT_KEYS)
    return (
        candidates.selectExpr(
            *SEGMENT_KEYS,
            "via",
            "length + rest AS length",
            "routes * rest_routes AS own"
        )
        .withColumn("shortest", F.min("length").over(pair_window))
        .filter("length = shortest")
        .withColumn("routes", F.sum("own").over(pair_window))
        .selectExpr(*SEGMENT_KEYS, "length", "routes", "via", "own / routes AS part")
    )


def _ends(routes: DataFrame) -> DataFrame:
    return routes.select(*SEGMENT_KEYS, "length", "routes").distinct()


def _split_legs(legs: DataFrame, routes: DataFrame) -> DataFrame:
    """Split the legs found in this iteration at ``via``, leaving shorter legs unchanged."""
    stops = array_compact(array("from_station", "via", "to_station"))
    sub_legs = arrays_zip(F.slice(stops, 1, size(stops) - 1), F.slice(stops, 2, 2))
    share = col("share") * coalesce("part", lit(1.0))
    return (
        legs.join(routes, list(SEGMENT_KEYS), "left")
        .select(
            *OD_PAIR_KEY, inline(sub_legs).alias(*SEGMENT_KEYS), share.alias("share")
        )
        .groupBy(*OD_PAIR_KEY, *SEGMENT_KEYS)
        .agg(F.sum("share").alias("share"))
    )
