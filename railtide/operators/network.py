"""Station and trip attributes derived from the stations, lines and connections tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from railtide.defaults import OD_PAIR_KEY
from railtide.functions.text import any_null
from railtide.operators.lookup import Lookup, join_lookups

NO_INTERCHANGE = "none"

# Maps a station attribute to its origin and destination column names.
# Any other attribute is prefixed with "orig_" and "dest_".
_ENDPOINT_COLUMNS = {
    "lat": ("origin_lat", "destination_lat"),
    "lon": ("origin_lon", "destination_lon"),
    "state": ("origin_state", "destination_state"),
    "is_central": ("is_origin_central", "is_dest_central"),
    "is_interchange": ("origin_is_interch", "dest_is_interch"),
    "interchange_type": ("origin_interch_type", "dest_interch_type"),
    "dist_center_km": ("dist_orig_center", "dist_dest_center"),
    "dist_to_interchange_km": ("orig_dist_to_interchange", "dest_dist_to_interchange"),
}

COORDINATE_COLUMNS = ("origin_lat", "origin_lon", "destination_lat", "destination_lon")


def get_endpoint_columns(attribute: str) -> tuple[str, str]:
    return _ENDPOINT_COLUMNS.get(attribute, (f"orig_{attribute}", f"dest_{attribute}"))


def get_connection_flag_names(modes: Sequence[str]) -> list[str]:
    return [name for mode in modes for name in get_endpoint_columns(f"conn_{mode}")]


def join_endpoint_attributes(df: DataFrame, *station_lookups: Lookup) -> DataFrame:
    """Join every attribute in ``station_lookups`` for both the origin and the destination.

    A station missing from a lookup gets false for flags, ``NO_INTERCHANGE`` for the interchange
    type, and null for all other attributes.
    """
    endpoint_lookups, fill_values = [], {}
    for lookup in station_lookups:
        attributes = [
            (name, dtype) for name, dtype in lookup.table.dtypes if name != "station"
        ]
        for i, endpoint in enumerate(OD_PAIR_KEY):
            endpoint_lookups.append(
                lookup.on(
                    endpoint, **{get_endpoint_columns(n)[i]: n for n, _ in attributes}
                )
            )
        for name, dtype in attributes:
            if dtype == "boolean":
                fill_values |= dict.fromkeys(get_endpoint_columns(name), False)
            elif name == "interchange_type":
                fill_values |= dict.fromkeys(get_endpoint_columns(name), NO_INTERCHANGE)
    joined_df = join_lookups(df, *endpoint_lookups)
    return joined_df.fillna(fill_values) if fill_values else joined_df


def select_station_points(stations_df: DataFrame) -> DataFrame:
    """Project the stations table to ``stop_id, station, lat, lon``."""
    return stations_df.selectExpr(
        "stop_id", "stop_name AS station", "stop_lat AS lat", "stop_lon AS lon"
    )


def deduplicate_by_name(stations_df: DataFrame) -> DataFrame:
    """Deduplicate stops by station name, keeping the one with the lowest ``stop_id``."""
    attributes = [
        name for name in stations_df.columns if name not in ("stop_id", "station")
    ]
    first_stop = min_by(struct(*attributes), "stop_id").alias("first")
    return stations_df.groupBy("station").agg(first_stop).select("station", "first.*")


def build_coordinate_lookup(stations_df: DataFrame) -> Lookup:
    return Lookup.of(deduplicate_by_name(select_station_points(stations_df)), "station")


def with_coordinates(
    df: DataFrame, coordinate_lookup: Lookup, strict: bool = False
) -> DataFrame:
    """Add origin and destination coordinates and an ``unknown_station`` flag.

    If ``strict`` is set, an unknown station raises a ``ValueError`` that includes its name.
    """
    geocoded_df = join_endpoint_attributes(df, coordinate_lookup).withColumn(
        "unknown_station", any_null("origin_lat", "destination_lat")
    )
    if strict and (unmatched_row := geocoded_df.filter("unknown_station").first()):
        name = (
            unmatched_row.origin
            if unmatched_row.origin_lat is None
            else unmatched_row.destination
        )
        raise ValueError(f"Unknown station: {name!r}")
    return geocoded_df


def geocode_known_trips(df: DataFrame, coordinate_lookup: Lookup) -> DataFrame:
    """Add origin and destination coordinates, dropping rows with an unknown station."""
    return join_endpoint_attributes(df, coordinate_lookup).filter(
        ~any_null("origin_lat", "destination_lat")
    )


def build_station_line_index(lines_df: DataFrame) -> DataFrame:
    """Return each station's ``line_ids`` (one per entry, in definition order) and ``state``."""
    sorted_entries = sort_array(collect_list(struct("line_order", "place", "line_id")))
    return (
        _get_line_station_entries(lines_df)
        .groupBy("station")
        .agg(sorted_entries["line_id"].alias("line_ids"), _get_last_state())
    )


def build_station_state_lookup(lines_df: DataFrame) -> Lookup:
    return Lookup.of(
        _get_line_station_entries(lines_df).groupBy("station").agg(_get_last_state()),
        "station",
    )


def build_line_stop_lookup(lines_df: DataFrame) -> Lookup:
    """Build a lookup with one row for each distinct station on each line."""
    station_name = explode(array_distinct(array_compact("stations.name")))
    return Lookup.of(
        lines_df.select(station_name.alias("station"), "line_order", "line_id"),
        "station",
    )


def get_interchanges(connections_df: DataFrame, modes: Sequence[str] = ()) -> DataFrame:
    """Return each station in ``connections_df`` with its type and ``conn_<mode>`` flags."""
    return connections_df.select(
        "station",
        lit(True).alias("is_interchange"),
        coalesce("interchange_type", lit(NO_INTERCHANGE)).alias("interchange_type"),
        *(
            array_contains("connections", mode).eqNullSafe(True).alias(f"conn_{mode}")
            for mode in modes
        ),
    )


def flag_central_stations(central_df: DataFrame) -> DataFrame:
    return central_df.select("station", lit(True).alias("is_central"))


def build_station_dimension(
    stations_df: DataFrame,
    lines_df: DataFrame,
    connections_df: DataFrame,
    central_df: DataFrame,
    modes: Sequence[str] = (),
) -> DataFrame:
    """Build one row per stop with its coordinates, state, line count and role in the network."""
    line_summary_df = (
        _get_line_station_entries(lines_df)
        .groupBy("station")
        .agg(_get_last_state(), count_distinct("line_order").alias("line_count"))
    )
    return (
        select_station_points(stations_df)
        .join(line_summary_df, "station", "left")
        .join(flag_central_stations(central_df), "station", "left")
        .join(get_interchanges(connections_df, modes), "station", "left")
        .fillna({"line_count": 0, "interchange_type": NO_INTERCHANGE})
        .fillna(False)
    )


def build_interaction_flags() -> dict[str, Column]:
    """Build 0/1 flags for attributes shared by both endpoints. Two null states do not match."""
    conditions = {
        "same_state": (col("origin_state") == col("destination_state")).eqNullSafe(
            True
        ),
        "both_interch": col("origin_is_interch") & col("dest_is_interch"),
        "same_corridor": col("is_origin_central") & col("is_dest_central"),
    }
    return {name: flag.cast("int") for name, flag in conditions.items()}


def assign_line(pairs_df: DataFrame, stop_lookup: Lookup) -> DataFrame:
    """Assign each distinct OD pair the first ``line`` that serves both endpoints.

    Falls back to ``transfer``, or to ``unknown`` if either endpoint is on no line. Candidates
    come from the endpoint with fewer lines, which limits join fan-out at hub stations.
    """
    line_counts = stop_lookup.reduced(
        stop_lookup.table.groupBy("station").count(), "station"
    )
    station_line_lookup = replace(stop_lookup, keys=("station", "line_order"))

    count_lookups = (
        line_counts.on("origin", from_lines="count"),
        line_counts.on("destination", to_lines="count"),
    )
    endpoints_df = join_lookups(pairs_df, *count_lookups).selectExpr(
        *OD_PAIR_KEY,
        "IF(from_lines <= to_lines, origin, destination) AS quiet_end",
        "IF(from_lines <= to_lines, destination, origin) AS busy_end",
        "IF(from_lines IS NULL OR to_lines IS NULL, 'unknown', 'transfer') AS fallback",
    )
    candidates_df = join_lookups(
        endpoints_df, stop_lookup.on("quiet_end", line_order="line_order")
    )
    other_endpoint_lookup = station_line_lookup.on(
        "busy_end", "line_order", line_id="line_id", rank="line_order"
    )
    joined_df = join_lookups(candidates_df, other_endpoint_lookup)
    assigned_line = coalesce(min_by("line_id", "rank"), "fallback")
    return (
        joined_df.groupBy(*OD_PAIR_KEY, "fallback")
        .agg(assigned_line.alias("line"))
        .drop("fallback")
    )


def _get_line_station_entries(lines_df: DataFrame) -> DataFrame:
    stops_df = lines_df.select(
        "line_order", "line_id", posexplode("stations").alias("place", "stop")
    )
    entries_df = stops_df.selectExpr(
        "stop.name AS station", "stop.state", "line_order", "place", "line_id"
    )
    return entries_df.filter(~any_null("station"))


def _get_last_state() -> Column:
    """Return an aggregate expression for the last entry's state, even if it is null."""
    return max_by("state", struct("line_order", "place")).alias("state")
