"""Jobs that build station tables and enrich ridership with origin and destination attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtide.defaults import OD_PAIR_KEY, PEAK_HOURS, TRANSPORT_MODES
from railtide.functions.calendar import is_peak
from railtide.functions.text import line_peak_combo
from railtide.operators import network
from railtide.operators.counts import drop_null_keys, get_distinct_pairs
from railtide.operators.lookup import Lookup, join_lookups
from railtide.sources.published import publish
from railtide.sources.tables import Tables
from railtide.sources.workspace import resolve_output_dir


def station_dimension(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join station, line, connection and corridor data and publish the result as ``stations``."""
    tables = Tables(spark, data_dir)
    stations_df = network.build_station_dimension(
        tables.stations, tables.lines, tables.connections, tables.central
    )
    return publish(
        stations_df.drop("stop_id"), f"{resolve_output_dir(spark, output_dir)}/stations"
    )


def station_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the line definitions into each station's list of lines and its state."""
    return network.build_station_line_index(Tables(spark, data_dir).lines)


def station_coordinates(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Add origin and destination coordinates, failing on unknown stations if ``strict`` is set."""
    tables = Tables(spark, data_dir)
    coordinate_lookup = network.build_coordinate_lookup(tables.stations)
    enriched_df = network.with_coordinates(tables.ridership, coordinate_lookup, strict)
    return enriched_df.select("row_id", *network.COORDINATE_COLUMNS, "unknown_station")


def station_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the origin and destination states to each ridership row."""
    tables = Tables(spark, data_dir)
    enriched_df = network.join_endpoint_attributes(
        tables.ridership, network.build_station_state_lookup(tables.lines)
    )
    return enriched_df.select("row_id", *network.get_endpoint_columns("state"))


def interchange_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the interchange flag and type for each row's origin and destination."""
    tables = Tables(spark, data_dir)
    enriched_df = network.join_endpoint_attributes(
        tables.ridership, _build_interchange_lookup(tables)
    )
    return enriched_df.select(
        "row_id",
        *network.get_endpoint_columns("is_interchange"),
        *network.get_endpoint_columns("interchange_type"),
    )


def connection_flags(
    spark: SparkSession, data_dir: str, *, modes: Sequence[str] = TRANSPORT_MODES
) -> DataFrame:
    """Flag whether a row's origin and destination connect to each transport mode."""
    tables = Tables(spark, data_dir)
    enriched_df = network.join_endpoint_attributes(
        tables.ridership, _build_interchange_lookup(tables, modes)
    )
    return enriched_df.select("row_id", *network.get_connection_flag_names(modes))


def central_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row's origin and destination are in the central corridor."""
    tables = Tables(spark, data_dir)
    enriched_df = network.join_endpoint_attributes(
        tables.ridership, _build_corridor_lookup(tables)
    )
    return enriched_df.select("row_id", *network.get_endpoint_columns("is_central"))


def interaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows whose endpoints share a state, are both interchanges or are both central."""
    tables = Tables(spark, data_dir)
    lookups = (
        network.build_station_state_lookup(tables.lines),
        _build_interchange_lookup(tables),
        _build_corridor_lookup(tables),
    )
    flags = network.build_interaction_flags()
    enriched_df = network.join_endpoint_attributes(
        tables.ridership, *lookups
    ).withColumns(flags)
    return enriched_df.select(
        "row_id", *network.get_endpoint_columns("is_central"), *flags
    )


def pick_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observed OD pair to the line that serves it, or mark it as a transfer."""
    return _assign_pair_lines(Tables(spark, data_dir))


def line_peak_cross(
    spark: SparkSession, data_dir: str, *, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Build a categorical feature cross of each row's line and peak-hour flag."""
    tables = Tables(spark, data_dir)
    enriched_df = join_lookups(
        drop_null_keys(tables.ridership),
        Lookup.of(_assign_pair_lines(tables), *OD_PAIR_KEY),
    )
    feature_cross = line_peak_combo(is_peak(peak_hours))
    return enriched_df.select("row_id", "line", feature_cross.alias("line_peak_combo"))


def _build_interchange_lookup(tables: Tables, modes: Sequence[str] = ()) -> Lookup:
    return Lookup.of(network.get_interchanges(tables.connections, modes), "station")


def _build_corridor_lookup(tables: Tables) -> Lookup:
    return Lookup.of(network.flag_central_stations(tables.central), "station")


def _assign_pair_lines(tables: Tables) -> DataFrame:
    return network.assign_line(
        get_distinct_pairs(tables.ridership),
        network.build_line_stop_lookup(tables.lines),
    )
