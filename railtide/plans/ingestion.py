"""Jobs that ingest, validate and publish ridership and station data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railtide.defaults import CUTOFF_DATE, OD_PAIR_KEY
from railtide.operators import counts, feed
from railtide.operators.incremental import Quarantine, append_new
from railtide.operators.ordering import number_rows
from railtide.sources import schemas
from railtide.sources.published import PublishedTable, publish
from railtide.sources.station_csv import read_station_csv
from railtide.sources.tables import Tables
from railtide.sources.workspace import checkpoint, resolve_output_dir, stage


def scan_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training counts with their declared schema, failing on a missing column."""
    return Tables(spark, data_dir).ridership


def select_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four key columns and the label from valid ridership rows."""
    tables = Tables(spark, data_dir)
    valid_df = counts.filter_usable_counts(
        tables.ridership, counts.build_station_name_lookup(tables.stations)
    )
    return valid_df.select(schemas.RIDERSHIP.names)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the history to the training schema's types: dates and integer hours."""
    return counts.coerce_types(Tables(spark, data_dir).history)


def history_cutoff(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Filter the history to rows dated on or before the cutoff date."""
    return counts.filter_through_cutoff(
        counts.truncate_to_date(Tables(spark, data_dir).history), cutoff
    )


def load_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Publish the history through the cutoff date as ``history``."""
    history_df = history_cutoff(spark, data_dir, cutoff=cutoff)
    return publish(history_df, f"{resolve_output_dir(spark, output_dir)}/history")


def validate_ridership(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish valid ridership rows as ``training_rows`` and rejected rows as ``quarantine``."""
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    station_lookup = counts.build_station_name_lookup(tables.stations)
    valid_df, rejected_df = counts.split_accepted_rejected(
        counts.validate_counts(tables.ridership, station_lookup), station_lookup
    )
    training_df = publish(valid_df, f"{output_root}/training_rows")
    quarantine_df = publish(rejected_df, f"{output_root}/quarantine")
    return training_df.unionByName(quarantine_df, allowMissingColumns=True)


def ingest_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the feed and append new records to ``feed_records`` or ``feed_quarantine``."""
    output_root = resolve_output_dir(spark, output_dir)
    records_table = PublishedTable(spark, f"{output_root}/feed_records", by_date=True)
    quarantine = Quarantine(spark, f"{output_root}/feed_quarantine")
    parsed_df = stage(feed.parse_feed(Tables(spark, data_dir).feed))
    append_new(records_table, feed.accepted_records(parsed_df), "record_id")
    quarantine.add(counts.filter_rejected(parsed_df))
    return (
        records_table.read()
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .select("record_id", *OD_PAIR_KEY, "date", "hour", "ridership", "reject_reason")
    )


def import_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load ``stations.csv``, refusing repeated names, and publish it as ``station_positions``."""
    stations_df = read_station_csv(spark, csv_path or f"{data_dir}/stations.csv")
    return publish(
        stations_df, f"{resolve_output_dir(spark, output_dir)}/station_positions"
    )


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station names missing from the station list and count the affected ridership rows."""
    tables = Tables(spark, data_dir)
    return counts.find_unknown_stations(
        tables.ridership, counts.build_station_name_lookup(tables.stations)
    )


def station_list(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """List stations available for series forecasts: history origins through the cutoff, sorted."""
    origins_df = checkpoint(
        counts.get_distinct_origins(history_cutoff(spark, data_dir, cutoff=cutoff))
    )
    return number_rows(origins_df, ["station"], "position", start=1)
