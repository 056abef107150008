"""Streaming jobs over the raw feed, which includes duplicate deliveries and late corrections."""

from pyspark.sql import DataFrame, SparkSession

from railtide.defaults import OD_PAIR_KEY
from railtide.functions.calendar import hour_timestamp, is_peak
from railtide.operators import feed, network
from railtide.operators.counts import filter_rejected, get_distinct_pairs
from railtide.operators.holidays import with_next_holiday
from railtide.operators.incremental import Quarantine, append_new, dates_of
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.panel import ObservedDates
from railtide.operators.spatial import with_distance
from railtide.sources.published import PublishedTable
from railtide.sources.tables import Tables
from railtide.sources.workspace import resolve_output_dir, stage
from railtide.streaming.runner import BatchProgress, consume_file_stream


def stream_latest_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the feed's latest count per pair, date and hour into ``latest_counts``.

    Accepted records are deduplicated into ``feed_records``, which is used to recompute the
    dates affected by each batch. Malformed records go to ``feed_quarantine``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = PublishedTable(spark, f"{output_root}/latest_counts", by_date=True)
    records_table = PublishedTable(spark, f"{output_root}/feed_records", by_date=True)
    quarantine = Quarantine(spark, f"{output_root}/feed_quarantine")

    def upsert_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        parsed_df = stage(feed.parse_feed(batch_df))
        valid_df = feed.accepted_records(parsed_df)
        quarantine.add(filter_rejected(parsed_df))
        append_new(records_table, valid_df, "record_id")
        table.replace_dates(
            feed.latest_records(records_table.read(dates_of(valid_df))), **progress
        )

    consume_file_stream(
        Tables(spark, data_dir), "ridership_feed", upsert_batch, table, interval
    )
    return table.read().select(
        *OD_PAIR_KEY, "date", "hour", "record_id", "ridership", "versions"
    )


def stream_enrich_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated feed records to ``enriched_counts`` with distance and calendar features.

    Records that are malformed or reference an unknown station go to ``enrich_quarantine``.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    table = PublishedTable(spark, f"{output_root}/enriched_counts", by_date=True)
    quarantine = Quarantine(spark, f"{output_root}/enrich_quarantine")
    coordinates = network.build_coordinate_lookup(tables.stations)
    holidays = ObservedDates.of(tables.holidays)

    def enrich_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        checked_df = stage(feed.check_stations(feed.parse_feed(batch_df), coordinates))
        quarantine.add(filter_rejected(checked_df))

        valid_df = feed.accepted_records(checked_df)
        distances_df = with_distance(
            network.geocode_known_trips(get_distinct_pairs(valid_df), coordinates)
        )
        enriched_df = join_lookups(
            valid_df,
            Lookup.of(distances_df.drop(*network.COORDINATE_COLUMNS), *OD_PAIR_KEY),
        )
        enriched_df = enriched_df.withColumns(
            {"ts": hour_timestamp(), "is_peak": is_peak()}
        )
        append_new(
            table, with_next_holiday(enriched_df, holidays), "record_id", **progress
        )

    consume_file_stream(tables, "ridership_feed", enrich_batch, table, interval)
    feature_cols = ("straight_line_distance_km", "is_peak", "days_to_next_holiday")
    return table.read().select("record_id", "ts", "ridership", *feature_cols)
