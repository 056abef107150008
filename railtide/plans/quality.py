"""Data quality jobs that detect incorrect or incomplete ridership data before model training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    lit,
    when,
    zeroifnull,
)

from railtide.defaults import CUTOFF_DATE, OD_PAIR_KEY, SLOT_KEY
from railtide.operators import counts, feed
from railtide.operators.panel import ObservedDates
from railtide.operators.spelling import suggest_stations
from railtide.sources.published import publish
from railtide.sources.tables import Tables
from railtide.sources.workspace import checkpoint, resolve_output_dir

# The first day that both the training counts and the history should cover.
OVERLAP_START = date(2025, 3, 18)


def station_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unknown station names by fuzzy matching against the station list.

    Rows with an unknown name are excluded from training. ``mentions`` counts the name's
    occurrences to show the impact of correcting it.
    """
    tables = Tables(spark, data_dir)
    station_lookup = counts.build_station_name_lookup(tables.stations)
    unknown_df = counts.find_unknown_stations(tables.ridership, station_lookup)
    name_counts_df = unknown_df.selectExpr(
        "station", "origin_rows + destination_rows AS mentions"
    )
    return suggest_stations(checkpoint(name_counts_df), station_lookup.table)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive observed dates on which an origin has no rows.

    Rolling means and standard deviations treat these dates as zero ridership, so an outage
    at a busy station distorts them. ``last_report`` is null for a gap before the origin's first
    report, and ``next_report`` is null for an ongoing gap. ``usual_passengers`` is the origin's
    mean daily ridership on dates with data.
    """
    counts_df = counts.drop_incomplete_rows(Tables(spark, data_dir).ridership)
    daily_df = checkpoint(
        counts_df.groupBy("origin", "date").agg(F.sum("ridership").alias("passengers"))
    )
    dates = ObservedDates.of(daily_df)
    # Add a sentinel row per origin, with a null date and the next rank, to detect ongoing gaps.
    sentinel_df = (
        daily_df.select("origin")
        .distinct()
        .withColumn("date_rank", lit(dates.count + 1))
    )
    origin_window = Window.partitionBy("origin")
    ordered_window = origin_window.orderBy("date_rank")
    gaps_df = (
        dates.with_rank(daily_df)
        .unionByName(sentinel_df, allowMissingColumns=True)
        .select(
            "origin",
            lag("date").over(ordered_window).alias("last_report"),
            col("date").alias("next_report"),
            (col("date_rank") - lag("date_rank", 1, 0).over(ordered_window) - 1).alias(
                "silent_dates"
            ),
            avg("passengers").over(origin_window).alias("usual_passengers"),
        )
    )
    return gaps_df.filter(col("silent_dates") > 0)


def reconcile_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_date: date = OVERLAP_START,
    last_date: date = CUTOFF_DATE,
) -> DataFrame:
    """Reconcile training and history totals per slot and publish mismatches as ``disagreements``.

    Forecasts use both sources, so they should match on overlapping dates. A total is null when
    its source has no row for the slot. ``difference`` is the history total minus the training total.
    """
    tables = Tables(spark, data_dir)
    training_total = col("training_total")
    history_total = col("history_total")

    def prepare_source(df: DataFrame, total_col: str) -> DataFrame:
        overlap_df = counts.drop_null_keys(df).filter(
            col("date").between(first_date, last_date)
        )
        return overlap_df.select(
            *SLOT_KEY, coalesce("ridership", lit(0)).alias(total_col)
        )

    status = (
        when(history_total.isNull(), "training_only")
        .when(training_total.isNull(), "history_only")
        .otherwise("different")
    )
    mismatches_df = (
        prepare_source(tables.ridership, "training_total")
        .unionByName(
            prepare_source(counts.truncate_to_date(tables.history), "history_total"),
            True,
        )
        .groupBy(*OD_PAIR_KEY, "date", "hour")
        .agg(
            F.sum(training_total).alias("training_total"),
            F.sum(history_total).alias("history_total"),
        )
        .filter(~training_total.eqNullSafe(history_total))
        .withColumn(
            "difference", zeroifnull(history_total) - zeroifnull(training_total)
        )
        .withColumn("status", status)
    )
    return publish(
        mismatches_df, f"{resolve_output_dir(spark, output_dir)}/disagreements"
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slots by days from the travel date to their first report and to their last update.

    This shows how far the cutoff must lag the current date to allow for late-arriving data.
    """
    records_df = feed.accepted_records(feed.parse_feed(Tables(spark, data_dir).feed))
    delay_days = datediff(col("received_at").cast("date"), "date")
    event_delays = {"first_reported": F.min(delay_days), "settled": F.max(delay_days)}
    return (
        records_df.groupBy(*SLOT_KEY)
        .agg(*(delay.alias(event) for event, delay in event_delays.items()))
        .unpivot([], list(event_delays), "event", "days_late")
        .groupBy("days_late")
        .agg(*(count_if(col("event") == event).alias(event) for event in event_delays))
    )
