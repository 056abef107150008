"""Validate forecast requests and expand them into rows to score."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from railtide.defaults import OD_PAIR_KEY, SERIES_KEY, SLOT_KEY
from railtide.functions.calendar import is_clock_hour
from railtide.functions.text import any_null, first_failure_reason
from railtide.operators.counts import (
    get_distinct_origins,
    filter_through_cutoff,
    with_known_station_flags,
)
from railtide.operators.lookup import Lookup
from railtide.operators.skew import get_heavy_task_count


def validate_trip_requests(
    requests_df: DataFrame,
    station_lookup: Lookup,
    cutoff: date,
    last_date: date | None = None,
) -> DataFrame:
    """Validate requests for a single date and hour, adding ``reject_reason`` (null if valid)."""
    reason = first_failure_reason(
        missing_field=any_null(*SLOT_KEY)
        | (col("origin") == "")
        | (col("destination") == ""),
        bad_hour=~is_clock_hour(),
        too_early=col("date") <= cutoff,
        too_late=col("date") > lit(last_date),
        unknown_station=~(col("origin_known") & col("destination_known")),
    )
    flagged_df = with_known_station_flags(requests_df, station_lookup, "known")
    return flagged_df.select(*requests_df.columns, reason.alias("reject_reason"))


def validate_series_requests(
    requests_df: DataFrame,
    station_lookup: Lookup,
    history_df: DataFrame,
    cutoff: date,
    horizon_days: int,
) -> DataFrame:
    """Validate requests for a date range, adding ``reject_reason`` (null if valid).

    Both stations must appear as origins in the history up to and including the cutoff.
    """
    origin_lookup = Lookup.of(
        get_distinct_origins(filter_through_cutoff(history_df, cutoff)), "station"
    )
    reason = first_failure_reason(
        missing_field=any_null(*SERIES_KEY, "end_date"),
        bad_hour=~is_clock_hour(),
        too_early=col("end_date") <= cutoff,
        too_late=col("end_date") > cutoff + timedelta(horizon_days),
        unknown_station=~(col("origin_known") & col("destination_known")),
        no_history=~(col("origin_offered") & col("destination_offered")),
    )
    flagged_df = with_known_station_flags(
        with_known_station_flags(requests_df, station_lookup, "known"),
        origin_lookup,
        "offered",
    )
    return flagged_df.select(*requests_df.columns, reason.alias("reject_reason"))


def build_forecast_dates(cutoff: date, end_date: Column) -> Column:
    """Build the array of dates after ``cutoff`` through ``end_date``, or null if there are none."""
    return when(end_date > cutoff, sequence(lit(cutoff + timedelta(1)), end_date))


def with_forecast_days(df: DataFrame, cutoff: date) -> DataFrame:
    """Explode each row into one row per ``date`` after the cutoff, through its ``end_date``."""
    return df.withColumn("date", explode(build_forecast_dates(cutoff, col("end_date"))))


def get_requested_series(requests_df: DataFrame) -> DataFrame:
    """Return one row per series with its latest requested ``end_date``."""
    return requests_df.groupBy(*SERIES_KEY).agg(F.max("end_date").alias("end_date"))


def get_all_series(counts_df: DataFrame, end_date: date) -> DataFrame:
    """Return every distinct series with a valid clock hour, to be forecast through ``end_date``."""
    series_df = counts_df.filter(is_clock_hour()).select(*SERIES_KEY).distinct()
    return series_df.withColumn("end_date", lit(end_date))


def build_request_grid(
    pairs_df: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build one row per OD pair, date and hour for the ``horizon_days`` days after the cutoff."""
    return (
        pairs_df.repartition(get_heavy_task_count(pairs_df), *OD_PAIR_KEY)
        .withColumn(
            "date",
            explode(
                build_forecast_dates(cutoff, lit(cutoff + timedelta(horizon_days)))
            ),
        )
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
    )
