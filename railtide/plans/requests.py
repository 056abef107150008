"""Jobs that validate requests and prepare the rows to score."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, explode_outer, lit, when

from railtide.concurrency import run_concurrently
from railtide.defaults import (
    CUTOFF_DATE,
    HORIZON_DAYS,
    OD_PAIR_KEY,
    SERIES_KEY,
    WEEK_DAYS,
)
from railtide.functions.calendar import hour_index, is_clock_hour
from railtide.operators import counts, requests
from railtide.operators.panel import ObservedDates
from railtide.operators.recent import RecentHistory, build_history_features
from railtide.operators.statistics import DemandStatistics, aggregate_series
from railtide.sources import schemas
from railtide.sources.published import publish
from railtide.sources.tables import Tables
from railtide.sources.workspace import checkpoint, resolve_output_dir


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
    last_date: date | None = None,
) -> DataFrame:
    """Validate trip requests and publish ``accepted_requests`` and ``rejected_requests``."""
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    stations = counts.build_station_name_lookup(tables.stations)
    validated_df = requests.validate_trip_requests(
        tables.trip_requests, stations, cutoff, last_date
    )
    valid_df, invalid_df = counts.split_accepted_rejected(validated_df, stations)
    accepted_df = publish(valid_df, f"{output_root}/accepted_requests")
    rejected_df = publish(invalid_df, f"{output_root}/rejected_requests")
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def expand_series_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Explode each valid series request into one row per forecast date.

    A rejected request produces a single row with step 0.
    """
    tables = Tables(spark, data_dir)
    validated_df = requests.validate_series_requests(
        tables.series_requests,
        counts.build_station_name_lookup(tables.stations),
        counts.truncate_to_date(tables.history),
        cutoff,
        horizon_days,
    )
    forecast_dates = when(
        col("reject_reason").isNull(),
        requests.build_forecast_dates(cutoff, col("end_date")),
    )
    step = coalesce(datediff("date", lit(cutoff)), lit(0))
    return validated_df.withColumn("date", explode_outer(forecast_dates)).select(
        "request_id", step.alias("step"), *SERIES_KEY, "date", "reject_reason"
    )


def build_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF_DATE,
    days: int = WEEK_DAYS,
) -> DataFrame:
    """Build the scoring grid: every observed OD pair at every hour of the days after the cutoff."""
    tables = Tables(spark, data_dir)
    pairs_df = counts.filter_known_stations(
        counts.get_distinct_pairs(tables.ridership),
        counts.build_station_name_lookup(tables.stations),
    )
    return requests.build_request_grid(pairs_df.select(*OD_PAIR_KEY), cutoff, days)


def filter_pair(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return history through the cutoff, at all hours, for each OD pair in the series requests."""
    tables = Tables(spark, data_dir)
    history_df = counts.filter_through_cutoff(
        counts.truncate_to_date(tables.history), cutoff
    )
    return counts.filter_by_pairs(history_df, tables.series_requests).select(
        schemas.HISTORY.names
    )


def request_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Compute history features for future trip requests from the counts through the cutoff."""
    tables = Tables(spark, data_dir)
    stations = counts.build_station_name_lookup(tables.stations)
    history_df = counts.stage_usable_counts(
        counts.filter_through_cutoff(tables.ridership, cutoff), stations
    )
    observed_dates = ObservedDates.of(history_df)
    requests_df = counts.filter_after_cutoff(tables.trip_requests, cutoff).filter(
        is_clock_hour()
    )
    requests_df = counts.filter_known_stations(requests_df, stations)
    statistics, recent_history = run_concurrently(
        spark,
        lambda: DemandStatistics.fit(
            checkpoint(aggregate_series(history_df)), observed_dates
        ),
        lambda: RecentHistory.of(history_df, observed_dates),
    )
    requests_df = recent_history.attach_to(statistics.attach_to(requests_df))
    return requests_df.withColumns(
        build_history_features(col("recent"), hour_index())
    ).select(
        "request_id",
        "time_diff_hours",
        "lag1_ridership",
        "lag24_ridership",
        "pair_freq",
        "roll7_mean_od",
        "weekly_pattern_std",
        "avg_ridership_origin_hour",
    )
