"""Jobs that compute totals, statistics, time gaps and lag features from historical ridership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from railtide.defaults import CUTOFF_DATE, OD_PAIR_KEY, SERIES_KEY, SLOT_KEY
from railtide.functions.calendar import hour_timestamp
from railtide.functions.text import any_null
from railtide.operators import panel, statistics, timeline
from railtide.operators.bucketed import BucketedCounts
from railtide.operators.counts import (
    truncate_to_date,
    drop_incomplete_rows,
    drop_null_keys,
    filter_through_cutoff,
)
from railtide.operators.panel import ObservedDates
from railtide.operators.recent import get_latest_pair_rows
from railtide.operators.skew import get_shuffle_partitions
from railtide.operators.timeline import Timeline
from railtide.sources.published import publish
from railtide.sources.tables import Tables
from railtide.sources.workspace import checkpoint, resolve_output_dir


def pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination (OD) pair key and frequency-encode it by its share of rows."""
    counts_df = Tables(spark, data_dir).ridership.filter(~any_null(*OD_PAIR_KEY))
    return statistics.compute_pair_frequency(statistics.aggregate_pairs(counts_df))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ridership by OD pair, hour and date."""
    return panel.compute_daily_totals(_read_counts_with_valid_keys(spark, data_dir))


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the sparse counts to one row per series and observed date."""
    return panel.build_dense_panel(_read_counts_with_valid_keys(spark, data_dir))


def series_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of daily totals per series, including zero-ridership days."""
    counts_df = _read_counts_with_valid_keys(spark, data_dir)
    series_agg_df = statistics.aggregate_series(counts_df)
    return series_agg_df.select(
        *SERIES_KEY, statistics.compute_daily_std(panel.count_dates(counts_df))
    )


def origin_hour_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ridership per observed date for each origin and hour."""
    counts_df = _read_counts_with_valid_keys(spark, data_dir)
    return statistics.compute_origin_hour_average(
        counts_df, "ridership", panel.count_dates(counts_df)
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' rolling mean over the previous seven observed dates."""
    counts_df = _read_counts_with_valid_keys(spark, data_dir)
    rolling_df = panel.with_rolling_mean(
        panel.compute_daily_totals(counts_df), ObservedDates.of(counts_df)
    )
    return rolling_df.select(*SLOT_KEY, "roll7_mean_od")


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each OD pair's rows by time and compute the hours since the previous row."""
    gaps_df = (
        Timeline.of(_read_counts_with_valid_keys(spark, data_dir))
        .with_lags()
        .with_position()
        .result()
    )
    return gaps_df.select(
        "row_id", *OD_PAIR_KEY, "position", "time_diff_hours", "is_first_record"
    )


def ridership_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-row and 24-row ridership lags per OD pair, and the change from the 24-row lag."""
    lags_df = (
        Timeline.of(_read_counts_with_valid_keys(spark, data_dir)).with_lags().result()
    )
    return lags_df.select(
        "row_id", "lag1_ridership", "lag24_ridership", "delta_vs_yday"
    )


def attach_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rolling mean, series standard deviation and origin-hour average to each row."""
    counts_df = _read_counts_with_valid_keys(spark, data_dir)
    dates = ObservedDates.of(counts_df)
    series_agg_df = checkpoint(statistics.aggregate_series(counts_df))
    stat_cols = ("weekly_pattern_std", "avg_ridership_origin_hour")
    stats_df = statistics.compute_series_statistics(
        series_agg_df, lit(dates.count)
    ).select(*SERIES_KEY, *stat_cols)
    rolling_df = Timeline.of(counts_df, series_agg_df).with_rolling_mean(dates).result()
    return statistics.join_series(rolling_df, stats_df, series_agg_df).select(
        "row_id", "roll7_mean_od", *stat_cols
    )


def bucketed_history_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    buckets: int | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Write the counts bucketed and sorted by OD pair, then compute time gaps, lags and statistics.

    The table is written to ``bucketed_counts``, by default with one bucket per shuffle partition.
    If ``reuse`` is set and the table exists, it is read instead of the source counts, and only
    its skewed pairs are shuffled.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/bucketed_counts"
    if not (reuse and BucketedCounts.read(spark, path)):
        counts_df = _read_counts_with_valid_keys(spark, data_dir)
        BucketedCounts.write(
            counts_df, path, buckets or get_shuffle_partitions(counts_df)
        )
    gap_cols = ("position", "time_diff_hours", "is_first_record")
    lag_cols = ("lag1_ridership", "lag24_ridership", "delta_vs_yday")
    stat_cols = ("roll7_mean_od", "weekly_pattern_std", "avg_ridership_origin_hour")
    return (
        BucketedCounts.read(spark, path)
        .with_statistics()
        .select("row_id", *gap_cols, *lag_cols, *stat_cols)
    )


def clock_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lags, since a 24-row lag is not one day for sparse OD pairs."""
    return timeline.compute_time_lags(_read_counts_with_valid_keys(spark, data_dir))


def history_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Publish the latest 24 rows per OD pair through the cutoff date as ``history_tail``."""
    latest_df = get_latest_pair_rows(
        _read_history_through_cutoff(spark, data_dir, cutoff)
    ).select(
        *OD_PAIR_KEY, "recency", "row_id", hour_timestamp().alias("ts"), "ridership"
    )
    return publish(latest_df, f"{resolve_output_dir(spark, output_dir)}/history_tail")


def recent_daily_matrix(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Pivot each series' totals for the last seven observed dates into columns."""
    history_df = _read_history_through_cutoff(spark, data_dir, cutoff)
    return panel.get_recent_totals(history_df, ObservedDates.of(history_df))


def _read_counts_with_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_keys(Tables(spark, data_dir).ridership)


def _read_history_through_cutoff(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    return drop_incomplete_rows(
        filter_through_cutoff(truncate_to_date(Tables(spark, data_dir).history), cutoff)
    )
