"""Streaming aggregations over incoming files of typed ridership counts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    flatten,
    max_by,
    sort_array,
    struct,
    to_date,
    window,
)

from railtide.defaults import LAG_ROWS, OD_PAIR_KEY, SLOT_KEY
from railtide.functions.calendar import hour_timestamp
from railtide.functions.numbers import null_safe_sum
from railtide.functions.text import any_null
from railtide.operators.counts import (
    truncate_to_date,
    drop_incomplete_rows,
    drop_null_keys,
    filter_by_pairs,
)
from railtide.operators.incremental import merge_by_date
from railtide.operators.recent import get_latest_pair_rows
from railtide.operators.skew import aggregate_in_bounded_tasks
from railtide.sources.published import PublishedTable, read_published
from railtide.sources.tables import Tables
from railtide.sources.workspace import resolve_output_dir, stage
from railtide.streaming.runner import BatchProgress, consume_file_stream


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``daily_totals`` per series and date as history files arrive."""
    table = PublishedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_totals", by_date=True
    )

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        totals_df = (
            drop_null_keys(truncate_to_date(batch_df))
            .groupBy(*SLOT_KEY)
            .agg(
                null_safe_sum("ridership").alias("total"),
                count("*").alias("source_rows"),
            )
        )
        merge_by_date(
            table, totals_df, _make_sum_merger("total", "source_rows"), **progress
        )

    consume_file_stream(
        Tables(spark, data_dir), "ridership_history", process_batch, table, interval
    )
    return table.read()


def stream_origin_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    window_hours: int = 3,
) -> DataFrame:
    """Maintain ``origin_load``, the departing passengers per station in windows that slide hourly."""
    table = PublishedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/origin_load", by_date=True
    )

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        valid_df = truncate_to_date(batch_df).filter(
            ~any_null("origin", "date", "hour", "ridership")
        )
        windows_df = aggregate_origin_windows(valid_df, window_hours)
        merge_by_date(table, windows_df, _make_sum_merger("passengers"), **progress)

    consume_file_stream(
        Tables(spark, data_dir), "ridership_history", process_batch, table, interval
    )
    return table.read().drop("date")


def aggregate_origin_windows(counts: DataFrame, window_hours: int) -> DataFrame:
    """Sum ridership into ``passengers`` for each origin and non-empty sliding window."""
    window_start = window("ts", f"{window_hours} hours", "1 hour")["start"]

    def sum_by_window(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("origin", hour_timestamp().alias("ts"))
            .agg(F.sum("ridership").alias("passengers"))
            .groupBy("origin", window_start.alias("window_start"))
            .agg(F.sum("passengers").alias("passengers"))
            .withColumn("date", to_date("window_start"))
        )

    return aggregate_in_bounded_tasks(counts, ["origin"], sum_by_window)


def stream_pair_lags(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    condense_every: int = 8,
) -> DataFrame:
    """Maintain ``pair_lags``, each OD pair's latest timestamp and lags, from out-of-order counts.

    State is limited to the latest 24 rows per pair: a late row is either merged into them
    or is too old to affect a lag. Each micro-batch appends only the pairs it updates, and
    ``read_pair_lags`` returns the latest entry per pair. Every ``condense_every`` batches, the
    table is compacted to remove superseded entries.
    """
    if condense_every < 1:
        raise ValueError("condense_every must be at least 1")
    table = PublishedTable(spark, f"{resolve_output_dir(spark, output_dir)}/pair_lags")

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        valid_df = drop_incomplete_rows(truncate_to_date(batch_df))
        entry = struct(hour_timestamp().alias("ts"), "row_id", "ridership")
        recent_df = get_latest_pair_rows(valid_df).select(
            *OD_PAIR_KEY, array(entry).alias("tail")
        )
        row_counts_df = stage(
            valid_df.groupBy(*OD_PAIR_KEY).agg(count("*").alias("pair_rows"))
        )
        combined_df = recent_df.unionByName(row_counts_df, allowMissingColumns=True)
        if table.exists():
            existing_df = _get_latest_entries(
                filter_by_pairs(table.read(), row_counts_df)
            )
            combined_df = combined_df.unionByName(
                existing_df.select(combined_df.columns)
            )
        newest_first = sort_array(flatten(collect_list("tail")), asc=False)
        state_df = combined_df.groupBy(*OD_PAIR_KEY).agg(
            F.sum("pair_rows").alias("pair_rows"),
            F.slice(newest_first, 1, LAG_ROWS).alias("tail"),
        )
        updates_df = state_df.selectExpr(
            "*",
            "tail[0].ts AS last_ts",
            "double(tail[0].ridership) AS lag1_ridership",
            f"double(coalesce(get(tail, {LAG_ROWS - 1}).ridership, 0)) AS lag24_ridership",
            f"{progress['batch']}L AS batch",
        )
        if table.exists() and (progress["batch"] + 1) % condense_every == 0:
            table.replace(
                _get_latest_entries(updates_df.unionByName(table.read())), **progress
            )
        else:
            table.append(updates_df, **progress)

    consume_file_stream(
        Tables(spark, data_dir), "ridership_history", process_batch, table, interval
    )
    return read_pair_lags(spark, table.path)


def read_pair_lags(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest values for each OD pair from the table written by ``stream_pair_lags``."""
    return _get_latest_entries(read_published(spark, path).drop("tail")).drop("batch")


def _get_latest_entries(df: DataFrame) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in OD_PAIR_KEY))
    latest_df = df.groupBy(*OD_PAIR_KEY).agg(max_by(values, "batch").alias("newest"))
    return latest_df.select(*OD_PAIR_KEY, "newest.*")


def _make_sum_merger(*sums: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that sums the columns in ``sums``, grouping by all other columns."""

    def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        group_keys = [name for name in new_df.columns if name not in sums]
        grouped = existing_df.unionByName(new_df).groupBy(*group_keys)
        return grouped.agg(*(F.sum(name).alias(name) for name in sums)).select(
            new_df.columns
        )

    return merge
