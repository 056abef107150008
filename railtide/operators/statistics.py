"""Long-run demand statistics per OD pair, series and origin."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    get,
    lit,
    struct,
    try_divide,
    when,
)

from railtide.concurrency import run_concurrently
from railtide.defaults import OD_PAIR_KEY, SERIES_KEY
from railtide.functions.calendar import is_peak
from railtide.functions.numbers import exact_square, population_std, null_safe_sum
from railtide.functions.text import pair_key
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.panel import ObservedDates, aggregate_slots
from railtide.operators.skew import aggregate_in_bounded_tasks

ORIGIN_HOUR_KEYS = ("origin", "hour")


def aggregate_pairs(counts: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and total ``passengers`` per OD pair."""
    return counts.groupBy(*OD_PAIR_KEY).agg(
        count("*").alias("rows"), null_safe_sum("ridership").alias("passengers")
    )


def aggregate_series(
    counts: DataFrame, *extra_aggs: Column, by_pair: bool = False
) -> DataFrame:
    """Compute the per-series aggregates used by statistics and encoders in one pass.

    Returns ``rows``, ``peak_rows``, ``passengers`` and ``squares``, the sum of squared daily
    totals. ``extra_aggs`` are additional aggregates over the output of ``aggregate_slots``.
    Set ``by_pair`` to skip repartitioning when the counts are already partitioned by pair.
    """
    if not by_pair:
        return aggregate_in_bounded_tasks(
            counts,
            OD_PAIR_KEY,
            lambda rows: aggregate_series(rows, *extra_aggs, by_pair=True),
        )
    return (
        aggregate_slots(counts)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(when(is_peak(), col("rows")).otherwise(0)).alias("peak_rows"),
            F.sum("total").alias("passengers"),
            F.sum(exact_square(col("total"))).alias("squares"),
            *extra_aggs,
        )
    )


def compute_pair_frequency(sums: DataFrame) -> DataFrame:
    """Compute each pair key's row count and share of all rows from pair or series aggregates."""
    pair_counts = sums.groupBy(pair_key().alias("orig_dest_pair")).agg(
        F.sum("rows").alias("pair_rows")
    )
    return pair_counts.withColumn(
        "pair_freq", col("pair_rows") / sums.agg(F.sum("rows")).scalar()
    )


def compute_daily_std(date_count: Column) -> Column:
    """Compute the standard deviation over all observed dates, including zeros.

    Expects the columns produced by ``aggregate_series``.
    """
    std = population_std(col("passengers"), col("squares"), date_count)
    return std.alias("weekly_pattern_std")


def compute_origin_hour_average(
    rows: DataFrame, value_column: str, date_count: Column
) -> DataFrame:
    """Compute the average passengers per observed date for each origin and hour."""
    average = try_divide(null_safe_sum(value_column), date_count)
    return rows.groupBy(*ORIGIN_HOUR_KEYS).agg(
        average.alias("avg_ridership_origin_hour")
    )


def compute_series_statistics(sums: DataFrame, date_count: Column) -> DataFrame:
    """Compute each series' daily mean, standard deviation and origin-hour average.

    ``sums`` is the output of ``aggregate_series``.
    """
    averages = Lookup.of(
        compute_origin_hour_average(sums, "passengers", date_count), *ORIGIN_HOUR_KEYS
    )
    return join_lookups(sums, averages).select(
        *SERIES_KEY,
        date_count.cast("long").alias("observed_dates"),
        try_divide("passengers", date_count).alias("daily_mean"),
        compute_daily_std(date_count),
        "avg_ridership_origin_hour",
    )


def join_series(
    rows: DataFrame, series: DataFrame, sums: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Join the ``series`` and ``pairs`` columns to ``rows``, dropping pairs that have no series.

    The series are nested by pair, so rows that are partitioned by pair are not shuffled again.
    """
    value_columns = [name for name in series.columns if name not in SERIES_KEY]
    nested = series.groupBy(*OD_PAIR_KEY).agg(
        collect_list(struct("hour", *value_columns)).alias("_series")
    )
    nested = nested.withColumn("_hours", col("_series.hour"))
    if pairs is not None:
        nested = nested.join(pairs, list(OD_PAIR_KEY), "left")
    matched_series = get(
        "_series", array_position("_hours", col("hour")).cast("int") - 1
    )
    joined = join_lookups(rows, Lookup.of(nested, *OD_PAIR_KEY), how="inner", sums=sums)
    return joined.withColumns(
        {name: matched_series[name] for name in value_columns}
    ).drop("_series", "_hours")


@dataclass(frozen=True)
class DemandStatistics:
    """Lookups for ``pair_freq``, ``weekly_pattern_std`` and ``avg_ridership_origin_hour``."""

    pairs: Lookup
    series: Lookup
    origin_hours: Lookup

    @classmethod
    def fit(cls, sums: DataFrame, dates: ObservedDates) -> DemandStatistics:
        """Build the lookups from the precomputed output of ``aggregate_series``."""
        date_count = lit(dates.count)
        lookups = run_concurrently(
            sums.sparkSession,
            lambda: Lookup.of(
                compute_pair_frequency(sums).drop("pair_rows"), "orig_dest_pair"
            ),
            lambda: Lookup.of(
                sums.select(*SERIES_KEY, compute_daily_std(date_count)), *SERIES_KEY
            ),
            lambda: Lookup.of(
                compute_origin_hour_average(sums, "passengers", date_count),
                *ORIGIN_HOUR_KEYS,
            ),
        )
        return cls(*lookups)

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Add ``orig_dest_pair`` and the statistics, which default to 0 for unseen keys."""
        keyed = rows.withColumn("orig_dest_pair", pair_key())
        joined = join_lookups(keyed, self.pairs, self.series, self.origin_hours)
        return joined.fillna(
            0.0, ["pair_freq", "weekly_pattern_std", "avg_ridership_origin_hour"]
        )
