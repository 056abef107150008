"""Daily totals per series, treated as a sparse panel in which missing rows count as zero.

The panel's time axis is the *observed* dates: those that occur anywhere in the input.
Windows here run over daily totals, so each window partition has at most one row per date.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import IntegerType

from railtide.defaults import OD_PAIR_KEY, ROLLING_DATES, SERIES_KEY, SLOT_KEY
from railtide.functions.numbers import null_safe_sum
from railtide.operators.skew import aggregate_in_bounded_tasks
from railtide.sources.literals import literal_array, single_row_df

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class ObservedDates:
    """The sorted distinct dates of a table, as days since the Unix epoch.

    There are at most 366 per year regardless of table size, so they are safe to collect
    to the driver and to broadcast.
    """

    days: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> ObservedDates:
        days_df = df.select("date").distinct().select(unix_date("date"))
        return cls(sorted(day for (day,) in days_df.collect() if day is not None))

    @classmethod
    def listed(cls, dates: Iterable[date]) -> ObservedDates:
        return cls(sorted({(day - _EPOCH).days for day in dates}))

    @property
    def count(self) -> int:
        return len(self.days)

    def as_dates(self) -> list[date]:
        return [_EPOCH + timedelta(day) for day in self.days]

    def last(self, n: int) -> ObservedDates:
        return ObservedDates(self.days[-n:])

    def as_array(self) -> Column:
        return literal_array(self.days, IntegerType())

    def with_rank(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these dates and add a 1-based ``date_rank``."""
        return df.join(self._ranks(df.sparkSession), "date")

    def with_date(self, df: DataFrame) -> DataFrame:
        return df.join(self._ranks(df.sparkSession), "date_rank")

    def _ranks(self, spark: SparkSession) -> DataFrame:
        exploded_df = single_row_df(spark).select(posexplode(self.as_array()))
        ranks_df = exploded_df.selectExpr(
            "date_from_unix_date(col) AS date", "pos + 1 AS date_rank"
        )
        return broadcast(ranks_df)


def count_dates(df: DataFrame) -> Column:
    """Return the number of observed dates as a scalar subquery."""
    return df.agg(count_distinct("date")).scalar()


def compute_daily_totals(counts_df: DataFrame) -> DataFrame:
    """Return one row per slot with its summed ridership as ``total``."""
    total = null_safe_sum("ridership").alias("total")
    return aggregate_in_bounded_tasks(
        counts_df, OD_PAIR_KEY, lambda df: df.groupBy(*SLOT_KEY).agg(total)
    )


def aggregate_slots(counts_df: DataFrame) -> DataFrame:
    """Aggregate as in ``compute_daily_totals``, adding row counts and min and max ridership."""
    return counts_df.groupBy(*SLOT_KEY).agg(
        null_safe_sum("ridership").alias("total"),
        F.count("*").alias("rows"),
        F.min("ridership").alias("lowest"),
        F.max("ridership").alias("highest"),
    )


def trailing_sum(value_col: str, series_key: Sequence[str] = SERIES_KEY) -> Column:
    """Sum ``value_col`` over the previous seven observed dates, excluding the current one.

    The window uses a range frame over date ranks, so missing dates count as zero without
    being materialized.
    """
    window = (
        Window.partitionBy(*series_key)
        .orderBy("date_rank")
        .rangeBetween(-ROLLING_DATES, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def trailing_mean(value_col: str, series_key: Sequence[str] = SERIES_KEY) -> Column:
    """Average ``value_col`` over up to seven previous observed dates; 0 on the first date."""
    num_dates = greatest(least(col("date_rank") - 1, lit(ROLLING_DATES)), lit(1))
    return trailing_sum(value_col, series_key) / num_dates


def with_rolling_mean(
    totals_df: DataFrame, dates: ObservedDates, value_col: str = "total"
) -> DataFrame:
    """Add ``roll7_mean_od`` to ``totals_df``, which must have one row per slot."""
    ranked_df = dates.with_rank(totals_df)
    return ranked_df.withColumn("roll7_mean_od", trailing_mean(value_col)).drop(
        "date_rank"
    )


def fill_gaps(
    ranked_df: DataFrame, last_rank: int, reach: int | None = None
) -> DataFrame:
    """Add rows with a ``total`` of 0 for the date ranks missing from each series.

    Each row generates the rows for the gap that follows it. If ``reach`` is set, at most that
    many ranks are filled per gap, and ranks before a series' first row are not filled.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("date_rank")
    rank = col("date_rank")
    fill_start = rank
    fill_end = lead(rank, 1, last_rank + 1).over(window) - 1
    if reach is None:
        fill_start = when(row_number().over(window) == 1, 1).otherwise(rank)
    else:
        fill_end = least(fill_end, rank + reach)
    return (
        ranked_df.withColumn("_ranks", sequence(fill_start, fill_end))
        .withColumn("_rank", explode("_ranks"))
        .withColumns(
            {
                "total": when(col("_rank") == rank, col("total")).otherwise(0),
                "date_rank": col("_rank"),
            }
        )
        .drop("_ranks", "_rank", "date")
    )


def build_dense_panel(counts_df: DataFrame) -> DataFrame:
    """Build a zero-filled panel with one row per series and observed date."""
    dates = ObservedDates.of(counts_df)
    filled_df = fill_gaps(dates.with_rank(compute_daily_totals(counts_df)), dates.count)
    return dates.with_date(filled_df).select(*SLOT_KEY, "total")


def get_recent_totals(counts_df: DataFrame, dates: ObservedDates) -> DataFrame:
    """Pivot each series' totals for the last seven observed dates into columns.

    The columns are ``back_1`` (latest) to ``back_7``. Those with no observed date are null.
    """

    def sum_for_rank(rank: int) -> Column:
        if rank < 1:
            return lit(None).cast("long")
        return F.sum(when(col("date_rank") == rank, col("ridership")).otherwise(0))

    total_cols = (
        sum_for_rank(dates.count - n).alias(f"back_{n + 1}")
        for n in range(ROLLING_DATES)
    )
    return dates.with_rank(counts_df).groupBy(*SERIES_KEY).agg(*total_cols)
