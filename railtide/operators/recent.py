"""The recent history needed to compute a forecast's time gap, lag and rolling mean features.

Each row stores it in a single struct column, ``recent``: the OD pair's last hour index and last
24 counts, and the series' last seven daily totals. Both arrays are ordered newest first. A
recursive forecast only needs to prepend its predictions to them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from railtide.concurrency import run_concurrently
from railtide.defaults import LAG_ROWS, OD_PAIR_KEY, ROLLING_DATES, SERIES_KEY
from railtide.functions.calendar import hour_index
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.ordering import get_last_n_rows
from railtide.operators.panel import ObservedDates, get_recent_totals
from railtide.operators.timeline import TIME_ORDER


def get_latest_pair_rows(counts_df: DataFrame) -> DataFrame:
    """Return the last 24 rows per OD pair, with ``hour_index`` and ``recency`` (1 is latest)."""
    indexed_df = counts_df.withColumn("hour_index", hour_index())
    return get_last_n_rows(
        indexed_df, OD_PAIR_KEY, TIME_ORDER, LAG_ROWS, rank="recency"
    )


@dataclass(frozen=True)
class RecentHistory:
    """Recent history lookups by OD pair and series; ``dates`` is the number of totals per series."""

    pairs: Lookup
    series: Lookup
    dates: int

    @classmethod
    def of(cls, counts_df: DataFrame, dates: ObservedDates) -> RecentHistory:
        """Build the recent history lookups from ``counts_df``.

        ``dates`` must cover the full history, even if ``counts_df`` has only a subset of pairs.
        """
        counts_newest_first = sort_array(collect_list(struct("recency", "ridership")))[
            "ridership"
        ]
        pairs_df = (
            get_latest_pair_rows(counts_df)
            .groupBy(*OD_PAIR_KEY)
            .agg(
                F.max("hour_index").alias("last_hour"),
                counts_newest_first.alias("last_counts"),
            )
        )
        recent_dates = dates.last(ROLLING_DATES)
        recent_df = counts_df.filter(col("date").isin(recent_dates.as_dates()))
        totals = array(*(f"back_{n + 1}" for n in range(recent_dates.count))).cast(
            "array<long>"
        )
        series_df = get_recent_totals(recent_df, recent_dates).select(
            *SERIES_KEY, totals.alias("last_totals")
        )
        lookup_jobs = partial(Lookup.of, pairs_df, *OD_PAIR_KEY), partial(
            Lookup.of, series_df, *SERIES_KEY
        )
        return cls(
            *run_concurrently(counts_df.sparkSession, *lookup_jobs), recent_dates.count
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add the ``recent`` struct to ``df``, which must contain the series key.

        An unseen series gets an empty history.
        """
        zeros_sql = f"array_repeat(0L, {self.dates})"
        return join_lookups(df, self.pairs, self.series).selectExpr(
            "* EXCEPT (last_hour, last_counts, last_totals)",
            f"""named_struct(
                'hour', last_hour,
                'counts', CAST(coalesce(last_counts, array()) AS array<double>),
                'totals', CAST(coalesce(last_totals, {zeros_sql}) AS array<double>)
            ) AS recent""",
        )


def build_history_features(
    history: Column, current_hour_index: Column
) -> dict[str, Column]:
    """Build the model's history features at ``current_hour_index``. Missing values default to 0."""
    zero = lit(0.0)
    gap_hours = coalesce((current_hour_index - history["hour"]).cast("double"), zero)
    rolling_sum = aggregate(history["totals"], zero, lambda acc, total: acc + total)
    return {
        "time_diff_hours": gap_hours,
        "is_first_record": gap_hours == 0,
        "lag1_ridership": coalesce(get(history["counts"], 0), zero),
        "lag24_ridership": coalesce(get(history["counts"], LAG_ROWS - 1), zero),
        "roll7_mean_od": coalesce(
            try_divide(rolling_sum, size(history["totals"])), zero
        ),
    }


def append_to_history(
    history: Column, current_hour_index: Column, values: Column
) -> Column:
    """Return ``history`` advanced by one day per element of ``values``.

    ``values`` is ordered newest first, and its first element corresponds to ``current_hour_index``.
    """
    return struct(
        current_hour_index.alias("hour"),
        F.slice(concat(values, history["counts"]), 1, LAG_ROWS).alias("counts"),
        F.slice(concat(values, history["totals"]), 1, ROLLING_DATES).alias("totals"),
    )
