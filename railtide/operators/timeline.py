"""Lag and rolling-window features over each OD pair's history."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from railtide.defaults import LAG_ROWS, OD_PAIR_KEY, SLOT_KEY
from railtide.functions.calendar import hour_index, hour_timestamp
from railtide.functions.numbers import null_safe_sum
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.ordering import OrderedGroups
from railtide.operators.panel import (
    ObservedDates,
    aggregate_slots,
    trailing_mean,
    with_rolling_mean,
)
from railtide.operators.skew import aggregate_in_bounded_tasks

# Break ties within an hour by load order.
TIME_ORDER = ("hour_index", "row_id")


@dataclass(frozen=True)
class Timeline:
    """Keyed count rows ordered by time within each pair. All transformations share one shuffle."""

    groups: OrderedGroups

    @classmethod
    def of(cls, counts: DataFrame, sums: DataFrame | None = None) -> Timeline:
        """Build a timeline. Provide pair or series ``sums`` to avoid a pass to count the rows."""
        indexed = counts.withColumn("hour_index", hour_index())
        return cls(OrderedGroups.of(indexed, OD_PAIR_KEY, TIME_ORDER, sums))

    def with_lags(self) -> Timeline:
        """Add the hours since the pair's previous row, and ridership lagged by 1 and 24 rows."""
        groups = self.groups.with_lags(
            _hour=("hour_index", 1),
            _lag1=("ridership", 1),
            _lag24=("ridership", LAG_ROWS),
        )
        rows = groups.rows.selectExpr(
            "* EXCEPT (_hour, _lag1, _lag24)",
            "double(coalesce(hour_index - _hour, 0)) AS time_diff_hours",
            "coalesce(hour_index = _hour, true) AS is_first_record",
            "double(coalesce(_lag1, 0)) AS lag1_ridership",
            "double(coalesce(_lag24, 0)) AS lag24_ridership",
            "double(ridership) - coalesce(_lag24, 0) AS delta_vs_yday",
        )
        return Timeline(replace(groups, rows=rows))

    def with_position(self) -> Timeline:
        return Timeline(self.groups.with_position("position"))

    def with_rolling_mean(self, dates: ObservedDates) -> Timeline:
        """Add ``roll7_mean_od``, the series' mean over the previous seven observed dates.

        A pair contained in a single task needs only a window function. For a pair split into
        blocks, the mean is computed from its daily totals instead.
        """
        groups = self.groups.dealt()
        rolling_mean = trailing_mean("ridership", [*groups.partition, "hour"])
        rows = (
            dates.with_rank(groups.rows)
            .withColumn("roll7_mean_od", rolling_mean)
            .drop("date_rank")
        )
        if groups.cut_rows is not None:
            mean_lookup = Lookup.of(
                with_rolling_mean(aggregate_slots(groups.cut_rows), dates), *SLOT_KEY
            )
            rows = (
                join_lookups(
                    rows,
                    mean_lookup.on(*SLOT_KEY, _mean="roll7_mean_od"),
                    sums=mean_lookup.table,
                )
                .withColumn("roll7_mean_od", coalesce("_mean", "roll7_mean_od"))
                .drop("_mean")
            )
        return Timeline(replace(groups, rows=rows))

    def result(self) -> DataFrame:
        return self.groups.result().drop("hour_index")


def compute_time_lags(counts: DataFrame) -> DataFrame:
    """Return each pair's hourly totals with their one-hour, one-day and one-week lags.

    Rows are aggregated first, so the window processes only one row per pair and hour.
    """
    return aggregate_in_bounded_tasks(counts, OD_PAIR_KEY, _compute_time_lags)


def _compute_time_lags(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*OD_PAIR_KEY, hour_index().alias("hour_index")).agg(
        F.min(hour_timestamp()).alias("ts"), null_safe_sum("ridership").alias("total")
    )
    pair_window = Window.partitionBy(*OD_PAIR_KEY).orderBy("hour_index")
    lag_columns = {
        name: coalesce(
            F.sum("total").over(pair_window.rangeBetween(-hours, -hours)), lit(0)
        )
        for name, hours in {
            "hour_before": 1,
            "day_before": 24,
            "week_before": 168,
        }.items()
    }
    return totals.withColumns(lag_columns).drop("hour_index")
