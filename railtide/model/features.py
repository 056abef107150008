"""Unencoded features for historical counts and for requests on later dates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from railtide.concurrency import run_concurrently
from railtide.defaults import COUNT_KEY, OD_PAIR_KEY, SERIES_KEY, SLOT_KEY
from railtide.functions.calendar import hour_index
from railtide.functions.text import pair_key
from railtide.operators.counts import (
    filter_known_stations,
    drop_incomplete_rows,
    with_row_id,
    drop_null_keys,
    stage_usable_counts,
    build_station_name_lookup,
    filter_through_cutoff,
)
from railtide.operators.features import Network
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.panel import ObservedDates
from railtide.operators.point_in_time import HISTORY_INPUTS, PointInTimeHistory
from railtide.operators.recent import RecentHistory, build_history_features
from railtide.operators.skew import get_heavy_task_count
from railtide.operators.statistics import (
    DemandStatistics,
    join_series,
    aggregate_series,
)
from railtide.operators.timeline import Timeline
from railtide.sources.tables import Tables
from railtide.sources.workspace import checkpoint, stage

# Adds encoded columns to distinct series before they are joined to the much larger row-level data.
EncodeFn = Callable[[DataFrame], DataFrame]


def _identity_encode(series: DataFrame) -> DataFrame:
    return series


@dataclass(frozen=True)
class RequestFeatures:
    """Fitted state that computes features for a series and date without the training counts."""

    network: Network
    statistics: DemandStatistics
    recent: RecentHistory

    def table(
        self, requests: DataFrame, encode: EncodeFn = _identity_encode
    ) -> DataFrame:
        """Build the feature table for rows with a slot key, computing series features only once."""
        requests = stage(requests)
        series_sizes_df = checkpoint(
            requests.groupBy(*SERIES_KEY).agg(count("*").alias("rows"))
        )
        series_lookup = Lookup.of(
            self.describe(series_sizes_df.select(*SERIES_KEY), encode), *SERIES_KEY
        )
        partitioned_df = requests.repartition(
            get_heavy_task_count(requests), *requests.columns
        )
        return self.with_day_features(
            join_lookups(partitioned_df, series_lookup, sums=series_sizes_df)
        )

    def describe(
        self, series: DataFrame, encode: EncodeFn = _identity_encode
    ) -> DataFrame:
        """Add ``recent`` history and date-independent features to materialized, distinct series."""
        pair_features_df = encode(checkpoint(self.network.pair_features(series)))
        history_df = self.recent.attach_to(self.statistics.attach_to(series))
        return _join_pair_features(history_df, pair_features_df).repartition(
            get_heavy_task_count(series), *SERIES_KEY
        )

    def with_day_features(self, series_features_df: DataFrame) -> DataFrame:
        """Add the features derived from ``date`` and ``recent`` to the output of ``describe``."""
        return self.network.with_day_features(series_features_df).withColumns(
            self._history_inputs
        )

    @cached_property
    def _history_inputs(self) -> dict[str, Column]:
        return build_history_features(col("recent"), hour_index())


@dataclass(frozen=True)
class CountFeatures:
    """Features of the usable counts, each kept at its own grain until ``table`` joins them.

    Statistics and hot key sizes all come from ``sums``, computed in one pass over the counts.
    Pairs with an unknown station are filtered only from ``sums``; their rows do not affect other
    pairs and are dropped by the final join.
    """

    counts: DataFrame
    network: Network
    sums: DataFrame
    dates: ObservedDates
    statistics: DemandStatistics
    pairs: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls, tables: Tables, counts: DataFrame, network: Network | None = None
    ) -> CountFeatures:
        """Compute features for ``counts``, optionally reusing a ``network`` of the same tables."""
        counts = with_row_id(drop_incomplete_rows(counts))
        rail_network, (sums, dates) = run_concurrently(
            tables.spark,
            lambda: network or Network.of(tables),
            lambda: _compute_sums_and_dates(
                counts, build_station_name_lookup(tables.stations)
            ),
        )
        pairs, statistics, rows = run_concurrently(
            tables.spark,
            lambda: checkpoint(rail_network.pair_features(sums)),
            lambda: DemandStatistics.fit(sums, dates),
            lambda: Timeline.of(counts, sums)
            .with_lags()
            .with_rolling_mean(dates)
            .result(),
        )
        return cls(counts, rail_network, sums, dates, statistics, pairs, rows)

    def table(self, encode: EncodeFn = _identity_encode) -> DataFrame:
        """Build one feature row per usable count. Wide columns are joined only after sorting."""
        pairs = encode(self.pairs).withColumn("orig_dest_pair", pair_key())
        return self.network.with_day_features(self.with_statistics(pairs))

    def with_statistics(self, pairs: DataFrame | None = None) -> DataFrame:
        """Return the usable counts with all history features and any columns from ``pairs``."""
        series_stats_df = self.statistics.attach_to(self.sums.select(*SERIES_KEY)).drop(
            "orig_dest_pair"
        )
        return join_series(self.rows, series_stats_df, self.sums, pairs)

    def for_requests(self, cutoff: date) -> RequestFeatures:
        """Build request features using only the counts on or before ``cutoff``."""
        history_df = self.counts
        dates = self.dates
        statistics = self.statistics
        if max(dates.as_dates(), default=cutoff) > cutoff:
            history_df = filter_through_cutoff(history_df, cutoff)
            sums, dates = _compute_sums_and_dates(history_df, self.network.stations)
            statistics = DemandStatistics.fit(sums, dates)
        return RequestFeatures(
            self.network, statistics, RecentHistory.of(history_df, dates)
        )


@dataclass(frozen=True)
class RowFeatures:
    """Computes features for any row, choosing its history based only on that row's values.

    Training rows, identified by the keys of ``fitted``, get the same features as in training.
    Other rows dated after ``cutoff`` are treated as requests. The rest, such as holdout rows, get
    point-in-time features from the training counts up to their own timestamp.
    """

    fitted: Lookup
    past: PointInTimeHistory
    requests: RequestFeatures
    cutoff: date

    @classmethod
    def fit(
        cls, tables: Tables, counts: DataFrame, network: Network, cutoff: date
    ) -> RowFeatures:
        features = CountFeatures.of(tables, counts, network)
        key_columns = [name for name in COUNT_KEY if name in counts.columns]
        grouped = features.with_statistics().groupBy(*key_columns)
        usable_df = stage_usable_counts(
            features.counts, _build_station_name_lookup(network.stations)
        )
        components = run_concurrently(
            tables.spark,
            lambda: Lookup.of(
                grouped.agg(F.max(struct(*HISTORY_INPUTS)).alias("_own")), *key_columns
            ),
            lambda: PointInTimeHistory.of(usable_df, features.sums),
            lambda: features.for_requests(cutoff),
        )
        return cls(*components, cutoff)

    def table(self, rows: DataFrame) -> DataFrame:
        """Build the feature table, dropping rows with a null key, null count or unknown station."""
        rows = (
            drop_incomplete_rows(rows)
            if "ridership" in rows.columns
            else drop_null_keys(rows)
        )
        rows = filter_known_stations(
            rows, _build_station_name_lookup(self.requests.network.stations)
        )
        unmatched_df, override_columns = rows, []
        if set(self.fitted.keys) <= set(rows.columns):
            rows = stage(join_lookups(rows, self.fitted))
            unmatched_df, override_columns = rows.filter("_own IS NULL"), ["_own"]
        past_slots_df = checkpoint(
            filter_through_cutoff(unmatched_df, self.cutoff)
            .select(*SLOT_KEY)
            .distinct()
        )
        if not past_slots_df.isEmpty():
            rows = join_lookups(rows, self.past.inputs(past_slots_df))
            rows = rows.withColumn("_then", struct(*HISTORY_INPUTS))
            rows, override_columns = rows.drop("known_dates", *HISTORY_INPUTS), [
                *override_columns,
                "_then",
            ]
        history_features = {
            name: coalesce(
                *(col(override)[name] for override in override_columns), name
            )
            for name in HISTORY_INPUTS
        }
        features_df = (
            self.requests.table(rows)
            .withColumns(history_features)
            .drop(*override_columns)
        )
        return features_df.withColumn("is_first_record", col("time_diff_hours") == 0)


def _compute_sums_and_dates(
    counts: DataFrame, stations: Lookup
) -> tuple[DataFrame, ObservedDates]:
    """Return series aggregates (with min and max counts) and observed dates for known stations."""
    min_max_aggs = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")

    def compute_sums() -> DataFrame:
        sums = filter_known_stations(
            stage(aggregate_series(counts, *min_max_aggs)), stations
        )
        return sums if stations.fits_broadcast else stage(sums)

    # Collecting the dates in the same aggregation would make Spark sort all slots by station name.
    def collect_dates() -> ObservedDates:
        return ObservedDates.of(
            filter_known_stations(counts.select(*SLOT_KEY), stations)
        )

    return tuple(run_concurrently(counts.sparkSession, compute_sums, collect_dates))


def _build_station_name_lookup(stations: Lookup) -> Lookup:
    """Keep only station names, which can be broadcast even when the features are too large."""
    return stations.reduced(stations.table.select("station"), "station")


def _join_pair_features(series: DataFrame, pairs: DataFrame) -> DataFrame:
    # Each pair has one series per hour, so the join keys are not skewed.
    return series.join(pairs.drop("orig_dest_pair"), list(OD_PAIR_KEY), "left")
