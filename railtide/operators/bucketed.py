"""Counts bucketed and sorted by OD pair, so that lag and window features need no shuffle."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, map_from_entries, struct
from pyspark.sql.types import StructType

from railtide.defaults import OD_PAIR_KEY, SERIES_KEY
from railtide.functions.calendar import hour_index
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.ordering import OrderedGroups, split_hot_keys
from railtide.operators.panel import ObservedDates
from railtide.operators.statistics import compute_series_statistics, aggregate_series
from railtide.operators.timeline import TIME_ORDER, Timeline
from railtide.sources import files
from railtide.sources.catalog import register_external_table
from railtide.sources.versions import ManifestStore
from railtide.sources.workspace import checkpoint

_SORT_COLUMNS = (*OD_PAIR_KEY, *TIME_ORDER)
_STATISTIC_COLUMNS = ("weekly_pattern_std", "avg_ridership_origin_hour")


@dataclass(frozen=True)
class BucketedCounts:
    """Counts split into regular pairs (``whole``, a bucketed, sorted table) and hot pairs (``cut``).

    A hot pair would skew its bucket, so it is stored separately, already split into blocks.
    """

    whole: DataFrame
    cut: DataFrame | None
    dates: ObservedDates
    buckets: int

    @staticmethod
    def write(counts: DataFrame, path: str, num_buckets: int) -> None:
        """Write counts with non-null keys as a new version at ``path``; this is their only shuffle."""
        store = ManifestStore(
            counts.sparkSession, files.qualify_path(counts.sparkSession, path)
        )
        version = store.next_name()
        table_name = f"pair_counts_{uuid.uuid4().hex}"
        regular_df, hot_df = split_hot_keys(
            counts.withColumn("hour_index", hour_index()), OD_PAIR_KEY, TIME_ORDER
        )
        # Partitioning and bucketing use the same hash, so each bucket becomes a single sorted file.
        writer = (
            regular_df.repartition(num_buckets, *OD_PAIR_KEY)
            .write.bucketBy(num_buckets, *OD_PAIR_KEY)
            .sortBy(*_SORT_COLUMNS)
        )
        writer.saveAsTable(table_name, "parquet", path=f"{store.root}/{version}/whole")
        if hot_df is not None:
            hot_df.write.parquet(f"{store.root}/{version}/cut")
        metadata = {
            "table": table_name,
            "schema": regular_df.schema.jsonValue(),
            "buckets": num_buckets,
        }
        days = ObservedDates.of(counts).days
        store.commit(version, {**metadata, "has_cut": hot_df is not None, "days": days})

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BucketedCounts | None:
        """Load the current version, if any, registering its table if it is not in the catalog."""
        store = ManifestStore(spark, path)
        if (manifest := store.current()) is None:
            return None
        version_dir = f"{store.root}/{manifest['version']}"
        table_name = manifest["table"]
        if not spark.catalog.tableExists(table_name):
            bucket_spec = f"""CLUSTERED BY ({", ".join(OD_PAIR_KEY)}) SORTED BY ({", ".join(_SORT_COLUMNS)})
                INTO {manifest["buckets"]} BUCKETS"""
            schema = StructType.fromJson(manifest["schema"])
            register_external_table(
                spark, table_name, f"{version_dir}/whole", schema, bucket_spec
            )
        hot_df = (
            spark.read.parquet(f"{version_dir}/cut") if manifest["has_cut"] else None
        )
        return cls(
            spark.table(table_name),
            hot_df,
            ObservedDates(manifest["days"]),
            manifest["buckets"],
        )

    def with_lags(self) -> DataFrame:
        """Return every count with its position, gap, lags and rolling mean."""
        regular_df, hot_df = self._looking_back()
        return regular_df if hot_df is None else regular_df.unionByName(hot_df)

    def with_statistics(self) -> DataFrame:
        """Return ``with_lags`` plus the series standard deviation and origin-hour average.

        The statistics are nested by pair and co-partitioned with the buckets, so the join does not
        shuffle the counts.
        """
        series_sums = aggregate_series(self.whole, by_pair=True)
        series_sums = checkpoint(
            series_sums
            if self.cut is None
            else series_sums.union(aggregate_series(self.cut))
        )
        series_stats = compute_series_statistics(series_sums, lit(self.dates.count))
        stats_lookup = Lookup.of(
            series_stats.select(*SERIES_KEY, *_STATISTIC_COLUMNS), *SERIES_KEY
        )
        stats_by_hour = map_from_entries(
            collect_list(struct("hour", struct(*_STATISTIC_COLUMNS)))
        )
        partitioned_stats = stats_lookup.table.repartition(self.buckets, *OD_PAIR_KEY)
        pair_stats = partitioned_stats.groupBy(*OD_PAIR_KEY).agg(
            stats_by_hour.alias("_hours")
        )

        regular_df, hot_df = self._looking_back()
        stat_cols = {
            name: col("_hours")[col("hour")][name] for name in _STATISTIC_COLUMNS
        }
        regular_df = (
            regular_df.join(pair_stats.hint("merge"), list(OD_PAIR_KEY))
            .withColumns(stat_cols)
            .drop("_hours")
        )
        return (
            regular_df
            if hot_df is None
            else regular_df.unionByName(
                join_lookups(hot_df, stats_lookup, sums=series_sums)
            )
        )

    def _looking_back(self) -> tuple[DataFrame, DataFrame | None]:
        def with_window_features(
            df: DataFrame, hot_rows: DataFrame | None
        ) -> DataFrame:
            timeline = Timeline(OrderedGroups(df, OD_PAIR_KEY, TIME_ORDER, hot_rows))
            return (
                timeline.with_lags()
                .with_position()
                .with_rolling_mean(self.dates)
                .result()
            )

        hot_df = None if self.cut is None else with_window_features(self.cut, self.cut)
        return with_window_features(self.whole, None), hot_df
