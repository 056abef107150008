"""Jobs that convert origin-destination counts into track segment loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)

from railtide.defaults import OD_PAIR_KEY, SERIES_KEY
from railtide.functions.numbers import snap_to_zero
from railtide.operators.counts import drop_incomplete_rows
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.panel import ObservedDates, compute_daily_totals
from railtide.operators.routing import (
    SEGMENT_KEYS,
    compute_segment_shares,
    build_segments,
)
from railtide.operators.skew import get_bounded_task_count
from railtide.operators.statistics import aggregate_pairs
from railtide.sources.published import publish
from railtide.sources.tables import Tables
from railtide.sources.workspace import resolve_output_dir, stage


def segment_loads(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean and peak load for each track segment and hour.

    Each count is split equally across the routes with the fewest segments, with no transfer penalty.
    ``daily_mean`` is per observed date and ``peak_load`` is the maximum on any one date. Publishes
    ``segment_loads`` and ``unrouted_pairs``, the pairs with distinct endpoints but no route.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    counts = drop_incomplete_rows(tables.ridership)
    pairs = stage(aggregate_pairs(counts))
    shares = Lookup.of(
        compute_segment_shares(pairs, stage(build_segments(tables.lines))), *OD_PAIR_KEY
    )
    unrouted = pairs.filter("origin != destination").join(
        shares.table, list(OD_PAIR_KEY), "left_anti"
    )
    publish(unrouted.drop("rows"), f"{output_path}/unrouted_pairs")

    passengers = F.sum("load")
    date_count = ObservedDates.of(counts).count
    loads = (
        compute_daily_loads(compute_daily_totals(counts), shares, pairs)
        .groupBy(*SEGMENT_KEYS, "hour")
        .agg(
            snap_to_zero(passengers).alias("passengers"),
            snap_to_zero(passengers / max(date_count, 1)).alias("daily_mean"),
            snap_to_zero(F.max("load")).alias("peak_load"),
        )
    )
    return publish(loads, f"{output_path}/segment_loads")


def compute_daily_loads(
    totals: DataFrame, shares: Lookup, pairs: DataFrame
) -> DataFrame:
    """Compute ``load`` per segment, hour and date. ``pairs`` holds per-pair counts in ``rows``.

    Each series is joined to its segments as one row with all its dates in an array, which avoids
    shuffling the station names once per date.
    """
    daily_totals = sort_array(collect_list(struct("date", "total"))).alias("days")
    series = (
        totals.groupBy(*SERIES_KEY)
        .agg(daily_totals)
        .select(*SERIES_KEY, "days.date", "days.total")
    )
    estimated_rows = (
        shares.table.join(pairs, list(OD_PAIR_KEY)).agg(F.sum("rows")).first()[0]
    )
    return (
        join_lookups(series, shares, how="inner", sums=pairs.withColumn("rows", lit(1)))
        .repartition(
            get_bounded_task_count(totals, estimated_rows or 0), *SEGMENT_KEYS, "hour"
        )
        .select(
            *SEGMENT_KEYS,
            "hour",
            "share",
            "total",
            posexplode("date").alias("place", "date"),
        )
        .groupBy(*SEGMENT_KEYS, "hour", "date")
        .agg(F.sum(get("total", "place") * col("share")).alias("load"))
    )
