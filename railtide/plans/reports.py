"""Reports on ridership demand and baseline forecast accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lag,
    lit,
    min_by,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
    xxhash64,
)

from railtide.defaults import (
    OD_PAIR_KEY,
    PEAK_HOURS,
    ROLLING_DATES,
    SERIES_KEY,
    SLOT_KEY,
)
from railtide.functions.calendar import is_peak
from railtide.functions.numbers import (
    exact_square,
    mean_absolute_error,
    root_mean_squared_error,
    round_passengers,
    scaled_variance,
    truncate_passengers,
)
from railtide.functions.text import any_null
from railtide.operators import network, panel
from railtide.operators.counts import (
    drop_incomplete_rows,
    drop_null_keys,
    get_distinct_pairs,
)
from railtide.operators.holidays import with_next_holiday
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.panel import ObservedDates
from railtide.operators.spatial import with_distance
from railtide.operators.timeline import Timeline
from railtide.sources.tables import Tables
from railtide.sources.workspace import checkpoint

# A rank error of 0.1% for quantiles, and a standard error of 0.8% for distinct counts.
_QUANTILE_ACCURACY = 1000
_SKETCH_BITS = 14

_BASELINES = {
    "lag1": "lag1_ridership",
    "lag24": "lag24_ridership",
    "roll7": "roll7_mean_od",
}


def demand_vs_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly demand with its rolling mean and with the OD pair's previous total."""
    counts_df = drop_null_keys(Tables(spark, data_dir).ridership)
    # Totals have one row per pair, date and hour. The series window reuses this window's shuffle.
    previous_total = lag("total", 1, 0).over(
        Window.partitionBy(*OD_PAIR_KEY).orderBy("date", "hour")
    )
    totals_df = panel.compute_daily_totals(counts_df).withColumn(
        "previous_total", previous_total
    )
    return panel.with_rolling_mean(totals_df, ObservedDates.of(counts_df)).select(
        *SLOT_KEY,
        "total",
        "roll7_mean_od",
        try_divide("total", "roll7_mean_od").alias("ratio_to_mean"),
        "previous_total",
        (col("total") - col("previous_total")).alias("change"),
    )


def demand_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.0
) -> DataFrame:
    """Find hourly totals more than ``threshold`` standard deviations from the rolling mean.

    A missing date can only be an anomalous drop within seven observed dates after one with
    data, so only those dates are zero-filled.
    """
    counts_df = drop_incomplete_rows(Tables(spark, data_dir).ridership)
    dates = ObservedDates.of(counts_df)
    num_dates = lit(dates.count)
    total = col("total")
    series_window = Window.partitionBy(*SERIES_KEY)
    series_sum = F.sum(total).over(series_window)
    sum_squares = F.sum(exact_square(total)).over(series_window)
    nonzero_variance_df = (
        dates.with_rank(panel.compute_daily_totals(counts_df))
        .withColumn("spread", sqrt(scaled_variance(series_sum, sum_squares, num_dates)))
        .filter(col("spread") > 0)
    )
    # Keep the numerator and denominator integral so rounding can't push a z-score of 3 above 3.
    rolling_sum = panel.trailing_sum("total")
    z_score = try_divide(
        (total * ROLLING_DATES - rolling_sum) * num_dates, col("spread") * ROLLING_DATES
    )
    outliers_df = (
        panel.fill_gaps(nonzero_variance_df, dates.count, reach=ROLLING_DATES)
        .withColumns({"roll7_mean_od": rolling_sum / ROLLING_DATES, "z": z_score})
        .filter((col("date_rank") > ROLLING_DATES) & (F.abs("z") > threshold))
    )
    return dates.with_date(outliers_df).select(*SLOT_KEY, "total", "roll7_mean_od", "z")


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, MAE and RMSE by hour for the lag and rolling mean baselines."""
    counts_df = drop_incomplete_rows(Tables(spark, data_dir).ridership)
    predictions_df = (
        Timeline.of(counts_df)
        .with_lags()
        .with_rolling_mean(ObservedDates.of(counts_df))
        .result()
    )
    metric_structs = (
        struct(
            lit(method).alias("method"),
            avg(col(prediction_col) - col("ridership")).alias("bias"),
            mean_absolute_error(prediction_col).alias("mae"),
            root_mean_squared_error(prediction_col).alias("rmse"),
        )
        for method, prediction_col in _BASELINES.items()
    )
    return (
        predictions_df.groupBy("hour")
        .agg(count("*").alias("count_rows"), array(*metric_structs).alias("methods"))
        .select("hour", "count_rows", inline("methods"))
        .select("method", "hour", "count_rows", "bias", "mae", "rmse")
    )


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each origin's mean daily demand on holidays, pre-holiday days and regular days."""
    tables = Tables(spark, data_dir)
    counts_df = with_next_holiday(
        drop_incomplete_rows(tables.ridership), ObservedDates.of(tables.holidays)
    )
    # Safe to broadcast: there are at most seven holiday window codes.
    date_counts_df = counts_df.groupBy("holiday_window").agg(
        count_distinct("date").alias("window_dates")
    )
    return (
        _sum_passengers(counts_df, "origin", "holiday_window")
        .join(broadcast(date_counts_df), "holiday_window")
        .select("origin", "holiday_window", "passengers", "window_dates")
        .withColumn("daily_mean", col("passengers") / col("window_dates"))
    )


def line_peak_demand(
    spark: SparkSession, data_dir: str, *, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Report monthly peak and off-peak passengers and passenger-kilometres per line."""
    tables = Tables(spark, data_dir)
    period_cols = {
        "month_start": trunc("date", "month"),
        "is_peak": is_peak(peak_hours),
    }
    counts_df = drop_incomplete_rows(tables.ridership).withColumns(period_cols)
    demand_df = checkpoint(_sum_passengers(counts_df, *OD_PAIR_KEY, *period_cols))
    pairs_df = network.assign_line(
        get_distinct_pairs(demand_df), network.build_line_stop_lookup(tables.lines)
    )
    trips_df = with_distance(
        network.geocode_known_trips(
            pairs_df, network.build_coordinate_lookup(tables.stations)
        )
    )
    return (
        join_lookups(
            demand_df,
            Lookup.of(trips_df.drop(*network.COORDINATE_COLUMNS), *OD_PAIR_KEY),
            how="inner",
        )
        .groupBy("line", *period_cols)
        .agg(
            F.sum("passengers").alias("passengers"),
            F.sum(col("passengers") * col("straight_line_distance_km")).alias(
                "passenger_km"
            ),
        )
    )


def state_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station-to-station ridership into flows between states."""
    tables = Tables(spark, data_dir)
    state_cols = network.get_endpoint_columns("state")
    pair_totals_df = _sum_passengers(
        drop_incomplete_rows(tables.ridership), *OD_PAIR_KEY
    )
    flows_df = (
        network.join_endpoint_attributes(
            pair_totals_df, network.build_station_state_lookup(tables.lines)
        )
        .fillna("unknown", list(state_cols))
        .groupBy(*state_cols)
        .agg(F.sum("passengers").alias("passengers"), count("*").alias("pairs"))
    )
    origin_state_total = F.sum("passengers").over(Window.partitionBy("origin_state"))
    return flows_df.withColumn(
        "origin_share", try_divide("passengers", origin_state_total)
    )


def top_destinations(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Return the top destinations by ridership per origin, to prioritise pairs for forecasting."""
    series_totals_df = _sum_passengers(
        drop_incomplete_rows(Tables(spark, data_dir).ridership), *SERIES_KEY
    )
    pair_totals_df = checkpoint(
        series_totals_df.groupBy(*OD_PAIR_KEY).agg(
            F.sum("passengers").alias("passengers"),
            min_by("hour", struct(-col("passengers"), "hour")).alias("busiest_hour"),
        )
    )
    origin_totals_df = pair_totals_df.groupBy("origin").agg(
        F.sum("passengers").alias("leaving")
    )
    # Spark applies the rank limit per partition before the shuffle, so hubs don't cause skew.
    rank_window = Window.partitionBy("origin").orderBy(
        desc("passengers"), "destination"
    )
    return (
        pair_totals_df.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .join(origin_totals_df, "origin")
        .withColumn("origin_share", try_divide("passengers", "leaving"))
        .select(
            "origin",
            "position",
            "destination",
            "passengers",
            "origin_share",
            "busiest_hour",
        )
    )


def passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ridership per series, with rounded and truncated integer estimates."""
    return (
        drop_incomplete_rows(Tables(spark, data_dir).ridership)
        .groupBy(*SERIES_KEY)
        .agg(avg("ridership").alias("estimate"))
        .withColumn("rounded", round_passengers("estimate"))
        .withColumn("truncated", truncate_passengers("estimate"))
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 ridership for each origin and hour."""
    counts_df = Tables(spark, data_dir).ridership.filter(
        ~any_null("origin", "hour", "ridership")
    )
    quantiles = percentile_approx("ridership", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        counts_df.groupBy("origin", "hour")
        .agg(count("*").alias("count_rows"), quantiles.alias("q"))
        .selectExpr(
            "origin", "hour", "count_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct origin, OD pair and series counts per date to detect incomplete days."""
    grains = {"origins": ["origin"], "pairs": OD_PAIR_KEY, "series": SERIES_KEY}
    distinct_counts = (
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*keys), _SKETCH_BITS)).alias(name)
        for name, keys in grains.items()
    )
    counts_df = drop_null_keys(Tables(spark, data_dir).ridership)
    return counts_df.groupBy("date").agg(
        count("*").alias("count_rows"), *distinct_counts
    )


def _sum_passengers(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("ridership").alias("passengers"))
