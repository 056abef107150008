"""Feature drift between a model's training data and its prediction requests."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    flatten,
    floor,
    posexplode,
    rint,
    sort_array,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DoubleType

from railtide.functions.numbers import snap_to_zero
from railtide.model.inputs import NUMERIC_FEATURES, build_numeric_array
from railtide.sources.literals import literal_array, literal_table
from railtide.sources.workspace import stage

# Quantiles per distribution, enough to approximate its CDF to within 0.001.
_NUM_QUANTILES = 1000
_EMPTY_PROFILE = Row(
    rows=0, mean=None, low=None, high=None, quantiles=None, outside=None
)


def measure_drift(training_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Compare two feature tables in one pass over each, returning one row per numeric feature.

    ``drift`` is the Kolmogorov-Smirnov distance, accurate to within 0.002, and ``outside_share`` is
    the fraction of requests outside the training range. Both use values rounded to nine decimal
    places, and are null if either table is empty.
    """
    training_profiles = _profile_features(
        training_df, against=[_EMPTY_PROFILE] * len(NUMERIC_FEATURES)
    )
    rows = [
        (
            name,
            baseline.rows,
            current.rows,
            baseline.mean,
            current.mean,
            _compute_ks_distance(baseline, current),
            current.outside,
        )
        for name, baseline, current in zip(
            NUMERIC_FEATURES,
            training_profiles,
            _profile_features(requests_df, against=training_profiles),
            strict=True,
        )
    ]
    return literal_table(
        training_df.sparkSession,
        rows,
        "feature string, training_rows long, request_rows long, training_mean double, "
        "request_mean double, drift double, outside_share double",
    )


def _profile_features(df: DataFrame, against: Sequence[Row]) -> list[Row]:
    """Profile each numeric feature, including the fraction outside its range in ``against``."""
    low, high = (
        literal_array([profile[bound] for profile in against], DoubleType())[
            col("place")
        ]
        for bound in ("low", "high")
    )
    values_df = df.select(posexplode(build_numeric_array()).alias("place", "value"))
    ranked_df = _with_cumulative_counts(
        stage(values_df.groupBy("place", "value").count())
    )
    count = col("count")
    rounded = rint(col("value") * 1e9) / 1e9

    def count_quantiles_up_to(rank: Column) -> Column:
        return floor(rank * _NUM_QUANTILES / col("rows") + 0.5).cast("int")

    num_repeats = count_quantiles_up_to(col("rank")) - count_quantiles_up_to(
        col("rank") - count
    )
    quantiles = collect_list(when(num_repeats > 0, array_repeat(rounded, num_repeats)))
    profiles_df = ranked_df.groupBy("place").agg(
        F.sum(count).alias("rows"),
        snap_to_zero(F.sum(col("value") * count) / F.sum(count)).alias("mean"),
        F.min(rounded).alias("low"),
        F.max(rounded).alias("high"),
        sort_array(flatten(quantiles)).alias("quantiles"),
        (F.sum((~rounded.between(low, high)).cast("int") * count) / F.sum(count)).alias(
            "outside"
        ),
    )
    profiles_by_index = {profile.place: profile for profile in profiles_df.collect()}
    return [
        profiles_by_index.get(index, _EMPTY_PROFILE)
        for index in range(len(NUMERIC_FEATURES))
    ]


def _with_cumulative_counts(value_counts_df: DataFrame) -> DataFrame:
    """Add each feature's total count as ``rows`` and each value's cumulative count as ``rank``.

    Values are range-partitioned and sorted per partition. Only the partition totals are combined.
    """
    partitioned_df = value_counts_df.repartitionByRange("place", "value")
    staged_df = stage(partitioned_df.withColumn("part", spark_partition_id()))
    feature_window = Window.partitionBy("place")
    size = col("size")
    offsets_df = staged_df.groupBy("place", "part").agg(F.sum("count").alias("size"))
    offsets_df = offsets_df.withColumns(
        {
            "before": F.sum(size).over(feature_window.orderBy("part")) - size,
            "rows": F.sum(size).over(feature_window),
        }
    )
    running_count = F.sum("count").over(
        Window.partitionBy("place", "part").orderBy("value")
    )
    joined_df = staged_df.join(broadcast(offsets_df), ["place", "part"])
    return joined_df.withColumn("rank", col("before") + running_count)


def _compute_ks_distance(baseline: Row, current: Row) -> float | None:
    if not (baseline.rows and current.rows):
        return None
    thresholds = baseline.quantiles + current.quantiles
    ranks = [
        np.searchsorted(profile.quantiles, thresholds, "right")
        for profile in (baseline, current)
    ]
    return float(np.abs(ranks[0] - ranks[1]).max() / _NUM_QUANTILES)
