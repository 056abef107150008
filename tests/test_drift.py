"""Drift is measured from exact value counts for each feature."""

import pytest
from pyspark.sql.functions import col, greatest, lit

from railtide.model.drift import _EMPTY_PROFILE, _profile_features
from railtide.model.inputs import NUMERIC_FEATURES
from tests.support import settings


def test_quantiles_are_exact_across_range_partitions(spark):
    value = greatest(col("id") * 7919 % 20_000, lit(5000))
    df = spark.range(20_000).select(*(value.alias(name) for name in NUMERIC_FEATURES))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        profiles = _profile_features(df, [_EMPTY_PROFILE] * len(NUMERIC_FEATURES))
    sorted_values = [max(i, 5000) for i in range(20_000)]
    for profile in profiles:
        assert profile.quantiles == sorted_values[9::20]
        assert (profile.rows, profile.low, profile.high) == (20_000, 5000, 19_999)
        assert profile.mean == pytest.approx(sum(sorted_values) / 20_000)
