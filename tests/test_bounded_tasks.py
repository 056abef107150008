"""Test that jobs over all ridership counts scale tasks with row count and shuffle the counts only once."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from railtide.defaults import OD_PAIR_KEY
from railtide.operators.lookup import Lookup
from railtide.operators.skew import ROWS_PER_TASK_SETTING, aggregate_in_bounded_tasks
from railtide.operators.statistics import aggregate_pairs
from railtide.plans import capacity, encoding, history, history_sql
from railtide.sources.tables import Tables
from railtide.streaming.counts import aggregate_origin_windows
from tests.support import (
    assert_matches_sql,
    settings,
    collect_sorted_tuples,
    write_tables,
)

# Synthetic ridership counts: 1,200 rows across 12 origin-destination pairs.
COUNTS = [
    (
        n,
        f"S{n % 4}",
        f"S{4 + n % 3}",
        date(2025, 1, 1) + timedelta(n % 97),
        n % 5,
        n % 11,
    )
    for n in range(1200)
]
PARTITIONED_BY_PAIR = ("origin, destination", "12")


@pytest.fixture(scope="module")
def counts_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("counts"), ridership=COUNTS)


@pytest.fixture
def small_tasks(spark):
    with settings(spark, {ROWS_PER_TASK_SETTING: 100}):
        yield


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the keys and partition count of each hash shuffle in a plan."""

    def get_shuffles(df):
        df.explain()
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        return re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan)

    return get_shuffles


def test_hot_key_is_preaggregated_before_shuffle(
    spark, as_if_large, small_tasks, shuffles
):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, NULL, id % 500) AS key", "id % 3 AS day"
    )
    result_df = aggregate_in_bounded_tasks(
        skewed_df, ["key"], lambda df: df.groupBy("key", "day").agg(count("*"))
    )
    assert shuffles(result_df) == [("key", "30"), ("key, day", "8")]
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        skewed_df.groupBy("key", "day").count()
    )


def test_clock_lags_partitions_scale_with_row_count(
    spark, counts_dir, small_tasks, shuffles
):
    result_df = history.clock_lags(spark, counts_dir)
    assert shuffles(result_df) == [PARTITIONED_BY_PAIR]
    assert_matches_sql(result_df, history_sql.CLOCK_LAGS, counts_dir)


def test_daily_totals_partitions_scale_with_row_count(
    spark, counts_dir, small_tasks, shuffles
):
    result_df = history.daily_totals(spark, counts_dir)
    assert shuffles(result_df) == [PARTITIONED_BY_PAIR]
    assert_matches_sql(result_df, history_sql.DAILY_TOTALS, counts_dir)


def test_dense_panel_reuses_aggregation_partitioning(
    spark, counts_dir, small_tasks, shuffles
):
    result_df = history.dense_panel(spark, counts_dir)
    assert shuffles(result_df) == [PARTITIONED_BY_PAIR]
    assert_matches_sql(result_df, history_sql.DENSE_PANEL, counts_dir)


def test_rolling_mean_reuses_aggregation_partitioning(
    spark, counts_dir, small_tasks, shuffles
):
    result_df = history.rolling_mean(spark, counts_dir)
    assert shuffles(result_df) == [PARTITIONED_BY_PAIR]
    assert_matches_sql(result_df, history_sql.ROLLING_MEAN, counts_dir)


def test_batch_is_repartitioned_by_origin_before_aggregation(
    spark, counts_dir, small_tasks, shuffles
):
    windows_df = aggregate_origin_windows(Tables(spark, counts_dir).ridership, 3)
    assert shuffles(windows_df)[-1] == ("origin", "12")
    assert windows_df.agg(F.sum("passengers")).first()[0] == 3 * sum(
        row[-1] for row in COUNTS
    )


def test_statistics_join_is_copartitioned_with_counts(
    spark, counts_dir, small_tasks, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = history.attach_statistics(spark, counts_dir)
        assert shuffles(result_df) == [PARTITIONED_BY_PAIR] * 2
        assert_matches_sql(result_df, history_sql.ATTACH_STATISTICS, counts_dir)


def test_feature_join_is_copartitioned_with_counts(spark, odd_dir, shuffles):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        shuffle_keys = [
            keys for keys, _ in shuffles(encoding.feature_table(spark, odd_dir))
        ]
    assert shuffle_keys == ["origin, destination"] * 2


def test_daily_loads_shuffle_whole_series_by_segment_and_hour(
    spark, counts_dir, small_tasks, shuffles
):
    pairs_df = aggregate_pairs(Tables(spark, counts_dir).ridership)
    shares_df = pairs_df.selectExpr(
        *OD_PAIR_KEY, "origin AS from_station", "'H' AS to_station", ".5D AS share"
    )
    totals_df = history.daily_totals(spark, counts_dir)
    loads_df = capacity.compute_daily_loads(
        totals_df, Lookup.of(shares_df, *OD_PAIR_KEY), pairs_df
    )
    assert shuffles(loads_df) == [
        ("from_station, to_station, hour", "12"),
        PARTITIONED_BY_PAIR,
    ]
    expected = Counter()
    for _, origin, _, day, hour, passengers in COUNTS:
        expected[origin, "H", hour, day] += passengers / 2
    assert collect_sorted_tuples(loads_df) == sorted(
        (*key, load) for key, load in expected.items()
    )
