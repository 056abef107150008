"""Tests for the physical plan properties that determine how jobs scale."""

import re
from dataclasses import replace

import pytest

from railtide.operators.bucketed import BucketedCounts
from railtide.plans import (
    calendar,
    history,
    ingestion,
    network,
    reports,
    requests,
    spatial,
)
from railtide.plans.history_sql import BUCKETED_HISTORY_FEATURES
from railtide.sources.versions import ManifestStore
from tests.support import assert_matches_sql, settings, collect_sorted_tuples


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            job(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_cutoff_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of(ingestion.history_cutoff)
    assert re.search(r"PushedFilters: .*LessThan\(date,2025-05-13", plan)


def test_scan_prunes_unused_columns(plan_of):
    plan = plan_of(calendar.cyclic_encoding)
    assert "ReadSchema: struct<row_id:bigint,date:date,hour:int>" in plan


def test_small_lookup_join_does_not_shuffle_counts(plan_of):
    assert extract_shuffle_keys(plan_of(network.connection_flags)) == []


def test_lags_and_rolling_means_share_one_shuffle(plan_of):
    assert extract_shuffle_keys(plan_of(reports.baseline_accuracy)) == [
        "hour",
        "origin, destination",
    ]


def test_large_pair_list_prefilters_history_before_shuffle(plan_of, as_if_large):
    join_subplan = plan_of(requests.filter_pair).split("SortMergeJoin", 1)[1]
    plan_above_scan = join_subplan.split("FileScan")[0]
    assert re.search(
        r"(?s)Exchange hash.*BroadcastHashJoin .*_block.*LeftSemi", plan_above_scan
    )


def test_bucketed_pairs_avoid_shuffle_and_hot_pairs_stay_split(
    spark, small_dir, tmp_path, plan_of, as_if_large
):
    history.bucketed_history_features(
        spark, small_dir, output_dir=str(tmp_path), buckets=5
    )
    path = f"{tmp_path}/bucketed_counts"
    # Simulate a new Spark application, whose catalog does not contain the table.
    spark.sql(f"DROP TABLE {ManifestStore(spark, path).current()['table']}")
    reused_df = history.bucketed_history_features(
        spark, "unused", output_dir=str(tmp_path), reuse=True
    )
    assert_matches_sql(reused_df, BUCKETED_HISTORY_FEATURES, small_dir)

    bucketed_counts = BucketedCounts.read(spark, path)
    unskewed_counts = replace(bucketed_counts, cut=None)
    assert len(bucketed_counts.whole.inputFiles()) == 5
    assert extract_shuffle_keys(plan_of(lambda *_: unskewed_counts.with_lags())) == []
    counts_plan, statistics_plan = plan_of(
        lambda *_: unskewed_counts.with_statistics()
    ).split("FileScan")
    assert (
        extract_shuffle_keys(counts_plan),
        extract_shuffle_keys(statistics_plan),
    ) == ([], ["origin, destination"])

    def get_max_group_size(*keys):
        return max(
            collect_sorted_tuples(bucketed_counts.cut.groupBy(*keys).count(), "count")
        )[0]

    assert (
        get_max_group_size("origin", "destination", "_block")
        < get_max_group_size("origin", "destination") / 3
    )


def test_ranking_applies_partial_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 3, Partial", plan_of(reports.top_destinations)
    )


@pytest.mark.parametrize(
    "job",
    [
        history.dense_panel,
        requests.build_requests,
        calendar.days_to_holiday,
        spatial.station_density,
    ],
    ids=lambda job: job.__name__,
)
def test_grid_and_search_jobs_avoid_cross_joins_and_python_udfs(plan_of, job):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(job))
