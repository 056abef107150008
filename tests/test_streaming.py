"""Test that streaming results match batch results regardless of arrival order or restarts."""

import shutil
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from railtide.sources import files
from railtide.sources.published import PublishedTable
from railtide.sources.workspace import get_workspace_dir, stage
from railtide.streaming import counts, counts_sql, feed, feed_sql
from railtide.streaming.runner import FILES_PER_BATCH_SETTING
from tests.restarts import write_source_file, run_with_restarts
from tests.support import assert_matches_sql, settings, collect_sorted_tuples

STREAMS = {
    counts.stream_daily_totals: ("ridership_history", counts_sql.STREAM_DAILY_TOTALS),
    counts.stream_origin_load: ("ridership_history", counts_sql.STREAM_ORIGIN_LOAD),
    counts.stream_pair_lags: ("ridership_history", counts_sql.STREAM_PAIR_LAGS),
    feed.stream_latest_counts: ("ridership_feed", feed_sql.STREAM_LATEST_COUNTS),
    feed.stream_enrich_counts: ("ridership_feed", feed_sql.STREAM_ENRICH_COUNTS),
}


def count(index, origin="A"):
    return index, origin, "B", datetime(2025, 5, 1), index, 10 + index


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_files_and_restarts(
    spark, odd_dir, tmp_path, job
):
    source, expected_sql = STREAMS[job]
    assert_matches_sql(
        run_with_restarts(spark, job, source, tmp_path), expected_sql, odd_dir
    )


def test_missing_column_fails_stream_before_publishing(spark, tmp_path):
    write_source_file(tmp_path, "ridership_history", "a", [count(1)])
    write_source_file(
        tmp_path, "ridership_history", "b", [count(2)], without=("ridership",)
    )
    with pytest.raises(
        StreamingQueryException, match="b.parquet lacks the column.* ridership"
    ):
        counts.stream_daily_totals(spark, str(tmp_path), output_dir=str(tmp_path))
    assert not PublishedTable(spark, f"{tmp_path}/daily_totals").exists()


def test_resuming_without_original_checkpoint_raises(spark, tmp_path):
    write_source_file(tmp_path, "ridership_history", "a", [count(1)])
    counts.stream_daily_totals(spark, str(tmp_path), output_dir=f"{tmp_path}/whole")
    shutil.copytree(
        tmp_path / "whole", tmp_path / "lost", ignore=shutil.ignore_patterns("_stream")
    )
    write_source_file(tmp_path, "ridership_history", "b", [count(2)])
    with pytest.raises(StreamingQueryException, match="not the checkpoint"):
        counts.stream_daily_totals(spark, str(tmp_path), output_dir=f"{tmp_path}/lost")


def test_micro_batch_writes_only_affected_pairs(spark, tmp_path):
    base_dir = str(tmp_path)
    table = PublishedTable(spark, f"{tmp_path}/pair_lags")
    snapshots = []
    for batch_id, rows in enumerate(
        [[count(0), count(1, "C")], [count(5)], [count(3)]]
    ):
        write_source_file(tmp_path, "ridership_history", str(batch_id), rows)
        result_df = counts.stream_pair_lags(
            spark, base_dir, output_dir=base_dir, condense_every=3
        )
        snapshots.append(collect_sorted_tuples(table.read(), "origin", "batch"))
    assert snapshots[1:] == [[("A", 0), ("A", 1), ("C", 0)], [("A", 2), ("C", 0)]]
    assert collect_sorted_tuples(
        result_df, "origin", "pair_rows", "lag1_ridership"
    ) == [("A", 3, 15), ("C", 1, 11)]


def test_micro_batches_clean_up_only_their_own_staging_dirs(spark, tmp_path):
    for batch_id in range(20):
        write_source_file(
            tmp_path, "ridership_history", str(batch_id), [count(batch_id)]
        )
    previously_staged_df = stage(spark.range(3))
    dirs_before = files.list_names(spark, get_workspace_dir(spark), "stage-")
    with settings(spark, {FILES_PER_BATCH_SETTING: 1}):
        totals_df = counts.stream_daily_totals(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )
    assert files.list_names(spark, get_workspace_dir(spark), "stage-") == dirs_before
    assert (totals_df.count(), previously_staged_df.count()) == (20, 3)


def test_stream_without_source_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "ridership_history.parquet").mkdir()
    totals_df = counts.stream_daily_totals(spark, str(tmp_path))
    assert (totals_df.count(), totals_df.columns[-2:]) == (0, ["total", "source_rows"])
