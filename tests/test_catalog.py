"""Test that standard readers can query published tables by name or path, even after reruns and failures."""

from datetime import date
from pathlib import Path

import duckdb
import pytest

from railtide.sources.catalog import DatePartitionedTable
from tests.restarts import inject_failure_after_moves
from tests.support import make_df, collect_sorted_tuples

MAY_DATES = [date(2025, 5, day) for day in range(1, 5)]


def make_dated_df(spark, *rows):
    return make_df(spark, rows, "date date, value int")


@pytest.fixture
def table(spark, tmp_path):
    table = DatePartitionedTable(spark, f"{tmp_path}/week's forecast", "weekly")
    table.replace(make_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2)))
    return table


def read_and_assert_consistent(spark, table):
    pattern = f"{table.path.removeprefix('file:')}/**/*.parquet"
    relation = duckdb.read_parquet(pattern, hive_partitioning=True)
    rows = sorted(relation.select("date, value").fetchall())
    assert collect_sorted_tuples(spark.sql("SELECT date, value FROM weekly")) == rows
    assert (
        collect_sorted_tuples(spark.read.parquet(table.path), "date", "value")
        == collect_sorted_tuples(table.read())
        == rows
    )
    return rows


def test_replace_hides_old_rows_from_readers_and_archives_them(spark, table):
    assert read_and_assert_consistent(spark, table) == [
        (MAY_DATES[0], 1),
        (MAY_DATES[1], 2),
    ]
    table.replace(make_dated_df(spark, (MAY_DATES[1], 3), (MAY_DATES[2], 4)))
    assert read_and_assert_consistent(spark, table) == [
        (MAY_DATES[1], 3),
        (MAY_DATES[2], 4),
    ]
    (archive_dir,) = Path(table.earlier.removeprefix("file:")).iterdir()
    assert collect_sorted_tuples(spark.read.parquet(str(archive_dir)), "value") == [
        (1,),
        (2,),
    ]

    table.replace(make_dated_df(spark))
    assert table.read().collect() == spark.table("weekly").collect() == []


def test_date_filter_prunes_partitions(spark, table, capsys):
    # Put a corrupt file in the partition that the query should prune.
    Path(
        table.path.removeprefix("file:"), f"date={MAY_DATES[0]}", "bad.parquet"
    ).write_text("damaged")
    filtered_df = spark.sql(f"SELECT value FROM weekly WHERE date = '{MAY_DATES[1]}'")
    filtered_df.explain()
    assert "PartitionFilters: [isnotnull(date" in capsys.readouterr().out
    assert filtered_df.collect() == [(2,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_dated_df(spark, (MAY_DATES[0], 5)).selectExpr(
        "date", "int(raise_error('on purpose')) value"
    )
    with pytest.raises(Exception, match="on purpose"):
        table.replace(failing_df)
    assert table.exists() and read_and_assert_consistent(spark, table) == [
        (MAY_DATES[0], 1),
        (MAY_DATES[1], 2),
    ]


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_interrupted_partition_overwrite_completes_on_next_write(spark, table, moves):
    untouched_files = set(table.read([MAY_DATES[0]]).inputFiles())
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        OSError, match="on purpose"
    ):
        inject_failure_after_moves(monkeypatch, moves)
        table.replace_dates(make_dated_df(spark, (MAY_DATES[1], 3), (MAY_DATES[2], 4)))
    table.replace_dates(make_dated_df(spark, (MAY_DATES[3], 5)))
    assert read_and_assert_consistent(spark, table) == list(
        zip(MAY_DATES, [1, 3, 4, 5])
    )
    assert len(untouched_files & set(table.read().inputFiles())) == 1


def test_refuses_to_overwrite_unrelated_directories_and_tables(spark, tmp_path):
    df = make_dated_df(spark, (MAY_DATES[0], 1))
    df.write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        DatePartitionedTable(spark, f"{tmp_path}/theirs", "weekly").replace(df)
    df.write.saveAsTable("their_table")
    with pytest.raises(ValueError, match="not published here"):
        DatePartitionedTable(spark, f"{tmp_path}/ours", "their_table").replace(df)
    for unrelated_df in (
        spark.table("their_table"),
        spark.read.parquet(f"{tmp_path}/theirs"),
    ):
        assert collect_sorted_tuples(unrelated_df) == collect_sorted_tuples(df)
