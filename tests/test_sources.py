from datetime import date
from itertools import count
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from railtide.sources import schemas
from railtide.sources.parquet import read_parquet
from railtide.sources.published import PublishedTable, publish, read_published
from railtide.sources.station_csv import read_station_csv, write_station_csv
from railtide.sources.tables import Tables
from railtide.sources.workspace import get_workspace_dir
from tests import odd_network
from tests.restarts import inject_failure_after_moves
from tests.support import make_arrow_table, make_df, collect_sorted_tuples

MAY_DATES = [date(2025, 5, day) for day in range(1, 5)]
HEADER = "stop_id,stop_name,stop_lat,stop_lon\n"


def make_dated_df(spark, *rows):
    return make_df(spark, rows, "date date, value int")


def test_missing_column_raises(spark, small_dir, tmp_path):
    Tables(spark, small_dir).ridership.drop("hour").write.parquet(
        f"{tmp_path}/ridership.parquet"
    )
    with pytest.raises(ValueError, match="lacks the column.* hour"):
        Tables(spark, str(tmp_path)).ridership


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("ridership", "ridership"),
        ("ridership", "origin"),
        ("ridership", "date"),
        ("ridership_history", "date"),
        ("ridership_history", "hour"),
        ("stations", "stop_lat"),
        ("rail_lines", "stations"),
    ],
)
def test_missing_column_error_identifies_file(spark, tmp_path, table, column):
    schema = schemas.SCHEMAS_BY_TABLE[table]
    arrow_table = make_arrow_table(odd_network.tables()[table], schema)
    for name in ("a", "c"):
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    assert (
        read_parquet(spark, str(tmp_path), schema).count() == 2 * arrow_table.num_rows
    )
    pq.write_table(arrow_table.drop_columns(column), tmp_path / "b 2.parquet")
    with pytest.raises(ValueError, match=f"b 2.parquet lacks the column.* {column}"):
        read_parquet(spark, str(tmp_path), schema)


def test_nulls_and_sentinel_values_are_not_reported_as_missing_columns(spark, tmp_path):
    rows = [(date(9999, 11, 23), None)]
    pq.write_table(make_arrow_table(rows, schemas.HOLIDAYS), tmp_path / "a.parquet")
    assert (
        collect_sorted_tuples(read_parquet(spark, str(tmp_path), schemas.HOLIDAYS))
        == rows
    )


def test_station_names_round_trip_through_csv(spark, tmp_path):
    names = ["", " padded ", "a,b", 'say "hi"', "back\\", '\\"', "two\nlines", "x\r\ny"]
    names += ["#1", "null", "北口"]
    stations = [
        (stop_id, name, 0.1 + 0.2, -135.000001) for stop_id, name in enumerate(names)
    ]
    write_station_csv(make_df(spark, stations, schemas.STATIONS), f"{tmp_path}/csv")
    assert collect_sorted_tuples(read_station_csv(spark, f"{tmp_path}/csv")) == sorted(
        row[1:] for row in stations
    )


def test_duplicate_station_name_raises(spark, tmp_path):
    (tmp_path / "stations.csv").write_text(
        f"{HEADER}1,Hub,3,101\n2,hub,3,101\n3,Hub,4,102\n"
    )
    with pytest.raises(ValueError, match="'Hub' is listed more than once"):
        read_station_csv(spark, f"{tmp_path}/stations.csv")


def read_and_assert_consistent(spark, table):
    pattern = f"{table.path.removeprefix('file:')}/**/*.parquet"
    duckdb_rows = (
        duckdb.read_parquet(pattern, hive_partitioning=True)
        .select("date, value")
        .fetchall()
    )
    assert collect_sorted_tuples(
        spark.read.parquet(table.path), "date", "value"
    ) == sorted(duckdb_rows)
    assert collect_sorted_tuples(read_published(spark, table.path)) == sorted(
        duckdb_rows
    )
    return sorted(duckdb_rows)


@pytest.mark.parametrize("by_date", [False, True])
def test_republish_overwrites_table_and_archives_previous_version(
    spark, tmp_path, by_date
):
    table = PublishedTable(spark, f"{tmp_path}/table", by_date)
    publish(
        make_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2)), table.path, by_date
    )
    assert collect_sorted_tuples(
        publish(make_dated_df(spark, (MAY_DATES[1], 3)), table.path, by_date)
    ) == [(MAY_DATES[1], 3)]
    assert read_and_assert_consistent(spark, table) == [(MAY_DATES[1], 3)]
    (archive_path,) = tmp_path.glob("_table/earlier/*")
    assert collect_sorted_tuples(read_published(spark, str(archive_path))) == [
        (MAY_DATES[0], 1),
        (MAY_DATES[1], 2),
    ]


def test_date_partitions_are_overwritten_and_appended_independently(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/table", by_date=True)
    table.replace(make_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2)))
    table.replace_dates(make_dated_df(spark, (MAY_DATES[1], 3), (MAY_DATES[2], 4)))
    table.append(make_dated_df(spark, (MAY_DATES[2], 5)), batch=7)
    expected = [
        (MAY_DATES[0], 1),
        (MAY_DATES[1], 3),
        (MAY_DATES[2], 4),
        (MAY_DATES[2], 5),
    ]
    assert read_and_assert_consistent(spark, table) == expected
    assert collect_sorted_tuples(table.read([MAY_DATES[1], MAY_DATES[3]])) == [
        (MAY_DATES[1], 3)
    ]
    assert collect_sorted_tuples(table.read([MAY_DATES[3]])) == []
    assert (table.dates(), table.notes()) == (MAY_DATES[:3], {"batch": 7})
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("_table/earlier/*/date=*")
    ] == ["date=2025-05-02"]


@pytest.mark.parametrize("by_date", [False, True])
def test_small_append_adds_one_file_per_partition_without_rewrites(
    spark, tmp_path, by_date
):
    table = PublishedTable(spark, f"{tmp_path}/table", by_date)
    expected_rows = []
    current_files = set()
    for batch_id in range(4):
        expected_rows += (
            new_rows := [
                (day, value) for day in MAY_DATES[:2] for value in range(batch_id, 9)
            ]
        )
        table.append(make_dated_df(spark, *new_rows).repartition(5), batch=batch_id)
        previous_files = current_files
        current_files = set(table.read().inputFiles())
        assert previous_files < current_files and len(
            current_files - previous_files
        ) == (2 if by_date else 1)
    assert (read_and_assert_consistent(spark, table), table.notes()) == (
        sorted(expected_rows),
        {"batch": 3},
    )
    assert not list(tmp_path.glob("_table/drafts/*"))


@pytest.mark.parametrize(
    ("update", "by_date", "values"),
    [
        (PublishedTable.replace, False, [3, 4]),
        (PublishedTable.replace_dates, True, [1, 3, 4]),
        (PublishedTable.append, True, [1, 2, 3, 4]),
        (PublishedTable.append, False, [1, 2, 3, 4]),
    ],
)
def test_update_interrupted_at_any_file_move_applies_exactly_once(
    spark, tmp_path, update, by_date, values
):
    for num_moves in count():
        table = PublishedTable(spark, f"{tmp_path}/after-{num_moves}", by_date)
        table.replace(
            make_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2)), batch=0
        )
        with pytest.MonkeyPatch.context() as patch:
            inject_failure_after_moves(patch, num_moves)
            try:
                update(
                    table,
                    make_dated_df(spark, (MAY_DATES[1], 3), (MAY_DATES[2], 4)),
                    batch=1,
                )
                break
            except OSError as error:
                assert "on purpose" in str(error)
        assert table.notes() == {"batch": 1}
        assert [
            value for _, value in read_and_assert_consistent(spark, table)
        ] == values
    assert num_moves >= 2


def test_reader_rejects_partial_commit_without_attempting_recovery(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/table", by_date=True)
    table.replace(make_dated_df(spark, (MAY_DATES[0], 1), (MAY_DATES[1], 2)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="on purpose"
    ):
        inject_failure_after_moves(patch, 1)
        table.replace_dates(make_dated_df(spark, (MAY_DATES[1], 3)))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(RuntimeError, match="being updated"):
        read_published(spark, table.path)
    assert set(tmp_path.rglob("*")) == paths_before


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/table")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(1).select(raise_error("disk full").cast("long").alias("id"))
        )
    # Simulate a killed job, which leaves data files without a commit marker.
    spark.range(50).write.parquet(f"{table.beside}/drafts/killed")
    assert table.exists() and table.read().count() == 3
    table.replace(spark.range(4))
    assert table.read().count() == 4


def test_empty_table_preserves_schema(spark, tmp_path):
    empty_df = publish(make_dated_df(spark), f"{tmp_path}/table", by_date=True)
    assert (empty_df.dtypes, empty_df.count()) == (
        [("date", "date"), ("value", "int")],
        0,
    )
    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{tmp_path}/other")


def test_workspace_is_under_checkpoint_dir(spark):
    assert get_workspace_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
