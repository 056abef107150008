"""Helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtide.sources import schemas


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write input tables, given as lists of tuples, to ``data_dir`` as Parquet files."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, schemas.SCHEMAS_BY_TABLE[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(data_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with the input tables and any Spark results loaded by name."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_TABLE:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(name)
    for name, df in results.items():
        connection.from_arrow(df.toArrow()).create(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(result_df.toArrow(), pa.table(connection.sql(sql)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(actual[name], expected[name], name)


def _assert_same_column(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        assert actual.is_null().equals(expected.is_null()), name
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    elif not actual.equals(expected):
        assert actual.to_pylist() == expected.to_pylist(), name
