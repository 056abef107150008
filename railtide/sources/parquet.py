"""Read Parquet with an explicit schema, failing on missing columns instead of filling in nulls.

Spark infers a directory's schema from a single file. To validate every file on the executors, each
column is given a sentinel default, which is returned for files that lack the column. The sentinels
lie outside the range of real data, so Parquet footer statistics let Spark skip valid files
without scanning their rows.
"""

from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
)

from railtide.sources import files

SOURCE_FILE = "_source_file"

_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "double": "-1.2345E308D",
    "date": "DATE '9999-11-23'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-11-23 01:02:03'",
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory. If a file lacks a ``schema`` column, raise an error naming it."""
    _check_columns(spark, path, schema)
    if not files.is_file(spark, path):
        require_columns(
            with_source_file(
                spark.read.schema(with_sentinel_defaults(schema)).parquet(path)
            ),
            schema,
        )
    return spark.read.schema(schema).parquet(path)


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a copy of ``schema`` in which missing columns default to their sentinel values."""
    sentinel_schema = StructType()
    for field in schema:
        sentinel_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _get_sentinel(field.dataType)},
        )
    return sentinel_schema


def with_source_file(rows: DataFrame) -> DataFrame:
    return rows.withColumn(SOURCE_FILE, col("_metadata.file_path"))


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Require the ``schema`` columns in every source file and select them without their metadata.

    ``df`` must have been read using ``with_sentinel_defaults`` and ``with_source_file``.
    """

    def find_files_with_sentinels(fields: list[StructField]) -> DataFrame:
        predicates = (
            col(field.name) == expr(_get_sentinel(field.dataType)) for field in fields
        )
        return df.filter(reduce(or_, predicates, lit(False))).select(SOURCE_FILE)

    # These types do not support Parquet predicate pushdown, and including them in the same
    # filter would disable it for the other columns.
    non_pushdown_fields = [
        f for f in schema if isinstance(f.dataType, ArrayType | TimestampNTZType)
    ]
    pushdown_fields = [f for f in schema if f not in non_pushdown_fields]
    for (file_uri,) in (
        find_files_with_sentinels(pushdown_fields)
        .union(find_files_with_sentinels(non_pushdown_fields))
        .distinct()
        .toLocalIterator()
    ):
        _check_columns(df.sparkSession, unquote(file_uri), schema)
    return df.select(*(col(name).alias(name, metadata={}) for name in schema.names))


def _check_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    actual_columns = spark.read.parquet(path).columns
    if missing_columns := [name for name in schema.names if name not in actual_columns]:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}")


def _get_sentinel(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array({_get_sentinel(data_type.elementType)})"
    if isinstance(data_type, StructType):
        field_exprs = (
            f"'{field.name}', {_get_sentinel(field.dataType)}" for field in data_type
        )
        return f"named_struct({', '.join(field_exprs)})"
    return _MISSING_COLUMN_SENTINELS[data_type.simpleString()]
