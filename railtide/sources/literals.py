"""Pass small driver-side collections to Spark as a single literal.

Unlike ``createDataFrame`` this starts no Python workers, and unlike ``lit`` on a list it
does not build an expression for each element.
"""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def literal_array(values: Sequence[Any], element_type: DataType) -> Column:
    return from_json(
        lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from a small sequence of tuples, such as report rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return single_row_df(spark).select(inline(literal_array(records, schema)))


def single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)
