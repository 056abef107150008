"""Register published directories as external tables in the Spark catalog."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtide.sources import files
from railtide.sources.published import WriteMode, PublishedTable

_TABLE_COMMENT_PREFIX = "Published by railtide in"

_log = logging.getLogger(__name__)


class DatePartitionedTable(PublishedTable):
    """A published table partitioned by date and registered in the session catalog as ``name``."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path, by_date=True)
        self.name = name

    def _publish(self, rows: DataFrame, mode: WriteMode, notes: dict[str, Any]) -> None:
        spark = self._spark
        _require_table_name_available(spark, self.name)
        super()._publish(rows, mode, notes)
        register_external_table(
            spark, self.name, self.path, rows.schema, "PARTITIONED BY (date)"
        )
        spark.sql(
            "MSCK REPAIR TABLE IDENTIFIER({name}) SYNC PARTITIONS", name=self.name
        )
        _log.info("Published the table %s in %s", self.name, self.path)


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType, layout: str
) -> None:
    """Register the Parquet directory ``path`` as table ``name``, using the DDL clause ``layout``.

    The table is external, so pointing it at another location does not modify any files.
    """
    location = files.qualify_path(spark, path)
    comment = f"{_TABLE_COMMENT_PREFIX} {location}"
    _require_table_name_available(spark, name)
    if spark.catalog.tableExists(name):
        schema_matches = set(spark.table(name).dtypes) == {
            (field.name, field.dataType.simpleString()) for field in schema
        }
        if schema_matches and spark.catalog.getTable(name).description == comment:
            return
        spark.sql("DROP TABLE IDENTIFIER({name})", name=name)
    columns_ddl = schema.toNullable().toDDL()
    create_statement = (
        f"CREATE TABLE IDENTIFIER({{name}}) ({columns_ddl}) USING parquet {layout}"
    )
    table_clauses = " COMMENT {comment} LOCATION {location}"
    spark.sql(
        create_statement + table_clauses, name=name, comment=comment, location=location
    )


def _require_table_name_available(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if table.tableType != "EXTERNAL" or not (table.description or "").startswith(
            _TABLE_COMMENT_PREFIX
        ):
            raise ValueError(
                f"The name {name} belongs to a table that was not published here"
            )
