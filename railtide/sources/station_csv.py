"""Read and write the station list as UTF-8 CSV with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from railtide.sources import schemas

# Quotes are escaped by doubling, and whitespace in station names is significant.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_station_csv(stations_df: DataFrame, path: str) -> None:
    """Export the station list to a new directory of CSV files."""
    stations_df.select(schemas.STATIONS.names).write.csv(
        path, quoteAll=True, **_CSV_OPTIONS
    )


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the station list as ``station, lat, lon``.

    Fails on a header mismatch, a malformed record or a duplicate station name.
    """
    raw_df = spark.read.csv(
        path,
        schemas.STATIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    stations_df = raw_df.select(
        # The CSV reader parses an empty name as null.
        coalesce("stop_name", lit("")).alias("station"),
        col("stop_lat").alias("lat"),
        col("stop_lon").alias("lon"),
    )
    duplicate = stations_df.groupBy("station").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"Station {duplicate.station!r} is listed more than once in {path}"
        )
    return stations_df
