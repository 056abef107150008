"""Read the input tables in a data directory with their declared schemas."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from railtide.concurrency import run_concurrently
from railtide.sources import schemas
from railtide.sources.parquet import read_parquet


class Tables:
    """Lazily loaded input tables, stored at ``<data_dir>/<name>.parquet``.

    Keyword arguments override the paths of individual tables, for example
    ``Tables(spark, data_dir, trip_requests="/inbox/today")``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, **path_overrides: str | None
    ):
        self.spark = spark
        self._folder = str(data_dir).rstrip("/")
        self._paths = path_overrides

    def path(self, name: str) -> str:
        return self._paths.get(name) or f"{self._folder}/{name}.parquet"

    def open(self, *names: str) -> None:
        """Eagerly open tables by attribute name, validating their files concurrently."""
        run_concurrently(self.spark, *(partial(getattr, self, name) for name in names))

    def _read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), schemas.SCHEMAS_BY_TABLE[name])

    @cached_property
    def ridership(self) -> DataFrame:
        return self._read("ridership")

    @cached_property
    def history(self) -> DataFrame:
        return self._read("ridership_history")

    @cached_property
    def feed(self) -> DataFrame:
        return self._read("ridership_feed")

    @cached_property
    def trip_requests(self) -> DataFrame:
        return self._read("trip_requests")

    @cached_property
    def series_requests(self) -> DataFrame:
        return self._read("series_requests")

    @cached_property
    def stations(self) -> DataFrame:
        return self._read("stations")

    @cached_property
    def lines(self) -> DataFrame:
        return self._read("rail_lines")

    @cached_property
    def connections(self) -> DataFrame:
        return self._read("station_connections")

    @cached_property
    def central(self) -> DataFrame:
        return self._read("central_stations")

    @cached_property
    def holidays(self) -> DataFrame:
        return self._read("holidays")
