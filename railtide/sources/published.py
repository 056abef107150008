"""Publish job outputs as plain Parquet directories that contain only the current rows.

Spark writes new rows to a staging directory next to the table, and the completed write is committed
by moving it into place. An interrupted write therefore leaves the table unchanged, an interrupted
commit is completed by the next run, and a merge can read the rows that it is about to overwrite.
Replaced data is also backed up next to the table. A single writer is assumed.
"""

import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtide.sources import files
from railtide.sources.literals import literal_table

# Marks a staged write as complete and stores the schema, so that empty tables can be read.
_VERSION_METADATA_FILE = "_edition.json"

WriteMode = Literal["replace", "replace_dates", "append"]


class PublishedTable:
    """A Parquet table at ``path``, partitioned by the ``date`` column if ``by_date`` is set.

    ``notes`` is metadata committed together with the rows, which lets a job track its progress.
    """

    def __init__(self, spark: SparkSession, path: str, by_date: bool = False):
        self._spark, self._by_date = spark, by_date
        self.path = files.qualify_path(spark, str(path))
        parent, _, basename = self.path.rpartition("/")
        self.beside = f"{parent}/_{basename}"
        self._drafts, self.earlier = f"{self.beside}/drafts", f"{self.beside}/earlier"

    def exists(self) -> bool:
        """Complete any interrupted commit, then return whether the table has been published."""
        self._take_in_drafts()
        return files.is_file(self._spark, f"{self.path}/{_VERSION_METADATA_FILE}")

    def notes(self) -> dict[str, Any]:
        return self._edition(self.path).get("notes", {}) if self.exists() else {}

    def dates(self) -> list[date]:
        partitions = files.list_names(self._spark, self.path, "date=")
        return [
            date.fromisoformat(partition.removeprefix("date="))
            for partition in partitions
        ]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table, or only ``dates``. Unlike a plain read, fail if a commit is pending."""
        if self._complete_drafts():
            raise RuntimeError(
                f"{self.path} is being updated; rerun its job if that has stopped"
            )
        if not files.is_file(self._spark, f"{self.path}/{_VERSION_METADATA_FILE}"):
            raise FileNotFoundError(f"No table has been published at {self.path}")
        schema = StructType.fromJson(self._edition(self.path)["schema"])
        paths = [self.path]
        if dates is not None:
            paths = [
                f"{self.path}/date={day}" for day in sorted({*dates} & {*self.dates()})
            ]
        if not paths:
            return literal_table(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(schema.names)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self._publish(rows, "replace", notes)

    def replace_dates(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the date partitions present in ``rows``, leaving other partitions untouched."""
        self._publish(rows, "replace_dates", notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows``, rebalanced to avoid small files, without rewriting existing data."""
        self._publish(
            rows if self._by_date else rows.hint("rebalance"), "append", notes
        )

    def _publish(self, rows: DataFrame, mode: WriteMode, notes: dict[str, Any]) -> None:
        if not self.exists():
            if files.list_names(self._spark, self.path, ""):
                raise FileExistsError(
                    f"{self.path} holds something other than a published table"
                )
            mode = "replace"
        staging_dir = (
            f"{self._drafts}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        if self._by_date:
            # Rebalancing keeps the file count per date low while still splitting skewed partitions.
            rows.hint("rebalance", "date").write.partitionBy("date").parquet(
                staging_dir
            )
        else:
            rows.write.parquet(staging_dir)
        metadata = {"schema": rows.schema.jsonValue(), "mode": mode, "notes": notes}
        files.write_json(
            self._spark, f"{staging_dir}/{_VERSION_METADATA_FILE}", metadata
        )
        self._take_in_drafts()

    def _take_in_drafts(self) -> None:
        spark, path = self._spark, self.path
        for write_id in self._complete_drafts():
            staging_dir = f"{self._drafts}/{write_id}"
            backup_dir = f"{self.earlier}/until-{write_id}"
            mode = self._edition(staging_dir)["mode"]
            if mode == "replace":
                files.replace_with_backup(spark, staging_dir, path, backup_dir)
                continue
            # Move the metadata file last: while it is still staged, a rerun resumes the commit.
            for rel_path in [*self._parts(staging_dir, mode), _VERSION_METADATA_FILE]:
                files.replace_with_backup(
                    spark,
                    f"{staging_dir}/{rel_path}",
                    f"{path}/{rel_path}",
                    f"{backup_dir}/{rel_path}",
                )
            files.move(spark, staging_dir, f"{backup_dir}/_draft")

    def _parts(self, staging_dir: str, mode: WriteMode) -> list[str]:
        """List the staged date partitions or, for appends, part files (uniquely named by Spark)."""
        partitions = files.list_names(self._spark, staging_dir, "date=")
        if mode == "replace_dates":
            return partitions
        return [
            subdir + filename
            for subdir in [f"{partition}/" for partition in partitions] or [""]
            for filename in files.list_names(
                self._spark, f"{staging_dir}/{subdir}", "part-"
            )
        ]

    def _complete_drafts(self) -> list[str]:
        write_ids = files.list_names(self._spark, self._drafts, "")
        return [
            w
            for w in write_ids
            if files.is_file(
                self._spark, f"{self._drafts}/{w}/{_VERSION_METADATA_FILE}"
            )
        ]

    def _edition(self, directory: str) -> dict[str, Any]:
        return files.read_json(self._spark, f"{directory}/{_VERSION_METADATA_FILE}")


def publish(rows: DataFrame, path: str, by_date: bool = False) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, then read it back and return it."""
    table = PublishedTable(rows.sparkSession, path, by_date)
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table, preserving its schema and column order even if it is empty."""
    return PublishedTable(spark, path).read()
