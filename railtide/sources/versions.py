"""Versioning for multi-file artifacts, such as a model and its tables.

Each version is written to its own directory and is committed only once its manifest exists.
Nothing is overwritten, so a failed save leaves the previous version current and does not affect
its readers. Assumes a single writer at a time.
"""

import uuid
from typing import Any

from pyspark.sql import SparkSession

from railtide.sources import files

Manifest = dict[str, Any]


class ManifestStore:
    """Stores version manifests under ``root``, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def latest(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        names = files.list_names(self.spark, f"{self.root}/_log", "")
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )

    def next_name(self) -> str:
        """Return a directory name for the next version that cannot collide with aborted writes."""
        return f"_data/version={self.latest() + 1}-{uuid.uuid4().hex[:12]}"

    def commit(self, name: str, manifest: Manifest) -> None:
        """Commit the directory ``name`` as the current version."""
        version = int(name.rpartition("version=")[2].partition("-")[0])
        files.write_json(
            self.spark, self._manifest_path(version), {**manifest, "version": name}
        )

    def current(self) -> Manifest | None:
        """Return the current manifest, if any. Its ``version`` key holds the directory name."""
        version = self.latest()
        return (
            files.read_json(self.spark, self._manifest_path(version))
            if version
            else None
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_log/{version}.json"
