"""Versioned persistence for fitted objects and the demand model.

A fitted object is a dataclass of DataFrames, MLlib regressors, plain values and nested
dataclasses. DataFrames are written to Parquet and plain values to the manifest. Each save creates
a version that is committed only once complete, so a failed save leaves the previous model in use.
"""

import logging
from collections.abc import Callable
from dataclasses import is_dataclass
from datetime import date
from functools import partial
from typing import Any, TypeVar, get_type_hints

from pyspark.ml import Model, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtide.concurrency import run_concurrently
from railtide.model.deep_forest import DeepForestModel
from railtide.model.demand import DemandModel
from railtide.sources.versions import ManifestStore

Fitted = TypeVar("Fitted")

_log = logging.getLogger(__name__)


def save_fitted(spark: SparkSession, fitted: Any, path: str) -> None:
    """Save ``fitted`` as the current version at ``path``, to be read by ``load_fitted``."""
    manifest_store = ManifestStore(spark, path)
    version = manifest_store.next_name()
    content = _save(spark, fitted, type(fitted), f"{manifest_store.root}/{version}")
    manifest_store.commit(version, {"content": content})


def load_fitted(spark: SparkSession, kind: type[Fitted], path: str) -> Fitted:
    manifest_store = ManifestStore(spark, path)
    manifest = manifest_store.current()
    if manifest is None:
        raise FileNotFoundError(f"No {kind.__name__} has been saved at {path}")
    return _load(
        spark, manifest["content"], kind, f"{manifest_store.root}/{manifest['version']}"
    )


class ModelStore:
    """Stores a demand model under a single directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def exists(self) -> bool:
        return ManifestStore(self._spark, self.path).current() is not None

    def save(self, model: DemandModel) -> None:
        save_fitted(self._spark, model, self.path)
        _log.info("Saved the model in %s", self.path)

    def load(self) -> DemandModel:
        _log.info("Using the model saved in %s", self.path)
        return load_fitted(self._spark, DemandModel, self.path)

    def tree_nodes(self) -> DataFrame:
        """Return one row per node of the saved trees, in MLlib's storage format."""
        manifest_store = ManifestStore(self._spark, self.path)
        data_path = f"{manifest_store.root}/{manifest_store.current()['version']}/regressor/data"
        return self._spark.read.parquet(data_path).select("treeID", "nodeData.*")

    def ensure(self, train: Callable[[], DemandModel]) -> str:
        """Train and save a model if none exists. Return ``trained`` or ``reused``."""
        if self.exists():
            return "reused"
        self.save(train())
        return "trained"

    def rebuild(self, train: Callable[[], DemandModel]) -> str:
        """Retrain and replace the model. Return ``rebuilt``, or ``failed`` after logging why."""
        try:
            self.save(train())
        except Exception:
            _log.exception("The rebuild failed; %s is unchanged", self.path)
            return "failed"
        return "rebuilt"


def _save(spark: SparkSession, value: Any, kind: type, path: str) -> Any:
    """Write any DataFrames and models under ``path`` and return the value's manifest entry."""
    if is_dataclass(kind):
        field_types = get_type_hints(kind)
        save_tasks = (
            partial(_save, spark, getattr(value, name), field_type, f"{path}/{name}")
            for name, field_type in field_types.items()
        )
        return dict(zip(field_types, run_concurrently(spark, *save_tasks), strict=True))
    if kind is DataFrame:
        value.write.parquet(path)
        return value.schema.jsonValue()
    if kind is Model:
        value.save(path)
        return type(value).__name__
    return value.isoformat() if kind is date else value


def _load(spark: SparkSession, manifest_entry: Any, kind: type, path: str) -> Any:
    if is_dataclass(kind):
        field_values = {
            name: _load(spark, manifest_entry[name], field_type, f"{path}/{name}")
            for name, field_type in get_type_hints(kind).items()
        }
        return kind(**field_values)
    if kind is DataFrame:
        return spark.read.schema(StructType.fromJson(manifest_entry)).parquet(path)
    if kind is Model:
        is_deep_forest = manifest_entry == DeepForestModel.__name__
        return (
            DeepForestModel if is_deep_forest else getattr(regression, manifest_entry)
        ).load(path)
    return date.fromisoformat(manifest_entry) if kind is date else manifest_entry
