"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor's own disk, so a job survives the loss of any executor.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from railtide.session import is_local
from railtide.sources import files

_log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def get_workspace_dir(spark: SparkSession) -> str:
    """Return this application's workspace under the checkpoint directory.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temp directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="railtide-"))
    root = configured_dir or sc.getCheckpointDir()
    return f"{root.rstrip('/')}/railtide-{sc.applicationId}"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared workspace."""
    return f"{get_workspace_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new workspace path."""
    resolved_dir = (
        str(output_dir).rstrip("/")
        if output_dir
        else new_workspace_path(spark, "output")
    )
    _log.info("Publishing in %s", resolved_dir)
    return resolved_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Use for lookups and other reduced tables."""
    get_workspace_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, whose compression and pruning suit large tables."""
    spark = rows.sparkSession
    path = new_workspace_path(spark, "stage")
    rows.write.options(**options).parquet(path)
    _staged_in_scope.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends, without waiting for garbage collection.

    Use for a sequence of staged steps that do not reuse each other's shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate data it staged."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(stage, compute())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``stage`` created within this scope.

    Data needed afterwards must be written elsewhere before the scope exits.
    """
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            fs, hadoop_path = files.get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)
