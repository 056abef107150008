"""SparkSession setup with the configuration that the jobs are tuned for."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Fixed at session startup. The cleaner stops checkpoints accumulating in long-running streams.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Applied only if not already set by the cluster or the caller.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_or_create_session(
    app_name: str = "railtide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the spark-submit value."""
    spark_conf = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=spark_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_heap_bytes_per_task(spark: SparkSession) -> int:
    """Return the JVM heap available to each concurrent task, in bytes."""
    if is_local(spark):
        memory_key = "spark.driver.memory"
        task_slots = spark.sparkContext.defaultParallelism
    else:
        memory_key = "spark.executor.memory"
        task_slots = int(spark.conf.get("spark.executor.cores", "1"))
    return (
        parse_byte_size(spark.conf.get(memory_key, "1g"), plain_unit="m") // task_slots
    )


def parse_byte_size(size: str, plain_unit: str = "b") -> int:
    """Parse a size such as "64m" into bytes, using ``plain_unit`` if it has no suffix."""
    number, unit = re.fullmatch(r"(-?\d+)([bkmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or plain_unit)
