"""Mitigate data skew by detecting hot keys and balancing expensive work across tasks."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from railtide.sources.workspace import checkpoint

# Keys at or below this row count are never worth splitting.
MIN_SPLIT_ROWS_SETTING = "spark.railtide.minPieceRows"
_MIN_SPLIT_ROWS = 10_000

# Several splits per shuffle partition smooth out uneven hash distribution.
_SPLITS_PER_PARTITION = 8

# Enough predictions to justify the overhead of a separate task.
_HEAVY_ROWS_PER_TASK = 2_000

# Upper bound on the average number of rows that a task sorts or groups.
ROWS_PER_TASK_SETTING = "spark.railtide.rowsPerTask"
_ROWS_PER_TASK = 400_000

NUM_SPLITS_COLUMN = "_pieces"


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than ``piece_rows`` rows, and the number of splits each needs.

    ``piece_rows`` grows with the table, so there are at most eight hot keys per shuffle
    partition regardless of data size. That makes ``table`` safe to broadcast.
    """

    table: DataFrame
    keys: Sequence[str]
    piece_rows: int

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``NUM_SPLITS_COLUMN``, which is 1 for non-hot keys. Null can be a hot key."""
        hot_keys = self.table.withColumnsRenamed(
            {key: f"_hot_{key}" for key in self.keys}
        )
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        return rows.join(broadcast(hot_keys), join_condition, "left").select(
            *rows.columns, coalesce(NUM_SPLITS_COLUMN, lit(1)).alias(NUM_SPLITS_COLUMN)
        )

    def rows_of(self, rows: DataFrame) -> DataFrame:
        """Return only the rows with a hot key."""
        return (
            self.mark(rows).filter(col(NUM_SPLITS_COLUMN) > 1).drop(NUM_SPLITS_COLUMN)
        )

    def other_rows(self, rows: DataFrame) -> DataFrame:
        return (
            self.mark(rows).filter(col(NUM_SPLITS_COLUMN) == 1).drop(NUM_SPLITS_COLUMN)
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], size: str | None = None
) -> HotKeys | None:
    """Find hot keys in one pass over the key columns; return None if there are none.

    If ``rows`` is pre-aggregated, ``size`` names the column that holds the original row counts.
    """
    return _measure_skew(rows, keys, size)[1]


def aggregate_in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` in tasks of bounded size. It must not combine rows across ``keys``.

    When most groups have a single row, map-side aggregation saves nothing and holds a whole input
    split in memory, so the rows are repartitioned first. Only hot keys, which have many rows per
    group, still use map-side aggregation.
    """
    hashed = rows.withColumn("_key", xxhash64(*keys))
    total_rows, hot_keys = _measure_skew(hashed, ["_key"])
    non_hot_rows = (
        rows if hot_keys is None else hot_keys.other_rows(hashed).drop("_key")
    )
    aggregated = aggregate(
        non_hot_rows.repartition(get_bounded_task_count(rows, total_rows), *keys)
    )
    return (
        aggregated
        if hot_keys is None
        else aggregated.union(aggregate(hot_keys.rows_of(hashed).drop("_key")))
    )


def get_bounded_task_count(rows: DataFrame, total_rows: int) -> int:
    """Return a task count for ``total_rows`` that bounds rows per task and keeps all cores busy."""
    spark = rows.sparkSession
    min_tasks = math.ceil(
        total_rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))
    )
    cores = max(
        1,
        min(spark.sparkContext.defaultParallelism, total_rows // _HEAVY_ROWS_PER_TASK),
    )
    return cores * max(1, math.ceil(min_tasks / cores))


def _measure_skew(
    rows: DataFrame, keys: Sequence[str], size: str | None = None
) -> tuple[int, HotKeys | None]:
    min_split_rows = int(
        rows.sparkSession.conf.get(MIN_SPLIT_ROWS_SETTING, str(_MIN_SPLIT_ROWS))
    )
    key_counts = rows.groupBy(*keys).agg(
        (F.sum(size) if size else count("*")).alias("count")
    )
    # Collapse keys that are too small to split into one row, which only contributes to the total.
    key = when(col("count") > min_split_rows, struct(*keys)).alias("key")
    candidates = checkpoint(key_counts.groupBy(key).agg(F.sum("count").alias("count")))
    key_rows = when(col("key").isNotNull(), col("count"))
    total_rows, max_key_rows = candidates.agg(F.sum("count"), F.max(key_rows)).first()
    rows_per_split = max(
        min_split_rows,
        (total_rows or 0) // (_SPLITS_PER_PARTITION * get_shuffle_partitions(rows)),
    )
    if (max_key_rows or 0) <= rows_per_split:
        return total_rows or 0, None
    num_splits = ceil(col("count") / rows_per_split).alias(NUM_SPLITS_COLUMN)
    table = candidates.filter(key_rows > rows_per_split).select("key.*", num_splits)
    return total_rows, HotKeys(table, keys, rows_per_split)


def get_heavy_task_count(rows: DataFrame) -> int:
    """Return the number of tasks to use for expensive per-row work on ``rows``.

    Spark sizes tasks by bytes, which would assign millions of narrow rows to a single core.
    """
    target_tasks = math.ceil(rows.count() / _HEAVY_ROWS_PER_TASK)
    return max(1, min(target_tasks, get_shuffle_partitions(rows)))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
