"""Ordering and window operations that avoid sorting a whole group or table in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.skew import HotKeys, get_bounded_task_count, find_hot_keys
from railtide.sources.literals import literal_array
from railtide.sources.workspace import checkpoint, stage

_BLOCK_COLUMN = "_block"

# Every block except the last one for a key contains at least this many rows.
_SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, which must be unique within a key.

    Hot keys are split into consecutive blocks that are sorted in separate tasks. Results are
    identical to a single window per key, because each block uses the trailing rows and row counts
    of the preceding blocks. ``cut_rows`` holds the rows of the split keys, if any. If ``tasks``
    is set, a repartition into that many partitions is still pending.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cut_rows: DataFrame | None = None
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        key_counts_df: DataFrame | None = None,
    ) -> OrderedGroups:
        """Build ordered groups from ``df``, splitting hot keys into blocks.

        To skip a counting pass, provide ``key_counts_df`` with the key columns and their row
        counts in ``rows``.
        """
        regular_df, hot_df = split_hot_keys(df, keys, order_by, key_counts_df)
        row_count = (
            df.count()
            if key_counts_df is None
            else key_counts_df.agg(F.sum("rows")).first()[0]
        )
        num_tasks = get_bounded_task_count(df, row_count or 0)
        if hot_df is None:
            return cls(df, keys, order_by, tasks=num_tasks)
        blocks_df = regular_df.withColumn(_BLOCK_COLUMN, lit(0)).unionByName(hot_df)
        return cls(blocks_df, keys, order_by, hot_df, num_tasks)

    @property
    def partition(self) -> list[str]:
        """The partition columns: the keys, plus the block ID if any key was split."""
        return [*self.keys] if self.cut_rows is None else [*self.keys, _BLOCK_COLUMN]

    def dealt(self) -> OrderedGroups:
        """Apply any pending repartition. All subsequent windows reuse this shuffle."""
        if self.tasks is None:
            return self
        return replace(
            self, rows=self.rows.repartition(self.tasks, *self.partition), tasks=None
        )

    def with_lags(self, **lags: tuple[str, int]) -> OrderedGroups:
        """Add a lag column per ``name=(column, n)``: the value ``n`` rows earlier, or null."""
        window = Window.partitionBy(*self.partition).orderBy(*self.order)
        lag_cols = {
            name: lag(column, n).over(window) for name, (column, n) in lags.items()
        }
        if self.cut_rows is None:
            groups = self.dealt()
            return replace(groups, rows=groups.rows.withColumns(lag_cols))
        max_lag = max(n for _, n in lags.values())
        trailing_df = get_last_n_rows(
            self.cut_rows, self.partition, self.order, max_lag, rank="_borrowed"
        )
        num_overlap_blocks = math.ceil(max_lag / _SAMPLES_PER_BLOCK)
        target_block_ids = sequence(
            col(_BLOCK_COLUMN) + 1, col(_BLOCK_COLUMN) + num_overlap_blocks
        )
        overlap_df = trailing_df.withColumn(_BLOCK_COLUMN, explode(target_block_ids))
        combined_df = self.rows.unionByName(overlap_df, allowMissingColumns=True)
        groups = replace(self, rows=combined_df).dealt()
        lagged_df = groups.rows.withColumns(lag_cols)
        return replace(
            groups, rows=lagged_df.filter(col("_borrowed").isNull()).drop("_borrowed")
        )

    def with_position(self, output_col: str) -> OrderedGroups:
        """Add a 1-based row number within each key."""
        window = Window.partitionBy(*self.partition).orderBy(*self.order)
        groups = self.dealt()
        df = groups.rows.withColumn(
            output_col, F.row_number().over(window).cast("long")
        )
        if self.cut_rows is None:
            return replace(groups, rows=df)
        block_counts_df = self.cut_rows.groupBy(*self.partition).count()
        cumulative_count = F.sum("count").over(
            Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        )
        offsets_df = block_counts_df.select(
            *self.partition, (cumulative_count - col("count")).alias("_before")
        )
        df = df.join(offsets_df, self.partition, "left")
        row_number = col(output_col) + coalesce("_before", lit(0))
        return replace(
            groups, rows=df.withColumn(output_col, row_number).drop("_before")
        )

    def result(self) -> DataFrame:
        return self.rows.drop(_BLOCK_COLUMN)


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    key_counts_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows with block IDs (None if no key is hot)."""
    hot_keys = (
        find_hot_keys(df, keys)
        if key_counts_df is None
        else find_hot_keys(key_counts_df, keys, "rows")
    )
    if hot_keys is None:
        return df, None
    hot_df = stage(hot_keys.rows_of(df))
    return hot_keys.other_rows(df), _with_block_id(
        hot_df, _compute_block_boundaries(hot_df, hot_keys, order_by), order_by
    )


def get_last_n_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank: str
) -> DataFrame:
    """Return the last ``n`` rows per key, numbered from the end in the column named by ``rank``.

    Spark applies the limit to each input partition before the shuffle, so a hot key
    sends at most ``n`` rows per partition to its task.
    """
    desc_window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return df.withColumn(rank, F.row_number().over(desc_window)).filter(col(rank) <= n)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int
) -> DataFrame:
    """Assign consecutive global row numbers from ``start``, using a distributed sort.

    Each sorted partition is numbered independently. Only its row count and first ID are
    collected to the driver.
    """
    id_cols = {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    row_number = col("_serial") + get(literal_array(offsets, LongType()), "_part")
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def _compute_block_boundaries(
    hot_df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> Lookup:
    """Compute the sorted upper boundaries of each hot key's blocks.

    Rows are sampled by hash, so the sample is uniform even if they are clustered in time. Every
    ``_SAMPLES_PER_BLOCK``-th sample becomes a boundary. Sampling only determines the
    boundaries; no rows are dropped from the data.
    """
    sample_interval = max(1, hot_keys.piece_rows // _SAMPLES_PER_BLOCK)
    sampled_df = hot_df.filter(pmod(xxhash64(*order_by), lit(sample_interval)) == 0)
    window = Window.partitionBy(*hot_keys.keys).orderBy(*order_by)
    boundaries_df = (
        sampled_df.withColumn("_mark", F.row_number().over(window))
        .filter(col("_mark") % _SAMPLES_PER_BLOCK == 0)
        .groupBy(*hot_keys.keys)
        .agg(sort_array(collect_list(struct(*order_by))).alias("_ends"))
    )
    return Lookup.of(boundaries_df, *hot_keys.keys)


def _with_block_id(
    df: DataFrame, boundaries: Lookup, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's block ID: the number of boundaries before it, found by binary search."""
    max_boundaries = boundaries.table.agg(F.max(size("_ends"))).first()[0] or 0
    df = join_lookups(df, boundaries).withColumn(_BLOCK_COLUMN, lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_id = col(_BLOCK_COLUMN) + 2**power
        is_past_boundary = get("_ends", candidate_id - 1) < struct(*order_by)
        df = df.withColumn(
            _BLOCK_COLUMN,
            when(is_past_boundary, candidate_id).otherwise(col(_BLOCK_COLUMN)),
        )
    return df.drop("_ends")
