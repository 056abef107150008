"""Skew-aware joins between a large DataFrame and lookup tables of any size.

Station, pair and series tables all grow with the network, so none is assumed to be small.
A lookup is computed once, and its size is estimated while it is checkpointed. It is broadcast if
it fits within ``spark.sql.autoBroadcastJoinThreshold``; otherwise it is shuffled, with each hot
key salted across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from railtide.concurrency import run_concurrently
from railtide.operators.skew import NUM_SPLITS_COLUMN, HotKeys, find_hot_keys
from railtide.session import parse_byte_size
from railtide.sources.workspace import checkpoint

_FIELD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its join ``keys`` and size statistics.

    ``rows`` and ``size`` are upper bounds on the row count and the size in bytes. They are saved
    with a model, so they are never recomputed for a loaded lookup.
    """

    table: DataFrame
    keys: Sequence[str]
    rows: int
    size: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> Lookup:
        """Checkpoint ``table`` and collect its row count and estimated size in the same job.

        Compressed file sizes would not give an upper bound on the data size. Task retries can
        only inflate the metrics, which errs toward a shuffle join.
        """
        observation = Observation()
        size_bytes = coalesce(F.sum(_estimate_row_bytes(table.schema)), lit(0))
        checkpointed_df = checkpoint(
            table.observe(
                observation, count("*").alias("rows"), size_bytes.alias("size")
            )
        )
        return cls(checkpointed_df, keys, **observation.get)

    @property
    def fits_broadcast(self) -> bool:
        threshold = self.table.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.size <= parse_byte_size(threshold)

    def reduced(self, table: DataFrame, *keys: str) -> Lookup:
        """Build a lookup from ``table``, which must be no larger than this one.

        If this lookup can be broadcast, so can the new one, and the size statistics are reused.
        """
        if self.fits_broadcast:
            return replace(self, table=table, keys=keys)
        return Lookup.of(table, *keys)

    def on(self, *keys: str, **columns: str) -> Lookup:
        """Rename the join keys to ``keys``, selecting only them and each ``new_name=column``."""
        aliases = {**dict(zip(keys, self.keys, strict=True)), **columns}
        table = self.table.selectExpr(
            *(f"`{old}` AS `{new}`" for new, old in aliases.items())
        )
        return replace(self, table=table, keys=keys)


def join_lookups(
    df: DataFrame, *lookups: Lookup, how: str = "left", sums: DataFrame | None = None
) -> DataFrame:
    """Join each lookup to ``df``, which must already contain all the join keys.

    Shuffle joins require hot key detection, which scans ``df`` by default. To avoid recomputing
    an expensive ``df``, pass ``sums`` with the key columns and their row counts in ``rows``.
    """
    shuffle_keys = list(
        {tuple(lookup.keys) for lookup in lookups if not lookup.fits_broadcast}
    )
    key_source_df, count_col = (df, None) if sums is None else (sums, "rows")
    hot_key_jobs = (
        partial(find_hot_keys, key_source_df, keys, count_col) for keys in shuffle_keys
    )
    hot_keys_by_join_key = dict(
        zip(shuffle_keys, run_concurrently(df.sparkSession, *hot_key_jobs), strict=True)
    )

    joined_df = df
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined_df = joined_df.join(broadcast(lookup.table), list(lookup.keys), how)
        elif hot_keys := hot_keys_by_join_key[tuple(lookup.keys)]:
            joined_df = _salted_join(
                joined_df, lookup.table, hot_keys, how, salt_from=df.columns
            )
        else:
            joined_df = joined_df.join(
                lookup.table.hint("merge"), list(lookup.keys), how
            )
    return joined_df


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    how: str,
    salt_from: Sequence[str],
) -> DataFrame:
    # Derive the salt from the row's content so partitioning is deterministic across task retries.
    salted_df = hot_keys.mark(df).withColumn(
        "_salt", pmod(xxhash64(*salt_from), NUM_SPLITS_COLUMN)
    )
    replicated_df = hot_keys.mark(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col(NUM_SPLITS_COLUMN) - 1))
    )
    return (
        salted_df.drop(NUM_SPLITS_COLUMN)
        .join(
            replicated_df.drop(NUM_SPLITS_COLUMN).hint("merge"),
            [*hot_keys.keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    def build_size_sql(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            payload_size = f"octet_length({expr})"
        elif isinstance(data_type, StructType):
            payload_size = " + ".join(
                build_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
            )
        elif isinstance(data_type, ArrayType):
            element_size = build_size_sql("_item", data_type.elementType)
            payload_size = (
                f"aggregate({expr}, 0L, (_size, _item) -> _size + {element_size})"
            )
        else:
            return str(_FIELD_BYTES)
        return f"{_FIELD_BYTES} + coalesce({payload_size}, 0)"

    return F.expr(
        " + ".join(
            build_size_sql(f"`{field.name}`", field.dataType) for field in schema
        )
    )
