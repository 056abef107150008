"""N-gram tables for vocabularies of any size, and their serialisation into shuffle packets.

Tables are dictionary-encoded: each word's 64-bit key is stored once and rows reference it by
index, so a row takes only a few bytes regardless of the corpus vocabulary size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from railtide.llm.batches import run_bounds
from railtide.llm.packets import (
    MERGE_ENTRIES,
    group_indices_by_shard,
    decode_byte_planes,
    map_packets,
    to_planes,
)

TABLE_SCHEMA = (
    "shard int, words array<binary>, columns array<array<binary>>, values array<binary>"
)


class Table(NamedTuple):
    """Row ``i`` is the n-gram ``words[columns[:, i]]`` with ``values[i]``. ``words`` is sorted."""

    words: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "Table":
        return Table(
            self.words, self.columns.take(indices, axis=1), self.values[indices]
        )

    def sorted(self) -> "Table":
        return self.take(np.argsort(self._row_keys(), kind="stable"))

    def summed(self) -> "Table":
        """Sum the values by n-gram and return the rows in sorted order."""
        table = self.sorted()
        group_starts = run_bounds(table._row_keys())[:-1]
        return table.take(group_starts)._replace(
            values=np.add.reduceat(table.values, group_starts)
        )

    def counted(self, *columns: int) -> "Table":
        """Group by the given columns and count the rows for each resulting n-gram."""
        return Table(
            self.words, self.columns[list(columns)], np.ones_like(self.values)
        ).summed()

    def packet(self, shard: int) -> dict:
        """Serialise the table into a packet, dropping unused words. Rows must be sorted."""
        is_used = np.zeros(len(self.words), bool)
        for column in self.columns:
            is_used[column] = True
        first_column, *other_columns = map(
            (np.cumsum(is_used, dtype=np.int32) - 1).take, self.columns
        )
        return {
            "shard": shard,
            "words": to_planes(np.diff(self.words[is_used], prepend=0)),
            "columns": [
                to_planes(np.diff(first_column, prepend=0)),
                *map(to_planes, other_columns),
            ],
            "values": to_planes(self.values),
        }

    def dealt(self, shard_ids: np.ndarray) -> list[dict]:
        """Partition the rows by ``shard_ids`` and return one packet per non-empty shard."""
        return [
            self.take(indices).packet(shard)
            for shard, indices in group_indices_by_shard(shard_ids)
        ]

    def _row_keys(self) -> np.ndarray:
        """Return integer sort keys that preserve the lexicographic order of the rows."""
        keys = self.columns[0].astype(np.int64)
        base = len(self.words)
        for column in self.columns[1:]:
            if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys *= base
            keys += column
        return keys


def unpack_words(packet: dict) -> np.ndarray:
    return np.cumsum(decode_byte_planes(packet["words"]))


def table_of(packet: dict) -> Table:
    columns = np.stack(
        [decode_byte_planes(column).astype(np.int32) for column in packet["columns"]]
    )
    np.cumsum(columns[0], out=columns[0])
    return Table(unpack_words(packet), columns, decode_byte_planes(packet["values"]))


def build_unigram_table(words: np.ndarray, values: np.ndarray) -> Table:
    """Build a table with one row per word. ``words`` must be sorted."""
    return Table(words, np.arange(len(words), dtype=np.int32)[None], values)


def sum_tables(packets_df: DataFrame, num_shards: int) -> DataFrame:
    """Sum the values by n-gram and return one packet per shard."""

    def merge_partition(packets: Iterator[dict]) -> Iterator[list[dict]]:
        tables, pending_entries = [], 0
        for packet in packets:
            if pending_entries > MERGE_ENTRIES:
                tables = [_merge_tables(tables).summed()]
                pending_entries = 0
            tables.append(table_of(packet))
            pending_entries += len(tables[-1].values)
        if tables:
            yield [_merge_tables(tables).summed().packet(packet["shard"])]

    return map_packets(
        packets_df.repartitionById(num_shards, "shard"), merge_partition, TABLE_SCHEMA
    )


def _merge_tables(tables: list[Table]) -> Table:
    """Concatenate tables over a shared vocabulary. Clears ``tables`` to free memory for sorting."""
    words = np.sort(np.concatenate([table.words for table in tables]))
    words = words[run_bounds(words)[:-1]]
    columns = [
        np.searchsorted(words, table.words).astype(np.int32)[table.columns]
        for table in tables
    ]
    values = np.concatenate([table.values for table in tables])
    tables.clear()
    return Table(words, np.hstack(columns), values)
