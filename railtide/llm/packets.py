"""Compressed packets for shuffling large numbers of integer keys in a few rows.

One Spark row per n-gram would take several times the size of the corpus. A packet holds all the
entries from one input slice for one shard, at about three bytes per entry.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from railtide.llm.batches import Result, map_batches, run_bounds, runs

PACKET_SCHEMA = "shard int, gaps array<binary>, values array<binary>"

MERGE_ENTRIES = 1 << 20


def pack(shard: int, keys: np.ndarray, values: np.ndarray) -> dict:
    """Encode 64-bit integer keys and values as a packet. Keys must be sorted and non-negative."""
    deltas = np.diff(keys, prepend=0)
    # Zigzag encoding moves the sign to the lowest bit, which keeps small negative values compact.
    zigzag = (values << 1 ^ values >> 63).view(np.uint64)
    return {"shard": shard, "gaps": to_planes(deltas), "values": to_planes(zigzag)}


def unpack(packet: dict) -> tuple[np.ndarray, np.ndarray]:
    deltas = decode_byte_planes(packet["gaps"])
    zigzag = decode_byte_planes(packet["values"])
    return np.cumsum(deltas, out=deltas), (zigzag.view(np.uint64) >> 1).view(
        np.int64
    ) ^ -(zigzag & 1)


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its indices in ascending order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for start, stop in runs(shard_ids[order]):
        yield int(shard_ids[order[start]]), order[start:stop]


def counted(
    keys: np.ndarray, partitioner: Callable[[np.ndarray], np.ndarray]
) -> list[dict]:
    """Count the occurrences of each key and return one packet per non-empty shard."""
    keys, counts = np.unique(keys, return_counts=True)
    return [
        pack(shard, keys[indices], counts[indices])
        for shard, indices in group_indices_by_shard(partitioner(keys))
    ]


def map_packets(
    packets_df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[Result]],
    schema: str,
) -> DataFrame:
    """Stream each partition's packets through ``func``, which yields columns or rows."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Result]:
        return func(row.as_py() for batch in batches for row in batch.to_struct_array())

    return map_batches(packets_df, process_partition, schema)


def merge_packets(
    packets: Iterable[dict],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Merge one shard's packets into ``(shard, keys, sums)``. Yields nothing for empty input."""
    chunks, pending_entries = [], 0
    for packet in packets:
        chunks.append(unpack(packet))
        pending_entries += len(chunks[-1][0])
        if pending_entries > MERGE_ENTRIES:
            chunks, pending_entries = [_sum_by_key(chunks)], 0
    if chunks:
        yield packet["shard"], *_sum_by_key(chunks)


def _sum_by_key(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the values by key. Clears ``chunks`` to free memory for sorting."""
    keys, values = map(np.concatenate, zip(*chunks))
    chunks.clear()
    values = values[np.argsort(keys, kind="stable")]
    keys.sort(kind="stable")
    group_starts = run_bounds(keys)[:-1]
    return keys[group_starts], np.add.reduceat(values, group_starts)


def to_planes(integers: np.ndarray) -> list[bytes]:
    """Split integers into byte planes, least significant first, and compress each plane."""
    num_planes = max(1, (int(integers.max(initial=0)).bit_length() + 7) // 8)
    raw_bytes = integers.astype("<i8", copy=False).view(np.uint8)
    return [
        zstandard.compress(raw_bytes[plane::8].tobytes(), 1)
        for plane in range(num_planes)
    ]


def decode_byte_planes(planes: list[bytes]) -> np.ndarray:
    columns = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    raw_bytes = np.zeros((len(columns[0]), 8), np.uint8)
    for plane, column in enumerate(columns):
        raw_bytes[:, plane] = column
    return raw_bytes.view("<i8")[:, 0]
