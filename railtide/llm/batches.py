"""Helpers for processing documents within a task, in Arrow batches of a few megabytes of text."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

T = TypeVar("T")

# A dict of columns or a list of row dicts.
Result = dict | list[dict]


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` is ``distinct[ids[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


class WordCache:
    """Cache of per-word results, limited to about ``room`` bytes.

    Entries are never evicted, since frequent words tend to be seen first.
    """

    _ENTRY_BYTES = 150

    def __init__(
        self, compute: Callable[[list[str]], list[bytes]], room: int = 96 << 20
    ):
        self._compute = compute
        self._room = room
        self._known: dict[str, bytes] = {}

    def values(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        new_words = [words[i] for i in miss_indices]
        new_values = self._compute(new_words)
        for i, value in zip(miss_indices, new_values, strict=True):
            values[i] = value
        if self._room > 0:
            self._known.update(zip(new_words, new_values))
            self._room -= sum(
                map(len, new_words + new_values)
            ) + self._ENTRY_BYTES * len(miss_indices)
        return values


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast along with its closure, which must be of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_instance() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_instance


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_bytes`` bytes of ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in runs(end_offsets // slice_bytes):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Result]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``. Output columns not in ``schema`` are ignored."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            to_batch = (
                pa.record_batch
                if isinstance(result, dict)
                else pa.RecordBatch.from_pylist
            )
            yield to_batch(result, schema=arrow_schema)
        # Workers are reused, and the next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    texts_df: DataFrame,
    func: Callable[[pa.RecordBatch], Result],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice of ``texts_df``."""
    return map_batches(
        texts_df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def split_words(texts: pa.Array) -> WordBatch:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    offsets -= np.searchsorted(empty_indices, offsets)
    return WordBatch(encoded.dictionary, np.delete(ids, empty_indices), offsets)


def flatten_string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    data, offsets = flatten_string_bytes(strings)
    indexed_bytes = (places(np.diff(offsets)) << 8 | data).view(np.uint64)
    return splitmix64(segment_sums(splitmix64(indexed_bytes), offsets))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply SplitMix64, a seeded pseudorandom bijection on 64-bit integers."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to a group index for each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def places(sizes: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate the integer ranges with the given ``sizes`` and ``starts``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment delimited by ``offsets``; empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` for each run of consecutive equal values."""
    offsets = run_bounds(values).tolist()
    return zip(offsets, offsets[1:])


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Look up ``query_keys`` in sorted ``keys``, returning their values or ``default`` if missing."""
    if not len(keys):
        return np.broadcast_to(default, query_keys.shape)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
