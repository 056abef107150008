"""Encode training rows as compact blocks of binned features for multi-pass learners.

A *cell* is one bin of a numeric feature, or one category of a one-hot feature. Features with low
joint cardinality are bundled into one code, so a row takes a few dozen bytes at any vector width.
Features that are constant over long runs of rows, such as pair-level features, are run-length
encoded and aggregated per run.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from railtide.model.trunks import Layout
from railtide.sources.workspace import stage

_BLOCK_ROWS = 250_000
_BLOCKS_PER_TASK = 16
_CODES_PER_BUNDLE = 256
_SAMPLE_ROWS = 8000

# Maximum number of rows per stack in a ``HistogramAggregator``.
STACK_ROWS = 24

# Below this average run length, run-length encoding saves nothing over bundling.
_MIN_ROWS_PER_RUN = 24

# Significant bits per threshold, which bounds the number of distinct values to count.
_QUANTIZATION_BITS = 12

# Keep row groups small: each block is a few megabytes, and Spark reads a whole row group at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Cells(NamedTuple):
    """Each cell's ``position`` in the feature vector, and the ``threshold`` of a split after it.

    The bins of a numeric feature are contiguous and start at its ``first``. Cells from index
    ``numeric`` onwards are categories, and the last cell represents no category.
    """

    position: np.ndarray
    threshold: np.ndarray
    first: np.ndarray
    numeric: int

    @classmethod
    def of(cls, thresholds: list[np.ndarray], layout: Layout) -> Cells:
        feature_ids = np.repeat(
            np.arange(len(thresholds)), [len(splits) + 1 for splits in thresholds]
        )
        positions = feature_ids + layout.width * (feature_ids >= layout.first)
        cell_thresholds = [
            *(np.append(splits, np.inf) for splits in thresholds),
            [0.5] * layout.width,
            [np.inf],
        ]
        return cls(
            np.concatenate([positions, layout.first + np.arange(layout.width), [-1]]),
            np.concatenate(cell_thresholds),
            np.searchsorted(feature_ids, feature_ids),
            len(feature_ids),
        )


class BinnedBlock(NamedTuple):
    """A block of rows, each with a key, a label and one entry in ``codes`` per feature bundle.

    Codes are numbered consecutively across bundles, whose end offsets are in ``ends``. Code
    ``members[n]`` includes cell ``cells[n]``, and both arrays are sorted by cell. ``runs`` holds
    each row's run ID, and ``steady[:, run]`` holds the run-length encoded cells of that run.
    """

    keys: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    ends: np.ndarray
    members: np.ndarray
    cells: np.ndarray
    runs: np.ndarray
    steady: np.ndarray

    def having(self, first: int, last: int) -> np.ndarray:
        """Return a packed bitmask of rows with any cell from ``first`` to ``last`` inclusive."""
        members = self.members[slice(*np.searchsorted(self.cells, [first, last + 1]))]
        code_mask = np.zeros(self.ends[-1], bool)
        row_mask = np.zeros(len(self.keys), bool)
        code_mask[members] = True
        bundles = np.searchsorted(
            self.ends, members := np.flatnonzero(code_mask), "right"
        )
        for bundle in np.unique(bundles):
            matching_codes = members[bundles == bundle].tolist()
            codes = self.codes[bundle]
            if matching_codes[-1] - matching_codes[0] < len(matching_codes):
                row_mask |= (matching_codes[0] <= codes) & (codes <= matching_codes[-1])
            else:
                row_mask |= code_mask.take(codes, mode="clip")
        if (
            run_mask := ((first <= self.steady) & (self.steady <= last)).any(axis=0)
        ).any():
            row_mask |= run_mask.repeat(
                np.diff(_starts(self.runs), append=len(self.runs))
            )
        return np.packbits(row_mask)

    def add_to(
        self, sums: np.ndarray, rows: np.ndarray, groups: np.ndarray, values: np.ndarray
    ) -> None:
        """Accumulate the ``values`` of ``rows`` into ``sums[group, cell]`` for each row's cells."""
        code_sums = np.zeros(len(sums) * self.ends[-1], sums.dtype)
        offsets = groups * self.ends[-1]
        # Process rows in chunks so the working set fits in the per-core CPU cache.
        for start in range(0, len(rows), 1 << 14):
            chunk = slice(start, start + (1 << 14))
            for bundle_codes in self.codes.take(rows[chunk], axis=1):
                np.add.at(code_sums, offsets[chunk] + bundle_codes, values[chunk])
        starts = np.flatnonzero(np.diff(self.cells, prepend=-1))
        member_sums = code_sums.reshape(len(sums), -1).take(self.members, axis=1)
        sums[:, self.cells[starts]] += np.add.reduceat(member_sums, starts, axis=1)
        if len(self.steady):
            sums += self._steady_sums(sums.shape, rows, groups, values)

    def _steady_sums(
        self,
        shape: tuple[int, int],
        rows: np.ndarray,
        groups: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Pre-aggregate by run and group, then add the partial sums to each run's cells."""
        num_groups, num_cells = shape
        order = groups.astype(np.min_scalar_type(num_groups)).argsort(stable=True)
        starts = _starts(
            composite_keys := (
                self.runs.take(rows) * np.intp(num_groups) + groups
            ).take(order)
        )
        runs, groups = np.divmod(composite_keys.take(starts), num_groups)
        values = np.add.reduceat(values.take(order), starts)
        sums = np.zeros(num_groups * num_cells, values.dtype)
        offsets = groups * num_cells
        for run_cells in self.steady:
            np.add.at(sums, offsets + run_cells.take(runs), values)
        return sums.reshape(shape)


class HistogramAggregator:
    """Compute per-cell sums of many value sets over the same ascending rows, sorting only once.

    Rows that share a code or a run are grouped into fixed-size chunks (*stacks*). Summing these
    layer by layer is fully vectorised, and each stack's sum fits in a narrow integer type.
    """

    def __init__(self, block: BinnedBlock, rows: np.ndarray):
        num_codes = int(block.ends[-1])
        runs = block.runs.take(rows)
        key_dtype = np.min_scalar_type(num_codes + int(runs[-1]))
        group_keys = np.empty((len(block.codes) + 1, len(rows)), key_dtype)
        group_keys[:-1], group_keys[-1] = block.codes.take(rows, axis=1), runs
        group_keys[-1] += num_codes
        order, starts, distinct_keys = _sort_and_group(group_keys.ravel())
        sizes = np.diff(starts, append=group_keys.size)
        stack_size = min(STACK_ROWS, 1 + group_keys.size // (4 * len(sizes)))
        stack_counts = (sizes + stack_size - 1) // stack_size
        stack_offsets = np.cumsum(stack_counts) - stack_counts
        padded_rows = np.full(stack_counts.sum() * stack_size, len(rows))
        positions = np.arange(group_keys.size) + (
            stack_offsets * stack_size - starts
        ).repeat(sizes)
        padded_rows[positions] = np.tile(np.arange(len(rows)), len(group_keys)).take(
            order
        )
        self._layers = padded_rows.reshape(-1, stack_size).T.copy()

        # Map each cell to ranges of stacks: one per code, or per sequence of runs, containing it.
        bounds = np.append(stack_offsets, stack_counts.sum())
        num_used_codes = np.searchsorted(distinct_keys, num_codes)
        ranks = np.full(num_codes, -1)
        ranks[distinct_keys[:num_used_codes]] = np.arange(num_used_codes)
        members = np.flatnonzero((member_ranks := ranks.take(block.members)) >= 0)
        run_cells = block.steady.take(
            distinct_keys[num_used_codes:] - num_codes, axis=1
        )
        is_boundary = np.ones((len(run_cells), run_cells.shape[1] + 1), bool)
        is_boundary[:, 1:-1] = run_cells[:, 1:] != run_cells[:, :-1]
        range_starts = np.flatnonzero(is_boundary[:, :-1])
        range_ends = np.flatnonzero(is_boundary[:, 1:])
        cells = np.append(block.cells.take(members), run_cells.take(range_starts))
        cells = cells.astype(np.min_scalar_type(cells.max()))
        cell_order, self._cell_starts, self.cells = _sort_and_group(cells)
        first, last = (
            np.append(
                member_ranks.take(members),
                num_used_codes + indices % run_cells.shape[1],
            ).take(cell_order)
            for indices in (range_starts, range_ends)
        )
        self._from = bounds.take(first)
        self._to = bounds.take(last + 1)

    def stacked(self, values: np.ndarray) -> np.ndarray:
        """Reduce ``values[row, n]`` to ``sums[stack, n]``. Requires an extra final row of zeros."""
        sums = values.take(self._layers[0], axis=0, mode="clip")
        for layer in self._layers[1:]:
            sums += values.take(layer, axis=0, mode="clip")
        return sums

    def by_cell(self, stack_sums: np.ndarray) -> np.ndarray:
        """Aggregate per-stack sums into totals for the ``cells`` present in the rows."""
        prefix_sums = np.zeros(
            (len(stack_sums) + 1, stack_sums.shape[1]), stack_sums.dtype
        )
        np.cumsum(stack_sums, axis=0, out=prefix_sums[1:])
        range_sums = prefix_sums.take(self._to, axis=0)
        range_sums -= prefix_sums.take(self._from, axis=0)
        return np.add.reduceat(range_sums, self._cell_starts)


def _starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _sort_and_group(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, each group's start offset in that order, and the distinct values."""
    order = values.argsort(stable=True)
    starts = _starts(sorted_values := values.take(order))
    return order, starts, sorted_values.take(starts).astype(np.intp)


def binned(rows: DataFrame, layout: Layout, bins: int) -> tuple[RDD, Cells]:
    """Bin ``rows`` and return an RDD of serialized ``BinnedBlock``s with their bin metadata.

    ``rows`` must have the schema produced by ``select_routing_columns``. Thresholds come from exact
    counts over all rows, so they do not depend on row order.
    """
    blocks_df = rows.mapInArrow(
        partial(_quantize_batches, layout=layout), "counts binary, content binary"
    )
    blocks_df = stage(
        blocks_df.withColumn("id", monotonically_increasing_id()),
        **_SMALL_ROW_GROUP_OPTIONS,
    )
    num_blocks = blocks_df.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_blocks == 0:
        raise ValueError("There are no rows to grow trees on")
    num_partitions = min(
        num_blocks, num_cores * math.ceil(num_blocks / (num_cores * _BLOCKS_PER_TASK))
    )
    thresholds_by_feature = (
        blocks_df.select("counts")
        .rdd.flatMap(lambda row: enumerate(unpack(row.counts)))
        .reduceByKey(merged_counts, num_partitions)
        .mapValues(lambda value_counts: _compute_bin_thresholds(*value_counts, bins))
        .collectAsMap()
    )
    thresholds = [thresholds_by_feature[i] for i in range(len(thresholds_by_feature))]
    partitioned_rdd = (
        blocks_df.repartitionByRange(num_partitions, "id")
        .select("counts", "content")
        .rdd
    )
    binned_rdd = partitioned_rdd.map(
        lambda row: serialize_arrays(
            tuple(_build_binned_block(*map(unpack, row), thresholds, layout))
        )
    )
    return binned_rdd, Cells.of(thresholds, layout)


def serialize_arrays(arrays: Any) -> bytes:
    pickled = pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def unpack(packed: bytes) -> Any:
    return pickle.loads(
        pa.decompress(memoryview(packed)[8:], int.from_bytes(packed[:8]), "zstd")
    )


def _quantize_up(values: np.ndarray) -> np.ndarray:
    mantissa, exponent = np.frexp(values)
    return (
        np.ldexp(
            np.ceil(mantissa * 2**_QUANTIZATION_BITS), exponent - _QUANTIZATION_BITS
        )
        + 0.0
    )


def _quantize_batches(
    batches: Iterable[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of dictionary-encoded rows, with quantized value counts per numeric feature."""

    def encode_block(chunks: list[tuple]) -> pa.RecordBatch:
        numeric, *other_fields = zip(*chunks)
        counts, indices = [], []
        for column in zip(*numeric):
            encoded = pa.array(np.concatenate(column)).dictionary_encode()
            if not np.isfinite(distinct := encoded.dictionary.to_numpy()).all():
                raise ValueError("Inputs and labels must be finite")
            values, inverse = np.unique(_quantize_up(distinct), return_inverse=True)
            dict_indices = encoded.indices.to_numpy()
            counts.append((values, np.bincount(inverse, np.bincount(dict_indices))))
            indices.append(
                inverse.astype(np.min_scalar_type(len(values))).take(dict_indices)
            )
        content = serialize_arrays((indices, *map(np.concatenate, other_fields)))
        return pa.record_batch(
            {"counts": [serialize_arrays(counts)], "content": [content]}
        )

    chunks, num_buffered = [], 0
    for batch in batches:
        if "features" in batch.schema.names:
            numeric, one_hot = layout.columns(batch["features"])
        else:
            records = layout.records(batch)
            numeric, one_hot = records["numbers"].T.copy(), records["hot"].T.copy()
        labels = batch["label"].to_numpy(zero_copy_only=False)
        if not np.isfinite(labels).all():
            raise ValueError("Inputs and labels must be finite")
        chunks.append(
            (numeric, one_hot.T, batch["key"].to_numpy().astype(np.uint32), labels)
        )
        if (num_buffered := num_buffered + len(batch)) >= _BLOCK_ROWS:
            yield encode_block(chunks)
            chunks, num_buffered = [], 0
    if num_buffered:
        yield encode_block(chunks)


def merged_counts(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Merge two ``(distinct values, counts)`` pairs, summing the counts of shared values."""
    values, counts = map(np.concatenate, zip(one, other))
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, np.bincount(inverse, counts)


def _compute_bin_thresholds(
    values: np.ndarray, counts: np.ndarray, bins: int
) -> np.ndarray:
    """Return split thresholds at the midpoints between adjacent values.

    If there are more values than ``bins``, keep the thresholds that give equal-frequency bins.
    """
    order = np.argsort(values)
    values = values[order]
    cum_counts = np.cumsum(counts[order])
    split_indices = np.arange(len(values) - 1)
    if len(values) > bins:
        steps = np.arange(bins - 1)
        nearest = np.searchsorted(
            (cum_counts[:-1] + cum_counts[1:]) / 2, (steps + 1) * cum_counts[-1] / bins
        )
        # When one value spans several bins, shift its duplicate splits to the following values.
        split_indices = np.maximum.accumulate(nearest - steps) + steps
        split_indices = np.unique(np.minimum(split_indices, len(values) - 2))
    return 0.0 - _quantize_up(-(values[split_indices] + values[split_indices + 1]) / 2)


def _build_binned_block(
    counts: list, content: tuple, thresholds: list[np.ndarray], layout: Layout
) -> BinnedBlock:
    """Bin a block, adding each feature to the bundle with the least relative cardinality growth."""
    value_indices, one_hot, keys, labels = content
    offsets = np.cumsum([0, *(len(splits) + 1 for splits in thresholds)])
    columns = []
    for (values, _), indices, splits, offset in zip(
        counts, value_indices, thresholds, offsets
    ):
        cells, inverse = np.unique(
            offset + np.searchsorted(splits, values), return_inverse=True
        )
        columns.append((cells, inverse.astype(indices.dtype).take(indices)))
    for slot in one_hot.T:
        indices = offsets[-1] + np.where(slot < 0, layout.width, slot - len(thresholds))
        columns.append(np.unique(indices, return_inverse=True))

    columns, runs, run_cells = _run_length_encode_columns(columns, len(keys))
    bundles = []
    for cells, inverse in sorted(columns, key=lambda column: -len(column[0])):
        # Rank candidate bundles on a row sample, then check the cardinality limit on all rows.
        candidates = []
        sample = slice(None, None, 1 + len(keys) // _SAMPLE_ROWS)
        for bundle_id, (table, codes) in enumerate(bundles):
            if len(table) <= _CODES_PER_BUNDLE:
                cardinality = np.count_nonzero(
                    np.bincount(codes[sample] * len(cells) + inverse[sample])
                )
                if cardinality <= _CODES_PER_BUNDLE:
                    candidates.append((cardinality / len(table), bundle_id))
        for _, bundle_id in sorted(candidates):
            table, codes = bundles[bundle_id]
            joint_codes = codes * len(cells) + inverse
            is_present = np.bincount(joint_codes) > 0
            if is_present.sum() <= _CODES_PER_BUNDLE:
                old_codes, cell_indices = np.divmod(
                    np.flatnonzero(is_present), len(cells)
                )
                new_codes = (np.cumsum(is_present, dtype=np.int32) - 1).take(
                    joint_codes
                )
                bundles[bundle_id] = (
                    np.column_stack([table[old_codes], cells[cell_indices]]),
                    new_codes,
                )
                break
        else:
            bundles.append((cells[:, None], inverse.astype(np.int32)))

    tables, codes = zip(*bundles)
    sizes = np.array([len(table) for table in tables])
    ends = np.cumsum(sizes)
    cells = np.concatenate([table.ravel() for table in tables])
    members = np.repeat(
        np.arange(ends[-1]), np.repeat([table.shape[1] for table in tables], sizes)
    )
    codes = (np.stack(codes) + np.int32(ends - sizes)[:, None]).astype(
        np.min_scalar_type(ends[-1])
    )
    order = np.argsort(cells, stable=True)
    return BinnedBlock(
        keys, labels, codes, ends, members[order], cells[order], runs, run_cells
    )


def _run_length_encode_columns(
    columns: list[tuple], rows: int
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Run-length encode the columns that rarely change.

    Returns the remaining columns (always at least one), each row's run ID and each run's cells.
    """
    change_masks = [inverse[1:] != inverse[:-1] for _, inverse in columns]
    selected, boundaries = [], np.zeros(rows - 1, bool)
    for i in np.argsort([np.count_nonzero(mask) for mask in change_masks])[
        :-1
    ].tolist():
        if (
            np.count_nonzero(merged := boundaries | change_masks[i]) + 1
        ) * _MIN_ROWS_PER_RUN <= rows:
            selected, boundaries = [*selected, i], merged
    is_run_start = np.append(True, boundaries)
    starts = np.flatnonzero(is_run_start)
    run_cells = np.empty((len(selected), len(starts)), np.int32)
    for encoded_column, i in zip(run_cells, selected):
        cells, inverse = columns[i]
        encoded_column[:] = cells.take(inverse.take(starts))
    runs = (np.cumsum(is_run_start) - 1).astype(np.min_scalar_type(len(starts)))
    return (
        [column for i, column in enumerate(columns) if i not in selected],
        runs,
        run_cells,
    )
