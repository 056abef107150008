"""Level-wise training of regression trees from histograms of binned rows.

Each level takes one pass: tasks sum weights and labels per node and histogram cell, then Spark
shuffles a node's partial histograms to one task, which chooses the split. Only the sibling with
less weight is aggregated; the other is derived by subtraction from the parent histogram. No state
is stored per row and tree, since a row's bootstrap weight comes from a hash of its key. Sums of
integer labels are exact, so row order does not affect the trees.

The more rows there are, the more the trees of a forest agree on their splits. Nodes with the same
split conditions contain the same rows, which are selected and sorted once; each tree still applies
its own bootstrap weights and chooses its own split.

Sums are complex numbers: the real part is the weight, and the imaginary part the weighted label.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from operator import add, or_
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from railtide.model.binning import (
    STACK_ROWS,
    BinnedBlock,
    Cells,
    HistogramAggregator,
    serialize_arrays,
    unpack,
)
from railtide.model.trees import LEAF, POISSON_CDF

# Maps each 16-bit hash to a Poisson bootstrap weight.
_POISSON_LOOKUP = np.searchsorted(
    POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

# Residuals are rounded to multiples of 1 / scale, so that their sums are also exact.
_RESIDUAL_SCALE = 2.0**16

_NODES_PER_TASK = 64

# Minimum number of trees that must share a node for sorting its rows to be worthwhile.
_MIN_TREES_TO_SHARE = 4

# Rows and bootstrap weights aggregated per chunk, sized to fit the per-core CPU cache.
_ROWS_PER_CHUNK = 1 << 14
_DRAWS_PER_CHUNK = 1 << 16

# Number of trees whose bootstrap weights for a row are copied and summed as one unit.
_TREES_PER_CHUNK = 8

# Low bits reserved for the total weight of a stack or chunk; the high bits hold the weighted label.
_STACK_BITS = (STACK_ROWS * int(_POISSON_LOOKUP[-1])).bit_length()
_WEIGHT_BITS = (_ROWS_PER_CHUNK * int(_POISSON_LOOKUP[-1])).bit_length()


@dataclass
class GrowingTree:
    """A tree in training: each node's split cell, left child and sums, in creation order.

    The right child directly follows the left. Without a ``seed``, every row has weight 1.
    """

    seed: int | None
    cells: list[int]
    left: list[int]
    sums: list[complex]

    def split(self, node: int, cell: int, left_sum: complex) -> int:
        """Split a node and return the child with less weight."""
        left_child = len(self.cells)
        right_sum = self.sums[node] - left_sum
        self.cells[node], self.left[node] = cell, left_child
        self.cells += [LEAF] * 2
        self.left += [LEAF] * 2
        self.sums += [left_sum, right_sum]
        return left_child + (right_sum.real < left_sum.real)

    @property
    def leaves(self) -> list[int]:
        return [node for node, cell in enumerate(self.cells) if cell == LEAF]

    def mean(self, node: int) -> float:
        return self.sums[node].imag / (self.sums[node].real or 1)

    def paths(self) -> list[tuple[int, ...]]:
        """Return each node's path of split conditions: ``2 * cell``, plus 1 for a right branch."""
        paths = [()] * len(self.cells)
        for node, (cell, left) in enumerate(zip(self.cells, self.left)):
            if cell != LEAF:
                paths[left : left + 2] = (*paths[node], 2 * cell), (
                    *paths[node],
                    2 * cell + 1,
                )
        return paths


class Ensemble(NamedTuple):
    """A forest of independent trees, or gradient-boosted trees if ``weights`` is set."""

    cells: Cells
    trees: list[GrowingTree]
    weights: Sequence[float] | None = None


def grow_trees(
    blocks: RDD,
    ensemble: Ensemble,
    seeds: Sequence[int | None],
    depth: int,
    buffer_bytes: int,
) -> None:
    """Add one tree per seed, holding at most ``buffer_bytes`` of histograms per task."""
    sc, trees = blocks.context, ensemble.trees
    pending = [(tree, LEAF, 0) for tree in range(len(trees), len(trees) + len(seeds))]
    trees += [GrowingTree(seed, [LEAF], [LEAF], [0j]) for seed in seeds]
    batch_size = max(1, buffer_bytes // (16 * len(ensemble.cells.position)))
    levels = []
    try:
        while pending and len(levels) < max(depth, 1):
            ensemble_bc = sc.broadcast(_ensemble_to_tuple(ensemble))
            histogram_rdds = [
                blocks.mapPartitions(
                    partial(
                        _compute_node_histograms,
                        ensemble_bc,
                        pending[i : i + batch_size],
                    )
                )
                for i in range(0, len(pending), batch_size)
            ]
            parent_rdds = [level.flatMap(_key_as_parent) for level in levels[-1:]]
            num_partitions = min(
                sc.defaultParallelism, math.ceil(len(pending) / _NODES_PER_TASK)
            )
            choose_splits = partial(
                _choose_sibling_splits, ensemble.cells, len(levels) + 1 < depth
            )
            level = (
                sc.union(histogram_rdds + parent_rdds)
                .groupByKey(num_partitions)
                .flatMap(choose_splits)
            )
            levels.append(level.persist(StorageLevel.DISK_ONLY))
            pending = []
            for tree, node, node_sum, cell, left_sum in sorted(level.keys().collect()):
                trees[tree].sums[node] = node_sum
                if cell != LEAF and depth:
                    pending.append(
                        (tree, node, trees[tree].split(node, cell, left_sum))
                    )
            ensemble_bc.unpersist()
    finally:
        for level in levels:
            level.unpersist()


def compute_leaf_stats(blocks: RDD, ensemble: Ensemble) -> dict[int, np.ndarray]:
    """Return each leaf's distinct sampled row count and weighted sum of squared labels, by tree."""
    ensemble_bc = blocks.context.broadcast(_ensemble_to_tuple(ensemble))
    return (
        blocks.mapPartitions(partial(_compute_partial_leaf_stats, ensemble_bc))
        .reduceByKey(add)
        .collectAsMap()
    )


def _ensemble_to_tuple(ensemble: Ensemble) -> tuple:
    """Convert to plain tuples, as a broadcast does not ship this package's classes to executors."""
    trees = [(tree.seed, tree.cells, tree.left, tree.sums) for tree in ensemble.trees]
    return tuple(ensemble.cells), trees, ensemble.weights


class _SharedNodeGroup(NamedTuple):
    """Nodes sharing split conditions (``turns``), with list indices (``places``) and tree seeds."""

    turns: frozenset[int]
    places: np.ndarray
    seeds: np.ndarray


def _group_shared_nodes(
    shared: Broadcast, nodes: list[tuple]
) -> tuple[list[_SharedNodeGroup], list[tuple]]:
    """Split ``(tree, node)`` pairs into shared groups and unshared ``(tree, indices, nodes)``."""
    trees = [GrowingTree(*fields) for fields in shared.value[1]]
    paths = {
        tree_id: trees[tree_id].paths() for tree_id in {tree_id for tree_id, _ in nodes}
    }
    indices_by_conditions = defaultdict(list)
    shared_groups = []
    unshared = defaultdict(list)
    for index, (tree_id, node) in enumerate(nodes):
        indices_by_conditions[frozenset(paths[tree_id][node])].append(index)
    for conditions, indices in indices_by_conditions.items():
        seeds = [trees[nodes[index][0]].seed for index in indices]
        if len(indices) >= _MIN_TREES_TO_SHARE and None not in seeds:
            shared_groups.append(
                _SharedNodeGroup(
                    conditions, np.array(indices), np.array(seeds, np.uint64)
                )
            )
        else:
            for index in indices:
                unshared[nodes[index][0]].append((index, nodes[index][1]))
    return shared_groups, [
        (tree_id, *map(list, zip(*unshared[tree_id]))) for tree_id in sorted(unshared)
    ]


def _compute_bootstrap_weights(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the bootstrap weight for each combination of tree seed and row key."""
    hashes = keys ^ (seeds >> 32).astype(np.uint32)[:, None]
    hashes *= (seeds | 1).astype(np.uint32)[:, None]
    hashes >>= 16
    return _POISSON_LOOKUP.take(hashes, mode="clip")


def _steps(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


class _BitsetTreeWalker:
    """Routes a block's rows through trees using bitsets. Trees must be visited in order."""

    def __init__(self, serialized_block: bytes, shared: Broadcast):
        cells, trees, self._weights = shared.value
        cells, block = Cells(*cells), BinnedBlock(*unpack(serialized_block))
        self.block = block
        self.trees = [GrowingTree(*fields) for fields in trees]
        self._estimates = np.zeros(len(block.keys))
        self._applied = 0

        def compute_split_masks(cell: int) -> tuple[np.ndarray, np.ndarray]:
            if cell < cells.numeric:
                left_mask = _words(block.having(int(cells.first[cell]), cell))
            else:
                left_mask = ~_words(block.having(cell, cell))
            return left_mask, ~left_mask

        self._sides = lru_cache(1024)(compute_split_masks)
        self._everyone = _words(np.packbits(np.ones(len(block.keys), bool)))

    def drawn(self, tree_id: int, nodes: Sequence[int]) -> tuple[np.ndarray, ...]:
        """Return the sampled rows in the given leaves, with leaf indices, weights and labels."""
        tree, keys = self.trees[tree_id], self.block.keys
        rows, node_indices = self._places(tree, nodes)
        if tree.seed is None:
            weights = np.ones(len(rows), np.uint8)
        else:
            (weights,) = _compute_bootstrap_weights(
                keys.take(rows), np.uint64([tree.seed])
            )
            in_bag = np.flatnonzero(weights > 0)
            rows = rows.take(in_bag)
            node_indices = node_indices.take(in_bag)
            weights = weights.take(in_bag)
        return (
            rows,
            node_indices.astype(np.intp),
            weights,
            self._labels(tree_id).take(rows),
        )

    def reaching(self, conditions: Iterable[int]) -> Iterator[np.ndarray]:
        """Yield chunks of the row indices that satisfy all the split conditions."""
        mask = self._everyone.copy()
        for condition in conditions:
            mask &= self._sides(condition >> 1)[condition & 1]
        rows, _ = _decode_bit_planes([mask])
        return (rows[chunk] for chunk in _steps(len(rows), _ROWS_PER_CHUNK))

    def _labels(self, tree_id: int) -> np.ndarray:
        """Return a tree's targets: the labels, or squared-error pseudo-residuals when boosting."""
        if self._weights is None or tree_id == 0:
            return self.block.labels
        for previous_id in range(self._applied, tree_id):
            tree = self.trees[previous_id]
            leaf_values = self._weights[previous_id] * np.array(
                [*map(tree.mean, tree.leaves)]
            )
            self._estimates += leaf_values.take(self._places(tree, tree.leaves)[1])
        self._applied = tree_id
        pseudo_residuals = 2 * (self.block.labels - self._estimates)
        return np.rint(pseudo_residuals * _RESIDUAL_SCALE) / _RESIDUAL_SCALE

    def _places(
        self, tree: GrowingTree, nodes: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that reach any of ``nodes``, and each row's index into ``nodes``."""
        node_codes = {node: code for code, node in enumerate(nodes, 1)}
        bit_planes = [
            np.zeros_like(self._everyone) for _ in range(len(nodes).bit_length())
        ]
        # Siblings have consecutive IDs, and the left child's ID is odd.
        parents = dict(zip(tree.left, range(len(tree.left))))
        ancestors = set()
        for node in nodes:
            while node and (node := parents[node - 1 | 1]) not in ancestors:
                ancestors.add(node)
        stack = [(0, self._everyone)]
        while stack:
            node, mask = stack.pop()
            if node in ancestors:
                left_mask = mask & self._sides(tree.cells[node])[0]
                stack += [
                    (tree.left[node], left_mask),
                    (tree.left[node] + 1, mask ^ left_mask),
                ]
            elif code := node_codes.get(node):
                for bit, plane in enumerate(bit_planes):
                    if code >> bit & 1:
                        plane |= mask
        return _decode_bit_planes(bit_planes)


def _words(bits: np.ndarray) -> np.ndarray:
    return np.append(bits, np.zeros(-len(bits) % 8, np.uint8)).view(np.uint64)


def _decode_bit_planes(digits: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Decode bit planes, returning the rows with a nonzero code and their codes minus 1.

    Deep nodes contain few of a block's rows, so only nonzero words are unpacked.
    """
    word_indices = np.flatnonzero(reduce(or_, digits) > 0)
    codes = np.zeros(64 * len(word_indices), np.min_scalar_type(2 ** len(digits) - 1))
    for plane in reversed(digits):
        codes += codes
        codes += np.unpackbits(plane.take(word_indices).view(np.uint8))
    positions = np.flatnonzero(codes > 0)
    offsets = 64 * (word_indices - np.arange(len(word_indices)))
    return positions + offsets.take(positions >> 6), codes.take(positions) - 1


def _compute_node_histograms(
    shared: Broadcast, wanted: list[tuple], blocks: Iterable[bytes]
) -> Iterator[tuple]:
    """Yield a partition's histogram per ``(tree, parent, node)``, keyed by tree and parent."""
    histograms = np.zeros((len(wanted), len(Cells(*shared.value[0]).position)), complex)
    shared_groups, unshared = _group_shared_nodes(
        shared, [(tree, node) for tree, _, node in wanted]
    )
    for serialized_block in blocks:
        walker = _BitsetTreeWalker(serialized_block, shared)
        for group in shared_groups:
            for rows in walker.reaching(group.turns):
                _accumulate_shared_histograms(histograms, walker.block, rows, group)
        for tree, indices, nodes in unshared:
            rows, node_indices, weights, labels = walker.drawn(tree, nodes)
            values = np.empty(len(rows), complex)
            tree_histograms = histograms[indices]
            values.real, values.imag = weights, weights * labels
            walker.block.add_to(tree_histograms, rows, node_indices, values)
            histograms[indices] = tree_histograms
    for (tree, parent, node), histogram in zip(wanted, histograms):
        yield (tree, parent), (node, serialize_arrays(histogram))


def _accumulate_shared_histograms(
    sums: np.ndarray, block: BinnedBlock, rows: np.ndarray, group: _SharedNodeGroup
) -> None:
    """Add the rows to the histogram of each node in the group, using its tree's bootstrap weights.

    Small enough integer labels are packed into one integer with the weight, which halves the work.
    """
    keys = block.keys.take(rows)
    labels = block.labels.take(rows)
    aggregator = HistogramAggregator(block, rows)
    max_abs_label = np.abs(labels).max()
    values = 1 + 1j * labels
    if (
        can_pack := max_abs_label < 2 ** (63 - 2 * _WEIGHT_BITS)
        and (labels == np.rint(labels)).all()
    ):
        dtype = np.int32 if max_abs_label < 2 ** (31 - 2 * _STACK_BITS) else np.int64
        values = (labels.astype(dtype) << _STACK_BITS) + 1
    values_per_chunk = _TREES_PER_CHUNK * (len(rows) + 2 * len(aggregator.cells))
    for chunk in _steps(
        len(group.seeds),
        _TREES_PER_CHUNK * math.ceil(_DRAWS_PER_CHUNK / values_per_chunk),
    ):
        weights = _compute_bootstrap_weights(keys, group.seeds[chunk])
        weighted = np.empty((len(rows) + 1, len(weights)), values.dtype)
        np.multiply(weights, values, out=weighted[:-1].T)
        weighted[-1] = 0
        stack_sums = aggregator.stacked(weighted)
        if can_pack:
            # Shift the label bits left to make room for the summed weights of many stacks.
            shift_factor = np.int64((1 << _WEIGHT_BITS) - (1 << _STACK_BITS))
            packed_sums = aggregator.by_cell(
                stack_sums + (stack_sums >> _STACK_BITS) * shift_factor
            ).T
            cell_sums = np.empty(packed_sums.shape, complex)
            cell_sums.real, cell_sums.imag = (
                packed_sums & (1 << _WEIGHT_BITS) - 1,
                packed_sums >> _WEIGHT_BITS,
            )
        else:
            cell_sums = aggregator.by_cell(stack_sums).T
        flat_indices = group.places[chunk, None] * sums.shape[1] + aggregator.cells
        np.add.at(sums.reshape(-1), flat_indices.ravel(), cell_sums.ravel())


def _compute_partial_leaf_stats(
    shared: Broadcast, blocks: Iterable[bytes]
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute one partition's partial aggregates for ``compute_leaf_stats``."""
    leaves_by_tree = [GrowingTree(*fields).leaves for fields in shared.value[1]]
    leaf_keys = [
        (tree, leaf) for tree, leaves in enumerate(leaves_by_tree) for leaf in leaves
    ]
    stats, (shared_groups, unshared) = np.zeros(
        (len(leaf_keys), 2)
    ), _group_shared_nodes(shared, leaf_keys)
    row_counts, sum_squares = stats.T
    for serialized_block in blocks:
        walker = _BitsetTreeWalker(serialized_block, shared)
        for conditions, indices, seeds in shared_groups:
            for rows in walker.reaching(conditions):
                keys = walker.block.keys.take(rows)
                squared_labels = walker.block.labels.take(rows) ** 2
                for chunk in _steps(len(seeds), _DRAWS_PER_CHUNK // len(rows)):
                    weights = _compute_bootstrap_weights(keys, seeds[chunk])
                    row_counts[indices[chunk]] += np.count_nonzero(weights, axis=1)
                    sum_squares[indices[chunk]] += (weights * squared_labels).sum(
                        axis=1
                    )
        for tree, indices, nodes in unshared:
            _, node_indices, weights, labels = walker.drawn(tree, nodes)
            row_counts[indices] += np.bincount(node_indices, None, len(nodes))
            sum_squares[indices] += np.bincount(
                node_indices, weights * labels**2, len(nodes)
            )
    return enumerate(
        np.split(stats, np.cumsum([len(leaves) for leaves in leaves_by_tree])[:-1])
    )


def _key_as_parent(chosen: tuple) -> list[tuple]:
    (tree, node, *_), serialized = chosen
    return [((tree, node), (node, serialized))] if serialized else []


def _choose_sibling_splits(
    cells: Cells, goes_on: bool, family: tuple
) -> Iterator[tuple]:
    """Yield the best splits of a node and its sibling, with the histograms the next level needs."""
    (tree, parent), partial_histograms = family
    histograms = {}
    for node, serialized in partial_histograms:
        histograms[node] = histograms.get(node, 0) + unpack(serialized)
    if parent != LEAF:
        parent_histogram = histograms.pop(parent)
        ((node, histogram),) = histograms.items()
        histograms[node + 1 if node % 2 else node - 1] = parent_histogram - histogram
    for node, histogram in histograms.items():
        node_sum, cell, left_sum = _find_best_split(cells, histogram)
        yield (tree, node, node_sum, cell, left_sum), (
            serialize_arrays(histogram) if goes_on and cell != LEAF else None
        )


def _find_best_split(cells: Cells, sums: np.ndarray) -> tuple[complex, int, complex]:
    """Return the node's sum, the split cell that most reduces squared error, and the left sum."""
    bins = sums[: cells.numeric].copy()
    feature_starts = np.flatnonzero(np.diff(cells.first)) + 1
    node_sum = bins[cells.first == 0].sum()
    # Each feature's bins add up to the node's sum, so this resets the cumulative sum per feature.
    bins[feature_starts] -= node_sum
    left_sums = np.concatenate([np.cumsum(bins), node_sum - sums[cells.numeric : -1]])
    contrast = left_sums.imag * node_sum.real - node_sum.imag * left_sums.real
    weight_product = left_sums.real * (node_sum.real - left_sums.real)
    gains = np.where(weight_product > 0, contrast**2 / np.maximum(weight_product, 1), 0)
    best_cell = int(gains.argmax())
    return (
        complex(node_sum),
        best_cell if gains[best_cell] > 0 else LEAF,
        complex(left_sums[best_cell]),
    )
