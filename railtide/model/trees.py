"""Task-local NumPy routines for growing and traversing a regression tree on a bounded block of rows.

A node's candidate splits are every one-hot feature and one random threshold per numeric feature,
drawn between that feature's minimum and maximum in the node (Geurts, Ernst and Wehenkel, 2006).
The split with the largest reduction in squared error is selected. Sampling and thresholds are
hash-based, and sums of integer labels are exact, so a tree is independent of row order and of
which task grows each subtree.

Rows are records with numeric features in ``numbers``, active one-hot feature indices in ``hot``
(padded with -1), a ``label`` and a ``weight``. One-hot features are indexed after the numeric ones.
"""

from collections.abc import Iterator
from math import exp, factorial
from typing import NamedTuple, TypeVar

import numpy as np

LEAF = -1

POISSON_CDF = np.cumsum([exp(-1) / factorial(count) for count in range(18)])

# Rows per batch, sized to fit in the per-core CPU cache.
_BUNDLE_ROWS = 1024

Numbers = TypeVar("Numbers")


class Tree(NamedTuple):
    """A tree in level order: each node's split feature and its threshold, or its mean for a leaf.

    A negative feature index marks a terminal node. The k-th split has child nodes 2k - 1 and 2k.
    """

    inputs: np.ndarray
    values: np.ndarray


class NodeRows(NamedTuple):
    """Row indices concatenated by node (``rows``) and the row count of each node (``sizes``)."""

    rows: np.ndarray
    sizes: np.ndarray


class NodeBatch(NamedTuple):
    """Similarly sized nodes padded to equal length, indexed as ``numbers[row, node, feature]``."""

    nodes: np.ndarray
    numbers: np.ndarray
    moments: np.ndarray

    def sums_up_to(self, thresholds: np.ndarray) -> np.ndarray:
        """Sum the weights and weighted labels at or below the threshold, per node and feature."""
        left_mask = (self.numbers <= thresholds).astype(float)
        return (self.moments @ left_mask.swapaxes(0, 1)).swapaxes(0, 1)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with SplitMix64."""
    keys = keys + 0x9E3779B97F4A7C15
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31


def compute_bootstrap_weights(row_keys: np.ndarray, seed: int) -> np.ndarray:
    """Return Poisson(1) bootstrap weights, which let each row be sampled independently."""
    return np.searchsorted(POISSON_CDF, _keys_to_uniform(splitmix64(row_keys ^ seed)))


def derive_child_keys(keys: np.ndarray) -> np.ndarray:
    return splitmix64(np.column_stack([keys + 1, ~keys]).ravel())


def luck(node_keys: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Hash each node and feature to a fraction in [0, 1) for drawing thresholds and breaking ties."""
    return _keys_to_uniform(node_keys * (splitmix64(inputs.astype(np.uint64)) | 1))


def interpolate_thresholds(
    low: np.ndarray, high: np.ndarray, fraction: np.ndarray
) -> np.ndarray:
    thresholds = low + fraction * (high - low)
    return np.where(thresholds < high, thresholds, low)


def compute_split_score(
    weight: Numbers,
    total: Numbers,
    node_weight: Numbers,
    node_total: Numbers,
    fraction: Numbers,
) -> Numbers:
    """Score a node's splits by their reduction in squared error, given arrays or Spark columns.

    A zero-gain split still gets a positive score, because deeper splits may reduce the error.
    """
    contrast = total * node_weight - node_total * weight
    gain = contrast * contrast / (weight * (node_weight - weight))
    return (gain + 1e-100) * (1 + 1e-9 * fraction)


def walk(tree: Tree, records: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Traverse the tree and return the terminal node index for each row."""
    left_child = 2 * np.cumsum(tree.inputs >= 0) - 1
    row_nodes = np.zeros(len(rows), np.int64)
    active, nodes = np.arange(len(rows)), row_nodes
    while len(active := active[tree.inputs[nodes] >= 0]):
        nodes = row_nodes[active]
        is_right = _goes_right(
            records, rows[active], tree.inputs[nodes], tree.values[nodes]
        )
        row_nodes[active] = nodes = left_child[nodes] + is_right
    return row_nodes


def iter_node_batches(
    records: np.ndarray, moments: np.ndarray, node_rows: NodeRows
) -> Iterator[NodeBatch]:
    """Yield batches of similarly sized nodes to vectorize operations across many small nodes."""
    rows, sizes = node_rows
    offsets = np.cumsum(sizes) - sizes
    order = np.argsort(sizes)
    size_buckets = np.ceil(2 * np.log2(sizes[order]))
    for bucket in np.split(order, np.flatnonzero(np.diff(size_buckets)) + 1):
        positions = np.arange(sizes[bucket[-1]])[:, None]
        batch_size = max(1, _BUNDLE_ROWS // len(positions))
        for start in range(0, len(bucket), batch_size):
            nodes = bucket[start : start + batch_size]
            valid_mask = positions < sizes[nodes]
            padded_rows = rows[offsets[nodes] + positions * valid_mask]
            masked_moments = np.multiply(
                moments.take(padded_rows.T, axis=1), valid_mask.T, order="C"
            )
            yield NodeBatch(
                nodes, records["numbers"][padded_rows], masked_moments.swapaxes(0, 1)
            )


def compute_moments(records: np.ndarray) -> np.ndarray:
    return np.stack([records["weight"], records["weight"] * records["label"]])


def compute_one_hot_sums(
    one_hot: np.ndarray, moments: np.ndarray, node_rows: NodeRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each observed (node, one-hot feature) pair with its weight and weighted label sums."""
    rows, sizes = node_rows
    row_bits = len(one_hot).bit_length()
    feature_bits = int(one_hot.max(initial=0)).bit_length()
    node_row_keys = (
        np.repeat(np.arange(len(sizes)), sizes) << feature_bits + row_bits | rows
    )
    packed = np.sort(
        one_hot.take(rows, axis=0).astype(np.int64) << row_bits
        | node_row_keys[:, None],
        None,
    )
    packed = packed[np.searchsorted(packed, 0) :]
    offsets = np.flatnonzero(np.diff(packed >> row_bits, prepend=-1))
    sums = np.add.reduceat(
        moments.take(packed & (1 << row_bits) - 1, axis=1), offsets, axis=1
    )
    return *np.divmod(packed[offsets] >> row_bits, 1 << feature_bits), sums


def grow_tree(records: np.ndarray, key: int) -> tuple[Tree, int]:
    """Grow a tree until each leaf has constant labels or features, and return it with its depth."""
    moments = compute_moments(records)
    labels = records["label"].copy()
    one_hot = records["hot"].copy()
    rows = np.arange(len(records))
    sizes = np.array([len(records)])
    keys = np.uint64([key])
    levels = []
    while len(sizes):
        offsets = np.cumsum(sizes) - sizes
        row_labels = labels[rows]
        totals = np.add.reduceat(moments.take(rows, axis=1), offsets, axis=1)
        inputs = np.full(len(sizes), LEAF, np.int32)
        values = totals[1] / totals[0]
        impure = np.minimum.reduceat(row_labels, offsets) < np.maximum.reduceat(
            row_labels, offsets
        )
        if impure.any():
            node_rows = NodeRows(rows[np.repeat(impure, sizes)], sizes[impure])
            keys_and_totals = keys[impure], totals[:, impure]
            best_inputs, thresholds = _find_best_splits(
                records, one_hot, moments, node_rows, *keys_and_totals
            )
            inputs[impure], values[impure] = best_inputs, np.where(
                best_inputs == LEAF, values[impure], thresholds
            )
        levels.append((inputs, values))

        is_split = inputs != LEAF
        rows = rows[np.repeat(is_split, sizes)]
        parent = np.repeat(np.arange(is_split.sum()), sizes[is_split])
        child = 2 * parent + _goes_right(
            records, rows, inputs[is_split][parent], values[is_split][parent]
        )
        rows = np.sort(child << 32 | rows) & 0xFFFFFFFF
        sizes = np.bincount(child)
        keys = derive_child_keys(keys[is_split])
    return Tree(*map(np.concatenate, zip(*levels))), len(levels) - 1


def _find_best_splits(
    records: np.ndarray,
    one_hot: np.ndarray,
    moments: np.ndarray,
    node_rows: NodeRows,
    keys: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature (``LEAF`` if none separates its rows) and threshold."""
    best_scores = np.zeros(len(keys))
    best_inputs = np.zeros(len(keys), np.int32)
    best_thresholds = np.zeros(len(keys))
    for batch in iter_node_batches(records, moments, node_rows):
        fraction = luck(keys[batch.nodes, None], np.arange(batch.numbers.shape[2]))
        thresholds = interpolate_thresholds(
            batch.numbers.min(0), batch.numbers.max(0), fraction
        )
        (weight, total), node_totals = (
            batch.sums_up_to(thresholds),
            totals[:, batch.nodes, None],
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = np.where(
                weight < node_totals[0],
                compute_split_score(weight, total, *node_totals, fraction),
                0,
            )
        best_idx = np.arange(len(scores)), scores.argmax(axis=1)
        best_scores[batch.nodes], best_thresholds[batch.nodes] = (
            scores[best_idx],
            thresholds[best_idx],
        )
        best_inputs[batch.nodes] = best_idx[1]

    nodes, inputs, sums = compute_one_hot_sums(one_hot, moments, node_rows)
    valid_split = sums[0] < totals[0, nodes]
    nodes = nodes[valid_split]
    inputs = inputs[valid_split]
    sums = sums[:, valid_split]
    scores = compute_split_score(*sums, *totals[:, nodes], luck(keys[nodes], inputs))
    np.maximum.at(best_scores, nodes, scores)
    is_best = scores == best_scores[nodes]
    best_inputs[nodes[is_best]], best_thresholds[nodes[is_best]] = inputs[is_best], 0.0
    return np.where(best_scores > 0, best_inputs, LEAF), best_thresholds


def _goes_right(
    records: np.ndarray, rows: np.ndarray, inputs: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    numeric_features = records["numbers"]
    is_right = (
        numeric_features[rows, np.minimum(inputs, numeric_features.shape[1] - 1)]
        > thresholds
    )
    one_hot_idx = np.flatnonzero(inputs >= numeric_features.shape[1])
    is_right[one_hot_idx] = (
        records["hot"][rows[one_hot_idx]] == inputs[one_hot_idx, None]
    ).any(axis=1)
    return is_right


def _keys_to_uniform(keys: np.ndarray) -> np.ndarray:
    return (keys >> 11).view(np.int64) * 2.0**-53
