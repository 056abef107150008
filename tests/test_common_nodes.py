"""Nodes shared by several trees are visited once, while histograms are still computed per tree."""

from types import SimpleNamespace

import numpy as np
import pytest

from railtide.model import binning, histograms
from railtide.model.binning import BinnedBlock, Cells, serialize_arrays, unpack
from railtide.model.histograms import Ensemble, GrowingTree
from railtide.model.trees import LEAF
from railtide.model.trunks import Layout

ROWS, BINS, TREES = 40_000, 8, 7
ROW_INDICES = np.arange(ROWS)
KEYS = np.random.default_rng(3).integers(0, 2**32, ROWS, np.uint32)
WITH_RUNS = (
    np.stack([ROW_INDICES * 7 // 3, KEYS, ROW_INDICES // 100, ROW_INDICES // 2300])
    % BINS
)
WITHOUT_RUNS = WITH_RUNS[:, np.argsort(KEYS)]


def make_packed_block(inputs, labels):
    """Return a serialized block and its bins: one per value, at ``BINS * feature + value``."""
    layout = Layout(len(inputs), 0, 0, 0)
    thresholds = [np.arange(BINS - 1) + 0.5] * len(inputs)
    block_data = list(inputs), np.empty((ROWS, 0), int), KEYS, np.float64(labels)
    block = binning._build_binned_block(
        [(np.arange(BINS), None)] * len(inputs), block_data, thresholds, layout
    )
    return serialize_arrays(tuple(block)), Cells.of(thresholds, layout)


def make_forest(feature_bins):
    """Build trees that split the root and its right child. Only the last has a different split."""
    seeds = np.random.default_rng(4).integers(0, 2**64, TREES, np.uint64).tolist()
    trees = [GrowingTree(seed, [LEAF], [LEAF], [0j]) for seed in seeds]
    for tree in trees:
        tree.split(0, 1 if tree is trees[-1] else 4, 0j)
        tree.split(2, 2 * BINS + 3, 0j)
    return trees, SimpleNamespace(
        value=histograms._ensemble_to_tuple(Ensemble(feature_bins, trees))
    )


def compute_leaf_weights(tree, leaf, inputs):
    left_at_root, _, left_at_child = (
        inputs[bin_id // BINS] <= bin_id % BINS for bin_id in tree.cells[:3]
    )
    hashes = (KEYS ^ tree.seed >> 32) * (tree.seed & 0xFFFFFFFF | 1)
    return histograms._POISSON_LOOKUP[hashes >> 16] * (
        np.select([left_at_root, left_at_child], [1, 3], 4) == leaf
    )


@pytest.fixture
def walked_alone(monkeypatch):
    """Record the IDs of trees that need their own full scan of the block."""
    tree_ids = []
    original_drawn = histograms._BitsetTreeWalker.drawn

    def spy_drawn(self, tree_id, nodes):
        tree_ids.append(tree_id)
        return original_drawn(self, tree_id, nodes)

    monkeypatch.setattr(histograms._BitsetTreeWalker, "drawn", spy_drawn)
    return tree_ids


@pytest.mark.parametrize("inputs", [WITH_RUNS, WITHOUT_RUNS], ids=["runs", "no_runs"])
@pytest.mark.parametrize("unit", [1, 0.25, 2**20, 2**28])
def test_shared_node_histograms_are_batched_with_per_tree_bootstrap_weights(
    inputs, unit, walked_alone
):
    labels = (ROW_INDICES % 101 - 60) * unit
    packed, feature_bins = make_packed_block(inputs, labels)
    assert bool(len(BinnedBlock(*unpack(packed)).steady)) == (inputs is WITH_RUNS)
    trees, broadcast = make_forest(feature_bins)
    requested_nodes = [
        (tree_id, parent, node)
        for tree_id in range(TREES)
        for parent, node in ((0, 1), (2, 4))
    ]
    actual = list(
        histograms._compute_node_histograms(broadcast, requested_nodes, [packed])
    )
    assert [(*key, node) for key, (node, _) in actual] == requested_nodes
    for (tree_id, _), (node, histogram) in actual:
        weights = compute_leaf_weights(trees[tree_id], node, inputs)
        for component, values in (
            (unpack(histogram).real, weights),
            (unpack(histogram).imag, weights * labels),
        ):
            expected = np.concatenate(
                [np.bincount(feature, values, BINS) for feature in inputs]
            )
            assert component[:-1].tolist() == expected.tolist()
    assert walked_alone == [TREES - 1]


def test_shared_leaf_stats_are_batched_with_per_tree_bootstrap_weights(walked_alone):
    labels = ROW_INDICES % 101 - 60
    packed, feature_bins = make_packed_block(WITH_RUNS, labels)
    trees, broadcast = make_forest(feature_bins)
    actual = dict(histograms._compute_partial_leaf_stats(broadcast, [packed, packed]))
    for tree_id, tree in enumerate(trees):
        leaf_weights = [
            compute_leaf_weights(tree, leaf, WITH_RUNS) for leaf in tree.leaves
        ]
        expected = [
            [2 * np.count_nonzero(weights), 2 * weights @ labels**2]
            for weights in leaf_weights
        ]
        assert actual[tree_id].tolist() == expected
    assert walked_alone == [TREES - 1] * 2
