"""Vectorized batch inference for an MLlib random forest.

MLlib needs a vector for every row and traverses each tree node by node. Here the features stay
columnar, each distinct split is evaluated once for all trees, and rows traverse a tree as bitsets.
Trees are summed in MLlib's order, so the predictions match MLlib's exactly.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from railtide.model import trunks
from railtide.model.trunks import Layout

# Pickle these modules by value so that executors do not need this package installed.
for _module in (trunks, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# The cost of bitset traversal doubles with each level, so deeper levels are traversed per row.
_BITSET_LEVELS = 8

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class FlatForest(NamedTuple):
    """A forest flattened into node arrays, with each tree in depth-first preorder.

    An internal node's ``test`` indexes a (feature, threshold) pair in ``tests``; rows at or below
    the threshold go to the first of its ``children``. A leaf has a ``value`` and points to itself
    as both children.
    """

    layout: Layout
    roots: np.ndarray
    children: np.ndarray
    test: np.ndarray
    value: np.ndarray
    tests: list[tuple[int, float]]

    @classmethod
    def of(cls, forest: RandomForestRegressionModel, layout: Layout) -> FlatForest:
        """Parse the model's debug string, which prints every number at full precision."""
        parsed_nodes = _NODE_PATTERN.findall(forest.toDebugString)
        if len(parsed_nodes) != forest.totalNumNodes:
            raise ValueError("The forest must split on thresholds only")
        children = np.tile(np.arange(len(parsed_nodes), dtype=np.int32), (2, 1))
        split_ids = np.zeros(len(parsed_nodes), np.int32)
        leaf_values = np.zeros(len(parsed_nodes))
        split_to_id, roots, pending_children = {}, [], []
        for node, (feature_index, threshold, prediction) in enumerate(parsed_nodes):
            if pending_children:
                children[pending_children.pop()] = node
            else:
                roots.append(node)
            if prediction:
                leaf_values[node] = float(prediction)
            else:
                split_ids[node] = split_to_id.setdefault(
                    (int(feature_index), float(threshold)), len(split_to_id)
                )
                pending_children += [(1, node), (0, node)]
        return cls(
            layout, np.array(roots), children, split_ids, leaf_values, list(split_to_id)
        )

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.children[0] == self.children[1])

    def predictor(self) -> Callable[[Column], Column]:
        """Return a UDF that averages tree predictions for a ``Layout.columns`` struct."""

        def forest_mean(inputs: pa.Array) -> pa.Array:
            total = np.zeros(len(inputs))
            for leaves in self.walk(inputs):
                total += self.value.take(leaves)
            return pa.array(total / len(self.roots))

        return arrow_udf(forest_mean, "double")

    def walk(self, inputs: pa.StructArray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time."""
        goes_right = self._goes_right(inputs)
        is_internal = self.children[0] != self.children[1]
        # Pad the top levels to complete binary trees. Bit n of a path is its branch at level n.
        nodes, levels = self.roots[:, None], []
        while len(levels) < _BITSET_LEVELS and is_internal[nodes].any():
            levels.append(self.test[nodes].astype(np.intp))
            nodes = np.hstack(self.children.take(nodes, axis=1))
        words = goes_right.view(np.uint64)
        path_masks = np.empty((1 << len(levels), words.shape[1]), np.uint64)
        for tree_id, frontier in enumerate(nodes.astype(np.intp)):
            path_masks[0], branch_masks = ~np.uint64(0), []
            for split_ids in levels:
                left = path_masks[: split_ids.shape[1]]
                right = path_masks[split_ids.shape[1] :][: split_ids.shape[1]]
                words.take(split_ids[tree_id], axis=0, out=right, mode="clip")
                right &= left
                left ^= right
                branch_masks.append(np.bitwise_or.reduce(right))
            paths = np.zeros(len(inputs), np.uint8)
            for mask in reversed(branch_masks):
                paths += paths
                paths += np.unpackbits(
                    mask.view(np.uint8), count=len(inputs), bitorder="little"
                )
            row_nodes = frontier.take(paths)
            active_rows = np.arange(len(inputs) if is_internal[frontier].any() else 0)
            while len(active_rows := active_rows[is_internal[row_nodes[active_rows]]]):
                active_nodes = row_nodes[active_rows]
                branches = (
                    goes_right[self.test[active_nodes], active_rows >> 3]
                    >> (active_rows & 7)
                    & 1
                )
                row_nodes[active_rows] = self.children[branches, active_nodes]
            yield row_nodes

    def _goes_right(self, inputs: pa.StructArray) -> np.ndarray:
        """Return, for each split, a bitset of the rows that go right, padded to 64-bit words."""
        (numeric, active_indices), (_, start, width, _) = (
            self.layout.columns(inputs),
            self.layout,
        )
        bitsets = np.zeros((len(self.tests), (len(inputs) + 63) // 64 * 8), np.uint8)
        for bitset, (feature_index, threshold) in zip(
            bitsets[:, : (len(inputs) + 7) // 8], self.tests
        ):
            if start <= feature_index < start + width:
                values = (active_indices == feature_index - start + len(numeric)).any(
                    axis=0
                )
            else:
                values = numeric[feature_index - width * (feature_index >= start)]
            bitset[:] = ~np.packbits(values <= threshold, bitorder="little")
        return bitsets
