"""Distributed growth of the top levels (trunks) of deep trees, and row routing through them.

A trunk ends where a node is small enough for one task to finish, so it has a few nodes per
task-sized subset of the rows. Only trunks are broadcast, and their size is checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, sequence, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtide.model import trees
from railtide.model.trees import LEAF, NodeRows, Tree

# Terminal node types besides LEAF: a node that a single task finishes, and an unprocessed node.
SUBTREE = -2
OPEN = -3

# Limits the trunks in a single broadcast to about 50 MB.
MAX_NODES = 4_000_000

# Limits the feature ranges collected to the driver in one pass (about 3 KB per node).
_NODES_PER_PASS = 10_000

# Maps a tree id to its seed and trunk.
Routes = dict[int, tuple[int, Tree]]


class Layout(NamedTuple):
    """Layout of feature vectors of length ``size``, with ``width`` one-hot indices from ``first``.

    At most ``slots`` one-hot indices are active per row, and only the active ones are stored.
    """

    size: int
    first: int
    width: int
    slots: int

    @property
    def record(self) -> np.dtype:
        numeric = ("numbers", "f8", (self.size - self.width,))
        one_hot = ("hot", "i4", (self.slots,))
        fields = [numeric, ("label", "f8"), ("weight", "f8"), ("row", "i8"), one_hot]
        return np.dtype(fields, align=True)

    def records(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build a structured array from ``row``, ``label``, ``indices`` and ``values`` columns."""
        rows = pc.list_parent_indices(batch["values"]).to_numpy()
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        records = np.zeros(len(batch), self.record)
        records["row"], records["label"], records["hot"] = (
            batch["row"],
            batch["label"],
            -1,
        )
        if not (np.isfinite(values).all() and np.isfinite(records["label"]).all()):
            raise ValueError("Inputs and labels must be finite")
        after_one_hot = indices >= self.first + self.width
        is_numeric = after_one_hot | (indices < self.first)
        records["numbers"][
            rows[is_numeric], (indices - after_one_hot * self.width)[is_numeric]
        ] = values[is_numeric]
        is_active = ~is_numeric & (values != 0)
        rows = rows[is_active]
        feature_ids = indices[is_active] - self.first + self.size - self.width
        records["hot"][
            rows, np.arange(len(rows)) - np.searchsorted(rows, rows)
        ] = feature_ids
        return records

    def columns(self, inputs: pa.StructArray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the ``numbers`` and ``hot`` record fields as one array per feature or slot.

        The struct holds the numeric features, then each slot's index among the one-hot features,
        or null. Adjacent values may be packed into a single list field.
        """
        fields, num_numeric = [], self.size - self.width
        for child in inputs.flatten():
            values = (
                child.flatten() if pa.types.is_list(child.type) else child
            ).to_numpy(False)
            fields.extend(np.ascontiguousarray(values.reshape(len(inputs), -1).T))
        active_indices = np.empty((self.slots, len(inputs)), np.int32)
        for slot, indices in zip(active_indices, fields[num_numeric:], strict=True):
            slot[:] = np.nan_to_num(indices + num_numeric, nan=-1)
        return fields[:num_numeric], active_indices


class RoutedRows(NamedTuple):
    """Rows of a batch grouped by terminal node of one trunk, with that tree's bootstrap weights."""

    tree: int
    nodes: np.ndarray
    records: np.ndarray
    members: NodeRows


@dataclass
class Trunk:
    """A ``Tree`` under construction, with each node's key and depth. The root's key is its seed."""

    keys: list[int]
    inputs: list[int] = field(default_factory=lambda: [OPEN])
    values: list[float] = field(default_factory=lambda: [0.0])
    depths: list[int] = field(default_factory=lambda: [0])

    @property
    def tree(self) -> Tree:
        return Tree(np.int32(self.inputs), np.float64(self.values))

    def split(self, node: int, feature_id: int, threshold: float) -> None:
        """Split ``node``. Nodes must be split in index order, which determines child indices."""
        self.inputs[node], self.values[node] = feature_id, threshold
        self.keys += trees.derive_child_keys(np.uint64([self.keys[node]])).tolist()
        self.inputs += [OPEN] * 2
        self.values += [0.0] * 2
        self.depths += [self.depths[node] + 1] * 2


@dataclass(frozen=True)
class Router:
    """Routes stored ``rows`` through trunks. They need ``key`` and the columns ``layout`` reads."""

    rows: DataFrame
    layout: Layout

    def send(
        self,
        routes: Routes,
        emit: Callable[[RoutedRows], Iterable[dict]],
        schema: str,
        drawn_to: int | None = None,
    ) -> DataFrame:
        """Route the rows through each trunk and return the output of ``emit`` as a DataFrame.

        If ``drawn_to`` is set, only in-bag rows reaching terminal nodes of that type are included.
        """
        if sum(len(trunk.inputs) for _, trunk in routes.values()) > MAX_NODES:
            raise ValueError("The trunks are too large to broadcast; raise subtreeRows")
        route_tuples = {
            tree_id: (seed, *trunk) for tree_id, (seed, trunk) in routes.items()
        }
        routes_bc = self.rows.sparkSession.sparkContext.broadcast(route_tuples)
        layout = self.layout
        arrow_schema = to_arrow_schema(StructType.fromDDL(f"tree int, {schema}"))

        def route_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for routed in _route_batch(batch, layout, routes_bc.value, drawn_to):
                    for output in emit(routed):
                        tree_ids = np.full(len(output["node"]), routed.tree)
                        yield pa.record_batch(
                            {"tree": tree_ids, **output}, arrow_schema
                        )

        return self.rows.mapInArrow(route_partition, f"tree int, {schema}")


def select_routing_columns(
    dataset: DataFrame, row: Column, key: Column, label: Column
) -> DataFrame:
    """Select the columns that a ``Router`` reads, generating indices for dense vectors.

    For binning, ``features`` may also be a struct for ``Layout.columns``; it is left as is.
    """
    base_cols = (
        row.cast("long").alias("row"),
        key.cast("long").alias("key"),
        label.cast("double").alias("label"),
    )
    if isinstance(dataset.schema["features"].dataType, StructType):
        return dataset.select(*base_cols, "features")
    vector = unwrap_udt("features")
    size = coalesce(vector["size"], F.size(vector["values"]))
    return dataset.select(
        *base_cols,
        size.alias("size"),
        coalesce(vector["indices"], sequence(lit(0), size - 1)).alias("indices"),
        vector["values"].alias("values"),
    )


def grow_trunks(
    router: Router, seeds: dict[int, int], subtree_rows: int
) -> dict[int, Trunk]:
    """Split nodes with more than ``subtree_rows`` in-bag rows until none can be split further.

    One pass computes the feature ranges of the open nodes, and a second evaluates a candidate
    threshold in each range. Only aggregates are shuffled, never the rows.
    """
    trunks = {tree_id: Trunk([seed]) for tree_id, seed in seeds.items()}
    while open_nodes := _get_open_nodes(trunks)[:_NODES_PER_PASS]:
        node_stats = _compute_node_stats(
            router, _build_routes_for_nodes(trunks, open_nodes)
        )
        split_candidates = {}
        for tree_id, node in open_nodes:
            trunk = trunks[tree_id]
            if (tree_id, node) not in node_stats:
                # A bootstrap sample of very few rows can be empty, so reseed and resample.
                trunk.keys = trees.splitmix64(np.uint64(trunk.keys)).tolist()
                continue
            (row_count, weight, label_sum), mins, maxs = node_stats[tree_id, node]
            trunk.inputs[node] = SUBTREE if row_count <= subtree_rows else LEAF
            trunk.values[node] = label_sum / weight
            if row_count > subtree_rows and mins[-1] < maxs[-1]:
                fractions = trees.luck(
                    np.uint64([trunk.keys[node]]), np.arange(len(mins) - 1)
                )
                thresholds = trees.interpolate_thresholds(
                    mins[:-1], maxs[:-1], fractions
                )
                split_candidates[tree_id, node] = (
                    trunk.keys[node],
                    weight,
                    label_sum,
                    thresholds,
                )
        for tree_id, node, feature_id in _choose_split_features(
            router, _build_routes_for_nodes(trunks, split_candidates), split_candidates
        ):
            node_thresholds = split_candidates[tree_id, node][-1]
            trunks[tree_id].split(
                node,
                feature_id,
                (
                    node_thresholds[feature_id]
                    if feature_id < len(node_thresholds)
                    else 0.0
                ),
            )
    return trunks


def _get_open_nodes(trunks: dict[int, Trunk]) -> list[tuple[int, int]]:
    return [
        (tree_id, node)
        for tree_id, trunk in trunks.items()
        for node in np.flatnonzero(trunk.tree.inputs == OPEN).tolist()
    ]


def _build_routes_for_nodes(
    trunks: dict[int, Trunk], nodes: Iterable[tuple[int, int]]
) -> Routes:
    """Build routes for the trunks containing ``nodes``, with only those nodes marked open."""
    routes = {}
    for tree_id, node in nodes:
        if tree_id not in routes:
            inputs, values = trunks[tree_id].tree
            routes[tree_id] = trunks[tree_id].keys[0], Tree(
                np.maximum(inputs, LEAF), values
            )
        routes[tree_id][1].inputs[node] = OPEN
    return routes


def _route_batch(
    batch: pa.RecordBatch,
    layout: Layout,
    routes: dict[int, tuple],
    drawn_to: int | None,
) -> Iterator[RoutedRows]:
    records = layout.records(batch)
    keys = batch["key"].to_numpy().view(np.uint64)
    for tree_id, (seed, inputs, values) in routes.items():
        records["weight"] = trees.compute_bootstrap_weights(keys, seed)
        rows = (
            np.arange(len(keys))
            if drawn_to is None
            else np.flatnonzero(records["weight"])
        )
        terminals = trees.walk(Tree(inputs, values), records, rows)
        if drawn_to is not None:
            rows = rows[inputs[terminals] == drawn_to]
            terminals = terminals[inputs[terminals] == drawn_to]
        if len(rows):
            nodes, sizes = np.unique(terminals, return_counts=True)
            yield RoutedRows(
                tree_id,
                nodes,
                records,
                NodeRows(rows[terminals.argsort(stable=True)], sizes),
            )


def _compute_node_stats(router: Router, routes: Routes) -> dict[tuple[int, int], tuple]:
    """Compute each open node's row count, weight, label sum, and feature and label ranges."""

    def compute_partial_stats(routed: RoutedRows) -> Iterator[dict]:
        _, nodes, records, (rows, sizes) = routed
        moments = trees.compute_moments(records)
        offsets = np.cumsum(sizes) - sizes
        mins, maxs = np.empty((2, len(nodes), records["numbers"].shape[1] + 1))
        for batch_nodes, values, _ in trees.iter_node_batches(
            records, moments, routed.members
        ):
            mins[batch_nodes, :-1], maxs[batch_nodes, :-1] = values.min(0), values.max(
                0
            )
        mins[:, -1] = np.minimum.reduceat(records["label"][rows], offsets)
        maxs[:, -1] = np.maximum.reduceat(records["label"][rows], offsets)
        weight, label_sum = np.add.reduceat(moments[:, rows], offsets, axis=1)
        node_totals = {
            "node": nodes,
            "rows": sizes,
            "weight": weight,
            "total": label_sum,
        }
        node_indices, feature_ids = np.indices(mins.shape).reshape(2, -1)
        ranges = {"input": feature_ids, "low": mins.ravel(), "high": maxs.ravel()}
        yield {
            name: column[node_indices] for name, column in node_totals.items()
        } | ranges

    sum_cols = ("rows", "weight", "total")
    stats_table = (
        router.send(
            routes,
            compute_partial_stats,
            _build_feature_stats_schema("low", "high", *sum_cols),
            drawn_to=OPEN,
        )
        .groupBy("tree", "node", "input")
        .agg(F.min("low"), F.max("high"), *map(F.sum, sum_cols))
        .toArrow()
        .sort_by([(name, "ascending") for name in ("tree", "node", "input")])
    )
    ranges_per_node = router.layout.size - router.layout.width + 1
    tree_ids, node_ids, _, mins, maxs, *totals = (
        column.to_numpy().reshape(-1, ranges_per_node) for column in stats_table
    )
    group_keys = zip(tree_ids[:, 0].tolist(), node_ids[:, 0].tolist())
    return dict(zip(group_keys, zip(np.stack(totals)[:, :, 0].T, mins, maxs)))


def _choose_split_features(
    router: Router, routes: Routes, crowded: dict[tuple[int, int], tuple]
) -> list[tuple[int, int, int]]:
    """Return sorted (tree, node, best feature) tuples for the splittable nodes in ``crowded``."""
    if not crowded:
        return []
    candidates_bc = router.rows.sparkSession.sparkContext.broadcast(crowded)
    sum_cols = ("weight", "total")
    constant_cols = ("node_weight", "node_total", "luck")

    def compute_split_stats(routed: RoutedRows) -> Iterator[dict]:
        tree_id, nodes, records, node_rows = routed
        keys, *totals, thresholds = zip(
            *(candidates_bc.value[tree_id, node] for node in nodes.tolist())
        )
        moments = trees.compute_moments(records)
        thresholds = np.stack(thresholds)
        left_sums = np.empty((2, *thresholds.shape))
        for node_batch in trees.iter_node_batches(records, moments, node_rows):
            left_sums[:, node_batch.nodes] = node_batch.sums_up_to(
                thresholds[node_batch.nodes]
            )
        numeric_sums = *np.indices(thresholds.shape).reshape(2, -1), left_sums.reshape(
            2, -1
        )
        for node_indices, feature_ids, sums in (
            numeric_sums,
            trees.compute_one_hot_sums(records["hot"], moments, node_rows),
        ):
            values = (
                *sums,
                *np.array(totals)[:, node_indices],
                trees.luck(np.uint64(keys)[node_indices], feature_ids),
            )
            yield {
                "node": nodes[node_indices],
                "input": feature_ids,
                **dict(zip(sum_cols + constant_cols, values)),
            }

    best_splits = (
        router.send(
            routes,
            compute_split_stats,
            _build_feature_stats_schema(*sum_cols, *constant_cols),
            drawn_to=OPEN,
        )
        .groupBy("tree", "node", "input", *constant_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .where("weight < node_weight")
        .groupBy("tree", "node")
        .agg(
            max_by(
                "input", trees.compute_split_score(*map(col, sum_cols + constant_cols))
            )
        )
    )
    return sorted(map(tuple, best_splits.collect()))


def _build_feature_stats_schema(*stat_cols: str) -> str:
    return ", ".join(
        ["node int", "input int", *(f"{name} double" for name in stat_cols)]
    )
