"""MLlib random forests and gradient-boosted trees, fitted on compact blocks of binned counts.

MLlib's own fit stores four bytes per row for every feature and eight for every tree, and scans
every feature of every row in every tree at every level. These estimators take the same parameters
and return the same model types, but grow the trees with the algorithm in ``histograms``.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtide.defaults import COUNT_KEY
from railtide.functions.vectors import get_vector_layout
from railtide.model import binning, histograms, trees, trunks
from railtide.model.binning import Cells, binned
from railtide.model.histograms import (
    Ensemble,
    GrowingTree,
    grow_trees,
    compute_leaf_stats,
)
from railtide.model.trees import LEAF
from railtide.model.trunks import Layout, select_routing_columns
from railtide.sources.literals import single_row_df
from railtide.sources.workspace import new_workspace_path, scratch_scope

# Pickle these modules by value so executors do not need this package installed.
for _module in (trees, trunks, binning, histograms, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# Fitting falls back to MLlib if any of these parameters has a different value.
_SUPPORTED_PARAMS = {
    "featureSubsetStrategy": "all",
    "subsamplingRate": 1.0,
    "minInstancesPerNode": 1,
    "minWeightFractionPerNode": 0.0,
    "minInfoGain": 0.0,
    "lossType": "squared",
    "weightCol": "",
    "validationIndicatorCol": "",
}

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


class BinnedForest(RandomForestRegressor):
    """A random forest whose bootstrap samples are determined by the seed and each count's key."""

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        if not supports_binned_fit(self, dataset):
            return super()._fit(dataset)
        num_trees = self.getNumTrees()
        seeds = trees.splitmix64(
            trees.splitmix64(np.uint64([self.getSeed() % 2**64]))
            + np.uint64(range(num_trees))
        )
        seeds = seeds.tolist() if self.getBootstrap() else [None] * num_trees
        with _prepare_binned_blocks(self, dataset) as (blocks, bins):
            ensemble = Ensemble(bins, [])
            grow_trees(
                blocks,
                ensemble,
                seeds,
                self.getMaxDepth(),
                self.getMaxMemoryInMB() << 20,
            )
            return _convert_ensemble_to_model(
                dataset, self, RandomForestRegressionModel, blocks, ensemble
            )


class BinnedBoosting(GBTRegressor):
    """Gradient-boosted trees with squared error loss."""

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        if not supports_binned_fit(self, dataset):
            return super()._fit(dataset)
        with _prepare_binned_blocks(self, dataset) as (blocks, bins):
            ensemble = Ensemble(
                bins, [], [1.0] + [self.getStepSize()] * (self.getMaxIter() - 1)
            )
            for _ in ensemble.weights:
                grow_trees(
                    blocks,
                    ensemble,
                    [None],
                    self.getMaxDepth(),
                    self.getMaxMemoryInMB() << 20,
                )
            return _convert_ensemble_to_model(
                dataset, self, GBTRegressionModel, blocks, ensemble
            )


def supports_binned_fit(learner: Estimator, dataset: DataFrame) -> bool:
    """Return whether the binned fit applies, in which case row order does not affect the model."""
    if not isinstance(learner, BinnedForest | BinnedBoosting):
        return False
    params = _get_param_values(learner)
    supported = all(
        params.get(name, value) == value for name, value in _SUPPORTED_PARAMS.items()
    )
    return supported and set(COUNT_KEY) <= set(dataset.columns)


def build_mllib_model(
    kind: type[Model], learner: Estimator, extra_metadata: dict, **tables: DataFrame
) -> Model:
    """Write ``tables`` and load them as a model, since MLlib models can only be fit or loaded."""
    spark = tables["data"].sparkSession
    path = new_workspace_path(spark, "fitted")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    metadata = json.dumps(
        _metadata(spark, kind, learner.uid, _get_param_values(learner)) | extra_metadata
    )
    single_row_df(spark).select(lit(metadata)).coalesce(1).write.text(
        f"{path}/metadata"
    )
    return kind.load(path)


@contextmanager
def _prepare_binned_blocks(
    learner: Estimator, dataset: DataFrame
) -> Iterator[tuple[RDD, Cells]]:
    """Yield binned blocks and bins. Blocks lost with an executor are rebuilt from shared files."""
    features_df = dataset.withColumn("features", col(learner.getFeaturesCol()))
    routing_df = select_routing_columns(
        features_df, lit(0), xxhash64(*COUNT_KEY), col(learner.getLabelCol())
    )
    with scratch_scope(dataset.sparkSession):
        blocks, bins = binned(
            routing_df,
            Layout(*get_vector_layout(features_df, "features")),
            learner.getMaxBins(),
        )
        try:
            yield blocks.persist(StorageLevel.DISK_ONLY), bins
        finally:
            blocks.unpersist()


def _convert_ensemble_to_model(
    dataset: DataFrame,
    learner: Estimator,
    kind: type[Model],
    blocks: RDD,
    ensemble: Ensemble,
) -> Model:
    spark = dataset.sparkSession
    leaf_stats = compute_leaf_stats(blocks, ensemble)
    node_schema, tree_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_NODE_DATA_SCHEMA, _TREE_METADATA_SCHEMA)
    )
    node_tables, metadata_rows = [], []
    for tree_id, tree in enumerate(ensemble.trees):
        nodes = _to_mllib_nodes(tree, ensemble.cells, leaf_stats[tree_id])
        node_tables.append(
            pa.table([[tree_id] * len(nodes), nodes], schema=node_schema)
        )
        metadata = _metadata(
            spark, DecisionTreeRegressionModel, f"{learner.uid}_{tree_id}", {}
        )
        weight = ensemble.weights[tree_id] if ensemble.weights else 1.0
        metadata_rows.append((tree_id, json.dumps(metadata), weight))
    num_features, *_ = get_vector_layout(dataset, learner.getFeaturesCol())
    return build_mllib_model(
        kind,
        learner,
        {"numFeatures": num_features, "numTrees": len(metadata_rows)},
        data=spark.createDataFrame(pa.concat_tables(node_tables).combine_chunks()),
        treesMetadata=spark.createDataFrame(
            pa.table(list(zip(*metadata_rows)), schema=tree_schema)
        ),
    )


def _to_mllib_nodes(
    tree: GrowingTree, bins: Cells, leaf_stats: np.ndarray
) -> list[tuple]:
    """Convert a tree's nodes to MLlib's storage format, with IDs assigned depth first."""
    node_stats = np.zeros((len(tree.cells), 2))
    node_stats[tree.leaves] = leaf_stats
    for node in reversed(range(len(tree.cells))):
        if (left := tree.left[node]) != LEAF:
            node_stats[node] = node_stats[left] + node_stats[left + 1]
    mllib_ids, stack = {}, [0]
    while stack:
        node = stack.pop()
        mllib_ids[node] = len(mllib_ids)
        if (left := tree.left[node]) != LEAF:
            stack += [left + 1, left]

    nodes = []
    for node, mllib_id in mllib_ids.items():
        (num_rows, sum_squares), mean = node_stats[node].tolist(), tree.mean(node)
        weight = tree.sums[node].real
        label_sum = tree.sums[node].imag
        split_fields = -1.0, LEAF, LEAF, (LEAF, [], LEAF)
        if (left := tree.left[node]) != LEAF:
            left_fraction = tree.sums[left].real / weight
            bin_index = tree.cells[node]
            gain = (
                left_fraction
                * (1 - left_fraction)
                * (tree.mean(left) - tree.mean(left + 1)) ** 2
            )
            split = (
                int(bins.position[bin_index]),
                [float(bins.threshold[bin_index])],
                -1,
            )
            split_fields = gain, mllib_ids[left], mllib_ids[left + 1], split
        variance = max(sum_squares / (weight or 1) - mean**2, 0.0)
        nodes.append(
            (
                mllib_id,
                mean,
                variance,
                [weight, label_sum, sum_squares],
                int(num_rows),
                *split_fields,
            )
        )
    return nodes


def _get_param_values(learner: Estimator) -> dict[str, Any]:
    return {param.name: value for param, value in learner.extractParamMap().items()}


def _metadata(
    spark: SparkSession, kind: type[Model], uid: str, settings: dict
) -> dict[str, Any]:
    return {
        "class": f"org.apache.spark.ml.regression.{kind.__name__}",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": uid,
        "paramMap": settings,
        "defaultParamMap": {},
    }
