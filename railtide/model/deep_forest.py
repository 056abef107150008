"""A random forest with no depth limit, implemented as a ``pyspark.ml`` pipeline stage.

MLlib caps depth at 30 and keeps its trees on the driver. Fully grown trees are larger than their
training data, so they are stored in a DataFrame here. Spark grows each tree's trunk (its top
levels) over all rows, then shuffles the sampled rows to the trunk's terminal nodes, where a single
task grows each subtree to completion. Scoring routes rows through the trunks to the subtrees in
the same way. No task holds more than one subtree.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from railtide.model import trees, trunks
from railtide.model.trees import LEAF, Tree
from railtide.model.trunks import (
    SUBTREE,
    RoutedRows,
    Layout,
    Router,
    Trunk,
    select_routing_columns,
    grow_trunks,
)
from railtide.operators.skew import get_shuffle_partitions
from railtide.sources import files
from railtide.sources.workspace import checkpoint, stage

# Pickle these modules by value so executors do not need this package installed.
for _module in (trees, trunks, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# A part is either a tree's trunk or the subtree rooted at one of the trunk's nodes.
_TREE_PARTS_SCHEMA = (
    StructType()
    .add("tree", "integer")
    .add("node", "integer")
    .add("depth", "integer")
    .add("leaves", "long")
    .add("inputs", ArrayType(IntegerType()))
    .add("values", ArrayType(DoubleType()))
)
_TRUNK_NODE_ID = -1

_PACKET_SCHEMA = "node int, rows long, content binary"

# Keep row groups small: a part can be a few megabytes, and Spark reads a whole row group at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# A visit is one row processed by one tree.
_VISITS_PER_TASK = 500_000

# Conservative estimate of the number of trunk nodes per ``subtreeRows`` training rows.
_NODES_PER_SHARE = 32


class DeepForest(
    Estimator, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits fully grown regression trees to bootstrap samples, using the ``features`` column.

    The trees are deterministic for a given dataset and seed. They are not affected by row order,
    partitioning, ``subtreeRows`` or task retries.
    """

    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    subtreeRows = Param(
        Params._dummy(),
        "subtreeRows",
        "most rows that one task works on",
        TypeConverters.toInt,
    )
    keyCols = Param(
        Params._dummy(),
        "keyCols",
        "columns that identify a row",
        TypeConverters.toListString,
    )
    oneHot = Param(
        Params._dummy(),
        "oneHot",
        "the first one-hot position, their number, and how many a row sets at most",
        TypeConverters.toListInt,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(numTrees=200, seed=0, subtreeRows=1 << 16)
        self._setDefault(keyCols=["row_id"], oneHot=[0, 0, 0])._set(**params)

    def _fit(self, dataset: DataFrame) -> DeepForestModel:
        num_trees, max_subtree_rows, key_columns, one_hot = map(
            self.getOrDefault,
            (self.numTrees, self.subtreeRows, self.keyCols, self.oneHot),
        )
        label = col(self.getLabelCol())
        routing_df = checkpoint(
            select_routing_columns(dataset, lit(0), xxhash64(*key_columns), label)
        )
        num_rows, num_features = routing_df.agg(count("*"), F.max("size")).first()
        if num_rows == 0:
            raise ValueError("There are no rows to grow trees on")
        router = Router(routing_df, Layout(num_features, *one_hot))

        seeds = trees.splitmix64(
            trees.splitmix64(np.uint64([self.getSeed() % 2**64]))
            + np.uint64(range(num_trees))
        )
        batch_size = max(
            1,
            trunks.MAX_NODES
            // (_NODES_PER_SHARE * math.ceil(num_rows / max_subtree_rows)),
        )
        parts = []
        for tree_ids in _batch_trees(num_trees, batch_size):
            trunks_by_tree = grow_trunks(
                router,
                {tree_id: int(seeds[tree_id]) for tree_id in tree_ids},
                max_subtree_rows,
            )
            seeds[tree_ids] = [trunk.keys[0] for trunk in trunks_by_tree.values()]
            parts.append(
                stage(
                    _grow_subtrees(router, trunks_by_tree, num_rows),
                    **_SMALL_ROW_GROUP_OPTIONS,
                )
            )
        metadata = _ModelMetadata(
            list(router.layout), key_columns, seeds.tolist(), batch_size
        )
        return DeepForestModel(reduce(DataFrame.union, parts), metadata)


@dataclass(frozen=True)
class _ModelMetadata:
    """Model metadata stored alongside the tree parts."""

    layout: list[int]
    key_columns: list[str]
    seeds: list[int]
    trees_per_wave: int


class DeepForestModel(Model, MLReadable, MLWritable):
    """Fitted deep forest that adds a ``prediction`` column averaged over all trees."""

    def __init__(self, parts: DataFrame, plan: _ModelMetadata):
        super().__init__()
        self.parts, self.plan = parts, plan

    def shapes(self) -> DataFrame:
        """Return the ``depth`` and number of ``leaves`` for each ``tree``."""
        aggs = F.max("depth").alias("depth"), F.sum("leaves").alias("leaves")
        return self.parts.groupBy("tree").agg(*aggs)

    def out_of_bag(self, training_df: DataFrame) -> DataFrame:
        """Add ``prediction``, the out-of-bag tree count ``oob_trees``, and ``oob_prediction``."""
        oob_value = when(~col("drawn"), col("value"))
        oob_aggs = count(oob_value).cast("int").alias("oob_trees"), avg(
            oob_value
        ).alias("oob_prediction")
        return self._score(training_df, xxhash64(*self.plan.key_columns), *oob_aggs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._score(dataset, lit(0))

    def _score(self, dataset: DataFrame, key: Column, *extra_aggs: Column) -> DataFrame:
        indexed_df = checkpoint(
            dataset.withColumn("_row", monotonically_increasing_id())
        )
        router = Router(
            select_routing_columns(indexed_df, col("_row"), key, lit(0)),
            Layout(*self.plan.layout),
        )
        tree_batches = _batch_trees(len(self.plan.seeds), self.plan.trees_per_wave)
        num_rows = indexed_df.count()
        leaf_values_df = reduce(
            DataFrame.union,
            (
                self._leaf_values(router, tree_ids, num_rows)
                for tree_ids in tree_batches
            ),
        )
        predictions_df = leaf_values_df.groupBy("_row").agg(
            avg("value").alias("prediction"), *extra_aggs
        )
        return indexed_df.join(stage(predictions_df), "_row").drop("_row")

    def _leaf_values(self, router: Router, tree_ids: range, num_rows: int) -> DataFrame:
        """Return one ``value`` per row and tree, salting and replicating skewed subtrees."""
        parts_df = self.parts.where(col("tree").between(tree_ids[0], tree_ids[-1]))
        trunk_table = parts_df.where(col("node") == _TRUNK_NODE_ID).toArrow()
        indexed_tree_ids = enumerate(trunk_table["tree"].to_pylist())
        routes = {
            tree_id: (self.plan.seeds[tree_id], _read_tree(trunk_table, i))
            for i, tree_id in indexed_tree_ids
        }

        node_counts_df = router.send(routes, _count_node_rows, "node int, rows long")
        num_salts = ceil(F.sum("rows") / _VISITS_PER_TASK).alias("pieces")
        # Safe to broadcast: at most one row per terminal node, and trunk sizes were just checked.
        salt_counts_df = broadcast(
            checkpoint(node_counts_df.groupBy("tree", "node").agg(num_salts))
        )
        packets_df = router.send(routes, _serialize_packets, _PACKET_SCHEMA).join(
            salt_counts_df, ["tree", "node"]
        )
        packets_df = packets_df.withColumn("piece", pmod(xxhash64("content"), "pieces"))
        replicas_df = parts_df.join(salt_counts_df, ["tree", "node"])
        replicas_df = replicas_df.withColumn(
            "piece", expr("explode(sequence(0, pieces - 1))")
        )

        partition_keys = ["tree", "node", "piece"]
        combined_df = packets_df.unionByName(replicas_df, allowMissingColumns=True)
        partitioned_df = combined_df.repartition(
            _get_num_tasks(combined_df, num_rows * len(tree_ids)), *partition_keys
        )
        predict_fn = partial(_predict_subtrees, record=router.layout.record)
        schema = "_row long, value double, drawn boolean"
        return partitioned_df.sortWithinPartitions(
            *partition_keys, isnotnull("content")
        ).mapInArrow(predict_fn, schema)

    def write(self) -> _DeepForestModelWriter:
        return _DeepForestModelWriter(self)

    @classmethod
    def read(cls) -> _DeepForestModelReader:
        return _DeepForestModelReader()


class _DeepForestModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.parts.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{path}/parts"
        )
        files.write_json(
            self.sparkSession, f"{path}/plan.json", asdict(self.instance.plan)
        )


class _DeepForestModelReader(MLReader):
    def load(self, path: str) -> DeepForestModel:
        metadata = _ModelMetadata(
            **files.read_json(self.sparkSession, f"{path}/plan.json")
        )
        return DeepForestModel(
            self.sparkSession.read.schema(_TREE_PARTS_SCHEMA).parquet(f"{path}/parts"),
            metadata,
        )


def _batch_trees(num_trees: int, batch_size: int) -> list[range]:
    """Split tree IDs into batches whose trunks can be broadcast together."""
    return [
        range(num_trees)[start : start + batch_size]
        for start in range(0, num_trees, batch_size)
    ]


def _get_num_tasks(df: DataFrame, num_visits: int) -> int:
    return max(get_shuffle_partitions(df), math.ceil(num_visits / _VISITS_PER_TASK))


def _grow_subtrees(
    router: Router, trunks_by_tree: dict[int, Trunk], num_rows: int
) -> DataFrame:
    """Grow the subtrees and return all tree parts. Trunk leaves become single-node subtrees."""
    spark = router.rows.sparkSession
    record = router.layout.record
    arrow_schema = to_arrow_schema(_TREE_PARTS_SCHEMA)
    roots = {
        tree_id: (np.uint64(trunk.keys), np.int32(trunk.depths))
        for tree_id, trunk in trunks_by_tree.items()
    }
    routes = {
        tree_id: (trunk.keys[0], trunk.tree)
        for tree_id, trunk in trunks_by_tree.items()
    }
    packets_df = router.send(
        routes, _serialize_packets, _PACKET_SCHEMA, drawn_to=SUBTREE
    )
    broadcast_roots = spark.sparkContext.broadcast(roots)

    def to_arrow_table(parts: list[tuple]) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, part)) for part in parts], arrow_schema
        )

    def grow_subtree(packets: pa.Table) -> pa.Table:
        tree_id = packets["tree"][0].as_py()
        node_id = packets["node"][0].as_py()
        key, depth = (int(values[node_id]) for values in broadcast_roots.value[tree_id])
        subtree, height = trees.grow_tree(_deserialize_packets(packets, record), key)
        return to_arrow_table(
            [
                (
                    tree_id,
                    node_id,
                    depth + height,
                    (len(subtree.inputs) + 1) // 2,
                    *subtree,
                )
            ]
        )

    trunk_parts = [
        (tree_id, _TRUNK_NODE_ID, 0, 0, *trunk)
        for tree_id, (_, trunk) in routes.items()
    ]
    trunk_parts += [
        (tree_id, node_id, trunk.depths[node_id], 1, [LEAF], [trunk.values[node_id]])
        for tree_id, trunk in trunks_by_tree.items()
        for node_id, node_type in enumerate(trunk.inputs)
        if node_type == LEAF
    ]
    partitioned_df = packets_df.repartition(
        _get_num_tasks(packets_df, num_rows * len(trunks_by_tree)), "tree", "node"
    )
    subtrees_df = partitioned_df.groupBy("tree", "node").applyInArrow(
        grow_subtree, _TREE_PARTS_SCHEMA
    )
    return subtrees_df.union(
        spark.createDataFrame(to_arrow_table(trunk_parts), _TREE_PARTS_SCHEMA)
    )


def _count_node_rows(arrival: RoutedRows) -> list[dict]:
    return [{"node": arrival.nodes, "rows": arrival.members.sizes}]


def _serialize_packets(arrival: RoutedRows) -> list[dict]:
    """Serialize a block's rows into one compressed packet per destination node."""
    row_indices, sizes = arrival.members
    chunks = np.split(arrival.records.take(row_indices), np.cumsum(sizes)[:-1])
    payloads = [
        pa.compress(chunk.view(np.uint8), "zstd", asbytes=True) for chunk in chunks
    ]
    return [{"node": arrival.nodes, "rows": sizes, "content": payloads}]


def _deserialize_packets(
    packets: pa.Table | pa.RecordBatch, record: np.dtype
) -> np.ndarray:
    compressed = zip(packets["content"].to_pylist(), packets["rows"].to_pylist())
    decompressed = (
        pa.decompress(payload, num_rows * record.itemsize, "zstd")
        for payload, num_rows in compressed
    )
    return np.frombuffer(b"".join(decompressed), record)


def _predict_subtrees(
    batches: Iterable[pa.RecordBatch], record: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Score packets a few megabytes at a time. Each subtree must directly precede its packets."""
    for batch in batches:
        sizes = batch["rows"].fill_null(0).to_numpy()
        chunk_ids = np.cumsum(sizes == 0) + np.cumsum(sizes) * record.itemsize // (
            16 << 20
        )
        for indices in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            if sizes[indices[0]] == 0:
                subtree = _read_tree(batch, indices[0])
                indices = indices[1:]
            if len(indices):
                records = _deserialize_packets(
                    batch.slice(indices[0], len(indices)), record
                )
                values = subtree.values[
                    trees.walk(subtree, records, np.arange(len(records)))
                ]
                predictions = {
                    "_row": records["row"],
                    "value": values,
                    "drawn": records["weight"] > 0,
                }
                yield pa.record_batch(predictions)


def _read_tree(parts: pa.Table | pa.RecordBatch, index: int) -> Tree:
    return Tree(*(parts[name][index].values.to_numpy() for name in Tree._fields))
