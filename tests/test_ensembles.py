"""Tests for tree ensembles trained on binned blocks, compared with MLlib on the same rows."""

from datetime import date

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql.functions import array, col, desc, expr, lit, xxhash64

from railtide.defaults import COUNT_KEY
from railtide.functions.vectors import with_vector_metadata, sparse_vector
from railtide.model.binning import BinnedBlock, binned, unpack
from railtide.model.learners import build_boosted_trees, build_random_forest
from railtide.model.trunks import Layout, select_routing_columns
from railtide.sources.workspace import stage
from tests.support import make_df, collect_sorted_tuples

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def examples(spark):
    """Training data with two numeric, five one-hot (sometimes all zero), then two numeric features."""
    rng = np.random.default_rng(7)
    numeric = rng.integers(-6, 14, (NUM_ROWS, 4)) / 2
    one_hot = np.eye(6)[rng.integers(0, 6, NUM_ROWS)][:, :5]
    features = np.column_stack([numeric[:, :2], one_hot, numeric[:, 2:]])
    labels = (
        20 * features[:, 0] * features[:, 8]
        + 300 * features[:, 3]
        + rng.normal(0, 90, NUM_ROWS)
    )
    rows = [
        ("A", "B", 8, date(2025, 5, 1), row_id, int(label), row_features.tolist())
        for row_id, (label, row_features) in enumerate(zip(labels, features))
    ]
    slot_schema = "origin string, destination string, hour int, date date"
    df = make_df(
        spark, rows, f"{slot_schema}, row_id long, ridership long, inputs array<double>"
    )
    vector = with_vector_metadata(
        array_to_vector("inputs"), "features", 9, one_hot=[2, 5, 1]
    )
    return stage(df.select(*COUNT_KEY, vector).repartition(3))


def collect_predictions(model, df):
    return [
        value
        for _, value in collect_sorted_tuples(
            model.transform(df), "row_id", "prediction"
        )
    ]


def save_and_read_nodes(spark, model, path):
    model.save(str(path))
    return sorted(
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )


def test_tree_nodes_match_mllib_without_bootstrap(spark, examples, tmp_path):
    model = build_random_forest(trees=1, depth=4).setBootstrap(False).fit(examples)
    params = {"numTrees": 1, "maxDepth": 4, "bootstrap": False}
    mllib_model = RandomForestRegressor(labelCol="ridership", **params).fit(examples)
    actual, expected = (
        save_and_read_nodes(spark, m, tmp_path / m.uid) for m in (model, mllib_model)
    )
    assert len(actual) == len(expected) == 31
    for node, expected_node in zip(actual, expected):
        for field in ("split", "leftChild", "rightChild", "rawCount", "impurityStats"):
            assert node[field] == expected_node[field], field
        for field in ("prediction", "impurity", "gain"):
            assert node[field] == pytest.approx(expected_node[field]), field


def test_boosted_tree_predictions_match_mllib(examples):
    mllib_model = GBTRegressor(
        labelCol="ridership", maxIter=3, maxDepth=3, stepSize=0.2
    ).fit(examples)
    actual = collect_predictions(
        build_boosted_trees(trees=3, depth=3).fit(examples), examples
    )
    assert actual == pytest.approx(collect_predictions(mllib_model, examples), abs=1e-4)


def test_bootstrap_samples_differ_per_tree_and_ignore_row_order(
    spark, examples, tmp_path
):
    estimator = build_random_forest(trees=40, depth=2)
    nodes = save_and_read_nodes(spark, estimator.fit(examples), tmp_path / "one")
    repartitioned_df = examples.repartition(2, "ridership").sortWithinPartitions(
        desc("row_id")
    )
    assert (
        save_and_read_nodes(spark, estimator.fit(repartitioned_df), tmp_path / "other")
        == nodes
    )
    roots = [node for node in nodes if node.id == 0]
    assert len({root.prediction for root in roots}) == 40
    assert np.mean([root.impurityStats[0] for root in roots]) == pytest.approx(
        NUM_ROWS, rel=0.01
    )
    assert np.mean([root.rawCount for root in roots]) == pytest.approx(
        0.632 * NUM_ROWS, rel=0.01
    )


def test_low_memory_limit_does_not_change_predictions(examples):
    estimator = build_random_forest(trees=2, depth=3)
    low_memory_model = estimator.fit(examples, {estimator.maxMemoryInMB: 0})
    assert collect_predictions(low_memory_model, examples) == collect_predictions(
        estimator.fit(examples), examples
    )


def test_binned_row_size_is_independent_of_vocabulary_size(spark):
    indices = expr("array(0, int(1 + id % 400 * 150))")
    vector = sparse_vector(60_001, indices, expr("array(sqrt(id), 1D)"))
    df = spark.range(20_000, numPartitions=1).withColumn("features", vector)
    routing_df = select_routing_columns(df, lit(0), xxhash64("id"), col("id") % 50)
    blocks, feature_bins = binned(routing_df, Layout(60_001, 1, 60_000, 1), bins=32)
    assert blocks.map(len).sum() < 10 * 20_000
    assert feature_bins.threshold[:31] ** 2 == pytest.approx(
        np.arange(1, 32) * 20_000 / 32, abs=25
    )


def test_binned_blocks_preserve_all_feature_values(spark):
    moduli = (2, 3, 7, 29, 31, 4)
    vector = array_to_vector(
        array(*(col("id") % modulus for modulus in moduli)).cast("array<double>")
    )
    df = spark.range(30_000, numPartitions=1).withColumn("features", vector)
    blocks, feature_bins = binned(
        select_routing_columns(df, *[col("id")] * 3), Layout(6, 0, 0, 0), bins=32
    )
    block = BinnedBlock(*unpack(blocks.first()))
    row_ids = np.arange(30_000)
    histograms = np.zeros((1, len(feature_bins.position)))
    block.add_to(histograms, row_ids, 0 * row_ids, block.labels)
    expected = np.concatenate(
        [np.bincount(row_ids % modulus, row_ids) for modulus in moduli]
    )
    assert len(block.codes) < 6 and histograms[0, :-1].tolist() == expected.tolist()


def test_rarely_changing_features_are_aggregated_once_per_run(spark):
    feature_exprs = (
        "id % 29",
        "id div 300 % 31",
        "id div 500 % 23",
        "id div 700 % 30",
        "id div 900 % 19",
    )
    vector = array_to_vector(array(*map(expr, feature_exprs)).cast("array<double>"))
    df = spark.range(30_000, numPartitions=1).withColumn("features", vector)
    blocks, feature_bins = binned(
        select_routing_columns(df, *[col("id")] * 3), Layout(5, 0, 0, 0), bins=32
    )
    block = BinnedBlock(*unpack(blocks.first()))
    row_ids = np.arange(0, 30_000, 7)
    histograms = np.zeros((3, len(feature_bins.position)))
    block.add_to(histograms, row_ids, row_ids % 3, block.labels[row_ids])
    columns = [column.to_numpy() for column in df.selectExpr(*feature_exprs).toArrow()]
    for group, actual in enumerate(histograms):
        group_row_ids = row_ids[row_ids % 3 == group]
        expected = np.concatenate(
            [np.bincount(column[group_row_ids], group_row_ids) for column in columns]
        )
        assert actual[:-1].tolist() == expected.tolist()
    assert block.having(29, 33).tolist() == np.packbits(columns[1] <= 4).tolist()
    assert len(block.codes) == 1


@pytest.mark.parametrize("value", ["NULL", "'NaN'", "'Infinity'"])
def test_binning_rejects_non_finite_features(spark, value):
    df = spark.range(3).selectExpr(
        "id", f"struct(if(id = 1, double({value}), 0D)) AS features"
    )
    with pytest.raises(PythonException, match="must be finite"):
        binned(
            select_routing_columns(df, *[col("id")] * 3), Layout(1, 0, 0, 0), bins=32
        )
