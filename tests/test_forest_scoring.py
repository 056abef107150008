"""Forests score feature columns directly, matching MLlib without building a vector per row."""

import pytest
from pyspark.sql.functions import col, count, count_if

from railtide.defaults import CUTOFF_DATE
from railtide.model.inputs import Encoders
from railtide.model.learners import build_random_forest
from railtide.model.store import ModelStore
from railtide.model.training import TrainingSet
from railtide.plans import training
from railtide.sources.tables import Tables
from railtide.sources.workspace import stage
from railtide.streaming import scoring


@pytest.fixture(scope="module")
def counts(spark, odd_dir):
    return TrainingSet.of(Tables(spark, odd_dir))


@pytest.fixture(scope="module")
def run(spark, odd_dir, counts, tmp_path_factory):
    """Return a function that runs a job with a small saved forest."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    ModelStore(spark, model_dir).save(
        counts.fit(build_random_forest(trees=3, depth=4), CUTOFF_DATE)
    )
    return lambda job, **options: job(spark, odd_dir, model_dir=model_dir, **options)


@pytest.fixture
def no_vectors(monkeypatch):
    def fail_if_called(self, df):
        raise AssertionError("A vector is built for every row")

    monkeypatch.setattr(Encoders, "with_vector", fail_if_called)


def assert_fully_populated(df, column):
    total_count, non_negative_count = df.agg(
        count("*"), count_if(col(column) >= 0)
    ).first()
    assert non_negative_count == total_count > 0


@pytest.mark.parametrize("depth", [0, 11])
def test_columnar_scoring_matches_mllib_exactly(counts, depth):
    model = counts.fit(build_random_forest(trees=5, depth=depth), CUTOFF_DATE)
    encoders = counts.encoders
    expected_df = model.regressor.transform(encoders.with_vector(counts.table()))
    input_df = stage(
        expected_df.select(col("prediction").alias("expected"), encoders.entries)
    )
    scored_rows = (
        model.raw_predictions(input_df).select("prediction", "expected").collect()
    )
    assert len(scored_rows) == counts.summary.rows
    assert [row.prediction for row in scored_rows] == [
        row.expected for row in scored_rows
    ]
    split_features = {feature_index for feature_index, _ in model.flat_forest.tests}
    assert max(tree.depth for tree in model.regressor.trees) == depth
    assert bool(split_features & set(encoders.one_hot_positions)) == bool(depth)


def test_training_rows_are_stored_and_scored_without_vectors(
    spark, odd_dir, no_vectors
):
    scored_rows = training.train_demand_model(
        spark, odd_dir, trees=2, depth=2
    ).collect()
    assert scored_rows and all(
        row.prediction == row.reloaded_prediction for row in scored_rows
    )


def test_explanations_sum_to_prediction_without_per_tree_rows(run, no_vectors, capsys):
    explanations_df = run(training.explain_predictions)
    explanations_df.explain()
    assert "treeID" not in capsys.readouterr().out
    totals = (
        explanations_df.groupBy("request_id", "prediction", "base")
        .sum("contribution")
        .collect()
    )
    assert totals and all(
        base + contribution == pytest.approx(prediction)
        for _, prediction, base, contribution in totals
    )


def test_streaming_counts_are_scored_without_vectors(run, no_vectors):
    assert_fully_populated(run(scoring.monitor_saved_model), "rmse")


def test_streaming_requests_are_scored_without_vectors(run, no_vectors):
    assert_fully_populated(
        run(scoring.stream_score_requests).filter("reject_reason IS NULL"), "prediction"
    )


def test_rebuilt_model_scores_requests_without_vectors(
    spark, odd_dir, counts, no_vectors, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    requests = Tables(spark, odd_dir).trip_requests
    store.ensure(lambda: counts.fit(build_random_forest(trees=1, depth=0), CUTOFF_DATE))
    original_model = store.load()
    assert (
        store.rebuild(
            lambda: counts.fit(build_random_forest(trees=3, depth=4), CUTOFF_DATE)
        )
        == "rebuilt"
    )
    old_predictions, new_predictions = (
        model.answer(requests)[0].select("prediction")
        for model in (original_model, store.load())
    )
    assert old_predictions.distinct().count() == 1 < new_predictions.distinct().count()
