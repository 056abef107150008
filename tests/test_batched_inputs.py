"""Test that features sent to Python tasks as a few arrays give the same results as separate columns."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from railtide.defaults import CUTOFF_DATE
from railtide.model import ensembles
from railtide.model.learners import build_random_forest
from railtide.model.training import TrainingSet
from railtide.operators.counts import filter_accepted
from railtide.operators.requests import validate_trip_requests
from railtide.sources.tables import Tables
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def counts(spark, odd_dir):
    return TrainingSet.of(Tables(spark, odd_dir))


def count_feature_fields(df):
    return len(df.schema["features"].dataType)


def test_array_inputs_train_same_trees_as_stored_columns(counts, monkeypatch):
    field_counts = []
    original_binned = ensembles.binned

    def spy_binned(df, *args):
        field_counts.append(count_feature_fields(df))
        return original_binned(df, *args)

    monkeypatch.setattr(ensembles, "binned", spy_binned)
    learner = build_random_forest(trees=4, depth=5)
    array_model, column_model = (
        dataset.fit_regressor(learner)
        for dataset in (counts, replace(counts, reused=True))
    )
    assert array_model.toDebugString == column_model.toDebugString
    assert field_counts == [3, len(counts.encoders.features)]


def test_predictions_from_array_inputs_match_mllib(spark, odd_dir, counts):
    model = counts.fit(build_random_forest(trees=4, depth=9), CUTOFF_DATE)
    requests_df = validate_trip_requests(
        Tables(spark, odd_dir).trip_requests, model.stations, CUTOFF_DATE
    )
    assert count_feature_fields(model.request_inputs(filter_accepted(requests_df))) == 3

    features_df = model.features.table(
        filter_accepted(requests_df), model.encoders.transform
    )
    masked_line = when(col("request_id") % 2 == 0, col("category_positions.line"))
    positions = col("category_positions").withField("line", masked_line)
    features_df = features_df.withColumn("category_positions", positions)
    actual_df = model.raw_predictions(
        features_df.select("request_id", model.encoders.batched)
    )
    expected_df = model.regressor.transform(model.encoders.with_vector(features_df))
    columns = "request_id", "prediction"
    assert (
        collect_sorted_tuples(actual_df, *columns)
        == collect_sorted_tuples(expected_df, *columns)
        != []
    )
