"""Test single-pass ridge regression against the solution of the normal equations."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import udf

from railtide.functions.vectors import with_vector_metadata
from railtide.model.learners import build_ridge_regression
from railtide.sources.workspace import stage
from tests.support import make_df


@pytest.mark.parametrize(
    "notes", [{"one_hot": [2, 4, 2]}, {}], ids=["one-hot", "plain"]
)
def test_fit_matches_normal_equations_in_single_pass(spark, notes):
    rng, num_rows = np.random.default_rng(3), 500
    one_hot_features = np.eye(4)[rng.integers(0, 4, num_rows)][:, :3]
    numeric_features = rng.normal([2025, 0], [0.1, 5], (num_rows, 2))
    features = np.column_stack(
        [numeric_features, one_hot_features, np.ones(num_rows), np.full(num_rows, 0.1)]
    )
    labels = features[:, :5] @ [30, 2, 9, -4, 1] + rng.normal(size=num_rows)
    df = make_df(
        spark,
        zip(features.tolist(), labels.tolist()),
        "inputs array<double>, label double",
    )
    rows_read = spark.sparkContext.accumulator(0)
    label_col = udf(lambda label: rows_read.add(1) or label, "double")("label").alias(
        "ridership"
    )
    features_col = with_vector_metadata(
        array_to_vector("inputs"), "features", 7, **notes
    )
    model = (
        build_ridge_regression(0.1)
        .fit(stage(df.repartition(3)).select(features_col, label_col))
        .stages[-1]
    )
    assert rows_read.value == num_rows

    mean = features[:, :5].mean(axis=0)
    std = features[:, :5].std(axis=0)
    scaled = (features[:, :5] - mean) / std
    penalised_gram = scaled.T @ scaled + 0.1 * num_rows * np.eye(5)
    expected_coefficients = (
        np.linalg.solve(penalised_gram, scaled.T @ (labels - labels.mean())) / std
    )
    assert model.coefficients.toArray() == pytest.approx([*expected_coefficients, 0, 0])
    assert model.intercept == pytest.approx(
        labels.mean() - expected_coefficients @ mean
    )
