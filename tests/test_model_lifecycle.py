"""Model persistence, rebuild, restart and CLI tests using a small forest trained on dirty data."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit

from railtide import cli
from railtide.defaults import CUTOFF_DATE
from railtide.model.demand import DemandModel
from railtide.model.learners import build_random_forest
from railtide.model.store import ModelStore
from railtide.model.training import TrainingSet
from railtide.operators.counts import filter_accepted, filter_through_cutoff
from railtide.operators.requests import validate_trip_requests
from railtide.plans import training
from railtide.plans.requests import expand_series_requests
from railtide.plans.requests_sql import REQUEST_FEATURES
from railtide.plans.shared_sql import BOTH_STATIONS_KNOWN, LATEST_FEED
from railtide.sources.published import read_published
from railtide.sources.tables import Tables
from railtide.streaming import scoring
from tests import odd_network
from tests.restarts import run_with_restarts
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    connect_duckdb,
    settings,
    collect_sorted_tuples,
    write_tables,
)

SMALL_FOREST_PARAMS = {"trees": 3, "depth": 4}


@pytest.fixture(scope="module")
def model_dir(spark, odd_dir, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("model"))
    command = f"train_demand_model --data-dir {odd_dir} --model-dir {model_path} --trees 3 --depth 4"
    cli.main(command.split())
    return model_path


@pytest.fixture(scope="module")
def model(spark, model_dir):
    return ModelStore(spark, model_dir).load()


def test_scoring_requires_only_model_and_requests(
    spark, model, model_dir, odd_dir, tmp_path
):
    sample_rows = odd_network.tables()["trip_requests"][:40]
    requests_path = f"{write_tables(tmp_path / 'inbox', trip_requests=sample_rows)}/trip_requests.parquet"
    cli.main(
        f"score_requests --data-dir {tmp_path}/none --model-dir {model_dir} "
        f"--requests-path {requests_path} --output-dir {tmp_path} --result {tmp_path}/result".split()
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(sample_rows)
    assert read_published(spark, f"{tmp_path}/rejections").count() > 0

    all_predictions_df, _ = model.answer(Tables(spark, odd_dir).trip_requests)
    sample_predictions_df = read_published(spark, f"{tmp_path}/predictions")
    assert collect_sorted_tuples(sample_predictions_df) == collect_sorted_tuples(
        all_predictions_df.filter(f"request_id < {len(sample_rows)}")
    )


def test_saved_model_builds_request_features_from_history_through_cutoff(
    spark, model, odd_dir
):
    assert model.summary.last_date > CUTOFF_DATE
    requests_df = Tables(spark, odd_dir).trip_requests
    valid_df = filter_accepted(
        validate_trip_requests(requests_df, model.stations, CUTOFF_DATE)
    )
    expected_sql = f"""SELECT f.* FROM ({REQUEST_FEATURES}) f JOIN trip_requests USING (request_id)
                   WHERE origin <> '' AND destination <> ''"""
    with connect_duckdb(odd_dir) as conn:
        columns = conn.sql(expected_sql).columns
    assert_matches_sql(
        model.request_features(valid_df).select(columns), expected_sql, odd_dir
    )


def test_fit_ignores_row_order_partitioning_and_post_cutoff_counts(
    spark, model, odd_dir, tmp_path
):
    def fit_and_describe_trees(data_dir):
        source_tables = Tables(spark, data_dir)
        training_set = TrainingSet.of(
            source_tables,
            filter_through_cutoff(source_tables.ridership, CUTOFF_DATE),
            model.features.network,
        )
        forest = training_set.fit(
            build_random_forest(**SMALL_FOREST_PARAMS), CUTOFF_DATE
        ).regressor
        return forest.toDebugString.splitlines()[1:]

    tables = odd_network.tables()
    tables["ridership"] = [
        (*row[:5], 5000) if row[3] and row[3] > CUTOFF_DATE else row
        for row in reversed(tables["ridership"])
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        actual_trees = fit_and_describe_trees(write_tables(tmp_path, **tables))
    assert actual_trees == fit_and_describe_trees(odd_dir)


def test_saved_model_is_reused_and_preserved_after_failed_rebuild(
    spark, model, model_dir, tmp_path
):
    missing_dir = f"{tmp_path}/missing"
    assert (
        training.ensure_model(spark, missing_dir, model_dir=model_dir).first().action
        == "reused"
    )
    with pytest.raises(RuntimeError, match="unchanged"):
        training.ensure_model(spark, missing_dir, model_dir=model_dir, rebuild=True)
    assert ModelStore(spark, model_dir).load().model_id == model.model_id
    with pytest.raises(AnalysisException):
        training.ensure_model(spark, missing_dir, model_dir=f"{tmp_path}/new")


def test_restarted_monitor_reports_error_metrics_for_latest_counts(
    spark, model, model_dir, odd_dir, tmp_path
):
    job = scoring.monitor_saved_model
    streamed_df = run_with_restarts(
        spark, job, "ridership_feed", tmp_path, model_dir=model_dir
    )
    with connect_duckdb(odd_dir) as conn:
        actuals = conn.sql(
            f"""SELECT origin, destination, date, hour, ridership
            FROM {LATEST_FEED} WHERE date > '{CUTOFF_DATE}' AND {BOTH_STATIONS_KNOWN}"""
        )
        scored_df = model.score(spark.createDataFrame(pa.table(actuals)))
        conn.from_arrow(scored_df.toArrow()).create("scored")
        expected = conn.sql(f"""
            SELECT origin, date, count(*) AS actual_rows, sum(ridership)::BIGINT AS passengers,
                   sum(prediction) AS predicted_passengers,
                   sqrt(avg(pow(ridership - {model.summary.label_mean}, 2))) AS baseline_rmse,
                   avg(abs(ridership - prediction)) AS mae,
                   sqrt(avg(pow(ridership - prediction, 2))) AS rmse
            FROM scored GROUP BY ALL""")
        assert_same_table(streamed_df.toArrow(), pa.table(expected))
    quarantine_df = read_published(spark, f"{tmp_path}/output/monitor_quarantine")
    assert {("unknown_station",), ("bad_date",)} <= set(
        collect_sorted_tuples(quarantine_df, "reject_reason")
    )


@pytest.fixture(scope="module")
def nodes(model_dir):
    files = Path(model_dir).glob("_data/*/regressor/data/*.parquet")
    node_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    return {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }


@pytest.mark.parametrize("broadcasts", [True, False])
def test_feature_contributions_match_manual_tree_traversal(
    spark, model, model_dir, nodes, odd_dir, request, broadcasts
):
    requests_df = Tables(spark, odd_dir).trip_requests
    valid_df = filter_accepted(
        validate_trip_requests(requests_df, model.stations, CUTOFF_DATE)
    )
    feature_names = dict(
        collect_sorted_tuples(model.encoders.layout(), "position", "feature")
    )
    num_trees = SMALL_FOREST_PARAMS["trees"]
    expected = {}
    for request_id, vector in (
        model.request_features(valid_df).select("request_id", "features").collect()
    ):
        expected |= {(request_id, feature): 0.0 for feature in feature_names.values()}
        for tree_id in range(num_trees):
            node = nodes[tree_id, 0]
            while node["leftChild"] >= 0:
                feature_index = node["split"]["featureIndex"]
                (threshold,) = node["split"]["leftCategoriesOrThreshold"]
                child = nodes[
                    tree_id,
                    node[
                        (
                            "leftChild"
                            if vector[feature_index] <= threshold
                            else "rightChild"
                        )
                    ],
                ]
                expected[request_id, feature_names[feature_index]] += (
                    child["prediction"] - node["prediction"]
                ) / num_trees
                node = child

    if not broadcasts:
        request.getfixturevalue("as_if_large")
    contributions_df = training.explain_predictions(spark, odd_dir, model_dir=model_dir)
    rows = contributions_df.collect()
    assert len(rows) == 61 * valid_df.count()
    assert {row[:2]: row.contribution for row in rows} == pytest.approx(expected)
    totals = collect_sorted_tuples(
        contributions_df.groupBy("request_id", "prediction", "base").sum("contribution")
    )
    assert [row[:2] for row in totals] == collect_sorted_tuples(
        model.score(valid_df), "request_id", "prediction"
    )
    assert all(
        base + contribution_sum == pytest.approx(prediction)
        for _, prediction, base, contribution_sum in totals
    )


def test_feature_importance_is_share_of_total_impurity_reduction(
    spark, model, model_dir, nodes
):
    def compute_squared_error(tree_id, node_id):
        weight, label_sum, sum_of_squares = nodes[tree_id, node_id]["impurityStats"]
        return sum_of_squares - label_sum**2 / weight

    feature_names = dict(
        collect_sorted_tuples(model.encoders.layout(), "position", "feature")
    )
    gain_by_feature = dict.fromkeys(feature_names.values(), 0.0)
    for (tree_id, node_id), node in nodes.items():
        if node["leftChild"] >= 0:
            children_error = sum(
                compute_squared_error(tree_id, node[child])
                for child in ("leftChild", "rightChild")
            )
            gain_by_feature[feature_names[node["split"]["featureIndex"]]] += (
                compute_squared_error(tree_id, node_id) - children_error
            )
    importance_df = training.feature_importance(spark, "unused", model_dir=model_dir)
    expected = {
        feature: gain / sum(gain_by_feature.values())
        for feature, gain in gain_by_feature.items()
    }
    assert dict(
        collect_sorted_tuples(importance_df, "feature", "importance")
    ) == pytest.approx(expected)


@pytest.mark.parametrize("value", [None, float("nan")])
def test_null_or_nan_prediction_raises(spark, model, monkeypatch, value):
    invalid_df = spark.range(1).withColumn("prediction", lit(value).cast("double"))
    monkeypatch.setattr(DemandModel, "raw_predictions", lambda self, df: df)
    with pytest.raises(PySparkException, match="null or NaN"):
        model.predict(invalid_df).collect()
