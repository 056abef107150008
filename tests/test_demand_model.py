"""Tests for the random forest's prediction invariants and holdout accuracy on the supplied data."""

from datetime import date

import pytest

from railtide.defaults import CUTOFF_DATE
from railtide.model.inputs import NUMERIC_FEATURES
from railtide.operators.counts import filter_accepted
from railtide.operators.requests import validate_trip_requests
from railtide.plans import training
from railtide.plans.requests_sql import EXPAND_SERIES_REQUESTS, VALIDATE_REQUESTS
from railtide.plans.shared_sql import (
    BOTH_STATIONS_KNOWN,
    HISTORY_WITH_VALID_KEYS,
    USABLE_COUNTS,
)
from railtide.sources.published import read_published
from railtide.sources.tables import Tables
from railtide.streaming.scoring import stream_score_requests
from tests.support import connect_duckdb

SERIES = "origin, destination, hour"


class QueryableResults:
    """Job results loaded into DuckDB alongside the input tables for SQL assertions."""

    def __init__(self, spark, data_dir):
        self.spark, self.data_dir = spark, data_dir
        self.connection = connect_duckdb(data_dir)
        self.connection.execute(f"""
            CREATE TABLE usable AS FROM {USABLE_COUNTS};
            CREATE TABLE means AS SELECT {SERIES}, avg(ridership) AS mean FROM usable GROUP BY ALL;
            CREATE TABLE usable_history AS FROM {HISTORY_WITH_VALID_KEYS}
                WHERE ridership IS NOT NULL AND hour BETWEEN 0 AND 23 AND {BOTH_STATIONS_KNOWN};
            CREATE TABLE later AS FROM usable_history WHERE date > '{CUTOFF_DATE}';
            CREATE TABLE asked AS FROM ({EXPAND_SERIES_REQUESTS}) WHERE step > 0""")
        self.done = set()

    def run(self, job, **options):
        """Run a job once, store its result in a table named after it, and return that name."""
        if job not in self.done:
            result = job(self.spark, self.data_dir, **options)
            self.connection.from_arrow(result.toArrow()).create(job.__name__)
            self.done.add(job)
        return job.__name__

    def rows(self, sql):
        return self.connection.execute(sql).fetchall()

    def value(self, sql):
        return self.rows(sql)[0][0]

    def holds(self, table, condition):
        return self.value(f"SELECT bool_and(coalesce({condition}, false)) FROM {table}")

    def same(self, columns, left, right):
        return self.rows(f"SELECT {columns} FROM {left} ORDER BY ALL") == self.rows(
            f"SELECT {columns} FROM {right} ORDER BY ALL"
        )

    def within_labels(self, table, column="prediction"):
        min_label, max_label = self.rows(
            "SELECT min(ridership), max(ridership) FROM usable"
        )[0]
        return self.holds(table, f"{column} BETWEEN {min_label} AND {max_label}")

    def correlation(self, table):
        return self.value(
            f"SELECT corr(prediction, mean) FROM {table} JOIN means USING ({SERIES})"
        )

    def equal_slots_agree(self, table):
        predictions_per_slot = f"(SELECT count(DISTINCT prediction) AS n FROM {table} GROUP BY {SERIES}, date)"
        return self.holds(predictions_per_slot, "n <= 1")

    def error_ratio(self, table):
        return self.value(
            f"""SELECT sqrt(avg(pow(prediction - ridership, 2))
                                        / avg(pow(baseline - ridership, 2))) FROM {table}"""
        )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("training"))


@pytest.fixture(scope="module")
def results(spark, medium_dir, output):
    job_results = QueryableResults(spark, medium_dir)
    job_results.run(training.train_demand_model, output_dir=output)
    return job_results


def test_training_fits_all_usable_rows_and_reloaded_model_matches(
    spark, results, output
):
    assert results.same("row_id, ridership", "train_demand_model", "usable")
    assert results.holds("train_demand_model", "prediction = reloaded_prediction")
    assert results.within_labels("train_demand_model")
    mean_baseline_sql = (
        "(SELECT *, avg(ridership) OVER () AS baseline FROM train_demand_model)"
    )
    assert results.error_ratio(mean_baseline_sql) <= 0.7
    unusable_count = results.value(
        "SELECT count(*) - (SELECT count(*) FROM usable) FROM ridership"
    )
    assert read_published(spark, f"{output}/quarantine").count() == unusable_count


def test_saved_forest_has_expected_hyperparameters_and_dimensions(
    spark, results, medium_dir
):
    model = training.load_or_train_model(Tables(spark, medium_dir), None, CUTOFF_DATE)
    forest = model.regressor
    assert (forest.getNumTrees, forest.getSeed(), forest.getBootstrap()) == (
        200,
        42,
        True,
    )
    assert (forest.getFeatureSubsetStrategy(), forest.getMaxDepth()) == ("all", 8)
    assert forest.numFeatures == model.encoders.layout().count()
    assert model.summary.rows == results.value("SELECT count(*) FROM usable")


def test_unclamped_predictions_are_within_label_range(spark, results, medium_dir):
    tables = Tables(spark, medium_dir)
    model = training.load_or_train_model(tables, None, CUTOFF_DATE)
    valid_requests = filter_accepted(
        validate_trip_requests(tables.trip_requests, model.stations, CUTOFF_DATE)
    )
    raw_predictions = model.raw_predictions(
        model.request_features(valid_requests)
    ).select("prediction")
    results.connection.from_arrow(raw_predictions.toArrow()).create("unclamped")
    assert results.within_labels("unclamped")


def test_history_features_dominate_feature_importance(results):
    table = results.run(training.feature_importance)
    ranked = results.rows(f"SELECT feature, importance FROM {table} ORDER BY position")
    importances = dict(ranked)
    assert len(ranked) == 61
    assert ranked == sorted(ranked, key=lambda row: (-row[1], row[0]))
    assert (
        set(NUMERIC_FEATURES) < set(importances) and "delta_vs_yday" not in importances
    )
    assert min(importances.values()) >= 0 and sum(
        importances.values()
    ) == pytest.approx(1)
    stat_features = ("roll7_mean_od", "weekly_pattern_std", "avg_ridership_origin_hour")
    assert (
        sum(
            importances[name]
            for name in (*stat_features, "lag1_ridership", "lag24_ridership")
        )
        > 0.5
    )
