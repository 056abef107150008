"""Jobs that train, persist and explain the demand model."""

import hashlib
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from typing import NamedTuple, TypeVar

from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from railtide.concurrency import run_concurrently
from railtide.defaults import CUTOFF_DATE
from railtide.model.demand import DemandModel
from railtide.model.evaluation import rank_features
from railtide.model.explanations import explain
from railtide.model.learners import (
    FOREST_DEPTH,
    FOREST_TREES,
    build_deep_forest,
    build_random_forest,
)
from railtide.model.store import ModelStore
from railtide.model.training import TrainingSet
from railtide.operators.counts import (
    filter_accepted,
    validate_counts,
    filter_rejected,
    build_station_name_lookup,
)
from railtide.operators.lookup import Lookup
from railtide.operators.requests import validate_trip_requests
from railtide.sources import files
from railtide.sources.published import publish
from railtide.sources.tables import Tables
from railtide.sources.workspace import resolve_output_dir, get_workspace_dir, stage

_MODEL_INPUTS = (
    "ridership",
    "stations",
    "rail_lines",
    "station_connections",
    "central_stations",
    "holidays",
)

Prepared = TypeVar("Prepared")


class ModelSpec(NamedTuple):
    """Model metadata available before training. ``settings`` holds the regressor's parameters."""

    stations: Lookup
    cutoff: date
    settings: Params


def train_demand_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Fit the random forest on all usable counts and save it, replacing any previous model.

    Invalid counts are published as ``quarantine``. Return each training row's prediction
    from both the fitted model and the reloaded model.
    """
    tables = Tables(spark, data_dir)
    training_set = replace(TrainingSet.of(tables), reused=True)
    validated_df = validate_counts(
        tables.ridership, training_set.features.network.stations
    )
    publish(
        filter_rejected(validated_df),
        f"{resolve_output_dir(spark, output_dir)}/quarantine",
    )

    model = training_set.fit(build_random_forest(trees, depth), cutoff)
    store = get_model_store(tables, model_dir, cutoff, trees, depth)
    store.save(model)

    training_df = training_set.inputs.withColumn("inputs", col("features"))
    predictions_df = model.predict(training_df, "row_id", "ridership", "inputs")
    rescore_input_df = predictions_df.withColumnsRenamed(
        {"inputs": "features", "prediction": "fitted"}
    )
    comparison_df = store.load().predict(
        rescore_input_df, "row_id", "ridership", "fitted"
    )
    return comparison_df.toDF(
        "row_id", "ridership", "prediction", "reloaded_prediction"
    )


def full_depth_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
    trees: int = FOREST_TREES,
) -> DataFrame:
    """Train a random forest with no depth limit and compute out-of-bag predictions.

    The model is saved as ``full_depth_model``, which the forecasting jobs accept as their
    ``model_dir``. Each tree's depth and leaf count are published as ``tree_shapes``. Return each
    training row's prediction from the full reloaded forest and its out-of-bag prediction, which
    estimates the error without a holdout set.
    """
    output_root = resolve_output_dir(spark, output_dir)
    training_set = TrainingSet.of(Tables(spark, data_dir))
    store = ModelStore(spark, f"{output_root}/full_depth_model")
    store.save(
        training_set.fit(
            build_deep_forest(training_set.encoders.one_hot_positions, trees), cutoff
        )
    )
    forest = store.load().regressor
    publish(forest.shapes(), f"{output_root}/tree_shapes")
    predictions_df = forest.out_of_bag(training_set.dealt)
    return predictions_df.select(
        "row_id", "ridership", "prediction", "oob_trees", "oob_prediction"
    )


def ensure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    rebuild: bool = False,
    cutoff: date = CUTOFF_DATE,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Train a model if none is saved or ``rebuild`` is set, and return the active model's summary.

    A failed rebuild raises an error and leaves the previous model unchanged.
    """

    def train() -> DemandModel:
        return TrainingSet.of(Tables(spark, data_dir)).fit(
            build_random_forest(trees, depth), cutoff
        )

    store = ModelStore(spark, model_dir)
    action = store.rebuild(train) if rebuild else store.ensure(train)
    if action == "failed":
        raise RuntimeError(f"The rebuild failed; {model_dir} is unchanged")
    return spark.range(1).select(
        lit(action).alias("action"), *store.load().summary.columns()
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Rank the saved random forest's features by importance."""
    store = _ensure_trained_model_store(Tables(spark, data_dir), model_dir, cutoff)
    return rank_features(store.load(), store.tree_nodes())


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    requests_path: str | None = None,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Decompose each trip request's prediction into a base value and per-feature contributions.

    The base is the mean of the trees' root node values. A feature's contribution is the change in
    the prediction from splits on that feature, averaged over the trees. Invalid requests are
    published as ``unexplained_requests``.
    """
    tables = Tables(spark, data_dir, trip_requests=requests_path)
    store = _ensure_trained_model_store(tables, model_dir, cutoff)
    model = store.load()
    validated_df = stage(
        validate_trip_requests(tables.trip_requests, model.stations, model.cutoff)
    )
    publish(
        filter_rejected(validated_df),
        f"{resolve_output_dir(spark, output_dir)}/unexplained_requests",
    )
    contributions_df = explain(model, store.tree_nodes(), filter_accepted(validated_df))
    return contributions_df.select(
        "request_id", "feature", "contribution", "base", "prediction"
    )


def load_or_train_model(
    tables: Tables, model_dir: str | None, cutoff: date
) -> DemandModel:
    """Load the saved model, training it first if it is missing."""
    return _ensure_trained_model_store(tables, model_dir, cutoff).load()


def load_model_and_prepare(
    tables: Tables,
    model_dir: str | None,
    cutoff: date,
    prepare: Callable[[ModelSpec], Prepared],
) -> tuple[DemandModel, Prepared]:
    """Load or train the model and return it with the result of ``prepare``.

    If training is needed, ``prepare`` runs concurrently with it.
    """
    store = get_model_store(tables, model_dir, cutoff, FOREST_TREES, FOREST_DEPTH)
    if store.exists():
        model = store.load()
        return model, prepare(ModelSpec(model.stations, model.cutoff, model.regressor))

    def prepare_during_training() -> Prepared:
        stations = build_station_name_lookup(tables.stations.dropna(subset="stop_id"))
        return prepare(ModelSpec(stations, cutoff, build_random_forest()))

    return tuple(
        run_concurrently(
            tables.spark,
            lambda: load_or_train_model(tables, model_dir, cutoff),
            prepare_during_training,
        )
    )


def _ensure_trained_model_store(
    tables: Tables, model_dir: str | None, cutoff: date
) -> ModelStore:
    store = get_model_store(tables, model_dir, cutoff, FOREST_TREES, FOREST_DEPTH)
    store.ensure(lambda: TrainingSet.of(tables).fit(build_random_forest(), cutoff))
    return store


def get_model_store(
    tables: Tables, model_dir: str | None, *settings: object
) -> ModelStore:
    """Return the model store at ``model_dir``.

    If ``model_dir`` is None, jobs in the same application share a store keyed by the
    input file signatures and ``settings``.
    """
    spark = tables.spark
    if model_dir is None:
        input_signatures = [
            files.signature(spark, tables.path(name)) for name in _MODEL_INPUTS
        ]
        digest = hashlib.sha256(repr((input_signatures, settings)).encode()).hexdigest()
        model_dir = f"{get_workspace_dir(spark)}/model-{digest[:16]}"
    return ModelStore(spark, model_dir)
