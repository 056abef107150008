"""Regression estimators for the assembled features."""

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import (
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType

from railtide.defaults import COUNT_KEY
from railtide.model.deep_forest import DeepForest
from railtide.model.ensembles import BinnedBoosting, BinnedForest, build_mllib_model
from railtide.model.ridge import solve_ridge
from railtide.operators.encoding import ONE_HOT_FEATURES
from railtide.sources.literals import literal_array, single_row_df

SEED = 42
FOREST_TREES = 200
FOREST_DEPTH = 8
BOOSTED_TREES = 20

# Studies that fit several forests use smaller ones; accuracy levels off well before 200 trees.
STUDY_TREES = 10

_PASSES_PER_CHECKPOINT = 10


def build_random_forest(
    trees: int = FOREST_TREES, depth: int = FOREST_DEPTH
) -> RandomForestRegressor:
    """Build a bootstrapped random forest that considers every feature at each split.

    Ridership counts are fitted on compact binned blocks. When training falls back to MLlib, e.g.
    for rows without the count key, each row's node IDs are cached between passes and checkpointed.
    """
    return BinnedForest(
        labelCol="ridership",
        numTrees=trees,
        maxDepth=depth,
        bootstrap=True,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        checkpointInterval=_PASSES_PER_CHECKPOINT,
        seed=SEED,
    )


def build_deep_forest(
    one_hot_positions: range, trees: int = FOREST_TREES
) -> DeepForest:
    """Build a bootstrapped forest with no depth limit, given the one-hot feature positions."""
    return DeepForest(
        labelCol="ridership",
        keyCols=list(COUNT_KEY),
        oneHot=[one_hot_positions.start, len(one_hot_positions), len(ONE_HOT_FEATURES)],
        numTrees=trees,
        seed=SEED,
    )


def build_boosted_trees(
    trees: int = BOOSTED_TREES, depth: int = 4, learning_rate: float = 0.2
) -> GBTRegressor:
    return BinnedBoosting(
        labelCol="ridership",
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        seed=SEED,
    )


def build_ridge_regression(penalty: float = 0.1) -> Pipeline:
    """Build a pipeline that minimises MSE plus ``penalty`` times the sum of squared coefficients.

    The coefficients refer to features scaled to unit variance; the intercept is not penalised.
    """
    return Pipeline(stages=[Ridge(penalty)])


class Ridge(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """The estimator for ``build_ridge_regression``. It fits in one pass and keeps rows sparse."""

    penalty = Param(
        Params._dummy(),
        "penalty",
        "weight of the squared coefficients",
        TypeConverters.toFloat,
    )

    def __init__(self, penalty: float = 0.1):
        super().__init__()
        self._set(penalty=penalty)

    def _fit(self, dataset: DataFrame) -> Model:
        coefficients, intercept = solve_ridge(
            dataset, "ridership", self.getOrDefault(self.penalty)
        )
        model_df = single_row_df(dataset.sparkSession).select(
            lit(intercept).alias("intercept"),
            array_to_vector(literal_array(coefficients.tolist(), DoubleType())).alias(
                "coefficients"
            ),
            lit(1.0).alias("scale"),
        )
        estimator = LinearRegression(labelCol="ridership")
        return build_mllib_model(LinearRegressionModel, estimator, {}, data=model_df)
