"""The demand model, which bundles fitted features, encoders and a regressor."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnan, least, lit, raise_error, when
from pyspark.sql.types import StructType

from railtide.functions.numbers import round_passengers
from railtide.functions.vectors import with_vector_metadata
from railtide.model.features import CountFeatures, RequestFeatures
from railtide.model.inputs import Encoders
from railtide.model.walking import FlatForest
from railtide.operators.counts import filter_accepted, filter_rejected
from railtide.operators.lookup import Lookup
from railtide.operators.recent import RecentHistory
from railtide.operators.requests import validate_trip_requests
from railtide.sources.workspace import checkpoint


@dataclass(frozen=True)
class TrainingSummary:
    """Summary statistics of a model's training data."""

    rows: int
    last_date: date
    label_mean: float
    label_min: int
    label_max: int

    @classmethod
    def of(cls, features: CountFeatures) -> TrainingSummary:
        mean = F.sum("passengers") / F.sum("rows")
        stats_df = features.sums.agg(
            F.sum("rows"), mean, F.min("lowest"), F.max("highest")
        )
        num_rows, *label_stats = stats_df.first()
        return cls(
            num_rows or 0, max(features.dates.as_dates(), default=None), *label_stats
        )

    def clipped(self, value: Column) -> Column:
        """Clip to the label range, as an MLlib tree with an empty bootstrap sample predicts 0."""
        return least(greatest(value, lit(self.label_min)), lit(self.label_max))

    def columns(self) -> list[Column]:
        return [
            lit(self.rows).cast("long").alias("training_rows"),
            lit(self.last_date).alias("last_date"),
            lit(self.label_mean).alias("label_mean"),
        ]


@dataclass(frozen=True)
class DemandModel:
    """Predicts ridership for any series between known stations on dates after ``cutoff``."""

    model_id: str
    cutoff: date
    summary: TrainingSummary
    features: RequestFeatures
    encoders: Encoders
    regressor: Model

    @property
    def stations(self) -> Lookup:
        return self.features.network.stations

    @cached_property
    def flat_forest(self) -> FlatForest:
        """The regressor, flattened for traversal on executors. Requires an MLlib forest."""
        return FlatForest.of(self.regressor, self.encoders.shape)

    @cached_property
    def _forest_mean(self) -> Callable[[Column], Column]:
        return self.flat_forest.predictor()

    def with_history(self, recent: RecentHistory, cutoff: date) -> DemandModel:
        """Return a copy that computes time gaps, lags and rolling means from the given history."""
        return replace(
            self, features=replace(self.features, recent=recent), cutoff=cutoff
        )

    def answer(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Validate trip requests and return predictions (raw and rounded) and rejected rows."""
        validated_df = validate_trip_requests(requests, self.stations, self.cutoff)
        scored_df = self.score(filter_accepted(validated_df))
        rounded = round_passengers("prediction")
        return scored_df.withColumn("predicted_ridership", rounded), filter_rejected(
            validated_df
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with a slot key. Each row is scored independently."""
        return self.predict(self.request_inputs(requests), *requests.columns)

    def request_features(self, requests: DataFrame) -> DataFrame:
        """Build the feature table for rows with a slot key, including the ``features`` vector."""
        return self.encoders.with_vector(
            self.features.table(requests, self.encoders.transform)
        )

    def request_inputs(self, requests: DataFrame) -> DataFrame:
        """Like ``request_features``, but ``features`` is a struct for an MLlib forest."""
        return self._with_inputs(self.features.table(requests, self.encoders.transform))

    def describe(self, series: DataFrame) -> DataFrame:
        """Add ``recent`` history and all date-independent features to distinct series."""
        return self.features.describe(checkpoint(series), self.encoders.transform)

    def with_day_features(self, series_features_df: DataFrame) -> DataFrame:
        """Like ``request_inputs``, for the output of ``describe`` with a ``date`` column added."""
        return self._with_inputs(self.features.with_day_features(series_features_df))

    def raw_predictions(self, df: DataFrame) -> DataFrame:
        """Add the regressor's unclipped ``prediction`` to rows with a ``features`` column."""
        forest = self.regressor
        if isinstance(forest, RandomForestRegressionModel):
            if isinstance(df.schema["features"].dataType, StructType):
                return df.select(
                    "*", self._forest_mean(col("features")).alias("prediction")
                )
            # Every split searches the sparse vector, which can cost more than making it dense.
            if forest.numFeatures <= forest.getNumTrees * forest.getMaxDepth():
                dense_vector = array_to_vector(vector_to_array("features"))
                dense_df = df.select(
                    "*",
                    with_vector_metadata(dense_vector, "_dense", forest.numFeatures),
                )
                return forest.transform(dense_df, {forest.featuresCol: "_dense"}).drop(
                    "_dense"
                )
        return self.regressor.transform(df)

    def predict(self, df: DataFrame, *keep_columns: str) -> DataFrame:
        """Select ``keep_columns`` and ``prediction``. A null or NaN prediction raises an error."""
        prediction = raw = col("prediction")
        if isinstance(self.regressor, RandomForestRegressionModel):
            prediction = self.summary.clipped(raw)
        error = raise_error("The regressor predicted null or NaN")
        validated = when(raw.isNull() | isnan(raw), error).otherwise(prediction)
        quoted_columns = (f"`{name}`" for name in keep_columns)
        return self.raw_predictions(df).select(
            *quoted_columns, validated.alias("prediction")
        )

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        if isinstance(self.regressor, RandomForestRegressionModel):
            return df.select("*", self.encoders.batched)
        return self.encoders.with_vector(df)
