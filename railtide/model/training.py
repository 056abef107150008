"""Demand model training from raw ridership counts and lookup tables."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.concurrency import run_concurrently
from railtide.defaults import COUNT_KEY, OD_PAIR_KEY
from railtide.model.demand import DemandModel, TrainingSummary
from railtide.model.ensembles import supports_binned_fit
from railtide.model.features import CountFeatures
from railtide.model.inputs import Encoders
from railtide.operators.encoding import (
    OneHotEncoder,
    TargetEncoder,
    count_categories,
    split_by_peak,
)
from railtide.operators.features import Network
from railtide.session import parse_byte_size, get_heap_bytes_per_task
from railtide.sources.tables import Tables
from railtide.sources.workspace import stage

# The training partition count is rounded up to a multiple of this group size.
_TASKS_PER_GROUP = 8
_ROWS_PER_TASK = 100_000
# Maximum fraction of a task's heap used for split statistics.
_STATISTICS_HEAP_FRACTION = 0.15

# Config key for the maximum size of the split statistics a tree estimator collects per pass.
SPLIT_BUFFER_SETTING = "spark.railtide.splitBuffer"


@dataclass(frozen=True)
class TrainingSet:
    """Encoded features of the usable counts, for training any number of regressors.

    If the rows are ``reused`` for predictions or further fits, tree estimators read the staged
    ``inputs``. Otherwise they read the feature table directly. Neither path materialises vectors.
    """

    features: CountFeatures
    encoders: Encoders
    summary: TrainingSummary
    reused: bool = False

    @classmethod
    def of(
        cls,
        tables: Tables,
        counts: DataFrame | None = None,
        network: Network | None = None,
    ) -> TrainingSet:
        """Build features and fit the encoders on ``counts``, by default all of ``ridership``.

        Training sets built from the same tables can share one ``network``.
        """
        if network is None:
            count_tables = ["ridership"] if counts is None else []
            tables.open(
                *count_tables, "stations", "lines", "connections", "central", "holidays"
            )
        features = CountFeatures.of(
            tables, tables.ridership if counts is None else counts, network
        )
        count_aggs = (F.sum(name).alias(name) for name in ("rows", "peak_rows"))
        pair_counts_df = features.sums.groupBy(*OD_PAIR_KEY).agg(*count_aggs)
        category_counts = count_categories(
            split_by_peak(features.pairs.join(pair_counts_df, list(OD_PAIR_KEY)))
        )
        target_encoder, one_hot_encoder, summary = run_concurrently(
            tables.spark,
            lambda: TargetEncoder.fit(features.sums),
            lambda: OneHotEncoder.fit(category_counts),
            lambda: TrainingSummary.of(features),
        )
        return cls(
            features,
            Encoders(target_encoder, one_hot_encoder, features.network.modes),
            summary,
        )

    def table(self) -> DataFrame:
        """Return the feature table with its encodings."""
        return self.features.table(self.encoders.transform)

    @cached_property
    def examples(self) -> DataFrame:
        """Key, label and ``features`` of every row, computed once for all fits and predictions."""
        return stage(
            self.encoders.with_vector(self.table()).select(*COUNT_KEY, "features")
        )

    @cached_property
    def inputs(self) -> DataFrame:
        """The ``examples`` for forests, with one column per feature so repeated values compress."""
        return stage(self.table().select(*COUNT_KEY, self.encoders.entries))

    @property
    def dealt(self) -> DataFrame:
        """The examples, evenly hash-partitioned and sorted within each partition.

        MLlib's bootstrap sampling depends on partition and row position. Deriving both from the
        data gives the same trees on any cluster, even after an executor is lost. The full key is
        used because merged counts can share an ID, and repeated counts can share a time slot.
        """
        num_groups = max(
            1, math.ceil(self.summary.rows / (_TASKS_PER_GROUP * _ROWS_PER_TASK))
        )
        partitioned_df = self.examples.repartition(
            num_groups * _TASKS_PER_GROUP, *COUNT_KEY
        )
        return partitioned_df.sortWithinPartitions(*COUNT_KEY)

    def fit(self, estimator: Estimator, cutoff: date) -> DemandModel:
        """Fit ``estimator`` on all rows. Prediction requests use the counts through ``cutoff``."""
        if self.summary.rows == 0:
            raise ValueError("There are no usable counts to train on")
        regressor, features = run_concurrently(
            self.features.sums.sparkSession,
            lambda: self.fit_regressor(estimator),
            lambda: self.features.for_requests(cutoff),
        )
        model_id = uuid.uuid4().hex
        return DemandModel(
            model_id, cutoff, self.summary, features, self.encoders, regressor
        )

    def fit_regressor(self, estimator: Estimator) -> Model:
        """Fit only the regressor, so that several can be compared within one demand model."""
        if not supports_binned_fit(estimator, self.features.counts):
            train_df = self.dealt
        elif self.reused:
            train_df = self.inputs
        else:
            train_df = self.table().select(*COUNT_KEY, self.encoders.batched)
        return estimator.fit(
            train_df, _cap_split_buffer(estimator, train_df.sparkSession)
        )


def _cap_split_buffer(estimator: Estimator, spark: SparkSession) -> dict[Param, int]:
    """Return params that cap a tree estimator's split statistics buffer to fit the per-task heap.

    The cap does not affect the trees; a smaller buffer only requires more passes over the data.
    """
    if not estimator.hasParam("maxMemoryInMB"):
        return {}
    requested_bytes = parse_byte_size(
        spark.conf.get(SPLIT_BUFFER_SETTING, f"{estimator.getMaxMemoryInMB()}m")
    )
    available_bytes = int(get_heap_bytes_per_task(spark) * _STATISTICS_HEAP_FRACTION)
    return {
        estimator.maxMemoryInMB: max(1, min(requested_bytes, available_bytes) >> 20)
    }
