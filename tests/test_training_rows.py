"""Test that training rows have sparse feature vectors and are evenly partitioned by content."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from statistics import median

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    expr,
    lit,
    spark_partition_id,
    struct,
    unwrap_udt,
)

from railtide.defaults import SLOT_KEY
from railtide.model.inputs import NUMERIC_FEATURES, Encoders, get_flag_features
from railtide.model.learners import build_random_forest
from railtide.model.training import TrainingSet
from railtide.operators.counts import with_row_id
from railtide.operators.encoding import ONE_HOT_FEATURES, TARGET_FEATURES, OneHotEncoder
from railtide.sources.tables import Tables
from railtide.sources.workspace import stage
from tests.support import make_df, settings, collect_sorted_tuples


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def fit_and_describe_trees(training_set, **param_overrides):
    forest = build_random_forest(trees=3, depth=5).setParams(**param_overrides)
    return training_set.fit_regressor(forest).toDebugString.splitlines()[1:]


def test_merged_counts_with_same_row_id_are_evenly_partitioned(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    column_overrides = {"row_id": lit(2**63 - 1), "date": date_add("date", 3000)}
    merged_df = tables.ridership.dropDuplicates(list(SLOT_KEY)).withColumns(
        column_overrides
    )
    sizes = get_partition_sizes(
        TrainingSet.of(tables, tables.ridership.unionByName(merged_df)).dealt
    )
    assert len(sizes) == 8 and max(sizes) <= 1.2 * median(sizes)


def test_fit_without_row_ids_is_independent_of_row_order(spark, small_dir):
    tables = Tables(spark, small_dir)
    counts_df = tables.ridership.drop("row_id")
    most_frequent_row = (
        counts_df.groupBy(*counts_df.columns)
        .count()
        .dropna()
        .orderBy(desc("count"))
        .first()[:-1]
    )
    counts_df = counts_df.union(
        make_df(spark, [most_frequent_row] * 3000, counts_df.schema)
    )
    training_set = TrainingSet.of(tables, counts_df)
    sizes = get_partition_sizes(training_set.dealt)
    expected_trees = fit_and_describe_trees(training_set)
    assert sum(sizes) > 8000 and max(sizes) <= 1.2 * median(sizes)
    assert (
        fit_and_describe_trees(training_set, cacheNodeIds=True, checkpointInterval=1)
        == expected_trees
    )
    assert fit_and_describe_trees(training_set, cacheNodeIds=False) == expected_trees
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        reordered_df = stage(counts_df.orderBy(desc("ridership")))
        assert (
            fit_and_describe_trees(
                TrainingSet.of(tables, reordered_df, training_set.features.network)
            )
            == expected_trees
        )


def test_single_fit_produces_same_trees_without_persisting_vectors(spark, odd_dir):
    training_set = TrainingSet.of(Tables(spark, odd_dir))
    actual_trees = fit_and_describe_trees(training_set)
    assert "examples" not in vars(training_set)
    assert actual_trees == fit_and_describe_trees(replace(training_set, reused=True))


def test_heavily_duplicated_rows_get_unique_ids_across_partitions(spark):
    column_values = zip((*SLOT_KEY, "ridership"), ("A", "B", 8, date(2025, 5, 1), 1))
    duplicates_df = spark.range(200_001).select(
        *(lit(value).alias(name) for name, value in column_values)
    )
    numbered_df = with_row_id(duplicates_df)
    assert (
        numbered_df.count()
        == numbered_df.select("row_id").distinct().count()
        == 200_001
    )
    assert max(get_partition_sizes(numbered_df)) < 200_001 / 3


def test_feature_vector_matches_assembled_array(spark, odd_dir):
    training_set = TrainingSet.of(Tables(spark, odd_dir))
    expected = collect_sorted_tuples(
        training_set.table(), "row_id", training_set.encoders.array
    )
    vectors = sorted(training_set.examples.select("row_id", "features").collect())
    assert [
        (row_id, vector.toArray().tolist()) for row_id, vector in vectors
    ] == expected


def test_vector_storage_does_not_grow_with_vocabulary_size(spark):
    field_names = [*ONE_HOT_FEATURES[:-1], "in_peak", "off_peak"]
    position_cols = (
        expr(f"int({10 * n} + id % 10) AS {name}") for n, name in enumerate(field_names)
    )
    feature_cols = dict.fromkeys(
        [*NUMERIC_FEATURES, *TARGET_FEATURES.values(), *get_flag_features([])],
        col("id") % 7,
    )
    feature_cols |= {"is_peak": lit(True), "category_positions": struct(*position_cols)}
    features_df = spark.range(2000, numPartitions=1).withColumns(feature_cols)

    def measure_storage(one_hot_width):
        encoders = Encoders(None, OneHotEncoder(None, one_hot_width), modes=[])
        staged_df = stage(encoders.with_vector(features_df).select("features"))
        num_entries = staged_df.agg(
            F.sum(F.size(unwrap_udt("features")["values"]))
        ).first()[0]
        return (
            num_entries,
            Path(staged_df.inputFiles()[0].removeprefix("file:")).stat().st_size,
        )

    (narrow_entries, narrow_bytes), (wide_entries, wide_bytes) = measure_storage(
        100
    ), measure_storage(66_000)
    assert wide_entries == narrow_entries and wide_bytes < 1.05 * narrow_bytes
