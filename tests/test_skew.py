"""Test that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    lag,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.membership import anti_join, semi_join, bloom_prefilter
from railtide.operators.ordering import OrderedGroups, number_rows
from railtide.operators.skew import find_hot_keys
from tests.support import make_df, settings, collect_sorted_tuples

NUM_ROWS = 6000
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed rows: a third have key "hot" (mostly tied on time); a sixth have a null key."""
    rng = random.Random(4)
    records = []
    for n, row_id in enumerate(rng.sample(range(10**12), NUM_ROWS)):
        key = (
            "hot" if n % 3 == 0 else None if n % 6 == 1 else f"key {rng.randrange(400)}"
        )
        event_time = 50 if key == "hot" and n % 4 else rng.randrange(100)
        records.append((row_id, key, event_time, rng.choice([None, *range(9)])))
    return make_df(
        spark, records, "row_id long, key string, moment int, value long"
    ).repartition(3)


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_find_hot_keys_returns_only_frequent_keys(rows, as_if_large):
    assert collect_sorted_tuples(find_hot_keys(rows, ["key"]).table, "key") == [
        (None,),
        ("hot",),
    ]
    assert find_hot_keys(rows, ["row_id"]) is None
    assert find_hot_keys(rows.limit(0), ["key"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, as_if_large, how):
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((f"key {n}", n) for n in range(200)),
    ]
    lookup_df = make_df(spark, lookup_rows, "key string, label int")
    joined_df = join_lookups(rows, Lookup.of(lookup_df, "key"), how=how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        rows.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(spark, rows, as_if_large):
    lookup = Lookup.of(rows.groupBy("key").count(), "key").on("key", size="count")
    with settings(spark, NO_COALESCE_SETTINGS):
        joined_df = join_lookups(rows, lookup).withColumn("part", spark_partition_id())
        partition_stats = (
            joined_df.groupBy("part").agg(count("*"), F.max("size")).collect()
        )
    assert max(size for _, size, _ in partition_stats) < NUM_ROWS / 4


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    def make_lookup(text_length):
        nested_col = array(struct(repeat(lit("x"), text_length).alias("text")))
        return Lookup.of(spark.range(100).withColumn("nested", nested_col), "id")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert make_lookup(10).fits_broadcast
        assert not make_lookup(1000).fits_broadcast


def test_broadcast_check_uses_uncompressed_size(spark, tmp_path):
    names_df = spark.range(5000, numPartitions=1).selectExpr(
        "repeat('x', 2000) AS name"
    )
    names_df.write.parquet(f"{tmp_path}/names")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("names/*.parquet")) < 20_000
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert not Lookup.of(
            spark.read.parquet(f"{tmp_path}/names"), "name"
        ).fits_broadcast


def test_lookup_is_computed_and_measured_in_single_job(spark):
    sc = spark.sparkContext
    sc.setJobGroup("one lookup", "")
    lookup = Lookup.of(spark.range(100).selectExpr("id", "'abc' AS name"), "id")
    assert (lookup.rows, lookup.size, lookup.fits_broadcast) == (
        100,
        100 * (8 + 8 + 3),
        True,
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("one lookup")) == 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, rows, as_if_large
):
    large_df = spark.range(300_000)
    lookup = Lookup.of(spark.range(0, 300_000, 100).selectExpr("int(id) AS id"), "id")
    candidates_df = bloom_prefilter(large_df, lookup)
    assert (
        candidates_df.filter("id % 100 = 0").count()
        == 3000
        <= candidates_df.count()
        < 4000
    )
    assert collect_sorted_tuples(semi_join(large_df, lookup)) == collect_sorted_tuples(
        lookup.table
    )

    for keys in ([("hot",), ("hot",), (None,), ("key 7",), ("absent",)], []):
        keys_df = make_df(spark, keys, "key string")
        actual_df = semi_join(rows, Lookup.of(keys_df, "key"))
        assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
            rows.join(keys_df, "key", "left_semi")
        )


@pytest.mark.parametrize(
    "keys", [["hot", "hot", None, "key 7", "absent"], ["key 7"], []]
)
def test_anti_join_matches_native_left_anti_join(spark, rows, as_if_large, keys):
    keys_df = make_df(spark, [(key,) for key in keys], "key string")
    actual_df = anti_join(rows, Lookup.of(keys_df, "key"))
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        rows.join(keys_df, "key", "left_anti")
    )


@pytest.mark.parametrize("measured", [1, 3000, 10**9])
def test_anti_join_is_exact_for_any_bloom_filter_size(spark, as_if_large, measured):
    large_df = spark.range(300_000)
    keys_df = spark.range(0, 300_000, 100).selectExpr("int(id) AS id")
    unmatched_df = anti_join(
        large_df, Lookup(keys_df, ["id"], rows=measured, size=8 * measured)
    )
    assert (
        unmatched_df.count()
        == unmatched_df.filter("id % 100 > 0").distinct().count()
        == 297_000
    )


def test_anti_join_avoids_shuffling_most_unmatched_rows(spark, as_if_large):
    large_df = spark.range(300_000, numPartitions=3).withColumn(
        "read_by", spark_partition_id()
    )
    unmatched_df = anti_join(large_df, Lookup.of(spark.range(0, 300_000, 100), "id"))
    sizes = unmatched_df.groupBy("read_by", spark_partition_id()).count().collect()
    assert sum(sorted(row["count"] for row in sizes)[-3:]) > 296_000


def test_find_hot_keys_accepts_preaggregated_counts(rows, as_if_large):
    counts_df = rows.groupBy("key", "moment").agg(count("*").alias("rows"))
    keys_from_counts = find_hot_keys(counts_df, ["key"], "rows")
    keys_from_rows = find_hot_keys(rows, ["key"])
    assert collect_sorted_tuples(keys_from_counts.table) == collect_sorted_tuples(
        keys_from_rows.table
    )


@pytest.mark.parametrize("reach", [24, 100, 700])
def test_blockwise_lags_and_row_numbers_match_single_window(
    spark, rows, as_if_large, reach
):
    keyed_df = rows.filter("key IS NOT NULL")
    groups = OrderedGroups.of(keyed_df, ["key"], ["moment", "row_id"])
    actual = groups.with_lags(near=("value", 1), far=("value", reach)).with_position(
        "place"
    )

    window = Window.partitionBy("key").orderBy("moment", "row_id")
    window_functions = (lag("value"), lag("value", reach), F.row_number())
    expected_df = keyed_df.select(
        "row_id", *(function.over(window) for function in window_functions)
    )
    assert collect_sorted_tuples(
        actual.result(), "row_id", "near", "far", "place"
    ) == collect_sorted_tuples(expected_df)
    assert (
        groups.rows.groupBy(groups.partition).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 30
    )


def test_row_numbers_are_consecutive_across_partitions(spark, rows):
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = number_rows(rows.select("row_id"), ["row_id"], "number", start=1)
    assert get_max_partition_size(numbered_df) < NUM_ROWS / 4
    assert [row_number for _, row_number in collect_sorted_tuples(numbered_df)] == list(
        range(1, NUM_ROWS + 1)
    )
