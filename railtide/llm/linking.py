"""Link similar shingle sets that share LSH buckets, without materialising all pairs in a bucket.

Each set is first verified against one leader, the most central set that it shares buckets with.
This takes linear work and merges most near duplicates, even in a very large cluster. Only sets
outside their bucket's largest component then query for candidates, in tiles of bounded size, where
parity bitmaps prune pairs that cannot match. Each set's nearest candidates are verified first, and
the search repeats with a larger quota until none remain, so no link is missed.

A bucket can also be oversized because many texts share a passage without being near duplicates.
Their exclusive shingles rule out a match, so they are pruned from the bucket before tiling.

The input has one row per set: ``node, buckets, largest_bucket, size, parity, text``. The more
central a set is, the smaller its ``node``.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    mode,
    nullif,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from railtide.llm.arrays import indices
from railtide.llm.batches import (
    sizes_to_offsets,
    flatten_string_bytes,
    map_slices,
    sizes_to_group_ids,
)
from railtide.llm.components import connected_components
from railtide.llm.documents import join_aggregates
from railtide.llm.sketching import PARITY_BITS, SimilarityConfig, build_shingle_sets
from railtide.sources.workspace import stage

_QUOTA_GROWTH_FACTOR = 16
_QUERY_BATCH_SIZE = 32


def link_sets(
    nodes: DataFrame,
    similarity: SimilarityConfig,
    tile_side: int = 2048,
    quota: int = 32,
) -> DataFrame:
    """Return ``node, partner`` for each non-root set, where ``partner`` is its component's root.

    The root is the smallest node. ``tile_side`` and ``quota`` affect performance, not the result.
    """
    assignments = stage(
        _assign_leaders_and_buckets(nodes, similarity, crowded=tile_side // 8)
    )
    candidate_nodes = assignments.drop("partner")
    components = stage(
        _verify_pairs(assignments.select("node", "partner"), nodes, similarity)
    )
    while True:
        candidate_pairs = stage(
            _generate_candidate_pairs(
                _tiles(candidate_nodes, components, tile_side), similarity, quota
            )
        )
        components = connected_components(
            components.union(_verify_pairs(candidate_pairs, nodes, similarity))
        )
        if candidate_pairs.filter(col("rank") == quota).isEmpty():
            return components
        quota *= _QUOTA_GROWTH_FACTOR


def _assign_leaders_and_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, crowded: int
) -> DataFrame:
    """Return each set with its leader as ``partner`` and the ``buckets`` where it may have a match.

    The leader is the other set that is most often the most central member of its buckets. A set is
    pruned from a bucket of more than ``crowded`` sets if exclusive shingles alone put it below the
    similarity threshold, even against the best-case member of that bucket.
    """
    exclusive_counts = _count_exclusive_shingles(
        nodes.filter(col("largest_bucket") > crowded), similarity.width
    )
    slack = similarity.room(col("size"), zeroifnull("private")).alias("room")
    members = nodes.join(stage(exclusive_counts), "node", "left").select(
        "node", slack, explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("centre"),
        count("*").alias("sets"),
        F.max("room").alias("most_room"),
    )
    may_match = (col("sets") <= crowded) | (col("room") + col("most_room") >= 0)
    return (
        join_aggregates(members, bucket_stats, "bucket")
        .groupBy("node")
        .agg(
            mode(nullif("centre", "node"), deterministic=True).alias("partner"),
            collect_list(when(may_match, col("bucket"))).alias("buckets"),
        )
        .join(nodes.select("node", "size", "parity"), "node")
    )


def _count_exclusive_shingles(nodes: DataFrame, width: int) -> DataFrame:
    """Count each set's shingles that occur in no other set in ``nodes``."""

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(batch["text"], width)
        return {
            "node": batch["node"].take(sizes_to_group_ids(sets.sizes)),
            "shingle": sets.hashes.view("i8"),
        }

    return (
        map_slices(
            nodes.select("node", "text"), explode_shingles, "node long, shingle long"
        )
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""

    def verify_batch(batch: pa.RecordBatch) -> list[dict]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        return [
            pair
            for pair in batch.to_pylist()
            if similarity.links(
                get_shingles(pair["text"]), get_shingles(pair["partner_text"])
            )
        ]

    texts = nodes.select("node", "text")
    with_texts = pairs.join(texts, "node").join(
        texts.toDF("partner", "partner_text"), "partner"
    )
    return map_slices(with_texts, verify_batch, "node long, partner long")


def _tiles(nodes: DataFrame, classes: DataFrame, side: int) -> DataFrame:
    """Split buckets that still span several components into tiles and return each tile's members.

    Each bucket forms a grid. Query sets, those outside its largest component, are hash-partitioned
    into rows and all its sets into columns, so each query-candidate pair falls in exactly one tile.
    """
    members = nodes.join(classes, "node", "left").select(
        "node",
        "size",
        "parity",
        coalesce("partner", "node").alias("label"),
        explode("buckets").alias("bucket"),
    )
    grids = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label")).alias("largest"),
            F.sum("count").alias("sets"),
        )
        .filter("sets > largest.count")
        .select(
            "bucket",
            col("largest.label").alias("main_label"),
            ceil(expr("sets - largest.count") / side).alias("rows"),
            ceil(col("sets") / side).alias("columns"),
        )
    )
    n_rows = col("rows")
    n_columns = col("columns")
    tile = col("tile")
    row = pmod(xxhash64("node"), n_rows)
    column = pmod(xxhash64("node"), n_columns)
    is_query = col("label") != col("main_label")
    row_tiles = transform(
        indices(when(is_query, n_columns)), lambda i: row * n_columns + i
    )
    column_tiles = transform(indices(n_rows), lambda i: i * n_columns + column)
    member = struct(
        *("node", "label", "size", "parity"),
        (is_query & (tile - tile % n_columns == row * n_columns)).alias("seeks"),
        (tile % n_columns == column).alias("offers"),
    )
    return (
        join_aggregates(members, grids, "bucket")
        .withColumn("tile", explode(array_union(row_tiles, column_tiles)))
        .groupBy("bucket", "tile")
        .agg(collect_list(member).alias("members"))
        .select("members")
    )


def _generate_candidate_pairs(
    tiles: DataFrame, similarity: SimilarityConfig, quota: int
) -> DataFrame:
    """Return ``node, partner, rank`` for each query's nearest candidates in other components."""

    def screen_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if candidates := list(
                _screen_candidates(batch["members"], similarity, quota)
            ):
                yield pa.record_batch(
                    [*np.hstack(candidates)], names=["node", "partner", "difference"]
                )

    rank_window = Window.partitionBy("node").orderBy("difference", "partner")
    return (
        tiles.mapInArrow(screen_batches, "node long, partner long, difference long")
        # Deduplicate, since a pair is emitted once per shared bucket.
        .distinct()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= quota)
        .select("node", "partner", "rank")
    )


def _screen_candidates(
    tiles: pa.ListArray, similarity: SimilarityConfig, quota: int
) -> Iterator[np.ndarray]:
    """Yield queries, candidates and a lower bound on their symmetric difference, tile by tile."""
    members = tiles.flatten()
    node, label, size, is_query, is_candidate = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "label", "size", "seeks", "offers")
    )
    parity = (
        flatten_string_bytes(members.field("parity"))[0]
        .view(np.uint64)
        .reshape(-1, PARITY_BITS // 64)
    )
    for start, stop in pairwise(sizes_to_offsets(tiles.value_lengths().to_numpy())):
        all_queries = start + np.flatnonzero(is_query[start:stop])
        candidates = start + np.flatnonzero(is_candidate[start:stop])
        for offset in range(0, len(all_queries), _QUERY_BATCH_SIZE):
            queries = all_queries[offset : offset + _QUERY_BATCH_SIZE, None]
            hamming_distance = np.bitwise_count(
                parity[queries] ^ parity[candidates]
            ).sum(2, dtype=np.int64)
            min_difference = np.maximum(
                hamming_distance, np.abs(size[queries] - size[candidates])
            )
            may_match = (
                similarity.room(size[queries] + size[candidates], min_difference) >= 0
            )
            may_match &= label[queries] != label[candidates]
            for i in np.flatnonzero(may_match.any(axis=1)):
                nearest = np.flatnonzero(may_match[i])
                nearest = nearest[
                    np.lexsort((node[candidates[nearest]], min_difference[i, nearest]))[
                        :quota
                    ]
                ]
                query_nodes = node[queries[i]].repeat(len(nearest))
                yield np.stack(
                    [query_nodes, node[candidates[nearest]], min_difference[i, nearest]]
                )
