"""Near-duplicate detection: similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are collapsed into one node before any comparison, and texts
are reprocessed only for nodes that share a bucket with another node.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    shiftleft,
)

from railtide.llm.batches import sizes_to_offsets, map_slices
from railtide.llm.documents import (
    join_aggregates,
    filter_kept_rows,
    row_key,
    select_texts,
)
from railtide.llm.linking import link_sets
from railtide.llm.sketching import (
    SimilarityConfig,
    band_keys,
    parity_bitmaps,
    build_shingle_sets,
)
from railtide.operators.lookup import Lookup
from railtide.operators.membership import bloom_prefilter
from railtide.sources.workspace import stage

# A set id uses 33 bits for the row index and 21 for the partition id (two million partitions).
_SET_ID_BITS = 54
_CENTRALITY_STEPS = 10


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    **link_options: int
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Words are separated by ASCII whitespace, and ASCII case is ignored. Returns one row per input
    row: ``doc_id, n_shingles, component_id, kept, text_hash``, where ``component_id`` is the
    cluster's smallest id and that document is ``kept``. Passes ``link_options`` to ``link_sets``.

    A text that is null or has no words has no shingles, matches nothing and is kept. Duplicate
    rows get identical results, and rows that share only an id are separate documents. A row with
    a null id is kept only if all ids in its cluster are null. Empty input gives empty output.
    """
    texts = select_texts(docs)
    sketches = stage(_compute_sketches(texts, similarity))
    sets = stage(_deduplicate_shingle_sets(sketches))
    nodes = stage(_join_texts(_find_candidate_nodes(sets), texts, similarity))
    links = link_sets(nodes, similarity, **link_options)
    members = nodes.join(links, "node", "left").withColumn(
        "root", coalesce("partner", "node")
    )
    min_ids = members.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked_ids = join_aggregates(members, min_ids, "root").select("number", "linked_id")
    ids_by_set = sets.join(linked_ids, "number", "left").select(
        "set_key", "linked_id", "first_id"
    )
    component_id = coalesce("linked_id", "first_id", "doc_id")
    return sketches.join(ids_by_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated and with all their columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, similarity), once=True)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(batch["text"], similarity.width)
        hashes_by_set = np.split(sets.hashes, sizes_to_offsets(sets.sizes)[1:-1])
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": sets.sizes,
            "set_key": [sha256(hashes).digest()[:16] for hashes in hashes_by_set],
            "buckets": list(band_keys(sets, similarity)),
        }

    schema = "doc_id long, text_hash long, n_shingles long, set_key binary, buckets array<long>"
    return map_slices(texts, sketch_batch, schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set. ``number`` is an arbitrary id, stable once materialised."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(row_key()).alias("key"),
            any_value("buckets").alias("buckets"),
        )
        .withColumn("number", monotonically_increasing_id())
    )


def _find_candidate_nodes(sets: DataFrame) -> DataFrame:
    """Return the sets that share buckets, with those buckets and a ``node`` id.

    Centrality grows with the total size of a set's buckets, and more central sets get smaller ids.
    Edges to leaders then already point in the direction that connected components converges in.
    """
    members = sets.select("number", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    centrality = floor(log2(F.sum("count")) * _CENTRALITY_STEPS)
    return (
        join_aggregates(members, shared_buckets, "bucket")
        .groupBy("number")
        .agg(
            (col("number") - shiftleft(centrality, _SET_ID_BITS)).alias("node"),
            collect_list("bucket").alias("buckets"),
            F.max("count").alias("largest_bucket"),
        )
        .join(sets.select("number", "key", "first_id"), "number")
    )


def _join_texts(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join one text to each node. A Bloom filter drops unneeded texts before the shuffle."""

    def add_size_and_parity(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(batch["text"], similarity.width)
        input_columns = dict(zip(batch.column_names, batch.columns))
        return {
            **input_columns,
            "size": sets.sizes,
            "parity": list(map(bytes, parity_bitmaps(sets))),
        }

    node_lookup = Lookup.of(nodes, "key")
    candidates = bloom_prefilter(
        texts.select(row_key().alias("key"), "text"), node_lookup
    )
    with_texts = node_lookup.table.join(candidates.hint("merge"), "key")
    schema = """node long, number long, first_id long, buckets array<long>, largest_bucket long,
        text string, size long, parity binary"""
    return map_slices(
        with_texts.dropDuplicates(["key"]).drop("key"), add_size_and_parity, schema
    )
