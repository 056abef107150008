"""An interpolated modified Kneser-Ney trigram model with counts sharded across the cluster.

Scoring is a distributed join. Each document's trigrams are shuffled to the shards that hold their
counts, and the partial log probabilities are aggregated by originating document slice. Texts are
never shuffled. Unigram counts are also sharded, so the number of distinct words is unbounded.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegerType

from railtide.llm import trigrams
from railtide.llm.batches import (
    sizes_to_offsets,
    lookup_sorted,
    map_batches,
    map_slices,
    sizes_to_group_ids,
    run_bounds,
    slice_batches,
    split_words,
)
from railtide.llm.documents import join_aggregates, get_shuffle_partitions, select_texts
from railtide.llm.ngram_tables import (
    TABLE_SCHEMA,
    Table,
    sum_tables,
    table_of,
    build_unigram_table,
    unpack_words,
)
from railtide.llm.packets import (
    PACKET_SCHEMA,
    group_indices_by_shard,
    counted,
    map_packets,
    merge_packets,
    pack,
)
from railtide.llm.trigrams import (
    BOUNDARY_ID,
    FIRST,
    LAST,
    MIDDLE,
    NUM_SHAPES,
    WORD_BITS,
    NgramTable,
    Sharding,
    Vocabulary,
)
from railtide.sources.literals import literal_array
from railtide.sources.workspace import releasing_shuffles, stage

# Assumed number of unseen words that share the probability mass of each word shape.
WORDS_PER_SHAPE = 1 << 16

# Sum log probabilities in fixed point so the result does not depend on arrival order.
_FIXED_POINT_SCALE = 1 << 16
# Requests sort after the n-gram tables of orders 1 to 3.
_REQUEST_ORDER = 4
_ROUTING_SCHEMA = "slice long, roster binary"


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney model with sharded count tables.

    ``tables`` has one packet per shard and ``order``: raw counts for trigrams, and continuation
    counts (distinct preceding words) for bigrams and unigrams. ``unigram_sums`` holds the total
    unigram continuation count and total discount. ``loads`` is each shard's fraction of the text.
    """

    vocabulary: Vocabulary
    sharding: Sharding
    unigram_sums: np.ndarray
    discounts: dict[int, np.ndarray]
    loads: np.ndarray
    tables: DataFrame


def fit_kneser_ney(
    train_docs: DataFrame, vocabulary_size: int = 16_000, shard_bytes: int = 20 << 20
) -> KneserNeyModel:
    """Fit the model on all trigrams in ``train_docs``, with one shard per ``shard_bytes`` of text.

    Words are split on ASCII whitespace, preserving case and punctuation. None is replaced by an
    unknown token. The ``vocabulary_size`` most frequent words are broadcast and assigned short
    keys, which reduces packet size without affecting scores. Empty input gives a uniform model.
    """
    if vocabulary_size < 1:
        raise ValueError("vocabulary_size must be at least 1")
    texts = select_texts(train_docs).select("text")
    num_shards = (
        1 + (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // shard_bytes
    )
    vocabulary = _build_vocabulary(texts, vocabulary_size, num_shards)
    partitioner = Sharding(num_shards)

    def count_trigrams(batch: pa.RecordBatch) -> list[dict]:
        table = vocabulary.trigrams(batch["text"]).counted(MIDDLE, FIRST, LAST)
        return table.dealt(partitioner.of_trigrams(table))

    def compute_continuation_counts(
        higher_order: DataFrame, *columns: int
    ) -> DataFrame:
        def count(packets: Iterator[dict]) -> Iterator[list[dict]]:
            for packet in packets:
                table = table_of(packet).counted(*columns)
                yield table.dealt(partitioner.home(table))

        return stage(
            sum_tables(map_packets(higher_order, count, TABLE_SCHEMA), num_shards)
        )

    def replicate_bigrams(packets: Iterator[dict]) -> Iterator[list[dict]]:
        for table in map(table_of, packets):
            entries, target_shards = partitioner.users_of_bigrams(table)
            for shard, indices in group_indices_by_shard(target_shards):
                yield [table.take(entries[indices]).packet(shard)]

    trigram_df = stage(
        sum_tables(map_slices(texts, count_trigrams, TABLE_SCHEMA), num_shards)
    )
    bigram_df = compute_continuation_counts(trigram_df, MIDDLE, LAST)
    unigram_df = compute_continuation_counts(bigram_df, LAST)
    colocated_bigrams = stage(
        sum_tables(map_packets(bigram_df, replicate_bigrams, TABLE_SCHEMA), num_shards)
    )
    totals, frequencies = _summarise_counts(
        _build_tables_by_order(unigram_df, bigram_df, trigram_df), num_shards
    )
    discounts = {
        order: trigrams.estimate_discounts(counts)
        for order, counts in frequencies.items()
    }
    n1, n2 = frequencies[1][:2]
    # The end-of-text token is counted in addition to the words.
    total_discount = discounts[1][1:] @ [
        n1,
        n2,
        vocabulary.words_by_shape.sum() + 1 - n1 - n2,
    ]
    return KneserNeyModel(
        vocabulary,
        partitioner,
        np.array([totals[1].sum(), total_discount]) if totals[1].any() else np.ones(2),
        discounts,
        totals[3] / max(totals[3].sum(), 1),
        _build_tables_by_order(
            _unigrams_by_shard(colocated_bigrams, unigram_df, partitioner),
            colocated_bigrams,
            trigram_df,
        ),
    )


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    *extra_columns: Column,
    task_bytes: int = 48 << 20,
    num_passes: int = 3,
) -> DataFrame:
    """Return ``doc_id, text_hash, n_words, perplexity`` and ``extra_columns`` for each input row.

    Perplexity covers every word plus the end-of-text token, so it is also defined for empty text.
    Shards are replicated in proportion to their load, targeting ``task_bytes`` of text per task.
    Trigrams are larger than their source text, so they are shuffled in ``num_passes`` passes, each
    of which releases its shuffle data before the next begins.
    """
    texts = select_texts(docs, *extra_columns).withColumn(
        "row", xxhash64("doc_id", "text_hash")
    )
    metadata = stage(texts.withColumn("bytes", octet_length("text")).drop("text"))
    target_tasks = (
        (metadata.agg(F.sum("bytes")).first()[0] or 0) / task_bytes / num_passes
    )
    task_offsets = sizes_to_offsets(
        np.maximum(np.rint(model.loads * target_tasks), 1).astype(int)
    )
    offsets = literal_array(task_offsets.tolist(), IntegerType())
    shard = col("shard")
    replica_tasks = explode(sequence(offsets[shard], offsets[shard + 1] - 1))

    def score_pass(pass_id: int) -> DataFrame:
        pass_texts = texts.filter(pmod("row", lit(num_passes)) == pass_id).select(
            "row", "text"
        )
        joined = (
            _build_score_requests(
                pass_texts, model.vocabulary, model.sharding, task_offsets
            )
            .unionByName(
                model.tables.withColumn("task", replica_tasks), allowMissingColumns=True
            )
            .repartitionById(int(task_offsets[-1]), "task")
            .sortWithinPartitions("order")
        )
        return stage(_aggregate_scores(_score_requests(joined, model)))

    with releasing_shuffles(docs.sparkSession):
        scores = reduce(DataFrame.union, map(score_pass, range(num_passes))).distinct()
    return join_aggregates(metadata, scores, "row").drop("row", "bytes")


def _build_vocabulary(texts: DataFrame, size: int, num_shards: int) -> Vocabulary:
    def count_words(batch: pa.RecordBatch) -> list[dict]:
        words = split_words(batch["text"])
        return counted(
            trigrams.compute_word_keys(words.distinct)[words.ids],
            lambda keys: keys % num_shards,
        )

    def summarise(packets: Iterator[dict]) -> Iterator[list[dict]]:
        for _, keys, counts in merge_packets(packets):
            top_indices = np.argsort(-counts, kind="stable")[:size]
            shapes = np.bincount(trigrams.extract_shape_ids(keys), minlength=NUM_SHAPES)
            yield [
                {
                    "word": keys[top_indices],
                    "count": counts[top_indices],
                    "shapes": shapes,
                }
            ]

    counts = map_slices(texts, count_words, PACKET_SCHEMA).repartitionById(
        num_shards, "shard"
    )
    schema = "word array<long>, count array<long>, shapes array<long>"
    summaries = stage(map_packets(counts, summarise, schema))
    candidates = summaries.select(inline(arrays_zip("word", "count")))
    top_words = stage(candidates.orderBy(desc("count"), "word").limit(size)).collect()
    top_words.sort(key=lambda row: (-row["count"], row.word))
    shape_counts = np.zeros(NUM_SHAPES, np.int64)
    for shape, n in (
        summaries.select(posexplode("shapes")).groupBy("pos").sum("col").collect()
    ):
        shape_counts[shape] = n
    return Vocabulary(np.array([row.word for row in top_words], np.int64), shape_counts)


def _build_tables_by_order(*tables: DataFrame) -> DataFrame:
    unigram_df, bigram_df, trigram_df = (
        df.withColumn("order", lit(n)) for n, df in enumerate(tables, 1)
    )
    return unigram_df.union(bigram_df).union(trigram_df)


def _summarise_counts(tables: DataFrame, num_shards: int) -> tuple[dict, dict]:
    """Return per-shard count totals and global counts of counts for each n-gram order."""

    def summarise(packets: Iterator[dict]) -> Iterator[list[dict]]:
        for packet in packets:
            counts = table_of(packet).values
            yield [
                {
                    **packet,
                    "total": counts.sum(),
                    "rare": trigrams.compute_counts_of_counts(counts),
                }
            ]

    totals, frequencies = (
        {order: np.zeros(n) for order in (1, 2, 3)} for n in (num_shards, 4)
    )
    schema = "order int, shard int, total long, rare array<long>"
    for row in map_packets(tables, summarise, schema).collect():
        totals[row.order][row.shard] = row.total
        frequencies[row.order] += row.rare
    return totals, frequencies


def _unigrams_by_shard(
    bigram_df: DataFrame, unigram_df: DataFrame, partitioner: Sharding
) -> DataFrame:
    """Look up the unigram counts for all words in each shard of ``bigram_df``."""

    def build_requests(packets: Iterator[dict]) -> Iterator[list[dict]]:
        for packet in packets:
            words = unpack_words(packet)
            request = build_unigram_table(words, np.full(len(words), packet["shard"]))
            yield request.dealt(partitioner.home(request))

    def lookup_counts(packets: Iterator[dict]) -> Iterator[list[dict]]:
        tables = map(table_of, packets)
        unigrams = next(tables, None)
        for request in tables:
            counts = lookup_sorted(unigrams.words, unigrams.values, request.words, 0)
            yield [request._replace(values=counts).packet(int(request.values[0]))]

    joined = (
        unigram_df.withColumn("order", lit(1))
        .union(
            map_packets(bigram_df, build_requests, TABLE_SCHEMA).withColumn(
                "order", lit(_REQUEST_ORDER)
            )
        )
        .repartitionById(partitioner.shards, "shard")
        .sortWithinPartitions("order")
    )
    return stage(
        sum_tables(map_packets(joined, lookup_counts, TABLE_SCHEMA), partitioner.shards)
    )


def _build_score_requests(
    texts: DataFrame,
    vocabulary: Vocabulary,
    partitioner: Sharding,
    task_offsets: np.ndarray,
) -> DataFrame:
    """Build packets of trigrams to score, each trigram tagged with its row index in its ``slice``.

    A slice's first packet also includes ``roster``, the row keys and trigram counts of its
    documents. Rows are sorted so that a retried task produces the same slices.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
        partition_id = TaskContext.get().partitionId()
        tasks = task_offsets[:-1] + partition_id % np.diff(task_offsets)
        for slice_id, batch in enumerate(slice_batches(batches), partition_id << 32):
            table = vocabulary.trigrams(batch["text"]).sorted()
            packets = [
                {
                    **packet,
                    "order": _REQUEST_ORDER,
                    "task": tasks[packet["shard"]],
                    "slice": slice_id,
                }
                for packet in table.dealt(partitioner.of_trigrams(table))
            ]
            slice_metadata = np.stack(
                [batch["row"].to_numpy(), np.bincount(table.values)]
            )
            packets[0]["roster"] = slice_metadata.tobytes()
            yield packets

    schema = f"{TABLE_SCHEMA}, {_ROUTING_SCHEMA}, order int, task int"
    return map_batches(texts.sortWithinPartitions("row"), build_requests, schema)


class _ModelShard:
    """A single model shard. Words and contexts are identified by shard-local indices."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        unigram_sums: np.ndarray,
        discounts: dict[int, np.ndarray],
    ):
        self._discounts, self._levels = discounts, {}
        self._words = self._counts = self._contexts = np.zeros(0, np.int64)
        self._total, total_discount = unigram_sums
        # Every token except start-of-text can be predicted.
        self._evenly = total_discount / (vocabulary.size - 1)
        shape_counts = vocabulary.words_by_shape + 1
        self._shape_weights = shape_counts / shape_counts.mean() / WORDS_PER_SHAPE

    def add(self, order: int, table: Table) -> None:
        """Load an n-gram table. Tables must be added in ascending ``order``."""
        if order == 1:
            self._words, self._counts = table.words, table.values
            return
        word_indices = _find_key_indices(self._words, table.words)
        contexts = word_indices[table.columns[MIDDLE]]
        if order == 3:
            contexts = contexts << WORD_BITS | table.columns[FIRST]
            bounds = run_bounds(contexts)
            self._first_words, self._contexts = table.words, contexts[bounds[:-1]]
            contexts = sizes_to_group_ids(np.diff(bounds))
        contexts <<= WORD_BITS
        keys = np.bitwise_or(contexts, word_indices[table.columns[LAST]], out=contexts)
        self._levels[order] = NgramTable(keys, table.values, self._discounts[order])

    def surprise(self, request: Table) -> np.ndarray:
        """Return each trigram's fixed-point contribution to its text's negative log probability.

        The shard only has a last word's unigram count if that word has followed one of the shard's
        middle words. Otherwise the unigram probability is just a multiplicative factor. It is
        therefore always divided out here and applied in the trigram where the word is in the
        middle. The end-of-text factor is applied at the start of the text.
        """
        middle, first, last = request.columns
        word_indices = _find_key_indices(self._words, request.words)
        unigram_probs = self._unigrams(request.words)
        probs = unigram_probs[last]
        for order, ngram_table in self._levels.items():
            contexts = word_indices[middle]
            if order == 3:
                first_indices = _find_key_indices(self._first_words, request.words)[
                    first
                ]
                contexts = _find_key_indices(
                    self._contexts, contexts << WORD_BITS | first_indices
                )
            probs = ngram_table.interpolate(
                contexts << WORD_BITS | word_indices[last], probs
            )
        unigram_log_probs = np.rint(np.log(unigram_probs) * _FIXED_POINT_SCALE)
        return (
            -np.rint(np.log(probs / unigram_probs[last]) * _FIXED_POINT_SCALE)
            - unigram_log_probs[middle]
        )

    def _unigrams(self, words: np.ndarray) -> np.ndarray:
        """Return each word's unigram probability, based on its continuation count."""
        counts = lookup_sorted(self._words, self._counts, words, 0)
        smoothed_counts = (
            counts - self._discounts[1][np.minimum(counts, 3)] + self._evenly
        )
        unseen = (counts == 0) & (words != BOUNDARY_ID)
        smoothed_counts[unseen] *= self._shape_weights[
            trigrams.extract_shape_ids(words[unseen])
        ]
        return smoothed_counts / self._total


def _find_key_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the indices of ``query_keys`` in sorted ``keys``, or ``len(keys)`` where missing."""
    indices = np.searchsorted(keys, query_keys)
    if len(keys):
        indices[keys.take(indices, mode="clip") != query_keys] = len(keys)
    return indices


def _score_requests(joined: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return a packet of per-document negative log probabilities for each request.

    Model tables must precede requests within each partition.
    """
    model_params = model.vocabulary, model.unigram_sums, model.discounts

    def score_partition(packets: Iterator[dict]) -> Iterator[list[dict]]:
        shard = _ModelShard(*model_params)
        for packet in packets:
            if packet["order"] != _REQUEST_ORDER:
                shard.add(packet["order"], table_of(packet))
                continue
            request = table_of(packet)
            doc_indices = np.flatnonzero(np.bincount(request.values))
            sums = np.bincount(request.values, shard.surprise(request))[
                doc_indices
            ].astype(np.int64)
            yield [{**packet, **pack(packet["shard"], doc_indices, sums)}]

    return map_packets(joined, score_partition, f"{PACKET_SCHEMA}, {_ROUTING_SCHEMA}")


def _aggregate_scores(partial_scores: DataFrame) -> DataFrame:
    """Aggregate the partial scores from all shards into ``row, n_words, perplexity``."""

    def aggregate_slices(packets: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(packets, itemgetter("slice")):
            slice_packets = list(group)
            slice_metadata = next(
                packet["roster"] for packet in slice_packets if packet["roster"]
            )
            row_keys, token_counts = np.frombuffer(slice_metadata, np.int64).reshape(
                2, -1
            )
            ((_, _, neg_log_probs),) = merge_packets(slice_packets)
            perplexity = np.exp(neg_log_probs / token_counts / _FIXED_POINT_SCALE)
            yield {
                "row": row_keys,
                "n_words": token_counts - 1,
                "perplexity": perplexity,
            }

    partitioned = partial_scores.repartition(
        get_shuffle_partitions(partial_scores.sparkSession), "slice"
    )
    schema = "row long, n_words long, perplexity double"
    return map_packets(
        partitioned.sortWithinPartitions("slice"), aggregate_slices, schema
    )
