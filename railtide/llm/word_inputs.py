"""Input features for the toxicity network: sliding windows of words, each with two embeddings.

One embeds the word itself. The other is the sum of its character n-gram embeddings, which
generalises to inflections and misspellings unseen in training. Every feature has an embedding. Most
share rows through feature hashing, while those strongly associated with the label get dedicated
rows, so that hash collisions cannot give a harmless word the embedding of an insult.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railtide.llm.batches import (
    WordBatch,
    flatten_string_bytes,
    hash_strings,
    lookup_sorted,
    sizes_to_group_ids,
    places,
    split_words,
)

FEATURE_KINDS = ("word", "characters")

SHARED_EMBEDDING_ROWS = 1 << 16

_BUCKET_BITS = 22
_NGRAM_BYTE_LENGTHS = (4, 6, 8)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# G-test critical value: 1 in 2,000 features independent of the label reaches this by chance.
_MIN_G_STATISTIC = 12.1


class Windows(NamedTuple):
    """Word windows, each with a text index, a start offset into the batch's words and a length."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def pick(self, indices: np.ndarray | slice) -> "Windows":
        return Windows(*(column[indices] for column in self))


def tokenize_words(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase words, stripping leading and trailing punctuation."""
    words = split_words(texts)
    normalised = pc.ascii_trim(
        pc.utf8_lower(words.distinct), string.punctuation
    ).dictionary_encode()
    return WordBatch(
        normalised.dictionary, normalised.indices.to_numpy()[words.ids], words.bounds
    )


def build_sliding_windows(words: WordBatch, width: int, stride: int) -> Windows:
    """Build sliding windows that cover every word.

    The last window of a text is aligned to its end. An empty text gets one empty window.
    """
    counts = words.counts
    last_start = np.maximum(counts - width, 0)
    window_counts = 1 + -(-last_start // stride)
    text_ids = sizes_to_group_ids(window_counts)
    starts = words.bounds[text_ids] + np.minimum(
        places(window_counts) * stride, last_start[text_ids]
    )
    return Windows(text_ids, starts, np.minimum(counts, width)[text_ids])


def features(words: pa.Array, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of 64-bit feature keys, with the index of the word each key came from."""
    if kind == "word":
        yield hash_strings(words), np.arange(len(words))
        return
    delimited = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    data, offsets = flatten_string_bytes(delimited)
    word_ids = sizes_to_group_ids(np.diff(offsets))
    remaining_bytes = offsets[1:][word_ids] - np.arange(len(data))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    for size in _NGRAM_BYTE_LENGTHS:
        in_bounds = remaining_bytes >= size
        ngrams = byte_windows[in_bounds] & np.uint64(256**size - 1)
        yield (ngrams ^ ngrams >> 29) * _HASH_MULTIPLIER, word_ids[in_bounds]


def select_features(
    words: WordBatch, labels: np.ndarray, kind: str, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``most`` features to receive dedicated embedding rows.

    Returns their sorted keys and the log ratio of their rates in toxic and non-toxic texts.
    Features are ranked by association with the label, using the likelihood-ratio (G) statistic.
    To bound memory, the first pass counts by hash bucket; only keys in candidate buckets are then
    counted individually.
    """

    def iter_keys_by_text() -> Iterator[np.ndarray]:
        for word_ids in np.split(words.ids, words.bounds[1:-1]):
            groups = features(words.distinct.take(np.unique(word_ids)), kind)
            yield np.concatenate([keys for keys, _ in groups])

    class_counts = np.bincount(labels, minlength=2)[:, None]
    bucket_counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for label, keys in zip(labels, iter_keys_by_text()):
        bucket_counts[label, _get_bucket_ids(keys)] += 1
    is_candidate = bucket_counts[0] + bucket_counts[1] > 1
    is_candidate[is_candidate] = (
        _compute_g_statistic(bucket_counts[:, is_candidate], class_counts)
        > _MIN_G_STATISTIC
    )

    candidate_keys = [
        np.unique(keys[is_candidate[_get_bucket_ids(keys)]])
        for keys in iter_keys_by_text()
    ]
    keys, key_indices = np.unique(np.concatenate(candidate_keys), return_inverse=True)
    doc_freqs = np.zeros((2, len(keys)), np.int32)
    np.add.at(
        doc_freqs, (np.repeat(labels, list(map(len, candidate_keys))), key_indices), 1
    )
    statistic = _compute_g_statistic(doc_freqs, class_counts)
    rates = (doc_freqs + class_counts / class_counts.sum()) / class_counts
    selected = np.argsort(-statistic, kind="stable")[:most]
    selected = np.sort(selected[statistic[selected] > _MIN_G_STATISTIC])
    return keys[selected], np.log(rates[1] / rates[0])[selected]


def _get_bucket_ids(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _compute_g_statistic(doc_freqs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Return twice the log-likelihood ratio of per-label feature rates to a single pooled rate."""
    return 2 * (
        _fit(doc_freqs, class_counts).sum(axis=0)
        - _fit(doc_freqs.sum(axis=0), class_counts.sum())
    )


def _fit(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the maximum Bernoulli log-likelihood of ``successes`` out of ``trials``."""
    return sum(
        n * np.log(np.maximum(n, 1) / trials) for n in (successes, trials - successes)
    )


class FeatureIndex:
    """Index over sorted feature keys. A bucket prefilter rejects most misses without a search."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._rows = np.arange(len(keys))
        self._occupied = np.zeros(1 << _BUCKET_BITS, bool)
        self._occupied[_get_bucket_ids(keys)] = True

    def rows(self, query_keys: np.ndarray) -> np.ndarray:
        """Return each feature's embedding row index. Shared rows follow the dedicated rows."""
        buckets = _get_bucket_ids(query_keys)
        rows = len(self._keys) + (buckets & SHARED_EMBEDDING_ROWS - 1)
        is_candidate = self._occupied[buckets]
        rows[is_candidate] = lookup_sorted(
            self._keys, self._rows, query_keys[is_candidate], rows[is_candidate]
        )
        return rows


class EmbeddingBags:
    """Mapping from each word to the embedding rows that are summed to form its input vector."""

    def __init__(self, words: pa.Array, kind: str, index: FeatureIndex):
        keys, self._users = map(np.concatenate, zip(*features(words, kind)))
        self._words = len(words)
        self._rows = index.rows(keys)

    def vectors(self, table: np.ndarray) -> np.ndarray:
        return scatter_add_rows(
            self._users, table.take(self._rows, axis=0), self._words
        )

    def gradient(self, vector_grads: np.ndarray, num_rows: int) -> np.ndarray:
        return scatter_add_rows(self._rows, vector_grads[self._users], num_rows)


def scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``rows`` into a matrix of ``num_rows`` rows, at the given destination ``indices``."""
    sums = [np.bincount(indices, column, num_rows) for column in rows.T]
    return np.stack(sums, axis=1).astype(np.float32)
