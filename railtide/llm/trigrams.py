"""Integer encoding of word trigrams, and modified Kneser-Ney smoothing.

The formulas follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for
Language Modeling" (1998). Trigrams are stored in (middle, first, last) order, so that sorting
makes all entries needed for one probability contiguous.
"""

import string

import numpy as np
import pyarrow as pa

from railtide.llm.batches import (
    sizes_to_offsets,
    flatten_string_bytes,
    hash_strings,
    lookup_sorted,
    sizes_to_group_ids,
    places,
    run_bounds,
    splitmix64,
    split_words,
)
from railtide.llm.ngram_tables import Table

# Serves as the start-of-text token in a context, and as the end-of-text token when predicted.
BOUNDARY_ID = 0
MIDDLE, FIRST, LAST = 0, 1, -1
# Bit width of a shard-local word index.
WORD_BITS = 32

# Out-of-vocabulary words are scored by shape: the classes of their first byte, last byte and length.
_BYTE_CLASSES = (string.ascii_uppercase, string.digits, ".,;:", string.punctuation)
_LENGTH_CLASSES = (2, 4, 8, 16)
_CLASS_OF_BYTE = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ]
)
_SHAPE_DIMS = (len(_BYTE_CLASSES) + 1, len(_BYTE_CLASSES) + 1, len(_LENGTH_CLASSES) + 1)
NUM_SHAPES = int(np.prod(_SHAPE_DIMS))
_HASH_BITS = 56

# Default discounts for counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def compute_word_keys(words: pa.Array) -> np.ndarray:
    """Return a positive 64-bit key per word: its 1-based shape ID, followed by its hash."""
    data, offsets = flatten_string_bytes(words)
    data = np.append(data, np.uint8(0))
    first_class = _CLASS_OF_BYTE[data[offsets[:-1]]]
    last_class = _CLASS_OF_BYTE[data[offsets[1:] - 1]]
    length_class = np.searchsorted(_LENGTH_CLASSES, np.diff(offsets))
    shape_ids = 1 + np.ravel_multi_index(
        (first_class, last_class, length_class), _SHAPE_DIMS
    )
    return shape_ids << _HASH_BITS | (hash_strings(words) >> 64 - _HASH_BITS).view(
        np.int64
    )


def extract_shape_ids(keys: np.ndarray) -> np.ndarray:
    """Extract 0-based shape IDs from keys produced by ``compute_word_keys``."""
    return (keys >> _HASH_BITS) - 1


class Vocabulary:
    """Trusted vocabulary summary shared by all tasks: frequent words and word counts per shape.

    A ``frequent`` word is encoded by its rank instead of its key to save space. ``size`` counts
    all trusted words, the shapes, and the start-of-text and end-of-text tokens.
    """

    def __init__(self, frequent_keys: np.ndarray, words_by_shape: np.ndarray):
        self.frequent = frequent_keys
        self.words_by_shape = words_by_shape
        order = np.argsort(frequent_keys)
        self._keys = frequent_keys[order]
        self._ranks = 1 + order
        self.size = 2 + NUM_SHAPES + int(words_by_shape.sum())

    def trigrams(self, texts: pa.Array) -> Table:
        """Return one trigram per word and end-of-text token, with the index of its text."""
        words = split_words(texts)
        keys = compute_word_keys(words.distinct)
        keys = np.append(
            lookup_sorted(self._keys, self._ranks, keys, keys), BOUNDARY_ID
        )
        keys, key_indices = np.unique(keys, return_inverse=True)
        counts = words.counts
        offsets = sizes_to_offsets(counts + 3)
        padded = np.full(offsets[-1], BOUNDARY_ID, np.int32)
        padded[places(counts, offsets[:-1] + 2)] = key_indices[words.ids]
        starts = places(counts + 1, offsets[:-1])
        columns = np.stack([padded[starts + 1], padded[starts], padded[starts + 2]])
        return Table(keys, columns, sizes_to_group_ids(counts + 1))


class Sharding:
    """Hash-partition trigrams by middle word, salting frequent words with the first word.

    The word of rank r makes up at most 1/r of any text, so it is spread over that fraction of the
    shards. A context always maps to a single shard, where it has at most one entry per word.
    """

    def __init__(self, num_shards: int):
        self.shards = num_shards

    def home(self, table: Table) -> np.ndarray:
        """Return the unsalted shard ID of each row's leading word."""
        shard_ids = (splitmix64(table.words.view(np.uint64)) % self.shards).view(
            np.int64
        )
        return shard_ids[table.columns[MIDDLE]]

    def of_trigrams(self, table: Table) -> np.ndarray:
        first_words = table.words[table.columns[FIRST]]
        return (self.home(table) + first_words % self._spread(table)) % self.shards

    def users_of_bigrams(self, table: Table) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row index of ``table`` with every shard whose trigrams back off to that row."""
        fanout = self._spread(table)
        return (
            sizes_to_group_ids(fanout),
            places(fanout, self.home(table)) % self.shards,
        )

    def _spread(self, table: Table) -> np.ndarray:
        return -(-self.shards // np.maximum(table.words, 1))[table.columns[MIDDLE]]


def compute_counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Count the n-grams that occur exactly 1, 2, 3 and 4 times."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def estimate_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from ``compute_counts_of_counts`` output."""
    if np.all(frequencies > 0):
        counts = np.arange(1, 4)
        scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
        discounts = counts - (counts + 1) * scale * frequencies[1:] / frequencies[:-1]
        if np.all(discounts > 0):
            return np.array([0, *discounts])
    return np.array([0, *_FALLBACK_DISCOUNTS])


class NgramTable:
    """Lookup table for one n-gram order. Keys must be sorted and cover each context in full."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        starts = run_bounds(keys >> WORD_BITS)[:-1]
        self._keys = keys
        self._contexts = keys[starts] >> WORD_BITS
        self._discounts = discounts
        self._counts = _downcast_counts(counts)
        self._totals = _downcast_counts(np.add.reduceat(counts, starts))
        self._taken = np.add.reduceat(self._discount(self._counts), starts).astype(
            np.float32
        )

    def interpolate(
        self, keys: np.ndarray, lower_order: np.ndarray | float
    ) -> np.ndarray:
        """Return P(last word | context), backing off to ``lower_order`` for unseen contexts."""
        counts = lookup_sorted(self._keys, self._counts, keys, 0)
        backoff_mass = lookup_sorted(self._contexts, self._taken, keys >> WORD_BITS, 1)
        totals = lookup_sorted(self._contexts, self._totals, keys >> WORD_BITS, 1)
        return (counts - self._discount(counts) + backoff_mass * lower_order) / totals

    def _discount(self, counts: np.ndarray) -> np.ndarray:
        return self._discounts[np.minimum(counts, 3)]


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
