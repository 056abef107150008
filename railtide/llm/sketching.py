"""Shingle sets and their signatures: similarity sketches, LSH band keys and parity bitmaps.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from railtide.llm.batches import (
    sizes_to_offsets,
    hash_strings,
    sizes_to_group_ids,
    places,
    splitmix64,
    split_words,
    segment_sums,
)

PARITY_BITS = 2048
EMPTY_BIN = np.uint64(2**64 - 1)

_VALUE_BITS = 48
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. Two texts match if their sets of ``width``-word shingles
    have a Jaccard similarity of at least ``threshold``.

    The number of LSH bands, each of ``band_rows`` coordinates, is chosen so that a pair exactly at
    the threshold is missed with probability ``miss_rate``; more similar pairs are missed less often.
    """

    threshold: float = 0.8
    width: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set, as word tuples rather than hashes."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.width, len(words)))))
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= self.ratio * (
            len(left) + len(right) - overlap
        )

    def room(self, sizes: Counts, differences: Counts) -> Counts:
        """Return the threshold slack, given two sets' combined size and symmetric difference size.

        Negative slack rules out a match. It is linear, so it can be computed per set and summed.
        """
        numerator, denominator = self.ratio.as_integer_ratio()
        return sizes * (denominator - numerator) - differences * (
            denominator + numerator
        )


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's shingles. Texts under ``width`` words have one shingle, or none if blank."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts
    starts = sizes_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[places(word_counts, starts[:-1])] = hash_strings(words.distinct)[words.ids]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * _ROLLING_HASH_MULTIPLIER
            + padded[shift : shift + starts[-1]]
        )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = splitmix64(rolling_hashes[places(shingle_counts, starts[:-1])])
    offsets = sizes_to_offsets(shingle_counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        hashes[is_first], segment_sums(is_first.astype(np.int64), offsets)
    )


def fast_sketch(sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Compute a sketch of ``num_bins`` coordinates per set. Two sketches agree in a coordinate with
    probability equal to the sets' Jaccard similarity.

    Each round hashes every shingle to a bin, and a bin keeps the minimum value from its earliest
    round. A set is skipped once all its bins are filled, which takes a round or two for large sets.
    The last ``num_bins`` rounds each target one fixed bin, so even a single shingle fills them all.
    """
    sketch = np.full((len(sets.sizes), num_bins), EMPTY_BIN)
    hashes = sets.hashes
    active_rows = np.flatnonzero(sets.sizes)
    for round_index in range(2 * num_bins):
        if not len(active_rows):
            break
        round_hashes = splitmix64(hashes, round_index)
        bin_ids = (
            ((round_hashes >> 32) * num_bins >> 32).view(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        values = round_hashes & (2**_VALUE_BITS - 1) | round_index << _VALUE_BITS
        sizes = sets.sizes[active_rows]
        np.minimum.at(
            sketch.reshape(-1),
            np.repeat(active_rows * num_bins, sizes) + bin_ids,
            values,
        )
        has_empty_bin = sketch[active_rows].max(axis=1) == EMPTY_BIN
        hashes = hashes[np.repeat(has_empty_bin, sizes)]
        active_rows = active_rows[has_empty_bin]
    return sketch


def band_keys(sets: ShingleSets, similarity: SimilarityConfig) -> np.ndarray:
    """Compute an LSH bucket key per set and band. Sets that agree on a whole band share its key."""
    bands = similarity.bands
    rows = similarity.band_rows
    sketch = fast_sketch(sets, bands * rows).reshape(-1, bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        keys = splitmix64(keys) ^ sketch[:, :, row]
    return keys.view(np.int64)


def parity_bitmaps(sets: ShingleSets) -> np.ndarray:
    """Build a bitmap per set in which every shingle flips one bit.

    Shared shingles cancel, so Hamming distance is a lower bound on the symmetric difference size.
    """
    bit_indices = sizes_to_group_ids(sets.sizes) * PARITY_BITS + (
        sets.hashes % PARITY_BITS
    ).view(np.int64)
    flip_counts = np.bincount(bit_indices, minlength=len(sets.sizes) * PARITY_BITS)
    return np.packbits(
        flip_counts.astype(np.uint8).reshape(-1, PARITY_BITS) & 1, axis=1
    )
