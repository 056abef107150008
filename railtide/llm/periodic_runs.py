"""Detect and collapse periodic runs (tandem repeats) in text.

A run is a maximal periodic span of words that is at least twice as long as its smallest period, so
its prefix repeats one period later. The search uses seed-and-extend: at each power-of-two scale,
words are split into blocks and an exact convolution matches each block against the following
window. Each match distance is a candidate period, and the match is extended in both directions.

Texts are processed independently, so there is no shuffle. A task holds a few megabytes of text, or
one longer text, and takes O(n log² n) time for n words, however repetitive they are.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railtide.llm.batches import (
    WordBatch,
    sizes_to_offsets,
    map_slices,
    splitmix64,
    split_words,
)
from railtide.llm.documents import select_texts
from railtide.llm.ntt import match_blocks

_RESULT_SCHEMA = """doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,
    n_dropped long, collapsed string"""

# Approximate number of symbols per batch of comparisons or transforms.
_CELLS_PER_BATCH = 1 << 16


class _Scale(NamedTuple):
    """A block size and the period range in which every run has a repeated block of that size."""

    block: int
    nearest: int
    farthest: int


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return each document's ``runs`` of at least ``min_length`` words and its collapsed text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` includes
    nested and overlapping runs, sorted by ``start`` and then ``period``. A word is dropped if it
    lies within any run after its first period; ``collapsed`` joins the rest with single spaces.

    Null, empty or blank text has no words or runs and collapses to an empty string. Long text is
    searched in full, for periods of any length. Duplicate rows and rows with null ids each produce
    an output row. Empty input returns no rows, and extra columns are ignored.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words")
    texts = select_texts(docs).select("doc_id", "text")
    return map_slices(
        texts, partial(_summarise_runs, min_length=min_length), _RESULT_SCHEMA
    )


def _summarise_runs(texts: pa.RecordBatch, min_length: int) -> dict:
    words = split_words(texts["text"])
    # Unique sentinels before and after each text stop runs from crossing document boundaries.
    boundary_indices = np.arange(len(words.bounds))
    symbols = np.insert(words.ids, words.bounds, len(words.distinct) + boundary_indices)
    sentinel_positions = words.bounds + boundary_indices
    start, stop, period = _find_runs(symbols, sentinel_positions, min_length)

    order = np.lexsort((period, start))
    start, length, period = start[order], (stop - start)[order], period[order]
    doc_indices = np.searchsorted(sentinel_positions, start) - 1
    runs = pa.StructArray.from_arrays(
        [start - sentinel_positions[doc_indices] - 1, length, period],
        ["start", "length", "period"],
    )
    first_word = start - doc_indices - 1
    collapsed, retained_counts = _remove_word_ranges(
        words, first_word + period, first_word + length
    )
    return {
        "doc_id": texts["doc_id"],
        "n_words": words.counts,
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, boundary_indices), runs
        ),
        "n_dropped": words.counts - retained_counts,
        "collapsed": collapsed,
    }


def _remove_word_ranges(
    words: WordBatch, starts: np.ndarray, stops: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Remove the given word ranges and return the resulting texts and their word counts."""
    size = len(words.ids) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
    )
    keep_mask = coverage[:-1] == 0
    bounds = sizes_to_offsets(keep_mask)[words.bounds]
    word_lists = pa.ListArray.from_arrays(
        bounds, words.distinct.take(words.ids[keep_mask])
    )
    return pc.binary_join(word_lists, " "), np.diff(bounds)


def _find_runs(
    symbols: np.ndarray, sentinel_positions: np.ndarray, min_length: int
) -> np.ndarray:
    """Return all runs as an array of three rows (start, stop, period), sorted by start."""
    gaps = _recurrence_gaps(symbols, sentinel_positions)
    runs = np.empty((3, 0), np.int64)
    for scale in _iter_scales(
        min_length, longest=int(np.diff(sentinel_positions).max()) - 1
    ):
        candidates = _extend_seeds(
            symbols, *_find_seeds(symbols, gaps, scale), scale.block, runs
        )
        long_enough = candidates[1] - candidates[0] >= np.maximum(
            min_length, 2 * candidates[2]
        )
        runs = _deduplicate_runs(np.hstack([runs, candidates[:, long_enough]]))
    return runs


def _iter_scales(min_length: int, longest: int) -> Iterator[_Scale]:
    """Yield scales covering every period up to half of ``longest``.

    The prefix of a run that repeats one period later spans at least one period and at least half
    of ``min_length``, and any ``2 * block_size - 1`` consecutive words contain a complete block.
    """
    min_match_length = (min_length + 1) // 2
    block_size = 1 << ((min_match_length + 1).bit_length() - 2)
    min_period = 1
    while max(min_length, 2 * min_period) <= longest:
        yield _Scale(block_size, min_period, min(4 * block_size - 2, longest // 2))
        block_size, min_period = 2 * block_size, 4 * block_size - 1


def _recurrence_gaps(symbols: np.ndarray, sentinel_positions: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance from each bigram to its next occurrence in its text.

    Bigrams are compared by hash. A collision can only shorten a distance, so the bound still holds.
    """
    position_bits = len(symbols).bit_length()
    symbols_u64 = symbols.astype(np.uint64)
    keys = splitmix64(symbols_u64[:-1] << 32 | symbols_u64[1:]) << position_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    repeat_indices = np.flatnonzero((keys[1:] ^ keys[:-1]) >> position_bits == 0)
    pos, next_pos = (
        (keys[repeat_indices + n] & (1 << position_bits) - 1).view(np.int64)
        for n in (0, 1)
    )
    doc_indices = np.repeat(
        np.arange(len(sentinel_positions) - 1, dtype=np.int32),
        np.diff(sentinel_positions),
    )
    gaps = np.full(len(keys), len(symbols), np.int32)
    gaps[pos] = np.where(
        doc_indices[pos] == doc_indices[next_pos], next_pos - pos, len(symbols)
    )
    return gaps


def _find_seeds(
    symbols: np.ndarray, gaps: np.ndarray, scale: _Scale
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and candidate periods of repeated blocks.

    When adjacent blocks match at the same period, only the first is returned. The NTT is skipped
    for blocks containing a bigram that does not occur in their window.
    """
    block_size, min_period, max_period = scale
    inner_gaps = gaps[: len(gaps) // block_size * block_size].reshape(-1, block_size)[
        :, :-1
    ]
    starts = (
        np.flatnonzero(inner_gaps.max(axis=1, initial=0) <= max_period) * block_size
    )
    block_offsets = np.arange(block_size)[:, None]
    window_offsets = np.arange(min_period, max_period + block_size)[:, None]
    matches = np.empty((max_period - min_period + 1, len(starts)), bool)
    batch_size = max(1, _CELLS_PER_BATCH // len(window_offsets))
    for i in range(0, len(starts), batch_size):
        batch_starts = starts[i : i + batch_size]
        windows = symbols.take(batch_starts + window_offsets, mode="clip")
        matches[:, i : i + batch_size] = match_blocks(
            symbols[batch_starts + block_offsets], windows
        )
    matches[:, 1:] &= ~(matches[:, :-1] & (np.diff(starts) == block_size))
    offsets, block_indices = np.nonzero(matches)
    return starts[block_indices], min_period + offsets


def _extend_seeds(
    symbols: np.ndarray,
    starts: np.ndarray,
    periods: np.ndarray,
    block_size: int,
    known_runs: np.ndarray,
) -> np.ndarray:
    """Extend each seed to its maximal periodic span and return the start, stop and period.

    A block that is itself periodic matches at many distances. In that case the block and its copy
    each lie in one of ``known_runs`` and match until either run ends, so those comparisons can be
    skipped. If both lie in the same run, the seed is dropped as it would only rediscover that run.
    """
    short_period_runs = known_runs[
        :,
        (2 * known_runs[2] <= block_size)
        & (known_runs[1] - known_runs[0] >= block_size),
    ]
    (seed_run, *seed_extent), (copy_run, *copy_extent) = (
        _find_enclosing_runs(short_period_runs, positions, block_size)
        for positions in (starts, starts + periods)
    )
    is_new = (seed_run < 0) | (seed_run != copy_run)
    left_extent, right_extent = np.minimum(seed_extent, copy_extent)[:, is_new]
    starts, periods = starts[is_new], periods[is_new]
    match_starts = (
        _first_mismatch(symbols, starts - left_extent - 1, periods, step=-1) + 1
    )
    match_stops = _first_mismatch(symbols, starts + right_extent, periods, step=1)
    return np.stack([match_starts, match_stops + periods, periods])


def _find_enclosing_runs(
    runs: np.ndarray, positions: np.ndarray, block_size: int
) -> tuple[np.ndarray, ...]:
    """Return the index of each block's enclosing run (-1 if none) and its left and right extent."""
    run_indices = np.searchsorted(runs[0], positions, "right") - 1
    start, stop = (np.append(bounds, 0)[run_indices] for bounds in runs[:2])
    enclosed = stop >= positions + block_size
    return (
        np.where(enclosed, run_indices, -1),
        enclosed * (positions - start),
        np.where(enclosed, stop - positions, block_size),
    )


def _first_mismatch(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, step: int
) -> np.ndarray:
    """Scan from each position to the first symbol that differs from the one a period later."""
    positions, active, stride = positions.copy(), np.arange(len(positions)), 1
    while len(active):
        scan_positions = positions[active, None] + step * np.arange(stride)
        shifted_positions = scan_positions + periods[active, None]
        mismatches = symbols.take(scan_positions, mode="clip") != symbols.take(
            shifted_positions, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        positions[active] += step * np.where(
            has_mismatch, mismatches.argmax(axis=1), stride
        )
        active = active[~has_mismatch]
        stride = min(4 * stride, 1 + _CELLS_PER_BATCH // max(1, len(active)))
    return positions


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period for each span, since its multiples extend to the same span."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
