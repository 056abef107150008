"""Semi and anti joins that use a Bloom filter to avoid shuffling most non-matching rows."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from railtide.operators.lookup import Lookup, join_lookups
from railtide.sources.workspace import checkpoint

# A key sets one bit in each word of its block. At this load the false positive rate is about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32

# Caps the broadcast at about 40 MB. Exceeding the capacity only raises the false positive rate.
_MAX_BLOCKS = 1 << 19

# At this many keys the false positive rate is 50%, so a second scan is no longer worthwhile.
_SATURATING_KEYS = 160 * _MAX_BLOCKS


def semi_join(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows whose key is in ``lookup``.

    Duplicate lookup keys do not duplicate rows, and null keys never match. If the lookup is too
    large to broadcast, a Bloom filter is applied map-side so that only candidate rows are
    shuffled for the exact join.
    """
    candidates_df = df if lookup.fits_broadcast else bloom_prefilter(df, lookup)
    return join_lookups(candidates_df, lookup, how="left_semi")


def anti_join(
    df: DataFrame, lookup: Lookup, sums: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key is not in ``lookup``. Null keys never match, so they are kept.

    If the lookup is too large to broadcast, ``df`` is scanned twice to avoid a full shuffle. Rows
    that a Bloom filter rules out skip the shuffle, and only possible matches go through the exact
    join. See ``join_lookups`` for ``sums``.
    """
    if lookup.fits_broadcast or lookup.rows > _SATURATING_KEYS:
        return join_lookups(df, lookup, how="left_anti", sums=sums)
    probe = _build_bloom_filter(lookup)
    false_positives_df = join_lookups(
        probe(df, "left_semi"), lookup, how="left_anti", sums=sums
    )
    return false_positives_df.unionByName(probe(df, "left_anti"))


def bloom_prefilter(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return rows whose key is in ``lookup``, plus false positives, without shuffling ``df``."""
    return _build_bloom_filter(lookup)(df, "left_semi")


def _build_bloom_filter(lookup: Lookup) -> Callable[[DataFrame, str], DataFrame]:
    """Checkpoint a Bloom filter of the lookup keys and return a function that probes it.

    Probing with a semi join returns the rows that may match a key.
    """
    num_blocks = max(1, min(_MAX_BLOCKS, math.ceil(lookup.rows / _KEYS_PER_BLOCK)))
    # Hash keys as strings so that equal numbers get the same hash regardless of type width.
    key_hash = xxhash64(*(col(key).cast("string") for key in lookup.keys)).alias(
        "_hash"
    )
    block_id = pmod(xxhash64("_hash"), lit(num_blocks))
    word_aggs = (
        bit_or(_get_bit_mask(i)).alias(f"_word{i}") for i in range(_WORDS_PER_BLOCK)
    )
    bloom_df = checkpoint(
        lookup.table.select(key_hash).groupBy(block_id.alias("_block")).agg(*word_aggs)
    )
    bit_checks = [
        col(f"_word{i}").bitwiseAND(_get_bit_mask(i)) != 0
        for i in range(_WORDS_PER_BLOCK)
    ]
    join_conditions = [block_id == col("_block"), *bit_checks]

    def probe(df: DataFrame, how: str) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(broadcast(bloom_df), join_conditions, how)
            .drop("_hash")
        )

    return probe


def _get_bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(_hash, {6 * word_index}) & 63))")
