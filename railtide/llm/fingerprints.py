"""Text fingerprints that scale with text length to support containment queries.

A fingerprint keeps every shingle hash in the lowest ``1 / scale`` of the hash space (Broder, 1997;
"FracMinHash" in Irber et al., 2022). A shingle is sampled independently of the surrounding text.
Sampling is therefore consistent across texts of any length, and the fingerprint of a collection is
the union of its documents' fingerprints.

The implementation uses only built-in Spark functions. Fingerprints are comparable only if they
were computed with the same settings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from railtide.llm.arrays import indices, let
from railtide.llm.documents import WHITESPACE
from railtide.operators.lookup import Lookup, join_lookups
from railtide.sources.workspace import stage

SCALE = 8
SHINGLE_WORDS = 5


def fingerprint(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a struct of sampled ``hashes`` (distinct, ascending) and a ``digest`` of all words.

    Text is lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` forms a
    single shingle, and a null or blank text has none. Long texts are processed in full, in linear
    time. The digest distinguishes short texts that may have no sampled hashes.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("scale and shingle_words must be at least 1")

    def build_sketch(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (get(words, start + offset) for offset in range(shingle_words))
            return shiftrightunsigned(xxhash64(*shingle), 1)

        num_shingles = greatest(
            size(words) - (shingle_words - 1), least(size(words), lit(1))
        )
        hashes = transform(indices(num_shingles), hash_shingle)
        sampled = array_distinct(
            F.filter(hashes, lambda value: value <= 2**63 // scale - 1)
        )
        return struct(
            xxhash64(words).alias("digest"), sort_array(sampled).alias("hashes")
        )

    lowercased = lower(coalesce(text.cast("string"), lit("")))
    return let(array_remove(split(lowercased, f"[{WHITESPACE}]"), ""), build_sketch)


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, without a shuffle.

    Null ids and duplicate rows are preserved, and empty input returns no rows. Only ``doc_id`` and
    ``text`` are read. Equal texts have equal fingerprints, and null text is treated as empty.
    """
    sketch = fingerprint(col("text"), scale, shingle_words)
    return docs.select(col("doc_id").cast("long"), sketch.alias("fingerprint"))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in fingerprint ``query`` that also occur in ``reference``.

    If ``query`` has no hashes, returns 1 when both texts have the same words and 0 otherwise.
    """
    return _overlap_ratio(
        _count_shared_hashes(query, reference), size(query["hashes"]), query, reference
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. If neither has hashes, return 1 for identical words, else 0."""
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return _overlap_ratio(_count_shared_hashes(left, right), union_size, left, right)


def format_fingerprint(sketch: Column) -> Column:
    """Format a fingerprint as ``digest:hash,hash,...`` in hexadecimal."""
    hashes = array_join(transform(sketch["hashes"], lambda value: F.hex(value)), ",")
    return concat_ws(":", F.hex(sketch["digest"]), hashes)


def merge_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Merge fingerprints into a collection fingerprint with one row per ``hash``.

    The result grows with the collection, so it is never collected into an array. To merge two
    results, take their distinct union.
    """
    return fingerprints.select(explode("fingerprint.hashes").alias("hash")).distinct()


def containment_in_collection(
    fingerprints: DataFrame, collection: DataFrame
) -> DataFrame:
    """Count hashes per ``doc_id``, in total (``n_hashes``) and in ``collection`` (``n_shared``).

    Rows with the same id count as one document. ``containment`` is ``n_shared / n_hashes``, or null
    if there are no hashes. The join is salted to handle skew when many documents share a passage.
    """
    doc_hashes = fingerprints.select(
        "doc_id", explode_outer("fingerprint.hashes").alias("hash")
    )
    lookup = Lookup.of(collection.select("hash", lit(True).alias("shared")), "hash")
    aggregates = count("hash").alias("n_hashes"), count("shared").alias("n_shared")
    counts = (
        join_lookups(stage(doc_hashes.distinct()), lookup)
        .groupBy("doc_id")
        .agg(*aggregates)
    )
    return counts.withColumn("containment", try_divide("n_shared", "n_hashes"))


def _count_shared_hashes(left: Column, right: Column) -> Column:
    return size(array_intersect(left["hashes"], right["hashes"]))


def _overlap_ratio(
    shared_count: Column, total_count: Column, left: Column, right: Column
) -> Column:
    digests_match = (left["digest"] == right["digest"]).cast("double")
    return coalesce(try_divide(shared_count, total_count), digests_match)
