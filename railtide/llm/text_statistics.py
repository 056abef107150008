"""Column expressions for per-document word, line and character statistics."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from railtide.llm.arrays import indices, let

# Character histogram classes other than plain letters, whitespace and the catch-all "symbols".
# The classes are disjoint, and the most frequent come first.
_MARKED_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "stops": r".,;:。、，",
    "exclamations": r"!?¡¿！？",
    "digits": r"\p{N}",
    "quotes_and_dashes": r"'\x22\p{Pi}\p{Pf}\p{Ps}\p{Pe}\p{Pd}",
}
CHARACTER_CLASSES = ("letters", "spaces", *_MARKED_CLASSES, "symbols")

_WINDOW_WORDS = 3


def extract_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def count_in_class(text: Column, char_class: str) -> Column:
    """Count the code points of ``text`` that match a regex character class."""
    return F.length(regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def extract_marked_characters(text: Column) -> Column:
    """Remove plain letters and whitespace, leaving a short string for counting the other classes."""
    return regexp_replace(text, r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "")


def character_histogram(
    length: Column, word_chars: Column, marked_chars: Column
) -> Column:
    """Return the character count per class, in ``CHARACTER_CLASSES`` order.

    Each class is counted by removing its characters, which leaves less to scan for the next one.
    """

    def count_classes(text: Column, classes: list[str]) -> Column:
        if not classes:
            return array(F.length(text))

        def prepend_count(remaining: Column) -> Column:
            return concat(
                array(F.length(text) - F.length(remaining)),
                count_classes(remaining, classes[1:]),
            )

        return let(regexp_replace(text, f"[{classes[0]}]+", ""), prepend_count)

    plain_counts = array(word_chars - F.length(marked_chars), length - word_chars)
    return concat(
        plain_counts, count_classes(marked_chars, [*_MARKED_CLASSES.values()])
    ).cast("array<long>")


def word_histogram(words: Column, top_words: Column) -> Column:
    """Return the count of each word in ``top_words``, followed by the count of all other words.

    Entries of ``top_words`` must not contain commas.
    """
    max_bytes = array_max(transform(top_words, lambda word: octet_length(word)))
    candidates = let(
        max_bytes, lambda size: F.filter(words, lambda w: octet_length(w) <= size)
    )
    ranks = let(
        array_join(top_words, ","),
        lambda joined: transform(candidates, lambda word: find_in_set(word, joined)),
    )

    def build_histogram(vocabulary: Column) -> Column:
        num_bins = F.size(vocabulary)
        # Pad with one of each rank so that counts follow from the offsets at which ranks start.
        padded = sort_array(
            concat(array_remove(ranks, 0), sequence(lit(1), num_bins + 1))
        )

        def count_ranks(sorted_ranks: Column) -> Column:
            starts = transform(
                indices(num_bins + 1), lambda i: array_position(sorted_ranks, i + 1)
            )
            counts = let(
                starts,
                lambda s: transform(indices(num_bins), lambda i: s[i + 1] - s[i] - 1),
            )
            return array_append(
                counts,
                (F.size(words) - F.size(sorted_ranks) + num_bins + 1).cast("long"),
            )

        return let(padded, count_ranks)

    return let(top_words, build_histogram)


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda arr: F.size(arr) - F.size(array_distinct(arr))).cast(
        "long"
    )


def packed_window_hashes(words: Column) -> Column:
    """Return sorted longs packing each three-word window's hash (high bits) and start (low bits)."""

    def combine_hashes(acc: Column, next_hashes: Column) -> Column:
        return zip_with(acc, next_hashes, lambda a, b: shiftright(a, 7).bitwiseXOR(b))

    def pack(window_hash: Column, start: Column) -> Column:
        # Spark sorts integers unboxed if it knows they are non-nullable.
        return coalesce(shiftleft(window_hash, 32).bitwiseOR(start), lit(0))

    def hash_windows(word_hashes: Column) -> Column:
        num_windows = greatest(F.size(word_hashes) - (_WINDOW_WORDS - 1), lit(0))
        shifted = (
            F.slice(word_hashes, offset + 1, num_windows)
            for offset in range(_WINDOW_WORDS)
        )
        return transform(reduce(combine_hashes, shifted), pack)

    return sort_array(let(transform(words, lambda word: xxhash64(word)), hash_windows))


def count_repeated_words(words: Column, window_hashes: Column) -> Column:
    """Count the words covered by a repeated three-word window, including its first occurrence.

    The output of ``packed_window_hashes`` narrows the search to a few candidates, whose words are
    then compared. Both arguments must be cheap to evaluate, such as columns of an earlier projection.
    """

    def resolve_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        window = concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(window.alias("words"), start.alias("start"))

    candidates = transform(
        _items_with_duplicate_keys(
            window_hashes, lambda packed: shiftright(packed, 32)
        ),
        resolve_window,
    )
    repeated = let(
        sort_array(candidates),
        lambda arr: _items_with_duplicate_keys(arr, lambda item: item["words"]),
    )
    positions = transform(
        repeated["start"], lambda pos: sequence(pos, pos + (_WINDOW_WORDS - 1))
    )
    return F.size(array_distinct(flatten(positions))).cast("long")


def _items_with_duplicate_keys(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The array must be sorted by that key."""

    def has_duplicate_key(item: Column, index: Column) -> Column:
        prev_item = get(sorted_items, index - 1)
        next_item = get(sorted_items, index + 1)
        return (key(item) == key(prev_item)) | (key(item) == key(next_item))

    return F.filter(sorted_items, has_duplicate_key)
