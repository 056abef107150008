"""Test fingerprints against exact results computed from full shingle sets."""

import pytest
import xxhash
from pyspark.sql.functions import col

from railtide.llm import fingerprints
from railtide.llm.fingerprints import (
    containment_in_collection,
    fingerprint_documents,
    merge_fingerprints,
)
from tests.llm.corpora import (
    make_edge_case_df,
    make_edge_case_rows,
    collect_by_doc_id,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import make_df, collect_sorted_tuples


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def kept_hashes(text: str | None, scale: int = 8) -> list[int]:
    def hash_shingle(shingle):
        state = 42
        for word in shingle:
            state = xxhash.xxh64_intdigest(word, state)
        return state >> 1

    return sorted(
        value for value in map(hash_shingle, shingles(text)) if value < 2**63 / scale
    )


def compute_pair_metrics(spark, pairs, scale=8):
    left, right = (
        fingerprints.fingerprint(col(name), scale) for name in ("one", "other")
    )
    metrics = fingerprints.containment(left, right), fingerprints.estimate_jaccard(
        left, right
    )
    return make_df(spark, pairs, "one string, other string").select(*metrics).collect()


@pytest.mark.parametrize("scale", [1, 8, 100])
def test_keeps_exactly_the_hashes_below_threshold(spark, scale):
    rows = [(n, generate_text(n, n), "en", "web") for n in range(12)] + [
        (12, "a b " * 500, "en", "web")
    ]
    actual = fingerprint_documents(make_edge_case_df(spark, rows), scale).collect()
    expected = [
        (doc_id, kept_hashes(text, scale))
        for doc_id, text, _, _ in rows + make_edge_case_rows()
    ]
    assert [(row.doc_id, row.fingerprint.hashes) for row in actual] == expected


def test_estimates_approximate_exact_metrics_despite_length_imbalance(spark):
    passage = generate_text(1, 2000)
    book = generate_text(2, 100_000)
    pairs = [
        (passage, f"{book} {replace_words(passage, num_edits, 3)}")
        for num_edits in (0, 50, 300)
    ]
    pairs += [(passage, book), (passage, replace_words(passage, 100, 4))]
    exact = [
        (len(left & right) / len(left), len(left & right) / len(left | right))
        for left, right in (map(shingles, pair) for pair in pairs)
    ]
    assert compute_pair_metrics(spark, pairs, scale=1) == exact
    estimates = compute_pair_metrics(spark, pairs)
    assert estimates == [pytest.approx(pair, abs=0.08) for pair in exact]
    assert estimates[0][0] == 1 and estimates[0][1] < 0.03


def test_texts_without_hashes_match_only_if_words_are_equal(spark):
    pairs = [
        (None, ""),
        (" Good\tday", "good day"),
        ("good day", "bad day"),
        ("", generate_text(1)),
    ]
    assert compute_pair_metrics(spark, pairs, scale=10**9) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_format_fingerprint_is_lossless(spark):
    sketches_df = fingerprint_documents(
        make_documents_df(spark, [generate_text(1), ""])
    )
    formatted_col = fingerprints.format_fingerprint(col("fingerprint"))
    for sketch, text in sketches_df.select("fingerprint", formatted_col).collect():
        digest, hashes = text.split(":")
        assert int(digest, 16) == sketch.digest % 2**64
        assert [int(value, 16) for value in hashes.split(",") if value] == sketch.hashes


def test_computes_containment_in_merged_collection(spark, as_if_large):
    corpus = [generate_text(n, 300) for n in range(6)]
    merged_df = merge_fingerprints(
        fingerprint_documents(make_documents_df(spark, corpus * 2))
    )
    corpus_hashes = {value for text in corpus for value in kept_hashes(text)}
    assert collect_sorted_tuples(merged_df) == [
        (value,) for value in sorted(corpus_hashes)
    ]

    texts = [f"{corpus[0]} {generate_text(100 + n, 10 * n)}" for n in range(80)] + [
        generate_text(99, 300),
        None,
    ]
    actual = collect_by_doc_id(
        containment_in_collection(
            fingerprint_documents(make_documents_df(spark, texts)), merged_df
        )
    )
    for doc_id, doc_hashes in enumerate(map(kept_hashes, texts)):
        overlap = len(corpus_hashes.intersection(doc_hashes))
        assert actual[doc_id][1:] == (
            len(doc_hashes),
            overlap,
            overlap / len(doc_hashes) if doc_hashes else None,
        )


def test_empty_input_returns_empty_results(spark):
    empty_df = fingerprint_documents(make_edge_case_df(spark).limit(0))
    assert (
        empty_df.collect()
        == containment_in_collection(empty_df, merge_fingerprints(empty_df)).collect()
        == []
    )
