import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from railtide.llm import jobs
from railtide.llm.quality_rules import jensen_shannon_distance, evaluate_quality
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_df,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)
from tests.support import make_df

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": generate_text(2, 30) * 4,
    "unusual_characters": generate_text(3, 200).replace(" ", "### "),
    "unusual_words": " ".join(
        word for word in generate_text(4, 600).split() if len(word) > 5
    ),
}


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    text_stats = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))
    return (
        doc_id,
        *text_stats,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    clean = [
        (generate_text(i, 50 + 9 * i, lang), lang)
        for i in range(30)
        for lang in ("en", "de", "ru")
    ]
    noise = [
        "".join(rng.choices("ab  \n\r#😀<", k=rng.randint(0, 90))) for _ in range(150)
    ]
    texts = [
        *((text, "en") for text in LOW_QUALITY_TEXTS.values()),
        *clean,
        *((t, "xx") for t in noise),
    ]
    return [(i, text, lang, "web") for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def judged(spark, rows):
    return evaluate_quality(make_edge_case_df(spark, rows)).collect()


def test_counts_match_brute_force(rows, judged):
    expected = Counter(brute_force(*row[:2]) for row in rows + make_edge_case_rows())
    assert Counter(row[:7] for row in judged) == expected


def test_rejects_low_quality_text_and_keeps_clean_text_in_all_languages(judged):
    results_by_id = {row.doc_id: row for row in judged}
    assert [results_by_id[i].reason for i in range(4)] == list(LOW_QUALITY_TEXTS)
    assert all(results_by_id[i].kept for i in [*range(4, 94), 1005, 1006, 1008])
    assert not any(row.kept for row in judged if row.base_failed)


def test_text_without_language_uses_character_distance_only(judged):
    doc_rows = [row for row in judged if row.doc_id == 1006]
    assert sorted(row.word_distance is None for row in doc_rows) == [False, True]
    assert all(row.character_distance < 0.1 for row in doc_rows)


def test_builds_reference_per_language_at_high_cardinality(spark):
    rows = [(i, generate_text(i, 60), f"dialect{i // 2}", "web") for i in range(3000)]
    quality_df = evaluate_quality(make_df(spark, rows, DOCUMENTS_SCHEMA))
    assert quality_df.filter("word_distance IS NOT NULL").count() == len(rows)


def test_results_match_when_references_are_too_large_to_broadcast(
    spark, rows, judged, as_if_large
):
    assert Counter(
        evaluate_quality(make_edge_case_df(spark, rows)).collect()
    ) == Counter(judged)


def test_language_without_short_words_is_not_rejected(spark):
    texts = [
        " ".join(word for word in generate_text(i, 300).split() if len(word) > 5)
        for i in range(12)
    ]
    quality_df = evaluate_quality(make_documents_df(spark, texts)).orderBy("doc_id")
    results = quality_df.select("kept", "word_distance").collect()
    counts = Counter(word for text in texts for word in text.split() if word.isalpha())
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:20]
    frequencies = np.array(
        [
            [words.count(w) / len(words) for w in top_words]
            for words in map(str.split, texts)
        ]
    )
    frequencies = np.column_stack([frequencies, 1 - frequencies.sum(axis=1)])

    def entropy(p):
        return -np.sum(p[p > 0] * np.log2(p[p > 0]))

    pairs = zip(frequencies, (frequencies.sum(axis=0) - frequencies) / (len(texts) - 1))
    divergences = [
        entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2 for p, q in pairs
    ]
    assert results == [
        (True, pytest.approx(divergence**0.5, abs=1e-4)) for divergence in divergences
    ]


def test_rejects_text_missing_long_common_words_of_its_language(spark):
    def lengthen_short_words(text):
        return " ".join(word * 3 if len(word) < 5 else word for word in text.split())

    texts = [
        LOW_QUALITY_TEXTS["unusual_words"],
        *(lengthen_short_words(generate_text(i, 300)) for i in range(30)),
    ]
    results = (
        evaluate_quality(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.reason for row in results] == ["unusual_words", *[None] * 30]


def test_rejects_low_quality_text_regardless_of_language_corpus_size(spark):
    low_quality = [
        LOW_QUALITY_TEXTS["unusual_words"],
        LOW_QUALITY_TEXTS["unusual_characters"],
    ]
    texts = [
        (text, f"dialect{size}")
        for size in (7, 8, 9, 10, 11, 40)
        for text in (
            *low_quality,
            *(generate_text(100 + i, 300) for i in range(size - 2)),
        )
    ]
    rows = [
        (i, text, lang, "web")
        for i, (text, lang) in enumerate([*texts, (generate_text(5), "alone")])
    ]
    results = (
        evaluate_quality(make_df(spark, rows, DOCUMENTS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [row[1] not in low_quality for row in rows]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([2, 2], [5, 5]),
        ([1, 0], [0, 3]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1], None),
    ]
    distance = jensen_shannon_distance(col("p"), col("q"))
    actual = (
        make_df(spark, pairs, "p array<long>, q array<long>").select(distance).collect()
    )
    assert [row[0] for row in actual] == [
        0,
        1,
        pytest.approx(0.311278**0.5),
        None,
        None,
    ]


def test_job_agrees_with_quality_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    quality_df = (
        jobs.quality_rules(spark, medium_dir)
        .filter("n_words >= 50")
        .join(labels, "doc_id")
    )
    keep_rates = dict(
        quality_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
