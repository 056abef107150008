"""Test periodic run detection against a brute-force search over all periods."""

import random

import numpy as np
import pytest

from railtide.llm.ntt import match_blocks, squared_differences
from railtide.llm.periodic_runs import find_periodic_runs
from tests.llm.corpora import (
    make_edge_case_df,
    make_edge_case_rows,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)


def find_all_periodic_runs(
    words: list, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each maximal periodic run."""
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        equal = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        for start, stop in np.flatnonzero(np.diff(equal)).reshape(-1, 2).tolist():
            if stop - start + period >= max(min_length, 2 * period):
                period_by_span.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def make_repetitive_texts() -> list[str]:
    rng = random.Random(3)
    texts = [rng.choices("abc"[: 1 + n % 3], k=rng.randrange(200)) for n in range(90)]
    for _ in range(150):
        words = rng.choices("abcde", k=rng.randint(1, 4))
        while len(words) < 150:
            words = words * rng.randint(1, 5) + words[: rng.randrange(len(words))]
            words.insert(rng.randint(0, len(words)), rng.choice("abx"))
        texts.append(words)
    prev_fib_word, fib_word = ["a"], ["a", "b"]
    while len(fib_word) < 1500:
        prev_fib_word, fib_word = fib_word, fib_word + prev_fib_word
    return [" ".join(words) for words in (*texts, fib_word, fib_word)]


@pytest.mark.parametrize("min_length", [2, 5, 12, 13, 70])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_length):
    texts = make_repetitive_texts()
    actual = collect_by_doc_id(
        find_periodic_runs(make_documents_df(spark, texts), min_length)
    )
    for doc_id, text in enumerate(texts):
        expected = find_all_periodic_runs(text.split(), min_length)
        assert [tuple(run) for run in actual[doc_id].runs] == expected
        assert actual[doc_id].collapsed == collapsed(text.split(), expected)
        assert len(text.split()) - actual[doc_id].n_dropped == len(
            actual[doc_id].collapsed.split()
        )


def test_detects_each_period_at_minimum_length_but_not_below(spark):
    cases = [(period, shortfall) for period in range(1, 140) for shortfall in (0, 1)]
    texts = [
        " ".join(
            [f"head{n}" for n in range(period % 7)]
            + [f"w{n % period}" for n in range(max(12, 2 * period) - shortfall)]
        )
        for period, shortfall in cases
    ]
    actual = collect_by_doc_id(find_periodic_runs(make_documents_df(spark, texts)))
    for doc_id, (period, shortfall) in enumerate(cases):
        assert actual[doc_id].runs == (
            [] if shortfall else [(period % 7, max(12, 2 * period), period)]
        )


def test_long_repetitive_texts_are_searched_without_truncation(spark):
    half = generate_text(1, 60_000)
    texts = ["a " * 300_000, "a " * 100_000 + "b " + "a " * 100_000, f"{half} {half}"]
    actual = collect_by_doc_id(find_periodic_runs(make_documents_df(spark, texts)))
    assert (actual[0].runs, actual[0].collapsed) == ([(0, 300_000, 1)], "a")
    assert actual[1].runs == [(0, 100_000, 1), (100_001, 100_000, 1)]
    assert (actual[1].n_words, actual[1].collapsed) == (200_001, "a b a")
    assert (actual[2].runs, actual[2].collapsed) == ([(0, 120_000, 60_000)], half)


def test_preserves_words_of_edge_case_rows(spark):
    actual = find_periodic_runs(make_edge_case_df(spark)).collect()
    expected = [
        (doc_id, b" ".join((text or "").encode().split()).decode())
        for doc_id, text, _, _ in make_edge_case_rows()
    ]
    assert [(row.doc_id, row.collapsed) for row in actual] == expected
    assert all(row.runs == [] and row.n_dropped == 0 for row in actual)
    assert find_periodic_runs(make_edge_case_df(spark).limit(0)).collect() == []


def test_ntt_computes_sums_of_squared_differences():
    rng, prime = np.random.default_rng(5), 469762049
    blocks = rng.integers(2**31, size=(8, 3))
    windows = rng.integers(2**31, size=(23, 3))
    exact = [
        ((blocks - windows[pos : pos + 8]).astype(object) ** 2).sum(axis=0)
        for pos in range(16)
    ]
    actual = squared_differences(blocks, windows, prime, 3)
    assert actual.tolist() == (np.array(exact) % prime).tolist()


def test_sum_equal_to_prime_modulus_is_not_a_match():
    first_prime, x = 2013265921, np.arange(45_000)
    y = np.sqrt(np.maximum(first_prime - x**2, 0)).round().astype(int)
    differences = np.stack([x, y])[:, x**2 + y**2 == first_prime][:, :1]
    assert differences.size == 2
    assert not match_blocks(differences, np.zeros((2, 1), int)).any()
    assert match_blocks(differences, differences).all()
