import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from railtide.llm import jobs
from railtide.llm.kneser_ney import fit_kneser_ney, compute_perplexities
from railtide.llm.ngram_tables import Table
from railtide.llm.packets import pack, unpack
from railtide.llm.perplexity import classify_by_perplexity
from railtide.llm.trigrams import WORD_BITS, NgramTable, estimate_discounts
from tests.llm.corpora import (
    make_edge_case_df,
    make_edge_case_rows,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)


def generate_zipf_text(seed):
    ranks = np.random.default_rng(seed).zipf(1.3, 150)
    return " ".join(f"w{rank}" for rank in ranks if rank < 3000)


def extract_trigrams(text):
    words = ["<s>", "<s>", *text.split(), "</s>"]
    return list(zip(words, words[1:], words[2:]))


class ReferenceKneserNeyModel:
    """Dictionary-based modified Kneser-Ney model. Assumes no out-of-vocabulary words."""

    def __init__(self, texts, outcomes):
        self.outcomes = outcomes
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in extract_trigrams(text))
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.outcomes
        )
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return lower_order_prob
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(g)) for g in extract_trigrams(text)])
        )


def test_sharded_model_matches_reference_model(spark):
    trusted = [generate_zipf_text(seed) for seed in range(80)]
    texts = [
        trusted[0],
        "",
        *(" ".join(reversed(text.split())) for text in trusted[:10]),
    ]
    model = fit_kneser_ney(make_documents_df(spark, trusted), shard_bytes=8000)
    assert model.sharding.shards > 3
    actual = collect_by_doc_id(
        compute_perplexities(make_documents_df(spark, texts), model, task_bytes=500)
    )
    reference = ReferenceKneserNeyModel(trusted, model.vocabulary.size - 1)
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].n_words == len(text.split())
        assert actual[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-4
        )


def test_large_vocabulary_is_not_truncated(spark):
    # Synthetic words and gibberish.
    rare = [" ".join(f"r{i:03}x{j:03}" for j in range(700)) for i in range(100)]
    trusted = [*(generate_zipf_text(seed) for seed in range(80)), *rare]
    in_vocab = [
        trusted[0],
        rare[7][:179],
        " ".join(rare[99].split()[::-50] + trusted[1].split()[:9]),
    ]
    model = fit_kneser_ney(make_documents_df(spark, trusted), shard_bytes=200_000)
    actual = collect_by_doc_id(
        compute_perplexities(
            make_documents_df(spark, [*in_vocab, in_vocab[1].replace("x", "q")]), model
        )
    )
    assert actual[3].perplexity > 1000 * actual[1].perplexity
    assert model.vocabulary.size > 70_000
    reference = ReferenceKneserNeyModel(trusted, model.vocabulary.size - 1)
    for doc_id, text in enumerate(in_vocab):
        assert actual[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-4
        )


def test_trigrams_do_not_collide_when_packed_key_exceeds_64_bits():
    max_id = (1 << 22) - 1
    rows = np.array(
        [[max_id, 1, 2], [max_id >> 2, 1, 2], [max_id, 1, 2], [0, max_id, max_id]],
        np.int32,
    )
    table = Table(np.arange(max_id + 1), rows.T, np.array([1, 2, 4, 8])).summed()
    assert table.columns.T.tolist() == [
        [0, max_id, max_id],
        [max_id >> 2, 1, 2],
        [max_id, 1, 2],
    ]
    assert table.values.tolist() == [8, 2, 5]


def test_probabilities_of_seen_and_unseen_contexts_sum_to_one():
    keys = np.array([1, 2, 5, (1 << WORD_BITS) + 3])
    table = NgramTable(
        keys, np.array([1, 7, 2, 3]), estimate_discounts(np.array([90, 30, 12, 7]))
    )
    for context in range(3):
        ngram_keys = (context << WORD_BITS) + np.arange(10)
        assert table.interpolate(ngram_keys, 0.1).sum() == pytest.approx(1)


def test_packets_round_trip():
    keys = np.array([0, 0, 5, 2**47])
    values = np.array([3, 0, 2**40, 1])
    assert np.array_equal(unpack(pack(0, keys, values)), (keys, values))
    assert np.array_equal(unpack(pack(0, keys, -values)), (keys, -values))


def test_rejects_highest_perplexity_documents_per_language(spark):
    rows = [
        (i, generate_text(i, lang=lang), lang, "web")
        for i, lang in enumerate(["en", "de"] * 30)
    ]
    model = fit_kneser_ney(make_edge_case_df(spark, rows[:40]), vocabulary_size=300)
    # Synthetic, deliberately corrupted texts.
    rows += [
        (70, generate_text(70).upper(), "en", "web"),
        (71, "### der $$$ " * 40, "de", "web"),
    ]
    actual = classify_by_perplexity(make_edge_case_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        r[0] for r in rows + make_edge_case_rows()
    )
    assert {70, 71, 1001, 1002, 1003} <= {row.doc_id for row in actual if not row.kept}
    assert all((row.perplexity is None) == (row.n_words == 0) for row in actual)
    assert [row.n_words for row in actual if row.doc_id == 1005] == [120, 120]
    german = sorted(
        (row for row in actual if row.lang == "de"), key=lambda row: row.perplexity
    )
    assert [row.kept for row in german] == [True] * 28 + [False] * 3
    assert [german[i].bucket for i in (0, 15, 30)] == ["head", "middle", "tail"]


def test_empty_input_returns_uniform_model_and_no_rows(spark):
    model = fit_kneser_ney(make_documents_df(spark, []))
    assert classify_by_perplexity(make_documents_df(spark, []), model).count() == 0
    perplexity = (
        compute_perplexities(make_documents_df(spark, [""]), model).first().perplexity
    )
    assert perplexity == pytest.approx(model.vocabulary.size - 1, rel=1e-4)


def test_job_rejects_documents_labelled_low_quality(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored_df = jobs.perplexity_quality(spark, medium_dir, max_trusted=100).join(
        labels, "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.5


def test_trusted_documents_score_comparably_and_ties_share_quantile(spark, tmp_path):
    docs = make_documents_df(
        spark, [generate_zipf_text(seed % 150) for seed in range(200)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    trusted = docs.filter("doc_id < 75").selectExpr("doc_id", "1 AS quality")
    trusted.write.parquet(f"{tmp_path}/labels.parquet")
    actual = sorted(
        jobs.perplexity_quality(spark, str(tmp_path), keep_quantile=0.8).collect()
    )
    scores = np.array([row.perplexity for row in actual])
    assert 0.5 < np.median(scores[:75]) / np.median(scores[75:150]) < 2
    assert scores[150:].tolist() == scores[:50].tolist()
    score_bins = np.floor(1000 * np.log(scores))
    quantiles = [(score_bins < score_bin).mean() for score_bin in score_bins]
    assert [(row.quantile, row.kept) for row in actual] == [
        (q, q < 0.8) for q in quantiles
    ]


def test_trains_on_all_trusted_documents_with_millions_of_labels(
    spark, tmp_path, monkeypatch
):
    docs = make_documents_df(spark, [generate_zipf_text(seed) for seed in range(60)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(3_000_000).selectExpr(
        "id AS doc_id", "int(id >= 10) AS quality"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    training_ids = []

    def capture_and_fit(trusted):
        training_ids.extend(row.doc_id for row in trusted.collect())
        return fit_kneser_ney(trusted)

    monkeypatch.setattr(jobs, "fit_kneser_ney", capture_and_fit)
    assert jobs.perplexity_quality(spark, str(tmp_path)).count() == 60
    assert sorted(training_ids) == list(range(10, 60))
