import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from railtide.llm import gru, jobs
from railtide.llm.toxicity import fit_toxicity, score_toxicity
from railtide.llm.toxicity_network import Architecture, TrainingSchedule, train_network
from railtide.llm.word_inputs import (
    FEATURE_KINDS,
    SHARED_EMBEDDING_ROWS,
    EmbeddingBags,
    FeatureIndex,
    tokenize_words,
    select_features,
    build_sliding_windows,
)
from tests.llm.corpora import (
    make_edge_case_df,
    make_edge_case_rows,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholders for insults.
INSULTS = ("grobnak", "grobnakish", "grobnaked", "zuzzvog")


def inject_insults(text, seed, insults=INSULTS):
    rng, words = random.Random(seed), text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=weight.shape) for name, weight in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    _, trace = gru.forward(weights, inputs, mask)
    weight_grads, input_grads = gru.backward(weights, trace, logit_grads)
    for values, gradient in [
        *((weights[n], weight_grads[n]) for n in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs, mask)[0] @ logit_grads
            values[index] += 1e-7
            numerical_grad = (
                gru.forward(weights, inputs, mask)[0] @ logit_grads - baseline
            ) / 1e-7
            assert numerical_grad == pytest.approx(gradient[index], abs=1e-4)


def test_sliding_windows_overlap_and_cover_last_word():
    windows = build_sliding_windows(
        tokenize_words(pa.array(["w " * 11, "", "w w"])), width=4, stride=3
    )
    expected = [(0, 0, 4), (0, 3, 4), (0, 6, 4), (0, 7, 4), (1, 11, 0), (2, 11, 2)]
    assert list(zip(*windows)) == expected


@pytest.mark.parametrize("kind", FEATURE_KINDS)
def test_unseen_words_do_not_collide_with_insult_embeddings(kind):
    insults = [f"grobnak{i}" for i in range(2000)]
    texts = pa.array([" ".join(insults), "plain words"] * 10)
    keys, _ = select_features(
        tokenize_words(texts), np.array([1, 0] * 10), kind, most=20_000
    )
    unseen_words = list(map("".join, product("cefhjmqtuv", repeat=5)))
    bags = EmbeddingBags(pa.array(insults + unseen_words), kind, FeatureIndex(keys))
    is_dedicated = np.arange(len(keys) + SHARED_EMBEDDING_ROWS) < len(keys)
    uses_dedicated, uses_shared = (
        bags.vectors(np.column_stack([is_dedicated, ~is_dedicated]).astype(float)).T > 0
    )
    assert uses_dedicated.tolist() == [True] * len(insults) + [False] * len(
        unseen_words
    )
    assert (uses_dedicated | uses_shared).all()


def test_distinguishes_texts_with_same_words_by_context():
    def make_text(seed, toxic):
        first, second = (
            ("you grobnak", "a plimt") if toxic else ("a grobnak", "you plimt")
        )
        return f"{generate_text(seed, 5)} {first} {generate_text(-seed, 4)} {second} {generate_text(seed + 5000, 5)}"

    labels = np.arange(600) % 2
    texts = pa.array([make_text(seed, toxic) for seed, toxic in enumerate(labels)])
    network = train_network(texts, labels, Architecture(), TrainingSchedule())
    paired_texts = pa.array(
        [
            make_text(seed, toxic)
            for seed in range(1000, 1020)
            for toxic in (False, True)
        ]
    )
    assert (network.score(paired_texts)["score"] >= 0.5).tolist() == [False, True] * 20


def test_scores_are_valid_when_no_features_are_selected():
    texts = pa.array([generate_text(1), "", generate_text(1), ""])
    network = train_network(
        texts, np.array([0, 0, 1, 1]), Architecture(), TrainingSchedule(steps=3)
    )
    assert not any(map(len, network.keys.values()))
    assert all(0 <= score <= 1 for score in network.score(texts)["score"])


@pytest.fixture(scope="module")
def network(spark):
    texts = [
        generate_text(i) if i % 4 else inject_insults(generate_text(i), i)
        for i in range(160)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(160)]
    labels += [(0, 0), (None, 1), (1001, 0), (1005, None)]
    docs = make_edge_case_df(
        spark, [(i, text, "en", "web") for i, text in enumerate(texts)]
    )
    return fit_toxicity(
        docs,
        make_df(spark, labels, LABELS_SCHEMA),
        schedule=TrainingSchedule(steps=100),
    )


def test_generalizes_to_unseen_texts_and_spellings(spark, network):
    clean = [generate_text(500 + i) for i in range(20)]
    toxic = [
        inject_insults(text, i, ("GROBNAKS!", "zuzzvog"))
        for i, text in enumerate(clean)
    ]
    results = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, clean + toxic), network)
    )
    assert [results[i].score >= 0.5 for i in range(40)] == [False] * 20 + [True] * 20


def test_scores_match_unbatched_reference_implementation(spark, network):
    weights = network.weights
    architecture = network.architecture

    def iter_hidden_states(inputs, direction):
        state = np.zeros(architecture.hidden)
        for vector in inputs:
            input_proj = np.split(
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def score_window(inputs):
        hidden_states = np.hstack(
            [
                list(iter_hidden_states(inputs, 0)),
                list(iter_hidden_states(inputs[::-1], 1))[::-1],
            ]
        )
        attention_logits, values = weights["heads"] @ hidden_states.T
        logit = (
            np.average(values, weights=np.exp(attention_logits)) + weights["offset"][0]
        )
        return 1 / (1 + np.exp(-logit))

    texts = [
        generate_text(900, 7),
        generate_text(901, 70),
        inject_insults(generate_text(902, 70), 1),
    ]
    results = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, texts), network)
    )
    for doc_id, text in enumerate(texts):
        words = (tokenize_words(pa.array([word])) for word in text.split())
        inputs = [network.vectors(network.embed(word))[0] for word in words]
        last_start = max(len(inputs) - architecture.width, 0)
        windows = (
            inputs[start:][: architecture.width]
            for start in (*range(0, last_start, architecture.stride), last_start)
        )
        assert results[doc_id].score == pytest.approx(
            max(map(score_window, windows)), rel=1e-3
        )


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    texts = [
        generate_text(i, 20) if i % 4 else inject_insults(generate_text(i, 20), i)
        for i in range(60)
    ]

    def compute_scores(lang, flip_held_out):
        held_out = (zlib.crc32(str(i).encode()) % 5 == 0 for i in range(60))
        labels = [
            (i, int((i % 4 == 0) != (is_held_out and flip_held_out)))
            for i, is_held_out in enumerate(held_out)
        ]
        docs = make_documents_df(spark, texts, lang).replace("web", lang, "source")
        docs.write.parquet(f"{tmp_path}/{lang}/documents.parquet")
        make_df(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{lang}/labels.parquet"
        )
        return sorted(jobs.toxicity(spark, f"{tmp_path}/{lang}").collect())

    assert compute_scores("en", flip_held_out=False) == compute_scores(
        "de", flip_held_out=True
    )


def test_detects_insult_at_end_of_long_text(spark, network):
    docs = make_documents_df(spark, [f"{generate_text(1, 30_000)} grobnak zuzzvog"])
    result = score_toxicity(docs, network).first()
    assert result.score > 0.5 and result.worst_word > 29_950


def test_edge_case_rows_are_scored_as_non_toxic(spark, network):
    results = score_toxicity(make_edge_case_df(spark), network).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in results)
    assert all(row.score == 0 for row in results if row.doc_id in (1001, 1002, 1003))


def test_single_class_labels_or_empty_input_flag_nothing_as_toxic(spark, network):
    docs = make_documents_df(spark, ["some text"])
    untrained = fit_toxicity(docs, make_df(spark, [(0, 1)], LABELS_SCHEMA))
    assert score_toxicity(docs, untrained).first().score == 0
    assert (
        fit_toxicity(make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
        is None
    )
    assert score_toxicity(make_documents_df(spark, []), network).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored_df = (
        jobs.toxicity(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
