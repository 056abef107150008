import math
import random
import re
import string
import zlib

import numpy as np
import pytest

from railtide.llm import jobs, language_id
from railtide.llm.language_id import fit_language_model, identify_languages
from railtide.llm.lattice import Lattice, PieceTrie
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_df,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import make_df

LANGUAGES = ("en", "de", "ru")
PIECES = [b"a", b"b", b"ab", b"ba", b"abab", b"bbb"]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_forward_and_backward_sums_match_enumeration():
    probabilities = np.array([0.3, 0.2, 0.2, 0.1, 0.15, 0.05])
    words = [b"ababab", b"b", b"abbbbaba"]
    weights = np.array([2, 1, 5])
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        segmentations = [
            (piece_ids, math.prod(probabilities[piece_ids]))
            for piece_ids in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for piece_ids, prob in segmentations:
            np.add.at(counts, piece_ids, weight * prob / likelihoods[-1])
    lattice = Lattice(PieceTrie(PIECES), words)
    assert np.exp(lattice.log_likelihood(np.log(probabilities))) == pytest.approx(
        likelihoods
    )
    assert lattice.expected_counts(np.log(probabilities), weights) == pytest.approx(
        counts
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 80, LANGUAGES[i % 3]), LANGUAGES[i % 3], "web")
        for i in range(60)
    ]
    return fit_language_model(make_edge_case_df(spark, rows))


def test_classifies_unseen_documents_using_full_text(spark, model):
    texts = [generate_text(100 + i, 8, LANGUAGES[i % 3]) for i in range(60)]
    texts += [
        generate_text(1, 40).upper(),
        f"{generate_text(2, 3000)} {generate_text(3, 9000, 'de')}",
    ]
    predictions = collect_by_doc_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert [predictions[i].lang_pred for i in range(62)] == [
        LANGUAGES[i % 3] for i in range(62)
    ]
    assert all(0.9 < row.score <= 1 for row in predictions.values())


def reference_likelihood(model, text):
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(model.trie.pieces())
    }
    log_likelihood = 0
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        word_bytes, forward = f" {word}".encode(), [np.zeros(len(model.languages))]
        for end in range(1, len(word_bytes) + 1):
            path_log_probs = [
                forward[start]
                + model.log_probabilities[piece_to_id[word_bytes[start:end]]]
                for start in range(end)
                if word_bytes[start:end] in piece_to_id
            ]
            forward.append(np.logaddexp.reduce(path_log_probs))
        log_likelihood += forward[-1]
    return log_likelihood


def test_scores_match_reference_forward_pass_including_long_words(spark, model):
    long_word = re.sub("[ .]", "", generate_text(7, 400, "de"))[:1000]
    actual = np.frombuffer(model.word_scores([long_word])[0], np.float32)
    assert actual == pytest.approx(reference_likelihood(model, long_word), rel=1e-6)

    texts = ["q", "x, y", "the der"]
    predictions = collect_by_doc_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    for doc_id, text in enumerate(texts):
        joint = np.exp(reference_likelihood(model, text) + model.log_priors)
        expected = model.languages[joint.argmax()], pytest.approx(
            joint.max() / joint.sum(), rel=1e-4
        )
        assert predictions[doc_id][1:3] == expected


def test_fit_raises_when_languages_exceed_model_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_MODEL_BYTES", 500_000)
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_model(
            make_df(
                spark, [(1, "a", lang, "web") for lang in LANGUAGES], DOCUMENTS_SCHEMA
            )
        )


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, tmp_path):
    rows = [
        (i, generate_text(i, 5, LANGUAGES[i % 3]), LANGUAGES[i % 3], "web")
        for i in range(40)
    ]
    relabeled_rows = [
        (i, text, "xx" if zlib.crc32(str(i).encode()) % 4 == 2 else lang, "books")
        for i, text, lang, _ in rows
    ]

    def run_job(name, input_rows):
        make_df(spark, input_rows, DOCUMENTS_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        return sorted(jobs.language_id(spark, f"{tmp_path}/{name}").collect())

    assert run_job("usual", rows) == run_job("changed", relabeled_rows)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_edge_case_df(
        spark, [(1, "12 + 3 😀 ́", "en", "web"), (2, "漢", "en", "web")]
    )
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == docs_df.count()
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        1001,
        1002,
        1003,
        None,
    }
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_identifies_every_language_in_large_label_set(spark):
    # Synthetic languages generated from random letters.
    rng = random.Random(0)
    alphabet = string.ascii_lowercase + " " * 4
    rows = [
        (i, "".join(rng.choices(alphabet, k=80)), f"dialect{i}", "web")
        for i in range(300)
    ]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    predictions = collect_by_doc_id(
        identify_languages(docs_df, fit_language_model(docs_df))
    )
    assert [predictions[row[0]].lang_pred for row in rows] == [row[2] for row in rows]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents_df(spark, []), passes=1)
    assert identify_languages(make_documents_df(spark, []), empty_model).count() == 0
    assert identify_languages(make_documents_df(spark, ["text"]), empty_model).first()[
        1:3
    ] == ("und", 0)


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out = (
        jobs.language_id(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert 200 < len(held_out) < 300
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
