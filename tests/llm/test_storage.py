import numpy as np
import pytest

from railtide.llm import jobs
from railtide.llm.kneser_ney import KneserNeyModel, fit_kneser_ney
from railtide.llm.lattice import PieceTrie
from railtide.llm.storage import load_model, save_model, load_or_fit_model
from railtide.llm.toxicity_network import ToxicityNetwork
from railtide.llm.whitening import Whitening
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from tests.support import make_df

# Every fourth text ends with a synthetic placeholder for an insult.
ROWS = [
    (i, generate_text(i, 40, lang) + " grobnak" * (i % 4 == 0), lang, "web")
    for i, lang in enumerate(["en", "de", "ru"] * 20)
]
LABELS = [(i, 1, int(i % 4 == 0)) for i in range(len(ROWS))]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.perplexity_quality, ["perplexity"]),
        (jobs.language_id, ["lang_pred", "score"]),
        (jobs.toxicity, ["score", "worst_word"]),
    ],
)
def test_saved_model_scores_new_unlabelled_batch(spark, tmp_path, job, columns):
    docs = make_df(spark, ROWS, DOCUMENTS_SCHEMA)
    labels = make_df(spark, LABELS, "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/first/documents.parquet")
    labels.write.parquet(f"{tmp_path}/first/labels.parquet")
    unlabelled = docs.selectExpr("doc_id", "text", "string(NULL) AS lang")
    unlabelled.write.parquet(f"{tmp_path}/later/documents.parquet")

    def score_batch(batch):
        result = job(spark, f"{tmp_path}/{batch}", model_folder=f"{tmp_path}/model")
        return sorted(result.select("doc_id", *columns).collect())

    first_scores = score_batch("first")
    assert len({row[1] for row in first_scores}) > 1
    assert score_batch("later") == first_scores


def test_saved_whitening_model_projects_new_batch_into_same_space(spark, tmp_path):
    vectors = list(
        enumerate(np.random.default_rng(3).normal(5, [1, 2, 3, 4], (50, 4)).tolist())
    )

    def whiten_batch(batch, rows):
        embeddings_df = make_df(spark, rows, "vec_id long, embedding array<double>")
        embeddings_df.write.parquet(f"{tmp_path}/{batch}/embeddings.parquet")
        result = jobs.whiten_embeddings(
            spark, f"{tmp_path}/{batch}", 3, f"{tmp_path}/model"
        )
        return dict(result.collect())

    first_batch = whiten_batch("first", vectors)
    later_batch = whiten_batch("later", [vectors[7], (50, None), (51, [1.0, 2.0])])
    assert len(first_batch[7]) == 3 and later_batch == {
        7: pytest.approx(first_batch[7]),
        50: None,
        51: None,
    }
    assert load_model(spark, Whitening, f"{tmp_path}/model").count == len(vectors)


def test_load_model_raises_on_missing_model_or_wrong_type(spark, tmp_path):
    assert (
        load_or_fit_model(spark, ToxicityNetwork, str(tmp_path), lambda: None) is None
    )
    with pytest.raises(FileNotFoundError):
        load_model(spark, KneserNeyModel, str(tmp_path))
    save_model(spark, fit_kneser_ney(make_documents_df(spark, [])), str(tmp_path))
    assert load_model(spark, KneserNeyModel, str(tmp_path)).tables.count() == 0
    with pytest.raises(FileNotFoundError, match="ToxicityNetwork"):
        load_model(spark, ToxicityNetwork, str(tmp_path))


def test_trie_returns_pieces_in_insertion_order():
    pieces = [b"ba", b"a", b"\0", b"abab", b"\xff\0"]
    assert PieceTrie(pieces).pieces() == pieces
