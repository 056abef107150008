from collections import Counter

import pytest

import corpus_pipeline
from railtide.sources.workspace import stage
from tests.llm.corpora import (
    make_edge_case_df,
    make_documents_df,
    replace_words,
    generate_text,
)

CLEAN_ROWS = [
    (i, generate_text(i, 200), "en", "web" if i % 5 else "books") for i in range(40)
]

# Synthetic junk and duplicates. The padded duplicate is longer, so it is kept over the original.
DIRTY_ROWS = [
    (50, generate_text(50, 200).replace(" ", "$$$ "), "en", "web"),
    (51, CLEAN_ROWS[1][1], "en", "web"),
    (52, f"{CLEAN_ROWS[2][1]}\n", "en", "web"),
    (53, replace_words(CLEAN_ROWS[3][1], 4, 1), "en", "web"),
]


@pytest.fixture(scope="module")
def results(spark):
    results = {"input": (docs := make_edge_case_df(spark, CLEAN_ROWS + DIRTY_ROWS))}
    for name, transform in corpus_pipeline.STAGES:
        results[name] = docs = stage(transform(spark, docs, ""))
    return results


def ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_filter_drops_only_expected_documents(results):
    counts = [ids(docs) for docs in list(results.values())[:4]]
    dropped = [set(before - after) for before, after in zip(counts, counts[1:])]
    assert dropped == [{50, 1001, 1002, 1003, 1009, 1010, None}, {51, 2, 1005}, {53}]


def test_stages_before_packing_preserve_schema_and_values(results):
    input_df = results["input"]
    for docs in list(results.values())[1:-1]:
        assert docs.dtypes == input_df.dtypes
    assert set(results["mixing"].collect()) < set(results["near_dedup"].collect())
    assert set(results["near_dedup"].collect()) < set(input_df.collect())


def test_packing_includes_every_sampled_copy(results):
    assert max(ids(results["mixing"]).values()) > 1
    assert ids(results["packing"].filter("start = 0")) == ids(results["mixing"])


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
