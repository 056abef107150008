from collections import Counter

import pytest
from pyspark.sql.functions import col

from railtide.llm.documents import filter_kept_rows, select_texts
from tests.support import make_df

SCHEMA = "doc_id long, text string, key string, kept string"

# Synthetic rows. Duplicates of one row make up a third of the table, and one doc_id has two texts.
NORMAL_ROWS = [(i, f"text {i}", "a", None) for i in range(400)]
EDGE_CASE_ROWS = [
    *[(1000, "the same", "b", None)] * 200,
    (1000, "the same", "a", "differs elsewhere"),
    (1000, "unwanted", "a", None),
    *[(1001, "unwanted", "a", None)] * 3,
    *[(None, None, None, None)] * 2,
]


def compute_keep_flags(docs):
    return select_texts(docs).withColumn("kept", ~col("text").rlike("unwanted|7$"))


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("once", [False, True])
def test_filter_returns_only_kept_rows_and_preserves_columns(
    spark, request, large, once
):
    if large:
        request.getfixturevalue("as_if_large")
    docs = make_df(spark, NORMAL_ROWS + EDGE_CASE_ROWS, SCHEMA)
    expected = [row for row in NORMAL_ROWS if row[0] % 10 != 7]
    expected += (
        [EDGE_CASE_ROWS[200], EDGE_CASE_ROWS[-1]]
        if once
        else [row for row in EDGE_CASE_ROWS if row[1] != "unwanted"]
    )
    assert Counter(
        map(tuple, filter_kept_rows(docs, compute_keep_flags(docs), once).collect())
    ) == Counter(expected)


def test_dropping_few_rows_uses_anti_join_without_shuffle(spark, capsys):
    docs = make_df(spark, NORMAL_ROWS, SCHEMA)
    filter_kept_rows(docs, compute_keep_flags(docs), once=True).explain()
    plan = capsys.readouterr().out
    assert (
        "LeftAnti" in plan and "hashpartitioning" not in plan and "Window" not in plan
    )
