import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from railtide.llm import exact_dedup, jobs, jobs_sql
from railtide.llm.documents import select_texts
from railtide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    assert_matches_sql,
    make_edge_case_df,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        text = text or ""
        groups[re.sub("[ \t-\r]", "", text)].append(
            (-len(text), doc_id is None, doc_id)
        )
    return Counter(
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    )


def test_job_matches_sql(spark, medium_dir):
    result_df = jobs.exact_dedup(spark, medium_dir)
    assert_matches_sql(result_df, jobs_sql.EXACT_DUPLICATE_GROUPS, medium_dir)


@pytest.mark.parametrize("ranges", [1, 23])
def test_groups_match_brute_force_regardless_of_range_partitioning(spark, ranges):
    texts = [
        f"one {' ' * (i % 7)}text" if i % 3 else generate_text(i % 40, 8)
        for i in range(300)
    ]
    rows = [
        (i, text, "en", "web")
        for i, text in enumerate([*texts, "One text", "one text"])
    ]
    result_df = find_exact_duplicates(make_edge_case_df(spark, rows), ranges).drop(
        "text_hash"
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force(
        rows + make_edge_case_rows()
    )


def test_large_duplicate_group_is_split_across_ranges(spark):
    docs_df = make_documents_df(
        spark, ["copy" if i % 2 else f"same opening words {i}" for i in range(2000)]
    )
    range_sizes = (
        exact_dedup._runs_by_range(select_texts(docs_df), 20)
        .groupBy("range")
        .count()
        .collect()
    )
    assert max(row["count"] for row in range_sizes) < 200


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = make_edge_case_df(
        spark, [(1, "a b", "en", "web"), (2, "a  b", "de", "web")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [2, 1003, None, 1005, 1006, 1006, 1008, 1009, 1010]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected)


def test_empty_input_returns_empty_results(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        find_exact_duplicates(docs_df).isEmpty()
        and drop_exact_duplicates(docs_df).isEmpty()
    )
