import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from railtide.llm import jobs, jobs_sql, linking
from railtide.llm.components import connected_components
from railtide.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from railtide.llm.sketching import (
    EMPTY_BIN,
    SimilarityConfig,
    fast_sketch,
    parity_bitmaps,
    build_shingle_sets,
)
from tests.llm.corpora import (
    assert_matches_sql,
    make_edge_case_df,
    make_edge_case_rows,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import make_df


def shingles(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force(rows, threshold_pct):
    shingle_sets, labels = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = Counter()
    for (doc_id, *_), label, doc_shingles in zip(rows, labels, shingle_sets):
        ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        min_id = min(ids, default=None)
        expected[doc_id, len(doc_shingles), min_id, doc_id == min_id] += 1
    return expected


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_job_matches_sql(spark, medium_dir):
    result = jobs.near_dedup(spark, medium_dir)
    assert_matches_sql(result, jobs_sql.NEAR_DUPLICATE_COMPONENTS, medium_dir)


def test_job_links_at_85_percent_jaccard_but_not_84(spark, tmp_path):
    texts = [
        *(
            make_numbered_words(0, 104),
            make_numbered_words(0, 89),
            make_numbered_words(200, 304),
            make_numbered_words(200, 288),
        ),
        *(replace_words(generate_text(i % 3, 150), i % 5, i) for i in range(45)),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = Counter(map(tuple, jobs.near_dedup(spark, str(tmp_path)).collect()))
    assert actual == brute_force(list(enumerate(texts)), 85)
    assert {(1, 85, 0, False), (3, 84, 3, True)} <= set(actual)


@pytest.mark.parametrize("texts", [[], [None, None, "", "", " \n"]])
def test_deduplication_keeps_null_and_blank_texts(spark, texts):
    docs = make_documents_df(spark, texts)
    assert sorted(drop_near_duplicates(docs).collect()) == sorted(docs.collect())


def test_matches_brute_force_with_small_tiles_and_quotas(spark):
    original = generate_text(1, 150)
    passage = generate_text(2, 200)
    texts = [
        *(replace_words(original, i % 6, i) for i in range(120)),
        *(replace_words(replace_words(original, 4, 999), i % 2, i) for i in range(30)),
        *(f"{passage} {generate_text(i, 15 + i)}" for i in range(10, 50)),
        *(make_numbered_words(1000 + 10 * i, 1104 + 10 * i) for i in range(12)),
        # Threshold boundary: a pair sharing 80 of 100 shingles is linked; one sharing 79 is not.
        *(
            make_numbered_words(0, 104),
            make_numbered_words(0, 84),
            make_numbered_words(200, 304),
            make_numbered_words(200, 283),
        ),
        *("Two  Words", "two\nwords", "two words more", "É", "é"),
    ]
    random.Random(0).shuffle(texts)
    rows = [(i, text, "en", "web") for i, text in enumerate(texts)]
    result = find_near_duplicates(
        make_edge_case_df(spark, rows), tile_side=16, quota=2
    ).drop("text_hash")
    assert Counter(map(tuple, result.collect())) == brute_force(
        rows + make_edge_case_rows(), 80
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    tiles, make_tiles = [], linking._tiles

    def capture_tiles(*args):
        tiles.append(make_tiles(*args))
        return tiles[-1]

    monkeypatch.setattr(linking, "_tiles", capture_tiles)
    texts = [
        f"{generate_text(1, 100)} {make_numbered_words(20 * i, 20 * i + 20)}"
        for i in range(600)
    ]
    result = find_near_duplicates(make_documents_df(spark, texts), tile_side=128)
    assert result.filter("kept").count() == len(texts)
    assert tiles[0].filter("size(members) > 16").isEmpty()


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200)), (7, 7)]
    actual = connected_components(
        make_df(spark, edges * 2, "node long, partner long")
    ).collect()
    assert sorted(actual) == [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in range(101, 200)),
    ]


@pytest.mark.parametrize("size", [2, 40, 4000])
def test_sketch_fills_all_bins_and_estimates_jaccard_similarity(size):
    texts = [
        make_numbered_words(0, size),
        make_numbered_words(size // 2, size + size // 2),
        "single",
        "",
    ]
    sketch = fast_sketch(build_shingle_sets(pa.array(texts), 1), 1024)
    assert (sketch[:3] != EMPTY_BIN).all() and (sketch[3] == EMPTY_BIN).all()
    assert (sketch[0] == sketch[1]).mean() == pytest.approx(1 / 3, abs=0.05)


def test_parity_bitmap_distance_never_exceeds_symmetric_difference():
    texts = [
        replace_words(generate_text(3, 900), edits, edits)
        for edits in (0, 1, 5, 60, 400)
    ]
    bitmaps = parity_bitmaps(build_shingle_sets(pa.array(texts), 5))
    for a, b in combinations(range(len(texts)), 2):
        diff_size = len(shingles(texts[a]) ^ shingles(texts[b]))
        assert 0 < np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum() <= diff_size


@pytest.mark.parametrize("threshold", [0.8, 0.85, 1.0])
def test_lsh_bands_meet_target_miss_rate(threshold):
    config = SimilarityConfig(threshold)
    assert (1 - threshold**config.band_rows) ** config.bands <= config.miss_rate
