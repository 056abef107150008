import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from railtide.llm import jobs
from railtide.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_df
from tests.support import make_df, collect_sorted_tuples


def inverse_cdf(mean, probability):
    count, cumulative = -1, 0.0
    while cumulative <= probability:
        count += 1
        cumulative += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 8000 + ["books"] * 1500 + [None] * 499 + ["rare"]
    return make_df(
        spark,
        [(i, "abc", "en", source) for i, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def test_poisson_quantile_matches_inverse_cdf_including_large_means(spark):
    cases = [(mean, p / 20) for mean in (0.01, 1.0, 7.5, 2000.0) for p in range(1, 20)]
    cases_df = make_df(spark, [*cases, (0.0, 0.9)], "mean double, p double")
    actual = collect_sorted_tuples(
        cases_df.withColumn("n", poisson_quantile(col("mean"), col("p")))
    )
    assert actual == [(0.0, 0.9, 0), *((*case, inverse_cdf(*case)) for case in cases)]


def test_mixture_matches_target_weights_and_is_globally_shuffled(skewed):
    weights = {"web": 4, "books": 3, None: 2, "rare": 1, "absent": 5}
    mixed = mix_sources(
        skewed, compute_source_rates(skewed, weights, epochs=2)
    ).collect()
    counts = Counter(row.source for row in mixed)
    assert counts == pytest.approx(
        {"web": 8000, "books": 6000, None: 4000, "rare": 2000}, rel=0.07
    )
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert Counter(row.source for row in mixed[:2000])["rare"] == pytest.approx(
        200, rel=0.25
    )
    assert sorted(row.copy for row in mixed if row.source == "rare") == [
        *range(counts["rare"])
    ]


def test_job_sampling_matches_reference_implementation(spark, tmp_path):
    rows = [(i, "x" * (i % 50), "en", "web" if i % 9 else "books") for i in range(300)]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sizes = Counter(source for _, text, _, source in rows for _ in range(len(text) + 1))
    rate_scale = sizes.total() / sum(map(math.sqrt, sizes.values()))

    def hash_parts(*parts):
        state = 42
        for part in parts:
            state = xxhash.xxh64_intdigest(part, state)
        return state

    def sample_copy_count(doc_id, text, source):
        row_hash = hash_parts(bytes(4), doc_id.to_bytes(8, "little"), text.encode())
        probability = (hash_parts(row_hash.to_bytes(8, "little")) >> 11) / 2**53
        return inverse_cdf(rate_scale / math.sqrt(sizes[source]), probability)

    expected = [
        (i, n)
        for i, text, _, source in rows
        for n in range(sample_copy_count(i, text, source))
    ]
    assert (
        collect_sorted_tuples(
            jobs.source_mixture(spark, str(tmp_path)), "doc_id", "copy"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_temperature_flattens_source_distribution(spark):
    docs = make_df(
        spark,
        [(1, "x" * 899, "en", "big"), (2, "x" * 99, "en", "small")],
        DOCUMENTS_SCHEMA,
    )
    assert collect_sorted_tuples(compute_source_rates(docs)) == [
        ("big", 900, 0.75, pytest.approx(750 / 900)),
        ("small", 100, 0.25, 2.5),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(skewed):
    mixed = mix_sources(skewed).collect()
    assert mix_sources(skewed.repartition(5)).collect() == mixed
    assert mix_sources(skewed, seed=1).collect() != mixed


def test_preserves_columns_of_edge_case_rows(spark):
    docs = make_edge_case_df(spark)
    rates = compute_source_rates(docs, {"web": 1, None: 1}, epochs=20, unit="documents")
    mixed = mix_sources(docs, rates, annotate=False)
    assert set(mixed.collect()) == {
        row for row in docs.collect() if row.source != "books"
    }
    assert dict(mix_sources(docs, rates).dtypes)["rate"] == "double"
