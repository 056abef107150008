"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is Poisson distributed with that mean, so the same rule downsamples large sources and upsamples
small ones. Sampling is hash-based, so it is deterministic across reruns and task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from railtide.llm.arrays import indices, let
from railtide.llm.documents import get_shuffle_partitions, uniform, text_or_empty
from railtide.sources.literals import literal_table
from railtide.sources.workspace import stage

_COPIES_PER_TASK = 1024


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    unit: str = "characters",
) -> DataFrame:
    """Compute sampling rates, returning one row per source: ``source, size, target_weight, rate``.

    ``weights`` gives the target proportions, normalised to sum to 1 over the sources present;
    omitted sources get weight 0. By default, weights follow ``size ** (1 / temperature)``.
    The mixture is ``epochs`` times the size of the input. ``unit`` is "documents" or
    "characters", where the end of a document counts as one character.
    """
    size_exprs = {"documents": lit(1), "characters": length(text_or_empty()) + 1}
    if unit not in size_exprs:
        raise ValueError(f"unit must be one of {', '.join(size_exprs)}")
    if temperature <= 0 or epochs < 0 or min((weights or {}).values(), default=0) < 0:
        raise ValueError(
            "temperature must be positive, and epochs and weights not negative"
        )
    sources = stage(
        docs.groupBy(_source_column()).agg(F.sum(size_exprs[unit]).alias("size"))
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = literal_table(
            docs.sparkSession, [*weights.items()], "name string, weight double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
    total_weight, total_size = sources.agg(F.sum("weight"), F.sum("size")).first()
    target_weight = coalesce("weight", lit(0.0)) / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_size or 0)) / col("size")
    return sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample each document at its source's rate and globally shuffle the copies.

    ``rates`` is the output of ``compute_source_rates``, called with its defaults if omitted.
    Returns the columns of ``docs`` and, with ``annotate``, ``copy`` (zero-based),
    ``target_weight``, ``rate`` and ``shuffle_key``, which replace input columns of those names.
    The output is sorted by ``shuffle_key`` within and across partitions.

    A null source is treated as a separate source, and a null text as empty. Sampling hashes the id
    and text, so null ids are sampled independently and duplicate rows get equal counts. Sources
    without a rate are dropped. Empty input gives empty output.
    """
    rates = compute_source_rates(docs) if rates is None else rates
    hashed_docs = docs.select(
        struct("*").alias("row"),
        _source_column(),
        xxhash64(lit(seed), col("doc_id").cast("long"), text_or_empty()).alias("draw"),
    )
    with_counts = hashed_docs.join(
        rates.select(col("source").alias("name"), "target_weight", "rate"),
        col("source").eqNullSafe(col("name")),
    ).withColumn("copies", poisson_quantile(col("rate"), uniform("draw")))
    has_high_rate = not rates.filter(col("rate") > _COPIES_PER_TASK).isEmpty()
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    annotation_columns = (
        ["copy", "target_weight", "rate", "shuffle_key"] if annotate else []
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in annotation_columns
    ]
    return (
        _replicate_rows(with_counts, has_high_rate)
        .withColumn("shuffle_key", uniform("draw", "copy"))
        # The keys are uniform, so range partition bounds are known without a sampling pass.
        .repartitionById(
            n_partitions, floor(col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
        .select(*passthrough_columns, *annotation_columns)
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are computed in log space because ``exp(-mean)`` underflows for a large mean.
    """

    def invert_cdf(target_probability: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            cumulative = acc["cumulative"] + exp(acc["log_term"])
            return struct(
                (acc["log_term"] + log(mean / (count + 1))).alias("log_term"),
                cumulative.alias("cumulative"),
                (acc["count"] + (cumulative <= target_probability).cast("int")).alias(
                    "count"
                ),
            )

        initial = struct(
            (-mean).alias("log_term"),
            lit(0.0).alias("cumulative"),
            lit(0).alias("count"),
        )
        # The tail probability beyond this count is negligible at double precision.
        n_terms = ceil(mean + 10 * sqrt(mean) + 12).cast("int")
        return aggregate(indices(n_terms), initial, add_term)["count"]

    return when(mean > 0, let(probability, invert_cdf)).otherwise(0)


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _replicate_rows(with_counts: DataFrame, has_high_rate: bool) -> DataFrame:
    """Explode to one row per copy, repartitioning high-rate documents in batches to avoid skew."""
    batches = with_counts.withColumn("first", lit(0))
    if has_high_rate:
        is_high_rate = col("rate") > _COPIES_PER_TASK
        batch_starts = sequence(lit(0), col("copies"), lit(_COPIES_PER_TASK))
        high_rate_batches = (
            with_counts.filter(is_high_rate)
            .withColumn("first", explode(batch_starts))
            .withColumn("copies", least(expr("copies - first"), lit(_COPIES_PER_TASK)))
            .repartition(
                get_shuffle_partitions(with_counts.sparkSession), "draw", "first"
            )
        )
        batches = batches.filter(~is_high_rate).unionByName(high_rate_batches)
    copies = batches.withColumn("copy", explode(let(col("copies"), indices)))
    return copies.withColumn("copy", col("first") + col("copy"))
