"""Quality rules that measure how much a document deviates from typical text in its language.

Each document gets two histograms: one over character classes and one over its language's most
frequent words. The reference distributions come from the other documents in the same language, and
a document is rejected if its Jensen-Shannon distance from either one exceeds a threshold.

Top-word lists and references are lookup tables with one row per language, for any number of
languages. As long as they are small enough to broadcast, texts are scanned twice and never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    length,
    lit,
    log2,
    posexplode,
    rint,
    row_number,
    size,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from railtide.llm import text_statistics as statistics
from railtide.llm.arrays import let, total
from railtide.llm.documents import filter_kept_rows, select_texts
from railtide.operators.lookup import Lookup, join_lookups
from railtide.sources.workspace import stage

# Proportions are summed as fixed-point integers so that results do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_UNLABELLED = ""
_HISTOGRAMS = ("character", "word")


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds.

    Distances range from 0 to 1. Both distance thresholds are widened to allow for the sampling noise
    expected at the document's length and for the noise of a reference built from few documents, so
    short texts and rare languages are not rejected just for their small sample size.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    common_words: int = 20


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each ``doc_id, text, lang`` row and flag whether to keep it.

    Returns one row per input row: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, character_distance, word_distance, reason, text_hash``.
    ``base_failed`` flags texts that are too short or too repetitive, and ``reason`` names the
    first rule that a document fails.

    A null or empty text has zero words and null distances, and is rejected as too short. The word
    distance is null if the language is null or empty, or has no other document to compare with. Word
    frequency ties are broken in code point order. Long texts are not truncated. Duplicate rows and
    null ids are evaluated normally, empty input gives empty output, and no other column is read.
    """
    lang = coalesce(col("lang").cast("string"), lit(_UNLABELLED))
    texts = select_texts(docs, lang.alias("lang"))
    metrics = stage(
        _compute_metrics(
            join_lookups(texts, _top_words_by_language(texts, rules)), rules
        )
    )
    # Outliers skew the mean, so a second pass recomputes the references without them.
    first_pass = stage(
        _apply_distance_thresholds(
            metrics.withColumn("kept", ~col("base_failed")), rules
        )
    )
    return _apply_distance_thresholds(
        first_pass.withColumnRenamed("word_distance", "rough_distance"), rules
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "character_distance",
        # If a language's documents are all far apart, none is an outlier; report the first pass.
        coalesce("word_distance", "rough_distance").alias("word_distance"),
        "reason",
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return filter_kept_rows(docs, evaluate_quality(docs, rules))


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the square root of the base-2 JS divergence; null if a histogram is null or empty."""

    def bin_divergence(p: Column, q: Column) -> Column:
        def kl_term(prob: Column) -> Column:
            return when(prob == 0, 0.0).otherwise(prob * log2(2 * prob / (p + q)))

        return (kl_term(p) + kl_term(q)) / 2

    return sqrt(
        F.abs(
            total(
                zip_with(
                    _normalise_histogram(counts),
                    _normalise_histogram(reference),
                    bin_divergence,
                ),
                "double",
            )
        )
    )


def _normalise_histogram(counts: Column) -> Column:
    return let(
        total(counts), lambda n: transform(counts, lambda count: try_divide(count, n))
    )


def _top_words_by_language(texts: DataFrame, rules: QualityRules) -> Lookup:
    """Build a lookup with each language's most frequent words in the ``listed`` column."""
    labelled = texts.filter(col("lang") != _UNLABELLED)
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words = (
        labelled.select(
            "lang", explode(statistics.extract_words(col("text"))).alias("word")
        )
        .groupBy("lang", "word")
        .count()
        # Referencing the count blocks predicate pushdown, so the regex runs once per distinct word.
        .filter(when(col("word").rlike(r"^[\p{L}\p{M}]+$"), col("count")) > 1)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word")))["word"].alias("listed"))
    )
    return Lookup.of(top_words, "lang")


def _compute_metrics(texts: DataFrame, rules: QualityRules) -> DataFrame:
    text = col("text")
    words = col("words")
    marked_chars = col("marked")
    features = (
        texts.withColumn("words", statistics.extract_words(text))
        .withColumn("windows", statistics.packed_window_hashes(words))
        .withColumn("marked", statistics.extract_marked_characters(text))
        .withColumn("word_chars", length(concat_ws("", words)).cast("long"))
    )
    character_counts = statistics.character_histogram(
        length(text), col("word_chars"), marked_chars
    )
    word_counts = statistics.word_histogram(words, col("listed"))
    return features.select(
        "doc_id",
        "text_hash",
        "lang",
        "word_chars",
        size(words).cast("long").alias("n_words"),
        statistics.count_in_class(marked_chars, "#*$%&|<>").alias("n_symbols"),
        statistics.count_duplicate_lines(text).alias("n_dup_lines"),
        statistics.count_repeated_words(words, col("windows")).alias("n_repeat_words"),
        character_counts.alias("character_counts"),
        when(col("listed").isNotNull(), word_counts).alias("word_counts"),
    ).withColumn("base_failed", _is_too_short(rules) | _is_repetitive(rules))


def _parts(counts: Column) -> Column:
    """Convert a histogram to fixed-point proportions, weighting documents equally in a reference."""
    return transform(
        _normalise_histogram(counts),
        lambda prob: rint(prob * _FIXED_POINT_SCALE).cast("long"),
    )


def _build_reference_histograms(metrics: DataFrame) -> Lookup:
    """Sum the fixed-point character and word histograms by language."""
    stack_args = (
        column for kind in _HISTOGRAMS for column in (lit(kind), col(f"{kind}_counts"))
    )
    bin_totals = (
        metrics.select(
            "lang", stack(lit(len(_HISTOGRAMS)), *stack_args).alias("kind", "counts")
        )
        .select("kind", "lang", posexplode(_parts(col("counts"))).alias("bin", "parts"))
        .groupBy("kind", "lang", "bin")
        .agg(F.sum("parts").alias("parts"))
    )

    def collect_histogram(kind: str) -> Column:
        bins = collect_list(when(col("kind") == kind, struct("bin", "parts")))
        return when(size(bins) > 0, sort_array(bins)["parts"]).alias(
            f"{kind}_reference"
        )

    return Lookup.of(
        bin_totals.groupBy("lang").agg(*map(collect_histogram, _HISTOGRAMS)), "lang"
    )


def _join_reference_histograms(metrics: DataFrame) -> DataFrame:
    """Add leave-one-out reference histograms built from each language's ``kept`` documents.

    The corpus-wide character distribution is added as a prior with the weight of one document.
    """
    references = _build_reference_histograms(metrics.filter("kept"))
    bin_totals = (
        references.table.select(posexplode("character_reference"))
        .groupBy("pos")
        .sum("col")
    )
    corpus_histogram = [weight for _, weight in sorted(bin_totals.collect())]
    prior = lit(
        [
            round(_FIXED_POINT_SCALE * weight / sum(corpus_histogram))
            for weight in corpus_histogram
        ]
    ).cast("array<long>")

    def leave_one_out(kind: str) -> Column:
        reference = col(f"{kind}_reference")
        doc_weights = _parts(col(f"{kind}_counts"))
        without_doc = zip_with(
            reference, doc_weights, lambda bin_total, weight: bin_total - weight
        )
        return when(col("kept"), without_doc).otherwise(reference)

    smoothed = zip_with(leave_one_out("character"), prior, lambda a, b: a + b)
    return join_lookups(metrics, references).withColumns(
        {
            "character_reference": coalesce(smoothed, prior),
            "word_reference": leave_one_out("word"),
        }
    )


def _apply_distance_thresholds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Recompute ``kept``, using the currently kept documents as the reference for distances."""

    def exceeds_threshold(kind: str, threshold: float) -> Column:
        counts = col(f"{kind}_counts")
        # Expected divergence of a sample of this size drawn from the reference itself.
        sampling_noise = try_divide(size(counts) - 1, 8 * math.log(2) * total(counts))
        # A reference averaged over n documents adds 1/n of a single document's divergence.
        correction = 1 + try_divide(
            lit(_FIXED_POINT_SCALE), total(col(f"{kind}_reference"))
        )
        return col(f"{kind}_distance") > sqrt(
            (threshold**2 + sampling_noise) * correction
        )

    distances = {
        f"{kind}_distance": jensen_shannon_distance(
            col(f"{kind}_counts"), col(f"{kind}_reference")
        )
        for kind in _HISTOGRAMS
    }
    reason = (
        when(_is_too_short(rules), "too_short")
        .when(_is_repetitive(rules), "repetitive")
        .when(
            exceeds_threshold("character", rules.max_character_distance),
            "unusual_characters",
        )
        .when(exceeds_threshold("word", rules.max_word_distance), "unusual_words")
    )
    scored = (
        _join_reference_histograms(metrics)
        .withColumns(distances)
        .withColumn("reason", reason)
    )
    flagged = scored.withColumn("kept", col("reason").isNull())
    return flagged.drop(*(f"{kind}_reference" for kind in _HISTOGRAMS))


def _is_too_short(rules: QualityRules) -> Column:
    return col("n_words") < rules.min_words


def _is_repetitive(rules: QualityRules) -> Column:
    return 100 * col("n_repeat_words") > rules.max_repeated_percent * col("n_words")
