"""Jobs that run an operator on a data folder's full ``documents`` table and return a flat report.

Jobs that fit a model accept a ``model_folder``. If it contains a saved model, that model is loaded
and no labels are read; otherwise a new model is fitted and saved there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from railtide.llm.documents import bounded_sample, fold_by_doc_id, filter_by_ids
from railtide.llm.exact_dedup import find_exact_duplicates
from railtide.llm.fingerprints import SCALE, fingerprint_documents
from railtide.llm.kneser_ney import KneserNeyModel, fit_kneser_ney
from railtide.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from railtide.llm.licences import COMMON_NOTICES, scan_licences
from railtide.llm.mixing import mix_sources, compute_source_rates
from railtide.llm.near_dedup import find_near_duplicates
from railtide.llm.packing import pack_documents
from railtide.llm.periodic_runs import find_periodic_runs
from railtide.llm.perplexity import classify_out_of_sample, fold_by_text
from railtide.llm.personal_data import sanitise
from railtide.llm.quality_rules import evaluate_quality
from railtide.llm.sketching import SimilarityConfig
from railtide.llm.spans import IDENTIFIER_PATTERNS
from railtide.llm.storage import load_or_fit_model
from railtide.llm.toxicity import fit_toxicity, score_toxicity
from railtide.llm.toxicity_network import ToxicityNetwork
from railtide.llm.whitening import Whitening, fit_whitening, whiten


def near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return find_near_duplicates(
        _read_table(spark, data_dir), SimilarityConfig(threshold)
    ).drop("text_hash")


def perplexity_quality(
    spark: SparkSession,
    data_dir: str,
    keep_quantile: float = 0.9,
    max_trusted: int | None = None,
    folds: int = 2,
    model_folder: str | None = None,
) -> DataFrame:
    """Compute each document's perplexity and its rank within its language.

    Training uses all documents whose ``quality`` label is 1, unless ``max_trusted`` limits the
    sample for a trial run. Each of the ``folds`` is scored by a model fitted on the other folds,
    so no text is scored by a model that was trained on it.
    """
    docs = _read_table(spark, data_dir)

    def fit(held_out_fold: int) -> KneserNeyModel:
        positive_ids = (
            _read_table(spark, data_dir, "labels")
            .filter("quality = 1")
            .select("doc_id")
        )
        train_ids = (
            positive_ids
            if max_trusted is None
            else bounded_sample(positive_ids, max_trusted)
        )
        return fit_kneser_ney(
            filter_by_ids(docs.filter(fold_by_text(folds) != held_out_fold), train_ids)
        )

    def get_fold_model(fold: int) -> KneserNeyModel:
        folder = model_folder and f"{model_folder}/fold-{fold}-of-{folds}"
        return load_or_fit_model(spark, KneserNeyModel, folder, lambda: fit(fold))

    return classify_out_of_sample(docs, get_fold_model, folds, keep_quantile).drop(
        "text_hash"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and report each chunk's position."""
    chunks = pack_documents(_read_table(spark, data_dir), tokenizer_path=tokenizer_path)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def language_id(
    spark: SparkSession,
    data_dir: str,
    vocabulary_path: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each document's language, holding out 25% of documents to evaluate accuracy."""
    docs = _read_table(spark, data_dir)
    held_out = fold_by_doc_id(4).eqNullSafe(2)

    def fit() -> LanguageModel:
        return fit_language_model(docs.filter(~held_out), vocabulary_path)

    predictions = identify_languages(
        docs, load_or_fit_model(spark, LanguageModel, model_folder, fit)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Score each document's toxicity, holding out 20% of labels to evaluate accuracy."""
    docs = _read_table(spark, data_dir)
    held_out = fold_by_doc_id(5).eqNullSafe(0)

    def fit() -> ToxicityNetwork | None:
        return fit_toxicity(
            docs, _read_table(spark, data_dir, "labels").filter(~held_out)
        )

    network = load_or_fit_model(spark, ToxicityNetwork, model_folder, fit)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "worst_word",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personal identifiers (PII), and terms that reveal them, in each document.

    Spans are reported by offset, never by content. ``base_sha256`` hashes the identifier spans.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return sanitise(_read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_PATTERNS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ("secret", "term")
        ),
        size("spans").cast("long").alias("n_spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_table(spark, data_dir)).drop("text_hash")


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the corpus in random order, downsampling large sources and upsampling small ones."""
    docs = _read_table(spark, data_dir)
    return mix_sources(
        docs, compute_source_rates(docs, temperature=temperature, epochs=epochs), seed
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence families and terms, and locate the four common notices."""
    common_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*COMMON_NOTICES)
    )
    return scan_licences(_read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(common_findings).cast("long").alias("n_base"),
        array_min(common_findings["word"]).alias("first_word"),
        array_max(common_findings["word"]).alias("last_word"),
        _format_distinct_values(common_findings["label"]).alias("base_labels"),
        _format_distinct_values(col("findings")["label"]).alias("labels"),
        "score",
        "expression",
        "terms",
        "permitted",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, line and symbol counts, and its plausibility for its language."""
    return evaluate_quality(_read_table(spark, data_dir)).drop("text_hash")


def collapse_runs(
    spark: SparkSession, data_dir: str, min_length: int = 12
) -> DataFrame:
    """Locate consecutive repeats in each document and return its text with them collapsed."""
    return find_periodic_runs(_read_table(spark, data_dir), min_length)


def whiten_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Whiten each vector in the ``embeddings`` table into uncorrelated, unit-variance components.

    Vectors from different batches are comparable only if whitened with the same saved model.
    """
    embeddings = _read_table(spark, data_dir, "embeddings")

    def fit() -> Whitening:
        return fit_whitening(embeddings, components)

    return whiten(embeddings, load_or_fit_model(spark, Whitening, model_folder, fit))


def document_fingerprints(
    spark: SparkSession, data_dir: str, scale: int = SCALE
) -> DataFrame:
    """Fingerprint each document, sampling its shingles at a rate of ``1 / scale``."""
    return fingerprint_documents(_read_table(spark, data_dir), scale)


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _format_distinct_values(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")
