"""Language identification with unigram models over a public tokenizer's subword vocabulary.

Each language has its own token probabilities. The forward algorithm sums a text's likelihood over
all segmentations, so no language depends on a single tokenisation. The probabilities are fitted by
expectation maximisation (EM), one Spark job per pass.

The models score runs of letters, lowercased and prefixed with a space. No token spans a space, so
the likelihood factorises by word and each distinct word is scored once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from railtide.llm.batches import (
    SLICE_BYTES,
    WordCache,
    sizes_to_offsets,
    map_slices,
    cache_per_worker,
    split_words,
    segment_sums,
    resolve_tokenizer_path,
)
from railtide.llm.documents import select_texts, uniform
from railtide.llm.lattice import Lattice, PieceTrie, read_vocabulary
from railtide.sources.literals import literal_table
from railtide.sources.workspace import stage

UNDETERMINED = "und"

_LETTER_RUN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Maximum model size to collect and broadcast: about 2,500 languages of 50,000 tokens.
MOST_MODEL_BYTES = 512 << 20
# Smoothing mass, spread uniformly so that no token has zero probability in any language.
_UNSEEN_PROBABILITY_MASS = 0.01
# Expected counts are summed as fixed-point integers, so the result is independent of row order.
_FIXED_POINT_SCALE = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has shape (tokens, languages)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie

    def word_scores(self, words: list[str]) -> list[bytes]:
        """Return each word's log likelihoods by language as float32 bytes; zeros if no letters."""
        letter_runs = [_LETTER_RUN.findall(word.lower()) for word in words]
        lattice = Lattice(
            self.trie, [f" {run}".encode() for runs in letter_runs for run in runs]
        )
        run_scores = lattice.log_likelihood(self.log_probabilities)
        scores = segment_sums(run_scores, sizes_to_offsets(list(map(len, letter_runs))))
        return list(map(bytes, scores.astype(np.float32)))


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 2000,
    languages_per_block: int = 256,
    passes: int = 3,
) -> LanguageModel:
    """Fit a model on ``doc_id, text, lang``. Rows without a language or text add no token counts.

    Training uses a hash-based sample of about ``documents_per_language`` whole documents per
    language. All languages are fitted, ``languages_per_block`` at a time, and each adds four bytes
    per token. Raises ``ValueError`` if ``lang`` has more values than fit in ``MOST_MODEL_BYTES``.
    """
    resolved_path = resolve_tokenizer_path(
        vocabulary_path, "byte_bpe_multi_50k.tiktoken"
    )
    trie = PieceTrie(read_vocabulary(resolved_path))
    texts = select_texts(labelled_docs, col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    doc_counts_df = texts.groupBy("lang").count().orderBy(desc("count"), "lang")
    max_languages = MOST_MODEL_BYTES // (4 * trie.size)
    if len(doc_counts := dict(doc_counts_df.take(max_languages + 1))) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values, which no model has room for"
        )
    words = stage(_sample_word_counts(texts, doc_counts, documents_per_language))
    log_probabilities = np.full(
        (trie.size, len(doc_counts)), -np.log(trie.size), np.float32
    )
    for start in range(0, len(doc_counts), languages_per_block):
        block = log_probabilities[:, start : start + languages_per_block]
        reindexed = words.withColumn("language", col("language") - start)
        block_words = reindexed.filter(
            col("language").between(0, languages_per_block - 1)
        )
        for _ in range(passes):
            counts = _expected_counts(block_words, trie, block)
            fitted = counts / np.maximum(counts.sum(axis=0), 1)
            block[:] = np.log(
                (1 - _UNSEEN_PROBABILITY_MASS) * fitted
                + _UNSEEN_PROBABILITY_MASS / trie.size
            )
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(list(doc_counts), log_priors, log_probabilities, trie)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full text. Returns ``doc_id, lang_pred, score, text_hash``.

    ``score`` is the prediction's posterior probability; ties go to the more frequent language.
    Null texts and texts without letters get "und" with score 0, as do all texts if the model has
    no languages. Runs of letters are never truncated. Duplicate rows and null ids are scored
    normally, empty input gives empty output, and no other column is read.
    """
    if not model.languages:
        default_columns = lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        return select_texts(docs).select("doc_id", *default_columns, "text_hash")
    get_cache = cache_per_worker(
        docs.sparkSession, lambda: WordCache(model.word_scores)
    )
    languages = np.array(model.languages, object)
    log_priors = model.log_priors

    def predict_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        word_scores = np.frombuffer(
            b"".join(get_cache().values(words.distinct)), np.float32
        )
        word_scores = word_scores.reshape(-1, len(languages)).astype(np.float64)
        log_likelihood = segment_sums(word_scores.take(words.ids, axis=0), words.bounds)
        has_letter = log_likelihood[:, 0] < 0
        log_joint = log_likelihood + log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": np.where(
                has_letter, languages[log_joint.argmax(axis=1)], UNDETERMINED
            ),
            "score": np.where(has_letter, posterior, 0.0),
            "text_hash": batch["text_hash"],
        }

    schema = "doc_id long, lang_pred string, score double, text_hash long"
    # Memory per slice is proportional to its word count times the number of languages.
    return map_slices(
        select_texts(docs),
        predict_batch,
        schema,
        SLICE_BYTES * 8 // max(len(languages), 8),
    )


def _sample_word_counts(
    texts: DataFrame, doc_counts: dict[str, int], documents: int
) -> DataFrame:
    """Return ``language, word, count`` for a sample; ``language`` is a position in ``doc_counts``."""
    rates = [
        (lang, index, documents / count)
        for index, (lang, count) in enumerate(doc_counts.items())
    ]
    rates_df = literal_table(
        texts.sparkSession, rates, "lang string, language int, rate double"
    )
    letter_runs = regexp_extract_all(lower("text"), lit(_LETTER_RUN.pattern), 0)
    return (
        texts.join(broadcast(rates_df), "lang")
        .filter(uniform(lit("language"), "doc_id", "text_hash") < col("rate"))
        .select("language", explode(letter_runs).alias("word"))
        .groupBy("language", "word")
        .count()
    )


def _expected_counts(
    words: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    get_model_state = cache_per_worker(
        words.sparkSession, lambda: (trie, log_probabilities)
    )

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_trie, models = get_model_state()
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_rows = batch.filter(pc.equal(batch["language"], language))
                lattice = Lattice(
                    worker_trie,
                    [f" {word}".encode() for word in language_rows["word"].to_pylist()],
                )
                model = models[:, language].astype(np.float64)
                expected = lattice.expected_counts(
                    model, language_rows["count"].to_numpy()
                )
                totals[language] = totals.get(language, 0) + expected
        for language, expected in totals.items():
            scaled_counts = np.rint(expected * _FIXED_POINT_SCALE).astype(np.int64)
            flat_indices = np.flatnonzero(scaled_counts) * models.shape[1] + language
            yield pa.record_batch(
                {"cell": flat_indices, "parts": scaled_counts[scaled_counts > 0]}
            )

    totals_df = (
        words.mapInArrow(run_e_step, "cell long, parts long")
        .groupBy("cell")
        .sum("parts")
    )
    flat_indices, scaled_counts = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    counts = np.zeros(log_probabilities.shape)
    counts.reshape(-1)[flat_indices] = scaled_counts
    return counts
