"""Classify document quality by per-language perplexity under a model trained on trusted text."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from railtide.llm.documents import join_aggregates, text_or_empty
from railtide.llm.kneser_ney import KneserNeyModel, compute_perplexities
from railtide.sources.workspace import releasing_shuffles, stage, stage_result

# Log-perplexity histogram resolution. Scores in the same bin (about 0.1% wide) count as tied.
_BINS_PER_NAT = 1000


def classify_by_perplexity(
    docs: DataFrame, model: KneserNeyModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Score ``doc_id, text, lang`` and mark documents below ``keep_quantile`` per language as kept.

    Returns one row per input row: ``doc_id, lang, n_words, perplexity, quantile, bucket, kept,
    text_hash``. ``quantile`` is the fraction of same-language documents with lower perplexity, so
    ties are kept or dropped together. ``bucket`` is the tertile: head, middle or tail. Quantiles
    come from a histogram of all documents, which scales to any number of documents per language.

    Text that is null or has no words gets a null perplexity, quantile and bucket, and is not kept.
    Null languages form their own group. Duplicate rows are all counted and get identical results,
    and ids may be null. Long text is scored in full. Empty input returns no rows, and extra columns
    are ignored.
    """
    return _classify_by_quantile(
        compute_perplexities(docs, model, col("lang").cast("string")), keep_quantile
    )


def classify_out_of_sample(
    docs: DataFrame,
    model_factory: Callable[[int], KneserNeyModel],
    num_folds: int = 2,
    keep_quantile: float = 0.9,
) -> DataFrame:
    """Out-of-fold ``classify_by_perplexity``, for a corpus that includes the training documents.

    A model rates its training texts a thousand times more likely than unseen text. To avoid this
    leakage, each fold from ``fold_by_text`` is scored by ``model_factory(fold)``, which must return
    a model trained without that fold. Only one model is held at a time.
    """

    def score_fold(fold: int) -> DataFrame:
        holdout_df = docs.filter(fold_by_text(num_folds) == fold)
        return compute_perplexities(
            holdout_df, model_factory(fold), col("lang").cast("string")
        )

    with releasing_shuffles(docs.sparkSession):
        fold_dfs = [
            stage_result(docs.sparkSession, partial(score_fold, fold))
            for fold in range(num_folds)
        ]
    return _classify_by_quantile(reduce(DataFrame.union, fold_dfs), keep_quantile)


def fold_by_text(num_folds: int) -> Column:
    """Assign a fold by hashing the text, so that exact duplicates share a fold."""
    return pmod(xxhash64(text_or_empty(), lit("fold")), lit(num_folds))


def _classify_by_quantile(scores_df: DataFrame, keep_quantile: float) -> DataFrame:
    bin_index = floor(log("perplexity") * _BINS_PER_NAT).alias("step")
    binned_df = stage(
        scores_df.withColumn(
            "perplexity", when(col("n_words") > 0, col("perplexity"))
        ).withColumn("cell", struct("lang", bin_index))
    )
    lang_window = Window.partitionBy("cell.lang")
    count_below = F.sum("count").over(lang_window.orderBy("cell.step")) - col("count")
    quantiles_df = (
        binned_df.filter("n_words > 0")
        .groupBy("cell")
        .count()
        .select(
            "cell", (count_below / F.sum("count").over(lang_window)).alias("quantile")
        )
    )
    tertile = floor(3 * col("quantile")).cast("int")
    return join_aggregates(binned_df, quantiles_df, "cell", "left").select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "quantile",
        get(lit(["head", "middle", "tail"]), tertile).alias("bucket"),
        coalesce(col("quantile") < keep_quantile, lit(False)).alias("kept"),
        "text_hash",
    )
