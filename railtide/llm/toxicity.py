"""Toxicity scores from a bidirectional GRU with attention, over all overlapping windows of a text.

The network is small and is trained with NumPy on a bounded sample of labelled documents. It is then
broadcast, so each task scores its own partition without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length

from railtide.llm.batches import map_slices, cache_per_worker
from railtide.llm.documents import bounded_sample, select_texts, uniform
from railtide.llm.toxicity_network import (
    Architecture,
    TrainingSchedule,
    ToxicityNetwork,
    train_network,
)

_SLICE_BYTES = 4 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 2500,
    bytes_per_label: int = 12 << 20,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> ToxicityNetwork | None:
    """Train a toxicity classifier on documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Each class is limited to ``documents_per_label`` whole documents, sampled by id, and to
    ``bytes_per_label`` of text. Null labels and ids are ignored, and an id with both labels is
    treated as toxic. Returns None unless the sample contains both classes.
    """
    valid_labels = labels.filter(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    clean, toxic = (
        bounded_sample(doc_labels.filter(col("toxic") == label), documents_per_label)
        for label in (0, 1)
    )
    text_bytes = octet_length("text")
    cumulative_window = Window.partitionBy("toxic").orderBy(
        uniform("doc_id", "text_hash")
    )
    sample = (
        select_texts(docs)
        .join(broadcast(clean.union(toxic)), "doc_id")
        .filter(text_bytes <= bytes_per_label)
        .distinct()
        .withColumn("bytes", F.sum(text_bytes).over(cumulative_window))
        .filter(col("bytes") <= bytes_per_label)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    )
    if len(sample["toxic"].unique()) < 2:
        return None
    texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    return train_network(texts, toxic, architecture, schedule)


def score_toxicity(docs: DataFrame, network: ToxicityNetwork | None) -> DataFrame:
    """Score each input row, returning ``doc_id, score, n_windows, worst_word, text_hash``.

    ``score`` (0 to 1) is that of the most toxic window, which starts at word index ``worst_word``.
    Null or blank texts score 0, as do all texts if ``network`` is None. Ties go to the first
    window, and long texts are not truncated. Duplicate rows and null ids are scored normally, empty
    input gives empty output, and no other column is read.
    """
    texts = select_texts(docs)
    if network is None:
        zero_cols = [
            lit(0).cast("long").alias(name) for name in ("n_windows", "worst_word")
        ]
        return texts.select("doc_id", lit(0.0).alias("score"), *zero_cols, "text_hash")
    get_network = cache_per_worker(docs.sparkSession, lambda: network)

    def score_batch(batch: pa.RecordBatch) -> dict:
        keys = {name: batch[name] for name in ("doc_id", "text_hash")}
        return {**keys, **get_network().score(batch["text"])}

    schema = (
        "doc_id long, score double, n_windows long, worst_word long, text_hash long"
    )
    return map_slices(texts, score_batch, schema, _SLICE_BYTES)
