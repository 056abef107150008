"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first so that the expensive stages process fewer documents. Mixing runs after
deduplication because it intentionally upsamples documents. Every stage except the last preserves
its input columns. See each stage's underlying operator for how it handles nulls, duplicate rows
and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from railtide.llm.exact_dedup import drop_exact_duplicates
from railtide.llm.mixing import mix_sources
from railtide.llm.near_dedup import drop_near_duplicates
from railtide.llm.packing import pack_documents
from railtide.llm.quality_rules import drop_low_quality
from railtide.sources.workspace import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for its language."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including null, weighting each by the square root of its size.

    Upsampled copies keep their original id.
    """
    return mix_sources(docs, annotate=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including duplicates, into training sequences.

    Returns one row per sequence segment, with its token ids and their checksum.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
