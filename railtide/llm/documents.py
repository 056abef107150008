"""Helpers for document keys, deterministic sampling and filtering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from railtide.operators.lookup import Lookup
from railtide.operators.membership import anti_join, semi_join
from railtide.sources.workspace import stage

WHITESPACE = " \t\n\v\f\r"

_BROADCAST_ID_BYTES = 16 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id, text, text_hash`` and ``extra_cols``. The hash disambiguates duplicate ids."""
    return docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
        *extra_cols,
    )


def uniform(*seeds: str | Column) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def fold_by_doc_id(num_folds: int) -> Column:
    """Assign a fold for held-out evaluation: the CRC-32 of the id string, mod ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by ``doc_id`` hash, keeping all rows if within the limit."""
    sample_key = uniform(lit("sample"), col("doc_id").cast("long"))
    candidates_df = df.filter(sample_key * df.count() < 1.2 * limit + 100)
    return stage(candidates_df.orderBy(sample_key, *df.columns).limit(limit))


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``, suitable for repeated reads.

    If the ids are small enough, they are broadcast to avoid shuffling the text. Otherwise the
    join runs once and its result is materialized.
    """
    id_lookup = Lookup.of(ids_df.select("doc_id"), "doc_id")
    if id_lookup.size <= _BROADCAST_ID_BYTES:
        return docs.join(broadcast(id_lookup.table), "doc_id", "left_semi")
    return stage(semi_join(docs, id_lookup))


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per ``join_key``, using null-safe equality.

    The null-safe condition also forces a separate shuffle on each side. Adaptive query execution
    needs this to split skewed partitions; it cannot if the aggregate's shuffle is reused.
    """
    agg_df = agg_df.withColumnRenamed(join_key, "totals_key")
    return df.join(agg_df, col(join_key).eqNullSafe(col("totals_key")), how).drop(
        "totals_key"
    )


def row_key() -> Column:
    """Return the composite document key shared by ``select_texts`` and operator results."""
    return struct("doc_id", "text_hash")


def filter_kept_rows(
    docs: DataFrame, flags_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` that ``flags_df`` marks as ``kept``, with all their columns.

    ``flags_df`` must have one row per input row. With ``once``, rows are also deduplicated by id
    and text. Only keys with rows to drop are joined, so no text is shuffled if those keys can be
    broadcast, and little besides their own text otherwise. Only duplicate rows are ranked.
    """
    key = row_key().alias("key")
    is_kept = (count_if("kept") > 0).alias("kept")
    key_stats_df = flags_df.groupBy(key).agg(is_kept, count("*").alias("rows"))
    has_rows_to_drop = ~col("kept") | (lit(once) & (col("rows") > 1))
    affected_keys = Lookup.of(key_stats_df.filter(has_rows_to_drop).drop("rows"), "key")
    keyed_df = select_texts(docs, struct("*").alias("row")).select(key, "row")
    unaffected_df = anti_join(keyed_df, affected_keys, sums=key_stats_df).select(
        "row.*"
    )

    duplicate_keys_df = affected_keys.table.filter("kept")
    if not once or duplicate_keys_df.isEmpty():
        return unaffected_df
    dedup_window = Window.partitionBy("key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    ranked_df = semi_join(
        keyed_df, affected_keys.reduced(duplicate_keys_df, "key")
    ).withColumn("place", row_number().over(dedup_window))
    return unaffected_df.union(ranked_df.filter("place = 1").select("row.*"))
