"""Sort-based exact deduplication.

Normalised texts are range partitioned on sampled boundaries. Sorting each partition makes equal
texts adjacent, and each text is compared in full with the previous one, so equality never depends
on a hash. A boundary may fall inside a duplicate group, spreading a large group across partitions.
A second pass merges these runs by sorting and comparing the first row of each boundary run.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exists,
    get,
    lag,
    length,
    lit,
    min_by,
    replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from railtide.llm.arrays import count_at_most
from railtide.llm.documents import (
    WHITESPACE,
    filter_kept_rows,
    get_shuffle_partitions,
    select_texts,
    uniform,
)
from railtide.sources.literals import literal_array
from railtide.sources.workspace import stage

_SAMPLES_PER_RANGE = 32
_LEADING_BYTES = 12


def find_exact_duplicates(
    docs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256, text_hash``.
    Each group keeps the row with the longest original text, breaking ties by smallest id.
    ``num_partitions`` defaults to the number of shuffle partitions.

    Null, empty and blank texts form one group. Null ids sort last in ties. Duplicate rows all count
    towards ``group_size``, and exactly one row per group is ``kept``. Empty input returns no rows.
    """
    runs = stage(
        _runs_by_range(
            select_texts(docs),
            num_partitions or get_shuffle_partitions(docs.sparkSession),
        )
    )
    boundary_runs = runs.filter(col("cut_content").isNotNull()).select(
        "doc_id",
        "text_hash",
        "length",
        "content_key",
        struct("range", "run").alias("part"),
        col("cut_content").alias("content"),
        col("group_size").alias("rows"),
    )
    # Only the first and last run of a partition can be split, which bounds the broadcast size.
    merged_runs = _find_sorted_runs(boundary_runs, within="content_key").select(
        "part", struct("keep_id", "group_size", "leads").alias("whole")
    )
    group_info = coalesce("whole", struct("keep_id", "group_size", "leads"))
    return (
        runs.withColumn("part", struct("range", "run"))
        .join(broadcast(merged_runs), "part", "left")
        .select(
            "doc_id",
            group_info["keep_id"].alias("keep_id"),
            group_info["group_size"].alias("group_size"),
            (col("leads") & group_info["leads"]).alias("kept"),
            "text_sha256",
            "text_hash",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all input columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs), once=True)


def _runs_by_range(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Find runs of equal texts per partition, retaining the text of any that may span a boundary."""
    boundaries = literal_array(
        _sample_range_boundaries(texts, num_partitions), StringType()
    )
    at_boundary = exists(
        array(get(boundaries, col("range") - 1), get(boundaries, col("range"))),
        lambda boundary: boundary.startswith(col("content_key")),
    )
    partitioned = (
        _normalise_texts(texts)
        .withColumn("range", count_at_most(boundaries, _route()))
        .repartitionById(num_partitions, "range")
        .withColumn("rows", lit(1))
    )
    boundary_content = when(col("leads") & at_boundary, col("content"))
    return _find_sorted_runs(partitioned, within="range", cut_content=boundary_content)


def _normalise_texts(texts: DataFrame) -> DataFrame:
    content = reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, col("text")
    )
    hex_prefix = rpad(
        F.hex(substring("content", 1, _LEADING_BYTES)), 2 * _LEADING_BYTES, "0"
    )
    return (
        texts.withColumns({"length": length("text"), "content": content.cast("binary")})
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("content_key", concat(hex_prefix, substring("text_sha256", 1, 16)))
        .drop("text")
    )


def _route() -> Column:
    """Build a range partitioning key whose width is independent of the text length.

    The key starts with the leading bytes of the text. The digest distributes texts with a common
    prefix, and the id acts as a salt to distribute duplicates of the same text.
    """
    return concat("content_key", F.hex(xxhash64("doc_id", "text_hash")))


def _sample_range_boundaries(texts: DataFrame, num_partitions: int) -> list[str]:
    sample_size = num_partitions * _SAMPLES_PER_RANGE
    sampled = texts.filter(
        uniform(lit("splitters"), "doc_id", "text_hash") * texts.count() < sample_size
    )
    keys_df = _normalise_texts(sampled).select(_route().alias("route")).distinct()
    keys = sorted(row.route for row in keys_df.collect())
    return (
        [keys[len(keys) * i // num_partitions] for i in range(1, num_partitions)]
        if keys
        else []
    )


def _find_sorted_runs(
    df: DataFrame, within: str, **derived_columns: Column
) -> DataFrame:
    """Sort by ``content``, preferred row first, and annotate each row with its run of duplicates.

    ``content`` is dropped right after the comparison; ``derived_columns`` are computed before that.
    """
    content_window = Window.partitionBy(within).orderBy(
        "content", desc("length"), asc_nulls_last("doc_id"), "text_hash"
    )
    cumulative_window = Window.partitionBy(within).orderBy("place")
    run_window = Window.partitionBy(within, "run")
    is_run_start = ~lag("content").over(content_window).eqNullSafe(col("content"))
    return (
        df.withColumns(
            {"leads": is_run_start, "place": row_number().over(content_window)}
        )
        .select("*", *(column.alias(name) for name, column in derived_columns.items()))
        .drop("content")
        .withColumn("run", count_if("leads").over(cumulative_window))
        .withColumns(
            {
                "keep_id": min_by("doc_id", "place").over(run_window),
                "group_size": F.sum("rows").over(run_window),
            }
        )
    )
