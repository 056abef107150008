"""Process a file stream in micro-batches.

Counts can arrive arbitrarily late, so no watermark could expire Spark's built-in streaming
state and it would grow without bound. The jobs store their state in published tables
instead, where each batch updates only the dates it contains.
"""

from collections.abc import Callable
from typing import TypedDict

from pyspark.sql import DataFrame

from railtide.sources import files, parquet, schemas
from railtide.sources.literals import literal_table
from railtide.sources.published import PublishedTable
from railtide.sources.tables import Tables
from railtide.sources.workspace import scratch_scope

FILES_PER_BATCH_SETTING = "spark.railtide.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = 1000


class BatchProgress(TypedDict):
    """The checkpoint's streaming query ID and the ID of the last batch committed to a table."""

    stream: str
    batch: int


def consume_file_stream(
    tables: Tables,
    source_name: str,
    process_batch: Callable[[DataFrame, BatchProgress], None],
    target_table: PublishedTable,
    interval: str | None,
) -> None:
    """Stream the files of ``source_name`` and call ``process_batch`` on each micro-batch.

    ``process_batch`` must finish by publishing to ``target_table`` with the batch progress as its
    ``notes``. This metadata is used to detect and skip batches that Spark replays after a restart.
    Without a trigger ``interval`` such as ``"1 minute"``, the stream stops once all available files
    are processed. Data staged during a batch is deleted when that batch ends.

    The stream fails before publishing any of a batch if a file is missing a column or if the
    checkpoint has been lost, since batch IDs would then restart and refer to different files.
    """
    spark = tables.spark
    path = tables.path(source_name)
    schema = schemas.SCHEMAS_BY_TABLE[source_name]
    checkpoint_dir = f"{target_table.beside}/_stream"
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        query_id = files.read_json(spark, f"{checkpoint_dir}/metadata")["id"]
        last_commit = target_table.notes()
        if last_commit.get("stream", query_id) != query_id:
            raise RuntimeError(
                f"{checkpoint_dir} is not the checkpoint that {target_table.path} was built with; "
                "restore that one, or start again in a new output folder"
            )
        if "batch" not in last_commit or batch_id > last_commit["batch"]:
            with scratch_scope(spark):
                process_batch(batch_df, BatchProgress(stream=query_id, batch=batch_id))

    def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        process_if_new(parquet.require_columns(batch_df, schema), batch_id)

    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, str(_DEFAULT_FILES_PER_BATCH))
    query = (
        spark.readStream.schema(parquet.with_sentinel_defaults(schema))
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", "36500d")
        .parquet(path)
        .transform(parquet.with_source_file)
        .writeStream.foreachBatch(validate_and_process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target_table.exists():
        process_if_new(literal_table(spark, [], schema), -1)
