"""Helpers for testing stream restarts with incremental input and injected failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from railtide.sources import files, schemas
from railtide.streaming.runner import FILES_PER_BATCH_SETTING
from tests import odd_network
from tests.support import make_arrow_table, settings, write_tables


def write_source_file(
    data_dir: Path, source: str, name: str, rows, without: tuple[str, ...] = ()
) -> None:
    """Add a Parquet file to the ``source`` input table in ``data_dir``."""
    source_dir = data_dir / f"{source}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    table = make_arrow_table(rows, schemas.SCHEMAS_BY_TABLE[source]).drop_columns(
        list(without)
    )
    pq.write_table(table, source_dir / f"{name}.parquet")


def inject_failure_at_batch(monkeypatch, batch_id: int, after_publish: bool):
    """Fail the stream in batch ``batch_id``, just before or just after its result is published."""
    original_write_json = files.write_json

    def failing_write_json(spark, path, content):
        is_target_batch = content.get("notes", {}).get("batch") == batch_id
        if after_publish or not is_target_batch:
            original_write_json(spark, path, content)
        if is_target_batch:
            raise OSError("stopped on purpose")

    monkeypatch.setattr(files, "write_json", failing_write_json)


def inject_failure_after_moves(monkeypatch, max_moves: int):
    """Allow ``max_moves`` file or directory moves, then fail on the next one."""
    original_move, completed_moves = files.move, []

    def failing_move(*args):
        if len(completed_moves) == max_moves:
            raise OSError("stopped on purpose")
        completed_moves.append(original_move(*args))

    monkeypatch.setattr(files, "move", failing_move)


def run_with_restarts(spark, job, source: str, base_dir: Path, **options):
    """Run a streaming job through two injected failures and return its final result.

    The ``source`` table from ``odd_network`` is split randomly into two files. The stream
    fails just after publishing the first batch and just before publishing the second.
    """
    tables = odd_network.tables()
    rows = tables.pop(source)
    random.Random(6).shuffle(rows)
    data_dir = write_tables(base_dir / "input", **tables)
    with settings(spark, {FILES_PER_BATCH_SETTING: 1}):
        for batch_id, after_publish in enumerate([True, False]):
            write_source_file(
                base_dir / "input", source, f"part-{batch_id}", rows[batch_id::2]
            )
            with (
                pytest.MonkeyPatch.context() as monkeypatch,
                pytest.raises(StreamingQueryException, match="on purpose"),
            ):
                inject_failure_at_batch(monkeypatch, batch_id, after_publish)
                job(spark, data_dir, output_dir=f"{base_dir}/output", **options)
        return job(spark, data_dir, output_dir=f"{base_dir}/output", **options)
