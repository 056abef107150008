"""Table updates are idempotent and independent of batching and order."""

import random
import re
from datetime import datetime

import pytest
from railtide.plans import ingestion
from railtide.sources.published import read_published
from tests.support import collect_sorted_tuples, write_tables


def test_quarantine_preserves_raw_text(spark, tmp_path):
    # A synthetic, deliberately malformed record.
    feed = [(1, datetime(2025, 5, 27), "A", "B", "2025-02-29", " 08", "1,204")]
    data_dir = write_tables(tmp_path, ridership_feed=feed)
    ingestion.ingest_feed(spark, data_dir, output_dir=data_dir)
    quarantine_df = read_published(spark, f"{tmp_path}/feed_quarantine")
    assert collect_sorted_tuples(
        quarantine_df, "date_text", "hour_text", "ridership_text", "reject_reason"
    ) == [("2025-02-29", " 08", "1,204", "bad_date")]
