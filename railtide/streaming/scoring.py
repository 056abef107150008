"""Streaming jobs that score requests with the saved model and monitor it against actual counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from railtide.defaults import CUTOFF_DATE, SLOT_KEY
from railtide.model.evaluation import error_measures, score_against_baseline
from railtide.operators import feed
from railtide.operators.counts import filter_after_cutoff, filter_rejected
from railtide.operators.incremental import Quarantine, append_new, dates_of
from railtide.plans.training import load_or_train_model
from railtide.sources.published import PublishedTable
from railtide.sources.tables import Tables
from railtide.sources.workspace import resolve_output_dir, stage
from railtide.streaming.runner import BatchProgress, consume_file_stream


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    requests_path: str | None = None,
    output_dir: str | None = None,
    interval: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Append a prediction or a rejection to ``answers`` for each incoming request, exactly once."""
    tables = Tables(spark, data_dir, trip_requests=requests_path)
    table = PublishedTable(spark, f"{resolve_output_dir(spark, output_dir)}/answers")
    model = load_or_train_model(tables, model_dir, cutoff)

    def score_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        predictions_df, rejected_df = model.answer(batch_df)
        table.append(
            predictions_df.unionByName(rejected_df, allowMissingColumns=True),
            **progress,
        )

    consume_file_stream(tables, "trip_requests", score_batch, table, interval)
    return table.read().select(
        "request_id", "reject_reason", "prediction", "predicted_ridership"
    )


def monitor_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    feed_path: str | None = None,
    output_dir: str | None = None,
    interval: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Update the saved model's metrics per origin and date in ``model_errors`` as actuals arrive.

    The latest count for each slot after the cutoff is scored like a request, so actuals never leak
    into predictions. Each batch recomputes the affected dates from ``monitored_records``. Records
    that are malformed or reference an unknown station go to ``monitor_quarantine``.
    """
    tables = Tables(spark, data_dir, ridership_feed=feed_path)
    output_root = resolve_output_dir(spark, output_dir)
    table = PublishedTable(spark, f"{output_root}/model_errors", by_date=True)
    records_table = PublishedTable(
        spark, f"{output_root}/monitored_records", by_date=True
    )
    quarantine = Quarantine(spark, f"{output_root}/monitor_quarantine")
    model = load_or_train_model(tables, model_dir, cutoff)

    def update_metrics(batch_df: DataFrame, progress: BatchProgress) -> None:
        checked_df = stage(
            feed.check_stations(feed.parse_feed(batch_df), model.stations)
        )
        quarantine.add(filter_rejected(checked_df))
        valid_df = filter_after_cutoff(feed.accepted_records(checked_df), model.cutoff)
        append_new(records_table, valid_df, "record_id")
        actuals_df = feed.latest_records(records_table.read(dates_of(valid_df))).select(
            *SLOT_KEY, "ridership"
        )
        metrics_df = (
            score_against_baseline(model, actuals_df)
            .groupBy("origin", "date")
            .agg(
                count("*").alias("actual_rows"),
                F.sum("ridership").alias("passengers"),
                F.sum("prediction").alias("predicted_passengers"),
                *error_measures(),
            )
        )
        table.replace_dates(metrics_df.drop("test_rows"), **progress)

    consume_file_stream(tables, "ridership_feed", update_metrics, table, interval)
    return table.read()
