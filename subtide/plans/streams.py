"""Streaming jobs that process all available data and then stop.

Each job processes the files added to a table's folder since its last run with the same
``output``, and returns the table it maintains. To run a query continuously, call its function
in ``subtide.streaming`` with a trigger interval.

Each micro-batch reads up to ``batch_files`` files, so an interruption loses at most one batch
of work.
"""

from pyspark.sql import DataFrame, SparkSession

from subtide.operators.cleaning import get_valid_ids
from subtide.schemas import FEATURE_USAGE, PRODUCT_EVENTS, SUBSCRIPTIONS
from subtide.sources.parquet import read_raw_tables, read_tables, stream_table
from subtide.sources.scratch import materialize, resolve_output_folder
from subtide.streaming import events, revenue, usage

FILES_PER_BATCH = 1_000


def stream_usage_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean and append raw usage records, and return their daily totals per feature."""
    folder = _folder(spark, output, "usage_ingest")
    subscription_ids_df = get_valid_ids(read_raw_tables(spark, data_dir), SUBSCRIPTIONS)
    usage_stream = stream_table(spark, data_dir, FEATURE_USAGE.raw, batch_files)
    usage.maintain_usage(
        usage_stream, materialize(subscription_ids_df, "subscriptions"), folder
    ).awaitTermination()
    return usage.read_daily_usage(spark, folder)


def stream_monthly_mrr(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the monthly MRR series as subscription records arrive."""
    folder = _folder(spark, output, "monthly_mrr")
    subscription_stream = stream_table(spark, data_dir, SUBSCRIPTIONS, batch_files)
    revenue.maintain_monthly_mrr(subscription_stream, folder).awaitTermination()
    return revenue.read_monthly_mrr(spark, folder)


def stream_event_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update event and distinct account counts per event type as events arrive."""
    folder = _folder(spark, output, "event_funnel")
    event_stream = stream_table(spark, data_dir, PRODUCT_EVENTS, batch_files)
    events.maintain_event_funnel(event_stream, folder).awaitTermination()
    return events.read_event_funnel(spark, folder).drop("all_accounts")


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count events and active accounts by event date, including late-arriving events."""
    folder = _folder(spark, output, "daily_activity")
    event_stream = stream_table(spark, data_dir, PRODUCT_EVENTS, batch_files)
    events.maintain_daily_activity(event_stream, folder).awaitTermination()
    return events.read_daily_activity(spark, folder)


def stream_early_activation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag whether each account had a non-signup event in its first 14 days."""
    folder = _folder(spark, output, "early_activation")
    event_stream = stream_table(spark, data_dir, PRODUCT_EVENTS, batch_files)
    accounts_df = read_tables(spark, data_dir)["accounts"]
    events.maintain_early_activation(
        event_stream, accounts_df, folder
    ).awaitTermination()
    return events.read_early_activation(spark, folder)


def _folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a job-specific output folder, since queries must never share a checkpoint."""
    return f"{resolve_output_folder(spark, output, 'stream')}/stream_{job_name}"
