"""Streaming cleaning of raw usage records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subtide.concurrency import run_concurrently
from subtide.functions.columns import alias_exprs, with_columns
from subtide.functions.numeric import total
from subtide.operators.cleaning import (
    dedupe_by_key,
    select_normalized_columns,
    cast_and_repair_records,
)
from subtide.operators.cleaning_audit import kept_rows, verdict
from subtide.operators.skew import salted_join
from subtide.schemas import FEATURE_USAGE
from subtide.sources.outputs import AtomicUpdate, read_output
from subtide.sources.scratch import cached
from subtide.streaming.batches import (
    BATCH_ROW_COUNT,
    IS_NEW_KEY,
    start_micro_batches,
    state_on_disk,
    with_running_counts,
)


def read_usage(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cleaned, typed usage records."""
    return read_output(spark, f"{output_dir}/feature_usage", FEATURE_USAGE.ddl)


def read_daily_usage(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the record, usage and error totals per day and feature."""
    metrics_ddl = "usage_rows bigint, total_usage bigint, total_errors bigint"
    schema = f"usage_date date, feature_name string, {metrics_ddl}"
    return read_output(spark, f"{output_dir}/daily_usage", schema)


def read_removal_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cumulative count of removed records by reason.

    header_row and orphan have the same meaning as in batch cleaning. The streaming state stores ids
    but not record contents, so the other two reasons are specific to streaming: blank_id for every
    record without an id, and repeated_id for every later record of an id, exact duplicate or not.
    """
    return read_output(
        spark, f"{output_dir}/removal_counts", "reason string, records bigint"
    )


def maintain_usage(
    records: DataFrame,
    subscriptions: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned records to ``feature_usage`` and update the daily totals and removal counts.

    Deduplication keeps the first record per usage_id, even if it is an orphan and no matter how
    late a duplicate arrives. If batches arrive in line_no order, the final table therefore matches
    the batch cleaning output. ``subscriptions`` holds the subscription_id of every valid parent.
    The streaming state is one count per id.
    """
    spark = records.sparkSession
    parent_keys = subscriptions.selectExpr("subscription_id", "true AS survives")

    def process_batch(batch: DataFrame, update: AtomicUpdate) -> None:
        with cached(
            dedupe_by_key(
                batch, ["usage_id"], copies=BATCH_ROW_COUNT, is_new=IS_NEW_KEY
            )
        ) as deduped:
            joined = salted_join(
                deduped, parent_keys, ["subscription_id"], "left", spread_by="line_no"
            )
            typed = cast_and_repair_records(joined, FEATURE_USAGE)
            with cached(with_columns(typed, verdict=verdict(FEATURE_USAGE))) as audited:
                new_records = kept_rows(audited.filter("is_new"), FEATURE_USAGE)
                daily_totals = _merge_daily_totals(
                    read_daily_usage(spark, output_dir), new_records
                )
                removal_counts = _merge_removal_counts(
                    read_removal_counts(spark, output_dir), audited
                )
                run_concurrently(
                    batch.sparkSession,
                    lambda: update.append("feature_usage", new_records),
                    lambda: update.replace("daily_usage", daily_totals),
                    lambda: update.replace("removal_counts", removal_counts),
                )

    counted_records = with_running_counts(
        select_normalized_columns(records, FEATURE_USAGE.columns), ["usage_id"]
    )
    with state_on_disk(spark):
        return start_micro_batches(
            counted_records, output_dir, "update", process_batch, trigger_interval
        )


def _merge_removal_counts(existing_counts: DataFrame, audited: DataFrame) -> DataFrame:
    verdict_count_expr = "IF(verdict IN ('kept', 'orphan'), IF(is_new, 1, 0), copies)"
    reasons_expr = (
        f"stack(2, IF(verdict = 'missing_id', 'blank_id', verdict), {verdict_count_expr},"
        f" 'repeated_id', copies - {verdict_count_expr}) AS (reason, records)"
    )
    batch_counts = audited.selectExpr(reasons_expr).filter(
        "reason != 'kept' AND records > 0"
    )
    return (
        existing_counts.union(batch_counts)
        .groupBy("reason")
        .agg(*alias_exprs(records="sum(records)"))
    )


def _merge_daily_totals(existing_totals: DataFrame, usage: DataFrame) -> DataFrame:
    increments = usage.selectExpr(
        "usage_date", "feature_name", "1", "usage_count", "error_count"
    )
    sum_exprs = {
        name: total(name) for name in ("usage_rows", "total_usage", "total_errors")
    }
    return (
        existing_totals.union(increments)
        .groupBy("usage_date", "feature_name")
        .agg(*alias_exprs(**sum_exprs))
    )
