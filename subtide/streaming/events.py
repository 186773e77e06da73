"""Maintain the event funnel, daily activity and early activation tables from the event stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subtide.functions.columns import alias_exprs, with_columns
from subtide.functions.numeric import percent
from subtide.operators.engagement import (
    SIGNUP_EVENT,
    is_within_activation_window,
    exclude_event_types,
)
from subtide.operators.reshape import union_all
from subtide.operators.skew import salted_join
from subtide.sources.outputs import AtomicUpdate, read_output
from subtide.sources.scratch import cached
from subtide.streaming.batches import (
    BATCH_ROW_COUNT,
    IS_NEW_KEY,
    start_micro_batches,
    state_on_disk,
    with_running_counts,
)


def read_event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Read event and exact distinct account counts per event type, and the overall all_accounts."""
    metrics_ddl = (
        "events bigint, accounts bigint, pct_of_accounts double, all_accounts bigint"
    )
    return read_output(
        spark, f"{folder}/event_funnel", f"event_type string, {metrics_ddl}"
    )


def read_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Read event and exact distinct account counts per day."""
    schema = "event_date date, events bigint, active_accounts bigint"
    return read_output(spark, f"{folder}/daily_activity", schema)


def read_early_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Read each known account's first non-signup event time and activation window event count."""
    metrics_ddl = (
        "first_event_ts timestamp_ntz, early_events bigint, active_first_14d int"
    )
    return read_output(
        spark, f"{folder}/early_activation", f"account_id string, {metrics_ddl}"
    )


def maintain_event_funnel(
    events_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``event_funnel`` table. The state is one entry per account and type it used."""
    spark = events_df.sparkSession
    group_keys = ["is_overall", "event_type"]

    def merge_batch(batch_df: DataFrame, update: AtomicUpdate) -> None:
        existing_df = with_columns(read_event_funnel(spark, folder), is_overall="false")
        merged_df = (
            union_all([existing_df, _compute_increments(batch_df, group_keys)])
            .groupBy(*group_keys)
            .agg(
                *alias_exprs(
                    events="sum(events)",
                    accounts="sum(accounts)",
                    known="max(all_accounts)",
                )
            )
        )
        total_accounts_sql = (
            "coalesce(max(known) OVER (), 0) + sum(IF(is_overall, accounts, 0)) OVER ()"
        )
        percent_sql = f"{percent('accounts', 'all_accounts', 1)} AS pct_of_accounts"
        funnel_df = with_columns(merged_df, all_accounts=total_accounts_sql).filter(
            "NOT is_overall"
        )
        columns = ("event_type", "events", "accounts", percent_sql, "all_accounts")
        update.replace("event_funnel", funnel_df.selectExpr(*columns))

    stacked_df = events_df.selectExpr(
        "account_id",
        "stack(2, false, event_type, true, NULL) AS (is_overall, event_type)",
    )
    with_counts_df = with_running_counts(stacked_df, [*group_keys, "account_id"])
    with state_on_disk(spark):
        return start_micro_batches(
            with_counts_df, folder, "update", merge_batch, trigger_interval
        )


def maintain_daily_activity(
    events_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``daily_activity`` table. The state is one entry per account and active day."""
    spark = events_df.sparkSession

    def merge_batch(batch_df: DataFrame, update: AtomicUpdate) -> None:
        daily_df = read_daily_activity(spark, folder).union(
            _compute_increments(batch_df, ["event_date"])
        )
        agg_exprs = alias_exprs(
            events="sum(events)", active_accounts="sum(active_accounts)"
        )
        update.replace("daily_activity", daily_df.groupBy("event_date").agg(*agg_exprs))

    activity_df = events_df.filter("event_ts IS NOT NULL").selectExpr(
        "CAST(event_ts AS DATE) AS event_date", "account_id"
    )
    with state_on_disk(spark):
        return start_micro_batches(
            with_running_counts(activity_df, activity_df.columns),
            folder,
            "update",
            merge_batch,
            trigger_interval,
        )


def maintain_early_activation(
    events_df: DataFrame,
    accounts_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``early_activation`` table.

    The table is the only state. Each batch rewrites only the files that contain its accounts.
    """
    signups_df = accounts_df.select("account_id", "signup_date")

    def upsert_batch(batch_df: DataFrame, update: AtomicUpdate) -> None:
        joined_df = salted_join(
            batch_df, signups_df, ["account_id"], "inner", spread_by="event_id"
        )
        increments_df = joined_df.groupBy("account_id").agg(
            *alias_exprs(
                first_event_ts="min(event_ts)",
                early_events=f"count_if({is_within_activation_window('event_ts')})",
            )
        )
        agg_exprs = alias_exprs(
            first_event_ts="min(first_event_ts)",
            early_events="sum(early_events)",
            active_first_14d="IF(sum(early_events) > 0, 1, 0)",
        )
        with cached(increments_df):
            activation_df = read_early_activation(events_df.sparkSession, folder)
            existing_df = activation_df.join(increments_df, "account_id", "left_semi")
            merged_df = (
                union_all([increments_df, existing_df])
                .groupBy("account_id")
                .agg(*agg_exprs)
            )
            update.upsert("early_activation", merged_df, "account_id", increments_df)

    return start_micro_batches(
        exclude_event_types(events_df, [SIGNUP_EVENT]),
        folder,
        "append",
        upsert_batch,
        trigger_interval,
    )


def _compute_increments(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each key's events in a batch, and the accounts seen with it for the first time."""
    return (
        batch_df.groupBy(*keys, "account_id")
        .agg(*alias_exprs(events=BATCH_ROW_COUNT, is_new=IS_NEW_KEY))
        .groupBy(*keys)
        .agg(
            *alias_exprs(
                events="sum(events)",
                accounts="count_if(is_new AND account_id IS NOT NULL)",
            )
        )
    )
