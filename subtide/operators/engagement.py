"""Account engagement and activation metrics from the product event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from subtide.functions.columns import alias_exprs, with_columns, fill_nulls_with_zero
from subtide.functions.dates import midnight_after
from subtide.functions.numeric import flag_pct, percent
from subtide.operators.accounts import join_account_aggregates
from subtide.operators.churn import churn_by
from subtide.operators.lookups import broadcast_if_small
from subtide.operators.reuse import precompute, get_precomputed, reusable
from subtide.schemas import Tables

ACTIVATION_DAYS = 14
SIGNUP_EVENT = "signup"


def is_within_activation_window(
    timestamp_expr: str, days: int = ACTIVATION_DAYS
) -> str:
    """Build a SQL predicate for timestamps at or before 00:00 on signup_date + ``days``."""
    return f"{timestamp_expr} <= {midnight_after('signup_date', days)}"


def exclude_event_types(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Filter out the given event types, keeping events with a null type."""
    if not event_types:
        return events
    return events.filter(~col("event_type").isin(*event_types).eqNullSafe(True))


def with_event_aggregates(tables: Tables) -> Tables:
    """Precompute event aggregates so the log is grouped by account only once across reports."""
    return precompute(tables, _numbered_types, _account_events)


def event_funnel(tables: Tables) -> DataFrame:
    """Count distinct accounts per event type, ignoring event order."""
    return _event_type_reach(tables, digits=1)


def funnel_report(tables: Tables) -> DataFrame:
    """Return ``event_funnel`` without rounding, excluding the null event type."""
    return _event_type_reach(tables, digits=None).filter("event_type IS NOT NULL")


def early_activation(
    tables: Tables, days: int = ACTIVATION_DAYS, exclude_types: Sequence[str] = ()
) -> DataFrame:
    """Compute churn for accounts with events, by whether any occurred within ``days`` of signup.

    If signup is itself logged as an event, it alone marks an account as active. Exclude that
    event type to measure activity beyond signup.
    """
    return churn_by(_activation(tables, days, exclude_types), "active_first_14d")


def activation_report(tables: Tables) -> DataFrame:
    """Return ``early_activation`` unrounded, counting only accounts with a non-null churn_flag."""
    return (
        _activation(tables, ACTIVATION_DAYS, ())
        .groupBy("active_first_14d")
        .agg(
            *alias_exprs(accounts="count(churn_flag)", churn_pct=flag_pct("churn_flag"))
        )
        .orderBy("active_first_14d")
    )


def with_engagement(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Add events, distinct event_types and active_first_14d, ignoring signup and null types."""
    event_metrics = (
        events.filter(f"event_type != '{SIGNUP_EVENT}'")
        .groupBy("account_id")
        .agg(
            *alias_exprs(
                events="count(*)",
                event_types="count(DISTINCT event_type)",
                first_event_ts="min(event_ts)",
            )
        )
    )
    enriched_accounts = fill_nulls_with_zero(
        join_account_aggregates(accounts, event_metrics), "events", "event_types"
    )
    return _with_activation(enriched_accounts, ACTIVATION_DAYS)


@reusable
def _numbered_types(tables: Tables) -> DataFrame:
    """Assign a type_id to each event_type, including null. Ids are stable once materialized."""
    event_types = tables["product_events"].select("event_type").distinct()
    return with_columns(event_types, type_id="monotonically_increasing_id()")


@reusable
def _account_events(tables: Tables) -> DataFrame:
    """Compute the ``seen`` bitmask and earliest event_ts per account and block of 64 type ids."""
    type_lookup = broadcast_if_small(_numbered_types(tables)).toDF(
        "known_type", "type_id"
    )
    return (
        tables["product_events"]
        .join(type_lookup, expr("event_type <=> known_type"))
        .groupBy("account_id", *alias_exprs(block="type_id div 64"))
        .agg(
            *alias_exprs(
                seen="bit_or(shiftleft(1L, int(type_id % 64)))",
                event_ts="min(event_ts)",
            )
        )
    )


def _event_type_reach(tables: Tables, digits: int | None) -> DataFrame:
    if event_aggregates := get_precomputed(tables, _account_events):
        counts = _count_from_aggregates(event_aggregates, _numbered_types(tables))
    else:
        counts = _count_from_log(tables["product_events"])
    pct_expr = percent("accounts", "all_accounts", digits)
    reach = counts.selectExpr(
        "event_type", "accounts", f"{pct_expr} AS pct_of_accounts"
    )
    return reach.orderBy(desc("accounts"), "event_type")


def _count_from_aggregates(
    event_aggregates: DataFrame, type_lookup: DataFrame
) -> DataFrame:
    accounts_per_type = (
        event_aggregates.groupBy("block", "seen")
        .agg(*alias_exprs(n="count(account_id)"))
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("getbit(seen, place) = 1")
        .groupBy(*alias_exprs(type_id="block * 64 + place"))
        .agg(*alias_exprs(accounts="sum(n)"))
    )
    total_accounts = event_aggregates.selectExpr("count(DISTINCT account_id)").scalar()
    return type_lookup.join(accounts_per_type, "type_id").withColumn(
        "all_accounts", total_accounts
    )


def _count_from_log(events: DataFrame) -> DataFrame:
    """Count distinct accounts per event type, using a rollup to get the total in the same scan."""
    counts = events.rollup("event_type").agg(
        *alias_exprs(
            is_total="grouping(event_type) = 1", accounts="count(DISTINCT account_id)"
        )
    )
    return with_columns(counts, all_accounts="max(accounts) OVER ()").filter(
        "NOT is_total"
    )


def _activation(tables: Tables, days: int, exclude_types: Sequence[str]) -> DataFrame:
    """Flag activation from each account's earliest event, since the window has no lower bound."""
    event_aggregates = (
        None if exclude_types else get_precomputed(tables, _account_events)
    )
    events = event_aggregates or exclude_event_types(
        tables["product_events"], exclude_types
    )
    first_events = events.groupBy("account_id").agg(
        *alias_exprs(first_event_ts="min(event_ts)")
    )
    return _with_activation(tables["accounts"].join(first_events, "account_id"), days)


def _with_activation(accounts: DataFrame, days: int) -> DataFrame:
    is_active_expr = f"IF({is_within_activation_window('first_event_ts', days)}, 1, 0)"
    return with_columns(accounts, active_first_14d=is_active_expr).drop(
        "first_event_ts"
    )
