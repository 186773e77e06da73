"""Account-level aggregates.

Each child table is aggregated to one row per account before it is joined to ``accounts``. This
prevents join fan-out and lets Spark partially aggregate the largest customer's rows before any
shuffle. The subsequent joins are one-to-one and share the same partitioning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame

from subtide.functions.columns import alias_exprs, with_columns, fill_nulls_with_zero
from subtide.functions.dates import date_literal, whole_months_between
from subtide.functions.numeric import mean
from subtide.operators.reuse import precompute, get_precomputed, reusable
from subtide.schemas import Tables

# Accounts that never churned are expected to stay active this long after the data ends.
OUTLOOK_DAYS = 90
# Fallback activity window for accounts whose churn date is on or before their signup date.
MINIMUM_WINDOW_DAYS = 30

USAGE_SUMS = {"total_usage": "sum(total_usage)", "total_errors": "sum(total_errors)"}

_ACTIVITY_COUNTS = (
    "total_usage",
    "total_errors",
    "features_used",
    "tickets",
    "escalations",
)


def join_account_aggregates(accounts: DataFrame, *aggregates: DataFrame) -> DataFrame:
    """Left join per-account aggregates to ``accounts``, leaving nulls for unmatched accounts."""
    for aggregate_df in aggregates:
        accounts = accounts.join(aggregate_df, "account_id", "left")
    return accounts


def aggregate_subscriptions(tables: Tables, **extra_aggs: str) -> DataFrame:
    """Compute total_subs, current_mrr (open subscriptions only) and ``extra_aggs`` per account."""
    agg_exprs = alias_exprs(
        total_subs="count(*)",
        current_mrr="sum(IF(end_date IS NULL, mrr_amount, 0))",
        **extra_aggs,
    )
    return tables["subscriptions"].groupBy("account_id").agg(*agg_exprs)


def accounts_with_mrr(tables: Tables) -> DataFrame:
    """Return all accounts with their current_mrr, defaulting to 0."""
    if activity := get_precomputed(tables, account_activity):
        return activity.select(*tables["accounts"].columns, "current_mrr")
    open_mrr = (
        tables["subscriptions"]
        .filter("end_date IS NULL")
        .groupBy("account_id")
        .agg(*alias_exprs(current_mrr="sum(mrr_amount)"))
    )
    return fill_nulls_with_zero(
        join_account_aggregates(tables["accounts"], open_mrr), "current_mrr"
    )


def subscription_usage(tables: Tables, *group_cols: str) -> DataFrame:
    """Sum usage and errors per known subscription and ``group_cols``, and add the account_id.

    Aggregating before the join avoids skew from high-volume subscriptions.
    """
    subscription_accounts = tables["subscriptions"].select(
        "subscription_id", "account_id"
    )
    return (
        tables["feature_usage"]
        .groupBy("subscription_id", *group_cols)
        .agg(
            *alias_exprs(
                total_usage="sum(usage_count)", total_errors="sum(error_count)"
            )
        )
        .join(subscription_accounts, "subscription_id")
    )


def account_usage(tables: Tables, *group_cols: str) -> DataFrame:
    """Sum total_usage and total_errors across subscriptions, per account and ``group_cols``."""
    usage = subscription_usage(tables, *group_cols)
    return usage.groupBy("account_id", *group_cols).agg(*alias_exprs(**USAGE_SUMS))


@reusable
def account_beta_usage(tables: Tables) -> DataFrame:
    """Return ``account_usage`` grouped by feature_name and is_beta_feature."""
    return account_usage(tables, "feature_name", "is_beta_feature")


@reusable
def account_feature_usage(tables: Tables) -> DataFrame:
    """Return ``account_usage`` grouped by feature_name, the most expensive step in most reports."""
    if beta_usage := get_precomputed(tables, account_beta_usage):
        return beta_usage.groupBy("account_id", "feature_name").agg(
            *alias_exprs(**USAGE_SUMS)
        )
    return account_usage(tables, "feature_name")


def aggregate_usage(tables: Tables) -> DataFrame:
    """Compute total_usage, total_errors and the distinct features_used count per account."""
    return (
        account_feature_usage(tables)
        .groupBy("account_id")
        .agg(*alias_exprs(**USAGE_SUMS, features_used="count(feature_name)"))
    )


def aggregate_tickets(tables: Tables) -> DataFrame:
    """Compute tickets, avg_csat, avg_resolution_hrs and escalations per account."""
    agg_exprs = alias_exprs(
        tickets="count(*)",
        avg_csat=mean("satisfaction_score"),
        avg_resolution_hrs=mean("resolution_time_hours"),
        escalations="sum(escalation_flag)",
    )
    return tables["support_tickets"].groupBy("account_id").agg(*agg_exprs)


def aggregate_churn_events(tables: Tables, **extra_aggs: str) -> DataFrame:
    """Compute the earliest churn_date and ``extra_aggs`` for each account with a churn event."""
    agg_exprs = alias_exprs(churn_date="min(churn_date)", **extra_aggs)
    return tables["churn_events"].groupBy("account_id").agg(*agg_exprs)


def accounts_with_churn_log(tables: Tables) -> DataFrame:
    """Return all accounts with a has_churn_event flag. Undated churn events also count."""
    churned_accounts = (
        tables["churn_events"]
        .groupBy("account_id")
        .agg(*alias_exprs(has_churn_event="true"))
    )
    return with_columns(
        join_account_aggregates(tables["accounts"], churned_accounts),
        has_churn_event="has_churn_event IS NOT NULL",
    )


def data_date(tables: Tables) -> Column:
    """Return the data cutoff date (latest subscription start or signup) as a scalar subquery."""
    start_dates = tables["subscriptions"].selectExpr("start_date AS day")
    signup_dates = tables["accounts"].selectExpr("signup_date AS day")
    return start_dates.union(signup_dates).selectExpr("max(day)").scalar()


def account_360(tables: Tables, as_of: date) -> DataFrame:
    """Return one row per account with its profile and revenue, usage, support and churn metrics.

    Subscription metrics are null for accounts that never subscribed. lifetime_mrr_months is a
    duration, not an amount: the total subscription months, with open subscriptions counted up to
    ``as_of``. reason_code is the alphabetically first reason, not necessarily the earliest.
    """
    profile = tables["accounts"].select(
        "account_id",
        "account_name",
        "industry",
        "country",
        "referral_source",
        "plan_tier",
        "seats",
        "signup_date",
        "churn_flag",
    )
    duration_months = whole_months_between(
        "start_date", f"coalesce(end_date, {date_literal(as_of)})"
    )
    overview = join_account_aggregates(
        profile,
        aggregate_subscriptions(tables, lifetime_mrr_months=f"sum({duration_months})"),
        aggregate_usage(tables),
        aggregate_tickets(tables),
        aggregate_churn_events(tables, reason_code="min(reason_code)"),
    )
    return fill_nulls_with_zero(overview, *_ACTIVITY_COUNTS)


@reusable
def account_activity(tables: Tables) -> DataFrame:
    """Return all accounts with revenue, usage and support metrics. Missing totals default to 0.

    Churn event data is excluded to avoid target leakage in the churn model.
    """
    activity = join_account_aggregates(
        tables["accounts"],
        aggregate_subscriptions(tables),
        aggregate_usage(tables),
        aggregate_tickets(tables),
    )
    return fill_nulls_with_zero(
        activity, "total_subs", "current_mrr", *_ACTIVITY_COUNTS
    )


def with_shared_aggregates(tables: Tables, include_beta: bool = False) -> Tables:
    """Precompute shared aggregates so that usage is read and joined only once across analyses.

    Set ``include_beta`` to also cover analyses that separate beta from regular usage.
    """
    beta_aggregates = [account_beta_usage] if include_beta else []
    return precompute(tables, *beta_aggregates, account_feature_usage, account_activity)


def account_features(tables: Tables) -> DataFrame:
    """Build the exported account table: ``account_activity`` plus churn columns and data_date.

    reason_code comes from the account's lowest churn_event_id with a non-null reason.
    """
    first_reason = "min_by(reason_code, IF(reason_code IS NULL, NULL, churn_event_id))"
    features = join_account_aggregates(
        account_activity(tables),
        aggregate_churn_events(tables, reason_code=first_reason),
    )
    return features.withColumn("data_date", data_date(tables))


def activity_windows(tables: Tables) -> DataFrame:
    """Return each account's expected activity window, from signup to first churn."""
    signups = tables["accounts"].filter("signup_date IS NOT NULL")
    window_end = f"coalesce(churn_date, date_add(data_date, {OUTLOOK_DAYS}))"
    fallback_end = f"date_add(signup_date, {MINIMUM_WINDOW_DAYS})"
    return (
        join_account_aggregates(signups, aggregate_churn_events(tables))
        .withColumn("data_date", data_date(tables))
        .selectExpr(
            "account_id",
            "signup_date",
            f"IF({window_end} > signup_date, {window_end}, {fallback_end}) AS end_dt",
        )
    )
