"""Churn rates by segment and churn risk scoring.

The data has four independent churn signals: the account's flag, a churn event, a subscription's
end date and a subscription's flag. They often disagree. Each analysis states which one it uses,
and ``churn_signal_agreement`` shows how much they differ.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from subtide.functions.columns import alias_exprs, with_columns, fill_nulls_with_zero
from subtide.functions.numeric import flag_pct, mean, sum_money, round_to_integer
from subtide.operators.accounts import (
    account_usage,
    accounts_with_churn_log,
    aggregate_subscriptions,
    aggregate_tickets,
    aggregate_usage,
    join_account_aggregates,
)
from subtide.operators.ordering import with_ntile
from subtide.schemas import Tables

# Each condition an account meets adds one point to its risk score.
CHURN_RISK_CONDITIONS = (
    "total_usage < 500",
    "avg_csat < 3",
    "tickets >= 5",
    "escalations > 0",
)


def churn_by(accounts: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    """Compute account count, churn_pct (account flag, 1 decimal) and ``extra_aggs`` per group."""
    agg_exprs = alias_exprs(
        accounts="count(*)", churn_pct=flag_pct("churn_flag", 1), **extra_aggs
    )
    return accounts.groupBy(*keys).agg(*agg_exprs)


def logo_churn(tables: Tables) -> DataFrame:
    """Compute the percentage of all accounts flagged as churned."""
    return tables["accounts"].agg(
        *alias_exprs(logo_churn_pct=flag_pct("churn_flag", 2))
    )


def churn_by_plan_ranked(tables: Tables) -> DataFrame:
    """Rank plan tiers by unrounded account churn rate, highest first."""
    tier_churn = churn_by(
        tables["accounts"],
        "plan_tier",
        churned="sum(churn_flag)",
        rate=mean("churn_flag"),
    )
    rank_expr = (
        "CAST(rank() OVER (ORDER BY rate DESC NULLS LAST) AS BIGINT) AS churn_rank"
    )
    return tier_churn.selectExpr(
        "plan_tier", "accounts", "churned", "churn_pct", rank_expr
    )


def churn_by_industry_referral(
    tables: Tables, min_accounts: int = 10, k: int = 20
) -> DataFrame:
    """Return the top ``k`` industry/referral pairs by account churn that meet ``min_accounts``."""
    return (
        churn_by(tables["accounts"], "industry", "referral_source")
        .filter(f"accounts >= {min_accounts:d}")
        .orderBy(desc("churn_pct"), "industry", "referral_source")
        .limit(k)
    )


def churn_by_plan_change(tables: Tables) -> DataFrame:
    """Compute churn (subscription flag) and mean MRR by upgrade and downgrade status."""
    avg_mrr = round_to_integer(mean("mrr_amount", 0))
    return _subscription_churn(
        tables, "upgrade_flag", "downgrade_flag", avg_mrr=avg_mrr
    )


def churn_by_billing(tables: Tables) -> DataFrame:
    """Compute churn (subscription flag) by billing frequency and auto-renewal status."""
    billing_churn = _subscription_churn(tables, "billing_frequency", "auto_renew_flag")
    return billing_churn.orderBy(
        desc("churn_pct"), "billing_frequency", "auto_renew_flag"
    )


def churn_by_feature_breadth(tables: Tables) -> DataFrame:
    """Compute account churn by the number of distinct features used, in four bands."""
    band_expr = (
        "CASE WHEN features_used > 10 THEN '11+' WHEN features_used > 5 THEN '6-10'"
        " WHEN features_used > 0 THEN '1-5' ELSE '0' END"
    )
    accounts = join_account_aggregates(tables["accounts"], aggregate_usage(tables))
    banded_accounts = with_columns(accounts, feature_breadth=band_expr)
    return churn_by(banded_accounts, "feature_breadth").orderBy("feature_breadth")


def churn_by_error_quartile(tables: Tables, groups: int = 4) -> DataFrame:
    """Compute account churn in equal-sized buckets, ordered by ascending total errors.

    Ties are broken by account_id, so accounts with equal error counts can be in different buckets.
    """
    accounts = join_account_aggregates(
        tables["accounts"], account_usage(tables)
    ).selectExpr(
        "account_id", "churn_flag", "coalesce(total_errors, 0) AS total_errors"
    )
    bucketed_accounts = with_ntile(
        accounts, ["total_errors", "account_id"], groups, "error_quartile"
    )
    return churn_by(bucketed_accounts, "error_quartile").orderBy("error_quartile")


def churn_by_csat_band(tables: Tables) -> DataFrame:
    """Compute account churn and resolution time by the account's mean CSAT band.

    Accounts with only unscored tickets fall under 'no tickets'. avg_resolution_hrs weights all
    accounts equally, regardless of ticket count.
    """
    support_metrics = (
        tables["support_tickets"]
        .groupBy("account_id")
        .agg(
            *alias_exprs(
                csat=mean("satisfaction_score"),
                hours="try_divide(sum(resolution_time_hours), count(resolution_time_hours))",
            )
        )
    )
    band_expr = (
        "CASE WHEN csat >= 4 THEN 'CSAT 4+' WHEN csat >= 3 THEN 'CSAT 3-4'"
        " WHEN csat < 3 THEN 'CSAT < 3' ELSE 'no tickets' END"
    )
    # Per-account means are limited to 18 decimals. Round to 15 first so that repeating decimals
    # (e.g. thirds or sevenths) that add up to an exact half still round correctly.
    avg_hours_expr = (
        "CAST(round(round(avg(CAST(hours AS DECIMAL(26, 18))), 15), 1) AS DOUBLE)"
    )
    banded_accounts = with_columns(
        join_account_aggregates(tables["accounts"], support_metrics),
        csat_band=band_expr,
    )
    return churn_by(banded_accounts, "csat_band", avg_resolution_hrs=avg_hours_expr)


def at_risk_accounts(tables: Tables, k: int = 25) -> DataFrame:
    """Return the top ``k`` non-churned, paying accounts by CHURN_RISK_CONDITIONS met, then MRR."""
    paying_accounts = aggregate_subscriptions(tables).filter("current_mrr > 0")
    active_accounts = (
        tables["accounts"].filter("churn_flag = 0").join(paying_accounts, "account_id")
    )
    account_metrics = join_account_aggregates(
        active_accounts, account_usage(tables), aggregate_tickets(tables)
    )
    risk_score_expr = " + ".join(
        f"IF({condition}, 1, 0)" for condition in CHURN_RISK_CONDITIONS
    )
    return (
        fill_nulls_with_zero(account_metrics, "total_usage", "tickets")
        .selectExpr(
            "account_id",
            "account_name",
            "plan_tier",
            "current_mrr",
            "total_usage",
            "tickets",
            "avg_csat",
            f"{risk_score_expr} AS risk_score",
        )
        .orderBy(desc("risk_score"), desc("current_mrr"), "account_id")
        .limit(k)
    )


def churn_signal_agreement(tables: Tables) -> DataFrame:
    """Compute account count and current MRR for each combination of the four churn signals."""
    subscription_metrics = aggregate_subscriptions(
        tables,
        open_subs="count_if(end_date IS NULL)",
        churned_subs="count_if(churn_flag = 1)",
    )
    signals = alias_exprs(
        all_subs_ended="coalesce(open_subs = 0, false)",
        has_churned_sub="coalesce(churned_subs > 0, false)",
    )
    return (
        join_account_aggregates(accounts_with_churn_log(tables), subscription_metrics)
        .groupBy("churn_flag", "has_churn_event", *signals)
        .agg(*alias_exprs(accounts="count(*)", current_mrr=sum_money("current_mrr")))
    )


def _subscription_churn(tables: Tables, *keys: str, **extra_aggs: str) -> DataFrame:
    agg_exprs = alias_exprs(
        subs="count(*)", churn_pct=flag_pct("churn_flag", 1), **extra_aggs
    )
    return tables["subscriptions"].groupBy(*keys).agg(*agg_exprs)
