"""Leading indicators of churn and cancellations."""

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from subtide.functions.columns import unpivot_expr, alias_exprs, with_columns
from subtide.functions.dates import date_literal
from subtide.functions.numeric import sum_money, percent, ratio, total
from subtide.operators.accounts import (
    account_usage,
    aggregate_churn_events,
    join_account_aggregates,
)
from subtide.operators.reshape import union_all
from subtide.schemas import Tables
from subtide.sources.scratch import materialize

_ACCOUNT_DIMENSIONS = ("plan_tier", "industry", "referral_source")


def signals_before_churn(
    tables: Tables, as_of: date, lookback_months: int = 3
) -> DataFrame:
    """Compare usage and support over the prior ``lookback_months`` by churn outcome.

    An account is observed in each full month before ``as_of`` that follows at least
    ``lookback_months`` full months of tenure, up to and including the month of its first churn
    event, which is labelled ``churned``. Observations are counted arithmetically rather than
    exploded into rows; each month of activity is attributed to the few observations that follow it.
    """
    last_month = f"{_month_index(date_literal(as_of))} - 1"
    periods_df = join_account_aggregates(
        tables["accounts"], aggregate_churn_events(tables)
    ).selectExpr(
        "account_id",
        f"{_month_index('signup_date')} + {lookback_months + 1:d} AS first",
        f"least({_month_index('churn_date')}, {last_month}) AS last",
        f"{_month_index('churn_date')} AS churn_month",
    )
    periods_df = periods_df.filter("first <= last")
    lags = f"explode(sequence(1, {lookback_months:d}))"
    churned_count = "IF(churn_month = last, 1, 0)"
    retained_count = f"last - first + 1 - {churned_count}"
    outcomes = f"stack(2, true, {churned_count}, false, {retained_count}) AS (churned, observations)"
    observations_df = with_columns(periods_df.selectExpr(outcomes), months_before=lags)
    activity_df = with_columns(
        with_columns(
            _monthly_activity(tables).join(periods_df, "account_id"), months_before=lags
        ),
        churned="month + months_before <=> churn_month",
    ).filter("month + months_before BETWEEN first AND last")
    metrics = alias_exprs(
        observations="sum(observations)",
        avg_usage=ratio(total("total_usage"), "sum(observations)"),
        avg_errors=ratio(total("total_errors"), "sum(observations)"),
        avg_tickets=ratio(total("tickets"), "sum(observations)"),
        error_rate_pct=percent(total("total_errors"), total("total_usage")),
        avg_csat=ratio("sum(csat)", "sum(scored)"),
    )
    grouped = union_all([observations_df, activity_df]).groupBy(
        "churned", "months_before"
    )
    return grouped.agg(*metrics).filter("observations > 0")


def cancellation_peak_drivers(tables: Tables) -> DataFrame:
    """Return actual and expected cancellations per segment in the peak cancellation month.

    A subscription is exposed from its start month through its end month, in which it counts as
    cancelled. Expected cancellations are the exposed count times the cancellation rate per
    subscription-month over all earlier months. Ties for the peak resolve to the earliest month.
    """
    terms_df = materialize(
        tables["subscriptions"]
        .filter(
            "start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)"
        )
        .groupBy(
            "account_id",
            "billing_frequency",
            *alias_exprs(
                first=_month_index("start_date"), last=_month_index("end_date")
            ),
        )
        .agg(*alias_exprs(n="count(*)", mrr="sum(mrr_amount)"))
        .join(
            tables["accounts"].select("account_id", *_ACCOUNT_DIMENSIONS), "account_id"
        )
        .selectExpr(
            *("first", "last", "n", "mrr"),
            unpivot_expr(
                {name: name for name in (*_ACCOUNT_DIMENSIONS, "billing_frequency")},
                "dimension",
                "segment",
            ),
        )
        .groupBy("dimension", "segment", "first", "last")
        .agg(*alias_exprs(n="sum(n)", mrr="sum(mrr)")),
        "subscription-terms",
    )
    cancellations_df = (
        terms_df.filter("last IS NOT NULL")
        .groupBy("last")
        .agg(*alias_exprs(n="sum(n)"))
    )
    peak_month = (
        cancellations_df.orderBy(desc("n"), "last").limit(1).select("last").scalar()
    )
    exposed_count = total("IF(first <= peak AND coalesce(last, peak) >= peak, n, 0)")
    historical_rate = ratio(
        total("IF(last < peak, n, 0)"),
        total("n * greatest(least(last + 1, peak) - first, 0)"),
    )
    metrics = alias_exprs(
        peak_month="make_date(max(peak) div 12, max(peak) % 12 + 1, 1)",
        exposed=exposed_count,
        cancelled=total("IF(last = peak, n, 0)"),
        cancelled_mrr=sum_money("IF(last = peak, mrr, 0)"),
        expected_cancelled=f"{exposed_count} * {historical_rate}",
    )
    grouped = terms_df.withColumn("peak", peak_month).groupBy("dimension", "segment")
    return grouped.agg(*metrics).filter("exposed > 0")


def _monthly_activity(tables: Tables) -> DataFrame:
    """Return usage totals and ticket totals as separate rows per account and month."""
    with_month_df = with_columns(
        tables["feature_usage"], month=_month_index("usage_date")
    )
    usage_df = account_usage(
        ChainMap({"feature_usage": with_month_df}, tables), "month"
    )
    grouped_tickets = tables["support_tickets"].groupBy(
        "account_id", *alias_exprs(month=_month_index("submitted_at"))
    )
    metrics = alias_exprs(
        tickets="count(*)",
        csat="sum(satisfaction_score)",
        scored="count(satisfaction_score)",
    )
    return union_all([usage_df, grouped_tickets.agg(*metrics)])


def _month_index(date_expr: str) -> str:
    """Return a SQL expression for the number of months since January of year 0."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"
