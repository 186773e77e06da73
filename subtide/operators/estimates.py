"""Approximate distinct counts and quantiles, for when exact results are too expensive.

Each task aggregates its rows into one fixed-size sketch per group, so only sketches are shuffled.
Longer periods are computed by merging the sketches of shorter ones, without rescanning the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from subtide.functions.columns import unpivot_expr, alias_exprs, with_columns
from subtide.functions.dates import month_start
from subtide.functions.numeric import percent
from subtide.schemas import Tables

# 2^14 HyperLogLog registers take 8 kB and have a standard error of 0.8%, so 5% is about 6 sigma.
HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_ACCOUNT_SKETCH = f"hll_sketch_agg(xxhash64(account_id), {HLL_LG_CONFIG_K})"


def approx_feature_reach(tables: Tables) -> DataFrame:
    """Count usage rows and estimate distinct accounts per feature by month, year and 'all'.

    Usage has no account_id, so it is aggregated per subscription and then joined to subscriptions.
    """
    usage = tables["feature_usage"].filter("feature_name IS NOT NULL")
    subscription_accounts = tables["subscriptions"].select(
        "subscription_id", "account_id"
    )
    monthly_sketches = (
        usage.groupBy(
            "subscription_id",
            "feature_name",
            *alias_exprs(month=month_start("usage_date")),
        )
        .agg(*alias_exprs(usage_rows="count(*)"))
        .join(subscription_accounts, "subscription_id")
        .groupBy("feature_name", "month")
        .agg(*alias_exprs(usage_rows="sum(usage_rows)", accounts=_ACCOUNT_SKETCH))
    )
    period_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    agg_exprs = alias_exprs(
        usage_rows="sum(usage_rows)",
        approx_accounts="hll_sketch_estimate(hll_union_agg(accounts))",
    )
    period_sketches = with_columns(monthly_sketches, period=period_expr).filter(
        "period IS NOT NULL"
    )
    return period_sketches.groupBy("feature_name", "period").agg(*agg_exprs)


def approx_monthly_funnel(tables: Tables) -> DataFrame:
    """Count events and estimate accounts and share of active accounts per month and event type."""
    sketches = (
        tables["product_events"]
        .filter("event_ts IS NOT NULL")
        .groupBy(*alias_exprs(month_start=month_start("event_ts")), "event_type")
        .agg(*alias_exprs(events="count(*)", accounts=_ACCOUNT_SKETCH))
    )
    monthly_sketch_expr = "hll_union_agg(accounts) OVER (PARTITION BY month_start)"
    estimates = with_columns(
        sketches,
        approx_accounts="hll_sketch_estimate(accounts)",
        approx_month_accounts=f"hll_sketch_estimate({monthly_sketch_expr})",
    ).drop("accounts")
    pct_expr = percent("approx_accounts", "approx_month_accounts")
    return with_columns(estimates, pct_of_accounts=f"least({pct_expr}, 100D)")


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count and approximate quartiles of each column."""
    cast_exprs = {name: f"CAST({name} AS DOUBLE)" for name in columns}
    summary_exprs = {
        name: f"struct(count({name}) AS known,"
        f" percentile_approx({expr}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS cuts)"
        for name, expr in cast_exprs.items()
    }
    return (
        df.agg(*alias_exprs(**summary_exprs))
        .selectExpr(
            unpivot_expr({name: name for name in columns}, "feature", "summary")
        )
        .selectExpr(
            "feature",
            "summary.known",
            "summary.cuts[0] AS q1",
            "summary.cuts[1] AS median",
            "summary.cuts[2] AS q3",
        )
    )
