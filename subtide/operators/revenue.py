"""Current recurring revenue metrics and monthly time series.

A subscription counts toward a month's active MRR if it is active at month end. To avoid a cross
join of subscriptions and months, each subscription emits a positive delta in its start month and
a negative delta in its end month. These bookings are aggregated per month, and a running sum over
that small result gives the balance.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from subtide.functions.columns import alias_exprs, with_columns
from subtide.functions.dates import date_literal, month_start
from subtide.functions.numeric import cast_money, percent, ratio, round_to_integer
from subtide.operators.accounts import aggregate_subscriptions, join_account_aggregates
from subtide.schemas import Tables

_BOOKING_METRICS = ("starts", "new_mrr", "churned_mrr", "mrr_change")


def headline_kpis(tables: Tables) -> DataFrame:
    """Return current MRR and ARR, the count of accounts with an open subscription, and ARPA."""
    return (
        tables["subscriptions"]
        .filter("end_date IS NULL")
        .selectExpr("sum(mrr_amount) AS mrr", "count(DISTINCT account_id) AS accounts")
        .select(
            *alias_exprs(
                current_mrr=round_to_integer("mrr"),
                current_arr=round_to_integer("12 * mrr"),
                active_accounts="accounts",
                arpa=round_to_integer(ratio("mrr", "accounts", 0)),
            )
        )
    )


def top_accounts_by_mrr(tables: Tables, k: int = 20) -> DataFrame:
    """Return the top ``k`` accounts by current MRR, including churned accounts."""
    return (
        join_account_aggregates(tables["accounts"], aggregate_subscriptions(tables))
        .select(
            "account_id",
            "account_name",
            "industry",
            "plan_tier",
            "current_mrr",
            "churn_flag",
        )
        .orderBy(desc("current_mrr"), "account_id")
        .limit(k)
    )


def aggregate_monthly_bookings(subscriptions_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate subscription starts and ends by ``keys`` and month_start, in batch or streaming.

    starts, new_mrr and churned_mrr include every dated start and end. mrr_change and running_change
    are the deltas in active MRR and active subscription count. They exclude subscriptions that were
    never active: those with no start date or that end before they start. Starts with a null date
    are grouped under a null month.
    """
    is_start = "side = 1"
    has_valid_dates = "start_date <= coalesce(end_date, start_date)"
    return (
        subscriptions_df.selectExpr("*", "explode(array(1, -1)) AS side")
        .filter(f"{is_start} OR end_date IS NOT NULL")
        .groupBy(
            *keys,
            *alias_exprs(
                month_start=month_start(f"IF({is_start}, start_date, end_date)")
            ),
        )
        .agg(
            *alias_exprs(
                starts=f"count_if({is_start})",
                new_mrr=f"sum(IF({is_start}, mrr_amount, 0))",
                churned_mrr=f"sum(IF({is_start}, 0, mrr_amount))",
                mrr_change=f"sum(IF({has_valid_dates}, IF({is_start}, mrr_amount, -mrr_amount), 0))",
                running_change=f"sum(IF({has_valid_dates}, side, 0))",
            )
        )
    )


def build_mrr_series(
    bookings_df: DataFrame,
    keys: Sequence[str] = (),
    through: date | None = None,
    flows: Sequence[str] = ("new_mrr", "churned_mrr"),
    **balances: str,
) -> DataFrame:
    """Build a monthly series of active_mrr and ``flows`` from ``aggregate_monthly_bookings``.

    All ``keys`` share one gap-free calendar, from the earliest start month to the latest, or to the
    month of ``through``. ``balances`` maps the names of additional running sums to their delta
    columns. The window functions process one row per key and month.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    over_clause = f"OVER ({partition_by} ORDER BY month_start)"
    start_month = "IF(starts > 0, month_start, NULL)"
    balances = {"active_mrr": "mrr_change", **balances}
    balances_df = with_columns(
        bookings_df,
        first_month=f"min({start_month}) OVER ()",
        last_month=(
            month_start(date_literal(through))
            if through
            else f"max({start_month}) OVER ()"
        ),
        is_earliest=f"row_number() {over_clause} = 1",
        next_booked=f"lead(month_start) {over_clause}",
        **{
            name: f"sum({delta_col}) {over_clause}"
            for name, delta_col in balances.items()
        },
    ).withColumnRenamed("month_start", "booked")
    # Fill gaps: each row covers the months until the next booking; the first also covers prior ones.
    periods_df = with_columns(
        balances_df,
        since="IF(is_earliest, first_month, greatest(booked, first_month))",
        until="least(add_months(next_booked, -1), last_month)",
    ).filter("first_month IS NOT NULL AND since <= until")
    months_df = with_columns(
        periods_df,
        step="explode(sequence(0, CAST(months_between(until, since) AS INT)))",
    )
    series_df = with_columns(
        months_df, month_start="add_months(since, step)"
    ).selectExpr(
        *keys,
        "month_start",
        *(
            f"coalesce(IF(month_start >= booked, {name}, 0), 0) AS {name}"
            for name in balances
        ),
        *(
            f"coalesce(IF(month_start = booked, {name}, 0), 0) AS {name}"
            for name in flows
        ),
    )
    return with_columns(
        series_df, **{name: cast_money(name) for name in ("active_mrr", *flows)}
    )


def monthly_mrr(tables: Tables, through: date | None = None) -> DataFrame:
    """Return active, new and churned MRR per month.

    By default the series ends at the last month in which a subscription started, which omits later
    cancellations. Pass ``through`` to override the end month.
    """
    return build_mrr_series(
        aggregate_monthly_bookings(tables["subscriptions"]), through=through
    )


def mrr_waterfall(tables: Tables) -> DataFrame:
    """Return ``monthly_mrr`` with net new MRR and month-over-month growth, to 2 decimals."""
    return _with_growth(monthly_mrr(tables), digits=2)


def mrr_report(tables: Tables) -> DataFrame:
    """Return ``mrr_waterfall`` with unrounded growth."""
    return _with_growth(monthly_mrr(tables), digits=None)


def monthly_mrr_by_segment(
    tables: Tables, segment_cols: Sequence[str] = ("plan_tier", "industry")
) -> DataFrame:
    """Return ``monthly_mrr`` and active account counts per segment, excluding orphan subscriptions.

    The distinct account count is also a running sum: an account adds 1 when its active subscription
    count rises above 0 and subtracts 1 when it returns to 0. Rows are exploded by month only after
    aggregation to segment level.
    """
    account_bookings_df = with_columns(
        aggregate_monthly_bookings(tables["subscriptions"], "account_id"),
        running="sum(running_change) OVER (PARTITION BY account_id ORDER BY month_start)",
    )
    account_delta = (
        "CAST(running > 0 AS INT) - CAST(running - running_change > 0 AS INT)"
    )
    sums = {name: f"sum({name})" for name in _BOOKING_METRICS}
    segment_bookings_df = (
        account_bookings_df.join(
            tables["accounts"].select("account_id", *segment_cols), "account_id"
        )
        .groupBy(*segment_cols, "month_start")
        .agg(*alias_exprs(**sums, account_change=f"sum({account_delta})"))
    )
    return build_mrr_series(
        segment_bookings_df, segment_cols, active_accounts="account_change"
    )


def _with_growth(series_df: DataFrame, digits: int | None) -> DataFrame:
    """Add net new MRR and month-over-month growth.

    Growth is null in the first month and after a month with zero MRR.
    """
    lagged_df = with_columns(
        series_df, before="lag(active_mrr) OVER (ORDER BY month_start)"
    )
    return (
        with_columns(
            lagged_df,
            net_new_mrr=cast_money("new_mrr - churned_mrr"),
            mom_growth_pct=percent("active_mrr - before", "before", digits),
        )
        .drop("before")
        .orderBy("month_start")
    )
