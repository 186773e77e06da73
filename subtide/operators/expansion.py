"""Account-level MRR movements and revenue retention.

The monthly series counts every subscription start as new and every end as churned, so a plan
change shows up as both. This module nets each account's subscriptions first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from subtide.functions.columns import alias_exprs, with_columns
from subtide.functions.dates import date_literal
from subtide.functions.numeric import sum_money, percent
from subtide.operators.cohorts import RETENTION_AGES, each_age
from subtide.operators.revenue import aggregate_monthly_bookings, build_mrr_series
from subtide.schemas import Tables

MOVEMENTS = (
    "new_mrr",
    "reactivation_mrr",
    "expansion_mrr",
    "contraction_mrr",
    "lost_mrr",
)

# Each partition has at most one row per month, regardless of the account's subscription count.
_ACCOUNT_MONTH_WINDOW = "OVER (PARTITION BY account_id ORDER BY month_start)"


def mrr_movements(tables: Tables) -> DataFrame:
    """Break down each month's change in active MRR into signed MOVEMENTS that sum to it.

    An account starting from zero MRR is new, or reactivated if it had MRR before. An account
    whose MRR drops to zero is lost. Any other change is expansion or contraction.
    """
    movement_expr = (
        "CASE WHEN mrr = mrr_change THEN IF(changes > 1, 'reactivation_mrr', 'new_mrr')"
        " WHEN mrr = 0 THEN 'lost_mrr'"
        " WHEN mrr_change > 0 THEN 'expansion_mrr' ELSE 'contraction_mrr' END"
    )
    balances = _month_end_balances(
        tables, changes=f"count_if(mrr_change != 0) {_ACCOUNT_MONTH_WINDOW}"
    )
    movement_sums = {
        name: f"sum(IF(movement = '{name}', mrr_change, 0))" for name in MOVEMENTS
    }
    monthly_movements = (
        with_columns(balances, movement=movement_expr)
        .groupBy("month_start")
        .agg(
            *alias_exprs(
                starts="sum(starts)", mrr_change="sum(mrr_change)", **movement_sums
            )
        )
    )
    return build_mrr_series(monthly_movements, flows=MOVEMENTS).orderBy("month_start")


def revenue_retention(
    tables: Tables, as_of: date, cohort_ages: Sequence[int] = RETENTION_AGES
) -> DataFrame:
    """Compute net and gross revenue retention per cohort, for month ends before ``as_of``.

    An account's cohort is the first month it ends with positive MRR. Net retention includes all
    subsequent MRR. Gross retention caps each account at its starting MRR.
    """
    first_paid_month_expr = "min(IF(mrr > 0, struct(month_start, mrr), NULL)) OVER (PARTITION BY account_id)"
    mrr_intervals = _month_end_balances(
        tables,
        start=first_paid_month_expr,
        until=f"lead(month_start) {_ACCOUNT_MONTH_WINDOW}",
    )
    intervals_by_age = with_columns(
        mrr_intervals.filter("start IS NOT NULL"), age=each_age(cohort_ages)
    )
    agg_exprs = alias_exprs(
        accounts="count(*)",
        starting_mrr=sum_money("start.mrr"),
        net_retention_pct=percent("sum(mrr)", "sum(start.mrr)"),
        gross_retention_pct=percent(
            "sum(least(greatest(mrr, 0), start.mrr))", "sum(start.mrr)"
        ),
    )
    return (
        with_columns(intervals_by_age, measured="add_months(start.month_start, age)")
        .filter("month_start <= measured AND (until IS NULL OR measured < until)")
        .filter(f"last_day(measured) < {date_literal(as_of)}")
        .groupBy(
            *alias_exprs(cohort_month="start.month_start", months_since_start="age")
        )
        .agg(*agg_exprs)
        .orderBy("cohort_month", "months_since_start")
    )


def _month_end_balances(tables: Tables, **extra_cols: str) -> DataFrame:
    """Compute each account's month-end mrr and ``extra_cols`` for the months with bookings."""
    bookings = aggregate_monthly_bookings(tables["subscriptions"], "account_id")
    return with_columns(
        with_columns(bookings, mrr=f"sum(mrr_change) {_ACCOUNT_MONTH_WINDOW}"),
        **extra_cols,
    )
