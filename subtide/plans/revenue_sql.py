"""DuckDB reference queries for ``revenue``."""

from subtide.plans.accounts_sql import ACCOUNT_360
from subtide.plans.common_sql import AS_OF_DATE, divide

_IS_ACTIVE = """start_date <= last_day(month_start)
    AND coalesce(end_date > last_day(month_start), true)"""
_ACTIVE_MRR = f"coalesce(sum(mrr_amount) FILTER ({_IS_ACTIVE}), 0) AS active_mrr"
_FLOWS = """
    coalesce(sum(mrr_amount) FILTER (last_day(start_date) = last_day(month_start)), 0) AS new_mrr,
    coalesce(sum(mrr_amount) FILTER (last_day(end_date) = last_day(month_start)), 0) AS churned_mrr
"""


def _expand_by_month_sql(
    subscriptions: str, end_date_expr: str = "max(start_date) OVER ()"
) -> str:
    """Build a subquery with one row per subscription and month, from the earliest start date."""
    return f"""(
        SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE
            AS month_start
        FROM (
            SELECT
                *,
                date_trunc('month', min(start_date) OVER ()) AS first_month,
                date_trunc('month', {end_date_expr}) AS last_month
            FROM {subscriptions}
        )
    )"""


def _mrr_growth_sql(digits: int | None) -> str:
    growth = divide(
        "100 * (this.active_mrr - prior.active_mrr)", "prior.active_mrr", digits
    )
    return f"""
    WITH series AS ({MONTHLY_MRR})
    SELECT this.*, this.new_mrr - this.churned_mrr AS net_new_mrr, {growth} AS mom_growth_pct
    FROM series this LEFT JOIN series prior ON last_day(prior.month_start) + 1 = this.month_start
    """


HEADLINE_KPIS = f"""
SELECT
    round(sum(mrr_amount))::BIGINT AS current_mrr,
    round(sum(12 * mrr_amount))::BIGINT AS current_arr,
    count(DISTINCT account_id) AS active_accounts,
    ({divide("sum(mrr_amount)", "count(DISTINCT account_id)", 0)})::BIGINT AS arpa
FROM subscriptions WHERE end_date IS NULL
"""

TOP_ACCOUNTS_BY_MRR = f"""
SELECT account_id, account_name, industry, plan_tier, current_mrr, churn_flag
FROM ({ACCOUNT_360})
QUALIFY row_number() OVER (ORDER BY current_mrr DESC NULLS LAST, account_id) <= 20
"""

MONTHLY_MRR = f"""
SELECT month_start, {_ACTIVE_MRR}, {_FLOWS} FROM {_expand_by_month_sql("subscriptions")} GROUP BY ALL
"""

MRR_WATERFALL = _mrr_growth_sql(2)

MRR_REPORT = _mrr_growth_sql(None)

_SEGMENTED_SUBSCRIPTIONS = """(
    SELECT account_id, start_date, end_date, mrr_amount, accounts.plan_tier, industry
    FROM subscriptions JOIN accounts USING (account_id)
)"""

MONTHLY_MRR_BY_SEGMENT = f"""
SELECT
    plan_tier, industry, month_start,
    {_ACTIVE_MRR},
    count(DISTINCT account_id) FILTER ({_IS_ACTIVE}) AS active_accounts,
    {_FLOWS}
FROM {_expand_by_month_sql(_SEGMENTED_SUBSCRIPTIONS)}
GROUP BY ALL
"""

MRR_MOVEMENTS = f"""
WITH balances AS (
    SELECT account_id, month_start, {_ACTIVE_MRR}
    FROM {_expand_by_month_sql("subscriptions")} GROUP BY ALL
), changes AS (
    SELECT
        *,
        lag(active_mrr, 1, 0) OVER in_time AS prior,
        active_mrr - prior AS change,
        count(*) FILTER (active_mrr != 0) OVER in_time AS months_with_mrr
    FROM balances WINDOW in_time AS (PARTITION BY account_id ORDER BY month_start)
)
SELECT
    month_start,
    sum(active_mrr) AS active_mrr,
    sum(if(prior = 0 AND months_with_mrr = 1, change, 0)) AS new_mrr,
    sum(if(prior = 0 AND months_with_mrr > 1, change, 0)) AS reactivation_mrr,
    sum(if(prior != 0 AND active_mrr != 0, greatest(change, 0), 0)) AS expansion_mrr,
    sum(if(prior != 0 AND active_mrr != 0, least(change, 0), 0)) AS contraction_mrr,
    sum(if(active_mrr = 0, change, 0)) AS lost_mrr
FROM changes GROUP BY month_start
"""

REVENUE_RETENTION = f"""
WITH balances AS (
    SELECT account_id, month_start, {_ACTIVE_MRR}
    FROM {_expand_by_month_sql("subscriptions", f"{AS_OF_DATE} - INTERVAL 1 MONTH")} GROUP BY ALL
), starts AS (
    SELECT account_id, min(month_start) AS cohort_month, arg_min(active_mrr, month_start) AS opening
    FROM balances WHERE active_mrr > 0 GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start)::INT AS months_since_start,
    count(*) AS accounts,
    sum(opening) AS starting_mrr,
    {divide("100 * sum(active_mrr)", "sum(opening)")} AS net_retention_pct,
    {divide("100 * sum(greatest(least(active_mrr, opening), 0))", "sum(opening)")}
        AS gross_retention_pct
FROM balances JOIN starts USING (account_id)
WHERE months_since_start IN (0, 1, 2, 3, 6, 9, 12)
GROUP BY ALL
"""
