"""DuckDB reference queries for the ``dashboard`` jobs."""

from subtide.plans.common_sql import ACCOUNT_METRICS, average, churn_pct, divide
from subtide.plans.dashboard import NEW_CUSTOMER_CUTOFF
from subtide.plans.revenue_sql import MONTHLY_MRR


def _mrr_sql(condition: str) -> str:
    return f"(SELECT coalesce(sum(mrr_amount), 0) FROM subscriptions WHERE {condition})"


def _aggregate_by_period_sql(table: str, date_column: str, agg_expr: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, strftime({date_column}, '{date_format}') AS period, {agg_expr}
        FROM {table} WHERE {date_column} IS NOT NULL GROUP BY period"""
        for grain, date_format in (("month", "%Y-%m"), ("month_of_year", "%m"))
    )


_CURRENT_MRR = _mrr_sql("end_date IS NULL")
_CHURNED_MRR = _mrr_sql("end_date IS NOT NULL")
_ACTIVE_CUSTOMERS = "(SELECT count(*) FROM accounts WHERE churn_flag = 0)"

KPI_TABLE = f"""
WITH valued AS {ACCOUNT_METRICS}
SELECT 'Accounts' AS kpi, count(*)::DOUBLE AS value FROM valued
UNION ALL SELECT 'Active accounts', count(*) FROM valued WHERE churn_flag = 0
UNION ALL SELECT 'Current MRR', coalesce(sum(open_mrr), 0) FROM valued
UNION ALL SELECT 'Current ARR', coalesce(sum(12 * open_mrr), 0) FROM valued
UNION ALL SELECT 'ARPA (active)', {average("open_mrr")} FROM valued WHERE open_mrr > 0
UNION ALL SELECT 'Logo churn %', {churn_pct()} FROM valued
UNION ALL SELECT 'Avg CSAT', {average("satisfaction_score")} FROM support_tickets
UNION ALL SELECT 'Avg resolution hrs', {average("resolution_time_hours")} FROM support_tickets
UNION ALL SELECT 'Tickets', count(*) FROM support_tickets
"""

EXECUTIVE_KPIS = f"""
SELECT
    {_CURRENT_MRR} AS current_mrr,
    12 * {_CURRENT_MRR} AS current_arr,
    (SELECT count(*) - count(end_date) FROM subscriptions) AS open_subscriptions,
    {_ACTIVE_CUSTOMERS} AS active_customers,
    count(*) AS total_customers,
    {churn_pct()},
    {divide(_CURRENT_MRR, _ACTIVE_CUSTOMERS)} AS arpa
FROM accounts
"""

CUSTOMER_KPIS = f"""
SELECT
    count(*) AS total_customers,
    count(*) FILTER (signup_date >= DATE '{NEW_CUSTOMER_CUTOFF}') AS new_customers,
    count(*) FILTER (churn_flag = 0) AS active_customers,
    count(*) FILTER (churn_flag = 1) AS churned_customers,
    {churn_pct()},
    {average("life_months")} AS avg_life_months
FROM {ACCOUNT_METRICS}
"""

PRODUCT_KPIS = f"""
SELECT *, {divide("100 * total_errors", "total_usage")} AS error_rate_pct
FROM (
    SELECT
        count(*) AS usage_rows,
        count(DISTINCT subscription_id) AS active_users,
        coalesce(sum(usage_count), 0)::BIGINT AS total_usage,
        count(DISTINCT feature_name) AS features_used,
        coalesce(sum(error_count), 0)::BIGINT AS total_errors
    FROM feature_usage
)
"""

REVENUE_KPIS = f"""
SELECT
    *,
    new_mrr - churned_mrr AS net_new_mrr,
    {divide("current_mrr", _ACTIVE_CUSTOMERS)} AS arpa
FROM (
    SELECT
        {_CURRENT_MRR} AS current_mrr,
        12 * {_CURRENT_MRR} AS current_arr,
        {_mrr_sql("start_date IS NOT NULL")} AS new_mrr,
        {_CHURNED_MRR} AS churned_mrr
)
"""

CHURN_KPIS = f"""
SELECT
    (SELECT {churn_pct()} FROM accounts) AS churn_pct,
    (SELECT count(*) FROM accounts WHERE churn_flag = 1) AS churned_customers,
    {_CHURNED_MRR} AS churned_mrr,
    count(*) AS churn_events,
    coalesce(sum(refund_amount_usd), 0) AS refunds,
    coalesce(sum(is_reactivation), 0)::BIGINT AS reactivations
FROM churn_events
"""

SUBSCRIPTION_STATUS = """
SELECT if(end_date IS NULL, 'open', 'ended') AS status, count(*) AS subscriptions
FROM subscriptions GROUP BY ALL
"""

CUSTOMER_GROWTH = _aggregate_by_period_sql(
    "accounts", "signup_date", "count(*) AS new_customers"
)

CANCELLATION_TREND = _aggregate_by_period_sql(
    "subscriptions", "end_date", "count(*) AS cancelled_subscriptions"
)

CURRENT_MRR_BY_MONTH = _aggregate_by_period_sql(
    ACCOUNT_METRICS, "signup_date", "sum(open_mrr) AS current_mrr"
)

MRR_TREND = _aggregate_by_period_sql(
    f"({MONTHLY_MRR})", "month_start", "sum(active_mrr) AS active_mrr"
)
