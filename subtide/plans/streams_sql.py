"""DuckDB reference queries for the ``streams`` output tables after all input is processed."""

from subtide.plans.cleaning_sql import CLEAN_FEATURE_USAGE
from subtide.plans.product_sql import EVENT_FUNNEL
from subtide.plans.revenue_sql import MONTHLY_MRR

STREAM_USAGE_INGEST = f"""
SELECT
    usage_date,
    feature_name,
    count(*) AS usage_rows,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage,
    coalesce(sum(error_count), 0)::BIGINT AS total_errors
FROM ({CLEAN_FEATURE_USAGE}) GROUP BY ALL
"""

STREAM_MONTHLY_MRR = MONTHLY_MRR

STREAM_EVENT_FUNNEL = f"""
SELECT
    event_type,
    (SELECT count(*) FROM product_events WHERE event_type IS NOT DISTINCT FROM funnel.event_type)
        AS events,
    accounts,
    pct_of_accounts
FROM ({EVENT_FUNNEL}) funnel
"""

STREAM_DAILY_ACTIVITY = """
SELECT
    event_ts::DATE AS event_date, count(*) AS events, count(DISTINCT account_id) AS active_accounts
FROM product_events WHERE event_ts IS NOT NULL GROUP BY ALL
"""

STREAM_EARLY_ACTIVATION = """
SELECT *, (early_events > 0)::INT AS active_first_14d
FROM (
    SELECT
        account_id,
        min(event_ts) AS first_event_ts,
        count(*) FILTER (event_ts <= (signup_date + 14)::TIMESTAMP) AS early_events
    FROM product_events JOIN accounts USING (account_id)
    WHERE event_type IS DISTINCT FROM 'signup' GROUP BY ALL
)
"""
