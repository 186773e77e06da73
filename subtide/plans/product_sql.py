"""DuckDB reference queries for ``product``, including exact counts for its approximate jobs."""

from subtide.operators.adoption import ONBOARDING
from subtide.plans.common_sql import USAGE_WITH_ACCOUNT_ID, churn_pct, divide

FEATURE_ADOPTION = f"""
SELECT *, {divide("100 * total_errors", "total_usage", 2)} AS error_rate_pct
FROM (
    SELECT
        feature_name, is_beta_feature, count(DISTINCT account_id) AS accounts_using,
        sum(usage_count)::BIGINT AS total_usage, sum(error_count)::BIGINT AS total_errors
    FROM {USAGE_WITH_ACCOUNT_ID} GROUP BY ALL
)
"""

FEATURE_RANKING = f"""
WITH adoption AS ({FEATURE_ADOPTION})
SELECT
    * EXCLUDE (is_beta_feature, total_errors),
    (SELECT count(DISTINCT accounts_using) FROM adoption WHERE accounts_using >= own.accounts_using)
        AS adoption_rank
FROM adoption own
"""

FEATURE_REPORT = f"""
SELECT *, {divide("100 * total_errors", "total_usage")} AS error_rate_pct
FROM (
    SELECT
        feature_name,
        count(DISTINCT account_id) AS accounts_using,
        coalesce(sum(usage_count), 0)::BIGINT AS total_usage,
        coalesce(sum(error_count), 0)::BIGINT AS total_errors
    FROM {USAGE_WITH_ACCOUNT_ID} WHERE feature_name IS NOT NULL GROUP BY ALL
)
"""

EXACT_FEATURE_REACH = f"""
SELECT feature_name, period, count(*) AS usage_rows, count(DISTINCT account_id) AS accounts
FROM (
    SELECT *, unnest([strftime(usage_date, '%Y-%m'), strftime(usage_date, '%Y'), 'all']) AS period
    FROM {USAGE_WITH_ACCOUNT_ID}
)
WHERE feature_name IS NOT NULL AND period IS NOT NULL GROUP BY ALL
"""

_ACCOUNTS_PER_EVENT_TYPE = """(
    SELECT event_type, count(DISTINCT account_id) AS accounts FROM product_events GROUP BY ALL
)"""
_TOTAL_EVENT_ACCOUNTS = "(SELECT count(DISTINCT account_id) FROM product_events)"

EVENT_FUNNEL = f"""
SELECT *, {divide("100 * accounts", _TOTAL_EVENT_ACCOUNTS, 1)} AS pct_of_accounts FROM {_ACCOUNTS_PER_EVENT_TYPE}
"""

FUNNEL_REPORT = f"""
SELECT *, {divide("100 * accounts", _TOTAL_EVENT_ACCOUNTS)} AS pct_of_accounts FROM {_ACCOUNTS_PER_EVENT_TYPE}
WHERE event_type IS NOT NULL
"""

EXACT_MONTHLY_FUNNEL = """
WITH dated AS (
    SELECT *, date_trunc('month', event_ts)::DATE AS month_start FROM product_events
    WHERE event_ts IS NOT NULL
), months AS (
    SELECT month_start, count(DISTINCT account_id) AS month_accounts FROM dated GROUP BY ALL
)
SELECT
    month_start, event_type, count(*) AS events, count(DISTINCT account_id) AS accounts,
    month_accounts
FROM dated JOIN months USING (month_start) GROUP BY ALL
"""

_ACCOUNT_ACTIVATION = """(
    SELECT
        account_id,
        churn_flag,
        coalesce(bool_or(event_ts <= (signup_date + 14)::TIMESTAMP), false)::INT AS active_first_14d
    FROM accounts JOIN product_events USING (account_id) GROUP BY ALL
)"""

EARLY_ACTIVATION = f"""
SELECT active_first_14d, count(*) AS accounts, {churn_pct(1)} FROM {_ACCOUNT_ACTIVATION} GROUP BY ALL
"""

ACTIVATION_REPORT = f"""
SELECT active_first_14d, count(churn_flag) AS accounts, {churn_pct()} FROM {_ACCOUNT_ACTIVATION} GROUP BY ALL
"""

_STEP_CTES = ", ".join(f"""step_{step} AS (
        SELECT account_id, churn_flag, reached AS since, min(event_ts) AS reached
        FROM step_{step - 1} JOIN product_events USING (account_id)
        WHERE event_type = '{event_type}' AND event_ts >= coalesce(reached, event_ts)
        GROUP BY account_id, churn_flag, reached
    )""" for step, event_type in enumerate(ONBOARDING, 1))
_STEP_METRICS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{event_type}' AS event_type, count(*) AS accounts,
        median((epoch_us(reached) - epoch_us(since)) / 3600e6) AS median_hours,
        100 * avg(churn_flag) AS churn_pct
    FROM step_{step}""" for step, event_type in enumerate(ONBOARDING, 1)
)

ACTIVATION_PATH = f"""
WITH step_0 AS (SELECT account_id, churn_flag, NULL::TIMESTAMP AS reached FROM accounts), {_STEP_CTES}
SELECT step, event_type, accounts,
    100 * accounts / nullif(lag(accounts) OVER (ORDER BY step), 0) AS pct_of_previous,
    median_hours, churn_pct
FROM ({_STEP_METRICS})
"""

FEATURE_CO_ADOPTION = f"""
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY feature_name) AS reach
    FROM (
        SELECT DISTINCT account_id, feature_name, churn_flag
        FROM {USAGE_WITH_ACCOUNT_ID} JOIN accounts USING (account_id) WHERE feature_name IS NOT NULL
    )
)
SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, count(*) AS accounts_both,
    a.reach AS accounts_a, b.reach AS accounts_b,
    count(*) * (SELECT count(DISTINCT account_id) FROM used) / (a.reach * b.reach) AS lift,
    100 * avg(a.churn_flag) AS churn_pct
FROM used a JOIN used b ON a.account_id = b.account_id AND a.feature_name < b.feature_name
GROUP BY a.feature_name, b.feature_name, a.reach, b.reach
"""
