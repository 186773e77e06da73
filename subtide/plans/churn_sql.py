"""DuckDB reference queries for the ``churn`` jobs."""

from subtide.plans.accounts_sql import ACCOUNT_ACTIVITY
from subtide.plans.common_sql import (
    ACCOUNT_METRICS,
    DATA_DATE,
    USAGE_WITH_ACCOUNT_ID,
    AS_OF_DATE,
    average,
    churn_pct,
    full_months_between,
    divide,
)

LOGO_CHURN = f"SELECT {average('100 * churn_flag', 2)} AS logo_churn_pct FROM accounts"

CHURN_BY_PLAN_RANKED = f"""
WITH tiers AS (
    SELECT
        plan_tier, count(*) AS accounts, sum(churn_flag)::BIGINT AS churned, {churn_pct(1)},
        coalesce({average("churn_flag")}, '-infinity'::DOUBLE) AS rate
    FROM accounts GROUP BY ALL
)
SELECT * EXCLUDE rate, 1 + (SELECT count(*) FROM tiers WHERE rate > own.rate) AS churn_rank
FROM tiers own
"""

CHURN_BY_INDUSTRY_REFERRAL = f"""
FROM (
    SELECT industry, referral_source, count(*) AS accounts, {churn_pct(1)}
    FROM accounts GROUP BY ALL
)
WHERE accounts >= 10
ORDER BY churn_pct DESC NULLS LAST, industry NULLS FIRST, referral_source NULLS FIRST
LIMIT 20
"""

CHURN_BY_PLAN_CHANGE = f"""
SELECT
    upgrade_flag, downgrade_flag, count(*) AS subs, {churn_pct(1)},
    ({average("mrr_amount", 0)})::BIGINT AS avg_mrr
FROM subscriptions GROUP BY ALL
"""

CHURN_BY_BILLING = f"""
SELECT billing_frequency, auto_renew_flag, count(*) AS subs, {churn_pct(1)}
FROM subscriptions GROUP BY ALL
"""

CHURN_BY_FEATURE_BREADTH = f"""
SELECT
    ['0', '1-5', '6-10', '11+'][1 + least((features_used + 4) // 5, 3)] AS feature_breadth,
    count(*) AS accounts,
    {churn_pct(1)}
FROM ({ACCOUNT_ACTIVITY}) GROUP BY ALL
"""

CHURN_BY_ERROR_QUARTILE = f"""
WITH ranked AS (
    SELECT *, (ntile(4) OVER (ORDER BY total_errors, account_id))::INT AS error_quartile
    FROM ({ACCOUNT_ACTIVITY})
)
SELECT error_quartile, count(*) AS accounts, {churn_pct(1)} FROM ranked GROUP BY ALL
"""

CHURN_BY_CSAT_BAND = f"""
SELECT
    coalesce(
        ['CSAT < 3', 'CSAT 3-4', 'CSAT 4+'][1 + (avg_csat >= 3)::INT + (avg_csat >= 4)::INT],
        'no tickets'
    ) AS csat_band,
    count(*) AS accounts,
    {churn_pct(1)},
    round(favg(avg_resolution_hrs)::DECIMAL(20, 10), 1)::DOUBLE AS avg_resolution_hrs
FROM ({ACCOUNT_ACTIVITY}) GROUP BY ALL
"""

AT_RISK_ACCOUNTS = f"""
SELECT
    account_id, account_name, plan_tier, current_mrr, total_usage, tickets, avg_csat,
    list_sum([total_usage < 500, avg_csat < 3, tickets >= 5, escalations > 0]::INT[])::INT
        AS risk_score
FROM ({ACCOUNT_ACTIVITY})
WHERE churn_flag = 0 AND current_mrr > 0
ORDER BY risk_score DESC, current_mrr DESC, account_id
LIMIT 25
"""

CHURN_SIGNAL_AGREEMENT = f"""
WITH signals AS (
    SELECT
        churn_flag,
        account_id IN (SELECT account_id FROM churn_events) AS has_churn_event,
        account_id IN (
            SELECT account_id FROM subscriptions
            EXCEPT SELECT account_id FROM subscriptions WHERE end_date IS NULL
        ) AS all_subs_ended,
        account_id IN (SELECT account_id FROM subscriptions WHERE churn_flag = 1)
            AS has_churned_sub,
        open_mrr
    FROM {ACCOUNT_METRICS}
)
SELECT * EXCLUDE open_mrr, count(*) AS accounts, sum(open_mrr) AS current_mrr
FROM signals GROUP BY ALL
"""

TOP_CHURN_REASONS = f"""
WITH reasons AS (
    SELECT reason_code, count(*) AS events, sum(refund_amount_usd) AS refunds
    FROM churn_events GROUP BY ALL
)
SELECT
    reason_code,
    events,
    {divide("100 * events", "(SELECT sum(events) FROM reasons)", 1)} AS pct_of_churn,
    round(refunds)::BIGINT AS refunds_usd
FROM reasons ORDER BY events DESC, reason_code NULLS FIRST LIMIT 10
"""

CHURN_REASON_REPORT = f"""
SELECT *, {divide("100 * events", "sum(events) OVER ()")} AS pct_of_churn
FROM (
    SELECT reason_code, count(*) AS events, coalesce(sum(refund_amount_usd), 0) AS refunds
    FROM churn_events WHERE reason_code IS NOT NULL GROUP BY ALL
)
"""

CHURN_REASONS_BY_SEGMENT = """
SELECT reason_code, plan_tier, industry, count(*) AS churn_events, sum(refund_amount_usd) AS refunds
FROM churn_events JOIN accounts USING (account_id) GROUP BY ALL
"""

CHURN_REASON_DRILLDOWN = f"""
WITH billed AS (
    SELECT
        e.*, plan_tier, industry, referral_source,
        (
            SELECT billing_frequency FROM subscriptions s
            WHERE s.account_id = e.account_id AND s.start_date <= e.churn_date
            ORDER BY start_date DESC, subscription_id LIMIT 1
        ) AS billing_frequency
    FROM churn_events e JOIN accounts USING (account_id)
), segmented AS (
    SELECT
        *,
        unnest(['plan_tier', 'industry', 'referral_source', 'billing_frequency']) AS dimension,
        unnest([plan_tier, industry, referral_source, billing_frequency]) AS segment
    FROM billed
)
SELECT
    *,
    {divide("100 * events", "sum(events) OVER (PARTITION BY dimension, segment)")}
        AS pct_of_segment
FROM (
    SELECT
        dimension, segment, reason_code, count(*) AS events, count(DISTINCT account_id) AS accounts,
        coalesce(sum(refund_amount_usd), 0) AS refunds
    FROM segmented GROUP BY ALL
)
"""

_ACCOUNTS_BY_COHORT_AGE = f"""(
    SELECT
        *,
        date_trunc('month', signup_date)::DATE AS cohort_month,
        {DATA_DATE} AS data_date,
        unnest([0, 1, 2, 3, 6, 9, 12]) AS age
    FROM {ACCOUNT_METRICS}
)"""

COHORT_RETENTION = f"""
SELECT
    cohort_month, count(*) AS cohort_size, age AS months_since_signup,
    {average("if(life_months >= age, 100, 0)", 1)} AS retained_pct
FROM {_ACCOUNTS_BY_COHORT_AGE} WHERE signup_date + to_months(age) <= {AS_OF_DATE} GROUP BY ALL
"""

_FRACTIONAL_LIFETIME_MONTHS = (
    "greatest((coalesce(first_churn, data_date) - signup_date) / 30.4, 0)"
)

COHORT_REPORT = f"""
SELECT
    cohort_month, count(*) AS cohort_size, age AS months_since_signup,
    {average(f"if({_FRACTIONAL_LIFETIME_MONTHS} >= age, 100, 0)")} AS retained_pct
FROM {_ACCOUNTS_BY_COHORT_AGE} WHERE cohort_month + to_months(age) <= data_date GROUP BY ALL
"""

LIFETIME_BY_PLAN = f"""
SELECT plan_tier, {average("life_months", 1)} AS avg_life_months, count(*) AS accounts
FROM {ACCOUNT_METRICS} GROUP BY ALL
"""

SURVIVAL_BY_PLAN = f"""
WITH lives AS (
    SELECT plan_tier, is_lost, greatest({full_months_between("signup_date", "last_seen")}, 0)::INT AS months
    FROM (
        SELECT
            *, first_churn <= {AS_OF_DATE} AS is_lost, if(is_lost, first_churn, {AS_OF_DATE}) AS last_seen
        FROM {ACCOUNT_METRICS} WHERE signup_date <= {AS_OF_DATE}
    )
), steps AS (
    SELECT
        step.plan_tier,
        step.months AS month_of_life,
        count(*) AS at_risk,
        count(*) FILTER (is_lost AND lives.months = step.months) AS churned
    FROM (SELECT DISTINCT plan_tier, months FROM lives) step
    JOIN lives
        ON lives.plan_tier IS NOT DISTINCT FROM step.plan_tier AND lives.months >= step.months
    GROUP BY ALL
)
SELECT
    *,
    100 * product(1 - churned / at_risk) OVER (PARTITION BY plan_tier ORDER BY month_of_life)
        AS surviving_pct
FROM steps
"""

SIGNALS_BEFORE_CHURN = f"""
WITH observed AS (
    SELECT account_id, (month = churn_month) IS TRUE AS churned, months_before,
        month - to_months(months_before) AS earlier
    FROM (
        SELECT account_id, unnest(range(
            date_trunc('month', signup_date) + INTERVAL 4 MONTH,
            date_trunc('month', {AS_OF_DATE}), INTERVAL 1 MONTH
        )) AS month
        FROM accounts
    )
    LEFT JOIN (
        SELECT account_id, date_trunc('month', min(churn_date)) AS churn_month
        FROM churn_events GROUP BY ALL
    ) USING (account_id), (VALUES (1), (2), (3)) lags(months_before)
    WHERE (month > churn_month) IS NOT TRUE
)
SELECT churned, months_before, count(*) AS observations,
    coalesce(sum(uses), 0) / count(*) AS avg_usage,
    coalesce(sum(errors), 0) / count(*) AS avg_errors,
    coalesce(sum(tickets), 0) / count(*) AS avg_tickets,
    100 * coalesce(sum(errors), 0) / nullif(sum(uses), 0) AS error_rate_pct,
    sum(csat)::DOUBLE / nullif(sum(scored), 0) AS avg_csat
FROM observed
LEFT JOIN (
    SELECT account_id, date_trunc('month', usage_date) AS earlier,
        sum(usage_count) AS uses, sum(error_count) AS errors
    FROM {USAGE_WITH_ACCOUNT_ID} GROUP BY ALL
) USING (account_id, earlier)
LEFT JOIN (
    SELECT account_id, date_trunc('month', submitted_at) AS earlier, count(*) AS tickets,
        sum(satisfaction_score) AS csat, count(satisfaction_score) AS scored
    FROM support_tickets GROUP BY ALL
) USING (account_id, earlier)
GROUP BY ALL
"""

CANCELLATION_PEAK_DRIVERS = """
WITH terms AS (
    SELECT a.plan_tier, industry, referral_source, billing_frequency, mrr_amount,
        date_trunc('month', start_date) AS started, date_trunc('month', end_date) AS ended
    FROM subscriptions JOIN accounts a USING (account_id)
    WHERE start_date <= coalesce(end_date, start_date)
),
worst AS (
    SELECT ended AS peak FROM terms WHERE ended IS NOT NULL
    GROUP BY ended ORDER BY count(*) DESC, ended LIMIT 1
),
exposures AS (
    SELECT *, unnest(generate_series(started, least(ended, peak), INTERVAL 1 MONTH)) AS month
    FROM terms, worst
)
SELECT dimension, segment, peak::DATE AS peak_month,
    count(*) FILTER (month = peak) AS exposed,
    count(*) FILTER (month = peak AND month = ended) AS cancelled,
    coalesce(sum(mrr_amount) FILTER (month = peak AND month = ended), 0) AS cancelled_mrr,
    exposed * count(*) FILTER (month < peak AND month = ended)
        / nullif(count(*) FILTER (month < peak), 0) AS expected_cancelled
FROM (
    SELECT *,
        unnest(['plan_tier', 'industry', 'referral_source', 'billing_frequency']) AS dimension,
        unnest([plan_tier, industry, referral_source, billing_frequency]) AS segment
    FROM exposures
)
GROUP BY dimension, segment, peak HAVING exposed > 0
"""
