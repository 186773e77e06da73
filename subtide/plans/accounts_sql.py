"""DuckDB reference queries for the ``accounts`` jobs."""

from subtide.plans.common_sql import (
    ACCOUNT_METRICS,
    DATA_DATE,
    FIRST_CHURN,
    OPEN_MRR,
    USAGE_WITH_ACCOUNT_ID,
    AS_OF_DATE,
    average,
    churn_pct,
    full_months_between,
    account_subquery,
)

_USAGE_AND_SUPPORT = f"""
    coalesce({account_subquery("sum(usage_count)", USAGE_WITH_ACCOUNT_ID)}, 0)::BIGINT AS total_usage,
    coalesce({account_subquery("sum(error_count)", USAGE_WITH_ACCOUNT_ID)}, 0)::BIGINT AS total_errors,
    {account_subquery("count(DISTINCT feature_name)", USAGE_WITH_ACCOUNT_ID)} AS features_used,
    {account_subquery("count(*)", "support_tickets")} AS tickets,
    {account_subquery(average("satisfaction_score"), "support_tickets")} AS avg_csat,
    {account_subquery(average("resolution_time_hours"), "support_tickets")} AS avg_resolution_hrs,
    coalesce({account_subquery("sum(escalation_flag)", "support_tickets")}, 0)::BIGINT AS escalations
"""

_SUBSCRIPTION_MONTHS = full_months_between(
    "start_date", f"coalesce(end_date, {AS_OF_DATE})"
)

ACCOUNT_360 = f"""
SELECT
    account_id, account_name, industry, country, referral_source, plan_tier, seats, signup_date,
    churn_flag,
    nullif({account_subquery("count(*)", "subscriptions")}, 0) AS total_subs,
    {account_subquery("sum(if(end_date IS NULL, mrr_amount, 0))", "subscriptions")} AS current_mrr,
    {account_subquery(f"sum({_SUBSCRIPTION_MONTHS})", "subscriptions")}::BIGINT AS lifetime_mrr_months,
    {_USAGE_AND_SUPPORT},
    {FIRST_CHURN} AS churn_date,
    {account_subquery("min(reason_code)", "churn_events")} AS reason_code
FROM accounts a
"""

ACCOUNT_ACTIVITY = f"""
SELECT
    a.*,
    {account_subquery("count(*)", "subscriptions")} AS total_subs,
    {OPEN_MRR} AS current_mrr,
    {_USAGE_AND_SUPPORT}
FROM accounts a
"""

_FIRST_REASON = account_subquery(
    "first(reason_code ORDER BY churn_event_id)",
    "churn_events",
    "reason_code IS NOT NULL",
)

ACCOUNT_FEATURES = f"""
SELECT a.*, {FIRST_CHURN} AS churn_date, {_FIRST_REASON} AS reason_code, {DATA_DATE} AS data_date
FROM ({ACCOUNT_ACTIVITY}) a
"""

ACTIVITY_WINDOWS = f"""
SELECT account_id, signup_date, if(last_day <= signup_date, signup_date + 30, last_day) AS end_dt
FROM (SELECT a.*, coalesce({FIRST_CHURN}, {DATA_DATE} + 90) AS last_day FROM accounts a)
WHERE signup_date IS NOT NULL
"""

PLAN_SUMMARY = f"""
SELECT plan_tier, count(*) AS accounts, {churn_pct()}, sum(open_mrr) AS mrr
FROM {ACCOUNT_METRICS} WHERE plan_tier IS NOT NULL GROUP BY ALL
"""

INDUSTRY_SUMMARY = f"""
SELECT industry, count(*) AS accounts, {churn_pct()}, sum(open_mrr) AS mrr
FROM {ACCOUNT_METRICS} WHERE industry IS NOT NULL GROUP BY ALL
"""

REFERRAL_SUMMARY = f"""
SELECT referral_source, count(*) AS accounts, {churn_pct()}
FROM accounts WHERE referral_source IS NOT NULL GROUP BY ALL
"""

SEGMENT_SCORECARD = f"""
WITH facts AS (
    SELECT account_id, 1 AS account, churn_flag FROM accounts
    UNION ALL BY NAME SELECT account_id, mrr_amount FROM subscriptions WHERE end_date IS NULL
    UNION ALL BY NAME SELECT account_id, usage_count, feature_name FROM {USAGE_WITH_ACCOUNT_ID}
    UNION ALL BY NAME SELECT account_id, ticket_id, satisfaction_score FROM support_tickets
), memberships AS (
    SELECT
        account_id,
        grouped_by,
        if(contains(grouped_by, 'plan_tier'), plan_tier, NULL) AS plan_tier,
        if(contains(grouped_by, 'industry'), industry, NULL) AS industry,
        if(contains(grouped_by, 'referral_source'), referral_source, NULL) AS referral_source
    FROM (
        SELECT *, unnest([
            'all', 'plan_tier', 'industry', 'referral_source', 'plan_tier,industry',
            'plan_tier,referral_source', 'industry,referral_source',
            'plan_tier,industry,referral_source'
        ]) AS grouped_by
        FROM accounts
    )
)
SELECT
    grouped_by, plan_tier, industry, referral_source,
    count(account) AS accounts,
    {churn_pct()},
    coalesce(sum(mrr_amount), 0) AS current_mrr,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage,
    count(DISTINCT feature_name) AS features_used,
    count(ticket_id) AS tickets,
    {average("satisfaction_score")} AS avg_csat
FROM facts JOIN memberships USING (account_id)
GROUP BY ALL
"""
