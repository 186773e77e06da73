"""DuckDB reference queries for ``support``."""

from subtide.plans.common_sql import average

TICKET_PRIORITY_MIX = f"""
SELECT
    priority,
    count(*) AS tickets,
    {average("100 * escalation_flag", 1)} AS escalation_pct,
    {average("first_response_time_minutes", 0)} AS avg_first_response_min,
    {average("satisfaction_score", 2)} AS avg_csat
FROM support_tickets GROUP BY ALL
"""

SUPPORT_REPORT = f"""
SELECT
    priority,
    count(*) AS tickets,
    {average("100 * escalation_flag")} AS escalation_pct,
    {average("first_response_time_minutes")} AS avg_first_response_min,
    {average("satisfaction_score")} AS avg_csat
FROM support_tickets WHERE priority IS NOT NULL GROUP BY ALL
"""

CSAT_DISTRIBUTION = """
SELECT
    CASE
        WHEN satisfaction_score >= 5 THEN 'Excellent'
        WHEN satisfaction_score >= 4 THEN 'Good'
        WHEN satisfaction_score >= 3 THEN 'Average'
        WHEN satisfaction_score IS NOT NULL THEN 'Poor'
        ELSE 'Unscored'
    END AS csat_band,
    count(*) AS tickets
FROM support_tickets GROUP BY ALL
"""
