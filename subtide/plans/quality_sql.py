"""DuckDB reference queries for ``quality``."""

from subtide.schemas import ALL_TABLES

_HAS_CHURN_EVENT = "account_id IN (SELECT account_id FROM churn_events)"

# Check name -> (row ID column, table and filter that select the violating rows).
_VIOLATIONS = {
    "flagged_churn_no_event": (
        "account_id",
        f"accounts WHERE churn_flag = 1 AND NOT {_HAS_CHURN_EVENT}",
    ),
    "event_but_flag_zero": (
        "account_id",
        f"accounts WHERE churn_flag = 0 AND {_HAS_CHURN_EVENT}",
    ),
    "bad_date_range": ("subscription_id", "subscriptions WHERE end_date < start_date"),
    "bad_ticket_dates": ("ticket_id", "support_tickets WHERE closed_at < submitted_at"),
    "paying_but_zero_mrr": (
        "subscription_id",
        "subscriptions WHERE is_trial = 0 AND (mrr_amount > 0) IS NOT TRUE",
    ),
}


def _count_violations_sql(check: str) -> str:
    return f"SELECT count(*) AS {check} FROM {_VIOLATIONS[check][1]}"


ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS tbl, count(*) AS n FROM {spec.name}"
    for spec in ALL_TABLES
)

FLAGGED_CHURN_NO_EVENT = _count_violations_sql("flagged_churn_no_event")
EVENT_BUT_FLAG_ZERO = _count_violations_sql("event_but_flag_zero")
BAD_DATE_RANGE = _count_violations_sql("bad_date_range")
BAD_TICKET_DATES = _count_violations_sql("bad_ticket_dates")
PAYING_BUT_ZERO_MRR = _count_violations_sql("paying_but_zero_mrr")

WAREHOUSE_QUALITY_CHECKS = f"SELECT tbl AS check_name, n FROM ({ROW_COUNTS})" + "".join(
    f" UNION ALL SELECT '{check}', ({_count_violations_sql(check)})"
    for check in _VIOLATIONS
)

QUALITY_CHECK_OFFENDERS = " UNION ALL ".join(
    f"SELECT '{check}' AS check_name, {id_column} AS row_id, account_id FROM {from_clause}"
    for check, (id_column, from_clause) in _VIOLATIONS.items()
)

REPEATED_RECORDS = " UNION ALL ".join(
    f"""SELECT
        '{spec.name}' AS table_name, {spec.key}::VARCHAR AS first_id, count(*) OVER alike AS copies
    FROM {spec.name}
    WINDOW alike AS (PARTITION BY {", ".join(list(spec.columns)[1:])})
    QUALIFY copies > 1 AND {spec.key} = min({spec.key}) OVER alike"""
    for spec in ALL_TABLES
)
