"""SQL fragments shared by the DuckDB reference queries.

The queries implement the definitions as directly as possible, without optimizing for scale, so
that they validate the Spark plans independently instead of duplicating their logic.
"""

from subtide.plans import REPORTING_DATE

AS_OF_DATE = f"DATE '{REPORTING_DATE}'"

DATA_DATE = """greatest(
    (SELECT max(start_date) FROM subscriptions), (SELECT max(signup_date) FROM accounts)
)"""

# Usage rows joined to subscriptions to add account_id.
USAGE_WITH_ACCOUNT_ID = """(
    SELECT feature_usage.*, account_id FROM feature_usage JOIN subscriptions USING (subscription_id)
)"""


def divide(numerator: str, denominator: str, digits: int | None = None) -> str:
    """Build a division expression that returns a double, or null if the denominator is zero.

    If ``digits`` is set, the result is rounded half away from zero using integer arithmetic.
    """
    if digits is None:
        return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"(nullif({denominator}, 0) * 100)::HUGEINT"
    scaled_quotient = (
        f"(2 * abs({dividend}) * {10**digits} + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DOUBLE / {10**digits}"


def average(column: str, digits: int | None = None) -> str:
    """Build an expression for the mean of the non-null values."""
    return divide(f"sum({column})", f"count({column})", digits)


def churn_pct(digits: int | None = None) -> str:
    """Build the churn percentage expression, aliased as churn_pct."""
    return f"{average('100 * churn_flag', digits)} AS churn_pct"


def full_months_between(start: str, end: str) -> str:
    """Build SQL that counts calendar months between two dates, excluding a partial last month."""
    return f"""(date_diff('month', {start}, {end}) + CASE
        WHEN {end} > {start} AND day({end}) < day({start}) THEN -1
        WHEN {end} < {start} AND day({end}) > day({start}) THEN 1
        ELSE 0 END)"""


def account_subquery(agg_expr: str, table: str, condition: str = "true") -> str:
    """Build a correlated subquery that aggregates rows for the outer account aliased ``a``."""
    return f"(SELECT {agg_expr} FROM {table} t WHERE t.account_id = a.account_id AND {condition})"


OPEN_MRR = f"coalesce({account_subquery('sum(mrr_amount)', 'subscriptions', 'end_date IS NULL')}, 0)"
FIRST_CHURN = account_subquery("min(churn_date)", "churn_events")

# Accounts with their current MRR, first churn date and lifetime in months.
ACCOUNT_METRICS = f"""(
    SELECT *, {full_months_between("signup_date", f"coalesce(first_churn, {AS_OF_DATE})")} AS life_months
    FROM (SELECT a.*, {OPEN_MRR} AS open_mrr, {FIRST_CHURN} AS first_churn FROM accounts a)
)"""
