"""DuckDB reference queries for the ``cleaning_steps`` jobs on the subscriptions table."""

from collections.abc import Iterable

from subtide.plans.cleaning_sql import (
    CLEAN_ACCOUNTS,
    REPAIRS,
    standardize_category_sql,
    normalized_table_sql,
    parse_column_sql,
)
from subtide.schemas import SUBSCRIPTIONS

_RECORDS = normalized_table_sql(SUBSCRIPTIONS)


def _cast_columns_sql(columns: Iterable[str]) -> str:
    cast_exprs = ", ".join(
        f"{parse_column_sql(SUBSCRIPTIONS, name)} AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({cast_exprs}) FROM {_RECORDS}"


def _deduplicate_sql(columns: Iterable[str]) -> str:
    return (
        f"SELECT DISTINCT ON ({', '.join(columns)}) * FROM {_RECORDS} ORDER BY line_no"
    )


NORMALIZE_NULLS = f"SELECT * FROM {_RECORDS}"

DROP_HEADER_ROWS = (
    f"{NORMALIZE_NULLS} WHERE subscription_id IS DISTINCT FROM 'subscription_id'"
)

DROP_EXACT_DUPLICATES = _deduplicate_sql(SUBSCRIPTIONS.columns)

DEDUPE_BY_KEY = _deduplicate_sql(["subscription_id"])

DROP_MISSING_KEYS = f"{NORMALIZE_NULLS} WHERE subscription_id IS NOT NULL"

COERCE_FLAGS = _cast_columns_sql(SUBSCRIPTIONS.flags)

COERCE_NUMBERS = _cast_columns_sql(SUBSCRIPTIONS.numbers)

COERCE_DATES = _cast_columns_sql(SUBSCRIPTIONS.times)

STANDARDIZE_CATEGORIES = f"SELECT * REPLACE ({standardize_category_sql('plan_tier')} AS plan_tier) FROM {_RECORDS}"

NULL_INVERTED_RANGES = f"""
SELECT * REPLACE (if(was_inverted, NULL, end_date) AS end_date)
FROM (SELECT *, (end_date < start_date) IS TRUE AS was_inverted FROM ({COERCE_DATES}))
"""

NULL_OUT_OF_RANGE = f"""
SELECT * REPLACE (if(was_out_of_range, NULL, mrr_amount) AS mrr_amount)
FROM (SELECT *, ({REPAIRS["mrr_amount"][0]}) IS TRUE AS was_out_of_range FROM {_RECORDS})
"""

DROP_ORPHANS = (
    f"{NORMALIZE_NULLS} WHERE account_id IN (SELECT account_id FROM ({CLEAN_ACCOUNTS}))"
)
