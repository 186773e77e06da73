"""DuckDB reference queries for the ``risk`` jobs that involve no randomness or model training."""

from subtide.model.inputs import CATEGORIES, NUMBERS
from subtide.plans.accounts_sql import ACCOUNT_ACTIVITY

IMPUTE_MEDIANS = f"""
SELECT
    account_id,
    {", ".join(f"coalesce({n}::DOUBLE, median({n}::DOUBLE) OVER ()) AS {n}" for n in NUMBERS)}
FROM ({ACCOUNT_ACTIVITY})
"""

_ONE_HOT_LABELS = " || ".join(
    f"list_sort(list_distinct(coalesce(list('{name}=' || {name}), [])))[2:]"
    for name in CATEGORIES
)
_ONE_HOT_POSITIONS = ", ".join(
    f"10 + list_position((FROM indicators), '{name}=' || {name}) AS {name}_position"
    for name in CATEGORIES
)

ENCODE_FEATURES = f"""
WITH indicators AS (SELECT {_ONE_HOT_LABELS} FROM accounts)
SELECT
    account_id,
    (churn_flag IS NOT DISTINCT FROM 1)::INT AS label,
    (11 + len((FROM indicators)))::INT AS input_count,
    {_ONE_HOT_POSITIONS}
FROM accounts
"""
