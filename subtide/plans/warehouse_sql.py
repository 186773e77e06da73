"""DuckDB reference queries for ``warehouse``."""

from subtide.plans.accounts_sql import ACCOUNT_360
from subtide.plans.churn_sql import CHURN_REASONS_BY_SEGMENT
from subtide.plans.cleaning_sql import CLEAN_TABLES
from subtide.plans.common_sql import USAGE_WITH_ACCOUNT_ID
from subtide.plans.product_sql import FEATURE_ADOPTION
from subtide.plans.revenue_sql import MONTHLY_MRR
from subtide.plans.warehouse import BATCH_START, CONTROL_COLUMNS
from subtide.schemas import ALL_TABLES, EXPORT_TABLES, TableSpec


def _table_profile_sql(spec: TableSpec) -> str:
    null_count_expr = " + ".join(f"({name} IS NULL)::INT" for name in spec.columns)
    parent = spec.parent or spec
    return f"""SELECT
        '{spec.name}' AS table_name,
        count(*) AS row_count,
        coalesce(sum({null_count_expr}), 0)::BIGINT AS null_cells,
        count(*) FILTER ({parent.key} NOT IN (SELECT {parent.key} FROM {parent.name}))
            AS orphan_rows
    FROM {spec.name}"""


def _merge_counts_sql(spec: TableSpec) -> str:
    is_equal = " AND ".join(
        f"sent.{c} IS NOT DISTINCT FROM held.{c}" for c in spec.columns
    )
    control_column = CONTROL_COLUMNS[spec.name]
    merged_value_expr = (
        f"if(sent.{spec.key} IS NULL, held.{control_column}, sent.{control_column})"
    )
    return f"""SELECT
        '{spec.name}' AS table_name,
        count(*) FILTER (held.{spec.key} IS NULL) AS inserted,
        count(*) FILTER (held.{spec.key} = sent.{spec.key} AND NOT ({is_equal})) AS updated,
        count(*) FILTER ({is_equal}) AS unchanged,
        count(*) FILTER (sent.{spec.key} IS NULL) AS untouched,
        count(*) AS rows_after,
        coalesce(sum({merged_value_expr}), 0)::DECIMAL(22, 2) AS control_total
    FROM {spec.name} held
    FULL JOIN ({CLEAN_TABLES[spec.name]}) sent ON sent.{spec.key} = held.{spec.key}"""


def _accounts_in_batch_sql(table: str, date_column: str) -> str:
    return f"SELECT account_id FROM {table} WHERE ({date_column} < DATE '{BATCH_START}') IS NOT TRUE"


LOAD_WAREHOUSE = " UNION ALL ".join(map(_table_profile_sql, ALL_TABLES))

PUBLISH_VIEWS = " UNION ALL ".join(
    f"""SELECT
        '{view}' AS view_name,
        count(*) AS row_count,
        coalesce(sum({control_column}), 0)::DECIMAL(22, 2) AS control_total
    FROM ({query})"""
    for view, query, control_column in (
        ("vw_account_360", ACCOUNT_360, "current_mrr"),
        ("vw_monthly_mrr", MONTHLY_MRR, "active_mrr"),
        ("vw_churn_reasons", CHURN_REASONS_BY_SEGMENT, "refunds"),
        ("vw_feature_adoption", FEATURE_ADOPTION, "total_usage"),
    )
)

MERGE_EXPORT_INTO_WAREHOUSE = " UNION ALL ".join(map(_merge_counts_sql, EXPORT_TABLES))

REFRESH_ACCOUNT_360 = f"""
SELECT *, account_id IN (
    {_accounts_in_batch_sql("subscriptions", "start_date")}
    UNION {_accounts_in_batch_sql(USAGE_WITH_ACCOUNT_ID, "usage_date")}
    UNION {_accounts_in_batch_sql("support_tickets", "submitted_at")}
    UNION {_accounts_in_batch_sql("churn_events", "churn_date")}
) AS refreshed
FROM ({ACCOUNT_360})
"""
