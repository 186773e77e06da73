"""DuckDB reference queries for the ``cleaning`` jobs."""

from subtide.schemas import (
    ACCOUNTS,
    CHURN_EVENTS,
    EXPORT_TABLES,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    TableSpec,
)

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)


def normalized_table_sql(spec: TableSpec) -> str:
    """Build a subquery that trims a raw table's values and nulls missing-value markers."""
    trimmed_columns = ", ".join(
        f"regexp_replace({name}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS {name}"
        for name in spec.columns
    )
    normalized_columns = ", ".join(
        f"if({name} IN ('', 'nan', 'NaN', 'None'), NULL, {name}) AS {name}"
        for name in spec.columns
    )
    return f"(SELECT line_no, {normalized_columns} FROM (SELECT line_no, {trimmed_columns} FROM raw_{spec.name}))"


def parse_column_sql(spec: TableSpec, name: str) -> str:
    """Build SQL that casts a flag, number or time to its schema type, or null if unparseable."""
    if name in spec.flags:
        return f"""CASE
            WHEN regexp_full_match({name}, 'true|1|yes|y|1[.]0', 'i') THEN 1
            WHEN regexp_full_match({name}, 'false|0|no|n|0[.]0', 'i') THEN 0 END"""
    if name in spec.times:
        data_type = "DATE" if spec.times[name] == "date" else "TIMESTAMP"
        time_expr = f"try_cast({name} AS TIMESTAMP)::{data_type}"
        return f"if(regexp_full_match({name}, '{_TIMESTAMP_PATTERN}') AND {name} >= '0001', {time_expr}, NULL)"
    number_expr = (
        f"try_cast(try_cast({name} AS DECIMAL(38, 20)) AS {spec.columns[name]})"
    )
    return f"if(regexp_full_match({name}, '{_NUMBER_PATTERN}'), {number_expr}, NULL)"


def standardize_category_sql(name: str) -> str:
    """Build SQL that standardizes a categorical column, leaving other text columns unchanged."""
    if name in ("industry", "referral_source", "plan_tier", "priority"):
        tokens_expr = rf"regexp_extract_all({name}, '\p{{L}}+|\P{{L}}+')"
        title_case_expr = f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens_expr}], '')"
        return f"coalesce({title_case_expr}, 'Unknown')"
    defaults = {
        "country": "coalesce(country, 'Unknown')",
        "reason_code": "coalesce(lower(reason_code), 'unknown')",
    }
    return defaults.get(name, name)


def _is_inverted(spec: TableSpec, start: str, end: str) -> str:
    return f"{parse_column_sql(spec, end)} < {parse_column_sql(spec, start)}"


def _is_out_of_range(name: str, comparison: str) -> str:
    return f"regexp_full_match({name}, '{_NUMBER_PATTERN}') AND try_cast({name} AS DOUBLE) {comparison}"


# Maps each repaired column to (condition for setting it to null, quality log description).
REPAIRS = {
    "end_date": (
        _is_inverted(SUBSCRIPTIONS, "start_date", "end_date"),
        "end_date before start_date",
    ),
    "mrr_amount": (_is_out_of_range("mrr_amount", "< 0"), "negative MRR"),
    "usage_count": (_is_out_of_range("usage_count", "< 0"), "negative usage_count"),
    "closed_at": (
        _is_inverted(SUPPORT_TICKETS, "submitted_at", "closed_at"),
        "closed before submitted",
    ),
    "satisfaction_score": (
        _is_out_of_range("satisfaction_score", "NOT BETWEEN 1 AND 5"),
        "CSAT outside 1-5",
    ),
}


def classify_records_sql(spec: TableSpec) -> str:
    """Build a subquery that sets each raw record's ``fate`` to its first failed rule, or 'kept'."""
    is_orphan = "false"
    if spec.parent:
        valid_parent_keys = f"SELECT {spec.parent.key} FROM {classify_records_sql(spec.parent)} WHERE fate = 'kept'"
        is_orphan = f"({spec.parent.key} IN ({valid_parent_keys})) IS NOT TRUE"
    return f"""(
        SELECT *, CASE
            WHEN {spec.key} = '{spec.key}' THEN 'header_row'
            WHEN line_no > min(line_no) OVER (PARTITION BY {", ".join(spec.columns)})
                THEN 'exact_duplicate'
            WHEN line_no > min(line_no) OVER (PARTITION BY {spec.key}) THEN 'duplicate_id'
            WHEN {spec.key} IS NULL THEN 'missing_id'
            WHEN {is_orphan} THEN 'orphan'
            ELSE 'kept'
        END AS fate
        FROM {normalized_table_sql(spec)}
    )"""


def _clean_table_sql(spec: TableSpec) -> str:
    def clean_column_sql(name: str) -> str:
        if spec.columns[name] == "string":
            return standardize_category_sql(name)
        parsed_expr = parse_column_sql(spec, name)
        return (
            f"if({REPAIRS[name][0]}, NULL, {parsed_expr})"
            if name in REPAIRS
            else parsed_expr
        )

    columns = ", ".join(f"{clean_column_sql(name)} AS {name}" for name in spec.columns)
    return f"SELECT {columns} FROM {classify_records_sql(spec)} WHERE fate = 'kept'"


def _log_entries_sql(spec: TableSpec) -> str:
    """Build a query that returns one (table_name, issue) row per issue in each record."""
    entries = [
        (spec.file_keyword, "duplicate header rows removed", "fate = 'header_row'"),
        (spec.file_keyword, "exact duplicate rows removed", "fate = 'exact_duplicate'"),
        (spec.file_keyword, f"duplicate {spec.key} removed", "fate = 'duplicate_id'"),
        (spec.file_keyword, f"missing {spec.key} removed", "fate = 'missing_id'"),
        (spec.name, f"orphan {spec.id_columns[-1]} removed", "fate = 'orphan'"),
    ]
    entries += [
        (
            spec.name,
            f"{description} (set to NULL)",
            f"fate IN ('kept', 'orphan') AND {condition}",
        )
        for name, (condition, description) in REPAIRS.items()
        if name in spec.columns
    ]
    entry_structs = ", ".join(
        f"{{'table_name': '{table}', 'issue': '{issue}', 'applies': {condition}}}"
        for table, issue, condition in entries
    )
    return f"""SELECT table_name, issue
        FROM (SELECT unnest([{entry_structs}], recursive := true) FROM {classify_records_sql(spec)}) WHERE applies"""


CLEAN_TABLES = {spec.name: _clean_table_sql(spec) for spec in EXPORT_TABLES}

CLEAN_ACCOUNTS = CLEAN_TABLES[ACCOUNTS.name]
CLEAN_SUBSCRIPTIONS = CLEAN_TABLES[SUBSCRIPTIONS.name]
CLEAN_FEATURE_USAGE = CLEAN_TABLES[FEATURE_USAGE.name]
CLEAN_SUPPORT_TICKETS = CLEAN_TABLES[SUPPORT_TICKETS.name]
CLEAN_CHURN_EVENTS = CLEAN_TABLES[CHURN_EVENTS.name]

CLEAN_EXPORT = " UNION ALL ".join(f"""SELECT
        '{spec.name}' AS table_name,
        count(*) AS rows_in,
        count(*) FILTER (fate = 'header_row') AS header_rows,
        count(*) FILTER (fate = 'exact_duplicate') AS exact_duplicates,
        count(*) FILTER (fate = 'duplicate_id') AS duplicate_ids,
        count(*) FILTER (fate = 'missing_id') AS missing_ids,
        count(*) FILTER (fate = 'orphan') AS orphans,
        count(*) FILTER (fate = 'kept') AS rows_out
    FROM {classify_records_sql(spec)}""" for spec in EXPORT_TABLES)

DATA_QUALITY_LOG = f"""
WITH flagged AS (SELECT account_id FROM ({CLEAN_ACCOUNTS}) WHERE churn_flag = 1),
logged AS (SELECT account_id FROM ({CLEAN_CHURN_EVENTS}))
SELECT table_name, issue, count(*) AS issue_count
FROM (
    {" UNION ALL ".join(map(_log_entries_sql, EXPORT_TABLES))}
    UNION ALL
    SELECT 'accounts', 'flagged churned but no churn event' FROM (FROM flagged EXCEPT FROM logged)
    UNION ALL
    SELECT 'accounts', 'churn event but flag = 0' FROM (FROM logged EXCEPT FROM flagged)
)
GROUP BY ALL
"""

REJECTED_EXPORT_ROWS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, line_no, {spec.key} AS row_id, fate AS reason
    FROM {classify_records_sql(spec)} WHERE fate != 'kept'"""
    for spec in EXPORT_TABLES
)

UNREADABLE_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT
        '{spec.name}' AS table_name,
        '{name}' AS column_name,
        count(*) FILTER (cell IS NULL) AS blank,
        count(typed) AS readable,
        count(cell) FILTER (typed IS NULL) AS unreadable
    FROM (SELECT {name} AS cell, {parse_column_sql(spec, name)} AS typed FROM {normalized_table_sql(spec)})"""
    for spec in EXPORT_TABLES
    for name, data_type in spec.columns.items()
    if data_type != "string"
)


def _findings_sql(spec: TableSpec) -> str:
    """Build a query listing dropped records and nulled values, with 1-based record numbers."""
    parent_key = spec.id_columns[-1]
    checks = [
        (spec.key, "fate", "fate NOT IN ('kept', 'orphan')"),
        (parent_key, "fate", "fate = 'orphan'"),
    ]
    for name in (*spec.flags, *spec.numbers, *spec.times):
        is_repaired = f"({REPAIRS[name][0]}) IS TRUE" if name in REPAIRS else "false"
        repair_reason = "inverted_range" if name in spec.times else "out_of_range"
        is_nulled = f"{name} IS NOT NULL AND ({is_repaired} OR ({parse_column_sql(spec, name)}) IS NULL)"
        reason_expr = f"if({is_repaired}, '{repair_reason}', 'unreadable')"
        checks.append((name, reason_expr, f"fate = 'kept' AND {is_nulled}"))
    finding_structs = ", ".join(
        f"if({condition}, {{'column_name': '{name}', 'finding': {reason_expr}, 'cell': {name}}}, NULL)"
        for name, reason_expr, condition in checks
    )
    return f"""SELECT '{spec.name}' AS table_name, record_no, found.* FROM (
        SELECT record_no, unnest([{finding_structs}]) AS found
        FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS record_no FROM {classify_records_sql(spec)})
    ) WHERE found IS NOT NULL"""


EXPORT_FINDINGS = " UNION ALL ".join(map(_findings_sql, EXPORT_TABLES))
