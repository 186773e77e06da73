"""Clean an all-string export and convert it to typed tables.

A raw table has string columns plus ``line_no``, each record's position in its source file.
``clean_table`` chains the steps below; each can also be used on its own.

Multiple exports can be cleaned in one job: ``scope_cols`` lists the columns that identify an
export, and deduplication and parent lookups are then scoped to each export. ``date_formats`` lists
Spark datetime patterns, such as MM/dd/yyyy, to accept in addition to ISO format.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from subtide.functions.columns import alias_exprs, with_columns
from subtide.functions.parsing import (
    is_out_of_range,
    parse_flag,
    parse_number,
    parse_time,
)
from subtide.functions.text import null_if_missing, strip, title_case
from subtide.operators.skew import salted_join
from subtide.schemas import EXPORT_TABLES, Tables, TableSpec


class Period(NamedTuple):
    """A pair of date or timestamp columns where ``end`` must not precede ``start``."""

    start: str
    end: str
    issue: str


class Bounds(NamedTuple):
    """The inclusive range of a numeric column. ``high`` is None if there is no upper bound."""

    column: str
    low: int
    high: int | None
    issue: str


# Validation rules per table, with their quality log messages. Invalid values are set to null.
PERIODS = {
    "subscriptions": Period(
        "start_date", "end_date", "end_date before start_date (set to NULL)"
    ),
    "support_tickets": Period(
        "submitted_at", "closed_at", "closed before submitted (set to NULL)"
    ),
}
BOUNDS = {
    "subscriptions": Bounds("mrr_amount", 0, None, "negative MRR (set to NULL)"),
    "feature_usage": Bounds(
        "usage_count", 0, None, "negative usage_count (set to NULL)"
    ),
    "support_tickets": Bounds(
        "satisfaction_score", 1, 5, "CSAT outside 1-5 (set to NULL)"
    ),
}

# Each categorical column's normalization expression and default value for nulls.
CATEGORIES = {
    "industry": (title_case("industry"), "Unknown"),
    "country": ("country", "Unknown"),
    "referral_source": (title_case("referral_source"), "Unknown"),
    "plan_tier": (title_case("plan_tier"), "Unknown"),
    "priority": (title_case("priority"), "Unknown"),
    "reason_code": ("lower(reason_code)", "unknown"),
}


def clean_tables(
    raw_tables: Tables,
    specs: Sequence[TableSpec] = EXPORT_TABLES,
    date_formats: Sequence[str] = (),
) -> Tables:
    """Clean each table of an export."""
    return {spec.name: clean_table(raw_tables, spec, date_formats) for spec in specs}


def clean_table(
    raw_tables: Tables, spec: TableSpec, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by primary key, keeping the first record, then cast types and drop orphans."""
    records = _first_valid_records(
        select_normalized_columns(raw_tables[spec.name], spec.columns), spec
    )
    typed_df = cast_and_repair_records(records, spec, date_formats)
    return conform_schema(drop_orphans(typed_df, raw_tables, spec), spec.columns)


def normalize_headers(records: DataFrame) -> DataFrame:
    """Trim and lowercase headers and replace spaces with underscores. Keep the first duplicate."""
    names = [name.strip().lower().replace(" ", "_") for name in records.columns]
    new_names = [
        name if name not in names[:index] else "_repeat"
        for index, name in enumerate(names)
    ]
    return (
        records
        if new_names == records.columns
        else records.toDF(*new_names).drop("_repeat")
    )


def conform_schema(
    rows: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and ``columns`` in order, adding any missing ``columns`` as typed nulls."""
    existing_cols = set(rows.columns)
    select_exprs = (
        name if name in existing_cols else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in columns.items()
    )
    return rows.selectExpr(*keep, *select_exprs)


def normalize_nulls(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim whitespace and replace missing-value placeholders with nulls."""
    trimmed_df = with_columns(records, **{name: strip(name) for name in columns})
    return with_columns(trimmed_df, **{name: null_if_missing(name) for name in columns})


def select_normalized_columns(
    records: DataFrame, columns: Sequence[str], scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Select and normalize ``columns`` from a raw table, keeping ``scope_cols`` and line_no."""
    return (
        records.transform(normalize_headers)
        .transform(
            conform_schema,
            dict.fromkeys(columns, "string"),
            keep=[*scope_cols, "line_no"],
        )
        .transform(normalize_nulls, columns)
    )


def is_header_row(key: str) -> str:
    """Build a SQL predicate that matches repeated header rows, as found in concatenated files."""
    return f"{key} <=> '{key}'"


def drop_header_rows(records: DataFrame, key: str) -> DataFrame:
    """Drop records whose key value equals the key column's name."""
    return records.filter(f"NOT {is_header_row(key)}")


def drop_missing_keys(records: DataFrame, key: str) -> DataFrame:
    """Drop records with a null key."""
    return records.filter(f"{key} IS NOT NULL")


def drop_exact_duplicates(records: DataFrame, **extra_aggs: str) -> DataFrame:
    """Keep the first record in each group of exact duplicates, with ``extra_aggs`` per group."""
    data_cols = [name for name in records.columns if name != "line_no"]
    return records.groupBy(*data_cols).agg(
        *alias_exprs(line_no="min(line_no)", **extra_aggs)
    )


def dedupe_by_key(
    records: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Keep the first record and compute ``extra_aggs`` per key. Null keys are treated as equal.

    Using an aggregation removes most duplicates map-side, before the shuffle.
    """
    agg_exprs = alias_exprs(
        _first=f"min_by(struct({', '.join(records.columns)}), line_no)", **extra_aggs
    )
    return records.groupBy(*keys).agg(*agg_exprs).selectExpr("_first.*", *extra_aggs)


def coerce_flags(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse boolean-like strings as 1 or 0."""
    return with_columns(records, **{name: parse_flag(name) for name in columns})


def coerce_numbers(records: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Parse string columns as the given numeric types."""
    return with_columns(
        records, **{name: parse_number(name, dtype) for name, dtype in kinds.items()}
    )


def coerce_dates(
    records: DataFrame, kinds: Mapping[str, str], date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns as dates or timestamps without a time zone."""
    parse_exprs = {
        name: parse_time(name, dtype, date_formats) for name, dtype in kinds.items()
    }
    return with_columns(records, **parse_exprs)


def standardize_categories(records: DataFrame) -> DataFrame:
    """Normalize any CATEGORIES columns present and fill their nulls with the default value."""
    existing_cols = set(records.columns)
    category_exprs = {
        name: f"coalesce({normalize_expr}, '{default}')"
        for name, (normalize_expr, default) in CATEGORIES.items()
        if name in existing_cols
    }
    return with_columns(records, **category_exprs)


def null_inverted_ranges(rows: DataFrame, period: Period) -> DataFrame:
    """Set a parsed end time to null if it precedes the start, and flag it in ``was_inverted``."""
    flagged_df = with_columns(
        rows, was_inverted=f"coalesce({period.end} < {period.start}, false)"
    )
    return with_columns(
        flagged_df, **{period.end: f"IF(was_inverted, NULL, {period.end})"}
    )


def null_out_of_range(records: DataFrame, bounds: Bounds) -> DataFrame:
    """Set out-of-range values to null and flag them in ``was_out_of_range``.

    The column must still be a string, because casting would round -0.001 up to 0.
    """
    out_of_range_expr = is_out_of_range(bounds.column, bounds.low, bounds.high)
    flagged_df = with_columns(records, was_out_of_range=out_of_range_expr)
    return with_columns(
        flagged_df, **{bounds.column: f"IF(was_out_of_range, NULL, {bounds.column})"}
    )


def cast_and_repair_records(
    records: DataFrame, spec: TableSpec, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Cast and standardize normalized columns and null out invalid values. No rows are dropped."""
    if bounds := BOUNDS.get(spec.name):
        records = null_out_of_range(records, bounds)
    typed_df = (
        records.transform(coerce_flags, spec.flags)
        .transform(coerce_numbers, spec.numbers)
        .transform(coerce_dates, spec.times, date_formats)
        .transform(standardize_categories)
    )
    period = PERIODS.get(spec.name)
    return null_inverted_ranges(typed_df, period) if period else typed_df


def drop_orphans(
    rows: DataFrame, raw_tables: Tables, spec: TableSpec, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop rows whose foreign key is null or has no match in the cleaned parent table."""
    return (
        join_parent_ids(rows, raw_tables, spec, "left_semi", scope_cols)
        if spec.parent
        else rows
    )


def join_parent_ids(
    rows: DataFrame,
    raw_tables: Tables,
    spec: TableSpec,
    how: str,
    scope_cols: Sequence[str] = (),
    parent_ids: DataFrame | None = None,
) -> DataFrame:
    """Join child rows to the parent table's ids from ``get_valid_ids``.

    Pass ``parent_ids`` to reuse ids that have already been computed.
    """
    return salted_join(
        rows,
        parent_ids or get_valid_ids(raw_tables, spec.parent, scope_cols),
        [*scope_cols, spec.parent.key],
        how,
        spread_by="line_no",
        frequencies_from=select_normalized_columns(
            raw_tables[spec.name], [spec.parent.key], scope_cols
        ),
    )


def get_valid_ids(
    raw_tables: Tables, spec: TableSpec, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ids ``clean_table`` keeps, with a ``survives`` flag. Reads only the id columns."""
    ids = select_normalized_columns(raw_tables[spec.name], spec.id_columns, scope_cols)
    if spec.parent:
        valid_ids = drop_orphans(
            _first_valid_records(ids, spec, scope_cols), raw_tables, spec, scope_cols
        )
    else:
        valid_ids = _valid_records(ids, spec).select(*scope_cols, spec.key).distinct()
    return valid_ids.selectExpr(*scope_cols, spec.key, "true AS survives")


def _valid_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    return drop_missing_keys(drop_header_rows(records, spec.key), spec.key)


def _first_valid_records(
    records: DataFrame, spec: TableSpec, scope_cols: Sequence[str] = ()
) -> DataFrame:
    return dedupe_by_key(_valid_records(records, spec), [*scope_cols, spec.key])
