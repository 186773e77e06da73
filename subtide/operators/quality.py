"""Data quality checks on the typed tables. They report failures without modifying the data."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from subtide.functions.columns import unpivot_expr, alias_exprs
from subtide.functions.numeric import total
from subtide.operators.accounts import accounts_with_churn_log
from subtide.operators.reshape import union_all
from subtide.schemas import (
    ACCOUNTS,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    Tables,
    TableSpec,
    get_table_specs,
)


class QualityCheck(NamedTuple):
    """A row-level check. A row fails if the ``fails`` predicate is true; null counts as a pass."""

    name: str
    table: TableSpec
    fails: str


FLAGGED_CHURN_NO_EVENT = QualityCheck(
    "flagged_churn_no_event", ACCOUNTS, "churn_flag = 1 AND NOT has_churn_event"
)
EVENT_BUT_FLAG_ZERO = QualityCheck(
    "event_but_flag_zero", ACCOUNTS, "churn_flag = 0 AND has_churn_event"
)
BAD_DATE_RANGE = QualityCheck("bad_date_range", SUBSCRIPTIONS, "end_date < start_date")
BAD_TICKET_DATES = QualityCheck(
    "bad_ticket_dates", SUPPORT_TICKETS, "closed_at < submitted_at"
)
PAYING_BUT_ZERO_MRR = QualityCheck(
    "paying_but_zero_mrr",
    SUBSCRIPTIONS,
    "is_trial = 0 AND coalesce(mrr_amount, 0) <= 0",
)
CHECKS = (
    FLAGGED_CHURN_NO_EVENT,
    EVENT_BUT_FLAG_ZERO,
    BAD_DATE_RANGE,
    BAD_TICKET_DATES,
    PAYING_BUT_ZERO_MRR,
)


def row_counts(tables: Tables) -> DataFrame:
    """Return each table's name (tbl) and row count (n)."""
    return union_all(
        tables[spec.name].selectExpr(f"'{spec.name}' AS tbl", "count(*) AS n")
        for spec in get_table_specs(tables)
    )


def count_failures(tables: Tables, check: QualityCheck) -> DataFrame:
    """Return the number of rows that fail ``check``, in a column named after the check."""
    df = _get_rows_to_check(tables, check.table)
    return df.filter(check.fails).selectExpr(f"count(*) AS {check.name}")


def quality_checks(tables: Tables) -> DataFrame:
    """Count rows per table and failures per check, including zeros, in one scan per table."""

    def count_rows_and_failures(spec: TableSpec) -> DataFrame:
        failures = {
            check.name: f"count_if({check.fails})" for check in _get_table_checks(spec)
        }
        counts_df = _get_rows_to_check(tables, spec).agg(
            *alias_exprs(**{spec.name: "count(*)"}, **failures)
        )
        unpivot_cols = {name: name for name in (spec.name, *failures)}
        return counts_df.selectExpr(unpivot_expr(unpivot_cols, "check_name", "n"))

    return union_all(count_rows_and_failures(spec) for spec in get_table_specs(tables))


def quality_check_offenders(tables: Tables) -> DataFrame:
    """Return the row id and account id of every failing row, once per failed check."""

    def find_failing_rows(spec: TableSpec) -> DataFrame:
        checks = _get_table_checks(spec)
        predicates = {check.name: check.fails for check in checks}
        return (
            _get_rows_to_check(tables, spec)
            .filter(" OR ".join(f"({check.fails})" for check in checks))
            .selectExpr(unpivot_expr(predicates, "check_name", "fails"), "*")
            .filter("fails")
            .selectExpr("check_name", f"{spec.key} AS row_id", "account_id")
        )

    return union_all(
        find_failing_rows(spec)
        for spec in dict.fromkeys(check.table for check in CHECKS)
    )


def repeated_records(tables: Tables) -> DataFrame:
    """Find duplicate rows, ignoring the id, and return each group's lowest id and row count.

    Cleaning deduplicates by id only, so a record resent under a new id is counted twice.
    """

    def find_duplicates(spec: TableSpec) -> DataFrame:
        _, *non_key_cols = spec.columns
        return (
            tables[spec.name]
            .groupBy(*non_key_cols)
            .agg(
                *alias_exprs(
                    first_id=f"CAST(min({spec.key}) AS STRING)", copies="count(*)"
                )
            )
            .filter("copies > 1")
            .selectExpr(f"'{spec.name}' AS table_name", "first_id", "copies")
        )

    return union_all(find_duplicates(spec) for spec in get_table_specs(tables))


def key_violations(tables: Tables, specs: Iterable[TableSpec]) -> DataFrame:
    """Return missing_ids and repeated_ids counts for each table with null or duplicate keys."""

    def count_violations(spec: TableSpec) -> DataFrame:
        is_missing = " OR ".join(f"{name} IS NULL" for name in spec.id_columns)
        key = spec.key
        if spec.columns[key] == "bigint":
            # Pack up to 64 consecutive ids into a bitmap so they are shuffled as a single row.
            bucket = f"shiftright({key}, 6)"
            distinct_count = (
                f"coalesce(bit_count(bit_or(shiftleft(1L, int({key} & 63)))), 0)"
            )
        else:
            bucket = key
            distinct_count = f"least(count({key}), 1)"
        counts = alias_exprs(
            missing=f"count_if({is_missing})",
            repeated=f"count({key}) - {distinct_count}",
        )
        bucket_counts_df = (
            tables[spec.name].groupBy(*alias_exprs(ids=bucket)).agg(*counts)
        )
        return bucket_counts_df.selectExpr(
            f"'{spec.name}' AS table_name",
            f"{total('missing')} AS missing_ids",
            f"{total('repeated')} AS repeated_ids",
        )

    return union_all(map(count_violations, specs)).filter(
        "missing_ids + repeated_ids > 0"
    )


def validate_keys(tables: Tables) -> None:
    """Raise ValueError if any table has a null or duplicate primary key, or a null foreign key."""
    violations = key_violations(tables, get_table_specs(tables)).collect()
    if violations:
        raise ValueError(
            "; ".join(
                f"{row.table_name} has {row.missing_ids} rows with a missing id"
                f" and {row.repeated_ids} with a repeated one"
                for row in violations
            )
        )


def table_profiles(tables: Tables) -> DataFrame:
    """Return row_count, null_cells and orphan_rows (rows with no matching parent) per table."""

    def profile_table(spec: TableSpec) -> DataFrame:
        null_count = " + ".join(f"count(*) - count({name})" for name in spec.columns)
        counts = alias_exprs(row_count="count(*)", null_cells=null_count)
        table_name_expr = f"'{spec.name}' AS table_name"
        if not spec.parent:
            return (
                tables[spec.name]
                .agg(*counts)
                .selectExpr(table_name_expr, "*", "0L AS orphan_rows")
            )
        parent_keys_df = tables[spec.parent.name].selectExpr(
            spec.parent.key, "true AS is_known"
        )
        return (
            tables[spec.name]
            .groupBy(spec.parent.key)
            .agg(*counts)
            .join(parent_keys_df, spec.parent.key, "left")
            .selectExpr(
                table_name_expr,
                f"{total('row_count')} AS row_count",
                f"{total('null_cells')} AS null_cells",
                f"{total('IF(is_known, 0, row_count)')} AS orphan_rows",
            )
        )

    return union_all(profile_table(spec) for spec in get_table_specs(tables))


def _get_table_checks(spec: TableSpec) -> list[QualityCheck]:
    return [check for check in CHECKS if check.table is spec]


def _get_rows_to_check(tables: Tables, spec: TableSpec) -> DataFrame:
    return accounts_with_churn_log(tables) if spec is ACCOUNTS else tables[spec.name]
