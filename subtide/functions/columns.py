"""Helpers for building DataFrame columns from SQL expression strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument. All expressions resolve against ``rows``."""
    if not expressions:
        return rows
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def fill_nulls_with_zero(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with 0 in the given columns."""
    return with_columns(rows, **{name: f"coalesce({name}, 0)" for name in columns})


def unpivot_expr(
    exprs_by_label: Mapping[str, str], label_col: str, value_col: str
) -> str:
    """Build a ``stack`` expression for ``selectExpr`` with one (label, value) row per entry."""
    pairs = ", ".join(f"'{label}', {expr}" for label, expr in exprs_by_label.items())
    return f"stack({len(exprs_by_label)}, {pairs}) AS ({label_col}, {value_col})"
