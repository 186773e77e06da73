"""Bitmap-encoded id sets for filtering documents, usually without shuffling their text.

Each bitmap row covers 64 consecutive ids, so with dense ids a broadcast can fit up to 64 times as
many as a plain list would. Sparse and non-integer ids take one row each. A set that is still too
large to broadcast falls back to a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit
from pyspark.sql.types import IntegralType

from subtide.functions.columns import alias_exprs, unique_column_name
from subtide.operators.lookups import broadcast_if_small, fits_broadcast
from subtide.sources.scratch import materialize


def flag_listed_ids(docs: DataFrame, listed: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` to ``docs`` indicating whether the doc_id is in ``listed``.

    Null ids never match, and duplicate ids do not duplicate rows. Other columns are preserved.
    """
    position_exprs = _bitmap_position(docs, listed)
    return _probe_bitmap(
        docs,
        broadcast_if_small(_build_bitmap(listed, *position_exprs)),
        *position_exprs,
        flag_col,
    )


def keep_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_listed_ids`` flags (a semi join on doc_id)."""
    flag_col = unique_column_name(docs, "listed")
    return flag_listed_ids(docs, listed, flag_col).filter(flag_col).drop(flag_col)


def drop_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_listed_ids`` does not flag (an anti join on doc_id)."""
    flag_col = unique_column_name(docs, "listed")
    return (
        flag_listed_ids(docs, listed, flag_col).filter(f"NOT {flag_col}").drop(flag_col)
    )


def narrow_to(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Pre-filter ``docs`` to listed or null ids before a doc_id join, unless that needs a shuffle."""
    position_exprs = _bitmap_position(docs, listed)
    flag_col = unique_column_name(docs, "listed")
    bitmap = _build_bitmap(listed, *position_exprs)
    if not fits_broadcast(bitmap):
        return docs
    flagged = _probe_bitmap(docs, broadcast(bitmap), *position_exprs, flag_col)
    return flagged.filter(f"{flag_col} OR doc_id IS NULL").drop(flag_col)


def _bitmap_position(*dfs: DataFrame) -> tuple[str, str]:
    """Return SQL expressions for a doc_id's bitmap slot and its bit mask within that slot."""
    if all(isinstance(df.schema["doc_id"].dataType, IntegralType) for df in dfs):
        return "shiftright(bigint(doc_id), 6)", "shiftleft(1L, int(doc_id & 63))"
    return "doc_id", "1L"


def _build_bitmap(listed: DataFrame, slot_expr: str, mask_expr: str) -> DataFrame:
    by_slot = listed.filter("doc_id IS NOT NULL").groupBy(*alias_exprs(slot=slot_expr))
    return materialize(by_slot.agg(*alias_exprs(bits=f"bit_or({mask_expr})")), "id-set")


def _probe_bitmap(
    docs: DataFrame, bitmap: DataFrame, slot_expr: str, mask_expr: str, flag_col: str
) -> DataFrame:
    slot_col = unique_column_name(docs, f"{flag_col}_slot")
    bits_col = unique_column_name(docs, f"{flag_col}_bits")
    return (
        docs.join(
            bitmap.toDF(slot_col, bits_col), expr(slot_expr) == col(slot_col), "left"
        )
        .withColumn(
            flag_col,
            coalesce(col(bits_col).bitwiseAND(expr(mask_expr)) != 0, lit(False)),
        )
        .drop(slot_col, bits_col)
    )
