"""Date arithmetic that does not depend on the session time zone."""

from datetime import date


def date_literal(value: date) -> str:
    """Convert a Python date to a constant SQL expression."""
    return f"make_date({value.year}, {value.month}, {value.day})"


def month_start(date_expr: str) -> str:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'month')"


def whole_months_between(start: str, end: str) -> str:
    """Count complete months between two dates by day of month, truncating toward zero.

    31 January to 28 February is 0, whereas ``months_between`` would count a full month.
    """

    def to_ordinal(date_expr: str) -> str:
        return (
            f"((year({date_expr}) * 12 + month({date_expr})) * 32 + day({date_expr}))"
        )

    return f"(({to_ordinal(end)} - {to_ordinal(start)}) div 32)"


def midnight_after(date_expr: str, days: int) -> str:
    """Add ``days`` to ``date_expr`` and return the start of that day as a TIMESTAMP_NTZ."""
    return f"CAST(date_add({date_expr}, {days:d}) AS TIMESTAMP_NTZ)"
