"""SQL expressions for ratios, means and monetary amounts.

When ``digits`` is set, the exact result is rounded half away from zero. Floating-point division
would round ties incorrectly: 23 / 80 * 100 evaluates to 28.749999..., which rounds to 28.7 instead
of 28.8. Without ``digits``, the result is an unrounded double. Division by zero returns null.
"""


def ratio(numerator: str, denominator: str, digits: int | None = None) -> str:
    """Divide two integers or amounts with up to two decimal places."""
    if digits is None:
        return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    # Truncating the quotient to one extra digit is enough to round it exactly.
    scale_factor = 10 ** (digits + 1)
    scaled = f"CAST({numerator} AS DECIMAL(30, 2)) * {scale_factor}"
    truncated = (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    )
    return f"(round({truncated}, -1) / {scale_factor}D)"


def percent(numerator: str, denominator: str, digits: int | None = None) -> str:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return ratio(f"100BD * ({numerator})", denominator, digits)


def mean(column: str, digits: int | None = None) -> str:
    """Average the non-null values, avoiding the precision loss of a decimal ``avg``."""
    return ratio(f"sum({column})", f"count({column})", digits)


def flag_pct(flag: str, digits: int | None = None) -> str:
    """Aggregate a 0/1 flag into the percentage of non-null values that are 1."""
    return percent(f"sum({flag})", f"count({flag})", digits)


def total(amount: str) -> str:
    """Sum the amounts, returning 0 for empty or all-null input."""
    return f"coalesce(sum({amount}), 0)"


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all reported monetary values."""
    return f"CAST({amount} AS DECIMAL(22, 2))"


def sum_money(amount: str) -> str:
    """Sum the amounts and cast to the money type, returning 0 for empty or all-null input."""
    return cast_money(total(amount))


def round_to_integer(amount: str) -> str:
    """Round an amount half away from zero and cast it to BIGINT."""
    return f"CAST(round({amount}) AS BIGINT)"
