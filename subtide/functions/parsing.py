"""Parsers for flags, numbers and dates in trimmed strings. Invalid input returns null.

Each cast is guarded by a regex because Spark's casts accept values that are invalid in an export:
``12d`` and ``inf`` as numbers, ``2024`` and ``45321`` as dates.
"""

from collections.abc import Sequence

from subtide.functions.text import is_in

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "1", "yes", "y", "1.0")
FALSE_VALUES = ("false", "0", "no", "n", "0.0")

_MANTISSA = r"[+-]?(\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"^{_MANTISSA}\z"
_EXPONENT_NUMBER = rf"^{_MANTISSA}[eE][+-]?\d++\z"
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def parse_flag(text: str) -> str:
    """Parse a boolean string to 1 or 0, ignoring case."""
    lowered = f"lower({text})"
    return f"CASE WHEN {is_in(lowered, FALSE_VALUES)} THEN 0 WHEN {is_in(lowered, TRUE_VALUES)} THEN 1 END"


def parse_number(text: str, data_type: str) -> str:
    """Parse decimal or scientific notation as ``data_type``.

    Rounds half away from zero and returns null on overflow.
    """
    decimal_type = data_type if data_type.startswith("decimal") else "decimal(18,0)"
    parsed = f"try_cast({text} AS {decimal_type})"
    # Rescaling a decimal like 1e-99999999 would stall a task for minutes.
    is_near_zero = f"abs(CAST({text} AS DOUBLE)) < 1e-40"
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER}' THEN {parsed}"
        f" WHEN {text} RLIKE r'{_EXPONENT_NUMBER}' THEN IF({is_near_zero}, 0, {parsed}) END AS {data_type})"
    )


def is_out_of_range(text: str, low: int, high: int | None = None) -> str:
    """Check whether the text is a number, of any magnitude, outside the bounds before rounding.

    The double comparison catches values that underflow the decimal, and the decimal comparison
    catches fractional digits beyond double precision.
    """
    parsed_values = (f"CAST({text} AS DOUBLE)", parse_number(text, "decimal(38,28)"))
    bound_checks = [f"< {low}"] if high is None else [f"< {low}", f"> {high}"]
    out_of_range = " OR ".join(
        f"{value} {check}" for value in parsed_values for check in bound_checks
    )
    is_number = f"{text} RLIKE r'{_PLAIN_NUMBER}|{_EXPONENT_NUMBER}'"
    return f"IF({is_number}, coalesce({out_of_range}, false), false)"


def parse_time(text: str, data_type: str, formats: Sequence[str] = ()) -> str:
    """Parse a date or TIMESTAMP_NTZ: ``yyyy-MM-dd``, then optionally a space or T and ``HH:mm:ss``.

    ``formats`` lists fallback Spark datetime patterns, such as ``MM/dd/yyyy``. There are none by
    default because a date like 03/04/2024 is ambiguous across locales.
    """
    candidates = [
        f"IF({text} RLIKE r'{_ISO_TIME}', try_cast({text} AS {data_type}), NULL)"
    ]
    for pattern in formats:
        escaped_pattern = pattern.replace("'", r"\'")
        # Parse as UTC and offset from the epoch so that a DST gap cannot shift the time.
        micros = f"unix_micros(try_to_timestamp(concat({text}, ' Z'), '{escaped_pattern} X'))"
        timestamp = (
            f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        )
        candidates.append(f"CAST({timestamp} AS {data_type})")
    return f"coalesce({', '.join(candidates)})"
