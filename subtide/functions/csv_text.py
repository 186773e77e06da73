"""SQL expressions that parse CSV text into records and fields when headers vary between files.

Fields are comma-delimited and records end in LF or CRLF. A field that starts with a quote can
contain commas, line breaks and doubled quotes. Backslash is not an escape character. All regex
quantifiers are possessive, so matching runs in linear time and long fields do not grow the stack.
"""

from subtide.functions.text import strip

_QUOTED_PART = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED_PART})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def strip_bom(text: str) -> str:
    """Remove a leading byte-order mark, if present."""
    return f"IF(startswith({text}, '\ufeff'), substring({text}, 2), {text})"


def split_records(text: str) -> str:
    """Split CSV text into an array of records, skipping empty lines."""
    return f"regexp_extract_all({text}, r'{_RECORD}', 0)"


def first_record(text: str) -> str:
    """Return the first CSV record, or null if there is none."""
    return f"regexp_substr({text}, r'{_RECORD}')"


def split_fields(record: str) -> str:
    """Split a record into an array of values. Most have no quotes and use a plain ``split``."""
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted = (
        f"""IF(startswith(field, '"') AND endswith(field, '"'), {unescaped}, field)"""
    )
    raw_fields = f"regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1)"
    parsed_fields = f"transform({raw_fields}, field -> {unquoted})"
    return f"""IF(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""


def parse_header(record: str) -> str:
    """Parse a header record into normalized column names, or an empty array if it is null."""
    return f"coalesce({normalize_column_names(split_fields(record))}, array())"


def normalize_column_names(fields: str) -> str:
    """Trim and lowercase each name in an array, replacing spaces with underscores."""
    return f"transform({fields}, name -> replace(lower({strip('name')}), ' ', '_'))"


def column_positions(header: str, columns: str) -> str:
    """Return the first 1-based position of each column name in the header, or 0 if missing."""
    return f"transform({columns}, name -> CAST(array_position({header}, name) AS INT))"


def get_field(fields: str, position: str) -> str:
    """Return the field at a 1-based position, or null if it is empty or out of bounds."""
    return f"nullif(get({fields}, {position} - 1), '')"
