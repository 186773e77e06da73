"""Unicode-aware text cleaning."""

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_WHITESPACE = "".join(filter(str.isascii, WHITESPACE))

# Missing-value markers written by export tools. NA and NULL are valid text: NA is a country code.
MISSING_MARKERS = ("", "nan", "NaN", "None")


def is_in(text: str, values: tuple[str, ...]) -> str:
    """Build an IN predicate over string literals. The values must not contain quotes."""
    literals = ", ".join(f"'{value}'" for value in values)
    return f"{text} IN ({literals})"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace. ``trim`` alone would leave tabs.

    ``btrim`` scans its whole character list at both ends of every string, so ASCII input uses a
    shorter list.
    """
    is_ascii = f"octet_length({text}) = length({text})"
    return f"btrim({text}, IF({is_ascii}, '{_ASCII_WHITESPACE}', '{WHITESPACE}'))"


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"IF({is_in(text, MISSING_MARKERS)}, NULL, {text})"


def title_case(text: str) -> str:
    """Title-case each sequence of letters, as in Self-Serve or B2B.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each sequence.
    """
    spaced = rf"regexp_replace({text}, r'\p{{L}}+', ' $0')"
    return rf"regexp_replace(initcap({spaced}), r' (?=\p{{L}})', '')"
