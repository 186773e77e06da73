"""Detect and redact credentials in a single pass over the documents, without a shuffle.

An Aho-Corasick automaton prefilters the text for the keywords of all rules at once. A rule's regex
runs only at offsets where one of its keywords starts, and each match is validated by length and
embedded checksum. Text without a keyword skips regex matching entirely.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from subtide.functions.columns import unique_column_name
from subtide.llm.corpus import SAFE_TEXT, replace_text
from subtide.llm.secret_rules import RULES, SecretRule

REDACTED = "[REDACTED]"

_OFFSETS = ("start", "end", "value_start", "value_end")
_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), *((name, pa.int32()) for name in _OFFSETS)])
)
_SPANS_DDL = (
    f"array<struct<kind: string, {', '.join(f'{name}: int' for name in _OFFSETS)}>>"
)

_NORMALIZATION_TABLE = bytes.maketrans(
    string.hexdigits.encode(), b"0" * len(string.hexdigits)
).lower()


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column listing the secrets detected in each document's text.

    Each secret has a ``kind``, the ``start`` and ``end`` of the full match, and the ``value_start``
    and ``value_end`` of the sensitive value. Offsets are zero-based, end-exclusive and measured in
    code points. Secrets are sorted by start offset, then by rule order. Matches of the same rule,
    including rejected ones, are leftmost and non-overlapping; different rules may overlap.

    Null and empty texts have no secrets, and long texts are never truncated. Rows are processed
    independently, so duplicates are preserved and empty input yields empty output. An existing
    ``secrets`` column is overwritten; all other columns pass through unchanged.
    """

    @arrow_udf(_SPANS_DDL)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], _SPANS)

    return docs.withColumn("secrets", scan_udf(expr(SAFE_TEXT)))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each value ``find_secrets`` detects with ``REDACTED``, keeping all rows and columns.

    Overlapping values share one placeholder. Null texts and texts without secrets are unchanged.
    """

    @arrow_udf("string")
    def redact_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.redact(text.as_py()) for text in texts], pa.string()
            )

    redacted_col = unique_column_name(docs, "redacted")
    return replace_text(
        docs.withColumn(redacted_col, redact_udf(expr(SAFE_TEXT))),
        redacted_col,
        docs.columns,
    )


class SecretScanner:
    """Scanner that compiles the rules once for reuse across texts."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        rules_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[_normalize_text(keyword)].append(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int, int, int]]:
        """Return (kind, start, end, value_start, value_end) for each secret in the text."""
        candidates = sorted(
            (last_index + 1 - length, rule_index)
            for last_index, (length, rule_indices) in self._keywords.iter(
                _normalize_text(text)
            )
            for rule_index in rule_indices
        )
        secrets = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in candidates:
            rule = self._rules[rule_index]
            if start >= last_match_ends[rule_index] and (
                match := rule.pattern.match(text, start)
            ):
                last_match_ends[rule_index] = match.end()
                if rule.accepts(match["value"]):
                    secrets.append((rule.kind, *match.span(), *match.span("value")))
        return secrets

    def redact(self, text: str) -> str | None:
        """Return the redacted text, or None if it contains no secrets."""
        segments, cursor = [], 0
        for start, end in sorted(secret[3:] for secret in self.scan(text)):
            if start >= cursor:
                segments += [text[cursor:start], REDACTED]
            cursor = max(cursor, end)
        return "".join([*segments, text[cursor:]]) if segments else None


def _normalize_text(text: str) -> str:
    """Convert to lowercase ASCII and map hex digits to 0, preserving code point offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
