"""Tests for secret scanning against reference regular expressions. All credentials are fake."""

import hashlib
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from subtide.llm import queries
from subtide.llm.secret_rules import BASE58, BASE62, BASE_RULES, RULES
from subtide.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    assert_keeps_columns,
    documents,
    read_sample_rows,
    generate_text,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = [
    *"password PassWd secret ſecret toKen TOKEN api_key ApiKey AKIA akia".split(),
    *(
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
        "0123abcd",
        "DEADBEEF",
        "f",
        "EXAMPLE",
        "x/y-z",
    ),
]


def find_expected_secrets(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_number(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(width))
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_prefiltered_scan_matches_reference_regexes(text):
    assert [
        secret[:3] for secret in SecretScanner(BASE_RULES).scan(text)
    ] == find_expected_secrets(text)


def test_structured_secrets_require_valid_checksum_or_footer():
    body = "MadeUpForThisTestOnly".ljust(30, "X")
    token = f"ghp_{body}{encode_number(zlib.crc32(body.encode()), BASE62, 6)}"
    payload = bytes.fromhex("0488ade4") + bytes(42) + b"made up for this test".ljust(32)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    wallet_key = encode_number(int.from_bytes(payload + checksum), BASE58, 111)
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{'MadeUp' * 9}\n-----END RSA PRIVATE KEY-----"

    def detect_kinds(text: str) -> list[str]:
        return [secret[0] for secret in SecretScanner(RULES).scan(text)]

    assert detect_kinds(f"{token} {wallet_key} {pem_block}") == [
        "crc_token",
        "wallet_key",
        "private_key",
    ]
    assert not detect_kinds(
        f"{token.replace('Made', 'Mode')} {wallet_key[:50]}{wallet_key[:49:-1]} {pem_block[:-9]}"
    )


def test_scans_and_redacts_edge_case_rows(spark):
    secret_text = f"😀 token = '{'ab12' * 5}' end"
    long_text = generate_text(1, 200_000)
    rows = [
        (1, secret_text),
        (1, secret_text),
        (None, "plain"),
        (2, None),
        (3, ""),
        (4, f"{long_text} {'f' * 16}"),
    ]
    docs = documents(spark, rows)
    spans_expr = "transform(secrets, s -> (s.kind, s.start, s.end))"
    actual = collect_tuples(find_secrets(docs), "doc_id", spans_expr)
    assert_same_rows(
        actual, [(doc_id, find_expected_secrets(text or "")) for doc_id, text in rows]
    )

    redacted = redact_secrets(docs)
    assert_keeps_columns(redacted, docs)
    expected_texts = ["😀 token = '[REDACTED]' end"] * 2 + [
        "plain",
        None,
        "",
        f"{long_text} [REDACTED]",
    ]
    expected = [(text, None if text is None else len(text)) for text in expected_texts]
    assert_same_rows(collect_tuples(redacted, "text", "n_chars"), expected)
    assert find_secrets(documents(spark, [])).collect() == []


def test_document_secrets_job_matches_reference_regexes(spark, sample_dir):
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        spans = find_expected_secrets(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans))
    assert any(row[1] for row in expected)
    assert_same_rows(
        collect_tuples(queries.document_secrets(spark, sample_dir)), expected
    )
