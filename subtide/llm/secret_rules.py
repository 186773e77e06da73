"""Credential detection rules: regex patterns and checksum validators."""

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

# Base62 and Base58 alphabets. Base58 excludes four visually ambiguous characters.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one type of secret.

    Every match of ``pattern`` that meets the minimum length must start with one of ``keywords``
    (case-insensitive); a 0 in a keyword matches any hex digit. The ``value`` group captures the
    secret, which must have at least ``min_length`` characters and pass ``checksum``, if set.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None

    def accepts(self, value: str) -> bool:
        return len(value) >= self.min_length and (
            self.checksum is None or self.checksum(value)
        )


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def ends_in_crc32(token: str) -> bool:
    """Return whether the last six characters are the Base62 CRC-32 of the token's random part."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def is_base58check(key: str) -> bool:
    """Return whether the last four decoded bytes are a prefix of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


# Secrets detected by pattern alone: assigned values, cloud access keys and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        min_length=12,
    ),
    SecretRule(
        "access", ("AKIA",), re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), min_length=18
    ),
    SecretRule("hex", ("0" * 16,), re.compile(r"(?P<value>[0-9a-f]+)"), min_length=16),
)

# Published formats: code-hosting and package-registry tokens, wallet keys and PEM key blocks.
FORMAT_RULES = (
    SecretRule(
        "crc_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(?P<value>(gh[pousr]|npm)_[A-Za-z0-9]{36,251})(?![A-Za-z0-9])"),
        checksum=ends_in_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        re.compile(f"(?P<value>[xyz]prv[{BASE58}]{{107}})"),
        checksum=is_base58check,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        re.compile(
            r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
            r"(?P<value>(?:[^-]|-(?!-))*+)-----END \1-----"
        ),
        min_length=32,
    ),
)

RULES = BASE_RULES + FORMAT_RULES
