"""Regex patterns and checksum validators for secret detection."""

import hashlib
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

# Encoding alphabets, ordered by digit value, and the Bech32 generator coefficients (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class SecretFormat:
    """A detection rule for one type of secret.

    Every match of `pattern` must begin with one of `keywords`. Keywords are ASCII and case-insensitive,
    and a hex digit in a keyword matches any hex digit. A match is reported if `is_valid` accepts its value:
    the capture group named `value` if there is one, otherwise the full match.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    is_valid: Callable[[str], bool]


def has_crc32_suffix(token: str) -> bool:
    """Return True if the part after the underscore is a payload followed by its six-character Base62 CRC-32."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], _BASE62)


def is_base58_check(text: str) -> bool:
    """Return True if the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(text, _BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(text: str) -> bool:
    """Return True if the text has a valid Bech32 checksum."""
    prefix, _, digits = text.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    checksum = 1
    for value in (
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(_BECH32.index, digits),
    ):
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 | value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (high_bits >> bit & 1)
    return checksum == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda value: len(value) >= min_length


def _compile_whole_word(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<![A-Za-z0-9]){pattern}(?![A-Za-z0-9])")


BASE_FORMATS = (
    SecretFormat(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        _min_length_validator(12),
    ),
    SecretFormat(
        "access", ("AKIA",), re.compile("AKIA[A-Z0-9]+"), _min_length_validator(18)
    ),
    SecretFormat(
        "hex", ("0" * 16,), re.compile("[0-9a-f]+"), _min_length_validator(16)
    ),
)

CHECKSUM_FORMATS = (
    SecretFormat(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        _compile_whole_word("gh[pousr]_[A-Za-z0-9]{36}"),
        has_crc32_suffix,
    ),
    SecretFormat(
        "npm", ("npm_",), _compile_whole_word("npm_[A-Za-z0-9]{36}"), has_crc32_suffix
    ),
    SecretFormat(
        "wallet",
        ("xprv", "yprv", "zprv"),
        _compile_whole_word(f"[xyz]prv[{_BASE58}]{{107}}"),
        is_base58_check,
    ),
    SecretFormat(
        "age",
        ("AGE-SECRET-KEY-1",),
        _compile_whole_word(f"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}"),
        is_bech32,
    ),
)

SECRET_FORMATS = BASE_FORMATS + CHECKSUM_FORMATS
