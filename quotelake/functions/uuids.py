"""Version-1 UUIDs (RFC 9562). Quotes have no timestamp field; the id encodes the timestamp and the collector."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    conv,
    floor,
    lit,
    lower,
    lpad,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from quotelake.functions import ColumnOrName, as_column

# Microseconds from the UUID epoch, 1582-10-15, to the Unix epoch.
_GREGORIAN_OFFSET_MICROS = 12_219_292_800_000_000
_TICKS_PER_MICRO = 10
_CLOCK_SEQUENCES = 1 << 14
_VARIANT_BITS = 0x8000
_NODE_MASK = (1 << 48) - 1
_UUIDS_PER_NODE = _TICKS_PER_MICRO * _CLOCK_SEQUENCES

_CANONICAL_V1_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-1\p{XDigit}{3}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_WRAPPER_PATTERN = r"(?s)\A(?:urn:uuid:)?(?:\{(.*)\}|(.*))\z"
_HEX_V1_PATTERN = r"\A\p{XDigit}{12}1\p{XDigit}{19}\z"

_DigitExtractor = Callable[[int, int], Column]


def _read(uuid: ColumnOrName, decode: Callable[[_DigitExtractor], Column]) -> Column:
    """Apply `decode` to a `digits(start, length)` extractor for a version-1 UUID. Return null for other input.

    Uppercase, braces, `urn:uuid:` and missing hyphens are accepted. Nearly all ids are in canonical
    form, and those are read directly without normalization.
    """
    text = as_column(uuid)
    hex_digits = replace(regexp_replace(text, _WRAPPER_PATTERN, "$1$2"), lit("-"))

    def extract_canonical_digits(start: int, length: int) -> Column:
        return text.substr(
            start + sum(start > hyphen_offset for hyphen_offset in (8, 12, 16, 20)),
            length,
        )

    return when(
        text.rlike(_CANONICAL_V1_PATTERN), decode(extract_canonical_digits)
    ).when(hex_digits.rlike(_HEX_V1_PATTERN), decode(hex_digits.substr))


def _decode_timestamp(digits: _DigitExtractor) -> Column:
    ticks = conv(concat(digits(14, 3), digits(9, 4), digits(1, 8)), 16, 10).cast("long")
    return timestamp_micros(
        call_function("div", ticks, lit(_TICKS_PER_MICRO)) - _GREGORIAN_OFFSET_MICROS
    )


def _to_padded_hex(number: Column, width: int) -> Column:
    return lpad(F.hex(number), width, "0")


def is_uuid_v1(uuid: ColumnOrName) -> Column:
    """Return true for a version-1 UUID in any supported format, and false otherwise."""
    return _read(uuid, lambda digits: lit(True)).otherwise(False)


def extract_uuid_timestamp(uuid: ColumnOrName, strict: bool = False) -> Column:
    """Extract the timestamp from a version-1 UUID, truncated to microseconds.

    Any other input returns null, or fails the query if `strict` is set.
    """
    timestamp = _read(uuid, _decode_timestamp)
    if strict:
        return timestamp.otherwise(
            raise_error(concat_ws(" ", lit("uuid holds no time:"), uuid))
        )
    return timestamp


def extract_uuid_node(uuid: ColumnOrName) -> Column:
    """Extract the lowercase node field of a version-1 UUID, which identifies the machine that generated it."""
    return _read(uuid, lambda digits: lower(digits(21, 12)))


def generate_uuid_v1(
    timestamp: ColumnOrName, source_id: ColumnOrName, position: ColumnOrName
) -> Column:
    """Generate a version-1 UUID for the row at `position` in a source, such as a page.

    The result is deterministic, so task retries and reruns produce the same ids. The node holds the
    64-bit source id with its top 16 bits hashed in. The position is encoded in the clock sequence
    and the sub-microsecond digit, and any overflow is also hashed into the node.
    """
    source_id = as_column(source_id).cast("long")
    overflow = nullif(floor(as_column(position) / _UUIDS_PER_NODE), lit(0))
    position = as_column(position) % _UUIDS_PER_NODE
    ticks = (
        unix_micros(timestamp) + _GREGORIAN_OFFSET_MICROS
    ) * _TICKS_PER_MICRO + floor(position / _CLOCK_SEQUENCES)
    timestamp_hex = _to_padded_hex(ticks, 15)
    node = source_id.bitwiseXOR(
        xxhash64(shiftright(source_id, 48), overflow)
    ).bitwiseAND(_NODE_MASK)
    groups = (
        timestamp_hex.substr(8, 8),
        timestamp_hex.substr(4, 4),
        concat(lit("1"), timestamp_hex.substr(1, 3)),
        _to_padded_hex(position % _CLOCK_SEQUENCES + _VARIANT_BITS, 4),
        _to_padded_hex(node, 12),
    )
    return when(
        ticks.isNotNull() & source_id.isNotNull(), lower(concat_ws("-", *groups))
    )
