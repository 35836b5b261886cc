"""Parse exact numeric values from listing strings such as `$1,204.50`, `$3.1B` and `-0.42`.

Malformed strings parse to null. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    signum,
    transform,
    trim,
    try_multiply,
    try_subtract,
    when,
)

from quotelake.functions import ColumnOrName, as_column
from quotelake.schema import AMOUNT_COLUMNS, CHANGE_COLUMNS, MISSING

DECIMAL_TYPE = "decimal(38,12)"
DOUBLE_TYPE = "double"
SCALE_FACTOR = 10**12

_UNSCALED_TYPE = "decimal(38,0)"
# Large integers are multiplied as three limbs, so the partial products cannot overflow a decimal.
_LIMBS, _LIMB_DIGITS = 3, 13

# Amount suffix -> power of ten.
_SUFFIX_EXPONENTS = {"K": 3, "M": 6, "B": 9, "T": 12}

# Characters that are replaced with a space in amounts stored in the lake and the history table.
_SPECIAL_CHAR_PATTERN = "[^a-zA-Z0-9 ]"
# Java matches an enumerated character class several times faster than one that uses ranges.
_SIMPLE_AMOUNT_PATTERN = r"\A[0123456789KMBT$,.]*\z"

_INTEGER_PATTERN = (
    r"(?:[0-9]{1,14}|[0-9]{1,3}(?:,[0-9]{3}){1,3}|[0-9]{1,2}(?:,[0-9]{3}){4})"
)
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]{1,12})?"


def _matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A *{pattern} *\z")


def is_rank(text: ColumnOrName) -> Column:
    """Check whether `text` is a rank of one to nine digits."""
    return _matches_pattern(text, "[0-9]{1,9}")


def is_percent(text: ColumnOrName) -> Column:
    """Check whether `text` is a number with an optional minus sign and no percent sign."""
    return _matches_pattern(text, "-?" + _NUMBER_PATTERN)


def is_amount(text: ColumnOrName, above_zero: bool = False) -> Column:
    """Check whether `text` is a dollar amount: `$`, a number and an optional K, M, B or T suffix."""
    return _matches_pattern(
        text,
        ("(?=[$0,.]*[1-9])" if above_zero else "") + rf"\${_NUMBER_PATTERN}[KMBT]?",
    )


def label(text: ColumnOrName) -> Column:
    """Trim a symbol or name, returning null if it is empty or marked as missing."""
    trimmed = trim(text)
    return when(~trimmed.isin("", MISSING), trimmed)


def rank(text: ColumnOrName) -> Column:
    """Parse a rank as an integer."""
    return when(is_rank(text), trim(text).cast("int"))


def percent(text: ColumnOrName, number_type: str = DECIMAL_TYPE) -> Column:
    """Parse a percentage as `number_type`."""
    return when(is_percent(text), replace(text, lit(",")).cast(number_type))


def parse_amount(text: ColumnOrName, number_type: str = DECIMAL_TYPE) -> Column:
    """Parse a dollar amount. The suffix becomes an exponent, since decimal multiplication would lose precision."""
    text = as_column(text)
    digits = replace(btrim(text, lit(" $KMBT")), lit(","))
    exponents = (
        when(text.contains(suffix), f"E{power}")
        for suffix, power in _SUFFIX_EXPONENTS.items()
    )
    number = concat(digits, coalesce(*exponents, lit("")))
    return when(is_amount(text), number.cast(number_type))


def parse_quote_field(name: str, number_type: str = DECIMAL_TYPE) -> Column:
    """Parse the quote column `name` according to that field's format."""
    if name in AMOUNT_COLUMNS:
        return parse_amount(name, number_type)
    if name in CHANGE_COLUMNS:
        return percent(name, number_type)
    return rank(name) if name == "coin_rank" else label(name)


def replace_special_chars(text: ColumnOrName) -> Column:
    """Replace every character other than an ASCII letter or digit with a space: `$1.5B` becomes ` 1 5B`."""
    text = sanitized = as_column(text)
    for char in "$,.":
        sanitized = replace(sanitized, lit(char), lit(" "))
    return when(text.rlike(_SIMPLE_AMOUNT_PATTERN), sanitized).otherwise(
        regexp_replace(text, _SPECIAL_CHAR_PATTERN, " ")
    )


def parse_sanitized_amount(
    text: ColumnOrName, fraction: bool = True, suffix: bool = False
) -> Column:
    """Parse a sanitized amount, in which both commas and the decimal point have become spaces.

    With `fraction`, the last of multiple digit groups is the fractional part; otherwise all groups
    are whole dollars. With `suffix`, the string may end in K, M, B or T.
    """
    trimmed = trim(text)
    is_valid = trimmed.rlike(
        r"\A[0-9]++(?: [0-9]++)*+" + ("[KMBT]?" if suffix else "") + r"\z"
    )
    normalized = regexp_replace(trimmed, r" (?=[^ ]++\z)", ".") if fraction else trimmed
    return parse_amount(when(is_valid, concat(lit("$"), replace(normalized, lit(" ")))))


def to_unscaled(value: ColumnOrName) -> Column:
    """Convert a decimal to its unscaled integer value, in units of 10^-12.

    Spark reduces the scale of sums and products of 38-digit decimals. Integers have no fractional
    digits to lose, so threshold checks use unscaled values.
    """
    value = as_column(value)
    product = try_multiply(value, lit(SCALE_FACTOR)).cast(_UNSCALED_TYPE)
    # The product reserves fractional digits and overflows for the largest values, so convert those in two parts.
    fallback = floor(value) * SCALE_FACTOR + (pmod(value, lit(1)) * SCALE_FACTOR).cast(
        "decimal(12,0)"
    )
    return coalesce(product, fallback.cast(_UNSCALED_TYPE))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two decimals so that equal ratios, such as 0.3/0.1 and 3/1, produce the same double."""
    return to_unscaled(numerator).cast("double") / to_unscaled(denominator).cast(
        "double"
    )


def weighted_sum(*terms: tuple[int, ColumnOrName]) -> Column:
    """Sum decimals with small integer weights. The result is a double, but its sign is always exact.

    Integer and fractional parts are summed separately, since together they could exceed 38 digits.
    """
    integer_sum = sum(weight * floor(value) for weight, value in terms)
    fraction_sum = sum(
        weight * (pmod(value, lit(1)) * SCALE_FACTOR).cast("bigint")
        for weight, value in terms
    )
    carry = call_function("div", fraction_sum, lit(SCALE_FACTOR))
    return (integer_sum + carry).cast(
        DOUBLE_TYPE
    ) + fraction_sum % SCALE_FACTOR / SCALE_FACTOR


def compare_products(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the exact sign of `a * b - c * d` for integers of up to 38 digits each."""
    a, b, c, d = (number.cast(_UNSCALED_TYPE) for number in (a, b, c, d))

    def split_into_limbs(number: Column) -> Column:
        # Spark's `abs` would round to 34 digits.
        digits = lpad(
            replace(number.cast("string"), lit("-")), _LIMBS * _LIMB_DIGITS, "0"
        )
        limbs = (
            digits.substr(1 + i * _LIMB_DIGITS, _LIMB_DIGITS).cast("bigint")
            for i in range(_LIMBS)
        )
        return array(
            *(
                (limb * signum(number).cast("int")).cast(f"decimal({_LIMB_DIGITS},0)")
                for limb in limbs
            )
        )

    def compare_limb_products(factors: Column) -> Column:
        # Long multiplication, most significant limb first. Beyond `bound`, later limbs cannot change the total's sign.
        total = lit(0)
        bound = lit(10 ** (_LIMB_DIGITS + 2))
        for position in range(2 * _LIMBS - 1):
            pairs = [
                (i, position - i) for i in range(_LIMBS) if 0 <= position - i < _LIMBS
            ]
            partial_sum = sum(
                factors[0][i] * factors[1][j] - factors[2][i] * factors[3][j]
                for i, j in pairs
            )
            total = (
                greatest(least(total, bound), -bound).cast(_UNSCALED_TYPE)
                * 10**_LIMB_DIGITS
                + partial_sum
            )
        return total

    difference = try_subtract(try_multiply(a, b), try_multiply(c, d))
    fallback = transform(
        array(transform(array(a, b, c, d), split_into_limbs)), compare_limb_products
    )[0]
    return signum(coalesce(difference, fallback))


def differs_by_at_least(
    value: ColumnOrName, base: ColumnOrName, basis_points: int
) -> Column:
    """Check whether `value` is at least `basis_points` above or below `base`."""
    upper_diff, lower_diff = (
        weighted_sum((10_000, value), (-10_000 - sign * basis_points, base))
        for sign in (1, -1)
    )
    return (upper_diff >= 0) | (lower_diff <= 0)


def subtract_exact(minuend: ColumnOrName, subtrahend: ColumnOrName) -> Column:
    """Subtract decimals exactly. Spark's subtraction would drop the last fractional digit to allow for a carry."""
    a, b = as_column(minuend), as_column(subtrahend)
    fallback = concat(
        (to_unscaled(a) - to_unscaled(b)).cast("string"), lit("E-12")
    ).cast(DECIMAL_TYPE)
    return coalesce(
        a.try_cast("decimal(37,12)") - b.try_cast("decimal(37,12)"), fallback
    )
