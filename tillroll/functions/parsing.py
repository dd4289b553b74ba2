"""Parse string cells into typed values. Malformed or out-of-range values become null.

Spark's built-in casts are too permissive (``45310`` parses as a year, and ``6.5`` becomes 6 via a
decimal), so each function validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType

from tillroll.functions.text import strip_padding
from tillroll.schemas import PRICE_TYPE

# A decimal literal. Capture groups: integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
_NO_EXPONENT_PATTERN = r"\A[+-]?\d++(?:\.\d*+)?\z"
_WHOLE_NUMBER_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"
_ZERO_PATTERN = r"\A[+-]?[0.]++(?:[eE]|\z)"
_SIGNED_DIGITS_PATTERN = r"\A[+-]?\d++\z"
_MAX_DECIMAL_DIGITS = 38

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_OPTIONAL_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?)?\z"
)
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d(?:\.\d++)?\z"

# Supported field orders for slash-separated dates, which may be followed by a time.
DATE_LAYOUTS = ("mdy", "dmy", "ymd")
_DATE_PART_PATTERNS = {"y": r"((?!0000)\d{4})", "m": r"(\d\d?)", "d": r"(\d\d?)"}
_OPTIONAL_TIME_PATTERN = r"((?: \d\d?:\d\d(?::\d\d)?)?)"


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a trimmed numeric string, rounding half away from zero to the type's scale."""
    exponent = _extract_exponent(text)
    # Handle extreme exponents up front so the cast does not allocate an enormous number.
    max_exponent = F.length(text) + _MAX_DECIMAL_DIGITS
    castable = (
        F.when(text.rlike(_NO_EXPONENT_PATTERN), text)
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(text.rlike(_ZERO_PATTERN) | (exponent < -max_exponent), "0")
        .when(exponent <= max_exponent, text)
    )
    return castable.try_cast(data_type)


def parse_digits(text: Column) -> Column:
    """Parse a trimmed, optionally signed digit string as a 32-bit integer."""
    return F.when(text.rlike(_SIGNED_DIGITS_PATTERN), text).try_cast("int")


def parse_full_timestamp(text: Column) -> Column:
    """Parse a trimmed ``yyyy-MM-dd HH:mm:ss`` with an optional fraction as ``timestamp_ntz``."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def coerce_number(cell: Column, data_type: DecimalType = PRICE_TYPE) -> Column:
    """Trim a price or measure cell and parse it as a decimal."""
    return parse_decimal(strip_padding(cell), data_type)


def coerce_integer(cell: Column, data_type: DataType = IntegerType()) -> Column:
    """Parse an integer-valued number: ``6.0`` and ``0.6e1`` return 6, and ``6.5`` returns null."""
    text = strip_padding(cell)
    integer_part = F.substring_index(text, ".", 1).try_cast(data_type)
    parsed_value = parse_decimal(text, DecimalType(_MAX_DECIMAL_DIGITS, 0)).try_cast(
        data_type
    )
    return F.when(text.rlike(_WHOLE_NUMBER_PATTERN), integer_part).when(
        _is_whole_number(text), parsed_value
    )


def coerce_timestamp(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional time as ``timestamp_ntz``."""
    text = strip_padding(cell)
    return F.when(text.rlike(_DATE_OPTIONAL_TIME_PATTERN), text).try_cast(
        "timestamp_ntz"
    )


def coerce_layout(cell: Column, layout: str) -> Column:
    """A date in one of the ``DATE_LAYOUTS``, such as ``12/1/2010 8:26``, as wall-clock time."""
    if layout not in DATE_LAYOUTS:
        raise ValueError(
            f"{layout!r} is none of the date layouts {', '.join(DATE_LAYOUTS)}"
        )
    text = strip_padding(cell)
    pattern = (
        r"\A"
        + "/".join(map(_DATE_PART_PATTERNS.get, layout))
        + _OPTIONAL_TIME_PATTERN
        + r"\z"
    )
    iso_replacement = "-".join(f"${layout.index(part) + 1}" for part in "ymd") + "$4"
    iso_text = F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, iso_replacement)
    )
    return iso_text.try_cast("timestamp_ntz")


def canonical_customer_id(cell: Column) -> Column:
    """Normalize a customer ID to a plain integer string, so ``0042.0`` and ``42`` match."""
    return coerce_integer(cell, LongType()).cast("string")


def _extract_exponent(text: Column) -> Column:
    return F.coalesce(
        F.regexp_extract(text, _NUMBER_PATTERN, 3).try_cast("double"), F.lit(0.0)
    )


def _is_whole_number(text: Column) -> Column:
    """Check whether a numeric string represents an integer.

    Inspects the digits directly because a cast would drop a fraction beyond its precision.
    """
    integer_part, fractional_part = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2)
    )
    last_nonzero = F.length(
        F.rtrim(F.concat(integer_part, fractional_part), F.lit("0"))
    )
    return (last_nonzero == 0) | (
        last_nonzero <= F.length(integer_part) + _extract_exponent(text)
    )
