"""Parse JSON field strings into typed values.

Every parser returns null for null or invalid input, so callers can detect invalid values by
checking for a null result from non-null input. Spark's casts alone are too lenient: they trim
whitespace, accept timestamps without a time zone and parse ``+1``, ``.5`` or ``007`` as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_json, length, lit, regexp_extract, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)\z"
)
_INTEGER_PATTERN = r"\A-?(0|[1-9]\d*)\z"
_PLAIN_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?\z"
_SCIENTIFIC_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?[eE]([+-]?\d+)\z"
_SCIENTIFIC_ZERO_PATTERN = r"\A-?[0.]+[eE]"

# Accepted boolean literals (case-insensitive).
_TRUE_PATTERN = r"(?i)\A(true|t|yes|y|on|1)\z"
_FALSE_PATTERN = r"(?i)\A(false|f|no|n|off|0)\z"


def as_text(text: Column) -> Column:
    """Return the input unchanged, since any value is valid for a string field."""
    return text


def as_instant(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp that includes seconds and a time zone."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TimestampType()))


def as_flag(text: Column) -> Column:
    """Parse a boolean from one of the accepted true or false literals."""
    return when(text.rlike(_FALSE_PATTERN), False).when(text.rlike(_TRUE_PATTERN), True)


def parse_decimal(text: Column, target: DecimalType) -> Column:
    """Parse a JSON number exactly, rounding half away from zero to the target scale."""
    decimal_value = text.try_cast(target)
    # The cast would reject 0e99 and take minutes to round 1e-999999999 to zero.
    exponent = regexp_extract(text, _SCIENTIFIC_NUMBER_PATTERN, 1).try_cast("double")
    rounds_to_zero = text.rlike(_SCIENTIFIC_ZERO_PATTERN) | (
        exponent + length(text) < -target.scale
    )
    scientific_value = when(rounds_to_zero, lit(0).cast(target)).otherwise(
        decimal_value
    )
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), decimal_value).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific_value
    )


def as_rounded_long(text: Column) -> Column:
    """Round a JSON number to a 64-bit integer. The CRM sends IDs as ``12.0`` or ``1.2E1``."""
    return parse_decimal(text, DecimalType(20, 0)).try_cast("bigint")


def as_type(text: Column, target: DataType) -> Column:
    """Parse a string column into the target data type."""
    match target:
        case StringType():
            return text
        case TimestampType():
            return as_instant(text)
        case BooleanType():
            return as_flag(text)
        case IntegralType():
            return when(text.rlike(_INTEGER_PATTERN), text.try_cast(target))
        case DecimalType():
            return parse_decimal(text, target)
        case ArrayType() | MapType() | StructType():
            return from_json(text, target)
        case _:
            return text.try_cast(target)
