"""Safe casts that return null for invalid values instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

# Stricter than Spark's built-in casts, which also accept strings such as "1d", "0x1p3" or "7\n".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DOUBLE_PATTERN = (
    r"\A[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"
)
_NAN_PATTERN = r"\A[+-]?(?i:nan)\z"


def parse_bigint(text: Column) -> Column:
    """Trim spaces and parse an optional sign and ASCII digits as a 64-bit integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Trim spaces and parse a decimal number with an optional exponent, NaN or infinity."""
    trimmed = F.trim(text)
    parsed = F.when(trimmed.rlike(_DOUBLE_PATTERN), trimmed.try_cast("double"))
    return parsed.when(trimmed.rlike(_NAN_PATTERN), float("nan"))


def safe_cast(value: Column, source_type: DataType, target_type: str) -> Column:
    """Cast a column from ``source_type`` to 'string', 'double' or 'bigint'."""
    if target_type == "string" or source_type.simpleString() == target_type:
        return value.cast(target_type)
    if isinstance(source_type, StringType):
        return parse_bigint(value) if target_type == "bigint" else parse_double(value)
    if not isinstance(source_type, NumericType):
        return F.lit(None).cast(target_type)
    if target_type == "bigint" and isinstance(source_type, FractionalType):
        value = F.round(value)
    return value.try_cast(target_type)
