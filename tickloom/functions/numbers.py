"""Numeric helpers with explicit rules for nulls, NaN and rounding."""

from __future__ import annotations

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# Values within this tolerance (relative to the price, for values in price units) are treated as
# equal, so floating-point error never changes the result of a comparison.
TOLERANCE = 1e-9

# 0.5 for half-up rounding, plus 1e-6 of the last decimal place to absorb representation error.
_ROUNDING_OFFSET = 0.500001
# Doubles at or above this magnitude have no fractional part to round.
_INTEGRAL_THRESHOLD = 2.0**52


def is_finite(x: Column | str) -> Column:
    """Check that ``x`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(x) < INFINITY


def finite_or_null(x: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(x), x)


def is_positive(x: Column) -> Column:
    """Check ``x > 0``, excluding NaN, which Spark treats as greater than every number."""
    return (x > 0) & ~F.isnan(x)


def greatest_strict(*values: Column) -> Column:
    """Return the largest value, or null if any is null (unlike ``greatest``, which skips nulls)."""
    return F.when(
        reduce(operator.and_, (x.isNotNull() for x in values)), F.greatest(*values)
    )


def round_metric(x: Column, decimals: int) -> Column:
    """Round half away from zero, preserving nulls and non-finite values and normalizing -0.0."""
    scale = 10.0**decimals
    scaled = F.abs(x) * scale
    return F.when(
        scaled < _INTEGRAL_THRESHOLD,
        F.signum(x) * F.floor(scaled + _ROUNDING_OFFSET) / scale + 0.0,
    ).otherwise(x)


def format_fixed_point(x: Column, decimals: int) -> Column:
    """Round and format ``x`` with exactly ``decimals`` decimal places; null if not finite."""
    # Casting a decimal to string is much faster than format_string, the fallback on overflow.
    scaled = (x * 10.0**decimals + F.signum(x) * _ROUNDING_OFFSET).try_cast("bigint")
    decimal_value = scaled * F.lit(Decimal(1).scaleb(-decimals)) if decimals else scaled
    fallback = F.when(is_finite(x), F.format_string(f"%.{decimals}f", x))
    return F.coalesce(decimal_value.cast("string"), fallback)
