"""Ratios and percentages that avoid floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, try_divide, when


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", numerator, lit(denominator))


def round_ratio(
    numerator: Column, denominator: Column | int, digits: int, factor: int = 1
) -> Column:
    """Round ``factor * numerator / denominator`` to ``digits`` decimal places, with ties away from zero.

    Both operands must be integers. As a double, 33900 / 60000 is just below 0.565 and could round either way,
    so this uses integer division with one guard digit. Returns null if the denominator is 0.
    """
    guard_scale = 10 ** (digits + 1)
    scale = factor * guard_scale
    value = numerator.cast("bigint")
    divisor = (
        when(denominator != 0, denominator)
        if isinstance(denominator, Column)
        else denominator
    )
    max_safe_value = (2**63 - 1) // scale
    truncated = when(
        value.between(-max_safe_value, max_safe_value),
        integer_divide(value * scale, divisor),
    ).otherwise(integer_divide(value.cast("decimal(19,0)") * scale, divisor))
    return F.round(truncated, -1) / guard_scale


def percent(part: Column, total: Column, digits: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded if ``digits`` is given. Null if ``total`` is 0."""
    if digits is None:
        return try_divide(part * 100.0, total)
    return round_ratio(part, total, digits, factor=100)


def to_scaled_integer(rounded_value: Column, digits: int) -> Column:
    """Convert a value with ``digits`` decimal places to a fixed-point integer so that sums are exact."""
    return rint(rounded_value * 10**digits).cast("bigint")


def add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Return the sum of the non-null operands, or null if both are null."""
    return coalesce(left + right, left, right)
