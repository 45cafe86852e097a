"""Ratios that return null on a zero denominator, and rounding that handles ties exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER_TYPE = "decimal(38,0)"
FLOAT_TOLERANCE = 1e-9


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return F.try_divide(_to_column(numerator).cast("double"), denominator)


def growth(current: Column | str, previous: Column | str) -> Column:
    """Return the change from `previous` as a fraction of its absolute value."""
    return ratio(_to_column(current) - _to_column(previous), F.abs(previous))


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    digits: int,
    *,
    half_even: bool = False
) -> Column:
    """Divide an integer by a non-negative integer and round to `digits` decimal places.

    Ties round away from zero, or to even if `half_even` is set. Integer division is used so that
    ties are detected exactly, however large the counts are.
    """
    num = _to_column(numerator).cast(WIDE_INTEGER_TYPE)
    denom = _to_column(denominator).cast(WIDE_INTEGER_TYPE)
    dividend = F.abs(num) * (2 * 10**digits) + denom
    divisor = F.when(denom > 0, denom * 2)
    quotient = F.call_function("div", dividend, divisor)
    if half_even:
        quotient -= F.when(dividend % divisor == 0, quotient % 2).otherwise(0)
    return quotient * F.signum(num).cast("int") / float(10**digits)


def percent(
    part: Column | str, total: Column | str, *, half_even: bool = False
) -> Column:
    """Return integer `part` as a percentage of integer `total`, rounded to one decimal place."""
    return rounded_ratio(_to_column(part) * 100, total, 1, half_even=half_even)


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double half to even, detecting ties within a floating-point tolerance."""
    scale = float(10**digits)
    scaled = value * scale
    midpoint = F.floor(scaled) + 0.5
    is_tie = F.abs(scaled - midpoint) <= FLOAT_TOLERANCE * scale
    return F.rint(F.when(is_tie, midpoint).otherwise(scaled)) / scale
