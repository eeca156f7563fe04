"""Money arithmetic that is exact and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact cents: sums of cents never lose precision up to 36 integer digits.
CENTS = "decimal(38,2)"
# From here on, a double can't tell single cents apart, so nothing is lost by adding doubles.
LARGE = 1e15


def is_large(value: Column) -> Column:
    """Whether an amount is summed as a double, since it may not fit exact cents."""
    return F.abs(value) >= LARGE


def with_large(exact: Column, large: Column) -> Column:
    """Total of an exact sum and a sum of large amounts, either of which may be null."""
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def round_half_even_cents(value: Column) -> Column:
    """Round a double to 2 decimals the way scaled binary rounding does.

    The double is scaled by 100, rounded to the nearest whole number with
    halves to even, then scaled back, so 0.125 -> 0.12 and 0.545 -> 0.55.
    """
    return F.rint(value * 100) / 100


def exact_cents_sum(value: Column) -> Column:
    """Sum of values that are whole cents, as double, exact without large ones; null when all are null."""
    exact = F.sum(F.when(~is_large(value), value.cast(CENTS))).cast("double")
    return with_large(exact, F.sum(F.when(is_large(value), value)))


def half_up_mean(total: Column, count: Column, decimals: int) -> Column:
    """Mean ``total / count`` rounded to ``decimals`` places, halves away from zero.

    ``total`` must be exact (an integer or a decimal sum) with at most
    ``decimals`` fractional digits. The rounding is done in integer arithmetic,
    floor((2 * |total| * 10^decimals + count) / (2 * count)), so a true mean of
    6.65 gives 6.7 whatever the binary representation. Null when count is 0.
    """
    scale = 10 ** decimals
    numerator = (F.abs(total).cast("decimal(38,6)") * scale * 2 + count).cast("decimal(38,0)")
    units = F.call_function("div", numerator, (count * 2).cast("decimal(38,0)"))
    signed = F.when(total < 0, -units).otherwise(units)
    return F.when(count > 0, signed.cast("double") / scale)
