"""Money arithmetic that gives the same totals whatever the row order.

Floating-point sums depend on the order rows meet in, which changes with partitioning.
Amounts here have a known number of decimals, so they are summed as decimals and turned
into doubles once, at the end: totals are exact and repeatable on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Precision of a summed amount's input; sums widen to 38 digits.
AMOUNT_PRECISION = 28


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a double half-up at ``digits`` decimals; NaN stays NaN."""
    return F.round(_col(c), digits)


def scale_value(c: Column | str, factor: float, digits: int) -> Column:
    """``c * factor`` rounded half-up, e.g. thousands of USD to USD with two decimals."""
    return F.round(_col(c).cast("double") * F.lit(factor), digits)


def as_decimal(c: Column | str, scale: int) -> Column:
    """An amount as a decimal with ``scale`` decimals; NaN, which no decimal can hold,
    becomes null.  A value too large for the decimal still fails loudly."""
    x = _col(c)
    return F.when(~F.isnan(x.cast("double")), x).cast(DecimalType(AMOUNT_PRECISION, scale))


def exact_sum(c: Column | str, scale: int) -> Column:
    """Sum of an amount with at most ``scale`` decimals, exact, as a decimal; NaN and null
    amounts are skipped."""
    return F.sum(as_decimal(c, scale))


def exact_total(c: Column | str, scale: int) -> Column:
    """``exact_sum`` as a double; null when there is nothing to sum."""
    return exact_sum(c, scale).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as doubles; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def positive_number(c: Column | str) -> Column:
    """True for a value above 0; false for null, NaN, zero and negatives.

    NaN compares above every number in Spark, so it is excluded explicitly.
    """
    x = _col(c)
    return F.coalesce((x > 0) & ~F.isnan(x), F.lit(False))


def zero_to_null(c: Column | str) -> Column:
    """Treat an amount of exactly zero, or NaN, as missing."""
    x = _col(c)
    return F.when(F.isnan(x) | (x == 0), F.lit(None).cast("double")).otherwise(x)


def outflow_to_positive(c: Column | str) -> Column:
    """Cash-flow outflows are reported negative; report their size."""
    return F.abs(_col(c))
