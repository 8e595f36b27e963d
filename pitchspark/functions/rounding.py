"""Rounding, percentages and exact means as Column expressions.

Two rounding rules are in use, and Spark's ``round``/``bround`` match neither:

* ``round1``: scale by ten, round half to even, scale back (NumPy's rule).
* ``round1_nearest``: the one-decimal number nearest to the exact binary value
  of the double, exact ties to even (Python's ``round(x, 1)`` on a float).
  So 3 of 2000 pitches (a share whose double lies just under 0.15 %) gives
  0.2 under ``round1``, whose scaled product rounds to 1.5, and 0.1 under
  ``round1_nearest``.

Means of measurements are summed as decimals so that the result does not
depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact summation type for measurements (mph, rpm, feet): six decimals.
MEASURE_DECIMAL = "decimal(18,6)"


def round1(x: Column) -> Column:
    """Round to one decimal, half to even on ``x * 10``."""
    return F.rint(x * 10) / 10


def round0(x: Column) -> Column:
    """Round to a whole number, half to even (still a double)."""
    return F.rint(x)


def round1_nearest(x: Column) -> Column:
    """Round to the one-decimal number nearest the exact value of ``x``.

    ``y = x * 10`` may itself be rounded.  ``err`` recovers the exact error of
    that product (``x*8`` and ``x*2`` are exact), so a product that only looks
    like a tie is pushed toward the side the exact value lies on.
    """
    y = x * 10
    err = x * 2 - (y - x * 8)
    looks_tied = (y - F.floor(y)) == 0.5
    return F.when(looks_tied & (err != 0), (y + F.signum(err) / 2) / 10).otherwise(
        F.rint(y) / 10
    )


def ratio_pct(a: Column, b: Column) -> Column:
    """``a / b * 100`` unrounded, null when ``b`` is 0 or null."""
    return F.try_divide(a, b) * 100


def pct(a: Column, b: Column) -> Column:
    """Percentage ``a / b * 100`` (divide first), rounded by ``round1``; null if ``b`` is 0."""
    return round1(ratio_pct(a, b))


def exact_sum(x: Column) -> Column:
    """Order-independent sum of a measurement (null when no value)."""
    return F.sum(x.cast(MEASURE_DECIMAL))


def mean_from_parts(total: Column, n: Column) -> Column:
    """Mean from an exact decimal sum and a count; null when ``n`` is 0."""
    return F.try_divide(total.cast("double"), n)


def exact_mean(x: Column) -> Column:
    """Mean skipping nulls, independent of summation order; null without values."""
    return mean_from_parts(exact_sum(x), F.count(x))
