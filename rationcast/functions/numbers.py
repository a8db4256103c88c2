"""Numeric parsing and arithmetic on quantities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an ASCII decimal with optional sign, exponent and surrounding spaces. A plain cast would also
# accept "NaN", "5d" and hexadecimal floats.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Two totals match if they differ by at most ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * abs(expected).
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5

# Maximum relative error when rounding to a double.
UNIT_ROUNDOFF = 2.0**-53

MILLIGRAMS_PER_KG = 1e6


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def to_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def whole(number: Column) -> Column:
    """Cast a number to a 32-bit integer, returning null unless the cast is lossless."""
    return F.when(number == F.rint(number), number.try_cast("int"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def net_sum(value: Column | str) -> Column:
    """Sum like `sum_or_zero`, but round to the nearest milligram if the sum is within floating-point error of it.

    0.1 + 0.2 - 0.3 leaves a rounding error whose sign depends on row order. Uncorrected, it would determine whether
    a cancelled month counts as active. Summing `n` doubles has an error of at most `n * sum(abs(x)) * UNIT_ROUNDOFF`.
    """
    total = F.sum(value)
    error_bound = F.count(value) * F.sum(F.abs(value)) * UNIT_ROUNDOFF
    rounded = F.rint(total * MILLIGRAMS_PER_KG) / MILLIGRAMS_PER_KG
    return (
        F.when(F.abs(total - rounded) > error_bound, total)
        .when(rounded != 0, rounded)
        .otherwise(0.0)
    )


def clip_at_zero(value: Column) -> Column:
    """Replace negative and null values with 0, since demand cannot be negative."""
    return F.greatest(value, F.lit(0.0))


def is_close(value: Column, expected: Column) -> Column:
    """Check whether a total matches `expected`, allowing for floating-point error from summation order."""
    return (
        F.abs(value - expected)
        <= F.abs(expected) * RELATIVE_TOLERANCE + ABSOLUTE_TOLERANCE
    )


def desc_rounded(total_col: str) -> Column:
    """Return a descending sort expression, rounded so that totals differing only by floating-point error tie."""
    return F.round(total_col, 9).desc()
