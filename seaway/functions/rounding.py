"""Exact means and half-away-from-zero rounding.

Means of report measurements are taken in decimal arithmetic so that the
rounded result does not depend on summation order or floating-point error.
Spark's ``round`` on decimals rounds half away from zero; on doubles it
rounds the shortest decimal form of the value, which is what map cells need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seaway.functions.parsing import not_nan

# Exact decimal type for measurements: up to 18 integer digits, 10 decimals.
EXACT_DECIMAL = "decimal(28,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_value(c: str | Column) -> Column:
    """A double as an exact decimal of its shortest form; NaN becomes NULL."""
    return not_nan(_col(c)).cast(EXACT_DECIMAL)


def rounded_mean(c: str | Column, digits: int) -> Column:
    """Mean of the non-NULL, non-NaN values, exact, rounded half away from zero."""
    return F.round(F.avg(exact_value(c)), digits).cast("double")


def rounded_max(c: str | Column, digits: int) -> Column:
    """Largest non-NULL, non-NaN value, rounded half away from zero."""
    return F.round(F.max(exact_value(c)), digits).cast("double")


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round a double's shortest decimal form half away from zero."""
    return F.round(_col(c), digits)
