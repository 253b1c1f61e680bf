"""Money and percentage arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.bands import as_column


def convert_currency(amount: Column | str, rate: Column | str, scale: int = 2) -> Column:
    """amount x rate rounded to ``scale`` decimals, half away from zero; NULL in gives NULL.

    The product is taken in double precision (within half an ulp of the exact product of the
    two inputs) and rounded from its shortest decimal form. Casting to decimals first would
    look exact but is not: Spark narrows a wide decimal product to fit 38 digits, and that
    intermediate rounding can push a value just below a half cent onto it.
    """
    product = as_column(amount).cast("double") * as_column(rate).cast("double")
    return F.round(product, scale)


def minor_to_major(amount: Column | str, divisor: int = 100) -> Column:
    """Minor units (cents) to major units as a double."""
    return as_column(amount).cast("double") / F.lit(float(divisor))


def net_minor_to_major(gross: Column | str, reduction: Column | str, divisor: int = 100) -> Column:
    """(gross - reduction) in minor units, converted to major units; NULL propagates."""
    return (as_column(gross) - as_column(reduction)).cast("double") / F.lit(float(divisor))


def safe_percentage(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """100 x part / whole rounded half away from zero; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(as_column(part).cast("double") * F.lit(100.0), as_column(whole).cast("double"))
    return F.round(ratio, scale)


def exact_cents(amount: Column | str) -> Column:
    """A money double as an exact decimal of cents, so sums do not drift with row order."""
    return as_column(amount).cast("decimal(18,2)")
