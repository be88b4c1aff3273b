"""Exact ratios and safe text conversions.

Reports state ratios rounded half up to a fixed number of places.  Computing
them through floating point or through a decimal quotient that is rounded twice
can be off by one unit in the last place, so the ratios here use whole-number
arithmetic on counts and on cent amounts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _int_div(num: Column, den: Column) -> Column:
    return F.call_function("div", num, den)


def ratio_half_up(
    num: Column | str,
    den: Column | str,
    places: int,
    precision: int,
    factor: int = 1,
    zero_value: Column | None = None,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` places,
    as ``decimal(precision, places)``.

    ``num`` and ``den`` are whole numbers, or decimals of the same scale (so
    their unscaled values are whole numbers in the same unit).  The result is
    ``zero_value`` (NULL by default) when ``den`` is 0, and NULL when either
    input is NULL.
    """
    n, d = _c(num), _c(den)
    unit = factor * 10**places
    # floor((2 * |n| * unit + |d|) / (2 * |d|)) is |n| * unit / |d| rounded half up.
    magnitude = _int_div(F.abs(n) * F.lit(2 * unit) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal({precision},{places})")
    fallback = zero_value if zero_value is not None else F.lit(None)
    return F.when(d == 0, fallback.cast(f"decimal({precision},{places})")).otherwise(value)


def mean_half_up(total: Column | str, count: Column | str, places: int, precision: int) -> Column:
    """Mean of whole numbers from their sum and count, rounded half away from
    zero; NULL when the count is 0."""
    return ratio_half_up(total, count, places, precision)


def exceeds_fraction(num: Column | str, den: Column | str, percent: int) -> Column:
    """Exact test ``num / den > percent / 100`` for counts, with ``den > 0``."""
    return (_c(num) * F.lit(100)) > (_c(den) * F.lit(percent))


def parse_int(text: Column | str) -> Column:
    """Whole number from text: an optional sign and digits within int range,
    else NULL (so ``1.0`` and ``n/a`` are NULL)."""
    t = _c(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def parse_decimal_comma(text: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Decimal from text written with a decimal point or comma.

    Every comma becomes a point; the result must then be a plain decimal
    number (optional sign, digits, at most one point) that fits
    ``decimal(precision, scale)`` after rounding half away from zero, else
    NULL.  So ``12,50`` is 12.50 while ``1.234,50`` and ``n/a`` are NULL.
    """
    t = F.replace(_c(text), F.lit(","), F.lit("."))
    plain = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(plain, t.try_cast(f"decimal({precision},{scale})"))
