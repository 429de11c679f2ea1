"""Exact decimal arithmetic with a single rounding step.

Spark caps decimal precision at 38 digits and, when a product or quotient
would need more, silently rounds it to 6 fractional digits.  Rounding that
value again to 4 or 2 places can give a different last digit than rounding
the exact value once.  These helpers keep every intermediate value exact by
working on scaled integers (``decimal(38,0)``) and use integral division
(``div``), which Spark computes exactly, for the single half-away-from-zero
rounding.  Everything stays a JVM-side expression inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"


def scaled_int(col: Column, scale: int) -> Column:
    """``col × 10^scale`` as an exact integer; ``col`` must have at most ``scale`` decimals."""
    if scale == 0:
        return col.cast(INT38)
    return (col * F.lit(10 ** scale)).cast(INT38)


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient of two integer columns, rounded half away from zero.

    For non-negative ``a`` and positive ``b`` the rounded quotient is
    ``(2a + b) div 2b``; the sign is applied separately.  A zero or null
    denominator gives null.
    """
    den = F.nullif(F.abs(denominator), F.lit(0).cast(INT38))
    q = F.call_function("div", F.abs(numerator) * 2 + den, den * 2)
    negative = (numerator < 0) != (denominator < 0)
    return F.when(negative, -q).otherwise(q)


def from_scaled(q: Column, scale: int, precision: int = 38) -> Column:
    """Turn an integer count of ``10^-scale`` units back into ``decimal(precision, scale)``; ``scale`` is at most 6.

    Multiplying by the unit is as exact as a division and takes less time.
    """
    value = q.cast(INT38)
    if scale:
        value = value * F.lit(Decimal(1).scaleb(-scale))
    return value.cast(f"decimal({precision},{scale})")


def ratio(numerator: Column, numerator_scale: int, denominator: Column,
          denominator_scale: int, scale: int, precision: int = 38) -> Column:
    """``numerator ÷ denominator`` computed exactly and rounded once, half away from zero.

    ``numerator_scale`` and ``denominator_scale`` bound the fractional digits of
    the inputs; ``scale`` is the number of places kept.  Zero or null
    denominators give null.
    """
    num = scaled_int(numerator, numerator_scale) * F.lit(10 ** (denominator_scale + scale))
    den = scaled_int(denominator, denominator_scale) * F.lit(10 ** numerator_scale)
    return from_scaled(half_up_div(num.cast(INT38), den.cast(INT38)), scale, precision)


def percent(numerator: Column, numerator_scale: int, denominator: Column,
            denominator_scale: int, places: int = 2) -> Column:
    """``numerator ÷ denominator × 100`` rounded once to ``places`` (null on a zero denominator)."""
    return ratio(numerator * F.lit(100), numerator_scale, denominator, denominator_scale, places)

