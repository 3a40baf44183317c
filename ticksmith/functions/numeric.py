"""Numeric rules shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_plain_decimal(text: Column) -> Column:
    """DOUBLE of text that is a plain decimal number, else null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def _shifted_decimal_text(x: Column, shift: Column) -> Column:
    """``x * 10^shift`` as exact decimal text, built from the shortest
    decimal text of the double (the value a decimal library reads)."""
    text = x.cast("string")
    mantissa = F.regexp_extract(text, r"^([^E]*)", 1)
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    return F.concat(mantissa, F.lit("E"), (exponent + shift).cast("string"))


def ceil_ratio_9(num: Column, den: Column) -> Column:
    """num / den rounded toward +infinity at 9 decimal places, with both
    operands read as their shortest decimal text.

    The quotient is taken in double precision; only when it lies within a
    few ulps of a 9-decimal grid point g is the side of g decided exactly:
    both operands are rescaled by the same power of ten so the denominator
    lies in [1, 10), and ``num`` is compared with ``g * den`` in DECIMAL,
    where the product fits DECIMAL(38, 26) without rounding.
    """
    q = num / den
    t = q * F.lit(1e9)
    g = F.round(t)  # nearest grid point, in units of 1e-9
    near = F.abs(t - g) <= F.abs(t) * F.lit(4e-16) + F.lit(1e-6)
    shift = (-F.floor(F.log10(F.abs(den)))).cast("int")
    den_d = _shifted_decimal_text(den, shift).try_cast("decimal(19,17)")
    num_d = _shifted_decimal_text(num, shift).try_cast("decimal(38,26)")
    grid = F.concat(g.cast("long").cast("string"), F.lit("E-9")).try_cast("decimal(18,9)")
    prod = F.try_multiply(grid, den_d)
    above = F.when(num_d > prod, 1).when(num_d < prod, -1).otherwise(0) * F.signum(den)
    exact_units = F.when(above > 0, g + 1).otherwise(g)
    usable = near & num_d.isNotNull() & den_d.isNotNull() & prod.isNotNull() & (den != 0)
    units = F.when(usable, exact_units).otherwise(F.ceil(t))
    return units.cast("double") / F.lit(1e9)
