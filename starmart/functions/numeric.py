"""Exact rounded ratios.

Decimal division in Spark rounds the quotient to a bounded scale before any
later ``round``, which can round twice at a half; integer division through
doubles loses digits. ``half_up_ratio`` computes round-half-up(num / den) from
whole numbers with exact decimal integer arithmetic, whatever the magnitudes.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)


def half_up_ratio(num: Column, den: Column, scale: int = 2, times: int = 1,
                  precision: int = 38) -> Column:
    """round_half_up(times * num / den, scale) as ``decimal(precision, scale)``.

    ``num`` and ``den`` must be whole-valued (counts, or money scaled to cents
    with ``cents``). Halves round away from zero. NULL when ``den`` is 0 or NULL.
    """
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    k = 10 ** scale * times
    a = F.abs(n) * F.lit(2 * k).cast(WHOLE) + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(WHOLE)
    q = ((a - F.pmod(a, b)) / b).cast(WHOLE)  # exact floor(a / b)
    q = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = q if scale == 0 else q * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.try_cast(DecimalType(precision, scale)))


def money_ratio(amount: Column, den: Column, scale: int = 2, precision: int = 38) -> Column:
    """round_half_up(amount / den, scale) for a money ``amount`` with at most 2
    decimal places and a whole-valued ``den``."""
    return half_up_ratio(cents(amount), den.cast(WHOLE) * F.lit(100).cast(WHOLE), scale, precision=precision)


def cents(c: Column) -> Column:
    """A money amount with at most 2 decimal places as a whole number of cents."""
    return (c * F.lit(100)).cast(WHOLE)


def safe_fraction(num: Column, den: Column, zero: float | None = None) -> Column:
    """Unrounded num / den as double; ``zero`` (or NULL) when den is 0 or NULL."""
    frac = F.when(den != 0, num.cast("double") / den.cast("double"))
    return frac if zero is None else F.coalesce(frac, F.lit(zero))
