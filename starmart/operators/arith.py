"""Exact whole-number arithmetic on Columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)


def int_div(a: Column, b: Column) -> Column:
    """floor(a / b) for whole a >= 0 and b > 0, exact at any magnitude, as bigint."""
    x = a.cast(WHOLE)
    y = b.cast(WHOLE)
    return ((x - F.pmod(x, y)) / y).cast("long")
