"""Lenient parsing of delivered text into typed values.

Every parser guards the cast with an explicit pattern and uses ``try_cast`` so
junk becomes NULL (or a stated default) instead of failing the job under ANSI
mode. String-to-decimal casts round half up.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

# \z is the very end; $ would also match before a final line break.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
SIGNED_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_ymd_date(c: Column) -> Column:
    """A real calendar date written year-month-day with '-'; month and day may lack
    leading zeros ('2024-2-9'). Anything else, including '2024-02-30', is NULL.

    The parsed date must give back the written year, month and day, so the
    result does not depend on how lenient the session's date parser is.
    """
    d = F.try_to_date(c, "yyyy-M-d")
    parts = F.split(c, "-")
    same = ((F.year(d) == parts.getItem(0).try_cast("int")) & (F.month(d) == parts.getItem(1).try_cast("int"))
            & (F.dayofmonth(d) == parts.getItem(2).try_cast("int")))
    return F.when(c.rlike(YMD_PATTERN) & same, d)


def parse_percent(c: Column, precision: int = 5, scale: int = 2, default: str = "0.00") -> Column:
    """Trim, drop '%', turn ',' into '.', then accept an optionally negative number.

    Rounded half up to ``decimal(precision, scale)``; junk, NULL or overflow give ``default``.
    """
    t = F.replace(F.replace(F.trim(c), F.lit("%"), F.lit("")), F.lit(","), F.lit("."))
    dt = DecimalType(precision, scale)
    return F.coalesce(F.when(t.rlike(NUMBER), t.try_cast(dt)), F.lit(default).cast(dt))


def parse_decimal(c: Column, precision: int, scale: int, default: str | None = None,
                  signed: bool = False, trim: bool = True) -> Column:
    """Text that is a plain decimal number, rounded half up to ``decimal(precision, scale)``.

    ``signed`` also accepts a leading '+'. Junk or overflow give ``default``
    (NULL when no default is given).
    """
    t = F.trim(c) if trim else c
    dt = DecimalType(precision, scale)
    parsed = F.when(t.rlike(SIGNED_NUMBER if signed else NUMBER), t.try_cast(dt))
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast(dt))


def parse_whole(c: Column, long: bool = False, signed: bool = False, default: int | None = None,
                trim: bool = True, low: int | None = None, high: int | None = None) -> Column:
    """Text that is a whole number of digits (optionally signed) as int or bigint.

    Values outside [low, high] become NULL; NULL becomes ``default`` when given.
    """
    t = F.trim(c) if trim else c
    parsed = F.when(t.rlike(SIGNED_DIGITS if signed else DIGITS), t.try_cast(LongType() if long else IntegerType()))
    if low is not None:
        parsed = F.when(parsed >= low, parsed)
    if high is not None:
        parsed = F.when(parsed <= high, parsed)
    return parsed if default is None else F.coalesce(parsed, F.lit(default))
