"""Calendar helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """A date as the integer yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(d: Column) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(d, "yyyy-MM")


def english_month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def english_weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")
