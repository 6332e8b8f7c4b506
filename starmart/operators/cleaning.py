"""Row-level cleaning steps as DataFrame operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import half_up_ratio
from ..functions.parsing import parse_ymd_date
from ..functions.text import is_blank


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose key columns are NULL, empty or only spaces."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_blank(F.col(c))
    return df.where(cond)


def require_date(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is not a real year-month-day date."""
    return df.where(parse_ymd_date(F.col(col)).isNotNull())


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is greater than zero."""
    return df.where(F.col(col) > 0)


def split_sentinel(c: Column, sentinel: int) -> tuple[Column, Column]:
    """(flag, value): flag 1 when ``c`` equals the sentinel (else 0), and the value
    with the sentinel replaced by NULL."""
    return F.when(c == sentinel, 1).otherwise(0), F.when(c != sentinel, c)


def conform(df: DataFrame, spec: Iterable[tuple[str, Column]]) -> DataFrame:
    """Rename and type in one projection: ``spec`` lists (output name, expression)."""
    return df.select(*[expr.alias(name) for name, expr in spec])


def seconds_to_minutes(seconds: Column) -> Column:
    """Seconds / 60 rounded half up to decimal(6,2)."""
    return half_up_ratio(seconds, F.lit(60), 2, precision=6)
