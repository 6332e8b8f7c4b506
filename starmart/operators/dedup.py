"""Deduplication operators.

Both are aggregations rather than windows: ``max`` of a struct keeps the
greatest row of each key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Column, key_name: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_cols`` tuple.

    Tuples compare field by field with NULL lowest, so put the load time first
    and tie-breakers after it. Columns not in ``order_cols`` ride along. The
    result has ``key_name`` plus all columns of ``df``.

    Rows are dealt to partitions by key before they are compared. Text rows are compared
    by sorting, and a whole input partition, where hardly any key repeats, would be sorted on
    disk without getting much smaller. All copies of a key meet in one task.
    """
    order_cols = list(order_cols)
    rest = [c for c in df.columns if c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + rest])
    return (df.repartition(key).groupBy(key.alias(key_name))
            .agg(F.max(packed).alias("_winner"))
            .select(key_name, *[F.col(f"_winner.{c}").alias(c) for c in df.columns]))


def collapse_identical(df: DataFrame, cols: Sequence[str], keep_max: str) -> DataFrame:
    """Rows equal on ``cols`` (NULL equals NULL) become one, keeping the greatest ``keep_max``."""
    return df.groupBy(*cols).agg(F.max(keep_max).alias(keep_max))
