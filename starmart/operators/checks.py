"""Data-quality checks as aggregations: one pass per table, counts only.

Primary and foreign keys are not enforced on Parquet, so they are checked
explicitly. Every check returns a small DataFrame of counts; correct tables
give zeros.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: table_name, key_column, null_keys, duplicate_key_rows (rows whose
    key value occurs more than once). Per-key counts use a partial aggregate."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("long").alias("duplicate_key_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "null_keys", "duplicate_key_rows")


def orphan_rows(fact: DataFrame, fact_table: str, key: str, dim: DataFrame, dim_table: str,
                dim_key: str | None = None) -> DataFrame:
    """One row: fact_table, key_column, dim_table, orphan_rows = fact rows whose
    non-NULL key matches no dimension key (a left anti join)."""
    dim_keys = dim.select(F.col(dim_key or key).alias("_k")).distinct()
    orphans = fact.select(key).where(F.col(key).isNotNull()).join(dim_keys, F.col(key) == F.col("_k"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("orphan_rows")).select(
        F.lit(fact_table).alias("fact_table"), F.lit(key).alias("key_column"), F.lit(dim_table).alias("dim_table"),
        "orphan_rows")


def column_violations(df: DataFrame, table: str, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count rows failing each (column, check name, failure predicate) in one pass;
    one row per check with table_name, column_name, check_name, violations."""
    counts = df.agg(*[F.count(F.when(pred, F.lit(1))).alias(f"_c{i}") for i, (_, _, pred) in enumerate(checks)])
    rows = [F.struct(F.lit(col).alias("column_name"), F.lit(name).alias("check_name"),
                     F.col(f"_c{i}").cast("long").alias("violations")) for i, (col, name, _) in enumerate(checks)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", "r.check_name", "r.violations")


def max_length(col: str, limit: int) -> tuple[str, str, Column]:
    return col, "max_length", F.length(F.col(col)) > limit


def not_null(col: str) -> tuple[str, str, Column]:
    return col, "not_null", F.col(col).isNull()


def in_range(col: str, low: int, high: int) -> tuple[str, str, Column]:
    return col, "range", (F.col(col) < low) | (F.col(col) > high)


def row_count(df: DataFrame, label_col: str, label: str, count_col: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(count_col)).select(F.lit(label).alias(label_col), count_col)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
