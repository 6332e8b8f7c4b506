"""What delivered columns hold, before any rule is written for them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.checks import union_all


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per text column of each table: rows, nulls, blank and padded values, distinct
    values, shortest and longest, and the most frequent value (ties: the smallest as binary text).

    Rows are counted per column and value in one pass over a table; everything else follows
    from those counts. A table without rows still has a row for each column.
    """
    value, n = F.col("value"), F.col("n")
    blank = F.trim("value") == ""
    rows = lambda condition: F.sum(F.when(condition, n).otherwise(0))
    best = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value.alias("value"))))
    numbers = {"row_count": F.sum(n), "null_count": rows(value.isNull()), "blank_count": rows(blank),
               "padded_count": rows(~blank & (value.startswith(" ") | value.endswith(" "))), "distinct_count": F.count("value")}
    parts = []
    for table, df in tables.items():
        names = [name for name, kind in df.dtypes if kind == "string"]
        values = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")) for n in names]))
        counts = df.select(values.alias("v")).groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
        # Summed up before the join, which would bring all values of a column to one task.
        per = counts.groupBy("column_name").agg(
            *[c.alias(name) for name, c in numbers.items()], F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"), best.alias("_best"))
        columns = df.sparkSession.createDataFrame([(table, n) for n in names], "table_name string, column_name string")
        parts.append(columns.join(per, "column_name", "left"))
    return union_all(parts).select(
        "table_name", "column_name", *[F.coalesce(name, F.lit(0)).alias(name) for name in numbers], "min_length", "max_length",
        F.col("_best.value").alias("top_value"), F.coalesce(-F.col("_best.n"), F.lit(0)).alias("top_count"))
