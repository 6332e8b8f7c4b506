"""Scores by the share of rows that are worse, without sorting the rows.

Rows are counted per distinct value, and only those counts are ordered: they are dealt
to partitions by value range, and each partition adds the total of the ones before it.
What the rows need in the end is one cut value per score, so scoring them is a plain
comparison, however many rows share a value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arith import int_div


def rows_before(counts: DataFrame, value: str, rows: str) -> DataFrame:
    """Add to each distinct ``value`` with its count ``rows`` the number of rows with a
    smaller value (``before``) and of all rows (``total``). NULL comes first."""
    order = F.col(value).asc_nulls_first()
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so that both passes see the same parts.
    dealt = counts.repartitionByRange(parts, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("_part").agg(F.sum(rows).alias("_rows")).select(  # one row per partition
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"),
        F.sum("_rows").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.join(F.broadcast(totals), "_part")
            .withColumn("before", F.col("_earlier") + F.coalesce(F.sum(rows).over(inside), F.lit(0)))
            .drop("_part", "_earlier"))


def score_cuts(df: DataFrame, value: str, scores: int = 5) -> DataFrame:
    """One row: the array ``cuts`` of the smallest values that score 2, 3 .. ``scores``.

    A value scores 1 + floor(scores * rows with a smaller value / all rows). A score that
    no value reaches has the cut of the next higher one, or NULL.
    """
    per_value = rows_before(df.groupBy(value).agg(F.count(F.lit(1)).alias("_count")), value, "_count")
    score = int_div(F.col("before") * scores, F.col("total")) + 1
    return (per_value.withColumn("_score", score)
            .agg(F.array(*[F.min(F.when(F.col("_score") >= s, F.col(value))) for s in range(2, scores + 1)]).alias("cuts")))


def score_of(value: Column, cuts: Column) -> Column:
    """The score of ``value``: 1, and one more for each cut that it reaches."""
    return (F.size(F.filter(cuts, lambda cut: value >= cut)) + 1).cast("int")
