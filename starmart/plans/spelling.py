"""Values that differ only by case, accents or trailing spaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(c: Column) -> Column:
    """Text without accents, case and trailing spaces: canonical decomposition, no
    nonspacing marks, lower case. Letters that don't decompose, such as ø, ł or ß, stay.

    Decomposition is a static method of the Unicode library that Spark's own collations
    use, so the text never leaves the JVM.
    """
    decomposed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), c, F.lit(False))
    return F.rtrim(F.lower(F.regexp_replace(decomposed, r"\p{Mn}+", "")))


def value_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows per text column and value of ``df``, NULL left out, in one pass."""
    names = [name for name, kind in df.dtypes if kind == "string"]
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("spelling")) for n in names]))
    return (df.select(values.alias("v")).where("v.spelling is not null")
            .groupBy(F.lit(table).alias("table_name"), "v.column_name", "v.spelling").agg(F.count(F.lit(1)).alias("row_count")))


def spelling_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value of a text column with another spelling in that column, its rows, and the
    most frequent spelling (ties: the smallest as binary text).

    Only distinct values are folded, and only a count and the best spelling of each group
    are gathered, so a group may have any number of spellings.
    """
    counts = None
    for name, df in tables.items():
        part = value_counts(df, name)
        counts = part if counts is None else counts.unionByName(part)
    folded = counts.withColumn("folded", fold(F.col("spelling"))).checkpoint()
    group = ["table_name", "column_name", "folded"]
    best = F.min(F.struct(-F.col("row_count"), F.col("spelling").alias("spelling")))
    variants = folded.groupBy(*group).agg(F.count(F.lit(1)).alias("_spellings"), best.alias("_best")).where("_spellings > 1")
    return folded.join(variants, group).select(
        "table_name", "column_name", "spelling", "row_count", F.col("_best.spelling").alias("preferred_spelling"))
