"""Writing tables and reading them back.

Writes replace earlier contents (``overwrite``), so rerunning a step, or
restarting after a stop, leaves identical tables. Reading back a written
table also cuts the lineage and gives the planner real file sizes, which is
what lets it broadcast small dimensions and nothing else.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_root


ROWS_PER_FILE = 250_000  # of an export: some 50 MB


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_staging(df: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Write staging rows: ``overwrite`` empties and reloads (repeatable), ``append``
    adds a delivery to what is there (repeated appends are why cleaning dedups)."""
    df.write.mode(mode).parquet(target)


def publish_views(views: dict[str, DataFrame]) -> None:
    """Create or replace named views for SQL users and report tools."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def set_aside(df: DataFrame, purpose: str) -> DataFrame:
    """Store an intermediate table in a new shared folder and return the stored table: all
    later passes see the same rows, and each reads only the columns that it needs."""
    path = f"{shared_root(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Comma-separated files with one header line, for report tools.

    No file has more than ``rows_per_file`` rows: fields may hold line breaks, so a reader
    can't split a file, and one task reads all of it.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; leading and trailing spaces are kept; NULL is an empty field;
    dates are yyyy-MM-dd and decimals keep their scale.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
     .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8")
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read comma-separated files with a header back as text columns (empty -> NULL)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema)
            .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
            .csv(path))


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """The first ``n`` rows; give ``order_by`` for rows that repeat from run to run."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
