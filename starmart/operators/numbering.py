"""Dense global numbering and equal-count tiles, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the full sort key (so even a heavily
repeated leading value is split across partitions), sorted within partitions,
and tagged with ``monotonically_increasing_id`` (partition index in the upper
bits, position within the partition in the lower 33 bits). The tagged rows are
stored so both passes see the same layout; per-partition counts (one row
per partition) give each partition's offset through a broadcast of at most
``spark.sql.shuffle.partitions`` rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import set_aside
from .arith import int_div
from .dedup import collapse_identical
from .shares import rows_before

_LOCAL_BITS = 33
ROWS_PER_RANGE = 500_000  # of contacts: some 60 MB shuffled


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_number(df: DataFrame, order_by: Sequence[Column], name: str,
                 total_name: str | None = None) -> DataFrame:
    """Add ``name`` = 1..n in the total order ``order_by`` (give a total order for
    repeatable numbers). Optionally add ``total_name`` = n on every row."""
    order_by = list(order_by)
    ranged = (df.repartitionByRange(_partition_count(df), *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_tag", F.monotonically_increasing_id()))
    tagged = set_aside(ranged, "numbered")
    part = F.shiftright(F.col("_tag"), _LOCAL_BITS)
    local = F.col("_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    out = (tagged.join(F.broadcast(offsets), part == F.col("_part"))
           .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long")))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("long"))
    return out.drop("_tag", "_part", "_offset", "_total")


def collapse_in_ranges(df: DataFrame, fields: Sequence[str], latest: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``collapse_identical``, dealt to partitions by ranges of ``fields``. Copies of a row meet in
    one task, which keeps a single row for them. Nothing is collapsed before the shuffle: where
    most rows differ, that holds all rows in memory, or on disk, and hardly saves any. The more
    rows there are, the more ranges, so that a task can hold its own in memory."""
    ranges = max(_partition_count(df), -(-df.count() // rows_per_range))
    dealt = df.repartitionByRange(ranges, *[F.col(c).asc_nulls_first() for c in fields])
    return collapse_identical(dealt, fields, latest)


def number_distinct(df: DataFrame, fields: Sequence[str], latest: str, name: str) -> DataFrame:
    """One row for each combination of ``fields`` (NULL equals NULL) with its greatest ``latest``,
    and ``name`` = 1..n in the order of ``latest``, then ``fields``, NULL first.

    Whole rows are shuffled once, to ranges of ``fields``. Rows of one ``latest`` are then in order
    from range to range, so a row's number is its place among those of its range and ``latest``,
    after all rows that come before these.
    """
    order = [F.col(c).asc_nulls_first() for c in (latest, *fields)]
    tagged = set_aside(collapse_in_ranges(df, fields, latest).sortWithinPartitions(*order)
                       .withColumn("_tag", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_tag"), _LOCAL_BITS)
    groups = tagged.groupBy(F.struct(F.col(latest).alias("latest"), part.alias("part")).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_tag").alias("_first"))
    # Stored, so that its size decides whether it is broadcast.
    starts = set_aside(rows_before(groups, "_group", "_rows").select(
        F.col("_group.latest").alias("_latest"), F.col("_group.part").alias("_part"),
        (F.col("before") - F.col("_first") + 1).alias("_shift")), "starts")
    return (tagged.join(starts, (part == F.col("_part")) & F.col(latest).eqNullSafe(F.col("_latest")))
            .withColumn(name, (F.col("_tag") + F.col("_shift")).cast("long"))
            .drop("_tag", "_latest", "_part", "_shift"))


def tile_of(rank: Column, total: Column, tiles: int) -> Column:
    """Tile 1..tiles of the rank-th of ``total`` ordered rows; sizes differ by at
    most one and the larger tiles come first (10 rows in 4 tiles: 3, 3, 2, 2)."""
    q = int_div(total, F.lit(tiles))
    m = total - q * tiles
    big = m * (q + 1)  # rows held by the larger tiles
    first = int_div(rank - 1, q + 1) + 1
    rest = m + int_div(rank - 1 - big, F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")
