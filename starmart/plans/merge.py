"""Incremental upserts: apply loads to a stored table, latest load winning.

The store keeps, per key, the winning raw row (greatest load time, then the
raw fields as binary text), hash-bucketed by key (one file per bucket). Applying a batch reads only
the buckets its keys fall in, merges, and replaces just those buckets with a
dynamic partition overwrite, so the work follows the batch, not the whole
table. The clean table is derived from the winners: a key whose newest copy
fails validation disappears, and an older copy can never replace a newer one.
A log records each applied version; logged versions are skipped, and replaying a
half-applied batch is harmless because keeping the greatest row is idempotent.
Deliveries are tracked by load: a load counts as applied with its number of rows
and a sum of their hashes, so a load that comes late, or gets more rows, is found.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.text import is_blank
from ..operators.dedup import latest_per_key
from ..sources.tables import ITEM_FIELDS, LOADED_AT, ORDER_FIELDS
from . import sales

LOG_SCHEMA = StructType([StructField("version", LongType(), False)])
LOADS_SCHEMA = f"{LOADED_AT} timestamp, rows long, digest decimal(38,0)"


def read_stored(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except Exception as err:
        if any(code in str(err) for code in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


class LatestRowStore:
    """A stored latest-row-per-key table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key_field: str, fields: Sequence[str],
                 clean: Callable[[DataFrame], DataFrame], buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key_field = key_field
        self.fields = list(fields)
        self.clean = clean
        # The layout is fixed when the store is made: one bucket per shuffle partition unless told otherwise.
        layout = read_stored(spark, f"{self.path}/_layout", "buckets int")
        stored = layout.first() if layout is not None else None
        self.buckets = stored.buckets if stored else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not stored:
            spark.createDataFrame([(self.buckets,)], "buckets int").write.mode("overwrite").parquet(f"{self.path}/_layout")
        self._log_rows: list | None = None

    def _log(self) -> list:
        """Applied versions (one small row each), read once and kept until the next apply."""
        if self._log_rows is None:
            log = read_stored(self.spark, f"{self.path}/_log", LOG_SCHEMA)
            self._log_rows = log.collect() if log is not None else []
        return self._log_rows

    def version(self) -> int:
        return max((r.version for r in self._log()), default=0)

    def _data(self) -> DataFrame | None:
        """Stored rows; None as long as no version held any."""
        return read_stored(self.spark, f"{self.path}/data") if self.version() else None

    def winners(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The latest row of every key, or of the keys in some buckets."""
        data = self._data()
        if data is not None and buckets is not None:
            data = data.where(F.col("bucket").isin(buckets))
        return None if data is None else data.drop("bucket")

    def current(self) -> DataFrame:
        """The clean table of the latest version (empty before the first load)."""
        w = self.winners()
        if w is None:
            w = self.spark.createDataFrame([], self._raw_schema())
        return self.clean(w)

    def _raw_schema(self) -> str:
        return ", ".join([f"`{f}` string" for f in self.fields] + [f"`{LOADED_AT}` timestamp"])

    def key(self) -> Column:
        return F.trim(F.col(self.key_field))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key()), F.lit(self.buckets)).cast("int")

    def buckets_of(self, keys: DataFrame, name: str) -> list[int]:
        """Buckets that hold the trimmed keys in column ``name``: at most as many as there are."""
        return [r[0] for r in keys.select(F.pmod(F.xxhash64(name), F.lit(self.buckets)).cast("int")).distinct().collect()]

    def apply(self, rows: DataFrame, version: int | None = None) -> bool:
        """Merge ``rows`` (raw fields and loaded_at) as the given (or next) version.

        Returns False, doing nothing, when that version was already applied.
        """
        current = self.version()
        target = current + 1 if version is None else version
        if target <= current:
            return False
        batch = (rows.select(*self.fields, LOADED_AT).where(~is_blank(F.col(self.key_field)))
                 .withColumn("bucket", self.bucket()))
        touched = [r[0] for r in batch.select("bucket").distinct().collect()]  # at most `buckets` values
        order = [LOADED_AT, *self.fields]
        if touched:
            data = self._data()
            merged = batch if data is None else data.where(F.col("bucket").isin(touched)).unionByName(batch)
            latest = latest_per_key(merged, self.key(), "_key", order).drop("_key")
            staging = f"{self.path}/staging/v={target}"
            latest.write.mode("overwrite").parquet(staging)
            # rebalance: a small bucket is one file, a large one is written by several tasks
            (self.spark.read.parquet(staging).hint("rebalance", "bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{self.path}/data"))
        self.spark.createDataFrame([(target,)], LOG_SCHEMA).write.mode("append").parquet(f"{self.path}/_log")
        self._log_rows = None
        return True


def merge_loads(store: LatestRowStore, raw: DataFrame) -> DataFrame:
    """Apply every load of ``raw`` that the store doesn't have as it is now, and write the
    clean table of the result (``<store>/clean``); returns that stored table.

    All such loads are merged at once: the latest row of a key wins in whatever order
    loads are applied. Loads are logged after their rows are stored, so a run that stops
    in between only repeats itself.
    """
    spark, clean_path = store.spark, f"{store.path}/clean"
    raw = raw.select(*store.fields, LOADED_AT)
    loads = raw.groupBy(LOADED_AT).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*store.fields).cast("decimal(38,0)")).alias("digest"))
    applied = read_stored(spark, f"{store.path}/_loads", LOADS_SCHEMA)
    if applied is not None:
        same = [F.col(f"l.{c}").eqNullSafe(F.col(f"a.{c}")) for c in (LOADED_AT, "rows", "digest")]
        loads = loads.alias("l").join(applied.alias("a"), same, "left_anti")
    pending_path = f"{store.path}/_pending"
    loads.write.mode("overwrite").parquet(pending_path)
    pending = spark.read.schema(LOADS_SCHEMA).parquet(pending_path)
    changed = not pending.isEmpty()
    if changed:
        times = pending.select(F.col(LOADED_AT).alias("_time"))
        store.apply(raw.join(times, F.col(LOADED_AT).eqNullSafe(F.col("_time")), "left_semi"))
        pending.write.mode("append").parquet(f"{store.path}/_loads")
    if changed or read_stored(spark, clean_path) is None:
        store.current().write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(clean_path)


def orders_store(spark: SparkSession, path: str) -> LatestRowStore:
    """The stored clean order table: latest order row per trimmed order_id."""
    return LatestRowStore(spark, path, "order_id", ORDER_FIELDS, sales.clean_orders)


def order_lines_store(spark: SparkSession, path: str) -> LatestRowStore:
    """The stored clean order-line table: latest line row per trimmed order_item_id."""
    return LatestRowStore(spark, path, "order_item_id", ITEM_FIELDS, sales.clean_order_items)
