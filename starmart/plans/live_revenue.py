"""Valid monthly net revenue maintained incrementally from order and line loads.

Per batch the work follows the batch, not the stored history:

1. The orders the batch can affect -- orders named by its order rows, by its
   line rows, and by the previous winners of its line keys (a line may move to
   another order) -- are found, and their current contributions to the monthly
   totals are recorded, before anything changes.
2. The batch is merged into the latest-order and latest-line stores
   (``plans.merge``), and its (order, line) pairs into an index of lines by
   order, all bucketed by key hash; only touched buckets are rewritten.
3. The contributions of the affected orders are recomputed from the current
   stores (index pairs are checked against the line store, so stale pairs are
   ignored) and replace the old ones in the per-order contribution table.
4. The monthly table is the previous version plus (new - old) contributions.

Every step is a function of durable state plus the batch, and the record of
step 1 is written first, so replaying a batch after a stop gives the same
result; a batch is done when its monthly version is logged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions import labels
from ..functions.calendar import year_month
from ..functions.text import is_blank
from . import sales
from .merge import LatestRowStore, order_lines_store, orders_store, read_stored

TOTAL = DecimalType(18, 2)


CONTRIBUTION = "order_id string, sales_month string, net decimal(18,2), n long"


class MonthlyRevenueState:
    """Stores, line index, per-order contributions and monthly versions under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.orders: LatestRowStore = orders_store(spark, f"{self.base}/orders")
        self.lines: LatestRowStore = order_lines_store(spark, f"{self.base}/lines")
        self.buckets = self.orders.buckets

    # ------------------------------------------------------------ helpers

    def _order_bucket(self, col: str = "order_id"):
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, keys: DataFrame, col: str = "order_id") -> list[int]:
        return [r[0] for r in keys.select(self._order_bucket(col).alias("b")).distinct().collect()]

    def _subset(self, path: str, bucket_col: str, buckets: list[int]) -> DataFrame | None:
        data = read_stored(self.spark, path)
        return None if data is None or not buckets else data.where(F.col(bucket_col).isin(buckets))

    def _replace_buckets(self, path: str, rows: DataFrame, bucket_col: str, version: int, name: str) -> None:
        staging = f"{self.base}/staging/{name}/v={version}"
        rows.write.mode("overwrite").parquet(staging)
        (self.spark.read.parquet(staging).hint("rebalance", bucket_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(bucket_col).parquet(path))

    def done_through(self) -> int:
        log = read_stored(self.spark, f"{self.base}/monthly_log")
        return 0 if log is None else (log.agg(F.max("version")).first()[0] or 0)

    def _contributions(self, affected: DataFrame, buckets: list[int]) -> DataFrame:
        """Per affected order: month, valid net revenue and valid line count, from current state.

        An order without valid lines has a row without a month, which replaces what it gave before."""
        pairs = self._subset(f"{self.base}/line_index", "obucket", buckets)
        winners = self.orders.winners(buckets)  # orders lie in the same buckets as their contributions
        found = self.spark.createDataFrame([], CONTRIBUTION)
        if pairs is not None and winners is not None:
            pairs = pairs.join(affected, "order_id", "left_semi")
            line_winners = self.lines.winners(self.lines.buckets_of(pairs, "order_item_id"))
            if line_winners is not None:
                current_lines = (line_winners.withColumn("_item", F.trim("order_item_id"))
                                 .join(pairs.select(F.col("order_item_id").alias("_item")), "_item", "left_semi"))
                lines = sales.clean_order_items(current_lines.drop("_item"))
                orders = sales.clean_orders(winners.join(affected.select(F.col("order_id").alias("_o")),
                                                         F.trim("order_id") == F.col("_o"), "left_semi"))
                fact = sales.fact_sales(lines, orders).where(~F.col("status").isin(list(labels.INVALID_STATUSES)))
                found = fact.groupBy("order_id", year_month(F.col("order_date")).alias("sales_month")).agg(
                    F.sum("net_revenue").cast(TOTAL).alias("net"), F.count(F.lit(1)).alias("n"))
        return affected.join(found, "order_id", "left").select(
            "order_id", "sales_month", F.coalesce("net", F.lit(0)).cast(TOTAL).alias("net"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))

    # ------------------------------------------------------------ one batch

    def apply(self, order_rows: DataFrame, line_rows: DataFrame, version: int) -> None:
        done = self.done_through()
        if version <= done:
            return
        record = f"{self.base}/affected/v={version}"
        if read_stored(self.spark, f"{record}/orders") is None:
            o_keys = order_rows.where(~is_blank(F.col("order_id"))).select(F.trim("order_id").alias("order_id"))
            l_orders = line_rows.where(~is_blank(F.col("order_id"))).select(F.trim("order_id").alias("order_id"))
            items = line_rows.where(~is_blank(F.col("order_item_id"))).select(
                F.trim("order_item_id").alias("_item")).distinct()
            prev = self.lines.winners(self.lines.buckets_of(items, "_item"))
            moved = (prev.withColumn("_item", F.trim("order_item_id")).join(items, "_item", "left_semi")
                     .where(~is_blank(F.col("order_id"))).select(F.trim("order_id").alias("order_id"))
                     if prev is not None else None)
            affected = o_keys.unionByName(l_orders)
            affected = (affected.unionByName(moved) if moved is not None else affected).distinct()
            affected.write.mode("overwrite").parquet(f"{record}/orders")
            affected = self.spark.read.parquet(f"{record}/orders")
            old = self._subset(f"{self.base}/contrib", "obucket", self._buckets_of(affected)) if done else None
            old = (old.join(affected, "order_id", "left_semi").drop("obucket") if old is not None else
                   self.spark.createDataFrame([], CONTRIBUTION))
            old.write.mode("overwrite").parquet(f"{record}/old")
        affected = self.spark.read.parquet(f"{record}/orders")
        old = self.spark.read.parquet(f"{record}/old")

        self.orders.apply(order_rows, version)
        self.lines.apply(line_rows, version)

        pairs = (line_rows.where(~is_blank(F.col("order_id")) & ~is_blank(F.col("order_item_id")))
                 .select(F.trim("order_id").alias("order_id"), F.trim("order_item_id").alias("order_item_id"))
                 .distinct().withColumn("obucket", self._order_bucket()))
        touched = [r[0] for r in pairs.select("obucket").distinct().collect()]
        if touched:
            existing = self._subset(f"{self.base}/line_index", "obucket", touched)
            merged = pairs if existing is None else existing.unionByName(pairs).distinct()
            self._replace_buckets(f"{self.base}/line_index", merged, "obucket", version, "line_index")

        buckets = self._buckets_of(affected)
        self._contributions(affected, buckets).write.mode("overwrite").parquet(f"{record}/new")
        new = self.spark.read.schema(CONTRIBUTION).parquet(f"{record}/new")
        if buckets:
            kept = self._subset(f"{self.base}/contrib", "obucket", buckets)
            kept = kept.join(affected, "order_id", "left_anti") if kept is not None else None
            fresh = new.withColumn("obucket", self._order_bucket())
            rows = fresh if kept is None else kept.unionByName(fresh)
            self._replace_buckets(f"{self.base}/contrib", rows, "obucket", version, "contrib")

        delta = (new.select("sales_month", "net", "n")
                 .unionByName(old.select("sales_month", (-F.col("net")).alias("net"), (-F.col("n")).alias("n")))
                 .where(F.col("sales_month").isNotNull()))
        previous = read_stored(self.spark, f"{self.base}/monthly/v={done}") if done else None
        base = previous.select("sales_month", "net", "n") if previous is not None else None
        combined = delta if base is None else base.unionByName(delta)
        monthly = combined.groupBy("sales_month").agg(F.sum("net").cast(TOTAL).alias("net"),
                                                      F.sum("n").alias("n"))
        monthly.write.mode("overwrite").parquet(f"{self.base}/monthly/v={version}")
        self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(
            f"{self.base}/monthly_log")

    def monthly_revenue(self) -> DataFrame:
        """The current monthly table: months that have valid lines."""
        v = self.done_through()
        if not v:
            return self.spark.createDataFrame([], "sales_month string, monthly_net_revenue decimal(18,2)")
        return (self.spark.read.parquet(f"{self.base}/monthly/v={v}").where(F.col("n") > 0)
                .select("sales_month", F.col("net").cast(TOTAL).alias("monthly_net_revenue")))
