"""How orders move from status to status over successive loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import half_up_ratio
from ..operators.cleaning import require_keys
from ..sources.tables import LOADED_AT, ORDER_FIELDS
from .sales import typed_orders


def order_status_flow(raw: DataFrame) -> DataFrame:
    """Per pair of statuses that follow each other: changes, orders with such a change, their
    share of the orders that ever had the first status, and the median days spent in it.

    An order has one status per load, whatever its date: that of the row that wins the load.
    Rows are reduced to these before they are ordered, so an order has at most a row per load.
    """
    latest = (require_keys(raw, ["order_id"]).groupBy(F.trim("order_id").alias("_key"), LOADED_AT)
              .agg(F.max(F.struct(*ORDER_FIELDS)).alias("_row")).select("_key", LOADED_AT, "_row.*"))
    states = typed_orders(latest, keep=(LOADED_AT,)).select("order_id", LOADED_AT, "status").checkpoint()
    by_time = Window.partitionBy("order_id").orderBy(LOADED_AT)
    begun = states.withColumn("_before", F.lag("status").over(by_time)).where("_before is null or _before != status")
    waited = F.col(LOADED_AT) - F.lag(LOADED_AT).over(by_time)
    days = waited.cast("interval second").cast("decimal(18,6)").cast("double") / 86_400
    changes = begun.withColumn("days", days).where("_before is not null").select(
        "order_id", F.col("_before").alias("from_status"), F.col("status").alias("to_status"), "days")
    pair = ["from_status", "to_status"]
    orders = changes.select("order_id", *pair).distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("orders"))
    ever = states.select("order_id", F.col("status").alias("from_status")).distinct().groupBy("from_status").agg(F.count(F.lit(1)).alias("_ever"))
    return (changes.groupBy(*pair).agg(F.count(F.lit(1)).alias("changes"), F.median("days").alias("median_days"))
            .join(orders, pair).join(ever, "from_status")
            .select(*pair, "changes", "orders", half_up_ratio(F.col("orders"), F.col("_ever"), 2, times=100, precision=5).alias("orders_pct"), "median_days"))
