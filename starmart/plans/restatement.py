"""Monthly revenue as it was known at the end of each past month.

Rebuilding the warehouse once per month would read everything as often as there are
months. Instead each order and order line gets one version per month in which a load
changed it, valid until the month of its next version. A line's revenue holds while both
its version and its order's version hold; so it is added in the later of their first
months and taken back when one of them ends. A running total of these changes over the
months of loading gives every past report in one pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..functions.text import is_blank
from ..operators.cleaning import keep_positive, require_keys
from ..sources.tables import ITEM_FIELDS, LOADED_AT, ORDER_FIELDS
from .sales import TOTAL, line_revenue, typed_order_items, typed_orders, valid_sales


def _month(time: Column) -> Column:
    return F.trunc(time, "month")


def monthly_versions(raw: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """For each trimmed ``key`` and month that loaded it, the row that won by then, with the
    months in which it is known: from ``since`` until before ``until`` (NULL: to this day).

    Rows are reduced to one per key and month before they are ordered.
    """
    latest = (require_keys(raw, [key]).groupBy(F.trim(key).alias("_key"), _month(F.col(LOADED_AT)).alias("since"))
              .agg(F.max(F.struct(LOADED_AT, *fields)).alias("_row")))
    following = F.lead("since").over(Window.partitionBy("_key").orderBy("since"))
    return latest.select("_key", "since", following.alias("until"), "_row.*")


def revenue_changes(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Per sales month and month of loading: by how much loads changed the net revenue of
    valid sales, the lines that it sums (``amounts``) and all valid lines (``lines``)."""
    months = ("since", "until")
    orders = typed_orders(monthly_versions(raw_orders, "order_id", ORDER_FIELDS), keep=months)
    orders = valid_sales(orders.where(F.col("order_date").isNotNull())).select(
        "order_id", year_month(F.col("order_date")).alias("sales_month"), "discount_pct",
        F.struct(*months).alias("o"))
    lines = monthly_versions(raw_items, "order_item_id", ITEM_FIELDS).where(~is_blank(F.col("order_id")))
    lines = keep_positive(typed_order_items(lines, keep=months), "quantity").select(
        "order_id", "quantity", "unit_price", F.struct(*months).alias("i"))
    net = line_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))[2]
    both = (lines.join(orders, "order_id")
            .select("sales_month", net.alias("net"), F.greatest("o.since", "i.since").alias("since"),
                    F.least("o.until", "i.until").alias("until"))
            .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))
    steps = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")),
                    F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    return (both.select("sales_month", "net", F.explode(steps).alias("step")).where("step.month is not null")
            .groupBy("sales_month", F.col("step.month").alias("month")).agg(
                F.sum(F.col("net") * F.col("step.sign")).alias("net"),
                F.sum(F.when(F.col("net").isNotNull(), F.col("step.sign"))).alias("amounts"),
                F.sum("step.sign").alias("lines")))


def revenue_restatement(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Net revenue per sales month as reported at the end of each month of loading, and how
    much that restated the report of the month before. Months without loads repeat it."""
    loads = (raw_orders.select(LOADED_AT).unionByName(raw_items.select(LOADED_AT))
             .agg(_month(F.min(LOADED_AT)).alias("first"), _month(F.max(LOADED_AT)).alias("last")))
    as_of = loads.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    # From here on there is one row per pair of months.
    changes = revenue_changes(raw_orders, raw_items).checkpoint()
    grid = changes.select("sales_month").distinct().crossJoin(as_of)
    by_month = Window.partitionBy("sales_month").orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = grid.join(changes, ["sales_month", "month"], "left").select(
        "sales_month", "month", *[F.coalesce(F.sum(c).over(running), F.lit(0)).alias(c) for c in ("net", "amounts", "lines")])
    revenue = F.when(F.col("lines") > 0, F.when(F.col("amounts") > 0, F.col("net")))
    reported = known.withColumn("revenue", revenue.cast(TOTAL)).withColumn(
        "before", F.coalesce(F.lag("revenue").over(by_month), F.lit(0)))
    return reported.where("lines > 0").select(
        F.date_format("month", "yyyy-MM").alias("as_of_month"), "sales_month",
        F.col("revenue").alias("monthly_net_revenue"), (F.col("revenue") - F.col("before")).cast(TOTAL).alias("restated_by"))
