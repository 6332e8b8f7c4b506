"""Retail sales: raw orders and order lines to a star schema, views and KPIs.

All functions are lazy DataFrame transformations; ``plans.warehouse`` decides
what is written and when. Money is exact decimal arithmetic throughout; every
rounding is half up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions import labels
from ..functions.bands import is_valid_sale
from ..functions.calendar import date_key, english_month_name, english_weekday_name, year_month
from ..functions.numeric import cents, half_up_ratio, money_ratio
from ..functions.parsing import parse_decimal, parse_percent, parse_whole, parse_ymd_date
from ..functions.text import fill_blank, impute_email, lower_trim, sentence_case, upper_trim
from ..operators.cleaning import keep_positive, require_keys
from ..operators.dedup import latest_per_key
from ..operators.ranking import dense_rank_top, dense_rank_top_per_group, running_growth
from ..sources.tables import ITEM_FIELDS, LOADED_AT, ORDER_FIELDS

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(18, 2)


def valid_sales(df: DataFrame) -> DataFrame:
    """Rows whose status counts as a sale."""
    return df.where(~F.col("status").isin(list(labels.INVALID_STATUSES)))


# ---------------------------------------------------------------- cleaning

def clean_orders(stg: DataFrame) -> DataFrame:
    """One typed, standardised row per trimmed order_id, latest load winning.

    Deduplication comes first: if the winning copy of an order has no valid
    order_date the order is dropped, even when an older copy had one.
    """
    latest = latest_per_key(require_keys(stg, ["order_id"]), F.trim("order_id"), "_key", [LOADED_AT, *ORDER_FIELDS])
    return typed_orders(latest).where(F.col("order_date").isNotNull())


def typed_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw order rows standardised and typed, each under its key ``_key``; ``order_date``
    is NULL where it is not a real date. Columns in ``keep`` come first."""
    c = F.col
    return raw.select(
        *keep,
        c("_key").alias("order_id"),
        F.trim("customer_id").alias("customer_id"),
        sentence_case(c("first_name")).alias("first_name"),
        sentence_case(c("last_name")).alias("last_name"),
        impute_email(c("email"), c("customer_id")).alias("email"),
        sentence_case(c("city")).alias("city"),
        upper_trim(c("country")).alias("country"),
        parse_ymd_date(c("signup_date")).alias("signup_date"),
        fill_blank(c("segment"), labels.BLANK_SEGMENT).alias("segment"),
        parse_ymd_date(c("order_date")).alias("order_date"),
        F.coalesce(F.nullif(lower_trim(c("status")), F.lit("")), F.lit(labels.BLANK_STATUS)).alias("status"),
        parse_percent(c("discount_pct")).alias("discount_pct"),
    )


def clean_order_items(stg: DataFrame) -> DataFrame:
    """One typed row per trimmed order_item_id, latest load winning.

    Lines whose winning copy has a blank order_id, or whose quantity is not a
    positive whole number, are dropped. Bad prices become 0.00 and the line is
    kept. Lines of unknown orders stay until the fact join.
    """
    latest = latest_per_key(require_keys(stg, ["order_item_id"]), F.trim("order_item_id"), "_key",
                            [LOADED_AT, *ITEM_FIELDS])
    return keep_positive(typed_order_items(require_keys(latest, ["order_id"])), "quantity")


def typed_order_items(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw order lines standardised and typed, each under its key ``_key``; a quantity
    that is not a whole number is 0. Columns in ``keep`` come first."""
    c = F.col
    return raw.select(
        *keep,
        c("_key").alias("order_item_id"),
        F.trim("order_id").alias("order_id"),
        F.trim("product_id").alias("product_id"),
        F.trim("product_name").alias("product_name"),
        fill_blank(c("category"), labels.BLANK_CATEGORY).alias("category"),
        parse_whole(c("quantity"), signed=True, default=0).alias("quantity"),
        parse_decimal(c("unit_price"), 10, 2, default="0.00").alias("unit_price"),
    )


# ---------------------------------------------------------------- dimensions

CUSTOMER_ATTRS = ("first_name", "last_name", "email", "city", "country", "signup_date", "segment")


def dim_customers(orders: DataFrame) -> DataFrame:
    """One row per customer with the attributes of the latest order (any status);
    ties on order_date go to the greatest order_id as text. The key is never
    NULL: orders without a customer id add no row."""
    latest = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.struct("order_date", "order_id", *CUSTOMER_ATTRS)).alias("_w"))
    return latest.select("customer_id", *[F.col(f"_w.{a}").alias(a) for a in CUSTOMER_ATTRS])


def dim_products(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per product sold on a known order: name, category and price from
    the line of its latest order (ties: greatest order_id, then order_item_id).
    The key is never NULL: lines without a product id add no row."""
    lines = items.where(F.col("product_id").isNotNull()).join(orders.select("order_id", "order_date"), "order_id", "inner")
    latest = lines.groupBy("product_id").agg(
        F.max(F.struct("order_date", "order_id", "order_item_id", "product_name", "category",
                       "unit_price")).alias("_w"))
    return latest.select("product_id", F.col("_w.product_name").alias("product_name"),
                         F.col("_w.category").alias("category"), F.col("_w.unit_price").alias("unit_price"))


def dim_date(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, without gaps."""
    span = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).where(
        F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_id"), d.alias("full_date"), F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        english_month_name(d).alias("month_name"), F.dayofmonth(d).alias("day"),
        english_weekday_name(d).alias("day_of_week_name"))


# ---------------------------------------------------------------- fact

def line_revenue(quantity, unit_price, discount_pct):
    """(gross, discount, net), each computed exactly and rounded half up to 2 places.

    net is gross minus the unrounded discount, so gross - discount may differ
    from net by 0.01. An amount too large for its column is NULL, so it counts in
    no sum; ``oversized_lines`` lists such lines.
    """
    gross = quantity.cast(DecimalType(10, 0)) * unit_price
    discount = gross * discount_pct * F.lit(0.01).cast(DecimalType(2, 2))
    net = gross - discount
    return (F.round(gross, 2).try_cast(MONEY), F.round(discount, 2).try_cast(MONEY), F.round(net, 2).try_cast(MONEY))


def fact_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order-line fact: lines joined to their orders (orphans and empty orders drop out)."""
    joined = items.join(orders.select("order_id", "customer_id", "order_date", "discount_pct", "status"),
                        "order_id", "inner")
    gross, discount, net = line_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    return joined.select(
        "order_item_id", "order_id", "customer_id", "product_id", "order_date",
        date_key(F.col("order_date")).alias("date_id"), "quantity", "unit_price", "discount_pct",
        gross.alias("gross_revenue"), discount.alias("discount_amount"), net.alias("net_revenue"),
        "status")


def oversized_lines(fact: DataFrame) -> DataFrame:
    """Fact lines without a revenue because an amount exceeds the money columns."""
    return fact.where(F.col("gross_revenue").isNull() | F.col("discount_amount").isNull() | F.col("net_revenue").isNull())


# ---------------------------------------------------------------- views

def sales_analysis(fact: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Line-level view: fact joined to customer, product and calendar, plus is_valid_sale.

    Descriptive attributes are the dimensions' latest values; price is the line's.
    """
    f = fact.alias("f")
    joined = (f.join(customers.alias("c"), F.col("f.customer_id") == F.col("c.customer_id"), "inner")
              .join(products.alias("p"), F.col("f.product_id") == F.col("p.product_id"), "inner")
              .join(calendar.alias("d"), F.col("f.date_id") == F.col("d.date_id"), "inner"))
    return joined.select(
        "f.order_item_id", "f.order_id", "f.order_date", "d.year", "d.quarter", "d.month", "d.month_name",
        "d.day_of_week_name", "f.customer_id", "c.first_name", "c.last_name", "c.email", "c.city",
        "c.country", "c.segment", "f.product_id", "p.product_name", "p.category", "f.quantity",
        "f.unit_price", "f.discount_pct", "f.gross_revenue", "f.discount_amount", "f.net_revenue",
        "f.status", is_valid_sale(F.col("f.status")).alias("is_valid_sale"))


def customer_kpis(customers: DataFrame, orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer: activity over all clean orders and value over valid fact lines.

    Both sides are aggregated per customer before the join.
    """
    activity = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),  # clean orders are unique per order_id
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    per_order = valid_sales(fact).groupBy("customer_id", "order_id").agg(F.sum("net_revenue").alias("_net"))
    value = per_order.groupBy("customer_id").agg(
        F.sum("_net").alias("_ltv"), F.count(F.lit(1)).alias("_valid_orders"))
    joined = (customers.select("customer_id", "first_name", "last_name", "segment", "country")
              .join(activity, "customer_id", "left").join(value, "customer_id", "left"))
    days = F.datediff("last_order_date", "first_order_date")
    ltv = F.coalesce(F.col("_ltv"), F.lit(0)).try_cast(MONEY)
    return joined.select(
        "customer_id", "first_name", "last_name", "segment", "country",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        "first_order_date", "last_order_date", days.cast("int").alias("customer_lifespan_days"),
        ltv.alias("lifetime_value"),
        money_ratio(F.col("_ltv"), F.col("_valid_orders"), 2, precision=12).alias("avg_order_value"),
        half_up_ratio(F.col("total_orders") * 30, days, 2, precision=12).alias("purchase_frequency_monthly"))


# ---------------------------------------------------------------- KPIs over the fact

def revenue_summary(fact: DataFrame) -> DataFrame:
    valid_net = F.when(~F.col("status").isin(list(labels.INVALID_STATUSES)), F.col("net_revenue"))
    zero = F.lit(0).cast(TOTAL)
    return fact.agg(
        F.coalesce(F.sum("gross_revenue").cast(TOTAL), zero).alias("total_gross_revenue"),
        F.coalesce(F.sum("discount_amount").cast(TOTAL), zero).alias("total_discount_amount"),
        F.coalesce(F.sum("net_revenue").cast(TOTAL), zero).alias("total_net_revenue"),
        F.coalesce(F.sum(valid_net).cast(TOTAL), zero).alias("net_revenue_valid_orders"))


def average_order_value(fact: DataFrame) -> DataFrame:
    """Mean of per-order net revenue over valid orders with lines (sum / count, exact)."""
    per_order = valid_sales(fact).groupBy("order_id").agg(F.sum("net_revenue").alias("_net"))
    return per_order.agg(
        money_ratio(F.sum("_net"), F.count(F.lit(1)), 2, precision=18).alias("average_order_value"))


def sales_volume(fact: DataFrame) -> DataFrame:
    v = valid_sales(fact)
    orders = v.select("order_id").distinct().agg(F.count("order_id").alias("total_orders"))
    products = v.select("product_id").distinct().agg(F.count("product_id").alias("total_distinct_products_sold"))
    units = v.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_units_sold"))
    return orders.crossJoin(units).crossJoin(products).select(
        "total_orders", "total_units_sold", "total_distinct_products_sold")


def cancellation_rate(fact: DataFrame) -> DataFrame:
    orders = fact.select("order_id", "status").distinct()
    bad = F.when(F.col("status").isin(list(labels.INVALID_STATUSES)), 1).otherwise(0)
    agg = orders.agg(F.count(F.lit(1)).alias("total_orders"),
                     F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("cancelled_or_returned_orders"))
    return agg.select("total_orders", "cancelled_or_returned_orders",
                      half_up_ratio(F.col("cancelled_or_returned_orders"), F.col("total_orders"), 2,
                                    times=100, precision=5).alias("cancellation_rate_pct"))


def _product_totals(fact: DataFrame) -> DataFrame:
    return valid_sales(fact).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.sum("net_revenue").cast(TOTAL).alias("total_net_revenue"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Products in the top ``n`` distinct valid-unit totals (dense rank, ties kept).

    Lines without a known product take no rank."""
    totals = _product_totals(fact).join(products.select("product_id", "product_name", "category"), "product_id", "inner")
    return dense_rank_top(totals, "total_units_sold", "sales_rank", n).select(
        "sales_rank", "product_id", "product_name", "category", "total_units_sold", "total_net_revenue")


def top_products_by_category(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    totals = _product_totals(fact).join(products.select("product_id", "product_name", "category"),
                                        "product_id", "inner")
    ranked = dense_rank_top_per_group(totals, ["category"], "total_units_sold", "sales_rank", n)
    return ranked.select("category", "sales_rank", "product_id", "product_name", "total_units_sold",
                         "total_net_revenue")


def monthly_revenue(fact: DataFrame) -> DataFrame:
    return (valid_sales(fact).groupBy(year_month(F.col("order_date")).alias("sales_month"))
            .agg(F.sum("net_revenue").cast(TOTAL).alias("monthly_net_revenue")))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Orders, units and net revenue of valid sales per month."""
    per_order = valid_sales(fact).groupBy(year_month(F.col("order_date")).alias("sales_month"), "order_id").agg(
        F.sum("quantity").alias("_units"), F.sum("net_revenue").alias("_net"))
    return per_order.groupBy("sales_month").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("_units").cast("long").alias("total_units_sold"),
        F.sum("_net").cast(TOTAL).alias("monthly_net_revenue"))


def running_total_revenue(fact: DataFrame) -> DataFrame:
    """Monthly valid revenue with its running total (months are few: a plain window)."""
    return monthly_growth(fact).select("sales_month", "monthly_net_revenue", "cumulative_net_revenue")


def monthly_growth(fact: DataFrame) -> DataFrame:
    return running_growth(monthly_revenue(fact), "sales_month", "monthly_net_revenue")


def monthly_growth_by_category(view: DataFrame) -> DataFrame:
    monthly = (view.where(F.col("is_valid_sale") == 1)
               .groupBy("category", year_month(F.col("order_date")).alias("sales_month"))
               .agg(F.sum("net_revenue").cast(TOTAL).alias("monthly_net_revenue")))
    return running_growth(monthly, "sales_month", "monthly_net_revenue", group=["category"]).select(
        "category", "sales_month", "monthly_net_revenue", "cumulative_net_revenue",
        "previous_month_revenue", "mom_growth_pct")


def status_mix_by_month(fact: DataFrame) -> DataFrame:
    """Orders and net revenue per (month, status), with the month's cancellation share.

    Status belongs to the order, so each order falls in exactly one status
    group of its month and the month's figures are sums of the status rows.
    """
    month = year_month(F.col("order_date")).alias("sales_month")
    per_order = fact.groupBy(month, "order_id", "status").agg(F.sum("net_revenue").alias("_net"))
    per_status = per_order.groupBy("sales_month", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_net").cast(TOTAL).alias("net_revenue"))
    bad = F.when(F.col("status").isin(list(labels.INVALID_STATUSES)), F.col("orders")).otherwise(0)
    per_month = per_status.groupBy("sales_month").agg(
        F.sum(bad).alias("_bad"), F.sum("orders").alias("_all"))
    return per_status.join(per_month, "sales_month").select(
        "sales_month", "status", "orders", "net_revenue",
        half_up_ratio(F.col("_bad"), F.col("_all"), 2, times=100, precision=5).alias("month_cancellation_pct"))


# ---------------------------------------------------------------- retention and pricing

def repeat_purchase_by_cohort(orders: DataFrame, windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per month of a customer's first valid order: customers, and how many placed
    another valid order on a later day within each window of days.

    Both steps are per-customer aggregates (map-side partial); the second joins
    the valid orders with each customer's first date on the customer key.
    """
    valid = valid_sales(orders).where(F.col("customer_id").isNotNull()).select("customer_id", "order_date")
    first = valid.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    later = (valid.join(first, "customer_id").where(F.col("order_date") > F.col("first_order_date"))
             .groupBy("customer_id").agg(F.min("order_date").alias("next_order_date")))
    gap = F.datediff("next_order_date", "first_order_date")
    per = first.join(later, "customer_id", "left").withColumn("_gap", gap)
    counts = [F.count(F.when(F.col("_gap") <= w, F.lit(1))).cast("long").alias(f"repeat_{w}d") for w in windows]
    out = per.groupBy(year_month(F.col("first_order_date")).alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("long").alias("customers"), *counts)
    last = windows[-1]
    return out.withColumn(f"repeat_{last}d_pct",
                          half_up_ratio(F.col(f"repeat_{last}d"), F.col("customers"), 2, times=100, precision=5))


def product_price_drift(fact: DataFrame) -> DataFrame:
    """Per product: unit price on its first and on its latest order line (by
    order date, then order id and line id), the change and the change in
    percent of the first price (half up to 2 places, NULL when it was 0)."""
    line = F.struct("order_date", "order_id", "order_item_id", "unit_price")
    per = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), F.min(line).alias("_first"), F.max(line).alias("_last"))
    first, last = F.col("_first.unit_price"), F.col("_last.unit_price")
    return per.select(
        "product_id", "lines", F.col("_first.order_date").alias("first_order_date"), first.alias("first_price"),
        F.col("_last.order_date").alias("latest_order_date"), last.alias("latest_price"),
        (last - first).cast("decimal(11,2)").alias("price_change"),
        half_up_ratio(cents(last - first), cents(first), 2, times=100, precision=12).alias("price_change_pct"))


def customer_segment_migration(orders: DataFrame) -> DataFrame:
    """Customers per (segment on their first order, segment on their latest order),
    over all clean orders. First: earliest order date, ties smallest order id;
    latest: as in the customer dimension. ``changed`` is 1 when they differ."""
    line = F.struct("order_date", "order_id", "segment")
    per = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min(line).alias("_first"), F.max(line).alias("_last"))
    pairs = per.groupBy(F.col("_first.segment").alias("first_segment"),
                        F.col("_last.segment").alias("latest_segment")).agg(
        F.count(F.lit(1)).cast("long").alias("customers"))
    return pairs.withColumn("changed", F.when(F.col("first_segment") == F.col("latest_segment"), 0).otherwise(1))
