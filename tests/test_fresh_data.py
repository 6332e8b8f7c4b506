"""The warehouse follows its input, and odd amounts and products don't spoil reports."""

import pytest

from compare import canonical
from rows import ITEM_SCHEMA, ORDER_SCHEMA, item, order
from starmart.functions import parsing
from starmart.plans import sales
from starmart.plans.warehouse import sales_warehouse
from pyspark.sql import functions as F


def test_layers_are_rebuilt_when_raw_tables_grow(spark, scratch):
    spark.createDataFrame([order("1")], ORDER_SCHEMA).write.parquet(f"{scratch}/raw_orders.parquet")
    spark.createDataFrame([item("a", "1", qty="2"), item("b", "2", qty="3")], ITEM_SCHEMA).write.parquet(f"{scratch}/raw_order_items.parquet")
    before = sales_warehouse(spark, scratch).clean_orders()
    assert before.count() == 1
    assert [str(r.monthly_net_revenue) for r in sales.monthly_revenue(sales_warehouse(spark, scratch).fact_sales()).collect()] == ["20.00"]
    spark.createDataFrame([order("2")], ORDER_SCHEMA).write.mode("append").parquet(f"{scratch}/raw_orders.parquet")
    assert sales_warehouse(spark, scratch).clean_orders().count() == 2
    assert [str(r.monthly_net_revenue) for r in sales.monthly_revenue(sales_warehouse(spark, scratch).fact_sales()).collect()] == ["50.00"]
    assert before.count() == 1  # an open reader keeps its table


@pytest.mark.parametrize("end", ["\r", "\n"])
def test_numbers_with_a_line_break_are_junk(spark, end):
    row = spark.createDataFrame([("5" + end, "2024-01-05" + end)], "n string, d string").select(
        parsing.parse_percent(F.col("n")), parsing.parse_decimal(F.col("n"), 10, 2), parsing.parse_whole(F.col("n")), parsing.parse_ymd_date(F.col("d"))).first()
    assert str(row[0]) == "0.00" and row[1] is None and row[2] is None and row[3] is None


def _fact(spark, items, orders):
    return sales.fact_sales(sales.clean_order_items(spark.createDataFrame(items, ITEM_SCHEMA)), sales.clean_orders(spark.createDataFrame(orders, ORDER_SCHEMA)))


def test_lines_without_a_product_take_no_rank(spark):
    items = [item(f"n{k}", "1", product=None, qty="90") for k in range(3)] + [item(f"p{k}", "1", product=f"p{k}", qty=str(9 - k)) for k in range(7)]
    products = sales.dim_products(sales.clean_order_items(spark.createDataFrame(items, ITEM_SCHEMA)), sales.clean_orders(spark.createDataFrame([order("1")], ORDER_SCHEMA)))
    top = sales.top_products(_fact(spark, items, [order("1")]), products.where("product_id is not null"))
    assert sorted((r.sales_rank, r.product_id, r.total_units_sold) for r in top.collect()) == [(1, "p0", 9), (2, "p1", 8), (3, "p2", 7), (4, "p3", 6), (5, "p4", 5)]


def test_an_oversized_line_leaves_other_revenue_intact(spark):
    fact = _fact(spark, [item("a", "1", qty="999999999", price="100.00"), item("b", "1", qty="2")], [order("1")])
    assert [r.order_item_id for r in sales.oversized_lines(fact).collect()] == ["a"]
    assert canonical(sales.monthly_revenue(fact).select(F.col("monthly_net_revenue").cast("string")).collect()) == [("20.00",)]
