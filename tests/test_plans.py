"""Physical plan shapes that keep the jobs scalable: partial aggregation before
shuffles, partial top-k per group, and no DISTINCT aggregates in slicer cubes."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import ORDER_SCHEMA, order
from starmart.operators.numbering import collapse_in_ranges
from starmart.plans import propensity, reports, sales
from starmart.plans.warehouse import sales_warehouse
from starmart.sources.store import export_csv, read_csv_text


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_reduces_before_the_shuffle(spark):
    raw = spark.createDataFrame([order(str(i % 3), loaded=1 + i % 5) for i in range(60)], ORDER_SCHEMA)
    plan = sales.clean_orders(raw)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert "Window" not in plan


def test_latest_rows_are_sorted_after_they_are_dealt_by_key(spark):
    raw = spark.createDataFrame([order(str(i % 3), loaded=1 + i % 5) for i in range(60)], ORDER_SCHEMA)
    plan = sales.clean_orders(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("partial_max") < plan.index("Sort [") < plan.index("Exchange")  # the plan begins with the last step


def test_sales_slicer_deals_lines_by_order_once(spark):
    view = spark.createDataFrame(
        [(str(i // 2), "Premium", "Peru", "Toys" if i % 2 else "Books", 2024, "completed", 1, Decimal("2.50")) for i in range(40)],
        "order_id string, segment string, country string, category string, year int, status string, is_valid_sale int, net_revenue decimal(12,2)")
    cube = reports.sales_measures_by_slicer(view)
    total = next(r for r in cube.collect() if r.grouping_mask == 31)
    final = cube._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("+- Exchange hashpartitioning(order_id") == 1 and "ReusedExchange" in final
    assert (total.order_count, total.net_revenue) == (20, Decimal("100.00"))


def test_contacts_are_dealt_to_more_ranges_the_more_there_are(spark):
    rows = spark.range(1000).select("id", F.lit(1).alias("loaded"))
    assert collapse_in_ranges(rows, ["id"], "loaded", rows_per_range=100).rdd.getNumPartitions() == 10
    assert collapse_in_ranges(rows, ["id"], "loaded", rows_per_range=1000).rdd.getNumPartitions() == 4


def test_training_rows_are_dealt_by_number(spark):
    rows = spark.range(1000).withColumnRenamed("id", "contacto_id").coalesce(1)
    assert propensity.dealt(rows, 100).rdd.getNumPartitions() == 10
    assert propensity.dealt(rows, 1000).rdd.getNumPartitions() == 1


def test_exports_have_files_of_bounded_size(spark, scratch):
    rows = spark.range(100).coalesce(1).select(F.concat(F.lit("line\nbreak "), "id").alias("text"))
    export_csv(rows, f"{scratch}/csv", rows_per_file=30)
    back = read_csv_text(spark, f"{scratch}/csv", ["text"])
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in per_file) == [10, 30, 30, 30]
    assert back.distinct().count() == 100


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return sales_warehouse(spark, f"{data_root}/sf0.001")


def test_top_k_per_group_is_limited_before_the_shuffle(wh):
    plan = executed(sales.top_products_by_category(wh.fact_sales(), wh.dim_products()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_slicer_cube_has_no_distinct_aggregate(wh):
    plan = executed(reports.sales_measures_by_slicer(wh.sales_analysis()))
    assert "count(distinct" not in plan.lower()
    assert "Expand" in plan


def test_small_dimensions_are_broadcast_from_their_sizes(wh):
    plan = executed(sales.sales_analysis(wh.fact_sales(), wh.dim_customers(), wh.dim_products(), wh.dim_date()))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
