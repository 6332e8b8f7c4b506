"""Invariants over whole runs at sf0.01: totals agree across views, keys and
calendars are sound, tiles are balanced, reruns are identical, and no plan
leaves the JVM."""

import pytest
from pyspark.sql import functions as F

from jobs_by_name import job
from starmart.plans import pipeline


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.01"


def test_revenue_totals_agree(spark, d):
    valid_total = job("revenue_summary")(spark, d).first().net_revenue_valid_orders
    last = job("running_total_revenue")(spark, d).orderBy(F.col("sales_month").desc()).first()
    ltv = job("customer_kpis")(spark, d).agg(F.sum("lifetime_value")).first()[0]
    fact_valid = (job("fact_sales")(spark, d).join(job("dim_customers")(spark, d).select("customer_id"), "customer_id")
                  .where(~F.col("status").isin("cancelled", "returned", "cancelado", "devuelto"))
                  .agg(F.sum("net_revenue")).first()[0])
    assert last.cumulative_net_revenue == valid_total
    assert ltv == fact_valid
    trend = job("revenue_trend")(spark, d)
    totals = {r.level: r.total for r in trend.groupBy("level").agg(F.sum("net_revenue").alias("total")).collect()}
    assert len(set(totals.values())) == 1


def test_calendar_has_no_gaps(spark, d):
    cal = job("dim_date")(spark, d)
    lo, hi, n = cal.agg(F.min("full_date"), F.max("full_date"), F.count(F.lit(1))).first()
    assert n == (hi - lo).days + 1


def test_quartiles_balanced_and_complete(spark, d):
    view_rows = job("campaign_analysis_view")(spark, d).count()
    for name in ("conversion_by_euribor_quartile", "conversion_by_confidence_quartile"):
        sizes = [r.total_contactos for r in job(name)(spark, d).collect()]
        assert sum(sizes) == view_rows and max(sizes) - min(sizes) <= 1


def test_keys_sound_and_losses_reported(spark, d):
    assert all(r.null_keys == 0 and r.duplicate_key_rows == 0 for r in job("primary_key_check")(spark, d).collect())
    assert all(r.orphan_rows == 0 for r in job("foreign_key_check")(spark, d).collect())
    counts = {r.table_name: r.row_count for r in job("model_counts")(spark, d).collect()}
    assert counts["fact_contactos_campana"] <= counts["clean_campanas_banco"]
    assert counts["dim_fecha"] == 12


def test_rebuild_twice_is_identical(spark, d, scratch):
    first = sorted(tuple(r) for r in pipeline.campaign_rebuild(spark, d, scratch).collect())
    numbers = {r.contacto_id: r.cliente_id for r in spark.read.parquet(f"{scratch}/fact_contactos_campana").collect()}
    second = sorted(tuple(r) for r in pipeline.campaign_rebuild(spark, d, scratch).collect())
    again = {r.contacto_id: r.cliente_id for r in spark.read.parquet(f"{scratch}/fact_contactos_campana").collect()}
    assert first == second and numbers == again


def test_no_python_in_plans(spark, d):
    for name in ("clean_orders", "fact_sales", "customer_kpis", "sales_measures_by_slicer", "clean_contacts",
                 "conversion_by_euribor_quartile", "campaign_measures_by_slicer", "order_file_load",
                 "product_units", "segment_table"):
        plan = job(name)(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
