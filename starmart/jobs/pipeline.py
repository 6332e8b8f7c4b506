"""Whole-pipeline jobs: staging loads, rebuilds, delivered files, merges and exports."""

from pyspark.sql import DataFrame, SparkSession

from ..plans import pipeline
from ..plans.merge import merge_loads, order_lines_store, orders_store
from ..plans.warehouse import campaign_warehouse, lasting_path, sales_warehouse
from ..sources import tables


def sales_staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stg_orders and stg_order_items (all text, load time kept) and count rows."""
    return pipeline.sales_staging_load(spark, tables_dir, pipeline.sales_namespace(spark, tables_dir))


def campaign_staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stg_campanas_banco (all text, load time kept) and count rows."""
    return pipeline.campaign_staging_load(spark, tables_dir, pipeline.campaign_namespace(spark, tables_dir))


def sales_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole sales warehouse in its own namespace; row counts per table."""
    return pipeline.sales_rebuild(spark, tables_dir, pipeline.sales_namespace(spark, tables_dir))


def campaign_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole campaign warehouse in its own namespace; row counts per table."""
    return pipeline.campaign_rebuild(spark, tables_dir, pipeline.campaign_namespace(spark, tables_dir))


def order_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse delivered order files into staging rows; malformed lines are recorded apart."""
    base = sales_warehouse(spark, tables_dir).base
    return pipeline.load_delivered_files(tables.feed_lines(spark, tables_dir), "orders", base, pipeline.run_start())


def contact_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse delivered campaign files into staging rows; malformed lines are recorded apart."""
    base = campaign_warehouse(spark, tables_dir).base
    return pipeline.load_delivered_files(tables.feed_lines(spark, tables_dir), "contacts", base, pipeline.run_start())


def orders_delivery_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply new and changed order loads to the stored clean order table."""
    store = orders_store(spark, lasting_path(spark, tables_dir, "merged_clean_orders"))
    return merge_loads(store, tables.raw_orders(spark, tables_dir))


def order_lines_delivery_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply new and changed order-line loads to the stored clean line table."""
    store = order_lines_store(spark, lasting_path(spark, tables_dir, "merged_clean_order_items"))
    return merge_loads(store, tables.raw_order_items(spark, tables_dir))


def export_customer_kpis_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export vw_customer_kpis as CSV with a header and read the files back as text."""
    wh = sales_warehouse(spark, tables_dir)
    return pipeline.export_and_read_back(wh.customer_kpis(), wh.path("exports/vw_customer_kpis"))


def export_campaign_view_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export vw_analisis_campanas as CSV with a header and read the files back as text."""
    wh = campaign_warehouse(spark, tables_dir)
    return pipeline.export_and_read_back(wh.campaign_analysis(), wh.path("exports/vw_analisis_campanas"))
