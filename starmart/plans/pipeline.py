"""Whole-job runs: staging loads, full rebuilds, delivered-file loads and exports.

A rebuild writes every layer of one pipeline under a fresh namespace, each
write replacing earlier contents, so running it twice -- or restarting it after
a stop at any stage -- leaves identical tables.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import key_violations, row_count, union_all
from ..sources import files, tables
from ..sources.store import export_csv, read_csv_text
from . import quality, sales
from .warehouse import CampaignWarehouse, SalesWarehouse, _namespace


def run_start() -> datetime:
    """The load time stamped on rows delivered without one: fixed once per run."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def stamp_load(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Keep each row's loaded_at; rows lacking one take the run's start time."""
    return df.withColumn(tables.LOADED_AT, F.coalesce(F.col(tables.LOADED_AT), F.lit(loaded_at).cast("timestamp")))


class RebuiltSales(SalesWarehouse):
    """Sales layers read from freshly written staging tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, base: str):
        super().__init__(spark, tables_dir, base)
        self.started = run_start()

    def raw_orders(self) -> DataFrame:
        return self.layer("stg_orders", lambda: stamp_load(tables.raw_orders(self.spark, self.tables_dir),
                                                           self.started))

    def raw_order_items(self) -> DataFrame:
        return self.layer("stg_order_items", lambda: stamp_load(
            tables.raw_order_items(self.spark, self.tables_dir), self.started))


class RebuiltCampaign(CampaignWarehouse):
    """Campaign layers read from a freshly written staging table."""

    def __init__(self, spark: SparkSession, tables_dir: str, base: str):
        super().__init__(spark, tables_dir, base)
        self.started = run_start()

    def raw_contacts(self) -> DataFrame:
        return self.layer("stg_campanas_banco", lambda: stamp_load(
            tables.raw_contacts(self.spark, self.tables_dir), self.started))


def sales_staging_load(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    wh = RebuiltSales(spark, tables_dir, base)
    return union_all([row_count(wh.raw_orders(), "table_name", "stg_orders", "rows_loaded"),
                      row_count(wh.raw_order_items(), "table_name", "stg_order_items", "rows_loaded")])


def campaign_staging_load(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    wh = RebuiltCampaign(spark, tables_dir, base)
    return row_count(wh.raw_contacts(), "table_name", "stg_campanas_banco", "rows_loaded")


def _require_zero(checks: DataFrame, column: str, what: str) -> None:
    bad = checks.where(F.col(column) > 0).collect()
    if bad:
        raise RuntimeError(f"{what} failed: {[r.asDict() for r in bad]}")


def build_sales(wh: SalesWarehouse) -> DataFrame:
    """Build every sales layer and both views, and check their keys; returns the row
    count of every table."""
    layers = [("stg_orders", wh.raw_orders()), ("stg_order_items", wh.raw_order_items()),
              ("clean_orders", wh.clean_orders()), ("clean_order_items", wh.clean_order_items()),
              ("dim_customers", wh.dim_customers()), ("dim_products", wh.dim_products()),
              ("dim_date", wh.dim_date()), ("fact_sales", wh.fact_sales()),
              ("vw_sales_analysis", wh.sales_analysis()), ("vw_customer_kpis", wh.customer_kpis())]
    keys = union_all([key_violations(wh.clean_orders(), "clean_orders", "order_id"),
                      key_violations(wh.clean_order_items(), "clean_order_items", "order_item_id"),
                      key_violations(wh.dim_customers(), "dim_customers", "customer_id"),
                      key_violations(wh.dim_products(), "dim_products", "product_id"),
                      key_violations(wh.dim_date(), "dim_date", "date_id"),
                      key_violations(wh.fact_sales(), "fact_sales", "order_item_id")])
    _require_zero(keys.withColumn("_bad", F.col("null_keys") + F.col("duplicate_key_rows")), "_bad",
                  "primary-key check")
    _require_zero(union_all(quality.sales_foreign_keys(wh)), "orphan_rows", "foreign-key check")
    wh.layer("oversized_lines", lambda: sales.oversized_lines(wh.fact_sales()))
    return union_all([row_count(df, "table_name", name) for name, df in layers])


def build_campaign(wh: CampaignWarehouse) -> DataFrame:
    """Build every campaign layer and both views, check their keys and report contacts
    lost at key lookup; returns the row count of every table."""
    layers = [("stg_campanas_banco", wh.raw_contacts()), ("clean_campanas_banco", wh.clean_contacts()),
              ("dim_cliente", wh.dim_profile()), ("dim_contexto_socioeconomico", wh.dim_context()),
              ("dim_campana", wh.dim_campaign()), ("dim_fecha", wh.dim_month()),
              ("fact_contactos_campana", wh.fact_contacts()), ("vw_analisis_campanas", wh.campaign_analysis()),
              ("vw_kpis_clientes", wh.segment_kpis())]
    _require_zero(union_all(quality.campaign_foreign_keys(wh)), "orphan_rows", "foreign-key check")
    wh.layer("lookup_losses", lambda: wh.clean_contacts().agg(F.count(F.lit(1)).alias("clean_rows"))
             .crossJoin(wh.fact_contacts().agg(F.count(F.lit(1)).alias("fact_rows")))
             .withColumn("lost_at_lookup", F.col("clean_rows") - F.col("fact_rows")))
    return union_all([row_count(df, "table_name", name) for name, df in layers])


def sales_rebuild(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Write staging and all sales layers anew from the raw tables."""
    return build_sales(RebuiltSales(spark, tables_dir, base))


def campaign_rebuild(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Write staging and all campaign layers anew from the raw table."""
    return build_campaign(RebuiltCampaign(spark, tables_dir, base))


def sales_namespace(spark: SparkSession, tables_dir: str) -> str:
    return _namespace(spark, tables_dir, "sales-rebuild")


def campaign_namespace(spark: SparkSession, tables_dir: str) -> str:
    return _namespace(spark, tables_dir, "campaign-rebuild")


def load_delivered_files(lines: DataFrame, kind: str, base: str, loaded_at: datetime) -> DataFrame:
    """Parse delivered files into staging rows stamped with the load time.

    Accepted rows are written to ``base``/stg_<kind> and rejected lines to
    ``base``/rejected_<kind>_lines, both partitioned by file: loading a file
    again replaces that file's rows and leaves the others. Returns the
    accepted rows without the load time.
    """
    accepted, rejected = files.order_lines(lines) if kind == "orders" else files.contact_lines(lines)
    target = "stg_orders" if kind == "orders" else "stg_campanas_banco"
    for df, name in ((accepted.withColumn(tables.LOADED_AT, F.lit(loaded_at).cast("timestamp")), target),
                     (rejected, f"rejected_{kind}_lines")):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name")
         .parquet(f"{base}/deliveries/{name}"))
    return accepted


def export_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as comma-separated files with a header and read the files back as text."""
    export_csv(df, path)
    return read_csv_text(df.sparkSession, path, df.columns)


def rebuild(spark: SparkSession, pipeline: str, tables_dir: str, root: str) -> DataFrame:
    """Rebuild the 'sales' or 'campaign' warehouse from the raw tables in
    ``tables_dir`` into the folder ``root``; returns row counts per table."""
    runs = {"sales": sales_rebuild, "campaign": campaign_rebuild}
    if pipeline not in runs:
        raise ValueError(f"unknown pipeline {pipeline!r}; choose from {sorted(runs)}")
    return runs[pipeline](spark, tables_dir, root)
