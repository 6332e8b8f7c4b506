"""Built layers of one run, written once and read back.

A warehouse binds a folder of raw delivery tables to a namespace under the
shared root (``spark.checkpoint.dir``). Each layer (clean tables, dimensions,
facts, imported views) is computed from the layers below it, written as
Parquet once per process, and every later query reads the stored table, until the
raw tables change: then each layer is built anew, in a new folder, when it is next
read. What must outlast a run, such as merged tables, stream progress and models,
lies in a folder of its own that every application finds again. Reading stored tables cuts lineage, survives lost executors, and gives
the planner real sizes: small dimensions are broadcast, large ones are joined
by shuffle.
"""

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_root
from ..sources import tables
from ..sources.store import publish_views, write_table
from . import campaign, customers, sales

_REGISTRY: dict = {}


def _tag(tables_dir: str) -> str:
    source = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    return hashlib.sha1(source.encode()).hexdigest()[:12]


def _namespace(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """A namespace per application and input folder: a run never reads tables
    left by another application."""
    return f"{shared_root(spark)}/starmart/{spark.sparkContext.applicationId}/{kind}-{_tag(tables_dir)}"


def lasting_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where state of an input folder lies that later applications go on with."""
    return f"{shared_root(spark)}/starmart/lasting/{_tag(tables_dir)}/{name}"


def table_state(spark: SparkSession, path: str) -> str:
    """Number and size of a table's files and when they last changed."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return "none"
    summary = files.getContentSummary(folder)
    return f"{summary.getFileCount()}-{summary.getLength()}-{files.getFileStatus(folder).getModificationTime()}"


class Layers:
    """Named tables written under one namespace, each built once for each state of its inputs."""

    inputs: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, tables_dir: str, base: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.base = base
        self._written: dict[str, tuple[str, str]] = {}  # path, and the inputs' state it was built from

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def layer(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        state = "/".join(table_state(self.spark, tables.table_path(self.tables_dir, table)) for table in self.inputs)
        path, built_from = self._written.get(name, (None, None))
        if path is None or built_from != state:
            # Readers of the earlier table keep their files.
            path = self.path(name) if path is None else self.path(f"{name}-{hashlib.sha1(state.encode()).hexdigest()[:12]}")
            write_table(build(), path)
            self._written[name] = (path, state)
        return self.spark.read.parquet(path)


class SalesWarehouse(Layers):
    """Sales star schema: clean_orders, clean_order_items, dim_customers,
    dim_products, dim_date, fact_sales and the two analysis views."""

    inputs = (tables.RAW_ORDERS, tables.RAW_ORDER_ITEMS)

    def raw_orders(self) -> DataFrame:
        return tables.raw_orders(self.spark, self.tables_dir)

    def raw_order_items(self) -> DataFrame:
        return tables.raw_order_items(self.spark, self.tables_dir)

    def clean_orders(self) -> DataFrame:
        return self.layer("clean_orders", lambda: sales.clean_orders(self.raw_orders()))

    def clean_order_items(self) -> DataFrame:
        return self.layer("clean_order_items", lambda: sales.clean_order_items(self.raw_order_items()))

    def dim_customers(self) -> DataFrame:
        return self.layer("dim_customers", lambda: sales.dim_customers(self.clean_orders()))

    def customer_history(self) -> DataFrame:
        return self.layer("dim_customers_history", lambda: customers.customer_history(self.clean_orders()))

    def dim_products(self) -> DataFrame:
        return self.layer("dim_products", lambda: sales.dim_products(self.clean_order_items(), self.clean_orders()))

    def dim_date(self) -> DataFrame:
        return self.layer("dim_date", lambda: sales.dim_date(self.clean_orders()))

    def fact_sales(self) -> DataFrame:
        return self.layer("fact_sales", lambda: sales.fact_sales(self.clean_order_items(), self.clean_orders()))

    def sales_analysis(self) -> DataFrame:
        view = self.layer("vw_sales_analysis", lambda: sales.sales_analysis(
            self.fact_sales(), self.dim_customers(), self.dim_products(), self.dim_date()))
        publish_views({"vw_sales_analysis": view})
        return view

    def customer_kpis(self) -> DataFrame:
        view = self.layer("vw_customer_kpis", lambda: sales.customer_kpis(
            self.dim_customers(), self.clean_orders(), self.fact_sales()))
        publish_views({"vw_customer_kpis": view})
        return view


class CampaignWarehouse(Layers):
    """Campaign star schema: clean_campanas_banco, dim_cliente,
    dim_contexto_socioeconomico, dim_campana, dim_fecha, fact_contactos_campana
    and the two analysis views."""

    inputs = (tables.RAW_CONTACTS,)

    def raw_contacts(self) -> DataFrame:
        return tables.raw_contacts(self.spark, self.tables_dir)

    def clean_contacts(self) -> DataFrame:
        return self.layer("clean_campanas_banco", lambda: campaign.clean_contacts(self.raw_contacts()))

    def dim_profile(self) -> DataFrame:
        return self.layer("dim_cliente", lambda: campaign.dim_profile(self.clean_contacts()))

    def dim_context(self) -> DataFrame:
        return self.layer("dim_contexto_socioeconomico", lambda: campaign.dim_context(self.clean_contacts()))

    def dim_campaign(self) -> DataFrame:
        return self.layer("dim_campana", lambda: campaign.dim_campaign(self.clean_contacts()))

    def dim_month(self) -> DataFrame:
        return self.layer("dim_fecha", lambda: campaign.dim_month(self.spark))

    def fact_contacts(self) -> DataFrame:
        return self.layer("fact_contactos_campana", lambda: campaign.fact_contacts(
            self.clean_contacts(), self.dim_profile(), self.dim_campaign(), self.dim_context(), self.dim_month()))

    def campaign_analysis(self) -> DataFrame:
        view = self.layer("vw_analisis_campanas", lambda: campaign.campaign_analysis(
            self.fact_contacts(), self.dim_profile(), self.dim_campaign(), self.dim_context(), self.dim_month()))
        publish_views({"vw_analisis_campanas": view})
        return view

    def segment_kpis(self) -> DataFrame:
        view = self.layer("vw_kpis_clientes", lambda: campaign.segment_kpis(self.campaign_analysis()))
        publish_views({"vw_kpis_clientes": view})
        return view


def _get(spark: SparkSession, tables_dir: str, kind: str, cls):
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir), kind)
    if key not in _REGISTRY:
        _REGISTRY[key] = cls(spark, tables_dir, _namespace(spark, tables_dir, kind))
    return _REGISTRY[key]


def sales_warehouse(spark: SparkSession, tables_dir: str) -> SalesWarehouse:
    """The sales layers of ``tables_dir`` for this application, built on first use."""
    return _get(spark, tables_dir, "sales", SalesWarehouse)


def campaign_warehouse(spark: SparkSession, tables_dir: str) -> CampaignWarehouse:
    """The campaign layers of ``tables_dir`` for this application, built on first use."""
    return _get(spark, tables_dir, "campaign", CampaignWarehouse)
