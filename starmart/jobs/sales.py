"""Sales jobs over a folder of raw delivery tables."""

from pyspark.sql import DataFrame, SparkSession

from ..plans import baskets, customers, order_flow, restatement, sales
from ..plans.warehouse import sales_warehouse


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, validated, standardised orders (written as clean_orders)."""
    return sales_warehouse(spark, tables_dir).clean_orders()


def clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, typed order lines (written as clean_order_items)."""
    return sales_warehouse(spark, tables_dir).clean_order_items()


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_warehouse(spark, tables_dir).dim_customers()


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_warehouse(spark, tables_dir).dim_products()


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_warehouse(spark, tables_dir).dim_date()


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_warehouse(spark, tables_dir).fact_sales()


def sales_analysis_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line-level analysis view, published as vw_sales_analysis."""
    return sales_warehouse(spark, tables_dir).sales_analysis()


def customer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer activity and value, published as vw_customer_kpis."""
    return sales_warehouse(spark, tables_dir).customer_kpis()


def revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_summary(sales_warehouse(spark, tables_dir).fact_sales())


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.average_order_value(sales_warehouse(spark, tables_dir).fact_sales())


def sales_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_volume(sales_warehouse(spark, tables_dir).fact_sales())


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.cancellation_rate(sales_warehouse(spark, tables_dir).fact_sales())


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = sales_warehouse(spark, tables_dir)
    return sales.top_products(wh.fact_sales(), wh.dim_products())


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = sales_warehouse(spark, tables_dir)
    return sales.top_products_by_category(wh.fact_sales(), wh.dim_products())


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_revenue(sales_warehouse(spark, tables_dir).fact_sales())


def running_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.running_total_revenue(sales_warehouse(spark, tables_dir).fact_sales())


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth of valid net revenue with running total."""
    return sales.monthly_growth(sales_warehouse(spark, tables_dir).fact_sales())


def monthly_growth_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_growth_by_category(sales_warehouse(spark, tables_dir).sales_analysis())


def status_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.status_mix_by_month(sales_warehouse(spark, tables_dir).fact_sales())


def repeat_purchase_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per first-order month who ordered again within 30, 60 and 90 days."""
    return sales.repeat_purchase_by_cohort(sales_warehouse(spark, tables_dir).clean_orders())


def product_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest delivered unit price per product, and the change."""
    return sales.product_price_drift(sales_warehouse(spark, tables_dir).fact_sales())


def customer_segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per pair of first-order and latest-order segment."""
    return sales.customer_segment_migration(sales_warehouse(spark, tables_dir).clean_orders())


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that share e-mail addresses, as groups with their lifetime value."""
    wh = sales_warehouse(spark, tables_dir)
    return customers.identity_groups(wh.clean_orders(), wh.customer_kpis())


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every customer's attributes over time (written as dim_customers_history)."""
    return sales_warehouse(spark, tables_dir).customer_history()


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and value scores of every buying customer."""
    return customers.customer_rfm(sales_warehouse(spark, tables_dir).fact_sales())


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products sold in the same orders, with their lift."""
    return baskets.products_bought_together(sales_warehouse(spark, tables_dir).fact_sales())


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue as each month end's loads showed it."""
    wh = sales_warehouse(spark, tables_dir)
    return restatement.revenue_restatement(wh.raw_orders(), wh.raw_order_items())


def order_status_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How orders move from one status to the next over successive loads."""
    return order_flow.order_status_flow(sales_warehouse(spark, tables_dir).raw_orders())
