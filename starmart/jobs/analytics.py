"""Approximate reports, the propensity model and the streaming jobs over a
folder of raw delivery tables."""

from pyspark.sql import DataFrame, SparkSession

from ..plans import approx, propensity
from ..plans.warehouse import campaign_warehouse, lasting_path, sales_warehouse
from ..sources import tables
from ..streaming import jobs as live


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(sales_warehouse(spark, tables_dir).fact_sales())


def approx_indicator_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_indicator_quantiles(campaign_warehouse(spark, tables_dir).clean_contacts())


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(sales_warehouse(spark, tables_dir).fact_sales())


def conversion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on four fifths of the contacts, keep the model, score the held-out fifth."""
    wh = campaign_warehouse(spark, tables_dir)
    training, holdout = propensity.held_out(wh.campaign_analysis())
    model = propensity.train(training)
    propensity.save_model(model, lasting_path(spark, tables_dir, "models/conversion_propensity"))
    return propensity.score(model, holdout)


def _new_rows(spark: SparkSession, tables_dir: str, name: str, fields) -> DataFrame:
    """A stream whose batch is all that came since the last run: a batch rewrites the parts of the
    stored tables that it touches, so one for each file would rewrite them as often as there are files."""
    return live.read_stream(spark, tables_dir, name, fields, files_per_batch=None)


def orders_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders maintained from a stream of raw order rows."""
    base = lasting_path(spark, tables_dir, "streams/orders_latest")
    return live.orders_latest(_new_rows(spark, tables_dir, tables.RAW_ORDERS, tables.ORDER_FIELDS), base)


def monthly_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid monthly net revenue maintained from streams of orders and lines."""
    base = lasting_path(spark, tables_dir, "streams/monthly_revenue")
    orders = _new_rows(spark, tables_dir, tables.RAW_ORDERS, tables.ORDER_FIELDS)
    lines = _new_rows(spark, tables_dir, tables.RAW_ORDER_ITEMS, tables.ITEM_FIELDS)
    return live.monthly_revenue_live(orders, lines, base)


def conversion_by_channel_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per channel maintained from a stream of campaign contacts."""
    base = lasting_path(spark, tables_dir, "streams/conversion_by_channel")
    stream = _new_rows(spark, tables_dir, tables.RAW_CONTACTS, tables.CONTACT_FIELDS)
    return live.conversion_by_channel_live(stream, base)
