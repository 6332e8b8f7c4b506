"""Data-quality jobs over a folder of raw delivery tables."""

from pyspark.sql import DataFrame, SparkSession

from ..plans import audit, profile, quality, spelling
from ..plans.warehouse import campaign_warehouse, sales_warehouse
from ..sources import tables


def staging_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.staging_counts(tables.raw_orders(spark, tables_dir), tables.raw_order_items(spark, tables_dir),
                                  tables.raw_contacts(spark, tables_dir))


def cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_counts(sales_warehouse(spark, tables_dir), campaign_warehouse(spark, tables_dir))


def imputed_email_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.imputed_email_count(sales_warehouse(spark, tables_dir).clean_orders())


def unknown_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_audit(campaign_warehouse(spark, tables_dir).clean_contacts())


def sentinel_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sentinel_audit(campaign_warehouse(spark, tables_dir).clean_contacts())


def target_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.target_audit(campaign_warehouse(spark, tables_dir).clean_contacts())


def model_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.model_counts(sales_warehouse(spark, tables_dir), campaign_warehouse(spark, tables_dir))


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.primary_key_check(sales_warehouse(spark, tables_dir), campaign_warehouse(spark, tables_dir))


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.foreign_key_check(sales_warehouse(spark, tables_dir), campaign_warehouse(spark, tables_dir))


def column_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_contract_check(sales_warehouse(spark, tables_dir), campaign_warehouse(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every delivered row, counted per load. Rows that were not kept are written
    to quarantined_orders, quarantined_order_items and quarantined_contacts."""
    sold, called = sales_warehouse(spark, tables_dir), campaign_warehouse(spark, tables_dir)
    outcomes = {
        "orders": sold.layer("order_outcomes", lambda: audit.order_outcomes(sold.raw_orders())),
        "order_items": sold.layer("order_item_outcomes", lambda: audit.order_item_outcomes(sold.raw_order_items(), sold.clean_orders())),
        "contacts": called.layer("contact_outcomes", lambda: audit.contact_outcomes(called.raw_contacts())),
    }
    for entity, rows in outcomes.items():
        (called if entity == "contacts" else sold).layer(f"quarantined_{entity}", lambda rows=rows: audit.quarantined(rows))
    return audit.load_audit(list(outcomes.values()))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the clean tables that differ only by case, accents or trailing spaces."""
    sold, called = sales_warehouse(spark, tables_dir), campaign_warehouse(spark, tables_dir)
    return spelling.spelling_variants({"clean_orders": sold.clean_orders(), "clean_order_items": sold.clean_order_items(),
                                       "clean_campanas_banco": called.clean_contacts()})


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every delivered text column."""
    return profile.column_profile({"raw_orders": tables.raw_orders(spark, tables_dir), "raw_order_items": tables.raw_order_items(spark, tables_dir),
                                   "raw_contacts": tables.raw_contacts(spark, tables_dir)})
