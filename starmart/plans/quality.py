"""Data-quality reports of both warehouses: load and cleaning counts, recoding
audits, model counts, key and column-contract checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels
from ..operators.checks import (column_violations, in_range, key_violations, max_length, not_null, orphan_rows,
                                row_count, union_all)
from .warehouse import CampaignWarehouse, SalesWarehouse


def staging_counts(orders: DataFrame, items: DataFrame, contacts: DataFrame) -> DataFrame:
    return union_all([row_count(orders, "table_name", "stg_orders", "rows_loaded"),
                      row_count(items, "table_name", "stg_order_items", "rows_loaded"),
                      row_count(contacts, "table_name", "stg_campanas_banco", "rows_loaded")])


def cleaning_counts(s: SalesWarehouse, c: CampaignWarehouse) -> DataFrame:
    pairs = [("orders", s.raw_orders(), s.clean_orders()), ("order_items", s.raw_order_items(), s.clean_order_items()),
             ("contacts", c.raw_contacts(), c.clean_contacts())]
    frames = []
    for entity, raw, clean in pairs:
        before = raw.agg(F.count(F.lit(1)).alias("staging_rows"))
        after = clean.agg(F.count(F.lit(1)).alias("clean_rows"))
        frames.append(before.crossJoin(after).select(
            F.lit(entity).alias("entity"), F.col("staging_rows").cast("long"), F.col("clean_rows").cast("long"),
            (F.col("staging_rows") - F.col("clean_rows")).cast("long").alias("removed_rows")))
    return union_all(frames)


def imputed_email_count(orders: DataFrame) -> DataFrame:
    """Orders (not customers) whose e-mail ends with the synthetic domain."""
    return orders.agg(F.count(F.when(F.col("email").endswith(labels.EMAIL_DOMAIN), F.lit(1)))
                      .cast("long").alias("emails_imputados"))


def unknown_audit(contacts: DataFrame) -> DataFrame:
    return (contacts.where(F.col("trabajo") == labels.UNKNOWN_LABEL).groupBy("trabajo")
            .agg(F.count(F.lit(1)).cast("long").alias("total")))


def sentinel_audit(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("es_cliente_nuevo").agg(
        F.count(F.lit(1)).cast("long").alias("total"), F.min("pdays_original").alias("min_pdays"),
        F.max("pdays_original").alias("max_pdays"))


def target_audit(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("y_original", "es_conversion").agg(F.count(F.lit(1)).cast("long").alias("total"))


def model_counts(s: SalesWarehouse, c: CampaignWarehouse) -> DataFrame:
    tables = [("dim_customers", s.dim_customers()), ("dim_products", s.dim_products()), ("dim_date", s.dim_date()),
              ("fact_sales", s.fact_sales()), ("clean_campanas_banco", c.clean_contacts()),
              ("dim_cliente", c.dim_profile()), ("dim_contexto_socioeconomico", c.dim_context()),
              ("dim_campana", c.dim_campaign()), ("dim_fecha", c.dim_month()),
              ("fact_contactos_campana", c.fact_contacts())]
    return union_all([row_count(df, "table_name", name) for name, df in tables])


def primary_key_check(s: SalesWarehouse, c: CampaignWarehouse) -> DataFrame:
    keys = [("clean_orders", s.clean_orders(), "order_id"), ("clean_order_items", s.clean_order_items(), "order_item_id"),
            ("dim_customers", s.dim_customers(), "customer_id"), ("dim_products", s.dim_products(), "product_id"),
            ("dim_date", s.dim_date(), "date_id"), ("fact_sales", s.fact_sales(), "order_item_id"),
            ("clean_campanas_banco", c.clean_contacts(), "contacto_id"), ("dim_cliente", c.dim_profile(), "cliente_id"),
            ("dim_contexto_socioeconomico", c.dim_context(), "contexto_id"),
            ("dim_campana", c.dim_campaign(), "campana_id"), ("dim_fecha", c.dim_month(), "fecha_id"),
            ("fact_contactos_campana", c.fact_contacts(), "contacto_id")]
    return union_all([key_violations(df, name, key) for name, df, key in keys])


def sales_foreign_keys(s: SalesWarehouse) -> list[DataFrame]:
    fact = s.fact_sales()
    return [orphan_rows(fact, "fact_sales", "customer_id", s.dim_customers(), "dim_customers"),
            orphan_rows(fact, "fact_sales", "product_id", s.dim_products(), "dim_products"),
            orphan_rows(fact, "fact_sales", "date_id", s.dim_date(), "dim_date")]


def campaign_foreign_keys(c: CampaignWarehouse) -> list[DataFrame]:
    fact = c.fact_contacts()
    return [orphan_rows(fact, "fact_contactos_campana", "cliente_id", c.dim_profile(), "dim_cliente"),
            orphan_rows(fact, "fact_contactos_campana", "campana_id", c.dim_campaign(), "dim_campana"),
            orphan_rows(fact, "fact_contactos_campana", "contexto_id", c.dim_context(), "dim_contexto_socioeconomico"),
            orphan_rows(fact, "fact_contactos_campana", "fecha_id", c.dim_month(), "dim_fecha")]


def foreign_key_check(s: SalesWarehouse, c: CampaignWarehouse) -> DataFrame:
    return union_all(sales_foreign_keys(s) + campaign_foreign_keys(c))


# Declared column limits of the clean tables: text lengths in characters,
# required columns, and ranges of unsigned numbers.
ORDER_LENGTHS = (("order_id", 20), ("customer_id", 20), ("first_name", 100), ("last_name", 100), ("email", 150),
                 ("city", 100), ("country", 100), ("segment", 50), ("status", 30))
ITEM_LENGTHS = (("order_item_id", 20), ("order_id", 20), ("product_id", 20), ("product_name", 150),
                ("category", 100))
CONTACT_RANGES = (("edad", 0, 255), ("campana_actual_contactos", 0, 65535), ("pdays_original", 0, 65535),
                  ("contactos_previos", 0, 65535), ("duracion_segundos", 0, 4294967295))


def column_contract_check(s: SalesWarehouse, c: CampaignWarehouse) -> DataFrame:
    orders = column_violations(s.clean_orders(), "clean_orders",
                               [max_length(col, n) for col, n in ORDER_LENGTHS]
                               + [not_null("order_id"), not_null("order_date")])
    items = column_violations(s.clean_order_items(), "clean_order_items",
                              [max_length(col, n) for col, n in ITEM_LENGTHS]
                              + [not_null("order_item_id"), not_null("order_id")])
    contacts = column_violations(c.clean_contacts(), "clean_campanas_banco",
                                 [in_range(col, lo, hi) for col, lo, hi in CONTACT_RANGES])
    return union_all([orders, items, contacts])
