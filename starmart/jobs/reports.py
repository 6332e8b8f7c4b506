"""Report and dashboard jobs over a folder of raw delivery tables."""

from pyspark.sql import DataFrame, SparkSession

from ..plans import reports
from ..plans.warehouse import campaign_warehouse, sales_warehouse


def _sales_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_warehouse(spark, tables_dir).sales_analysis()


def _kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_warehouse(spark, tables_dir).customer_kpis()


def _campaign_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_warehouse(spark, tables_dir).campaign_analysis()


def sales_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_cards(_sales_view(spark, tables_dir))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_trend(_sales_view(spark, tables_dir))


def revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by(_sales_view(spark, tables_dir), "segment")


def revenue_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by(_sales_view(spark, tables_dir), "country", "city")


def category_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_month_matrix(_sales_view(spark, tables_dir))


def product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_units(_sales_view(spark, tables_dir))


def frequency_vs_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_columns(_kpis(spark, tables_dir), "customer_id", "purchase_frequency_monthly",
                                    "lifetime_value")


def customer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_columns(_kpis(spark, tables_dir), "customer_id", "first_name", "last_name", "segment",
                                    "lifetime_value", "avg_order_value")


def sales_measures_by_slicer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_measures_by_slicer(_sales_view(spark, tables_dir))


def campaign_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_cards(_campaign_view(spark, tables_dir))


def campaign_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = reports.contacts_and_rate(_campaign_view(spark, tables_dir), "numero_mes", "nombre_mes")
    return out.orderBy("numero_mes")


def conversion_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contacts_and_rate(_campaign_view(spark, tables_dir), "trabajo")


def conversion_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contacts_and_rate(_campaign_view(spark, tables_dir), "nivel_educativo")


def contact_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contacts_and_rate(_campaign_view(spark, tables_dir), "campana_actual_contactos",
                                     "categoria_duracion_llamada")


def weekday_channel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contacts_and_rate(_campaign_view(spark, tables_dir), "dia_semana", "tipo_contacto")


def contact_effort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contact_effort_matrix(_campaign_view(spark, tables_dir))


def macro_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.macro_monthly_trend(_campaign_view(spark, tables_dir)).orderBy("numero_mes")


def loan_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.loan_heatmap(_campaign_view(spark, tables_dir))


def segment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_table(campaign_warehouse(spark, tables_dir).segment_kpis())


def campaign_measures_by_slicer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_measures_by_slicer(_campaign_view(spark, tables_dir))
