"""Campaign jobs over a folder of raw delivery tables."""

from pyspark.sql import DataFrame, SparkSession

from ..plans import campaign, drivers
from ..plans.warehouse import campaign_warehouse


def clean_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapsed, numbered, recoded and typed contacts (written as clean_campanas_banco)."""
    return campaign_warehouse(spark, tables_dir).clean_contacts()


def dim_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_warehouse(spark, tables_dir).dim_profile()


def dim_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_warehouse(spark, tables_dir).dim_context()


def dim_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_warehouse(spark, tables_dir).dim_campaign()


def dim_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_warehouse(spark, tables_dir).dim_month()


def fact_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_warehouse(spark, tables_dir).fact_contacts()


def campaign_analysis_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact-level analysis view, published as vw_analisis_campanas."""
    return campaign_warehouse(spark, tables_dir).campaign_analysis()


def segment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment KPIs, published as vw_kpis_clientes."""
    return campaign_warehouse(spark, tables_dir).segment_kpis()


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_warehouse(spark, tables_dir).campaign_analysis()


def conversion_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign.conversion_overall(_view(spark, tables_dir))


def conversion_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion triple per contact channel, best rate first."""
    out = campaign.conversion_by(_view(spark, tables_dir), "tipo_contacto")
    return out.orderBy(out["tasa_conversion_pct"].desc())


def conversion_by_previous_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign.conversion_by(_view(spark, tables_dir), "resultado_campana_anterior")


def conversion_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign.conversion_by(_view(spark, tables_dir), "dia_semana")


def conversion_by_age_band_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign.conversion_by(_view(spark, tables_dir), "grupo_etario", "tipo_contacto")


def conversion_by_euribor_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign.conversion_by_quartile(_view(spark, tables_dir), "tasa_euribor_3m", "cuartil_euribor",
                                           "euribor_min", "euribor_max", 3)


def conversion_by_confidence_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign.conversion_by_quartile(_view(spark, tables_dir), "indice_confianza_consumidor",
                                           "cuartil_confianza", "confianza_min", "confianza_max", 1)


def top_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign.top_segments(campaign_warehouse(spark, tables_dir).segment_kpis())


def duration_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign.duration_by_outcome(_view(spark, tables_dir))


def campaign_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts and conversion per month of loading, compared with the previous such month."""
    warehouse = campaign_warehouse(spark, tables_dir)
    return campaign.month_over_month(warehouse.campaign_analysis(), warehouse.raw_contacts())


def contact_fatigue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per number of campaign contacts, with cumulative totals."""
    return campaign.contact_fatigue(_view(spark, tables_dir))


def conversion_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each thing known before a call is associated with conversion."""
    return drivers.conversion_drivers(_view(spark, tables_dir))
