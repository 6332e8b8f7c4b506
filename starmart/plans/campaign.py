"""Telemarketing campaign: raw contacts to a star schema, views and KPIs.

Contacts carry no id, so exact repeats are collapsed and the survivors are
numbered densely in a total order of their raw fields; the numbering is
distributed (see ``operators.numbering``) and repeatable across runs. The
dimensions are combinations of attributes with their own dense numbers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from ..functions import labels
from ..functions.bands import age_band, duration_band, outcome_label
from ..functions.numeric import half_up_ratio, money_ratio, safe_fraction
from ..functions.parsing import parse_decimal, parse_whole
from ..functions.text import binary_flag, relabel_token, token_equals
from ..operators.cleaning import seconds_to_minutes, split_sentinel
from ..operators.dedup import collapse_identical
from ..operators.numbering import dense_number, number_distinct, tile_of
from ..sources.tables import CONTACT_FIELDS, LOADED_AT

PROFILE = ("edad", "trabajo", "estado_civil", "nivel_educativo", "tiene_credito_default", "tiene_hipoteca",
           "tiene_prestamo_personal")
CAMPAIGN = ("tipo_contacto", "mes", "dia_semana", "resultado_campana_anterior")
CONTEXT = ("tasa_var_empleo", "indice_precios_consumidor", "indice_confianza_consumidor", "tasa_euribor_3m",
           "numero_empleados")
# (raw field, clean name, precision, scale) of the five economic indicators.
INDICATORS = (("emp_var_rate", "tasa_var_empleo", 4, 1), ("cons_price_idx", "indice_precios_consumidor", 6, 3),
              ("cons_conf_idx", "indice_confianza_consumidor", 5, 1), ("euribor3m", "tasa_euribor_3m", 6, 3),
              ("nr_employed", "numero_empleados", 8, 1))
RECODED = (("job", "trabajo"), ("marital", "estado_civil"), ("education", "nivel_educativo"),
           ("default_credito", "tiene_credito_default"), ("housing", "tiene_hipoteca"),
           ("loan", "tiene_prestamo_personal"))


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


# ---------------------------------------------------------------- cleaning

def clean_contacts(stg: DataFrame) -> DataFrame:
    """Collapse exact repeats, number contacts 1..n, recode and type every field.

    Numbers follow loaded_at, then raw age, job, marital and the other raw
    fields in column order (text as binary, NULL first). Nothing is trimmed
    and no row is dropped.
    """
    head = ("age", "job", "marital")
    fields = (*head, *[c for c in CONTACT_FIELDS if c not in head])
    numbered = number_distinct(stg, fields, LOADED_AT, "contacto_id")
    return type_contacts(numbered, keep=("contacto_id",))


def type_contacts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Recode and type the 21 raw contact fields (no trimming, no row dropped)."""
    c = F.col
    pdays = parse_whole(c("pdays"), trim=False)
    new_client, days_since = split_sentinel(pdays, labels.NEVER_CONTACTED)
    return raw.select(
        *[c(k) for k in keep],
        parse_whole(c("age"), trim=False, low=0, high=255).alias("edad"),
        *[relabel_token(c(r)).alias(name) for r, name in RECODED],
        c("contact").alias("tipo_contacto"),
        c("month").alias("mes"),
        c("day_of_week").alias("dia_semana"),
        parse_whole(c("duration"), long=True, trim=False).alias("duracion_segundos"),
        parse_whole(c("campaign"), trim=False).alias("campana_actual_contactos"),
        pdays.alias("pdays_original"),
        new_client.alias("es_cliente_nuevo"),
        days_since.alias("dias_desde_ultimo_contacto"),
        parse_whole(c("previous"), trim=False).alias("contactos_previos"),
        c("poutcome").alias("resultado_campana_anterior"),
        *[parse_decimal(c(r), p, s, signed=True, trim=False).alias(name) for r, name, p, s in INDICATORS],
        c("y").alias("y_original"),
        binary_flag(c("y")).alias("es_conversion"),
    )


# ---------------------------------------------------------------- dimensions

def dim_profile(contacts: DataFrame) -> DataFrame:
    """Distinct profile combinations (a profile, not a person), numbered, with age band."""
    combos = contacts.select(*PROFILE).distinct()
    numbered = dense_number(combos, _asc(*PROFILE), "cliente_id")
    return numbered.select("cliente_id", "edad", age_band(F.col("edad")).alias("grupo_etario"), *PROFILE[1:])


def dim_context(contacts: DataFrame) -> DataFrame:
    """Distinct combinations of the five economic indicators, numbered."""
    combos = contacts.select(*CONTEXT).distinct()
    order = _asc("tasa_var_empleo", "tasa_euribor_3m", "indice_precios_consumidor",
                 "indice_confianza_consumidor", "numero_empleados")
    return dense_number(combos, order, "contexto_id").select("contexto_id", *CONTEXT)


def dim_campaign(contacts: DataFrame) -> DataFrame:
    """Distinct channel, month code, weekday and previous outcome, numbered
    (month codes sort as text)."""
    combos = contacts.select(*CAMPAIGN).distinct()
    order = _asc("mes", "dia_semana", "tipo_contacto", "resultado_campana_anterior")
    return dense_number(combos, order, "campana_id").select("campana_id", *CAMPAIGN)


MONTH_SCHEMA = StructType([StructField("fecha_id", IntegerType(), False), StructField("mes", StringType(), False),
                           StructField("nombre_mes", StringType(), False),
                           StructField("numero_mes", IntegerType(), False),
                           StructField("trimestre", StringType(), False)])


def dim_month(spark: SparkSession) -> DataFrame:
    """The twelve months of the year: id, code, Spanish name, number and quarter."""
    return spark.createDataFrame(list(labels.MONTHS), MONTH_SCHEMA)


# ---------------------------------------------------------------- fact and views

def fact_contacts(contacts: DataFrame, profiles: DataFrame, campaigns: DataFrame, contexts: DataFrame,
                  months: DataFrame) -> DataFrame:
    """Contacts with their four dimension keys, by plain equality.

    A contact with NULL in a looked-up attribute, or an unknown month code,
    finds no dimension row and has no fact row; ``quality.model_counts``
    reports the loss.
    """
    k = contacts.alias("k")
    joined = (k.join(profiles.alias("p"), [F.col(f"k.{a}") == F.col(f"p.{a}") for a in PROFILE], "inner")
              .join(campaigns.alias("c"), [F.col(f"k.{a}") == F.col(f"c.{a}") for a in CAMPAIGN], "inner")
              .join(contexts.alias("x"), [F.col(f"k.{a}") == F.col(f"x.{a}") for a in CONTEXT], "inner")
              .join(months.alias("m"), F.lower(F.rtrim(F.col("k.mes"))) == F.col("m.mes"), "inner"))
    return joined.select(
        "k.contacto_id", "p.cliente_id", "c.campana_id", "x.contexto_id", "m.fecha_id", "k.duracion_segundos",
        seconds_to_minutes(F.col("k.duracion_segundos")).alias("duracion_minutos"),
        "k.campana_actual_contactos", "k.contactos_previos", "k.es_cliente_nuevo",
        F.col("k.dias_desde_ultimo_contacto").alias("dias_ultimo_contacto"), "k.es_conversion")


def finds_dimensions() -> Column:
    """Whether a clean contact finds all four dimension rows: no NULL looked-up
    attribute and a recognised month code."""
    cond = F.coalesce(F.lower(F.rtrim(F.col("mes"))).isin([m[1] for m in labels.MONTHS]), F.lit(False))
    for c in (*PROFILE, *CAMPAIGN, *CONTEXT):
        cond = cond & F.col(c).isNotNull()
    return cond


def campaign_analysis(fact: DataFrame, profiles: DataFrame, campaigns: DataFrame, contexts: DataFrame,
                      months: DataFrame) -> DataFrame:
    """Contact-level view: the fact with its four dimensions, outcome label and call band."""
    f = fact.alias("f")
    joined = (f.join(profiles.alias("p"), "cliente_id").join(campaigns.alias("c"), "campana_id")
              .join(months.alias("m"), "fecha_id").join(contexts.alias("x"), "contexto_id"))
    return joined.select(
        "f.contacto_id", "p.edad", "p.grupo_etario", "p.trabajo", "p.estado_civil", "p.nivel_educativo",
        "p.tiene_credito_default", "p.tiene_hipoteca", "p.tiene_prestamo_personal", "c.tipo_contacto",
        "c.mes", "c.dia_semana", "c.resultado_campana_anterior", "m.nombre_mes", "m.numero_mes",
        "m.trimestre", *[f"x.{a}" for a in CONTEXT], "f.duracion_segundos", "f.duracion_minutos",
        "f.campana_actual_contactos", "f.contactos_previos", "f.es_cliente_nuevo", "f.dias_ultimo_contacto",
        "f.es_conversion", outcome_label(F.col("f.es_conversion")).alias("es_campana_exitosa"),
        duration_band(F.col("f.duracion_segundos")).alias("categoria_duracion_llamada"))


# ---------------------------------------------------------------- measures

def conversion_triple(rate_name: str = "tasa_conversion_pct") -> list[Column]:
    """Contacts, conversions and the conversion percentage rounded half up to 2 places."""
    contacts = F.count(F.lit(1))
    conversions = F.coalesce(F.sum("es_conversion"), F.lit(0)).cast("long")
    return [contacts.alias("total_contactos"), conversions.alias("total_conversiones"),
            half_up_ratio(conversions, contacts, 2, times=100, precision=5).alias(rate_name)]


def mean_half_up(c: Column, scale: int, precision: int = 10, money: bool = False) -> Column:
    """Exact mean of the non-NULL values, rounded half up to ``scale`` places."""
    if money:
        return money_ratio(F.sum(c), F.count(c), scale, precision=precision)
    return half_up_ratio(F.sum(c), F.count(c), scale, precision=precision)


def segment_kpis(view: DataFrame) -> DataFrame:
    """Per job, education, age band and marital status: conversion triple, mean
    call minutes and mean contacts in the campaign."""
    return view.groupBy("trabajo", "nivel_educativo", "grupo_etario", "estado_civil").agg(
        *conversion_triple(),
        mean_half_up(F.col("duracion_minutos"), 2, money=True).alias("duracion_media_minutos"),
        mean_half_up(F.col("campana_actual_contactos"), 2).alias("promedio_contactos_por_cliente"))


def conversion_overall(view: DataFrame) -> DataFrame:
    return view.agg(*conversion_triple("tasa_conversion_global_pct"))


def conversion_by(view: DataFrame, *cols: str) -> DataFrame:
    """Conversion triple per value combination of ``cols`` (NULL is its own group)."""
    return view.groupBy(*cols).agg(*conversion_triple())


def conversion_by_quartile(view: DataFrame, value: str, tile_name: str, min_name: str, max_name: str,
                           scale: int) -> DataFrame:
    """Four equal-count tiles of contacts ordered by ``value`` (NULL first, ties by
    contacto_id), with the value range and conversion triple of each tile."""
    numbered = dense_number(view.select("contacto_id", value, "es_conversion"),
                            [F.col(value).asc_nulls_first(), F.col("contacto_id").asc()], "_rank", "_n")
    tiled = numbered.withColumn(tile_name, tile_of(F.col("_rank"), F.col("_n"), 4))
    dt = DecimalType(8, scale)
    return tiled.groupBy(tile_name).agg(
        F.round(F.min(value), scale).cast(dt).alias(min_name), F.round(F.max(value), scale).cast(dt).alias(max_name),
        *conversion_triple())


def top_segments(segments: DataFrame, min_contacts: int = 30, n: int = 5) -> DataFrame:
    """At most ``n`` segments with enough contacts, best rounded rate first
    (ties by the segment columns as text, NULL first)."""
    order = [F.col("tasa_conversion_pct").desc(), *_asc("trabajo", "nivel_educativo", "grupo_etario", "estado_civil")]
    top = segments.where(F.col("total_contactos") >= min_contacts).orderBy(*order).limit(n)
    ranked = top.withColumn("segment_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("segment_rank", "trabajo", "nivel_educativo", "grupo_etario", "estado_civil",
                         "total_contactos", "total_conversiones", "tasa_conversion_pct")


def duration_by_outcome(view: DataFrame) -> DataFrame:
    return view.groupBy("es_campana_exitosa").agg(
        F.count(F.lit(1)).alias("total_contactos"),
        mean_half_up(F.col("duracion_minutos"), 2, money=True).alias("duracion_media_minutos"),
        mean_half_up(F.col("duracion_segundos"), 0).alias("duracion_media_segundos"))


def rate(conversions: Column, contacts: Column) -> Column:
    """Unrounded conversion rate, 0 when there are no contacts."""
    return safe_fraction(conversions, contacts, zero=0.0)


def is_prior_success(c: Column) -> Column:
    return token_equals(c, "success")


def month_over_month(view: DataFrame, stg: DataFrame) -> DataFrame:
    """Contacts and conversion per month of their latest load, against the month before it that has any.

    Contacts are numbered in the order of their loads, so each month holds one range of numbers.
    There is one row per calendar month: few enough to broadcast and for plain windows.
    """
    months = collapse_identical(stg, CONTACT_FIELDS, LOADED_AT).groupBy(
        F.date_format(LOADED_AT, "yyyy-MM").alias("load_month")).agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.orderBy(F.col("load_month").asc_nulls_first())
    ranges = months.withColumn("last", F.sum("n").over(in_order))
    inside = (F.col("contacto_id") <= F.col("last")) & (F.col("contacto_id") > F.col("last") - F.col("n"))
    per = view.join(F.broadcast(ranges), inside).groupBy("load_month").agg(*conversion_triple())
    before = lambda name: F.lag(name).over(in_order)
    per = per.select("*", before("total_contactos").alias("previous_contactos"),
                     before("total_conversiones").alias("_conversions"), before("tasa_conversion_pct").alias("previous_tasa_pct"))
    contacts, previous, conversions, earlier = (F.col(name).cast("decimal(18,0)") for name in (
        "total_contactos", "previous_contactos", "total_conversiones", "_conversions"))
    return per.select(
        "load_month", "total_contactos", "total_conversiones", "tasa_conversion_pct", "previous_contactos",
        half_up_ratio(contacts - previous, previous, 2, times=100, precision=12).alias("contactos_change_pct"),
        "previous_tasa_pct",
        half_up_ratio(conversions * previous - earlier * contacts, contacts * previous, 2, times=100,
                      precision=5).alias("tasa_change_points"))


def contact_fatigue(view: DataFrame) -> DataFrame:
    """Conversion per number of contacts in the campaign, with the cumulative
    contacts, conversions and rate of all contacts reached at most that many
    times. Contact counts are few, so the running sums use a plain window."""
    per = view.where(F.col("campana_actual_contactos").isNotNull()).groupBy("campana_actual_contactos").agg(
        *conversion_triple())
    running = Window.orderBy("campana_actual_contactos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum_contacts = F.sum("total_contactos").over(running)
    cum_conversions = F.sum("total_conversiones").over(running)
    return per.select(
        "campana_actual_contactos", "total_contactos", "total_conversiones", "tasa_conversion_pct",
        cum_contacts.cast("long").alias("cumulative_contactos"),
        cum_conversions.cast("long").alias("cumulative_conversiones"),
        half_up_ratio(cum_conversions, cum_contacts, 2, times=100, precision=5).alias("cumulative_tasa_pct"))
