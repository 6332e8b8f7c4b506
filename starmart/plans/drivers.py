"""What is associated with the outcome of a campaign contact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("grupo_etario", "trabajo", "estado_civil", "nivel_educativo", "tiene_credito_default", "tiene_hipoteca",
              "tiene_prestamo_personal", "tipo_contacto", "nombre_mes", "dia_semana", "resultado_campana_anterior",
              "es_cliente_nuevo")


def attribute_counts(view: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Contacts and conversions per attribute and value, for all attributes in one pass."""
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                                for a in attributes]))
    return (view.select(pairs.alias("p"), "es_conversion").groupBy("p.attribute", "p.value")
            .agg(F.count(F.lit(1)).alias("contacts"), F.sum("es_conversion").alias("conversions")))


def conversion_drivers(view: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Per attribute known before the call: its values, the chi-square statistic of value
    against conversion, and Cramer's V from 0 (no association) to 1.

    Both are NULL where the attribute or the outcome has one value only.
    """
    counts = attribute_counts(view, attributes)
    totals = counts.groupBy("attribute").agg(F.sum("contacts").alias("n"), F.sum("conversions").alias("yes"))
    expected = F.col("contacts") * (F.col("yes") / F.col("n"))
    deviation = F.col("conversions") - expected  # the same for both outcomes, but for its sign
    part = deviation * deviation * (1 / expected + 1 / (F.col("contacts") - expected))
    both_outcomes = (F.col("yes") > 0) & (F.col("yes") < F.col("n"))
    per = counts.join(totals, "attribute").groupBy("attribute", "n").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum(F.when(both_outcomes, part)).alias("_chi"))
    chi = F.when(F.col("distinct_values") > 1, F.col("_chi"))
    return per.select("attribute", "distinct_values", chi.alias("chi_square"), F.sqrt(chi / F.col("n")).alias("cramers_v"))
