"""Fast approximate reports for trend cards.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) keep a bounded state per group whatever the data size, and merge
map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels
from ..functions.calendar import year_month

QUARTILES = (0.25, 0.5, 0.75)


def _valid(fact: DataFrame) -> DataFrame:
    return fact.where(~F.col("status").isin(list(labels.INVALID_STATUSES)))


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month of valid lines (HLL++,
    relative standard deviation ``rsd``); the months themselves are exact."""
    return (_valid(fact).groupBy(year_month(F.col("order_date")).alias("sales_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_indicator_quantiles(contacts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartile cut points of the Euribor rate and consumer
    confidence over non-NULL values; each is an input value whose rank is
    within about 1/accuracy of q*n."""
    qs = list(QUARTILES)
    cuts = contacts.agg(
        F.percentile_approx(F.col("tasa_euribor_3m").cast("double"), qs, accuracy).alias("euribor"),
        F.percentile_approx(F.col("indice_confianza_consumidor").cast("double"), qs, accuracy).alias("confidence"))
    rows = [F.struct(F.lit(name).alias("indicator"), F.lit(q).alias("q"), F.col(name)[i].alias("value"))
            for name in ("euribor", "confidence") for i, q in enumerate(qs)]
    return cuts.select(F.explode(F.array(*rows)).alias("r")).select("r.indicator", "r.q", "r.value").where(
        F.col("value").isNotNull())


def approx_top_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of valid units, with their unit totals.

    Per-product sums are partial aggregates (a product holding a large share
    of the lines is reduced inside each partition), so the totals are exact
    at the cost of one shuffle of one row per product and partition; the
    grand total comes from the same per-product table.
    """
    per_product = _valid(fact).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = per_product.agg(F.sum("units").alias("_all"))
    return (per_product.crossJoin(total).where(F.col("units") >= F.col("_all") * F.lit(share))
            .select("product_id", F.col("units").cast("double").alias("approx_units")))
