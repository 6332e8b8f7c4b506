"""Report measures and the datasets behind each dashboard visual.

Measures are aggregate Columns recomputed from rows at every level, never
summed from a finer level (distinct counts and ratios are not additive).
Sales measures work over the line-level sales view, campaign measures over
the contact-level campaign view.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions import labels
from ..functions.numeric import safe_fraction
from ..operators.numbering import dense_number
from ..operators.ranking import dense_rank_all
from .campaign import is_prior_success, rate

TOTAL = DecimalType(18, 2)


# ---------------------------------------------------------------- sales measures

def net_revenue() -> Column:
    """Net revenue of all statuses."""
    return F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(TOTAL)


def _per_order(view: DataFrame, *keys: str) -> DataFrame:
    """One row per order (and ``keys``) with its net revenue and validity.

    Status, and so validity, belongs to the order; collapsing lines first turns
    distinct order counts into plain counts.
    """
    return view.groupBy("order_id", *keys).agg(
        F.sum("net_revenue").alias("net_revenue"), F.min("is_valid_sale").alias("is_valid_sale"))


def _order_measures() -> list[Column]:
    orders = F.count(F.lit(1))
    net = F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(TOTAL)
    invalid = F.coalesce(F.sum(1 - F.col("is_valid_sale")), F.lit(0))
    return [net.alias("net_revenue"), orders.cast("long").alias("order_count"),
            safe_fraction(net, orders).alias("avg_order_value"),
            safe_fraction(invalid, orders).alias("cancellation_share")]


def sales_cards(view: DataFrame) -> DataFrame:
    """Net revenue, order count, order value and cancellation share in one row."""
    return _per_order(view).agg(*_order_measures())


TREND_LEVELS = {"year": ["year"], "quarter": ["year", "quarter"], "month": ["year", "quarter", "month"],
                "day": ["year", "quarter", "month", "order_date"]}


def revenue_trend(view: DataFrame, grain: str | None = None) -> DataFrame:
    """Net revenue along the date hierarchy: one ``grain`` ('year', 'quarter',
    'month' or 'day'), or all four levels at once. Lines are summed per day
    first; the grouping sets then run over day rows."""
    sets = [TREND_LEVELS[grain]] if grain else list(TREND_LEVELS.values())
    days = view.groupBy("year", "quarter", "month", "order_date").agg(F.sum("net_revenue").alias("net_revenue"))
    g = days.groupingSets(sets, "year", "quarter", "month", "order_date").agg(
        net_revenue().alias("net_revenue"), F.grouping("quarter").alias("_gq"), F.grouping("month").alias("_gm"),
        F.grouping("order_date").alias("_gd"))
    level = (F.when(F.col("_gq") == 1, "year").when(F.col("_gm") == 1, "quarter")
             .when(F.col("_gd") == 1, "month").otherwise("day"))
    return g.select(level.alias("level"), "year", "quarter", "month", "order_date", "net_revenue")


def revenue_by(view: DataFrame, *keys: str) -> DataFrame:
    return view.groupBy(*keys).agg(net_revenue().alias("net_revenue"))


def category_month_matrix(view: DataFrame) -> DataFrame:
    """Categories as rows, months of the year as columns m01..m12 (all years together)."""
    month_cols = [F.sum(F.when(F.col("month") == m, F.col("net_revenue"))).cast(TOTAL).alias(f"m{m:02d}")
                  for m in range(1, 13)]
    return view.groupBy("category").agg(*month_cols)


def product_units(view: DataFrame) -> DataFrame:
    """Every product ranked by units sold over all statuses (dense rank)."""
    units = view.groupBy("product_id", "product_name").agg(F.sum("quantity").cast("long").alias("units"))
    return dense_rank_all(units, "units", "units_rank").select("product_id", "product_name", "units", "units_rank")


SALES_SLICERS = ("segment", "country", "category", "year", "status")


def _combination_measures() -> list[Column]:
    """Measures over pre-aggregated combination rows (_orders, _net, _invalid)."""
    orders = F.sum("_orders")
    net = F.coalesce(F.sum("_net"), F.lit(0)).cast(TOTAL)
    return [net.alias("net_revenue"), orders.cast("long").alias("order_count"),
            safe_fraction(net, orders).alias("avg_order_value"),
            safe_fraction(F.sum("_invalid"), orders).alias("cancellation_share")]


def sales_measures_by_slicer(view: DataFrame) -> DataFrame:
    """The four sales measures for all 32 subsets of the five slicers.

    grouping_mask has bit i set when slicer i (segment 1, country 2,
    category 4, year 8, status 16) is not grouped. Segment, country, year and
    status belong to the order, category to the line, so each order falls in
    exactly one (segment, country, year, status) combination and, per
    category, in one (..., category) combination. Lines are collapsed to
    orders (or order x category), then to those combinations, counting
    orders; every measure is additive over combinations, so the grouping sets
    run over combination rows -- few, whatever the number of orders -- and no
    DISTINCT is needed. Lines are dealt by order once, for both ways to collapse them.
    """
    order_level = ("segment", "country", "year", "status")
    others = [list(c) for r in range(len(order_level) + 1) for c in combinations(order_level, r)]
    by_category = _per_order(view.repartition("order_id"), *order_level, "category")

    def combos(*keys: str) -> DataFrame:
        return _per_order(by_category, *keys).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_orders"), F.sum("net_revenue").alias("_net"),
            F.sum(1 - F.col("is_valid_sale")).alias("_invalid"))

    flags = [F.grouping(c).alias(f"_g_{c}") for c in order_level]
    with_cat = combos(*order_level, "category").groupingSets(
        [s + ["category"] for s in others], *order_level, "category").agg(*_combination_measures(), *flags)
    without_cat = combos(*order_level).groupingSets(others, *order_level).agg(*_combination_measures(), *flags)
    without_cat = without_cat.withColumn("category", F.lit(None).cast("string"))
    mask = (F.col("_g_segment") + F.col("_g_country") * 2 + F.col("_g_year") * 8 + F.col("_g_status") * 16)
    cols = ["segment", "country", "category", "year", "status", "net_revenue", "order_count",
            "avg_order_value", "cancellation_share"]
    return (with_cat.select(mask.cast("int").alias("grouping_mask"), *cols)
            .unionByName(without_cat.select((mask + 4).cast("int").alias("grouping_mask"), *cols)))


def customer_columns(kpis: DataFrame, *cols: str) -> DataFrame:
    return kpis.select(*cols)


# ---------------------------------------------------------------- campaign measures

def _contacts() -> Column:
    return F.count(F.lit(1))


def _conversions() -> Column:
    return F.coalesce(F.sum("es_conversion"), F.lit(0))


def _prior_success_rate() -> Column:
    success = is_prior_success(F.col("resultado_campana_anterior"))
    return rate(F.sum(F.when(success, F.col("es_conversion"))), F.count(F.when(success, F.lit(1))))


def _avg_minutes() -> Column:
    m = F.col("duracion_minutos")
    return safe_fraction(F.sum(m), F.count(m))


def campaign_cards(view: DataFrame) -> DataFrame:
    return view.agg(_contacts().cast("long").alias("contact_count"),
                    _conversions().cast("long").alias("conversion_count"),
                    rate(_conversions(), _contacts()).alias("conversion_rate"),
                    _avg_minutes().alias("avg_call_minutes"),
                    _prior_success_rate().alias("prior_success_rate"))


def contacts_and_rate(view: DataFrame, *keys: str) -> DataFrame:
    """contact_count and unrounded conversion_rate per value combination of ``keys``."""
    return view.groupBy(*keys).agg(_contacts().cast("long").alias("contact_count"),
                                   rate(_conversions(), _contacts()).alias("conversion_rate"))


def macro_monthly_trend(view: DataFrame) -> DataFrame:
    e, c = F.col("tasa_euribor_3m"), F.col("indice_confianza_consumidor")
    return view.groupBy("numero_mes", "nombre_mes").agg(
        _contacts().cast("long").alias("contact_count"), rate(_conversions(), _contacts()).alias("conversion_rate"),
        safe_fraction(F.sum(e), F.count(e)).alias("avg_euribor"),
        safe_fraction(F.sum(c), F.count(c)).alias("avg_confidence"))


def rate_matrix(view: DataFrame, row: str, column: str, cells: dict[str, str]) -> DataFrame:
    """Conversion rate per ``row`` value with one column per listed ``column`` value
    (``cells`` maps output name to value); NULL for an empty cell."""
    aggs = []
    for name, value in cells.items():
        hit = F.col(column) == F.lit(value)
        n = F.count(F.when(hit, F.lit(1)))
        aggs.append(F.when(n > 0, F.sum(F.when(hit, F.col("es_conversion"))).cast("double") / n).alias(name))
    return view.groupBy(row).agg(*aggs)


def contact_effort_matrix(view: DataFrame) -> DataFrame:
    names = ("lt_1_min", "min_1_3", "min_3_5", "min_5_10", "min_10_plus")
    return rate_matrix(view, "campana_actual_contactos", "categoria_duracion_llamada",
                       dict(zip(names, labels.DURATION_LABELS)))


def loan_heatmap(view: DataFrame) -> DataFrame:
    return rate_matrix(view, "tiene_hipoteca", "tiene_prestamo_personal",
                       {"loan_no": "no", "loan_yes": "yes", "loan_sin_informacion": labels.UNKNOWN_LABEL})


def segment_table(segments: DataFrame) -> DataFrame:
    """Every segment, numbered from best to worst rate (ties by the segment columns)."""
    order = [F.col("tasa_conversion_pct").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("trabajo", "nivel_educativo", "grupo_etario", "estado_civil")]
    ranked = dense_number(segments, order, "segment_rank")
    return ranked.select("segment_rank", "trabajo", "nivel_educativo", "grupo_etario", "estado_civil",
                         "total_contactos", "total_conversiones", "tasa_conversion_pct")


CAMPAIGN_SLICERS = ("numero_mes", "resultado_campana_anterior", "tipo_contacto", "estado_civil")


def campaign_measures_by_slicer(view: DataFrame) -> DataFrame:
    """Campaign measures for all 16 subsets of the four report slicers.

    grouping_mask has bit set for each ungrouped slicer (month 1, previous
    outcome 2, channel 4, marital 8). Contacts are first summed per slicer
    combination (counts and sums are additive), and the cube runs over those
    few rows. The prior-success rate ignores the previous-outcome slicer: it is
    computed per month, channel and marital subset and joined back on those
    (NULL-safe).
    """
    month, outcome, channel, marital = CAMPAIGN_SLICERS
    success = is_prior_success(F.col(outcome))
    minutes = F.col("duracion_minutos")
    combos = view.groupBy(*CAMPAIGN_SLICERS).agg(
        _contacts().alias("_n"), _conversions().alias("_conv"), F.sum(minutes).alias("_min"),
        F.count(minutes).alias("_min_n"), F.count(F.when(success, F.lit(1))).alias("_s_n"),
        F.coalesce(F.sum(F.when(success, F.col("es_conversion"))), F.lit(0)).alias("_s_conv"))
    main = combos.cube(*CAMPAIGN_SLICERS).agg(
        F.sum("_n").cast("long").alias("contact_count"), F.sum("_conv").cast("long").alias("conversion_count"),
        rate(F.sum("_conv"), F.sum("_n")).alias("conversion_rate"),
        safe_fraction(F.sum("_min"), F.sum("_min_n")).alias("avg_call_minutes"),
        (F.grouping(month) + F.grouping(outcome) * 2 + F.grouping(channel) * 4 + F.grouping(marital) * 8)
        .cast("int").alias("grouping_mask"))
    prior = combos.cube(month, channel, marital).agg(
        rate(F.sum("_s_conv"), F.sum("_s_n")).alias("prior_success_rate"),
        (F.grouping(month) + F.grouping(channel) * 4 + F.grouping(marital) * 8).cast("int").alias("_mask3"))
    prior = prior.select("_mask3", F.col(month).alias("_m"), F.col(channel).alias("_c"), F.col(marital).alias("_s"),
                         "prior_success_rate")
    joined = main.join(
        prior,
        (F.col("grouping_mask").bitwiseAND(F.lit(~2)) == F.col("_mask3"))
        & F.col(month).eqNullSafe(F.col("_m")) & F.col(channel).eqNullSafe(F.col("_c"))
        & F.col(marital).eqNullSafe(F.col("_s")), "left")
    return joined.select("grouping_mask", *CAMPAIGN_SLICERS, "contact_count", "conversion_count",
                         "conversion_rate", "avg_call_minutes",
                         F.coalesce("prior_success_rate", F.lit(0.0)).alias("prior_success_rate"))


# ---------------------------------------------------------------- measures under slicers

class Measure:
    """An aggregate Column plus the slicer columns whose filters it replaces
    (its own condition on that column wins, like a report measure that fixes
    a filter)."""

    def __init__(self, expr: Column, overrides: tuple[str, ...] = ()):
        self.expr = expr
        self.overrides = tuple(overrides)


def order_count() -> Column:
    """Distinct orders among the rows."""
    return F.countDistinct("order_id")


def report_aov() -> Column:
    """Net revenue of all statuses per distinct order, unrounded; NULL without orders."""
    return safe_fraction(F.sum("net_revenue"), F.countDistinct("order_id"))


def cancellation_share() -> Column:
    """Distinct invalid orders over distinct orders; 0 when none is invalid."""
    invalid = F.countDistinct(F.when(F.col("is_valid_sale") == 0, F.col("order_id")))
    return safe_fraction(invalid, F.countDistinct("order_id"))


def contact_count() -> Column:
    return F.count(F.lit(1))


def conversion_count() -> Column:
    return F.coalesce(F.sum("es_conversion"), F.lit(0))


def conversion_rate() -> Column:
    return rate(conversion_count(), contact_count())


def avg_call_minutes() -> Column:
    return _avg_minutes()


def prior_success_rate() -> Measure:
    """Conversion rate among contacts whose previous outcome was a success; it
    replaces any filter on the previous outcome."""
    return Measure(_prior_success_rate(), overrides=("resultado_campana_anterior",))


SALES_MEASURES = {"net_revenue": net_revenue, "order_count": order_count, "avg_order_value": report_aov,
                  "cancellation_share": cancellation_share}
CAMPAIGN_MEASURES = {"contact_count": contact_count, "conversion_count": conversion_count,
                     "conversion_rate": conversion_rate, "avg_call_minutes": avg_call_minutes,
                     "prior_success_rate": prior_success_rate}


def _filtered(view: DataFrame, filters: dict[str, list], skip: tuple[str, ...] = ()) -> DataFrame:
    for col, values in filters.items():
        if col not in skip:
            view = view.where(F.col(col).isin(list(values)))
    return view


def evaluate(view: DataFrame, measures: dict, by: tuple[str, ...] | list[str] = (),
             filters: dict[str, list] | None = None) -> DataFrame:
    """Recompute ``measures`` (name -> Column or Measure) per ``by`` group under
    slicer ``filters`` (column -> allowed values).

    Every measure is computed from the rows of its group; a Measure that
    overrides a slicer is computed without that filter and without grouping
    on that column, then joined back to its groups.
    """
    filters = filters or {}
    by = list(by)
    plain = {n: m for n, m in measures.items() if not isinstance(m, Measure)}
    special = {n: m for n, m in measures.items() if isinstance(m, Measure)}
    base = _filtered(view, filters)
    out = base.groupBy(*by).agg(*[m.alias(n) for n, m in plain.items()]) if plain else base.select(*by).distinct()
    for name, m in special.items():
        keys = [c for c in by if c not in m.overrides]
        part = _filtered(view, filters, m.overrides).groupBy(*keys).agg(m.expr.alias(name))
        if keys:
            cond = [out[k].eqNullSafe(part[k]) for k in keys]
            out = out.join(part, cond, "left").select(out["*"], part[name])
        else:
            out = out.crossJoin(part)
        if m.overrides == ("resultado_campana_anterior",):
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0.0)))
    return out.select(*by, *measures.keys())
