"""DuckDB SQL stating the expected result of jobs, over the raw tables
registered as views under their names (raw_orders, raw_order_items,
raw_contacts).

It is written independently of the Spark code, as one chain of CTEs per
warehouse, and the tests compare the jobs with it. Ties are broken exactly as
the jobs do, NULL order is always explicit, and rounded ratios use whole
numbers so both engines round the same halves.
"""

INVALID = "('cancelled', 'returned', 'cancelado', 'devuelto')"
YMD = "'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'"
NUMBER = r"'^-?[0-9]+(\.[0-9]+)?$'"
SIGNED_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def ratio(num: str, den: str, scale: int = 2, times: int = 1, precision: int = 38) -> str:
    """round_half_up(times * num / den, scale) from whole numbers; NULL when den is 0."""
    k = 10 ** scale * times
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"((abs({n}) * {2 * k} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    value = f"CAST({signed} AS DECIMAL(18,0))" + (f" * {1 / 10 ** scale:.{scale}f}" if scale else "")
    return f"(CASE WHEN {d} <> 0 THEN CAST({value} AS DECIMAL({precision},{scale})) END)"


def money_ratio(amount: str, den: str, scale: int = 2, precision: int = 38) -> str:
    return ratio(f"({amount}) * 100", f"({den}) * 100", scale, precision=precision)


def _sentence(c: str) -> str:
    return f"upper(left(trim({c}), 1)) || lower(substring(trim({c}), 2))"


def _desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


ORDER_FIELDS = ("order_id", "customer_id", "first_name", "last_name", "email", "city", "country",
                "signup_date", "segment", "order_date", "status", "discount_pct")
ITEM_FIELDS = ("order_item_id", "order_id", "product_id", "product_name", "category", "quantity", "unit_price")
CONTACT_FIELDS = ("age", "job", "marital", "education", "default_credito", "housing", "loan", "contact", "month",
                  "day_of_week", "duration", "campaign", "pdays", "previous", "poutcome", "emp_var_rate",
                  "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed", "y")

_DISCOUNT = "replace(replace(trim(discount_pct), '%', ''), ',', '.')"

SALES_CTES = f"""
o_ranked AS (
  SELECT *, trim(order_id) AS k,
         row_number() OVER (PARTITION BY trim(order_id) ORDER BY loaded_at DESC, {_desc(ORDER_FIELDS)}) AS rn
  FROM raw_orders WHERE order_id IS NOT NULL AND trim(order_id) <> ''
),
clean_orders AS (
  SELECT k AS order_id, trim(customer_id) AS customer_id,
         {_sentence('first_name')} AS first_name, {_sentence('last_name')} AS last_name,
         CASE WHEN email IS NULL OR trim(email) = '' THEN 'cliente_' || trim(customer_id) || '@sindatos.com'
              ELSE lower(trim(email)) END AS email,
         {_sentence('city')} AS city, upper(trim(country)) AS country,
         CASE WHEN regexp_matches(signup_date, {YMD}) THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END
           AS signup_date,
         coalesce(nullif(trim(segment), ''), 'sin segmento') AS segment,
         CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
         coalesce(nullif(lower(trim(status)), ''), 'desconocido') AS status,
         CAST(CASE WHEN regexp_matches({_DISCOUNT}, {NUMBER})
                   THEN coalesce(try_cast({_DISCOUNT} AS DECIMAL(5,2)), 0) ELSE 0 END AS DECIMAL(5,2)) AS discount_pct
  FROM o_ranked
  WHERE rn = 1 AND regexp_matches(order_date, {YMD}) AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
),
i_ranked AS (
  SELECT *, trim(order_item_id) AS k,
         row_number() OVER (PARTITION BY trim(order_item_id) ORDER BY loaded_at DESC, {_desc(ITEM_FIELDS)}) AS rn
  FROM raw_order_items WHERE order_item_id IS NOT NULL AND trim(order_item_id) <> ''
),
i_typed AS (
  SELECT k AS order_item_id, trim(order_id) AS order_id, trim(product_id) AS product_id,
         trim(product_name) AS product_name, coalesce(nullif(trim(category), ''), 'sin categoría') AS category,
         CASE WHEN regexp_matches(trim(quantity), '^[+-]?[0-9]+$')
              THEN coalesce(try_cast(trim(quantity) AS INTEGER), 0) ELSE 0 END AS quantity,
         CAST(CASE WHEN regexp_matches(trim(unit_price), {NUMBER})
                   THEN coalesce(try_cast(trim(unit_price) AS DECIMAL(10,2)), 0) ELSE 0 END AS DECIMAL(10,2))
           AS unit_price
  FROM i_ranked WHERE rn = 1 AND order_id IS NOT NULL AND trim(order_id) <> ''
),
clean_order_items AS (SELECT * FROM i_typed WHERE quantity > 0),
fact_sales AS (
  SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, o.order_date,
         CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_id, i.quantity, i.unit_price, o.discount_pct,
         CAST(round(i.quantity * i.unit_price, 2) AS DECIMAL(12,2)) AS gross_revenue,
         CAST(round(i.quantity * i.unit_price * o.discount_pct * 0.01, 2) AS DECIMAL(12,2)) AS discount_amount,
         CAST(round(i.quantity * i.unit_price - i.quantity * i.unit_price * o.discount_pct * 0.01, 2)
              AS DECIMAL(12,2)) AS net_revenue,
         o.status
  FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id
),
dim_customers AS (
  SELECT customer_id, first_name, last_name, email, city, country, signup_date, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn
    FROM clean_orders WHERE customer_id IS NOT NULL) WHERE rn = 1
),
dim_products AS (
  SELECT product_id, product_name, category, unit_price FROM (
    SELECT i.*, row_number() OVER (PARTITION BY i.product_id
                                   ORDER BY o.order_date DESC, i.order_id DESC, i.order_item_id DESC) AS rn
    FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id WHERE i.product_id IS NOT NULL)
  WHERE rn = 1
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day, strftime(d, '%A') AS day_of_week_name
  FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d
        FROM clean_orders HAVING count(*) > 0)
),
vw_sales_analysis AS (
  SELECT f.order_item_id, f.order_id, f.order_date, d.year, d.quarter, d.month, d.month_name, d.day_of_week_name,
         f.customer_id, c.first_name, c.last_name, c.email, c.city, c.country, c.segment, f.product_id,
         p.product_name, p.category, f.quantity, f.unit_price, f.discount_pct, f.gross_revenue, f.discount_amount,
         f.net_revenue, f.status, CASE WHEN f.status IN {INVALID} THEN 0 ELSE 1 END AS is_valid_sale
  FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
       JOIN dim_products p ON f.product_id = p.product_id JOIN dim_date d ON f.date_id = d.date_id
),
valid_lines AS (SELECT * FROM fact_sales WHERE status NOT IN {INVALID}),
monthly AS (
  SELECT strftime(order_date, '%Y-%m') AS sales_month, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS monthly_net_revenue
  FROM valid_lines GROUP BY 1
)"""


def _sales(select: str) -> str:
    return f"WITH {SALES_CTES}\n{select}"


_CUSTOMER_KPIS = f"""
SELECT c.customer_id, c.first_name, c.last_name, c.segment, c.country,
       CAST(coalesce(a.total_orders, 0) AS BIGINT) AS total_orders, a.first_order_date, a.last_order_date,
       CAST(a.last_order_date - a.first_order_date AS INTEGER) AS customer_lifespan_days,
       CAST(coalesce(v.ltv, 0) AS DECIMAL(12,2)) AS lifetime_value,
       {money_ratio('v.ltv', 'v.n', 2, 12)} AS avg_order_value,
       {ratio('a.total_orders * 30', '(a.last_order_date - a.first_order_date)', 2, precision=12)}
         AS purchase_frequency_monthly
FROM dim_customers c
LEFT JOIN (SELECT customer_id, count(*) AS total_orders, min(order_date) AS first_order_date,
                  max(order_date) AS last_order_date FROM clean_orders GROUP BY 1) a ON c.customer_id = a.customer_id
LEFT JOIN (SELECT customer_id, sum(net) AS ltv, count(*) AS n FROM (
             SELECT customer_id, order_id, sum(net_revenue) AS net FROM valid_lines GROUP BY 1, 2) GROUP BY 1) v
  ON c.customer_id = v.customer_id"""

_GROWTH = f"""
SELECT sales_month, monthly_net_revenue, cumulative_net_revenue, previous_month_revenue,
       {ratio('(monthly_net_revenue - previous_month_revenue) * 100', 'previous_month_revenue * 100', 2, 100, 12)}
         AS mom_growth_pct
FROM (SELECT sales_month, monthly_net_revenue,
             CAST(sum(monthly_net_revenue) OVER (ORDER BY sales_month ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2))
               AS cumulative_net_revenue,
             lag(monthly_net_revenue) OVER (ORDER BY sales_month) AS previous_month_revenue
      FROM monthly)"""

_TOTALS = """SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
                   CAST(sum(net_revenue) AS DECIMAL(18,2)) AS total_net_revenue FROM valid_lines GROUP BY 1"""

SALES_QUERIES = {
    "clean_orders": "SELECT * FROM clean_orders",
    "clean_order_items": "SELECT * FROM clean_order_items",
    "fact_sales": "SELECT * FROM fact_sales",
    "dim_customers": "SELECT * FROM dim_customers",
    "dim_products": "SELECT * FROM dim_products",
    "dim_date": "SELECT * FROM dim_date",
    "sales_analysis_view": "SELECT * FROM vw_sales_analysis",
    "customer_kpis": _CUSTOMER_KPIS,
    "revenue_summary": f"""
SELECT CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(18,2)) AS total_gross_revenue,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(18,2)) AS total_discount_amount,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) AS total_net_revenue,
       CAST(coalesce(sum(net_revenue) FILTER (WHERE status NOT IN {INVALID}), 0) AS DECIMAL(18,2))
         AS net_revenue_valid_orders
FROM fact_sales""",
    "average_order_value": f"""
SELECT {money_ratio('sum(net)', 'count(*)', 2, 18)} AS average_order_value
FROM (SELECT order_id, sum(net_revenue) AS net FROM valid_lines GROUP BY 1)""",
    "sales_volume": """
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold,
       CAST(count(DISTINCT product_id) AS BIGINT) AS total_distinct_products_sold FROM valid_lines""",
    "cancellation_rate": f"""
SELECT CAST(count(*) AS BIGINT) AS total_orders, CAST(count(*) FILTER (WHERE status IN {INVALID}) AS BIGINT)
         AS cancelled_or_returned_orders,
       {ratio(f'count(*) FILTER (WHERE status IN {INVALID})', 'count(*)', 2, 100, 5)} AS cancellation_rate_pct
FROM (SELECT DISTINCT order_id, status FROM fact_sales)""",
    "top_products": f"""
SELECT CAST(r AS INTEGER) AS sales_rank, product_id, product_name, category, total_units_sold, total_net_revenue
FROM (SELECT t.*, p.product_name, p.category, dense_rank() OVER (ORDER BY t.total_units_sold DESC) AS r
      FROM ({_TOTALS}) t JOIN dim_products p ON t.product_id = p.product_id) WHERE r <= 5""",
    "top_products_by_category": f"""
SELECT category, CAST(r AS INTEGER) AS sales_rank, product_id, product_name, total_units_sold, total_net_revenue
FROM (SELECT t.*, p.product_name, p.category,
             dense_rank() OVER (PARTITION BY p.category ORDER BY t.total_units_sold DESC) AS r
      FROM ({_TOTALS}) t JOIN dim_products p ON t.product_id = p.product_id) WHERE r <= 5""",
    "monthly_revenue": "SELECT * FROM monthly",
    "running_total_revenue": f"SELECT sales_month, monthly_net_revenue, cumulative_net_revenue FROM ({_GROWTH})",
    "monthly_growth": _GROWTH,
    "status_mix_by_month": f"""
SELECT s.sales_month, s.status, s.orders, s.net_revenue,
       {ratio('m.bad', 'm.total', 2, 100, 5)} AS month_cancellation_pct
FROM (SELECT strftime(order_date, '%Y-%m') AS sales_month, status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue FROM fact_sales GROUP BY 1, 2) s
JOIN (SELECT strftime(order_date, '%Y-%m') AS sales_month, count(DISTINCT order_id) AS total,
             count(DISTINCT order_id) FILTER (WHERE status IN {INVALID}) AS bad FROM fact_sales GROUP BY 1) m
  ON s.sales_month = m.sales_month""",
    "revenue_by_segment": """
SELECT segment, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue FROM vw_sales_analysis GROUP BY 1""",
    "revenue_by_location": """
SELECT country, city, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue FROM vw_sales_analysis GROUP BY 1, 2""",
    "imputed_email_count": """
SELECT CAST(count(*) FILTER (WHERE suffix(email, '@sindatos.com')) AS BIGINT) AS emails_imputados FROM clean_orders""",
}

QUERIES: dict[str, str] = {name: _sales(select) for name, select in SALES_QUERIES.items()}


def _asc(cols) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


def _whole(c: str, typ: str = "INTEGER", low=None, high=None) -> str:
    cast = f"try_cast({c} AS {typ})"
    cond = f"regexp_matches({c}, '^[0-9]+$')"
    if low is not None:
        cond += f" AND {cast} BETWEEN {low} AND {high}"
    return f"CASE WHEN {cond} THEN {cast} END"


def _indicator(c: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_matches({c}, {SIGNED_NUMBER}) THEN try_cast({c} AS DECIMAL({p},{s})) END"


def _unknown(c: str) -> str:
    return f"CASE WHEN lower(rtrim({c})) = 'unknown' THEN 'Sin Información' ELSE {c} END"


PROFILE = ("edad", "trabajo", "estado_civil", "nivel_educativo", "tiene_credito_default", "tiene_hipoteca",
           "tiene_prestamo_personal")
CAMPAIGN = ("tipo_contacto", "mes", "dia_semana", "resultado_campana_anterior")
CONTEXT = ("tasa_var_empleo", "indice_precios_consumidor", "indice_confianza_consumidor", "tasa_euribor_3m",
           "numero_empleados")
_MONTHS = ("(1, 'jan', 'Enero', 1, 'Q1'), (2, 'feb', 'Febrero', 2, 'Q1'), (3, 'mar', 'Marzo', 3, 'Q1'), "
           "(4, 'apr', 'Abril', 4, 'Q2'), (5, 'may', 'Mayo', 5, 'Q2'), (6, 'jun', 'Junio', 6, 'Q2'), "
           "(7, 'jul', 'Julio', 7, 'Q3'), (8, 'aug', 'Agosto', 8, 'Q3'), (9, 'sep', 'Septiembre', 9, 'Q3'), "
           "(10, 'oct', 'Octubre', 10, 'Q4'), (11, 'nov', 'Noviembre', 11, 'Q4'), "
           "(12, 'dec', 'Diciembre', 12, 'Q4')")
_HEAD = ("age", "job", "marital")

CAMPAIGN_CTES = f"""
c_collapsed AS (SELECT {', '.join(CONTACT_FIELDS)}, max(loaded_at) AS loaded_at FROM raw_contacts GROUP BY ALL),
c_numbered AS (
  SELECT *, row_number() OVER (ORDER BY {_asc(('loaded_at',) + _HEAD + tuple(c for c in CONTACT_FIELDS if c not in _HEAD))})
    AS contacto_id FROM c_collapsed
),
clean_contacts AS (
  SELECT CAST(contacto_id AS BIGINT) AS contacto_id, {_whole('age', low=0, high=255)} AS edad,
         {_unknown('job')} AS trabajo, {_unknown('marital')} AS estado_civil, {_unknown('education')} AS nivel_educativo,
         {_unknown('default_credito')} AS tiene_credito_default, {_unknown('housing')} AS tiene_hipoteca,
         {_unknown('loan')} AS tiene_prestamo_personal, contact AS tipo_contacto, month AS mes,
         day_of_week AS dia_semana, {_whole('duration', 'BIGINT')} AS duracion_segundos,
         {_whole('campaign')} AS campana_actual_contactos, {_whole('pdays')} AS pdays_original,
         CASE WHEN ({_whole('pdays')}) = 999 THEN 1 ELSE 0 END AS es_cliente_nuevo,
         CASE WHEN ({_whole('pdays')}) <> 999 THEN {_whole('pdays')} END AS dias_desde_ultimo_contacto,
         {_whole('previous')} AS contactos_previos, poutcome AS resultado_campana_anterior,
         {_indicator('emp_var_rate', 4, 1)} AS tasa_var_empleo,
         {_indicator('cons_price_idx', 6, 3)} AS indice_precios_consumidor,
         {_indicator('cons_conf_idx', 5, 1)} AS indice_confianza_consumidor,
         {_indicator('euribor3m', 6, 3)} AS tasa_euribor_3m, {_indicator('nr_employed', 8, 1)} AS numero_empleados,
         y AS y_original, CASE WHEN lower(rtrim(y)) = 'yes' THEN 1 ELSE 0 END AS es_conversion
  FROM c_numbered
),
dim_cliente AS (
  SELECT CAST(row_number() OVER (ORDER BY {_asc(PROFILE)}) AS BIGINT) AS cliente_id, edad,
         CASE WHEN edad < 30 THEN '18-29' WHEN edad < 40 THEN '30-39' WHEN edad < 50 THEN '40-49'
              WHEN edad < 60 THEN '50-59' ELSE '60+' END AS grupo_etario, {', '.join(PROFILE[1:])}
  FROM (SELECT DISTINCT {', '.join(PROFILE)} FROM clean_contacts)
),
dim_contexto AS (
  SELECT CAST(row_number() OVER (ORDER BY {_asc(('tasa_var_empleo', 'tasa_euribor_3m', 'indice_precios_consumidor',
                                                 'indice_confianza_consumidor', 'numero_empleados'))}) AS BIGINT)
           AS contexto_id, {', '.join(CONTEXT)}
  FROM (SELECT DISTINCT {', '.join(CONTEXT)} FROM clean_contacts)
),
dim_campana AS (
  SELECT CAST(row_number() OVER (ORDER BY {_asc(('mes', 'dia_semana', 'tipo_contacto', 'resultado_campana_anterior'))})
              AS BIGINT) AS campana_id, {', '.join(CAMPAIGN)}
  FROM (SELECT DISTINCT {', '.join(CAMPAIGN)} FROM clean_contacts)
),
dim_fecha AS (SELECT * FROM (VALUES {_MONTHS}) AS t(fecha_id, mes, nombre_mes, numero_mes, trimestre)),
fact_contactos AS (
  SELECT k.contacto_id, p.cliente_id, c.campana_id, x.contexto_id, m.fecha_id, k.duracion_segundos,
         {ratio('k.duracion_segundos', '60', 2, precision=6)} AS duracion_minutos, k.campana_actual_contactos,
         k.contactos_previos, k.es_cliente_nuevo, k.dias_desde_ultimo_contacto AS dias_ultimo_contacto, k.es_conversion
  FROM clean_contacts k
  JOIN dim_cliente p ON {' AND '.join(f'k.{a} = p.{a}' for a in PROFILE)}
  JOIN dim_campana c ON {' AND '.join(f'k.{a} = c.{a}' for a in CAMPAIGN)}
  JOIN dim_contexto x ON {' AND '.join(f'k.{a} = x.{a}' for a in CONTEXT)}
  JOIN dim_fecha m ON lower(rtrim(k.mes)) = m.mes
),
vw_analisis AS (
  SELECT f.contacto_id, p.edad, p.grupo_etario, p.trabajo, p.estado_civil, p.nivel_educativo,
         p.tiene_credito_default, p.tiene_hipoteca, p.tiene_prestamo_personal, c.tipo_contacto, c.mes, c.dia_semana,
         c.resultado_campana_anterior, m.nombre_mes, m.numero_mes, m.trimestre, {', '.join('x.' + a for a in CONTEXT)},
         f.duracion_segundos, f.duracion_minutos, f.campana_actual_contactos, f.contactos_previos,
         f.es_cliente_nuevo, f.dias_ultimo_contacto, f.es_conversion,
         CASE WHEN f.es_conversion = 1 THEN 'Conversión' ELSE 'Sin conversión' END AS es_campana_exitosa,
         CASE WHEN f.duracion_segundos < 60 THEN '< 1 min' WHEN f.duracion_segundos < 180 THEN '1-3 min'
              WHEN f.duracion_segundos < 300 THEN '3-5 min' WHEN f.duracion_segundos < 600 THEN '5-10 min'
              ELSE '10+ min' END AS categoria_duracion_llamada
  FROM fact_contactos f JOIN dim_cliente p ON f.cliente_id = p.cliente_id
       JOIN dim_campana c ON f.campana_id = c.campana_id JOIN dim_fecha m ON f.fecha_id = m.fecha_id
       JOIN dim_contexto x ON f.contexto_id = x.contexto_id
),
vw_kpis_clientes AS (
  SELECT trabajo, nivel_educativo, grupo_etario, estado_civil, CAST(count(*) AS BIGINT) AS total_contactos,
         CAST(sum(es_conversion) AS BIGINT) AS total_conversiones,
         {ratio('sum(es_conversion)', 'count(*)', 2, 100, 5)} AS tasa_conversion_pct,
         {money_ratio('sum(duracion_minutos)', 'count(duracion_minutos)', 2, 10)} AS duracion_media_minutos,
         {ratio('sum(campana_actual_contactos)', 'count(campana_actual_contactos)', 2, precision=10)}
           AS promedio_contactos_por_cliente
  FROM vw_analisis GROUP BY 1, 2, 3, 4
)"""


def _campaign(select: str) -> str:
    return f"WITH {CAMPAIGN_CTES}\n{select}"


def _triple(rate_name: str = "tasa_conversion_pct") -> str:
    return (f"CAST(count(*) AS BIGINT) AS total_contactos, CAST(coalesce(sum(es_conversion), 0) AS BIGINT) AS "
            f"total_conversiones, {ratio('coalesce(sum(es_conversion), 0)', 'count(*)', 2, 100, 5)} AS {rate_name}")


def _by(*cols: str) -> str:
    return f"SELECT {', '.join(cols)}, {_triple()} FROM vw_analisis GROUP BY ALL"


def _quartile(value: str, tile: str, lo: str, hi: str, scale: int) -> str:
    return f"""
SELECT CAST(t AS INTEGER) AS {tile}, CAST(round(min({value}), {scale}) AS DECIMAL(8,{scale})) AS {lo},
       CAST(round(max({value}), {scale}) AS DECIMAL(8,{scale})) AS {hi}, {_triple()}
FROM (SELECT *, ntile(4) OVER (ORDER BY {value} ASC NULLS FIRST, contacto_id ASC) AS t FROM vw_analisis)
GROUP BY t"""


def _rate(num: str = "sum(es_conversion)", den: str = "count(*)") -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif({den}, 0), 0)"


_SEGMENT_ORDER = ("tasa_conversion_pct DESC, trabajo ASC NULLS FIRST, nivel_educativo ASC NULLS FIRST, "
                  "grupo_etario ASC NULLS FIRST, estado_civil ASC NULLS FIRST")

CAMPAIGN_QUERIES = {
    "clean_contacts": "SELECT * FROM clean_contacts",
    "dim_profile": "SELECT * FROM dim_cliente",
    "dim_context": "SELECT * FROM dim_contexto",
    "dim_campaign": "SELECT * FROM dim_campana",
    "fact_contacts": "SELECT * FROM fact_contactos",
    "campaign_analysis_view": "SELECT * FROM vw_analisis",
    "segment_kpis": "SELECT * FROM vw_kpis_clientes",
    "conversion_overall": f"SELECT {_triple('tasa_conversion_global_pct')} FROM vw_analisis",
    "conversion_by_channel": _by("tipo_contacto"),
    "conversion_by_previous_outcome": _by("resultado_campana_anterior"),
    "conversion_by_weekday": _by("dia_semana"),
    "conversion_by_age_band_channel": _by("grupo_etario", "tipo_contacto"),
    "conversion_by_euribor_quartile": _quartile("tasa_euribor_3m", "cuartil_euribor", "euribor_min", "euribor_max", 3),
    "conversion_by_confidence_quartile": _quartile("indice_confianza_consumidor", "cuartil_confianza",
                                                   "confianza_min", "confianza_max", 1),
    "top_segments": f"""
SELECT CAST(row_number() OVER (ORDER BY {_SEGMENT_ORDER}) AS INTEGER) AS segment_rank, trabajo, nivel_educativo,
       grupo_etario, estado_civil, total_contactos, total_conversiones, tasa_conversion_pct
FROM vw_kpis_clientes WHERE total_contactos >= 30 ORDER BY segment_rank LIMIT 5""",
    "segment_table": f"""
SELECT CAST(row_number() OVER (ORDER BY {_SEGMENT_ORDER}) AS BIGINT) AS segment_rank, trabajo, nivel_educativo,
       grupo_etario, estado_civil, total_contactos, total_conversiones, tasa_conversion_pct FROM vw_kpis_clientes""",
    "duration_by_outcome": f"""
SELECT es_campana_exitosa, CAST(count(*) AS BIGINT) AS total_contactos,
       {money_ratio('sum(duracion_minutos)', 'count(duracion_minutos)', 2, 10)} AS duracion_media_minutos,
       {ratio('sum(duracion_segundos)', 'count(duracion_segundos)', 0, precision=10)} AS duracion_media_segundos
FROM vw_analisis GROUP BY 1""",
    "campaign_cards": f"""
SELECT CAST(count(*) AS BIGINT) AS contact_count, CAST(coalesce(sum(es_conversion), 0) AS BIGINT) AS conversion_count,
       {_rate()} AS conversion_rate, CAST(avg(duracion_minutos) AS DOUBLE) AS avg_call_minutes,
       {_rate("sum(es_conversion) FILTER (WHERE lower(rtrim(resultado_campana_anterior)) = 'success')",
              "count(*) FILTER (WHERE lower(rtrim(resultado_campana_anterior)) = 'success')")} AS prior_success_rate
FROM vw_analisis""",
    "campaign_monthly_trend": f"""
SELECT numero_mes, nombre_mes, CAST(count(*) AS BIGINT) AS contact_count, {_rate()} AS conversion_rate
FROM vw_analisis GROUP BY 1, 2""",
    "conversion_by_job": f"SELECT trabajo, CAST(count(*) AS BIGINT) AS contact_count, {_rate()} AS conversion_rate "
                         "FROM vw_analisis GROUP BY 1",
    "conversion_by_education": f"SELECT nivel_educativo, CAST(count(*) AS BIGINT) AS contact_count, {_rate()} AS "
                               "conversion_rate FROM vw_analisis GROUP BY 1",
    "contact_effort": f"SELECT campana_actual_contactos, categoria_duracion_llamada, CAST(count(*) AS BIGINT) AS "
                      f"contact_count, {_rate()} AS conversion_rate FROM vw_analisis GROUP BY 1, 2",
    "weekday_channel_conversion": f"SELECT dia_semana, tipo_contacto, CAST(count(*) AS BIGINT) AS contact_count, "
                                  f"{_rate()} AS conversion_rate FROM vw_analisis GROUP BY 1, 2",
    "macro_monthly_trend": f"""
SELECT numero_mes, nombre_mes, CAST(count(*) AS BIGINT) AS contact_count, {_rate()} AS conversion_rate,
       CAST(avg(tasa_euribor_3m) AS DOUBLE) AS avg_euribor, CAST(avg(indice_confianza_consumidor) AS DOUBLE)
         AS avg_confidence
FROM vw_analisis GROUP BY 1, 2""",
    "unknown_audit": """
SELECT trabajo, CAST(count(*) AS BIGINT) AS total FROM clean_contacts WHERE trabajo = 'Sin Información' GROUP BY 1""",
    "sentinel_audit": """
SELECT es_cliente_nuevo, CAST(count(*) AS BIGINT) AS total, min(pdays_original) AS min_pdays,
       max(pdays_original) AS max_pdays FROM clean_contacts GROUP BY 1""",
    "target_audit": """
SELECT y_original, es_conversion, CAST(count(*) AS BIGINT) AS total FROM clean_contacts GROUP BY 1, 2""",
}

QUERIES.update({name: _campaign(select) for name, select in CAMPAIGN_QUERIES.items()})


def _both(select: str) -> str:
    return f"WITH {SALES_CTES},\n{CAMPAIGN_CTES}\n{select}"


def _count(table: str, label: str, column: str = "row_count", label_col: str = "table_name") -> str:
    return f"SELECT '{label}' AS {label_col}, CAST(count(*) AS BIGINT) AS {column} FROM {table}"


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


def _pk(table: str, label: str, key: str) -> str:
    return f"""SELECT '{label}' AS table_name, '{key}' AS key_column,
       CAST(coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(coalesce(sum(n) FILTER (WHERE {key} IS NOT NULL AND n > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY 1)"""


def _fk(fact: str, fact_label: str, key: str, dim: str, dim_label: str) -> str:
    return f"""SELECT '{fact_label}' AS fact_table, '{key}' AS key_column, '{dim_label}' AS dim_table,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM {fact} f WHERE f.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})"""


def _column_checks(table: str, label: str, checks) -> str:
    return _union(f"SELECT '{label}' AS table_name, '{col}' AS column_name, '{name}' AS check_name, "
                  f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS violations FROM {table}"
                  for col, name, pred in checks)


_ORDER_LENGTHS = (("order_id", 20), ("customer_id", 20), ("first_name", 100), ("last_name", 100), ("email", 150),
                  ("city", 100), ("country", 100), ("segment", 50), ("status", 30))
_ITEM_LENGTHS = (("order_item_id", 20), ("order_id", 20), ("product_id", 20), ("product_name", 150),
                 ("category", 100))
_RANGES = (("edad", 0, 255), ("campana_actual_contactos", 0, 65535), ("pdays_original", 0, 65535),
           ("contactos_previos", 0, 65535), ("duracion_segundos", 0, 4294967295))

_SALES_LAYERS = (("clean_orders", "clean_orders"), ("clean_order_items", "clean_order_items"),
                 ("dim_customers", "dim_customers"), ("dim_products", "dim_products"), ("dim_date", "dim_date"),
                 ("fact_sales", "fact_sales"), ("vw_sales_analysis", "vw_sales_analysis"))
_CAMPAIGN_LAYERS = (("clean_campanas_banco", "clean_contacts"), ("dim_cliente", "dim_cliente"),
                    ("dim_contexto_socioeconomico", "dim_contexto"), ("dim_campana", "dim_campana"),
                    ("dim_fecha", "dim_fecha"), ("fact_contactos_campana", "fact_contactos"),
                    ("vw_analisis_campanas", "vw_analisis"), ("vw_kpis_clientes", "vw_kpis_clientes"))

_SALES_MEASURES = """CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) AS net_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(net_revenue) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       CAST(count(DISTINCT order_id) FILTER (WHERE is_valid_sale = 0) AS DOUBLE)
         / nullif(count(DISTINCT order_id), 0) AS cancellation_share"""

_SUCCESS = "lower(rtrim(resultado_campana_anterior)) = 'success'"

MORE_SALES = {
    "sales_cards": f"SELECT {_SALES_MEASURES} FROM vw_sales_analysis",
    "revenue_trend": """
SELECT CASE WHEN grouping(quarter) = 1 THEN 'year' WHEN grouping(month) = 1 THEN 'quarter'
            WHEN grouping(order_date) = 1 THEN 'month' ELSE 'day' END AS level,
       year, quarter, month, order_date, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue
FROM vw_sales_analysis
GROUP BY GROUPING SETS ((year), (year, quarter), (year, quarter, month), (year, quarter, month, order_date))""",
    "category_month_matrix": "SELECT category, " + ", ".join(
        f"CAST(sum(net_revenue) FILTER (WHERE month = {m}) AS DECIMAL(18,2)) AS m{m:02d}" for m in range(1, 13))
    + " FROM vw_sales_analysis GROUP BY 1",
    "product_units": """
SELECT product_id, product_name, units, CAST(dense_rank() OVER (ORDER BY units DESC) AS INTEGER) AS units_rank
FROM (SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units FROM vw_sales_analysis GROUP BY 1, 2)""",
    "frequency_vs_value": f"SELECT customer_id, purchase_frequency_monthly, lifetime_value FROM ({_CUSTOMER_KPIS})",
    "customer_table": f"""SELECT customer_id, first_name, last_name, segment, lifetime_value, avg_order_value
FROM ({_CUSTOMER_KPIS})""",
    "sales_measures_by_slicer": f"""
SELECT CAST(grouping(segment) + 2 * grouping(country) + 4 * grouping(category) + 8 * grouping(year)
            + 16 * grouping(status) AS INTEGER) AS grouping_mask,
       segment, country, category, year, status, {_SALES_MEASURES}
FROM vw_sales_analysis GROUP BY CUBE (segment, country, category, year, status)""",
    "monthly_growth_by_category": f"""
SELECT category, sales_month, monthly_net_revenue, cumulative_net_revenue, previous_month_revenue,
       {ratio('(monthly_net_revenue - previous_month_revenue) * 100', 'previous_month_revenue * 100', 2, 100, 12)}
         AS mom_growth_pct
FROM (SELECT category, sales_month, monthly_net_revenue,
             CAST(sum(monthly_net_revenue) OVER (PARTITION BY category ORDER BY sales_month ROWS UNBOUNDED PRECEDING)
                  AS DECIMAL(18,2)) AS cumulative_net_revenue,
             lag(monthly_net_revenue) OVER (PARTITION BY category ORDER BY sales_month) AS previous_month_revenue
      FROM (SELECT category, strftime(order_date, '%Y-%m') AS sales_month,
                   CAST(sum(net_revenue) AS DECIMAL(18,2)) AS monthly_net_revenue
            FROM vw_sales_analysis WHERE is_valid_sale = 1 GROUP BY 1, 2))""",
    "orders_delivery_merge": "SELECT * FROM clean_orders",
    "orders_stream_latest": "SELECT * FROM clean_orders",
    "order_lines_delivery_merge": "SELECT * FROM clean_order_items",
    "monthly_revenue_stream": "SELECT * FROM monthly",
    "sales_staging_load": _union([_count("raw_orders", "stg_orders", "rows_loaded"),
                                  _count("raw_order_items", "stg_order_items", "rows_loaded")]),
    "sales_rebuild": _union([_count("raw_orders", "stg_orders"), _count("raw_order_items", "stg_order_items")]
                            + [_count(t, label) for label, t in _SALES_LAYERS]
                            + [_count("dim_customers", "vw_customer_kpis")]),
}

MORE_CAMPAIGN = {
    "contact_effort_matrix": "SELECT campana_actual_contactos, " + ", ".join(
        f"CAST(sum(es_conversion) FILTER (WHERE categoria_duracion_llamada = '{band}') AS DOUBLE) / "
        f"nullif(count(*) FILTER (WHERE categoria_duracion_llamada = '{band}'), 0) AS {name}"
        for name, band in (("lt_1_min", "< 1 min"), ("min_1_3", "1-3 min"), ("min_3_5", "3-5 min"),
                           ("min_5_10", "5-10 min"), ("min_10_plus", "10+ min")))
    + " FROM vw_analisis GROUP BY 1",
    "loan_heatmap": "SELECT tiene_hipoteca, " + ", ".join(
        f"CAST(sum(es_conversion) FILTER (WHERE tiene_prestamo_personal = '{v}') AS DOUBLE) / "
        f"nullif(count(*) FILTER (WHERE tiene_prestamo_personal = '{v}'), 0) AS {name}"
        for name, v in (("loan_no", "no"), ("loan_yes", "yes"), ("loan_sin_informacion", "Sin Información")))
    + " FROM vw_analisis GROUP BY 1",
    "campaign_measures_by_slicer": f"""
SELECT m.grouping_mask, m.numero_mes, m.resultado_campana_anterior, m.tipo_contacto, m.estado_civil,
       m.contact_count, m.conversion_count, m.conversion_rate, m.avg_call_minutes,
       coalesce(p.prior_success_rate, 0) AS prior_success_rate
FROM (SELECT CAST(grouping(numero_mes) + 2 * grouping(resultado_campana_anterior) + 4 * grouping(tipo_contacto)
                  + 8 * grouping(estado_civil) AS INTEGER) AS grouping_mask,
             numero_mes, resultado_campana_anterior, tipo_contacto, estado_civil,
             CAST(count(*) AS BIGINT) AS contact_count, CAST(sum(es_conversion) AS BIGINT) AS conversion_count,
             {_rate()} AS conversion_rate, CAST(avg(duracion_minutos) AS DOUBLE) AS avg_call_minutes
      FROM vw_analisis GROUP BY CUBE (numero_mes, resultado_campana_anterior, tipo_contacto, estado_civil)) m
LEFT JOIN (SELECT CAST(grouping(numero_mes) + 4 * grouping(tipo_contacto) + 8 * grouping(estado_civil) AS INTEGER)
                    AS mask, numero_mes, tipo_contacto, estado_civil,
                  {_rate(f"sum(es_conversion) FILTER (WHERE {_SUCCESS})", f"count(*) FILTER (WHERE {_SUCCESS})")}
                    AS prior_success_rate
           FROM vw_analisis GROUP BY CUBE (numero_mes, tipo_contacto, estado_civil)) p
  ON (m.grouping_mask & ~2) = p.mask AND m.numero_mes IS NOT DISTINCT FROM p.numero_mes
     AND m.tipo_contacto IS NOT DISTINCT FROM p.tipo_contacto AND m.estado_civil IS NOT DISTINCT FROM p.estado_civil""",
    "conversion_by_channel_stream": _by("tipo_contacto"),
    "campaign_staging_load": _count("raw_contacts", "stg_campanas_banco", "rows_loaded"),
    "campaign_rebuild": _union([_count("raw_contacts", "stg_campanas_banco")]
                               + [_count(t, label) for label, t in _CAMPAIGN_LAYERS]),
}

BOTH = {
    "staging_counts": _union([_count("raw_orders", "stg_orders", "rows_loaded"),
                              _count("raw_order_items", "stg_order_items", "rows_loaded"),
                              _count("raw_contacts", "stg_campanas_banco", "rows_loaded")]),
    "cleaning_counts": _union(
        f"SELECT '{e}' AS entity, CAST((SELECT count(*) FROM {raw}) AS BIGINT) AS staging_rows, "
        f"CAST((SELECT count(*) FROM {clean}) AS BIGINT) AS clean_rows, "
        f"CAST((SELECT count(*) FROM {raw}) - (SELECT count(*) FROM {clean}) AS BIGINT) AS removed_rows"
        for e, raw, clean in (("orders", "raw_orders", "clean_orders"),
                              ("order_items", "raw_order_items", "clean_order_items"),
                              ("contacts", "raw_contacts", "clean_contacts"))),
    "model_counts": _union(_count(t, label) for label, t in (
        ("dim_customers", "dim_customers"), ("dim_products", "dim_products"), ("dim_date", "dim_date"),
        ("fact_sales", "fact_sales"), ("clean_campanas_banco", "clean_contacts"), ("dim_cliente", "dim_cliente"),
        ("dim_contexto_socioeconomico", "dim_contexto"), ("dim_campana", "dim_campana"), ("dim_fecha", "dim_fecha"),
        ("fact_contactos_campana", "fact_contactos"))),
    "primary_key_check": _union(_pk(t, label, k) for label, t, k in (
        ("clean_orders", "clean_orders", "order_id"), ("clean_order_items", "clean_order_items", "order_item_id"),
        ("dim_customers", "dim_customers", "customer_id"), ("dim_products", "dim_products", "product_id"),
        ("dim_date", "dim_date", "date_id"), ("fact_sales", "fact_sales", "order_item_id"),
        ("clean_campanas_banco", "clean_contacts", "contacto_id"), ("dim_cliente", "dim_cliente", "cliente_id"),
        ("dim_contexto_socioeconomico", "dim_contexto", "contexto_id"),
        ("dim_campana", "dim_campana", "campana_id"), ("dim_fecha", "dim_fecha", "fecha_id"),
        ("fact_contactos_campana", "fact_contactos", "contacto_id"))),
    "foreign_key_check": _union([
        _fk("fact_sales", "fact_sales", "customer_id", "dim_customers", "dim_customers"),
        _fk("fact_sales", "fact_sales", "product_id", "dim_products", "dim_products"),
        _fk("fact_sales", "fact_sales", "date_id", "dim_date", "dim_date"),
        _fk("fact_contactos", "fact_contactos_campana", "cliente_id", "dim_cliente", "dim_cliente"),
        _fk("fact_contactos", "fact_contactos_campana", "campana_id", "dim_campana", "dim_campana"),
        _fk("fact_contactos", "fact_contactos_campana", "contexto_id", "dim_contexto", "dim_contexto_socioeconomico"),
        _fk("fact_contactos", "fact_contactos_campana", "fecha_id", "dim_fecha", "dim_fecha")]),
    "column_contract_check": _union([
        _column_checks("clean_orders", "clean_orders", [(c, "max_length", f"length({c}) > {n}") for c, n in _ORDER_LENGTHS]
                + [("order_id", "not_null", "order_id IS NULL"), ("order_date", "not_null", "order_date IS NULL")]),
        _column_checks("clean_order_items", "clean_order_items",
                [(c, "max_length", f"length({c}) > {n}") for c, n in _ITEM_LENGTHS]
                + [("order_item_id", "not_null", "order_item_id IS NULL"), ("order_id", "not_null", "order_id IS NULL")]),
        _column_checks("clean_contacts", "clean_campanas_banco",
                [(c, "range", f"{c} < {lo} OR {c} > {hi}") for c, lo, hi in _RANGES])]),
}

QUERIES.update({name: _sales(select) for name, select in MORE_SALES.items()})
QUERIES.update({name: _campaign(select) for name, select in MORE_CAMPAIGN.items()})
QUERIES.update({name: _both(select) for name, select in BOTH.items()})


ADDED_SALES = {
    "repeat_purchase_by_cohort": f"""
SELECT strftime(f.first_order_date, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n.next_order_date - f.first_order_date <= 30) AS BIGINT) AS repeat_30d,
       CAST(count(*) FILTER (WHERE n.next_order_date - f.first_order_date <= 60) AS BIGINT) AS repeat_60d,
       CAST(count(*) FILTER (WHERE n.next_order_date - f.first_order_date <= 90) AS BIGINT) AS repeat_90d,
       {ratio("count(*) FILTER (WHERE n.next_order_date - f.first_order_date <= 90)", "count(*)", 2, 100, 5)}
         AS repeat_90d_pct
FROM (SELECT customer_id, min(order_date) AS first_order_date FROM clean_orders
      WHERE status NOT IN {INVALID} AND customer_id IS NOT NULL GROUP BY 1) f
LEFT JOIN (SELECT o.customer_id, min(o.order_date) AS next_order_date
           FROM clean_orders o JOIN (SELECT customer_id, min(order_date) AS d FROM clean_orders
                                     WHERE status NOT IN {INVALID} GROUP BY 1) m
             ON o.customer_id = m.customer_id AND o.order_date > m.d
           WHERE o.status NOT IN {INVALID} GROUP BY 1) n ON f.customer_id = n.customer_id
GROUP BY 1""",
    "product_price_drift": f"""
SELECT product_id, lines, first_order_date, first_price, latest_order_date, latest_price,
       CAST(latest_price - first_price AS DECIMAL(11,2)) AS price_change,
       {ratio("(latest_price - first_price) * 100", "first_price * 100", 2, 100, 12)} AS price_change_pct
FROM (SELECT product_id, CAST(count(*) AS BIGINT) AS lines,
             arg_min(order_date, (order_date, order_id, order_item_id)) AS first_order_date,
             arg_min(unit_price, (order_date, order_id, order_item_id)) AS first_price,
             arg_max(order_date, (order_date, order_id, order_item_id)) AS latest_order_date,
             arg_max(unit_price, (order_date, order_id, order_item_id)) AS latest_price
      FROM fact_sales WHERE product_id IS NOT NULL GROUP BY 1)""",
}

ADDED_SALES["customer_segment_migration"] = """
SELECT first_segment, latest_segment, CAST(count(*) AS BIGINT) AS customers,
       CASE WHEN first_segment = latest_segment THEN 0 ELSE 1 END AS changed
FROM (SELECT customer_id, arg_min(segment, (order_date, order_id)) AS first_segment,
             arg_max(segment, (order_date, order_id)) AS latest_segment
      FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY 1)
GROUP BY 1, 2"""

ADDED_CAMPAIGN = {
    "contact_fatigue": f"""
SELECT campana_actual_contactos, total_contactos, total_conversiones, tasa_conversion_pct,
       CAST(cc AS BIGINT) AS cumulative_contactos, CAST(cv AS BIGINT) AS cumulative_conversiones,
       {ratio("cv", "cc", 2, 100, 5)} AS cumulative_tasa_pct
FROM (SELECT *, sum(total_contactos) OVER (ORDER BY campana_actual_contactos ROWS UNBOUNDED PRECEDING) AS cc,
             sum(total_conversiones) OVER (ORDER BY campana_actual_contactos ROWS UNBOUNDED PRECEDING) AS cv
      FROM ({_by("campana_actual_contactos")} HAVING campana_actual_contactos IS NOT NULL))""",
}

QUERIES.update({name: _sales(select) for name, select in ADDED_SALES.items()})
QUERIES.update({name: _campaign(select) for name, select in ADDED_CAMPAIGN.items()})


# ---------------------------------------------------------------- customers, baskets, audits and drivers

CUSTOMER_HISTORY = _sales("""
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, email, city, country,
       signup_date, segment, order_date AS valid_from, CAST(lead(order_date) OVER w - 1 AS DATE) AS valid_to,
       lead(order_date) OVER w IS NULL AS is_current
FROM (SELECT *, lag((first_name, last_name, email, city, country, signup_date, segment)) OVER (
                  PARTITION BY customer_id ORDER BY order_date) AS before
      FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id DESC) AS place
            FROM clean_orders WHERE customer_id IS NOT NULL) WHERE place = 1)
WHERE before IS DISTINCT FROM (first_name, last_name, email, city, country, signup_date, segment)
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)""")

CUSTOMER_IDENTITY_GROUPS = f"""WITH RECURSIVE {SALES_CTES},
uses AS (SELECT DISTINCT customer_id, email FROM clean_orders WHERE customer_id <> '' AND email NOT LIKE '%@sindatos.com'),
linked AS (SELECT DISTINCT customer_id, customer_id AS other FROM clean_orders WHERE customer_id <> ''
           UNION SELECT l.customer_id, b.customer_id FROM linked l JOIN uses a ON a.customer_id = l.other
                 JOIN uses b ON a.email = b.email),
grouped AS (SELECT customer_id, min(other) AS group_id FROM linked GROUP BY 1),
worth AS (SELECT g.customer_id, g.group_id, coalesce(v.net, 0) AS net FROM grouped g
          LEFT JOIN (SELECT customer_id, sum(net_revenue) AS net FROM valid_lines GROUP BY 1) v USING (customer_id))
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       CAST(sum(net) OVER (PARTITION BY group_id) AS DECIMAL(18,2)) AS group_lifetime_value FROM worth"""

CUSTOMER_RFM = _sales("""
SELECT customer_id, CAST(max(last_order) OVER () - last_order AS INTEGER) AS recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM (SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS frequency,
             CAST(sum(net_revenue) AS DECIMAL(18,2)) AS monetary
      FROM valid_lines WHERE customer_id IS NOT NULL GROUP BY 1)""")

PRODUCTS_BOUGHT_TOGETHER = _sales("""
, sold AS (SELECT DISTINCT order_id, product_id FROM valid_lines WHERE product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS orders FROM sold GROUP BY 1)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
       p.orders_together * CAST((SELECT count(DISTINCT order_id) FROM sold) AS DOUBLE) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM sold x JOIN sold y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2) p
JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b""")

LOAD_AUDIT = f"""WITH {SALES_CTES},
{CAMPAIGN_CTES},
o_all AS (SELECT *, row_number() OVER (PARTITION BY trim(order_id) ORDER BY loaded_at DESC, {_desc(ORDER_FIELDS)}) AS place
          FROM raw_orders),
i_all AS (SELECT *, row_number() OVER (PARTITION BY trim(order_item_id) ORDER BY loaded_at DESC, {_desc(ITEM_FIELDS)}) AS place
          FROM raw_order_items),
c_all AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(CONTACT_FIELDS)} ORDER BY loaded_at DESC) AS place FROM raw_contacts),
in_fact AS (SELECT c.* FROM c_numbered c JOIN fact_contactos f ON c.contacto_id = f.contacto_id)
SELECT entity, load_date, outcome, count(*) AS row_count FROM (
  SELECT 'orders' AS entity, CAST(loaded_at AS DATE) AS load_date,
         CASE WHEN coalesce(trim(order_id), '') = '' THEN 'missing key' WHEN place > 1 THEN 'superseded'
              WHEN trim(order_id) NOT IN (SELECT order_id FROM clean_orders) THEN 'invalid date' ELSE 'kept' END AS outcome
  FROM o_all
  UNION ALL
  SELECT 'order_items', CAST(loaded_at AS DATE),
         CASE WHEN coalesce(trim(order_item_id), '') = '' THEN 'missing key' WHEN place > 1 THEN 'superseded'
              WHEN coalesce(trim(order_id), '') = '' THEN 'missing order'
              WHEN trim(order_item_id) NOT IN (SELECT order_item_id FROM clean_order_items) THEN 'quantity not positive'
              WHEN trim(order_item_id) NOT IN (SELECT order_item_id FROM fact_sales) THEN 'unknown order' ELSE 'kept' END
  FROM i_all
  UNION ALL
  SELECT 'contacts', CAST(a.loaded_at AS DATE),
         CASE WHEN place > 1 THEN 'superseded' WHEN f.contacto_id IS NULL THEN 'no dimension' ELSE 'kept' END
  FROM c_all a LEFT JOIN in_fact f ON {' AND '.join(f'a.{c} IS NOT DISTINCT FROM f.{c}' for c in CONTACT_FIELDS)}
) GROUP BY 1, 2, 3"""

_DRIVERS = ("grupo_etario", "trabajo", "estado_civil", "nivel_educativo", "tiene_credito_default", "tiene_hipoteca",
            "tiene_prestamo_personal", "tipo_contacto", "nombre_mes", "dia_semana", "resultado_campana_anterior",
            "es_cliente_nuevo")

CONVERSION_DRIVERS = _campaign(f"""
, pairs AS ({_union(f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, es_conversion AS outcome FROM vw_analisis"
                    for a in _DRIVERS)}),
by_value AS (SELECT attribute, value, count(*) AS r FROM pairs GROUP BY 1, 2),
by_outcome AS (SELECT attribute, outcome, count(*) AS c FROM pairs GROUP BY 1, 2),
cells AS (SELECT attribute, value, outcome, count(*) AS o FROM pairs GROUP BY 1, 2, 3),
sums AS (SELECT v.attribute, count(DISTINCT v.value) AS distinct_values, count(DISTINCT u.outcome) AS outcomes, sum(v.r) / count(DISTINCT u.outcome) AS n,
                sum(power(coalesce(o, 0) - r * c / t.n, 2) / (r * c / t.n)) AS chi
         FROM by_value v JOIN by_outcome u ON v.attribute = u.attribute CROSS JOIN (SELECT CAST(count(*) AS DOUBLE) AS n FROM vw_analisis) t
         LEFT JOIN cells x ON x.attribute = v.attribute AND x.value = v.value AND x.outcome = u.outcome GROUP BY 1)
SELECT attribute, distinct_values, CASE WHEN distinct_values > 1 AND outcomes > 1 THEN chi END AS chi_square,
       CASE WHEN distinct_values > 1 AND outcomes > 1 THEN sqrt(chi / n) END AS cramers_v FROM sums""")

COLUMN_PROFILE = _union(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
       count(*) FILTER (WHERE trim({c}, ' ') = '') AS blank_count,
       count(*) FILTER (WHERE trim({c}, ' ') <> '' AND trim({c}, ' ') <> {c}) AS padded_count, count(DISTINCT {c}) AS distinct_count,
       CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length,
       (SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, {c} LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1), 0) AS top_count
FROM {table}""" for table, fields in (("raw_orders", ORDER_FIELDS), ("raw_order_items", ITEM_FIELDS), ("raw_contacts", CONTACT_FIELDS))
    for c in fields)

ORDER_STATUS_FLOW = f"""
WITH states AS (
  SELECT trim(order_id) AS k, loaded_at, coalesce(nullif(lower(trim(status)), ''), 'desconocido') AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY trim(order_id), loaded_at ORDER BY {_desc(ORDER_FIELDS)}) AS place
    FROM raw_orders WHERE trim(order_id) <> '') WHERE place = 1),
begun AS (SELECT * FROM (SELECT *, lag(status) OVER (PARTITION BY k ORDER BY loaded_at) AS before FROM states)
          WHERE before IS DISTINCT FROM status),
changes AS (SELECT k, before AS from_status, status AS to_status,
                   epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER (PARTITION BY k ORDER BY loaded_at)) AS us FROM begun)
SELECT from_status, to_status, count(*) AS changes, count(DISTINCT k) AS orders,
       {ratio("count(DISTINCT k)", "any_value(e.n)", 2, 100, 5)} AS orders_pct, median(us / 86400000000.0) AS median_days
FROM changes JOIN (SELECT status, count(DISTINCT k) AS n FROM states GROUP BY 1) e ON e.status = from_status GROUP BY 1, 2"""

QUERIES.update({
    "order_status_flow": ORDER_STATUS_FLOW,
    "column_profile": COLUMN_PROFILE,
    "customer_history": CUSTOMER_HISTORY,
    "customer_identity_groups": CUSTOMER_IDENTITY_GROUPS,
    "customer_rfm": CUSTOMER_RFM,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "load_audit": LOAD_AUDIT,
    "conversion_drivers": CONVERSION_DRIVERS,
})
