"""Approximate reports within their stated error, and held-out accuracy of the
propensity model."""

import duckdb
import pandas as pd
import pytest

from jobs_by_name import job
from starmart.plans import expected_sql as R


@pytest.fixture(scope="module")
def tables(data_root):
    d = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in ("raw_orders", "raw_order_items", "raw_contacts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


def test_distinct_customers_within_five_percent(spark, tables):
    d, con = tables
    exact = dict(con.execute(R._sales(
        "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM valid_lines GROUP BY 1")).fetchall())
    got = {r.sales_month: r.approx_customers for r in job("approx_distinct_customers_by_month")(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_heavy_hitters(spark, tables):
    d, con = tables
    units = dict(con.execute(R._sales("SELECT product_id, sum(quantity) FROM valid_lines GROUP BY 1")).fetchall())
    total = sum(units.values())
    got = {r.product_id: r.approx_units for r in job("approx_top_products")(spark, d).collect()}
    assert {p for p, u in units.items() if u >= 0.011 * total} <= set(got)
    assert not {p for p, u in units.items() if u < 0.009 * total} & set(got)
    assert all(abs(got[p] - units[p]) <= 0.01 * units[p] for p in got)


def test_quantile_ranks(spark, tables):
    d, con = tables
    for r in job("approx_indicator_quantiles")(spark, d).collect():
        col = "tasa_euribor_3m" if r.indicator == "euribor" else "indice_confianza_consumidor"
        values = [float(v[0]) for v in con.execute(R._campaign(
            f"SELECT {col} FROM clean_contacts WHERE {col} IS NOT NULL")).fetchall()]
        n = len(values)
        assert sum(v <= r.value for v in values) >= (r.q - 0.01) * n
        assert sum(v < r.value for v in values) <= (r.q + 0.01) * n


def auc(score, label):
    df = pd.DataFrame({"s": score, "y": label})
    df["r"] = df.s.rank()
    pos = df.y.sum()
    neg = len(df) - pos
    return (df.r[df.y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_propensity_beats_prior_outcome_rule(spark, tables):
    d, _ = tables
    scored = job("conversion_propensity")(spark, d)
    view = job("campaign_analysis_view")(spark, d)
    held = view.where("contacto_id % 5 = 0").select("contacto_id", "es_conversion", "resultado_campana_anterior")
    j = held.join(scored, "contacto_id", "left").toPandas()
    assert j.propensity.notna().all() and j.propensity.between(0, 1).all()
    model_auc = auc(j.propensity, j.es_conversion)
    rule_auc = auc((j.resultado_campana_anterior == "success").astype(float), j.es_conversion)
    assert model_auc >= 0.64 and model_auc >= rule_auc + 0.05


def test_saved_model_scores_later_deliveries(spark, tables, scratch):
    from starmart.plans import propensity
    from starmart.plans.warehouse import campaign_warehouse
    d, _ = tables
    view = campaign_warehouse(spark, d).campaign_analysis()
    training, holdout = propensity.held_out(view)
    model = propensity.train(training)
    propensity.save_model(model, f"{scratch}/model")
    again = propensity.load_model(f"{scratch}/model")
    a = {r.contacto_id: r.propensity for r in propensity.score(model, holdout).collect()}
    b = {r.contacto_id: r.propensity for r in propensity.score(again, holdout).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
