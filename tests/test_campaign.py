"""Campaign job rules on small hand-built contacts."""

from datetime import datetime
from decimal import Decimal

from rows import CONTACT_SCHEMA, contact
from starmart.plans import campaign, reports


def build(spark, rows):
    clean = campaign.clean_contacts(spark.createDataFrame(rows, CONTACT_SCHEMA))
    profiles, contexts, campaigns = campaign.dim_profile(clean), campaign.dim_context(clean), campaign.dim_campaign(clean)
    months = campaign.dim_month(spark)
    fact = campaign.fact_contacts(clean, profiles, campaigns, contexts, months)
    return clean, fact, campaign.campaign_analysis(fact, profiles, campaigns, contexts, months)


def test_exact_repeats_collapse_and_numbering_order(spark):
    rows = [contact(age="40", loaded=2), contact(age="40", loaded=1), contact(age="40", duration="121", loaded=1),
            contact(age="35", loaded=3), contact(age=None, loaded=3)]
    clean, _, _ = build(spark, rows)
    got = [(r.contacto_id, r.edad, r.duracion_segundos) for r in clean.orderBy("contacto_id").collect()]
    # loaded_at first (the repeat keeps its latest load, 2), then raw age as text with NULL first
    assert got == [(1, 40, 121), (2, 40, 120), (3, None, 120), (4, 35, 120)]


def test_recoding_and_sentinel(spark):
    clean, _, _ = build(spark, [contact(job="Unknown ", pdays="999", y="YES"), contact(pdays="3", y="no "),
                                contact(age="300", pdays="x", y=None)])
    rows = {r.contacto_id: r for r in clean.collect()}
    assert rows[1].trabajo == "Sin Información" and rows[1].es_cliente_nuevo == 1
    assert rows[1].dias_desde_ultimo_contacto is None and rows[1].es_conversion == 1
    assert (rows[2].es_cliente_nuevo, rows[2].dias_desde_ultimo_contacto, rows[2].es_conversion) == (0, 3, 0)
    assert (rows[3].edad, rows[3].pdays_original, rows[3].es_cliente_nuevo, rows[3].es_conversion) == (
        None, None, 0, 0)
    assert rows[3].tasa_euribor_3m == Decimal("4.857")


def test_lookup_losses(spark):
    clean, fact, _ = build(spark, [contact(), contact(month="xyz"), contact(job=None), contact(month="MAY "),
                                   contact(euribor="abc")])
    assert clean.count() == 5
    assert fact.count() == 2
    months = {r.fecha_id for r in fact.collect()}
    assert months == {5}


def test_dimension_numbers(spark):
    clean, _, _ = build(spark, [contact(month="may", weekday="tue"), contact(month="apr", weekday="mon"),
                                contact(month="MAY", weekday="mon")])
    camp = [(r.campana_id, r.mes, r.dia_semana) for r in campaign.dim_campaign(clean).orderBy("campana_id").collect()]
    assert camp == [(1, "MAY", "mon"), (2, "apr", "mon"), (3, "may", "tue")]


def test_quartiles_split_ties(spark):
    rows = [contact(euribor="1.000", age=str(20 + i)) for i in range(10)]
    _, _, view = build(spark, rows)
    got = campaign.conversion_by_quartile(view, "tasa_euribor_3m", "t", "lo", "hi", 3).orderBy("t").collect()
    assert [r.total_contactos for r in got] == [3, 3, 2, 2]
    assert all(r.lo == Decimal("1.000") for r in got)


def test_segment_floor_and_minutes(spark):
    # rows differ in the campaign count so that none is an exact repeat
    rows = [contact(job="a", y="yes" if i < 3 else "no", duration="61", campaign=str(i + 1)) for i in range(30)] + \
           [contact(job="b", y="yes", campaign=str(i + 1)) for i in range(29)]
    _, _, view = build(spark, rows)
    segments = campaign.segment_kpis(view)
    top = campaign.top_segments(segments).collect()
    assert [(r.trabajo, r.total_contactos, r.tasa_conversion_pct) for r in top] == [("a", 30, Decimal("10.00"))]
    a = segments.where("trabajo = 'a'").first()
    assert a.duracion_media_minutos == Decimal("1.02")
    cards = reports.campaign_cards(view).first()
    assert cards.contact_count == 59 and abs(cards.conversion_rate - 32 / 59) < 1e-12


def test_prior_success_ignores_outcome_slicer(spark):
    rows = [contact(poutcome="success", y="yes"), contact(poutcome="success", y="no"),
            contact(poutcome="failure", y="yes")]
    _, _, view = build(spark, rows)
    got = {(r.grouping_mask, r.resultado_campana_anterior): r.prior_success_rate
           for r in reports.campaign_measures_by_slicer(view).collect() if r.grouping_mask in (13, 15)}
    assert got[(15, None)] == 0.5
    assert got[(13, "failure")] == 0.5 and got[(13, "success")] == 0.5


def test_empty_matrix_cells_are_null(spark):
    _, _, view = build(spark, [contact(duration="30", y="yes"), contact(duration="30", y="no")])
    row = reports.contact_effort_matrix(view).first()
    assert row.lt_1_min == 0.5 and row.min_10_plus is None


def test_evaluate_measures_under_slicers(spark):
    rows = [contact(poutcome="success", y="yes", marital="single"), contact(poutcome="success", y="no", marital="married"),
            contact(poutcome="failure", y="yes", marital="single"), contact(poutcome="nonexistent", y="no", marital="single")]
    _, _, view = build(spark, rows)
    measures = {name: make() for name, make in reports.CAMPAIGN_MEASURES.items()}
    got = reports.evaluate(view, measures, by=["estado_civil"],
                           filters={"resultado_campana_anterior": ["failure", "nonexistent"]})
    single = got.where("estado_civil = 'single'").first()
    assert (single.contact_count, single.conversion_count, single.conversion_rate) == (2, 1, 0.5)
    # the prior-success rate ignores the previous-outcome slicer
    assert single.prior_success_rate == 1.0
    assert got.where("estado_civil = 'married'").count() == 0
    empty = reports.evaluate(view, {"conversion_rate": reports.conversion_rate()}, filters={"mes": ["dec"]})
    assert empty.count() == 1 and empty.first().conversion_rate == 0.0


def test_month_over_month(spark):
    def sent(load, **fields):
        return (*contact(**fields)[:-1], datetime(2025, load, 3))

    rows = [sent(1, duration="1", y="yes"), sent(1, duration="2"), sent(1, duration="3"), sent(1, duration="4"),
            sent(4, duration="4"),  # sent again, so it counts in April
            sent(4, duration="5", y="yes"), sent(4, duration="6", month="xyz")]  # no such month: not in the view
    _, _, view = build(spark, rows)
    got = campaign.month_over_month(view, spark.createDataFrame(rows, CONTACT_SCHEMA)).orderBy("load_month").collect()
    assert [tuple(r) for r in got] == [
        ("2025-01", 3, 1, Decimal("33.33"), None, None, None, None),
        ("2025-04", 2, 1, Decimal("50.00"), 3, Decimal("-33.33"), Decimal("33.33"), Decimal("16.67"))]
