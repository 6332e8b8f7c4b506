"""Sales job rules on small hand-built deliveries."""

from decimal import Decimal

from rows import ITEM_SCHEMA, ORDER_SCHEMA, item, order
from starmart.plans import reports, sales


def frames(spark, orders, items):
    return spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(items, ITEM_SCHEMA)


def test_blank_keys_drop_and_latest_load_wins(spark):
    raw = spark.createDataFrame([order(None), order(""), order("  "), order("1", status="pending", loaded=1),
                                 order(" 1 ", status="completed", loaded=2)], ORDER_SCHEMA)
    got = sales.clean_orders(raw).collect()
    assert [(r.order_id, r.status) for r in got] == [("1", "completed")]


def test_dedup_runs_before_date_validation(spark):
    raw = spark.createDataFrame([order("5", order_date="2024-01-01", loaded=1),
                                 order("5", order_date="2024-02-30", loaded=2)], ORDER_SCHEMA)
    assert sales.clean_orders(raw).count() == 0


def test_same_load_tie_goes_to_greatest_raw_fields(spark):
    raw = spark.createDataFrame([order("9", status="cancelled"), order("9", status="completed"),
                                 order("9", status=None)], ORDER_SCHEMA)
    assert sales.clean_orders(raw).first().status == "completed"


def test_order_standardisation(spark):
    raw = spark.createDataFrame([order("3", customer_id=" 42 ", first="  sAN ", last="lee-PARK", email="",
                                       city="new YORK", country=" peru ", signup="2024-2-30", segment=" ",
                                       status=" CANCELLED ", discount="7,5", order_date="2024-2-9")], ORDER_SCHEMA)
    r = sales.clean_orders(raw).first()
    assert (r.customer_id, r.first_name, r.last_name, r.email, r.city, r.country) == (
        "42", "San", "Lee-park", "cliente_42@sindatos.com", "New york", "PERU")
    assert (r.signup_date, r.segment, r.status, r.discount_pct, str(r.order_date)) == (
        None, "sin segmento", "cancelled", Decimal("7.50"), "2024-02-09")


def test_lines_rules(spark):
    raw = spark.createDataFrame([item("1", "10", qty=""), item("2", "10", qty="0"), item("3", "10", qty="-1"),
                                 item("4", "10", qty="2.7"), item("5", "10", price=""), item("6", " ", qty="2"),
                                 item("7", "10", qty="3", loaded=1), item("7", "10", qty="0", loaded=2),
                                 item("8", "99", qty="1", category="")], ITEM_SCHEMA)
    got = {r.order_item_id: r for r in sales.clean_order_items(raw).collect()}
    assert sorted(got) == ["5", "8"]
    assert got["5"].unit_price == Decimal("0.00")
    assert got["8"].category == "sin categoría"


def test_line_revenue_rounds_each_amount(spark):
    orders, items = frames(spark, [order("1", discount="5")], [item("a", "1", qty="1", price="28.50")])
    f = sales.fact_sales(sales.clean_order_items(items), sales.clean_orders(orders)).first()
    assert (f.gross_revenue, f.discount_amount, f.net_revenue) == (Decimal("28.50"), Decimal("1.43"),
                                                                   Decimal("27.08"))
    assert f.date_id == 20240110


def test_fact_drops_orphans_and_empty_orders(spark):
    orders, items = frames(spark, [order("1"), order("2")], [item("a", "1"), item("b", "404")])
    fact = sales.fact_sales(sales.clean_order_items(items), sales.clean_orders(orders))
    assert [r.order_item_id for r in fact.collect()] == ["a"]


def test_dimensions_latest_wins(spark):
    orders, items = frames(spark, [order("1", customer_id="c", order_date="2024-01-01", city="quito"),
                                   order("2", customer_id="c", order_date="2024-03-01", city="lima"),
                                   order("3", customer_id="c", order_date="2024-03-01", city="cusco")],
                           [item("a", "1", name="Old name", price="5.00"), item("b", "3", name="New name", price="6")])
    o, i = sales.clean_orders(orders), sales.clean_order_items(items)
    assert sales.dim_customers(o).first().city == "Cusco"
    p = sales.dim_products(i, o).first()
    assert (p.product_name, p.unit_price) == ("New name", Decimal("6.00"))
    cal = sales.dim_date(o).orderBy("date_id").collect()
    assert len(cal) == 61 and cal[0].month_name == "January" and cal[0].day_of_week_name == "Monday"


def test_empty_calendar(spark):
    empty = spark.createDataFrame([], ORDER_SCHEMA)
    assert sales.dim_date(sales.clean_orders(empty)).count() == 0


def _warehouse(spark, orders, items):
    o, i = sales.clean_orders(orders), sales.clean_order_items(items)
    fact = sales.fact_sales(i, o)
    customers, products, cal = sales.dim_customers(o), sales.dim_products(i, o), sales.dim_date(o)
    return o, fact, customers, products, sales.sales_analysis(fact, customers, products, cal)


def test_customer_value_counts_refunded_and_pending(spark):
    orders, items = frames(spark, [order("1", customer_id="c", status="refunded", order_date="2024-01-01"),
                                   order("2", customer_id="c", status="pending", order_date="2024-02-01"),
                                   order("3", customer_id="c", status="cancelled", order_date="2024-03-01"),
                                   order("4", customer_id="c", status="completed", order_date="2024-04-01")],
                           [item("a", "1", price="10.00"), item("b", "2", price="20.00"), item("c", "3", price="99")])
    o, fact, customers, _, _ = _warehouse(spark, orders, items)
    k = sales.customer_kpis(customers, o, fact).first()
    assert (k.total_orders, k.customer_lifespan_days, k.lifetime_value, k.avg_order_value) == (
        4, 91, Decimal("30.00"), Decimal("15.00"))
    assert k.purchase_frequency_monthly == Decimal("1.32")


def test_only_cancelled_customer(spark):
    orders, items = frames(spark, [order("1", customer_id="c", status="cancelled")], [item("a", "1")])
    o, fact, customers, _, _ = _warehouse(spark, orders, items)
    k = sales.customer_kpis(customers, o, fact).first()
    assert (k.total_orders, k.lifetime_value, k.avg_order_value, k.purchase_frequency_monthly) == (
        1, Decimal("0.00"), None, None)


def test_growth_compares_with_previous_month_present(spark):
    orders, items = frames(spark, [order("1", order_date="2024-01-15"), order("2", order_date="2024-03-15")],
                           [item("a", "1", price="100.00"), item("b", "2", price="150.00")])
    _, fact, _, _, _ = _warehouse(spark, orders, items)
    rows = sales.monthly_growth(fact).orderBy("sales_month").collect()
    assert [(r.sales_month, r.previous_month_revenue, r.mom_growth_pct, r.cumulative_net_revenue) for r in rows] == [
        ("2024-01", None, None, Decimal("100.00")), ("2024-03", Decimal("100.00"), Decimal("50.00"),
                                                     Decimal("250.00"))]


def test_top_products_keep_ties(spark):
    lines = [item(f"{p}-{i}", "1", product=p, qty="1") for p, n in
             (("a", 6), ("b", 5), ("c", 4), ("d", 3), ("e", 2), ("f", 2), ("g", 1)) for i in range(n)]
    orders, items = frames(spark, [order("1")], lines)
    _, fact, _, products, _ = _warehouse(spark, orders, items)
    got = sorted((r.sales_rank, r.product_id) for r in sales.top_products(fact, products).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (5, "f")]


def test_slicer_measures_are_recomputed(spark):
    orders, items = frames(spark, [order("1", status="cancelled"), order("2")],
                           [item("a", "1", product="p1", category="Home"), item("b", "1", product="p2", category="Toys"),
                            item("c", "2", product="p1", category="Home", price="30.00")])
    _, _, _, _, view = _warehouse(spark, orders, items)
    rows = {(r.grouping_mask, r.category): r for r in reports.sales_measures_by_slicer(view).collect()
            if r.grouping_mask in (31, 27)}
    total = rows[(31, None)]
    assert (total.order_count, total.net_revenue, total.cancellation_share) == (2, Decimal("50.00"), 0.5)
    home = rows[(27, "Home")]
    assert (home.order_count, home.net_revenue, home.avg_order_value) == (2, Decimal("40.00"), 20.0)
    assert len(reports.sales_measures_by_slicer(view).select("grouping_mask").distinct().collect()) == 32


def test_evaluate_sales_measures(spark):
    orders, items = frames(spark, [order("1", status="cancelled", segment="Basic"), order("2", segment="Basic"),
                                   order("3", customer_id="2", segment="Premium")],
                           [item("a", "1"), item("b", "2", price="30.00"), item("c", "2", price="20.00"),
                            item("d", "3", price="5.00")])
    _, _, _, _, view = _warehouse(spark, orders, items)
    measures = {name: make() for name, make in reports.SALES_MEASURES.items()}
    got = {r.segment: r for r in reports.evaluate(view, measures, by=["segment"]).collect()}
    assert set(got) == {"Basic", "Premium"}
    # customer 1's latest segment is Basic; customer 2 is Premium
    assert (got["Basic"].order_count, got["Basic"].net_revenue, got["Basic"].cancellation_share) == (
        2, Decimal("60.00"), 0.5)
    assert got["Basic"].avg_order_value == 30.0
    completed = reports.evaluate(view, measures, filters={"status": ["completed"]}).first()
    assert (completed.order_count, completed.cancellation_share) == (2, 0.0)
    nothing = reports.evaluate(view, measures, filters={"status": ["returned"]}).first()
    assert nothing.order_count == 0 and nothing.avg_order_value is None
