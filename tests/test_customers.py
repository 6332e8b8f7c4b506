"""Customers over time and across ids, and their scores, with values worked out by hand."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from rows import ITEM_SCHEMA, ORDER_SCHEMA, item, order
from starmart.operators.components import connected_components
from starmart.operators.shares import score_cuts, score_of
from starmart.plans import customers, sales


def warehouse(spark, orders, items=()):
    clean = sales.clean_orders(spark.createDataFrame(orders, ORDER_SCHEMA))
    fact = sales.fact_sales(sales.clean_order_items(spark.createDataFrame(list(items), ITEM_SCHEMA)), clean)
    return clean, fact, sales.customer_kpis(sales.dim_customers(clean), clean, fact)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(999).selectExpr("concat('c', lpad(id, 4, '0')) as a", "concat('c', lpad(id + 1, 4, '0')) as b")
    found = connected_components(chain, "a", "b").collect()
    assert len(found) == 999 and {r.component for r in found} == {"c0000"}


def test_components_keep_apart_what_is_not_linked(spark):
    links = spark.createDataFrame([(5, 4), (4, 5), (4, 1), (8, 9), (7, 7), (None, 3)], "a int, b int")
    assert {tuple(r) for r in connected_components(links, "a", "b").collect()} == {(4, 1), (5, 1), (9, 8)}
    assert connected_components(links.limit(0), "a", "b").collect() == []


def test_ids_that_share_an_email_are_one_person(spark):
    orders = [order("1", "10", email="a@x.example"), order("2", "9", email="A@x.example "), order("3", "9", email="b@x.example"),
              order("4", "8", email="b@x.example"), order("5", "7", email=""), order("6", "6", email=None),
              order("7", "", email="b@x.example"), order("8", None, email="b@x.example")]
    clean, _, kpis = warehouse(spark, orders, [item("1", "1", price="5.00"), item("2", "4", price="2.50"), item("3", "6", price="1")])
    got = {r.customer_id: tuple(r)[1:] for r in customers.identity_groups(clean, kpis).collect()}
    person = ("10", 3, Decimal("7.50"))  # "10" comes first as text
    assert got == {"10": person, "9": person, "8": person, "7": ("7", 1, Decimal("0.00")), "6": ("6", 1, Decimal("1.00"))}


def test_attributes_that_change_back_give_three_versions(spark):
    orders = [order("1", order_date="2024-01-01", city="lima"), order("2", order_date="2024-01-05", city="lima"),
              order("3", order_date="2024-02-01", city="quito"), order("4", order_date="2024-03-01", city="lima"),
              order("50", order_date="2024-03-01", city="cusco"), order("5", order_date="2024-03-01", city="lima")]
    # of the three orders on the last day, "50" has the greatest id as text
    clean, _, _ = warehouse(spark, orders)
    got = [(r.version, r.city, r.valid_from, r.valid_to, r.is_current) for r in customers.customer_history(clean).orderBy("version").collect()]
    assert got == [(1, "Lima", date(2024, 1, 1), date(2024, 1, 31), False),
                   (2, "Quito", date(2024, 2, 1), date(2024, 2, 29), False), (3, "Cusco", date(2024, 3, 1), None, True)]
    back = customers.customer_history(clean.where("order_id != '50'")).orderBy("version").collect()
    assert [r.city for r in back] == ["Lima", "Quito", "Lima"]


def test_equal_values_score_the_same(spark):
    values = spark.createDataFrame([(v,) for v in [1] * 7 + [2, 3, 4]], "v int")
    scored = values.crossJoin(score_cuts(values, "v")).select("v", score_of(F.col("v"), F.col("cuts")).alias("score")).distinct()
    # none of 10 rows is worse than 1, 7 are worse than 2, 8 than 3, 9 than 4
    assert {tuple(r) for r in scored.collect()} == {(1, 1), (2, 4), (3, 5), (4, 5)}


def test_rfm_scores_by_the_share_of_worse_customers(spark):
    orders = [order(str(i), str(i), order_date=f"2024-01-{i:02d}") for i in range(1, 6)] + [order("9", "5", status="cancelled", order_date="2024-02-01")]
    _, fact, _ = warehouse(spark, orders, [item(str(i), str(i), price="10" if i < 5 else "20") for i in range(1, 6)] + [item("9", "9")])
    got = {r.customer_id: tuple(r)[1:] for r in customers.customer_rfm(fact).collect()}
    assert got["1"] == (4, 1, Decimal("10.00"), 1, 1, 1)
    assert got["5"] == (0, 1, Decimal("20.00"), 5, 1, 5)
    assert customers.customer_rfm(fact.limit(0)).collect() == []
