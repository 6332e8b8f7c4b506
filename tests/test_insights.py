"""Restated revenue, baskets, audits, spelling and drivers: hand-made values and brute force."""

import unicodedata
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import duckdb

from compare import differences
from jobs_by_name import job
from rows import ITEM_SCHEMA, ORDER_SCHEMA, item, order
from starmart.plans import baskets, drivers, expected_sql, order_flow, profile, restatement, spelling


def at(row, year, month, day=1):
    return (*row[:-1], datetime(year, month, day, 2))


def test_later_loads_restate_past_months(spark):
    orders = spark.createDataFrame([
        at(order("1", order_date="2024-01-10"), 2024, 1, 11), at(order("1", order_date="2024-01-10", status="cancelled"), 2024, 4),
        at(order("2", order_date="2024-01-20", discount="10"), 2024, 2)], ORDER_SCHEMA)
    items = spark.createDataFrame([at(item("1", "1"), 2024, 1, 11), at(item("2", "2"), 2024, 1, 21), at(item("2", "2", qty="2"), 2024, 5)], ITEM_SCHEMA)
    got = [tuple(r) for r in restatement.revenue_restatement(orders, items).orderBy("as_of_month").collect()]
    assert got == [("2024-01", "2024-01", Decimal("10.00"), Decimal("10.00")), ("2024-02", "2024-01", Decimal("19.00"), Decimal("9.00")),
                   ("2024-03", "2024-01", Decimal("19.00"), Decimal("0.00")), ("2024-04", "2024-01", Decimal("9.00"), Decimal("-10.00")),
                   ("2024-05", "2024-01", Decimal("18.00"), Decimal("9.00"))]
    assert restatement.revenue_restatement(orders.limit(0), items.limit(0)).collect() == []


def test_each_restatement_equals_a_rebuild_from_the_loads_until_then(spark, data_root):
    got = job("revenue_restatement")(spark, f"{data_root}/sf0.01").collect()
    con = duckdb.connect()
    months = sorted({r.as_of_month for r in got})
    for month in (months[0], months[len(months) // 2], months[-1]):
        for t in ("raw_orders", "raw_order_items"):
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM '{data_root}/sf0.01/{t}.parquet' WHERE strftime(loaded_at, '%Y-%m') <= '{month}'")
        expected = con.execute(expected_sql.QUERIES["monthly_revenue"]).fetchall()
        assert differences([tuple(r)[1:3] for r in got if r.as_of_month == month], expected) == ([], [])


def test_pairs_of_large_orders_are_found_once_by_blocks(spark):
    # made-up sales: product 7 stands in every order, and one order holds 40 products
    sold = {(o, p) for o in range(30) for p in (7, 100 + o % 5)} | {(99, p) for p in range(40)}
    fact = spark.createDataFrame([(str(o), str(p), "completed") for o, p in sold for _ in range(1 + p % 2)], "order_id string, product_id string, status string")
    expected = Counter(pair for o in {o for o, _ in sold} for pair in combinations(sorted(str(p) for x, p in sold if x == o), 2))
    each = Counter(str(p) for _, p in sold)
    for block in (500, 8):
        got = baskets.products_bought_together(fact, block).collect()
        assert {(r.product_a, r.product_b): r.orders_together for r in got} == expected and len(got) == len(expected)
        assert all((r.orders_a, r.orders_b) == (each[r.product_a], each[r.product_b]) for r in got)
        assert all(abs(r.lift - r.orders_together * 31 / (r.orders_a * r.orders_b)) < 1e-12 for r in got)


def test_letters_that_do_not_decompose_stay_apart(spark):
    words = ["é", "é", "E ", "e", "ø", "o", "ł", "l", "ß", "ss", "ı", "i", "İ", " e", "", " ", "한", "한"]
    fold = lambda w: "".join(c for c in unicodedata.normalize("NFD", w) if unicodedata.category(c) != "Mn").lower().rstrip(" ")
    df = spark.createDataFrame([(w, 1) for w in words + ["\u00e9", None]], "word string, n int")
    groups = {}
    for w in words:
        groups.setdefault(fold(w), []).append(w)
    expected = {w for g in groups.values() if len(g) > 1 for w in g}
    got = {r.spelling: r for r in spelling.spelling_variants({"t": df}).collect()}
    assert set(got) == expected and {"ø", "ł", "ß", "ı"}.isdisjoint(got)
    assert got["e"].preferred_spelling == "\u00e9" and got["\u00e9"].row_count == 2
    assert got["i"].preferred_spelling == "i" and got["İ"].column_name == "word"


def test_chi_square_of_a_small_table(spark):
    # 10 contacts by phone of whom 8 convert, 10 by mail of whom 2 do: every expected count is 5
    view = spark.createDataFrame([("phone", i < 8, "x") for i in range(10)] + [("mail", i < 2, "x") for i in range(10)], "channel string, yes boolean, same string")
    view = view.selectExpr("channel", "same", "cast(yes as int) as es_conversion")
    got = {r.attribute: tuple(r)[1:] for r in drivers.conversion_drivers(view, ("channel", "same")).collect()}
    assert got["same"] == (1, None, None)
    assert got["channel"][0] == 2 and abs(got["channel"][1] - 7.2) < 1e-9 and abs(got["channel"][2] - 0.6) < 1e-9
    assert drivers.conversion_drivers(view.limit(0), ("channel",)).collect() == []
    assert drivers.conversion_drivers(view.where("es_conversion = 1"), ("channel",)).first().chi_square is None


def test_profile_of_a_small_table(spark):
    df = spark.createDataFrame([("a ", None), ("b", None), ("", None), ("  ", None), ("b", None), (None, None), ("é\u0301x", None)], "x string, y string")
    got = {r.column_name: tuple(r)[2:] for r in profile.column_profile({"t": df}).collect()}
    assert got == {"x": (7, 1, 2, 1, 5, 0, 3, "b", 2), "y": (7, 7, 0, 0, 0, None, None, None, 0)}
    assert {tuple(r)[2:] for r in profile.column_profile({"t": df.limit(0)}).collect()} == {(0, 0, 0, 0, 0, None, None, None, 0)}


def test_an_order_that_waits_twice(spark):
    rows = [order("1", status="pending", loaded=1), order(" 1", status="Pending ", loaded=2), order("1", status="completed", loaded=4),
            order("1", status="pending", loaded=5), order("1", status="completed", loaded=6), order("2", status="pending", order_date="soon", loaded=1),
            order("", status="pending", loaded=1), order("1", status="completed", loaded=6)]
    got = order_flow.order_status_flow(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()
    # two changes after 3 days and after 1, by one of the two orders that ever were pending
    assert {tuple(r) for r in got} == {("pending", "completed", 2, 1, Decimal("50.00"), 2.0), ("completed", "pending", 1, 1, Decimal("100.00"), 1.0)}


def test_column_profile_joins_one_row_per_column(spark):
    from starmart.plans import profile
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    plan = profile.column_profile({"t": df})._jdf.queryExecution().optimizedPlan().toString()
    join = next(i for i, line in enumerate(plan.splitlines()) if "Join " in line)
    grouped = [line for line in plan.splitlines()[join:] if "Aggregate [" in line]
    assert "value" not in grouped[0].split("Aggregate [")[1].split("]")[0]
