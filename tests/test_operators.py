"""Distributed operators checked against brute force on small rows."""

import random

from pyspark.sql import functions as F

from starmart.operators.checks import column_violations, key_violations, not_null, orphan_rows
from starmart.operators.dedup import collapse_identical, latest_per_key
from starmart.operators.numbering import collapse_in_ranges, dense_number, number_distinct, tile_of


def test_dense_number_matches_sorting(spark):
    rng = random.Random(7)
    # one leading value holds most rows, plus NULLs: numbering must still be dense and in order
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = sorted((r.n, r.id) for r in dense_number(df, order, "n").collect())
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1], r[2]))
    assert [n for n, _ in got] == list(range(1, 3001))
    assert [i for _, i in got] == [r[2] for r in expected]


def test_dense_number_repeatable(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(500)], "a int, b int")
    order = [F.col("a").asc(), F.col("b").asc()]
    first = {r.b: r.n for r in dense_number(df.repartition(3), order, "n").collect()}
    second = {r.b: r.n for r in dense_number(df.repartition(5), order, "n").collect()}
    assert first == second


def test_number_distinct_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["", "x", "y", None]), rng.choice([None, 1, 2, 3]), rng.randint(0, 40)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "p string, q string, t int, v int").repartition(7)
    latest = {}
    for p, q, t, v in rows:
        latest[p, q, v] = max(latest.get((p, q, v), -1), -1 if t is None else t)
    text = lambda s: (s is not None, s or "")
    expected = sorted(latest, key=lambda k: (latest[k], text(k[0]), text(k[1]), k[2]))
    got = sorted((r.n, r.p, r.q, r.v, r.t) for r in number_distinct(df, ["p", "q", "v"], "t", "n").collect())
    assert [r[0] for r in got] == list(range(1, len(latest) + 1))
    assert [r[1:4] for r in got] == expected
    assert [-1 if r[4] is None else r[4] for r in got] == [latest[k] for k in expected]


def test_rows_to_number_are_shuffled_once_and_not_collapsed_before(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 3), ("b", "y", 5)], "p string, q string, t int")
    plan = collapse_in_ranges(df, ["p", "q"], "t")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_tiles_match_ntile(spark):
    for n in list(range(1, 30)) + [41]:
        df = spark.createDataFrame([(i,) for i in range(1, n + 1)], "r long")
        tiles = [r[0] for r in df.select(tile_of(F.col("r"), F.lit(n), 4)).orderBy("r").collect()]
        q, m = divmod(n, 4)
        sizes = [q + 1 if t < m else q for t in range(4)]
        expected = [t + 1 for t, size in enumerate(sizes) for _ in range(size)]
        assert tiles == expected, n
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "r long")
    counts = sorted(df.select(tile_of(F.col("r"), F.lit(10), 4).alias("t")).groupBy("t").count().collect())
    assert [c[1] for c in counts] == [3, 3, 2, 2]


def test_latest_per_key_ties_null_lowest(spark):
    rows = [("k", 2, None), ("k", 2, "a"), ("k", 1, "z"), (" k", 2, "b"), ("j", None, "q"), ("j", None, None)]
    df = spark.createDataFrame(rows, "key string, t int, f string")
    got = {r._key: (r.t, r.f) for r in latest_per_key(df, F.trim("key"), "_key", ["t", "f"]).collect()}
    assert got == {"k": (2, "b"), "j": (None, "q")}


def test_collapse_identical_keeps_latest(spark):
    rows = [("a", None, 1), ("a", None, 3), ("a", "x", 2), ("b", "y", 5)]
    df = spark.createDataFrame(rows, "p string, q string, t int")
    got = {tuple(r) for r in collapse_identical(df, ["p", "q"], "t").collect()}
    assert got == {("a", None, 3), ("a", "x", 2), ("b", "y", 5)}


def test_key_and_foreign_key_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    row = key_violations(df, "t", "k").first()
    assert (row.null_keys, row.duplicate_key_rows) == (1, 2)
    dim = spark.createDataFrame([("a",)], "k string")
    assert orphan_rows(df, "f", "k", dim, "d").first().orphan_rows == 1
    checks = column_violations(df, "t", [not_null("k")]).first()
    assert (checks.column_name, checks.check_name, checks.violations) == ("k", "not_null", 1)
