"""Delivered files and CSV exports: brute force with Python's csv module and exact round trips."""

import csv

from jobs_by_name import job
from starmart.plans.pipeline import export_and_read_back, load_delivered_files, run_start


def expected_rows(lines, prefix, sep, n):
    accepted, rejected = {}, set()
    for r in lines:
        if not r.file_name.startswith(prefix) or r.line_no == 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        try:
            fields = next(csv.reader([text], delimiter=sep, quotechar='"', strict=True), [""])
        except csv.Error:
            fields = None
        if fields is not None and len(fields) == n:
            accepted[(r.file_name, r.line_no)] = tuple(fields)
        else:
            rejected.add((r.file_name, r.line_no))
    return accepted, rejected


def test_export_round_trip(spark, scratch):
    # made-up rows with separators, quotes, line breaks, padding, empty text and NULLs
    df = spark.sql("""SELECT * FROM VALUES
        ('a,b', 'say "hi"', 'two\nlines', '  padded ', CAST(1.50 AS DECIMAL(12,2)), DATE'2024-02-09', 7),
        ('', NULL, 'x', 'y', CAST(0 AS DECIMAL(12,2)), NULL, NULL)
        AS t(c1, c2, c3, c4, amount, day, n)""")
    back = export_and_read_back(df, f"{scratch}/export")
    assert back.columns == df.columns
    got = sorted((tuple(r) for r in back.collect()), key=str)
    assert got == sorted([("a,b", 'say "hi"', "two\nlines", "  padded ", "1.50", "2024-02-09", "7"),
                          (None, None, "x", "y", "0.00", None, None)], key=str)
    header = open(next(p for p in __import__("glob").glob(f"{scratch}/export/part-*.csv")), encoding="utf-8").readline()
    assert header.strip() == "c1,c2,c3,c4,amount,day,n"


def test_customer_kpis_export(spark, data_root):
    d = f"{data_root}/sf0.001"
    src = job("customer_kpis")(spark, d)
    back = job("export_customer_kpis_csv")(spark, d)
    fmt = sorted(tuple(None if v is None or str(v) == "" else str(v) for v in r) for r in src.collect())
    assert sorted(tuple(r) for r in back.collect()) == fmt
