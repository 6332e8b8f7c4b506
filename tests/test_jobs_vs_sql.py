"""Every job that has expected SQL returns exactly what the SQL returns."""

import duckdb
import pytest

from compare import differences
from jobs_by_name import job
from starmart.plans import expected_sql

RAW = ("raw_orders", "raw_order_items", "raw_contacts", "feed_lines")


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/sf0.01/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(expected_sql.QUERIES))
def test_job_equals_sql(spark, data_root, duck, name):
    df = job(name)(spark, f"{data_root}/sf0.01")
    got = [tuple(r) for r in df.collect()]
    res = duck.execute(expected_sql.QUERIES[name])
    assert df.columns == [c[0] for c in res.description]
    only_spark, only_sql = differences(got, res.fetchall())
    assert not only_spark and not only_sql, (only_spark, only_sql)
