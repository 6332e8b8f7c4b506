"""A key holding a third of all rows: results stay exact (checked by brute force)."""

from rows import CONTACT_SCHEMA, ORDER_SCHEMA, contact, order
from starmart.plans import campaign, sales


def test_hot_order_key(spark):
    rows = [order("1", status=f"s{i % 7}", loaded=1 + i % 28) for i in range(1000)]
    rows += [order(str(i), loaded=1 + i % 5) for i in range(2, 2002)]
    got = {r.order_id: r.status for r in sales.clean_orders(spark.createDataFrame(rows, ORDER_SCHEMA)
                                                              .repartition(8)).collect()}
    hot = max((r for r in rows if r[0] == "1"), key=lambda r: (r[-1], r[:-1]))
    assert got["1"] == hot[10] and len(got) == 2001


def test_hot_repeated_contact(spark):
    rows = [contact(loaded=1 + i % 3) for i in range(600)]
    rows += [contact(age=str(18 + i % 70), duration=str(i), loaded=1 + i % 3) for i in range(1200)]
    clean = campaign.clean_contacts(spark.createDataFrame(rows, CONTACT_SCHEMA).repartition(8))
    distinct = {r[:-1] for r in rows}
    assert clean.count() == len(distinct)
    ids = sorted(r.contacto_id for r in clean.collect())
    assert ids == list(range(1, len(distinct) + 1))
