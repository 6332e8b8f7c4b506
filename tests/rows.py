"""Builders of raw delivery rows for tests (all content is made up)."""

from datetime import datetime

from starmart.sources.tables import CONTACT_FIELDS, ITEM_FIELDS, ORDER_FIELDS

ORDER_SCHEMA = ", ".join(f"{f} string" for f in ORDER_FIELDS) + ", loaded_at timestamp"
ITEM_SCHEMA = ", ".join(f"{f} string" for f in ITEM_FIELDS) + ", loaded_at timestamp"
CONTACT_SCHEMA = ", ".join(f"{f} string" for f in CONTACT_FIELDS) + ", loaded_at timestamp"


def day(d: int) -> datetime:
    return datetime(2025, 1, d, 2, 0)


def order(order_id, customer_id="1", order_date="2024-01-10", status="completed", discount="0", loaded=1,
          first="ana", last="ruiz", email="ana@x.example", city="lima", country="peru", signup="2022-01-01",
          segment="Basic"):
    return (order_id, customer_id, first, last, email, city, country, signup, segment, order_date, status, discount,
            day(loaded))


def item(item_id, order_id, product="p1", qty="1", price="10.00", loaded=1, name="Lamp", category="Home"):
    return (item_id, order_id, product, name, category, qty, price, day(loaded))


def contact(age="30", job="admin.", marital="single", education="university", default="no", housing="no",
            loan="no", channel="cellular", month="may", weekday="mon", duration="120", campaign="1", pdays="999",
            previous="0", poutcome="nonexistent", emp="1.1", cpi="93.994", cci="-36.4", euribor="4.857",
            employed="5191.0", y="no", loaded=1):
    return (age, job, marital, education, default, housing, loan, channel, month, weekday, duration, campaign, pdays,
            previous, poutcome, emp, cpi, cci, euribor, employed, y, day(loaded))
