"""Result comparison for tests: Spark rows against DuckDB rows, as multisets."""

import datetime
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).normalize()))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def canonical(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def differences(spark_rows, duck_rows, limit=5):
    """Rows only in one side (up to ``limit`` each); empty lists when equal."""
    a, b = canonical(spark_rows), canonical(duck_rows)
    if a == b:
        return [], []
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
