"""Banding and labels: ordered thresholds with a catch-all last band."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import labels


def band(c: Column, bounds: Sequence[int], names: Sequence[str]) -> Column:
    """Label of the first band whose exclusive upper bound exceeds ``c``.

    ``names`` has one more entry than ``bounds``; the last one also takes NULL.
    """
    if len(names) != len(bounds) + 1:
        raise ValueError("band needs one more label than bounds")
    expr = None
    for bound, name in zip(bounds, names):
        expr = F.when(c < bound, F.lit(name)) if expr is None else expr.when(c < bound, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def age_band(age: Column) -> Column:
    """'18-29' (also under 18), '30-39', '40-49', '50-59', else '60+' (also NULL)."""
    return band(age, labels.AGE_BOUNDS, labels.AGE_LABELS)


def duration_band(seconds: Column) -> Column:
    """'< 1 min', '1-3 min', '3-5 min', '5-10 min', else '10+ min' (also NULL)."""
    return band(seconds, labels.DURATION_BOUNDS, labels.DURATION_LABELS)


def outcome_label(flag: Column) -> Column:
    return F.when(flag == 1, F.lit(labels.CONVERTED_LABEL)).otherwise(F.lit(labels.NOT_CONVERTED_LABEL))


def is_valid_sale(status: Column, invalid: Sequence[str] = labels.INVALID_STATUSES) -> Column:
    """0 for statuses that are not a sale, else 1 (refunded and pending are sales)."""
    return F.when(status.isin(list(invalid)), F.lit(0)).otherwise(F.lit(1))
