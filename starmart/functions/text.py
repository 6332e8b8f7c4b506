"""Text standardisation used by cleaning.

Spark's ``trim``/``rtrim`` remove spaces only (not tabs or carriage returns),
which is the intended behaviour for delivered fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import labels


def is_blank(c: Column) -> Column:
    """True when the text is NULL, empty or only spaces."""
    return c.isNull() | (F.trim(c) == "")


def trim_text(c: Column) -> Column:
    return F.trim(c)


def sentence_case(c: Column) -> Column:
    """Trim, upper-case the first character and lower-case the rest.

    Capitalisation is per string, not per word: 'new YORK' -> 'New york'.
    (``initcap`` would capitalise every word, which is not wanted.)
    """
    t = F.trim(c)
    return F.concat(F.upper(F.left(t, F.lit(1))), F.lower(F.substr(t, F.lit(2))))


def upper_trim(c: Column) -> Column:
    return F.upper(F.trim(c))


def lower_trim(c: Column) -> Column:
    return F.lower(F.trim(c))


def fill_blank(c: Column, default: str) -> Column:
    """Trimmed text, or ``default`` when NULL or blank."""
    return F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit(default))


def impute_email(email: Column, customer_id: Column) -> Column:
    """Trimmed lower-case e-mail, or cliente_<trimmed id>@sindatos.com when missing."""
    return F.when(
        is_blank(email),
        F.concat(F.lit(labels.EMAIL_PREFIX), F.trim(customer_id), F.lit(labels.EMAIL_DOMAIN)),
    ).otherwise(F.lower(F.trim(email)))


def token_equals(c: Column, token: str) -> Column:
    """Compare with a fixed lower-case token ignoring case and trailing spaces."""
    return F.lower(F.rtrim(c)) == F.lit(token)


def relabel_token(c: Column, token: str = labels.UNKNOWN_TOKEN, label: str = labels.UNKNOWN_LABEL) -> Column:
    """Replace a token (case and trailing spaces ignored) by a label; other values stay raw."""
    return F.when(token_equals(c, token), F.lit(label)).otherwise(c)


def binary_flag(c: Column, token: str = "yes") -> Column:
    """1 when the text equals ``token`` ignoring case and trailing spaces, else 0 (NULL too)."""
    return F.when(token_equals(c, token), F.lit(1)).otherwise(F.lit(0))
