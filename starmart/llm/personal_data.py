"""Personal data in texts: regular expressions propose spans, checksums and limits
confirm them, and words nearby adjust their score. SQL functions only.

Quantifiers are possessive and runs are entered at their start, so that a pattern
reads each character a fixed number of times, whatever the text.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40  # characters before a span that are searched for context words
MIN_SCORE = 0.5
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


class Kind(NamedTuple):
    name: str
    pattern: str
    score: float  # without context; a context word adds 0.3
    context: str


KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.7, "card|visa|master|amex|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{1,4}){3,8}(?![A-Za-z0-9])", 0.7, "iban|bank|account|konto|cuenta|compte"),
    # Too common a form of number to count without a word that announces it
    Kind("local_phone", r"(?<![0-9+().-])\(?0[0-9]{1,4}\)?(?:[ /-][0-9]{2,8}){1,4}(?![0-9])", 0.3, "phone|tel|call|mobile|fax"),
]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: from the right, every second digit
    counts double, less 9 if above 9, and the sum is a multiple of 10."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, double).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return (F.length(digits) > 0) & (total % 10 == 0)


def passes_mod97(iban: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four signs moved to
    the end and letters read as 10 to 35."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


def _confirmed(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(F.right(F.concat(F.lit("000"), part), F.lit(3)).cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return F.length(digits).between(16, 19) & passes_luhn(digits)
    if kind in ("phone", "local_phone"):
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return passes_mod97(value)
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind. The text between matches gives their places."""
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, match: string>>").alias("found"))

    def walk(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        match = F.struct(start.alias("start"), piece["match"].alias("match"))
        # the last gap has no match after it
        good = piece["match"].isNotNull() & F.coalesce(_confirmed(kind.name, piece["match"]), F.lit(False))
        return F.struct((start + F.coalesce(F.length(piece["match"]), F.lit(0))).alias("at"),
                        F.when(good, F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"))

    def scored(span: Column) -> Column:
        begin = F.greatest(F.lit(0), span["start"] - CONTEXT_CHARS)
        before = F.lower(F.substr(text, begin + 1, span["start"] - begin))
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), (span["start"] + F.length(span["match"])).alias("end"),
                        score.alias("score"))

    found = F.transform(F.aggregate(pieces, empty, walk, lambda state: state["found"]), scored)
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast(SPAN_TYPE))


def personal_data(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Spans of personal data in whole texts: ``kind``, ``start``, ``end`` (exclusive, in
    characters) and ``score``, by kind in the order of ``KINDS``, then by place.

    A null or empty text has none. Spans of different kinds may overlap; those of one
    kind don't.
    """
    text = F.coalesce(text, F.lit(""))
    return F.filter(F.concat(*[_spans(text, kind) for kind in KINDS]), lambda span: span["score"] >= min_score)
