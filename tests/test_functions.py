"""Column functions on small hand-built rows, including odd values."""

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.bands import age_band, duration_band, is_valid_sale, outcome_label
from starmart.functions.numeric import half_up_ratio, money_ratio
from starmart.functions.parsing import parse_decimal, parse_percent, parse_whole, parse_ymd_date
from starmart.functions.text import binary_flag, fill_blank, impute_email, relabel_token, sentence_case


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sentence_case_is_per_string(spark):
    assert one_col(spark, [" sAN joSE ", "Lee-Park", "new YORK", None, ""], sentence_case) == [
        "San jose", "Lee-park", "New york", None, ""]


def test_email_imputation(spark):
    df = spark.createDataFrame([(None, " 7 "), ("", "8"), ("   ", "9"), ("  A@B.Example ", "10")], "e string, c string")
    got = [r[0] for r in df.select(impute_email(F.col("e"), F.col("c"))).collect()]
    assert got == ["cliente_7@sindatos.com", "cliente_8@sindatos.com", "cliente_9@sindatos.com", "a@b.example"]


def test_fill_blank(spark):
    assert one_col(spark, ["", None, "  ", " Premium "], lambda c: fill_blank(c, "sin segmento")) == [
        "sin segmento", "sin segmento", "sin segmento", "Premium"]


def test_dates_year_month_day_only(spark):
    got = one_col(spark, ["2024-1-5", "2024-02-30", "", None, "2024-13-01", "2023/05/07", "yesterday",
                          "2024-02-29", " 2024-01-05", "20240-01-05"], parse_ymd_date)
    assert [str(x) if x else None for x in got] == [
        "2024-01-05", None, None, None, None, None, None, "2024-02-29", None, None]


def test_percent(spark):
    got = one_col(spark, ["15%", "7,5", "-5", "abc", "", "1,234.5", "1000", None, " 10 ", "12.5 %", "2.505",
                          "999.995", "100"], parse_percent)
    assert got == [Decimal(x) for x in ("15.00", "7.50", "-5.00", "0.00", "0.00", "0.00", "0.00", "0.00", "10.00",
                                        "0.00", "2.51", "0.00", "100.00")]


def test_quantity_and_price(spark):
    qty = one_col(spark, ["", "0", "-1", "2.7", " 3", "three", "1e1", "04", None, "+2"],
                  lambda c: parse_whole(c, signed=True, default=0))
    assert qty == [0, 0, -1, 0, 3, 0, 0, 4, 0, 2]
    price = one_col(spark, ["", None, "abc", " 12.5 ", "1,299.00", "$19.99", "19.990", "0", "-3.456", "99999999999"],
                    lambda c: parse_decimal(c, 10, 2, default="0.00"))
    assert price == [Decimal(x) for x in ("0.00", "0.00", "0.00", "12.50", "0.00", "0.00", "19.99", "0.00",
                                          "-3.46", "0.00")]


def test_untrimmed_whole_numbers_and_range(spark):
    got = one_col(spark, ["17", " 17", "-3", "300", "abc", None, "255", "0"],
                  lambda c: parse_whole(c, trim=False, low=0, high=255))
    assert got == [17, None, None, None, None, None, 255, 0]


def test_recoding_and_target(spark):
    assert one_col(spark, ["unknown", "Unknown", "UNKNOWN", "unknown ", " unknown", "admin.", None], relabel_token) == [
        "Sin Información", "Sin Información", "Sin Información", "Sin Información", " unknown", "admin.", None]
    assert one_col(spark, ["yes", "YES", "Yes ", "no", None, ""], binary_flag) == [1, 1, 1, 0, 0, 0]


def test_bands_have_catch_all_ends(spark):
    assert one_col(spark, [17, 29, 30, 59, 60, None], age_band, "int") == [
        "18-29", "18-29", "30-39", "50-59", "60+", "60+"]
    assert one_col(spark, [59, 60, 180, 300, 600, None], duration_band, "bigint") == [
        "< 1 min", "1-3 min", "3-5 min", "5-10 min", "10+ min", "10+ min"]
    assert one_col(spark, [1, 0, None], outcome_label, "int") == ["Conversión", "Sin conversión", "Sin conversión"]
    assert one_col(spark, ["refunded", "pending", "cancelled", "devuelto", "desconocido", "returned"],
                   is_valid_sale) == [1, 1, 0, 0, 1, 0]


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (None, 4), (7, -2),
                                (10 ** 17 + 5, 10 ** 18)], "n bigint, d bigint")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), Decimal("0.67"), None, None,
                   Decimal("-3.50"), Decimal("0.10")]
    pct = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2, times=100)).collect()]
    assert pct[:4] == [Decimal("100.50"), Decimal("-100.50"), Decimal("33.33"), Decimal("66.67")]


def test_money_ratio(spark):
    df = spark.createDataFrame([(Decimal("1145.11"), 6), (Decimal("0.05"), 2), (Decimal("10.00"), 0)],
                               "a decimal(12,2), n bigint")
    got = [r[0] for r in df.select(money_ratio(F.col("a"), F.col("n"), 2)).collect()]
    assert got == [Decimal("190.85"), Decimal("0.03"), None]
