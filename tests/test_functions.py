from decimal import Decimal

from pyspark.sql import functions as F

from formlake.functions.codes import filename_code, is_order_key, order_code
from formlake.functions.months import month_name, month_number
from formlake.functions.numbers import exact_decimal, parse_number, percent, round_half_up_ratio
from formlake.functions.text import clean_text, comparison_text


def one(spark, expr, *values, schema="a string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_text_trims_unicode_space(spark):
    assert one(spark, clean_text("a"), " x\t", " y ", "   ", None) == ["x", "y", None, None]


def test_comparison_text_folds_case_and_space(spark):
    df = spark.createDataFrame([("  Eixo   Novo ", "text"), ("0", "number"), ("0", "text"), (None, None)], "v string, k string")
    got = [r[0] for r in df.select(comparison_text(F.col("v"), F.col("k"))).collect()]
    assert got == ["eixo novo", "", "0", ""]


def test_order_code_finds_and_rebuilds(spark):
    got = one(spark, order_code("a"), "osm.mq/eq-0012f2", "X OSM.MQ/EQ-7F2 Y", "OSM.MQ/EQ-F2", None)
    assert got == ["OSM.MQ/EQ-0012F2", "OSM.MQ/EQ-7F2", None, None]


def test_order_key_must_match_whole_text(spark):
    got = one(spark, is_order_key(F.col("a")), "osm.mq/eq-5f2", "OSM.MQ/EQ-5F2 ", "xOSM.MQ/EQ-5F2", "OSM.MQ/EQ- 5F2", None)
    assert got == [True, False, False, False, False]


def test_filename_code_loose_drops_zeros(spark):
    got = one(spark, filename_code("a"), "OSMMQEQ007F2", "osmmqeq 7 f 2 (2)", "OSMMQEQ-12F3", "ORDEM 12")
    assert got == ["OSMMQEQ7F2", "OSMMQEQ7F2", "OSMMQEQ12F3", None]


def test_parse_number_reads_comma(spark):
    got = one(spark, parse_number("a"), "1,5", "1.234,56", " 2 ", "", None, "abc")
    assert got == [Decimal("1.5"), None, Decimal("2"), None, None, None]


def test_exact_decimal_never_rounds(spark):
    got = one(spark, exact_decimal("a", 2), "10.50", "1.005", "10,50", "7", "1e2", "")
    assert got == [Decimal("10.50"), None, None, Decimal("7.00"), Decimal("100.00"), None]


def test_round_half_up_once(spark):
    df = spark.createDataFrame(
        [(Decimal("0.1249996"), 1), (Decimal("0.125"), 1), (Decimal("-0.125"), 1), (Decimal("1"), 3), (Decimal("2"), 3), (Decimal("5"), 0)],
        "n decimal(20,7), d int",
    )
    got = [r[0] for r in df.select(round_half_up_ratio("n", "d")).collect()]
    assert got == [Decimal("0.12"), Decimal("0.13"), Decimal("-0.13"), Decimal("0.33"), Decimal("0.67"), None]


def test_percent(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [Decimal("33.33"), Decimal("66.67"), None]


def test_months(spark):
    assert one(spark, month_number("a"), "MARÇO", "marco", "DEZEMBRO") == [3, None, 12]
    assert one(spark, month_name("a"), 1, 12, 13, 0, schema="a int") == ["JANEIRO", "DEZEMBRO", None, None]
