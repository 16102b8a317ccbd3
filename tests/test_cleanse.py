from decimal import Decimal

from pyspark.sql import functions as F

from careworks.functions.cleanse import (clean_severity, clean_string, null_if_blank, rounded_ratio,
                                         standardize_billing_status, whole_number, whole_number_text)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("x")).collect()]


def test_clean_string_trims_spaces_not_tabs(spark):
    got = one(spark, clean_string("s"), [(" ab ",), ("  ",), (None,), ("\tx ",)], "s string")
    assert got == ["AB", "", None, "\tX"]


def test_null_if_blank_keeps_case(spark):
    assert one(spark, null_if_blank("s"), [(" ab ",), ("  ",), (None,)], "s string") == ["ab", None, None]


def test_standard_statuses(spark):
    got = one(spark, standardize_billing_status("s"), [(" paid ",), ("void",), (None,), ("rejected",)], "s string")
    assert got == ["PAID", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    assert one(spark, clean_severity("s"), [(" mild",), ("",), (None,)], "s string") == ["MILD", "", "UNKNOWN"]


def test_whole_number_rounds_half_away_from_zero(spark):
    data = [(Decimal("100.49"),), (Decimal("100.50"),), (Decimal("-100.50"),), (None,)]
    assert one(spark, whole_number("c"), data, "c decimal(12,2)") == [100, 101, -101, None]


def test_whole_number_text(spark):
    data = [("5.4",), ("5.5",), ("-5.5",), ("POSITIVE",), ("<0.5",), ("1,250",), ("",), ("0",), ("+3",),
            ("12.",), (None,)]
    got = one(spark, whole_number_text("s"), data, "s string")
    assert got == [Decimal(5), Decimal(6), Decimal(-6), None, None, None, None, Decimal(0), Decimal(3), None, None]


def test_rounded_ratio_is_exact(spark):
    data = [(23, 160), (1, 3), (2, 3), (5, 0), (-1, 8), (None, 4), (4, None)]
    got = one(spark, rounded_ratio("n", "d", 100), data, "n bigint, d bigint")
    # 23/160*100 = 14.375 rounds up; -12.5 rounds away from zero.
    assert got == [14.38, 33.33, 66.67, None, -12.5, None, None]
    money = spark.createDataFrame([(Decimal("100.005"), 1)], "n decimal(10,3), d bigint")
    assert money.select(rounded_ratio(F.col("n").cast("decimal(18,2)"), "d")).first()[0] == 100.01


def test_very_long_numbers_do_not_stop_a_query(spark):
    long, longest, longer = "9" * 34, "9" * 38, "9" * 39
    rows = spark.createDataFrame([(long,), (longest,), (longer,), ("5\n",), (longest + ".5",)], "t string")
    number = whole_number_text("t")
    found = [r.n for r in rows.select(number.alias("n"), rounded_ratio(number, number, 100)).collect()]
    assert found == [int(long), int(longest), None, None, None]
