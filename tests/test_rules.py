"""Cleaning and conversion rules on hand-made cells, including the awkward ones."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from sparkfeeds.functions import cleaning

D = decimal.Decimal


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_nullify_only_exact_words(spark):
    values = ["NA", "", " NA ", "na", "-", " ", None, "N/A", "#N/A N/A", "nan", "NaN", "x"]
    got = _apply(spark, values, cleaning.nullify)
    assert got == [None, None, " NA ", "na", "-", " ", None, None, None, None, None, "x"]


def test_clean_trims_only_spaces(spark):
    values = ["  a b  ", "\ta\t", "\u00a0a", " ", "NA", " NA "]
    assert _apply(spark, values, cleaning.clean) == ["a b", "\ta\t", "\u00a0a", "", None, "NA"]


def test_bigint_rule(spark):
    cases = {
        "5": 5, " 5 ": 5, "+5": 5, "5.0": 5, "5.": 5, "5.7": 5, "-5.7": -5, ".5": 0, "-0": 0,
        "1e3": None, "1,000": None, " ": None, "9223372036854775808": None, "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808, "abc": None, "NA": None, "12,5": None, "\t7\t": 7,
        "007": 7, "+": None, ".": None,
    }
    assert _apply(spark, list(cases), cleaning.to_bigint) == list(cases.values())


def test_decimal_rule(spark):
    cases = {
        "1.23455": D("1.2346"), "-1.23455": D("-1.2346"), "1e3": D("1000.0000"), "99999999999.99995": None,
        "abc": None, "1,000": None, " 12 ": D("12.0000"), "5.": D("5.0000"), ".5": D("0.5000"), "N/A": None,
        "NaN": None, "Infinity": None,
    }
    assert _apply(spark, list(cases), cleaning.to_decimal) == list(cases.values())


def test_double_and_timestamp_rules(spark):
    doubles = {"1.2E3": 1200.0, " ": None, "12,5": None, "n/a": None, "NaN": None, "1.5d": None, "-3": -3.0}
    assert _apply(spark, list(doubles), cleaning.to_double) == list(doubles.values())
    stamps = _apply(spark, ["2025-07-01 00:00:00", "00:00.0", "2025-02-30 10:00:00", "12:30", None], cleaning.to_timestamp_utc)
    assert str(stamps[0]) == "2025-07-01 00:00:00"
    assert stamps[1:] == [None, None, None, None]


@pytest.mark.parametrize("rule", [cleaning.to_bigint, cleaning.to_decimal])
def test_strict_mode_fails_on_bad_text(spark, rule):
    df = spark.createDataFrame([("12",), ("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(rule(F.col("v"), strict=True)).collect()
    ok = spark.createDataFrame([("12",), ("NA",), (None,)], "v string")
    assert len(ok.select(rule(F.col("v"), strict=True)).collect()) == 3


def test_strict_bigint_refuses_fractions(spark):
    df = spark.createDataFrame([("5.0",)], "v string")
    with pytest.raises(Exception):
        df.select(cleaning.to_bigint(F.col("v"), strict=True)).collect()
