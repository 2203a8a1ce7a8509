"""The numeric conversion rules against plain-Python statements of the same rules."""

from __future__ import annotations

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkfeeds.functions import cleaning

_EDGE = "".join(chr(i) for i in range(0x21))

_CELL = st.one_of(
    st.text(alphabet=st.sampled_from(list("0123456789+-.eE, \t")), max_size=12),
    st.sampled_from(["NA", "1e3", "9" * 20, "-9223372036854775808", "-0", "5.", ".5", " ", "1.23455"]),
)
_TEXT = st.lists(_CELL, min_size=1, max_size=40)


def bigint_rule(text):
    if text is None or text in cleaning.MISSING_WORDS:
        return None
    t = text.strip(_EDGE)
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or not re.search(r"[0-9]", t):
        return None
    value = int(m.group(1) + (m.group(2) or "0"))
    return value if -(2**63) <= value < 2**63 else None


def decimal_rule(text):
    if text is None or text in cleaning.MISSING_WORDS:
        return None
    t = text.strip(_EDGE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    exact = decimal.Decimal(t)
    if exact != 0 and abs(exact) >= decimal.Decimal(10) ** 11:
        return None
    value = exact.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    return value if abs(value) < decimal.Decimal(10) ** 11 else None


def _spark_values(spark, texts, rule):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("t"))).collect()]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_TEXT)
def test_bigint_rule_matches_its_statement(spark, texts):
    assert _spark_values(spark, texts, cleaning.to_bigint) == [bigint_rule(t) for t in texts]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_TEXT)
def test_decimal_rule_matches_its_statement(spark, texts):
    got = _spark_values(spark, texts, cleaning.to_decimal)
    want = [decimal_rule(t) for t in texts]
    assert [None if g is None else g.normalize() for g in got] == [None if w is None else w.normalize() for w in want]
