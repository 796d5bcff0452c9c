"""Property tests: money parsing against a plain model, and fact size against its formula."""

from __future__ import annotations

import os
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staymart.functions.money import exact_money, whole_money

WHOLE = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")
EXACT = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def whole_model(text):
    t = text.replace("$", "").strip(" ")
    if not WHOLE.fullmatch(t):
        return None
    sign = -1 if t.startswith("-") else 1
    digits = t.lstrip("+-").split(".")[0] or "0"
    value = sign * int(digits)
    return value if -2**31 <= value < 2**31 else None


def exact_model(text):
    t = text.replace("$", "").replace(",", "").strip(" ")
    if not EXACT.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("10000000000") else None


money_text = st.lists(st.sampled_from(list("0123456789$,.+- eE")) | st.sampled_from(
    ["$", "1,234", "99999999999", ".5", "N/A", "€"]), max_size=12).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(money_text, min_size=1, max_size=300))
def test_parsers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", whole_money("t").alias("w"), exact_money("t").alias("e")).collect()
    for row in got:
        assert row["w"] == whole_model(row["t"]), row["t"]
        assert row["e"] == exact_model(row["t"]), row["t"]


counts = st.integers(min_value=0, max_value=2)
