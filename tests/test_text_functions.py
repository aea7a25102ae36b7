"""Strict field parsing against a plain-Python statement of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pickwise.functions.text import split_fields, strict_decimal, strict_integer, trim_control

FIELD = st.one_of(
    st.text(alphabet="0123456789+-.eE aN\t\r", max_size=8),
    st.sampled_from(["NaN", "Infinity", "-0", "4.", ".5", "+4", "1e3", "12345678901234567890",
                     "9223372036854775807", "-9223372036854775808", "9223372036854775808"]),
)


def _integer(text):
    if re.fullmatch(r"-?[0-9]+", text) and -(2 ** 63) <= int(text) < 2 ** 63:
        return int(text)
    return None


def _decimal(text):
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        value = float(text)
        return value if math.isfinite(value) else None
    return None


def _trim(text):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", text)


@settings(max_examples=25, deadline=None)
@given(st.lists(FIELD, min_size=1, max_size=40))
def test_strict_parsers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", strict_integer(F.col("v")).alias("i"), strict_decimal(F.col("v")).alias("d"),
                    trim_control(F.col("v")).alias("t")).collect()
    for row in got:
        assert row["i"] == _integer(row["v"])
        assert row["d"] == _decimal(row["v"])
        assert row["t"] == _trim(row["v"])


def test_split_keeps_empty_trailing_fields(spark):
    (row,) = spark.createDataFrame([("a^b^^",)], "v string").select(split_fields(F.col("v"), "^").alias("p")).collect()
    assert row["p"] == ["a", "b", "", ""]
