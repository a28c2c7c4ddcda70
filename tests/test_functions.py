"""Scalar expressions: stripping, lenient parsing, flags and exact rounding."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from crease.functions.scalars import (
    flag_to_boolean, null_tokens, parse_date, parse_decimal, round_ratio_half_up,
    strip_whitespace)
from crease.schemas import MISSING_TOKENS


def one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("Asha", "Asha"), (" Asha", "Asha"), ("Asha\t", "Asha"), (" Zane　", "Zane"),
    ("\x1cBo\x1f", "Bo"), ("de  Wit", "de  Wit"), ("   ", ""), ("", ""), (None, None),
    ("Sørhelm ", "Sørhelm"), ("​X", "​X"),
])
def test_strip_whitespace_matches_python_strip(spark, raw, expected):
    assert one(spark, strip_whitespace, raw) == expected
    if raw is not None:
        assert raw.strip() == expected


def test_every_token_becomes_null_and_other_text_stays(spark):
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [(" NA",), ("na",), (" ",)], "v STRING")
    out = [r["r"] for r in df.select(null_tokens("v").alias("r")).collect()]
    assert out[:len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == [" NA", "na", " "]


@pytest.mark.parametrize("raw,expected", [
    ("2016-04-01", datetime.date(2016, 4, 1)), ("2016-02-30", None), ("2016-02-29", datetime.date(2016, 2, 29)),
    ("16/04/2016", None), ("2016-4-1", None), ("TBC", None), ("not-a-date", None), (None, None),
    (" 2016-04-01", None),
])
def test_parse_date(spark, raw, expected):
    assert one(spark, parse_date, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("13", 13), ("13.0", 13), ("7", 7), (".5", 0.5), (" 9 ", 9), ("abc", None), ("—", None),
    (" ", None), ("-", None), ("1e3", None), (None, None),
])
def test_parse_decimal(spark, raw, expected):
    got = one(spark, parse_decimal, raw)
    assert (got is None and expected is None) or float(got) == expected


@pytest.mark.parametrize("flag,expected", [(0, False), (1, True), (2, True), (None, True)])
def test_flag_to_boolean(spark, flag, expected):
    assert one(spark, flag_to_boolean, flag, "v INT") is expected


@pytest.mark.parametrize("n,d,places,expected", [
    (6 * 19, 400, 2, 0.29),      # 0.285 rounds up
    (100, 16, 1, 6.3),           # 6.25 rounds up
    (601, 2, 0, 301.0),          # 300.5 rounds up
    (-114, 400, 2, -0.29),       # halves go away from zero
    (200, 3, 1, 66.7), (0, 5, 1, 0.0), (5, 0, 1, None), (None, 3, 1, None),
])
def test_round_ratio_half_up(spark, n, d, places, expected):
    df = spark.createDataFrame([(n, d)], "n LONG, d LONG")
    assert df.select(round_ratio_half_up("n", "d", places).alias("r")).first()["r"] == expected


def test_round_ratio_half_up_agrees_with_exact_arithmetic(spark):
    from fractions import Fraction
    pairs = [(runs, balls) for balls in range(1, 121) for runs in range(0, 300, 7)]
    df = spark.createDataFrame(pairs, "n LONG, d LONG")
    got = df.select("n", "d", round_ratio_half_up(F.col("n") * 6, "d", 2).alias("r")).collect()
    for row in got:
        exact = Fraction(6 * row["n"], row["d"]) * 100
        q = int(exact + Fraction(1, 2))
        assert row["r"] == q / 100.0
