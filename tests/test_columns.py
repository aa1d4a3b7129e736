"""Column rules: blanks, keys, dates, amounts, rounding and ordering."""

from __future__ import annotations

import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimwise.functions.columns import (compact_key, hash_key, parse_amount, parse_int, parse_yyyymmdd,
                                         reversed_text, rounded_rate, sorted_list)
from claimwise.operators.staging import ICD10_CODE_PATTERN


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_amounts_round_half_away_from_zero(spark):
    values = ["1589.50", "-12.40", "-12.50", "N/A", "", None, "0.00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r.out for r in df.select(parse_amount("v").alias("out")).collect()]
    assert out == [Decimal("1590"), Decimal("-12"), Decimal("-13"), None, None, None, Decimal("0")]


def test_dates_need_eight_valid_digits(spark):
    values = ["20080131", "20080231", "2008013", "", None, "19400230", "20081301"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r.out for r in df.select(parse_yyyymmdd("v").alias("out")).collect()]
    assert out == [datetime.date(2008, 1, 31), None, None, None, None, None, None]


def test_flags_must_be_integers(spark):
    values = ["0", "1", "x", "1.0", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r.out for r in df.select(parse_int("v").alias("out")).collect()] == [0, 1, None, None, None, None]


def test_hash_key_reads_null_as_blank(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    keys = [r.k for r in df.select(hash_key("x", "y").alias("k")).collect()]
    assert keys[0] == keys[1]
    assert len(keys[0]) == 32


def test_rates_round_half_up_in_integers(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (1, 16)], "a long, b long")
    out = [r.out for r in df.select(rounded_rate("a", "b", 2).alias("out")).collect()]
    assert out == [0.13, 0.33, 0.67, 0.0, None, 0.06]


def test_lists_sort_as_text(spark):
    df = spark.createDataFrame([(["38", "226", ""],), ([],)], "v array<string>")
    assert [r.out for r in df.select(sorted_list(F.col("v")).alias("out")).collect()] == [", 226, 38", ""]


def test_code_pattern_covers_the_whole_value(spark):
    values = ["A10", "E1190", "a10", "A1", "A10\n", "A10 ", "Note: see", "I48.91"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r.out for r in df.select(F.col("v").rlike(ICD10_CODE_PATTERN).alias("out")).collect()]
    assert out == [True, True, False, False, False, False, False, True]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abé ", max_size=4), min_size=2, max_size=6))
def test_reversed_text_inverts_the_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ranked = [r.v for r in df.orderBy(reversed_text("v")).collect()]
    expected = sorted(values, key=lambda s: s.encode("utf-8"), reverse=True)
    assert ranked == expected


def test_compact_keys_stay_different(spark):
    key = "0123456789abcdef0123456789abcdef"
    texts = [key, key.upper(), bytes.fromhex("61" * 16).decode(), "61" * 16, "", "k1", None]
    rows = spark.createDataFrame([(t,) for t in texts], "k string").select("k", compact_key("k").alias("c")).collect()
    assert bytes(rows[0].c) == bytes.fromhex(key) and rows[-1].c is None
    assert len({bytes(r.c) for r in rows[:-1]}) == len(texts) - 1
