"""Column rules on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import (
    activity_status,
    address_number,
    address_street,
    addressing_title,
    full_name,
    half_up_ratio,
    minus_days,
    month_end,
    whole_units,
)


def test_salutation_and_full_name(spark):
    # Made-up contacts: NULL title, empty title, NULL first name, padded last name.
    rows = [("Mr.", "Ivo", "Tamm"), (None, "Bo", "Reed"), ("", "Al", "Ng"), ("Dr.", None, "Cole"),
            (None, "Zoë", " Łukasz "), ("Ms.", "Ada", None)]
    df = spark.createDataFrame(rows, "title string, first_name string, last_name string")
    got = df.select(addressing_title().alias("a"), full_name().alias("f")).collect()
    assert [(r.a, r.f) for r in got] == [
        ("Mr. Tamm", "Ivo Tamm"),
        ("Dear Reed", "Bo Reed"),
        (" Ng", "Al Ng"),
        ("Dr. Cole", None),
        ("Dear  Łukasz ", "Zoë  Łukasz "),
        (None, None),
    ]


def test_address_split_examples(spark):
    lines = ["12 Oak St", "7B Elm Rd", "42", "PO Box 9", " 5 Lane", "１２ Road", "9\tTab St",
             "3\x0bVertical", "", None]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(address_number("line").alias("n"), address_street("line").alias("s")).collect()
    assert [(r.n, r.s) for r in got] == [
        ("12", "Oak St"), ("7", "7B Elm Rd"), ("42", "42"), (None, "PO Box 9"), (None, " 5 Lane"),
        (None, "１２ Road"), ("9", "Tab St"), ("3", "3\x0bVertical"), (None, ""), (None, None),
    ]


def test_whole_units_round_half_away_from_zero(spark):
    values = ["2.5000", "-2.5000", "1000.4999", "0.5000", "-0.4999", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "x decimal(19,4)")
    assert [r[0] for r in df.select(whole_units("x")).collect()] == [3, -3, 1000, 1, 0, None]


def test_ratio_examples(spark):
    df = spark.createDataFrame([(23, 40), (10, 53), (0, 1), (3, 4), (1, 8)], "a long, b long")
    assert [r[0] for r in df.select(half_up_ratio("a", "b")).collect()] == [0.58, 0.19, 0.0, 0.75, 0.13]


def test_month_end_and_cutoff(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 2, 10),), (dt.datetime(2021, 6, 30, 23, 59, 59),), (None,)],
        "ts timestamp_ntz",
    )
    got = df.select(month_end("ts").alias("m"), minus_days("ts", 365).alias("c")).collect()
    assert got[0].m == dt.date(2020, 2, 29) and got[1].m == dt.date(2021, 6, 30) and got[2].m is None
    assert got[1].c == dt.datetime(2020, 6, 30, 23, 59, 59)


def test_status_boundaries(spark):
    cutoff = dt.datetime(2020, 6, 30)
    df = spark.createDataFrame(
        [(dt.datetime(2020, 6, 29, 23, 59),), (cutoff,), (None,)], "last timestamp_ntz"
    )
    got = [r[0] for r in df.select(activity_status("last", F.lit(cutoff))).collect()]
    assert got == ["Inactive", "Active", "Active"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=40))
def test_ratio_matches_exact_fractions(spark, pairs):
    pairs = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio("a", "b")).collect()]
    want = [float((Fraction(100 * a, b) + Fraction(1, 2)).__floor__()) / 100 for a, b in pairs]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False), max_size=40))
def test_whole_units_matches_decimal_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(19,4)")
    got = [r[0] for r in df.select(whole_units("x")).collect()]
    assert got == [int(v.quantize(Decimal(1), rounding=ROUND_HALF_UP)) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="0123456789 \t\r\n\f\x0bAB．", max_size=8), max_size=30))
def test_address_split_matches_python_regex(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.n, r.s) for r in df.select(address_number("line").alias("n"),
                                         address_street("line").alias("s")).collect()]
    want = []
    for x in lines:
        m = re.match(r"[0-9]+", x)
        want.append((m.group(0) if m else None, re.sub(r"^[0-9]+[ \t\n\f\r]+", "", x)))
    assert got == want
