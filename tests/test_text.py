"""Scalar text and number functions, with blank, padded and malformed input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quartermart.functions.text import (normalize_name, parse_day_first, parse_decimal, rounded_percent,
                                        strip_leading_zeros, yes_no_flag)


def test_names_and_ids(spark):
    df = spark.createDataFrame([("  acme ", "000123"), ("   ", "0000"), (None, None), ("Ørnuna", "100")],
                               "n string, e string")
    got = [(r.n, r.e) for r in df.select(normalize_name(F.col("n")).alias("n"),
                                         strip_leading_zeros(F.col("e")).alias("e")).collect()]
    assert got == [("ACME", "123"), (None, None), (None, None), ("ØRNUNA", "100")]


def test_flags_and_dates(spark):
    df = spark.createDataFrame([("Yes", "03/04/2018"), ("No", "3/4/2018"), ("yes", "31/02/2018"), (" Yes", "n/a"),
                                ("Y", ""), (None, None)], "a string, d string")
    got = [(r.f, r.d) for r in df.select(yes_no_flag(F.col("a")).alias("f"),
                                         parse_day_first(F.col("d")).alias("d")).collect()]
    april = dt.date(2018, 4, 3)
    assert got == [("Y", april), ("N", april), (None, None), (None, None), (None, None), (None, None)]


def test_amount_parsing(spark):
    df = spark.createDataFrame([("12.50",), ("",), ("abc",), (" 7 ",)], "a string")
    assert [r.v for r in df.select(parse_decimal(F.col("a")).alias("v")).collect()] == [
        Decimal("12.50"), None, None, Decimal("7.00")]


def test_rounded_percent_boundaries(spark):
    rows = [("49.49", "100"), ("49.50", "100"), ("69.50", "100"), ("79.50", "100"), ("-49.50", "100"),
            ("1", "3"), ("4949.99", "10000"), ("5", "0")]
    df = spark.createDataFrame(rows, "d string, l string").select(
        F.col("d").cast("decimal(28,2)").alias("d"), F.col("l").cast("decimal(28,2)").alias("l"))
    got = [r.p for r in df.select(rounded_percent(F.col("d"), F.col("l")).alias("p")).collect()]
    assert got == [49, 50, 70, 80, -50, 33, 49, None]
