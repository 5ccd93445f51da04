"""Fiscal calendar arithmetic: Python parameters and Spark columns agree."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.plans import calendar


@pytest.mark.parametrize("day, label, week", [
    (dt.date(2018, 5, 1), "2019Q1", 1), (dt.date(2018, 7, 31), "2019Q1", 14), (dt.date(2018, 8, 1), "2019Q2", 14),
    (dt.date(2018, 11, 15), "2019Q3", 29), (dt.date(2019, 4, 30), "2019Q4", 53), (dt.date(2019, 2, 1), "2019Q4", 40),
])
def test_quarter_of_day(spark, day, label, week):
    assert fiscal.FiscalQuarter.of_day(day).label == label
    row = spark.range(1).select(fiscal.fiscal_quarter(F.lit(day)).alias("q"),
                                fiscal.fiscal_week(F.lit(day)).alias("w")).first()
    assert (row.q, row.w) == (label, week)


@pytest.mark.parametrize("as_of, quarter, months", [
    ("2018-08-10", "2019Q1", (1, 2, 3)), ("2018-09-14", "2019Q2", (1,)), ("2018-10-31", "2019Q2", (1, 2)),
    ("2018-05-02", "2018Q4", (1, 2, 3)), ("2018-11-15", "2019Q2", (1, 2, 3)),
])
def test_closed_window(as_of, quarter, months):
    window = fiscal.ClosedWindow.for_as_of(dt.date.fromisoformat(as_of))
    assert window.quarter.label == quarter
    assert window.months == months


def test_quarter_neighbours_and_bounds():
    q = fiscal.FiscalQuarter.parse("2019Q1")
    assert (q.previous.label, q.next.label) == ("2018Q4", "2019Q2")
    assert (q.start, q.end) == (dt.date(2018, 5, 1), dt.date(2018, 7, 31))
    for bad in ("2019Q5", "19Q1", "2019q1", "", None):
        with pytest.raises(ValueError):
            fiscal.FiscalQuarter.parse(bad)


@settings(max_examples=60, deadline=None)
@given(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)))
def test_python_and_column_quarters_agree(spark, day):
    row = spark.range(1).select(fiscal.fiscal_quarter(F.lit(day)).alias("q"),
                                fiscal.quarter_start(F.lit(day)).alias("s"),
                                fiscal.quarter_end(F.lit(day)).alias("e"),
                                fiscal.next_quarter(F.lit(day)).alias("n")).first()
    q = fiscal.FiscalQuarter.of_day(day)
    assert (row.q, row.s, row.e, row.n) == (q.label, q.start, q.end, q.next.label)


def test_short_labels(spark):
    rows = spark.createDataFrame([("FY19 Q2",), ("FY20 Q4",), ("FY19Q2",), ("2019Q2",), (None,)], "l string")
    got = [r.q for r in rows.select(fiscal.short_label_to_quarter(F.col("l")).alias("q")).collect()]
    assert got == ["2019Q2", "2020Q4", None, None, None]


def test_calendar_jobs_with_parameters(spark, tiny_dir):
    gate = {r.as_of.isoformat(): (r.fiscal_quarter, r.month_of_quarter, r.gate_open)
            for a in ("2018-09-14", "2018-11-15")
            for r in calendar.month_two_gate(spark, tiny_dir, as_of=a).collect()}
    assert gate == {"2018-09-14": ("2019Q2", "Q2M2", True), "2018-11-15": ("2019Q3", "Q3M1", False)}
    months = [(r.fiscal_quarter, r.month_of_quarter, r.month_start.isoformat(), r.month_end.isoformat())
              for r in calendar.closed_period_window(spark, tiny_dir, as_of="2018-10-03").collect()]
    assert sorted(months) == [("2019Q2", "Q2M1", "2018-08-01", "2018-08-31"),
                              ("2019Q2", "Q2M2", "2018-09-01", "2018-09-30")]
    assert len(calendar.closed_period_window(spark, tiny_dir, as_of="2018-05-20").collect()) == 3
    q1 = calendar.quarter_neighbors(spark, tiny_dir, "2019Q1").collect()
    assert [(r.previous_quarter, r.next_quarter, r.quarter_start.isoformat(), r.quarter_end.isoformat())
            for r in q1] == [("2018Q4", "2019Q2", "2018-05-01", "2018-07-31")]
    for bad in ("2019Q5", "19Q1", "2019q1", "1990Q1"):
        assert calendar.quarter_neighbors(spark, tiny_dir, bad).count() == 0
