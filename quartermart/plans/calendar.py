"""The fiscal calendar as data: day grain, closed reload windows, quarter
neighbours and the month-two gate.

Defaults that depend on the data (the run day, the calendar span) are computed
as one-row aggregates inside the plan, never collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.plans.sql_text import fq, moq
from quartermart.sources.tables import Inputs

#: Run date stamped on loaded rows when the caller gives none, so reruns repeat exactly.
DEFAULT_RUN_DATE = dt.date(2018, 11, 15)

CALENDAR_COLUMNS = ["day", "date_key", "fiscal_year", "fiscal_quarter", "month_of_quarter", "fiscal_week",
                    "month_key", "month_start", "month_end", "quarter_start", "quarter_end"]


def day_attributes(day: Column) -> list[Column]:
    """The calendar columns of one day."""
    return [
        day.alias("day"),
        F.date_format(day, "yyyyMMdd").cast("int").alias("date_key"),
        fiscal.fiscal_year(day).alias("fiscal_year"),
        fiscal.fiscal_quarter(day).alias("fiscal_quarter"),
        fiscal.month_of_quarter(day).alias("month_of_quarter"),
        fiscal.fiscal_week(day).alias("fiscal_week"),
        F.date_format(day, "yyyyMM").cast("int").alias("month_key"),
        F.trunc(day, "month").alias("month_start"),
        F.last_day(day).alias("month_end"),
        fiscal.quarter_start(day).alias("quarter_start"),
        fiscal.quarter_end(day).alias("quarter_end"),
    ]


def calendar_span(lines: DataFrame) -> DataFrame:
    """One row: first and last day of the whole fiscal years from the year of the
    earliest transaction to the year of the latest extract."""
    bounds = lines.agg(F.min("transaction_ts").alias("_lo"), F.max("extract_ts").alias("_hi"))
    lo, hi = F.to_date("_lo"), F.to_date("_hi")
    return bounds.select(fiscal.fiscal_year_start(lo).alias("first_day"),
                         F.date_sub(F.add_months(fiscal.fiscal_year_start(hi), 12), 1).alias("last_day"))


def fiscal_calendar(span: DataFrame) -> DataFrame:
    """One row per day between ``first_day`` and ``last_day`` of a one-row span."""
    days = span.select(F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return days.select(*day_attributes(F.col("day")))


def fiscal_calendar_days(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    if first_day is not None and last_day is not None:
        span = spark.range(1).select(F.lit(fiscal.as_date(first_day)).alias("first_day"),
                                     F.lit(fiscal.as_date(last_day)).alias("last_day"))
    else:
        span = calendar_span(Inputs(spark, data_dir).booking_lines)
    return fiscal_calendar(span)


def run_day(lines: DataFrame) -> DataFrame:
    """One row ``as_of``: the day of the latest extract, i.e. the run day."""
    return lines.agg(F.to_date(F.max("extract_ts")).alias("as_of"))


def _as_of_frame(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    if as_of is not None:
        return spark.range(1).select(F.lit(fiscal.as_date(as_of)).alias("as_of"))
    return run_day(Inputs(spark, data_dir).booking_lines)


def closed_months(as_of: DataFrame) -> DataFrame:
    """Months to reload for each ``as_of``: month 1 of a quarter gives the whole
    previous quarter, month 2 gives month 1, month 3 gives months 1 and 2."""
    a = F.col("as_of")
    month = fiscal.month_in_quarter(a)
    start = F.when(month == 1, F.add_months(fiscal.quarter_start(a), -3)).otherwise(fiscal.quarter_start(a))
    count = F.when(month == 1, F.lit(3)).otherwise(month - 1)
    offsets = as_of.select(start.alias("_start"), F.explode(F.sequence(F.lit(0), count - 1)).alias("_i"))
    month_start = F.add_months(F.col("_start"), F.col("_i"))
    return offsets.select(fiscal.fiscal_quarter(month_start).alias("fiscal_quarter"),
                          fiscal.month_of_quarter(month_start).alias("month_of_quarter"),
                          month_start.alias("month_start"), F.last_day(month_start).alias("month_end"))


def closed_period_window(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return closed_months(_as_of_frame(spark, data_dir, as_of))


def month_gate(as_of: DataFrame) -> DataFrame:
    """One row per as-of day: its quarter, month label and whether loads gated on
    the second fiscal month may run."""
    a = F.col("as_of")
    return as_of.select(a, fiscal.fiscal_quarter(a).alias("fiscal_quarter"),
                        fiscal.month_of_quarter(a).alias("month_of_quarter"),
                        (fiscal.month_in_quarter(a) == 2).alias("gate_open"))


def month_two_gate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return month_gate(_as_of_frame(spark, data_dir, as_of))


def quarter_neighbors(spark: SparkSession, data_dir: str, quarter: str = "2019Q2") -> DataFrame:
    """The quarter label with its previous and next quarters and dates; no row when
    the label is malformed or outside the calendar of the data."""
    span = calendar_span(Inputs(spark, data_dir).booking_lines)
    label = F.lit(quarter)
    start = fiscal.label_start(label)
    checked = span.select(label.alias("fiscal_quarter"),
                          F.when(fiscal.is_quarter_label(label), start).alias("quarter_start"),
                          "first_day", "last_day")
    inside = checked.filter(F.col("quarter_start").isNotNull() & (F.col("quarter_start") >= F.col("first_day"))
                            & (F.col("quarter_start") <= F.col("last_day")))
    qs = F.col("quarter_start")
    return inside.select("fiscal_quarter", fiscal.previous_quarter(qs).alias("previous_quarter"),
                         fiscal.next_quarter(qs).alias("next_quarter"), qs.alias("quarter_start"),
                         fiscal.quarter_end(qs).alias("quarter_end"))


# Reference SQL (DuckDB). The default as-of day is the day of the latest extract.
_SPAN_SQL = """
span AS (
  SELECT make_date(year(lo) - CASE WHEN month(lo) >= 5 THEN 0 ELSE 1 END, 5, 1) AS first_day,
         CAST(make_date(year(hi) + CASE WHEN month(hi) >= 5 THEN 1 ELSE 0 END, 5, 1) - INTERVAL 1 DAY AS DATE)
           AS last_day
  FROM (SELECT CAST(min(transaction_ts) AS DATE) AS lo, CAST(max(extract_ts) AS DATE) AS hi FROM booking_lines))"""
CLOSED_PERIOD_WINDOW_SQL = f"""
WITH a AS (SELECT CAST(max(extract_ts) AS DATE) AS d FROM booking_lines),
m AS (SELECT ((month(d) + 7) % 12) % 3 + 1 AS miq,
             CAST(date_trunc('month', d) AS DATE) - to_months(((month(d) + 7) % 12) % 3) AS qs FROM a),
s AS (SELECT CASE WHEN miq = 1 THEN qs - to_months(3) ELSE qs END AS start,
             CASE WHEN miq = 1 THEN 3 ELSE miq - 1 END AS n FROM m),
months AS (SELECT CAST(start + to_months(CAST(i AS INTEGER)) AS DATE) AS ms
           FROM (SELECT start, unnest(range(n)) AS i FROM s))
SELECT {fq("ms")} AS fiscal_quarter, {moq("ms")} AS month_of_quarter, ms AS month_start,
       last_day(ms) AS month_end
FROM months"""
FISCAL_CALENDAR_DAYS_SQL = f"""
WITH {_SPAN_SQL.strip()},
days AS (SELECT CAST(unnest(range(first_day, last_day + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(year(day) + CASE WHEN month(day) >= 5 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
  {fq("day")} AS fiscal_quarter, {moq("day")} AS month_of_quarter,
  CAST(1 + date_diff('day', make_date(year(day) - CASE WHEN month(day) >= 5 THEN 0 ELSE 1 END, 5, 1), day) // 7
       AS INTEGER) AS fiscal_week,
  CAST(strftime(day, '%Y%m') AS INTEGER) AS month_key, CAST(date_trunc('month', day) AS DATE) AS month_start,
  last_day(day) AS month_end,
  CAST(CAST(date_trunc('month', day) AS DATE) - to_months(((month(day) + 7) % 12) % 3) AS DATE) AS quarter_start,
  CAST(CAST(date_trunc('month', day) AS DATE) - to_months(((month(day) + 7) % 12) % 3) + to_months(3)
       - INTERVAL 1 DAY AS DATE) AS quarter_end
FROM days"""
QUARTER_NEIGHBORS_SQL = f"""
WITH {_SPAN_SQL.strip()},
q AS (SELECT '2019Q2' AS label),
parsed AS (SELECT label, CASE WHEN regexp_full_match(label, '[0-9]{{4}}Q[1-4]') THEN
             make_date(CAST(substr(label, 1, 4) AS INTEGER) - 1, 5, 1)
             + to_months((CAST(substr(label, 6, 1) AS INTEGER) - 1) * 3) END AS qs FROM q)
SELECT label AS fiscal_quarter, {fq("CAST(qs - to_months(3) AS DATE)")} AS previous_quarter,
  {fq("CAST(qs + to_months(3) AS DATE)")} AS next_quarter, CAST(qs AS DATE) AS quarter_start,
  CAST(qs + to_months(3) - INTERVAL 1 DAY AS DATE) AS quarter_end
FROM parsed, span WHERE qs IS NOT NULL AND qs >= first_day AND qs <= last_day"""
MONTH_TWO_GATE_SQL = f"""
WITH a AS (SELECT CAST(max(extract_ts) AS DATE) AS d FROM booking_lines)
SELECT d AS as_of, {fq("d")} AS fiscal_quarter, {moq("d")} AS month_of_quarter,
  ((month(d) + 7) % 12) % 3 + 1 = 2 AS gate_open
FROM a"""
