"""Booking lines that arrive after their quarter was last reloaded: which quarters they
belong to, and a reload of exactly those quarters.

The regular run of a day reloads the fiscal quarter of that day, or the one before in a
quarter's first month. Everything earlier is repaired here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.plans import bookings, reversals
from quartermart.plans.refresh import LOADED_MONTHS, QUARTER, stage_quarters
from quartermart.plans.sql_text import fq
from quartermart.session import new_run_dir
from quartermart.sources.tables import Inputs
from quartermart.sources.warehouse import Warehouse

LAST_RUN = dt.date(2018, 11, 15)
RUN_DAY = dt.date(2018, 12, 14)


def arrived_lines(lines: DataFrame, run_day: dt.date) -> DataFrame:
    """Lines extracted on or before a day."""
    return lines.filter(F.col("extract_ts") < fiscal.midnight(run_day + dt.timedelta(days=1)))


def late_quarters(lines: DataFrame, last_run: dt.date, run_day: dt.date, visible=bookings.DEFAULT_VISIBLE) -> DataFrame:
    """Per quarter that the regular run no longer reloads, the lines that arrived after
    ``last_run`` beside all its lines; quarters without late lines are left out."""
    regular = fiscal.FiscalQuarter.of_day(run_day)
    if run_day < regular.month_start(2):
        regular = regular.previous
    known = arrived_lines(lines, run_day).filter(
        (F.col("corporate_flag") == "Y") & F.col("protection_class").isin(list(visible))
        & (F.col("transaction_ts") < fiscal.midnight(regular.start)))
    late = F.col("extract_ts") >= fiscal.midnight(last_run + dt.timedelta(days=1))
    # Orders first: a quarter's distinct orders are then rows, however many lines each has.
    orders = (known.select("booking_line_id", "order_number", "sale_amount_usd", late.alias("late"),
                           fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias(QUARTER))
              .dropDuplicates(["booking_line_id"]).groupBy(QUARTER, "order_number")
              .agg(F.count_if("late").alias("late_lines"), F.count(F.lit(1)).alias("lines"),
                   F.sum(F.when(F.col("late"), F.col("sale_amount_usd"))).alias("late_amount"),
                   F.sum("sale_amount_usd").alias("amount")))
    return (orders.groupBy(QUARTER)
            .agg(F.sum("late_lines").alias("late_lines"), F.count_if(F.col("late_lines") > 0).alias("late_orders"),
                 bookings.money(F.sum("late_amount")).alias("late_amount"), F.sum("lines").alias("quarter_lines"),
                 bookings.money(F.sum("amount")).alias("quarter_amount"))
            .filter(F.col("late_lines") > 0))


def reload_quarters(warehouse: Warehouse, inputs: Inputs, quarters: list[str], visible=bookings.DEFAULT_VISIBLE) -> None:
    """Replace whole quarters of the accepted and tier marts in one run of the bookings
    steps. Orders that were marked as reversed stay marked."""
    job, w = "late_bookings_catch_up", warehouse
    window = fiscal.WholeQuarters(tuple(fiscal.FiscalQuarter.parse(q) for q in quarters))
    accepted = bookings.BookingsChain(inputs, visible=visible, window=window).accepted
    accepted = accepted.select("*", F.lit(3).alias(LOADED_MONTHS))
    if w.exists("bookings"):
        marked = (w.read("bookings").filter((F.col("debooked_flag") == "Y") & F.col(QUARTER).isin(quarters))
                  .select("order_number", F.col(QUARTER).alias("booked_quarter"),
                          F.col("debooked_quarter").alias("reversal_quarter")).distinct())
        accepted = reversals.apply_matches(accepted, marked)
    else:
        accepted = accepted.withColumn("debooked_quarter", F.lit(None).cast("string"))
    mart = stage_quarters(w, job, "bookings", accepted.select(*bookings.PUBLISHED_COLUMNS, "debooked_quarter", LOADED_MONTHS),
                          quarters)
    mart = mart.filter(F.col(QUARTER).isin(quarters))
    stage_quarters(w, job, "bookings_tier", bookings.tiers(mart).select("*", F.lit(3).alias(LOADED_MONTHS)), quarters)


def late_bookings_catch_up(spark: SparkSession, data_dir: str, last_run=LAST_RUN, run_day=RUN_DAY,
                           visible=bookings.DEFAULT_VISIBLE, warehouse_root: str | None = None) -> DataFrame:
    """Reload the earlier quarters that lines arrived for since the last run, from all
    lines known on the run day; returns what each of them gained. Other quarters' files
    stay as they are, and a rerun leaves the same marts."""
    last_run, run_day = fiscal.as_date(last_run), fiscal.as_date(run_day)
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    inputs = Inputs(spark, data_dir)
    inputs.booking_lines = arrived_lines(inputs.booking_lines, run_day)
    with w.audit_batch():
        found = late_quarters(inputs.booking_lines, last_run, run_day, visible)
        w.load("late_bookings_catch_up", "late_quarters", lambda: w.full_refresh("late_quarters", found), replaces_table=True)
        stored = w.read("late_quarters", found.schema)
        quarters = [row[0] for row in stored.select(QUARTER).sort(QUARTER).collect()]  # one value per fiscal quarter
        if quarters:
            reload_quarters(w, inputs, quarters, visible)
    return stored


# Reference SQL (DuckDB) for the default days: the regular run reloads 2019Q3, which starts on 2018-11-01.
LATE_BOOKINGS_CATCH_UP_SQL = f"""
WITH known AS (
  SELECT DISTINCT ON (booking_line_id) order_number, sale_amount_usd, extract_ts >= TIMESTAMP '2018-11-16' AS late,
    {fq("CAST(transaction_ts AS DATE)")} AS fiscal_quarter
  FROM booking_lines
  WHERE corporate_flag = 'Y' AND protection_class IN (1000, 2000, 3000) AND extract_ts < TIMESTAMP '2018-12-15'
    AND transaction_ts < TIMESTAMP '2018-11-01')
SELECT fiscal_quarter, count(*) FILTER (late) AS late_lines, count(DISTINCT order_number) FILTER (late) AS late_orders,
  sum(sale_amount_usd) FILTER (late) AS late_amount, count(*) AS quarter_lines, sum(sale_amount_usd) AS quarter_amount
FROM known GROUP BY fiscal_quarter HAVING count(*) FILTER (late) > 0"""
