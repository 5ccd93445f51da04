"""Distinct end customers over any range of fiscal quarters, from stored summaries.

A summary (a sketch of the distinct names) takes a few kilobytes per geography and
quarter. Summaries of several quarters unite without counting anybody twice, so a
question about any range never reads the booking lines again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.functions.text import normalize_name
from quartermart.plans.refresh import QUARTER, stage_quarters
from quartermart.session import new_run_dir
from quartermart.sources.tables import Inputs
from quartermart.sources.warehouse import Warehouse

SUMMARY_TABLE = "customer_summaries"
#: 2^14 registers per sketch: a standard error below 1 %.
SKETCH_BITS = 14


def summarise_customers(lines: DataFrame) -> DataFrame:
    """One row per geography and fiscal quarter with any line: the sketch of its end
    customers and the number of lines that name one."""
    customer = normalize_name(F.col("end_customer_name"))
    return (lines.select("sales_geo", fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias(QUARTER),
                         customer.alias("customer"))
            .groupBy("sales_geo", QUARTER)
            .agg(F.hll_sketch_agg("customer", SKETCH_BITS).alias("customers"), F.count("customer").alias("named_lines")))


def store_summaries(warehouse: Warehouse, lines: DataFrame, quarters: Iterable[str] | None = None) -> None:
    """Store the summaries of all quarters, or replace those of the given ones, for which
    only their lines are read."""
    quarters = list(quarters or [])
    if quarters:
        window = fiscal.WholeQuarters(tuple(fiscal.FiscalQuarter.parse(q) for q in quarters))
        lines = lines.filter(window.contains_ts(F.col("transaction_ts")))
    stage_quarters(warehouse, "customer_summaries", SUMMARY_TABLE, summarise_customers(lines), quarters)


def customers_per_range(summaries: DataFrame) -> DataFrame:
    """For every geography and range of quarters in which it has an end customer, the
    estimated number of distinct ones."""
    # One label per fiscal quarter of the calendar, however large the tables are.
    labels = F.array(*[F.lit(row[0]) for row in summaries.select(QUARTER).distinct().sort(QUARTER).collect()]).cast(
        "array<string>")
    ranges = (summaries.withColumn("first_quarter", F.explode(F.filter(labels, lambda q: q <= F.col(QUARTER))))
              .withColumn("last_quarter", F.explode(F.filter(labels, lambda q: q >= F.col(QUARTER)))))
    united = ranges.groupBy("sales_geo", "first_quarter", "last_quarter").agg(
        F.hll_union_agg("customers").alias("customers"), F.sum("named_lines").alias("named_lines"))
    return united.filter(F.col("named_lines") > 0).select(
        "sales_geo", "first_quarter", "last_quarter", F.hll_sketch_estimate("customers").cast("double").alias("estimate"))


def customers_any_period(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Store the summaries of all quarters and answer every range from them."""
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    with w.audit_batch():
        store_summaries(w, Inputs(spark, data_dir).booking_lines)
    return customers_per_range(w.read(SUMMARY_TABLE))


# Reference SQL (DuckDB): the exact numbers that the estimates come close to.
CUSTOMERS_ANY_PERIOD_SQL = """
WITH quarters AS (
  SELECT DISTINCT CAST(year(transaction_ts) + CASE WHEN month(transaction_ts) >= 5 THEN 1 ELSE 0 END AS VARCHAR) || 'Q'
    || CAST(((month(transaction_ts) + 7) % 12) // 3 + 1 AS VARCHAR) AS q, sales_geo,
    nullif(upper(trim(end_customer_name)), '') AS customer
  FROM booking_lines),
labels AS (SELECT DISTINCT q FROM quarters)
SELECT sales_geo, a.q AS first_quarter, b.q AS last_quarter, count(DISTINCT customer) AS exact
FROM labels a JOIN labels b ON a.q <= b.q JOIN quarters c ON c.q BETWEEN a.q AND b.q
WHERE customer IS NOT NULL GROUP BY ALL"""
