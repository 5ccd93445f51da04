"""Quarterly reports: product bookings, full-discount orders, internal orders and
price-exception approvals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.functions.text import PROTECTED
from quartermart.operators.lookups import top_row_per_key
from quartermart.plans.sql_text import fq
from quartermart.sources.tables import Inputs

DEFAULT_QUARTER = "2019Q2"
DEFAULT_AS_OF = dt.date(2018, 11, 15)
#: Order types of internal demo and evaluation orders contain this text.
INTERNAL_ORDER_MARK = "DNV"
#: Approval state whose effective date is the quote's creation date.
PRE_APPROVED = "PVR Pre-Approved"

REPORT_KEYS = ["fiscal_quarter", "order_number", "order_type", "product_number", "product_family", "product_line",
               "sales_geo", "distributor_name", "distributor_country", "sold_to_name", "end_customer_name",
               "ship_to_country", "rep_key", "territory_key", "agreement_code"]
REPORT_COLUMNS = [*REPORT_KEYS, "list_amount", "sale_amount_usd", "sale_amount_local", "discount_amount", "quantity",
                  "drive_quantity", "controller_quantity", "full_discount_order_count"]
INTERNAL_KEYS = ["order_number", "order_type", "product_number", "sold_to_name", "ship_to_city", "ship_to_country",
                 "transaction_quarter", "booked_quarter"]
APPROVAL_COLUMNS = ["quote_number", "rep_key", "version_status", "created_date", "approved_date", "effective_date",
                    "rep_geography", "created_quarter", "approved_quarter", "effective_quarter", "sale_amount",
                    "mean_discount_percent"]


def company_countries(master: DataFrame) -> DataFrame:
    """(company id, country) from the master row with the lowest partner id of each company."""
    rows = master.filter(F.col("company_master_id").isNotNull())
    picked = top_row_per_key(rows, ["company_master_id"], [F.col("partner_id").isNull(), F.col("partner_id")],
                             ["country"])
    return picked.select(F.col("company_master_id").alias("_company"), F.col("country").alias("distributor_country"))


def _quarter_corporate(lines: DataFrame, quarter: fiscal.FiscalQuarter) -> DataFrame:
    return lines.filter((F.col("corporate_flag") == "Y") & fiscal.quarter_contains_ts(quarter, F.col("transaction_ts")))


def _with_country(lines: DataFrame, master: DataFrame) -> DataFrame:
    countries = company_countries(master)
    return lines.join(countries, lines["distributor_company_id"] == countries["_company"], "left").drop("_company")


def product_report(lines: DataFrame, master: DataFrame, quarter: fiscal.FiscalQuarter) -> DataFrame:
    """Corporate bookings of the quarter summed per order, product, parties,
    geography and rep, with drive and controller unit counts; no masking."""
    keys = [k for k in REPORT_KEYS if k not in ("fiscal_quarter", "distributor_country")]
    # Summed per company first, so the country lookup joins one row per group.
    per_company = _quarter_corporate(lines, quarter).groupBy(*keys, "distributor_company_id").agg(
        F.sum("list_amount").alias("list_amount"), F.sum("sale_amount_usd").alias("sale_amount_usd"),
        F.sum("sale_amount_local").alias("sale_amount_local"), F.sum("discount_amount").alias("discount_amount"),
        F.sum("quantity").alias("quantity"), F.sum(F.col("drives") * F.col("quantity")).alias("drive_quantity"),
        F.sum(F.col("controllers") * F.col("quantity")).alias("controller_quantity"))
    rows = _with_country(per_company, master).withColumn("fiscal_quarter", F.lit(quarter.label))
    summed = rows.groupBy(*REPORT_KEYS).agg(
        F.sum("list_amount").cast("decimal(28,2)").alias("list_amount"),
        F.sum("sale_amount_usd").cast("decimal(28,2)").alias("sale_amount_usd"),
        F.sum("sale_amount_local").cast("decimal(28,2)").alias("sale_amount_local"),
        F.sum("discount_amount").cast("decimal(28,2)").alias("discount_amount"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("drive_quantity").cast("bigint").alias("drive_quantity"),
        F.sum("controller_quantity").cast("bigint").alias("controller_quantity"),
    )
    return summed.withColumn("full_discount_order_count", F.lit(0).cast("bigint")).select(*REPORT_COLUMNS)


def full_discount_counts(lines: DataFrame, master: DataFrame, quarter: fiscal.FiscalQuarter) -> DataFrame:
    """Per distributor country: distinct corporate orders of the quarter with a
    full-discount reason and a non-zero list price."""
    rows = _quarter_corporate(lines, quarter).filter(F.col("full_discount_reason").isNotNull()
                                                     & (F.col("list_amount") != 0))
    orders = rows.select("distributor_company_id", "order_number").distinct()
    return (_with_country(orders, master).groupBy("distributor_country")
            .agg(F.count_distinct("order_number").alias("order_count")))


def report_with_counts(report: DataFrame, counts: DataFrame) -> DataFrame:
    """The report's order count replaced by its country's count (NULL when none)."""
    # One row per country; left to adaptive execution, which broadcasts it when
    # it proves small, since nothing bounds the country values of the master.
    c = counts.select(F.col("distributor_country").alias("_country"), "order_count")
    joined = report.join(c, report["distributor_country"] == c["_country"], "left")
    return joined.withColumn("full_discount_order_count", F.col("order_count").cast("bigint")).select(*REPORT_COLUMNS)


def internal(lines: DataFrame, window: fiscal.ClosedWindow) -> DataFrame:
    """Internal orders of the closed window summed per order, product, sold-to,
    masked city, country and the transaction and booked quarters."""
    rows = lines.filter(F.col("order_type").contains(INTERNAL_ORDER_MARK) & window.contains_ts(F.col("transaction_ts")))
    shaped = rows.select(
        "order_number", "order_type", "product_number", "sold_to_name",
        F.when(F.col("protection_class") == 1000, F.col("ship_to_city")).otherwise(F.lit(PROTECTED))
        .alias("ship_to_city"), "ship_to_country",
        fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias("transaction_quarter"),
        fiscal.fiscal_quarter(F.to_date("booked_ts")).alias("booked_quarter"),
        "list_amount", "sale_amount_usd", "system_quantity", "quantity")
    return shaped.groupBy(*INTERNAL_KEYS).agg(
        F.sum("list_amount").cast("decimal(28,2)").alias("list_amount"),
        F.sum("sale_amount_usd").cast("decimal(28,2)").alias("sale_amount_usd"),
        F.sum("system_quantity").cast("bigint").alias("system_quantity"),
        F.sum("quantity").cast("bigint").alias("quantity"))


def approvals(quotes: DataFrame, reps: DataFrame, territories: DataFrame, window: fiscal.ClosedWindow) -> DataFrame:
    """Price-exception approvals created in the window, per quote, rep and approval
    state, with the rep's geography and the quarters of all three dates."""
    rows = quotes.filter(window.contains_ts(F.col("created_ts")))
    grouped = (rows.groupBy("quote_number", "rep_key", "version_status",
                            F.to_date("created_ts").alias("created_date"),
                            F.to_date("approved_ts").alias("approved_date"))
               .agg(F.sum("sale_amount").cast("decimal(28,2)").alias("sale_amount"),
                    F.avg("discount_percent").cast("decimal(13,8)").alias("mean_discount_percent")))
    geo = (reps.select(F.col("rep_key").alias("_rk"), "territory_key")
           .join(F.broadcast(territories.select("territory_key", F.col("geography").alias("rep_geography"))),
                 "territory_key", "left").drop("territory_key"))
    joined = grouped.join(geo, grouped["rep_key"] == geo["_rk"], "left")
    effective = F.when(F.col("version_status") == PRE_APPROVED, F.col("created_date")).otherwise(F.col("approved_date"))
    enriched = joined.withColumn("effective_date", effective)
    return enriched.select(
        "quote_number", "rep_key", "version_status", "created_date", "approved_date", "effective_date",
        "rep_geography", fiscal.fiscal_quarter(F.col("created_date")).alias("created_quarter"),
        fiscal.fiscal_quarter(F.col("approved_date")).alias("approved_quarter"),
        fiscal.fiscal_quarter(F.col("effective_date")).alias("effective_quarter"),
        "sale_amount", "mean_discount_percent")


def product_booking_report(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return product_report(inputs.booking_lines, inputs.partner_master, fiscal.FiscalQuarter.parse(quarter))


def full_discount_orders(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return full_discount_counts(inputs.booking_lines, inputs.partner_master, fiscal.FiscalQuarter.parse(quarter))


def product_report_with_counts(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    q = fiscal.FiscalQuarter.parse(quarter)
    return report_with_counts(product_report(inputs.booking_lines, inputs.partner_master, q),
                              full_discount_counts(inputs.booking_lines, inputs.partner_master, q))


def internal_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    window = fiscal.ClosedWindow.for_as_of(fiscal.as_date(as_of))
    return internal(Inputs(spark, data_dir).booking_lines, window)


def price_approvals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    window = fiscal.ClosedWindow.for_as_of(fiscal.as_date(as_of))
    return approvals(inputs.quote_approvals, inputs.rep_history, inputs.territories, window)


# Reference SQL (DuckDB). Quarter 2019Q2 runs from August to October 2018, which is
# also the closed window of the default as-of date 2018-11-15.
_COUNTRY_SQL = """
countries AS (
  SELECT company_master_id, country AS distributor_country FROM (
    SELECT company_master_id, country, row_number() OVER (PARTITION BY company_master_id
      ORDER BY partner_id ASC NULLS LAST) AS rn
    FROM partner_master WHERE company_master_id IS NOT NULL) WHERE rn = 1),
q AS (
  SELECT b.*, c.distributor_country FROM booking_lines b
  LEFT JOIN countries c ON b.distributor_company_id = c.company_master_id
  WHERE b.corporate_flag = 'Y' AND b.transaction_ts >= TIMESTAMP '2018-08-01'
    AND b.transaction_ts < TIMESTAMP '2018-11-01'),
report AS (
  SELECT '2019Q2' AS fiscal_quarter, order_number, order_type, product_number, product_family, product_line,
    sales_geo, distributor_name, distributor_country, sold_to_name, end_customer_name, ship_to_country, rep_key,
    territory_key, agreement_code, sum(list_amount) AS list_amount, sum(sale_amount_usd) AS sale_amount_usd,
    sum(sale_amount_local) AS sale_amount_local, sum(discount_amount) AS discount_amount,
    CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(drives * quantity) AS BIGINT) AS drive_quantity,
    CAST(sum(controllers * quantity) AS BIGINT) AS controller_quantity
  FROM q GROUP BY ALL),
counts AS (
  SELECT distributor_country, count(DISTINCT order_number) AS order_count FROM q
  WHERE full_discount_reason IS NOT NULL AND list_amount <> 0 GROUP BY distributor_country)"""
PRODUCT_BOOKING_REPORT_SQL = f"WITH {_COUNTRY_SQL.strip()} SELECT *, CAST(0 AS BIGINT) AS full_discount_order_count FROM report"
FULL_DISCOUNT_ORDERS_SQL = f"WITH {_COUNTRY_SQL.strip()} SELECT * FROM counts"
PRODUCT_REPORT_WITH_COUNTS_SQL = f"""WITH {_COUNTRY_SQL.strip()}
SELECT r.*, c.order_count AS full_discount_order_count
FROM report r LEFT JOIN counts c ON r.distributor_country = c.distributor_country"""
INTERNAL_ORDERS_SQL = f"""
SELECT order_number, order_type, product_number, sold_to_name,
  CASE WHEN protection_class = 1000 THEN ship_to_city ELSE 'Protected Party' END AS ship_to_city, ship_to_country,
  {fq("CAST(transaction_ts AS DATE)")} AS transaction_quarter, {fq("CAST(booked_ts AS DATE)")} AS booked_quarter,
  sum(list_amount) AS list_amount, sum(sale_amount_usd) AS sale_amount_usd,
  CAST(sum(system_quantity) AS BIGINT) AS system_quantity, CAST(sum(quantity) AS BIGINT) AS quantity
FROM booking_lines
WHERE contains(order_type, 'DNV') AND transaction_ts >= TIMESTAMP '2018-08-01'
  AND transaction_ts < TIMESTAMP '2018-11-01'
GROUP BY ALL"""
PRICE_APPROVALS_SQL = f"""
WITH g AS (
  SELECT quote_number, rep_key, version_status, CAST(created_ts AS DATE) AS created_date,
    CAST(approved_ts AS DATE) AS approved_date, sum(sale_amount) AS sale_amount,
    CAST(avg(discount_percent) AS DECIMAL(13,8)) AS mean_discount_percent
  FROM quote_approvals
  WHERE created_ts >= TIMESTAMP '2018-08-01' AND created_ts < TIMESTAMP '2018-11-01'
  GROUP BY ALL),
e AS (
  SELECT g.*, CASE WHEN version_status = 'PVR Pre-Approved' THEN created_date ELSE approved_date END
    AS effective_date, t.geography AS rep_geography
  FROM g LEFT JOIN rep_history r ON g.rep_key = r.rep_key LEFT JOIN territories t ON r.territory_key = t.territory_key)
SELECT quote_number, rep_key, version_status, created_date, approved_date, effective_date, rep_geography,
  {fq("created_date")} AS created_quarter, {fq("approved_date")} AS approved_quarter,
  {fq("effective_date")} AS effective_quarter, sale_amount, mean_discount_percent
FROM e"""
