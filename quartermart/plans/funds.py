"""Marketing funds: claim and request loads from the regional feeds, and fund
return against bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.functions.text import name_key, parse_day_first, parse_decimal
from quartermart.plans.sql_text import fq
from quartermart.sources.tables import Inputs

REQUEST_DATES = ["submitted_date", "approved_date", "activity_start_date", "activity_end_date", "claim_due_date",
                 "cancelled_date"]
REQUEST_AMOUNTS = ["requested_amount", "approved_amount", "paid_amount"]


def ranked_partner_ids(master: DataFrame) -> DataFrame:
    """(normalised name, partner id) of every master row ranked first within its
    exact partner name by status ascending with NULLs last; ties all stay.

    The best status per name is aggregated, then joined back, so a name shared by
    many rows is never gathered into one task by a window.
    """
    status_order = F.struct(F.col("business_right_status").isNull().alias("n"),
                            F.col("business_right_status").alias("s"))
    rows = master.select("partner_name", "partner_id", status_order.alias("_order"))
    best = rows.groupBy(F.col("partner_name").alias("_best_name")).agg(F.min("_order").alias("_best"))
    top = rows.join(best, (F.col("partner_name") == F.col("_best_name")) & F.col("_order").eqNullSafe(F.col("_best")),
                    "inner")
    return top.select(name_key(F.col("partner_name")).alias("_name_key"), F.col("partner_id"))


def attach_partner(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Left join on the upper-cased feed name; every rank-1 master match is a row."""
    ids = ranked_partner_ids(master)
    joined = feed.join(ids, feed["partner_name"] == ids["_name_key"], "left")
    return joined.drop("_name_key")


def claims(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct claim rows with geography, cleaned text, fiscal quarter and partner id."""
    rows = feed.distinct().filter(F.col("partner_geo").isNotNull())
    cleaned = (rows.withColumn("partner_name", F.upper("partner_name"))
               .withColumn("budget", F.trim("budget")).withColumn("vertical", F.trim("vertical"))
               .withColumn("activity_name", F.trim("activity_name"))
               .withColumn("fiscal_quarter", fiscal.short_label_to_quarter(F.col("fiscal_quarter_label"))))
    return attach_partner(cleaned, master).select(*feed.columns, "fiscal_quarter", "partner_id")


def requests(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct request rows with geography; day-first dates and text amounts parsed."""
    rows = feed.distinct().filter(F.col("partner_geo").isNotNull())
    cleaned = (rows.withColumn("partner_name", F.upper("partner_name"))
               .withColumn("budget", F.trim("budget")).withColumn("vertical", F.trim("vertical")))
    for c in REQUEST_DATES:
        cleaned = cleaned.withColumn(c, parse_day_first(F.col(c)))
    for c in REQUEST_AMOUNTS:
        cleaned = cleaned.withColumn(c, parse_decimal(F.col(c)))
    cleaned = cleaned.withColumn("fx_rate", parse_decimal(F.col("fx_rate"), 18, 6))
    return attach_partner(cleaned, master).select(*feed.columns, "partner_id")


def fund_return(claim_feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Funds paid and bookings through each partner (by normalised name) per fiscal
    quarter, stacked and summed in one aggregation; a missing side is 0."""
    funds = (claim_feed.distinct().filter(F.col("partner_geo").isNotNull())
             .select(name_key(F.col("partner_name")).alias("partner_key"),
                     fiscal.short_label_to_quarter(F.col("fiscal_quarter_label")).alias("fiscal_quarter"),
                     F.col("paid_amount").cast("decimal(28,2)").alias("funds_paid"),
                     F.lit(None).cast("decimal(28,2)").alias("booked"))
             .filter(F.col("fiscal_quarter").isNotNull()))
    booked = (lines.filter(F.col("corporate_flag") == "Y")
              .select(name_key(F.col("distributor_name")).alias("partner_key"),
                      fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias("fiscal_quarter"),
                      F.lit(None).cast("decimal(28,2)").alias("funds_paid"),
                      F.col("sale_amount_usd").cast("decimal(28,2)").alias("booked")))
    stacked = funds.unionByName(booked).filter(F.col("partner_key").isNotNull() & (F.col("partner_key") != ""))
    summed = stacked.groupBy("partner_key", "fiscal_quarter").agg(
        F.coalesce(F.sum("funds_paid"), F.lit(0)).cast("decimal(28,2)").alias("funds_paid"),
        F.coalesce(F.sum("booked"), F.lit(0)).cast("decimal(28,2)").alias("booked"))
    return summed.withColumn("return_ratio", F.when(F.col("funds_paid") != 0,
                                                    F.col("booked").cast("double") / F.col("funds_paid").cast("double")))


def fund_claims_load(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return claims(inputs.fund_claims, inputs.partner_master)


def fund_requests_load(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return requests(inputs.fund_requests, inputs.partner_master)


def partner_fund_return(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return fund_return(inputs.fund_claims, inputs.booking_lines)


# Reference SQL (DuckDB).
_RANKED_IDS_SQL = """
ids AS (
  SELECT upper(trim(partner_name)) AS k, partner_id FROM (
    SELECT partner_name, partner_id,
      rank() OVER (PARTITION BY partner_name ORDER BY business_right_status ASC NULLS LAST) AS rk
    FROM partner_master) WHERE rk = 1)"""
_SHORT_LABEL = ("CASE WHEN regexp_full_match(fiscal_quarter_label, 'FY[0-9]{2} Q[1-4]') "
                "THEN '20' || substr(fiscal_quarter_label, 3, 2) || 'Q' || substr(fiscal_quarter_label, 7, 1) END")
FUND_CLAIMS_LOAD_SQL = f"""
WITH {_RANKED_IDS_SQL.strip()},
r AS (SELECT DISTINCT * FROM fund_claims WHERE partner_geo IS NOT NULL)
SELECT r.* REPLACE (upper(r.partner_name) AS partner_name, trim(r.budget) AS budget, trim(r.vertical) AS vertical,
                    trim(r.activity_name) AS activity_name),
  {_SHORT_LABEL} AS fiscal_quarter, ids.partner_id
FROM r LEFT JOIN ids ON upper(r.partner_name) = ids.k"""
_DAY_FIRST = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
              "THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) END AS {c}")
FUND_REQUESTS_LOAD_SQL = f"""
WITH {_RANKED_IDS_SQL.strip()},
r AS (SELECT DISTINCT * FROM fund_requests WHERE partner_geo IS NOT NULL)
SELECT r.* REPLACE (upper(r.partner_name) AS partner_name, trim(r.budget) AS budget, trim(r.vertical) AS vertical,
  {", ".join(_DAY_FIRST.format(c=c) for c in REQUEST_DATES)},
  {", ".join(f"TRY_CAST(trim({c}) AS DECIMAL(18,2)) AS {c}" for c in REQUEST_AMOUNTS)},
  TRY_CAST(trim(fx_rate) AS DECIMAL(18,6)) AS fx_rate),
  ids.partner_id
FROM r LEFT JOIN ids ON upper(r.partner_name) = ids.k"""
PARTNER_FUND_RETURN_SQL = f"""
WITH funds AS (
  SELECT upper(trim(partner_name)) AS partner_key, {_SHORT_LABEL} AS fiscal_quarter, sum(paid_amount) AS funds_paid
  FROM (SELECT DISTINCT * FROM fund_claims WHERE partner_geo IS NOT NULL)
  WHERE {_SHORT_LABEL} IS NOT NULL GROUP BY ALL),
booked AS (
  SELECT upper(trim(distributor_name)) AS partner_key, {fq("CAST(transaction_ts AS DATE)")} AS fiscal_quarter,
    sum(sale_amount_usd) AS booked
  FROM booking_lines WHERE corporate_flag = 'Y' GROUP BY ALL),
both_sides AS (
  SELECT coalesce(f.partner_key, b.partner_key) AS partner_key, coalesce(f.fiscal_quarter, b.fiscal_quarter)
    AS fiscal_quarter, coalesce(f.funds_paid, 0) AS funds_paid, coalesce(b.booked, 0) AS booked
  FROM funds f FULL OUTER JOIN booked b ON f.partner_key = b.partner_key AND f.fiscal_quarter = b.fiscal_quarter)
SELECT *, CASE WHEN funds_paid <> 0 THEN CAST(booked AS DOUBLE) / CAST(funds_paid AS DOUBLE) END AS return_ratio
FROM both_sides WHERE partner_key IS NOT NULL AND partner_key <> ''"""
