"""Work lists for reviewers: what to look into across the whole history.

Each job reads every fiscal quarter, unlike the loads, which cover a closed window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.functions.text import UNKNOWN, flag, name_key, normalize_name, parse_day_first, parse_decimal
from quartermart.operators.bands import date_band_pairs, distance_flags
from quartermart.plans.bookings import (ALL_BOOKINGS_CHAIN_SQL, DEAL_DESK_THRESHOLDS, DEFAULT_AS_OF, DEFAULT_VISIBLE,
                                        BookingsChain, reviewed_quotes)
from quartermart.plans.insights import APPROVED_STATES
from quartermart.plans.invoices import InvoiceChain
from quartermart.plans.sql_text import fq, master, norm
from quartermart.sources.tables import Inputs

#: Days between two orders up to which they count as parts of one purchase.
SPLIT_DAYS = 7


def _money(c: F.Column) -> F.Column:
    return c.cast("decimal(28,2)")


def _quarter(ts: str) -> F.Column:
    return fiscal.fiscal_quarter(F.to_date(ts))


def invoice_day_flags(spark: SparkSession, data_dir: str, visible=DEFAULT_VISIBLE) -> DataFrame:
    """Invoice days of a partner and customer that have another such day 1 to 7 days
    away, with a flag per distance: billing that may have been split."""
    work = InvoiceChain(Inputs(spark, data_dir), visible=visible, window=fiscal.AllDays()).reseller_match
    keys = ["partner_id", "sold_to_name_norm"]
    pairs = date_band_pairs(work.filter(F.col("sold_to_name_norm") != UNKNOWN), keys, "invoice_date")
    return distance_flags(pairs, keys, "invoice_date")


def open_reviews(lines: DataFrame, approvals: DataFrame) -> DataFrame:
    """Quotes due for deal-desk review per quarter and geography, and how many of them,
    for what amount, have no approved price exception."""
    approved = (approvals.filter(F.col("version_status").isin(*APPROVED_STATES))
                .select(F.col("quote_number").alias("_approved")).distinct())
    flagged = reviewed_quotes(lines).filter(F.size("reasons") > 0)
    per_geo = (flagged.join(approved, F.col("quote_number") == F.col("_approved"), "left")
               .select("quote_number", "fiscal_quarter", F.col("_approved").isNull().alias("_open"), F.inline("parts"))
               .groupBy("quote_number", "fiscal_quarter", "sales_geo", "_open").agg(F.sum("amount").alias("_amount")))
    return per_geo.groupBy("fiscal_quarter", "sales_geo").agg(
        F.count(F.lit(1)).alias("flagged_quotes"), F.count_if("_open").alias("open_quotes"),
        _money(F.coalesce(F.sum(F.when(F.col("_open"), F.col("_amount"))), F.lit(0))).alias("open_amount"))


def deal_desk_backlog(spark: SparkSession, data_dir: str, visible=DEFAULT_VISIBLE) -> DataFrame:
    """Deal-desk reviews still open, over all quarters."""
    inputs = Inputs(spark, data_dir)
    return open_reviews(BookingsChain(inputs, DEFAULT_AS_OF, visible, fiscal.AllDays()).quote_lines,
                        inputs.quote_approvals)


def clean_reason(text: F.Column) -> F.Column:
    """Reason text without outer spaces, stray double quotes and escaped apostrophes;
    NULL when nothing is left."""
    text = F.replace(F.trim(text), F.lit(' "'), F.lit(""))
    text = F.replace(F.replace(text, F.lit("&#39;"), F.lit("'")), F.lit("''"), F.lit("'"))
    return F.nullif(text, F.lit(""))


def exception_reasons(approvals: DataFrame) -> DataFrame:
    """Price exceptions per quarter and reason, from the latest version of each quote."""
    latest = approvals.groupBy(F.col("quote_number").alias("_quote")).agg(F.max("quote_version").alias("_version"))
    rows = approvals.join(latest, F.col("quote_number").eqNullSafe(F.col("_quote"))
                          & (F.col("quote_version") == F.col("_version")))
    return rows.groupBy(_quarter("created_ts").alias("fiscal_quarter"), clean_reason(F.col("reason_text")).alias("reason")).agg(
        F.count_distinct("quote_number").alias("quotes"), _money(F.sum("sale_amount")).alias("sale_amount"),
        (F.sum("discount_percent").cast("double") / F.count("discount_percent")).alias("mean_discount_percent"))


def price_exception_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why price exceptions are asked for, per quarter."""
    return exception_reasons(Inputs(spark, data_dir).quote_approvals)


def split_deals(lines: DataFrame, thresholds=DEAL_DESK_THRESHOLDS, days: int = SPLIT_DAYS) -> DataFrame:
    """Runs of orders by one company for one customer, each at most `days` after the one
    before. `split_flag` is Y where a run exceeds the threshold of its geography and no
    single order does.

    Orders are summed per day first, so a busy customer reaches the window as at most
    one row per calendar day. Orders without a booked day can be in no run.
    """
    customer = ["distributor_company_id", "end_customer_norm", "sales_geo"]
    kept = (lines.filter((F.col("corporate_flag") == "Y") & F.col("distributor_company_id").isNotNull())
            .select("booking_line_id", "distributor_company_id", "sales_geo", "order_number", "sale_amount_usd",
                    normalize_name(F.col("end_customer_name")).alias("end_customer_norm"),
                    F.to_date("booked_ts").alias("_day"))
            .filter(F.col("end_customer_norm").isNotNull()).distinct())
    orders = (kept.groupBy(*customer, "order_number").agg(F.min("_day").alias("_day"),
                                                          F.sum("sale_amount_usd").alias("_amount"))
              .filter((F.col("_amount") > 0) & F.col("_day").isNotNull()))
    daily = orders.groupBy(*customer, "_day").agg(F.count(F.lit(1)).alias("_orders"), F.sum("_amount").alias("_total"),
                                                  F.max("_amount").alias("_largest"))
    by_day = W.partitionBy(*customer).orderBy("_day")
    starts = F.coalesce(F.date_diff("_day", F.lag("_day").over(by_day)) > days, F.lit(True)).cast("int")
    runs = (daily.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(by_day))
            .groupBy(*customer, "_run").agg(
                F.min("_day").alias("first_day"), F.max("_day").alias("last_day"), F.sum("_orders").alias("orders"),
                _money(F.sum("_total")).alias("total_amount"), _money(F.max("_largest")).alias("largest_order_amount"))
            .filter(F.col("orders") >= 2))
    split = F.lit(False)
    for geography, limit, _ in thresholds:
        split = split | ((F.col("sales_geo") == geography) & (F.col("total_amount") > limit)
                         & (F.col("largest_order_amount") <= limit))
    return runs.withColumn("split_flag", flag(split)).drop("_run")


def split_deal_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that may have been split to stay below the deal-desk threshold."""
    return split_deals(Inputs(spark, data_dir).booking_lines)


def outside_territory(work: DataFrame, partners: DataFrame) -> DataFrame:
    """Bookings per partner and country in which the partner is not listed to sell, and
    their share of the partner's bookings."""
    listed = partners.select(F.col("partner_id").alias("_partner"), F.explode("selling_territories").alias("_c")).select(
        "_partner", name_key(F.col("_c")).alias("_country")).distinct()
    sums = (work.filter(F.col("partner_id").isNotNull())
            .groupBy("partner_id", normalize_name(F.col("ship_to_country")).alias("country"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_number").alias("orders"),
                 _money(F.sum("sale_amount_usd")).alias("sale_amount_usd")))
    total = F.sum("sale_amount_usd").over(W.partitionBy("partner_id"))
    shared = sums.withColumn("share", F.when(total != 0, F.col("sale_amount_usd").cast("double") / total.cast("double")))
    return shared.filter(F.col("country").isNotNull()).join(
        listed, (F.col("partner_id") == F.col("_partner")) & (F.col("country") == F.col("_country")), "left_anti")


def out_of_territory_sales(spark: SparkSession, data_dir: str, visible=DEFAULT_VISIBLE) -> DataFrame:
    """Sales outside the partners' territories, over all quarters."""
    inputs = Inputs(spark, data_dir)
    chain = BookingsChain(inputs, DEFAULT_AS_OF, visible, fiscal.AllDays())
    return outside_territory(chain.partner_fallback, inputs.partner_master)


def restate_by_rep(lines: DataFrame, reps: DataFrame, territories: DataFrame) -> DataFrame:
    """Bookings per quarter and rep with the rep's current record, if there is exactly one."""
    per_key = (lines.filter(F.col("corporate_flag") == "Y")
               .select("booking_line_id", "rep_key", _quarter("transaction_ts").alias("fiscal_quarter"), "sale_amount_usd")
               .distinct().groupBy("fiscal_quarter", "rep_key")
               .agg(F.count(F.lit(1)).alias("_lines"), F.sum("sale_amount_usd").alias("_amount")))
    numbers = reps.groupBy(F.col("rep_key").alias("_key")).agg(F.min("rep_number").alias("rep_number"))
    booked = (per_key.join(numbers, F.col("rep_key") == F.col("_key"), "left").groupBy("fiscal_quarter", "rep_number")
              .agg(F.sum("_lines").alias("lines"), _money(F.sum("_amount")).alias("sale_amount_usd")))
    places = territories.groupBy(F.col("territory_key").alias("_territory")).agg(F.min("geography").alias("_geography"))
    current = (reps.filter(F.col("current_flag") == "Y").groupBy(F.col("rep_number").alias("_number"))
               .agg(F.count(F.lit(1)).alias("_records"), F.min("rep_key").alias("_current"),
                    F.min("territory_key").alias("_place"))
               .join(places, F.col("_place") == F.col("_territory"), "left"))
    status = (F.when(F.col("rep_number").isNull(), "unknown_rep").when(F.col("_records") == 1, "current")
              .when(F.col("_records") > 1, "ambiguous").otherwise("no_current"))
    only = F.col("status") == "current"
    return (booked.join(current, F.col("rep_number") == F.col("_number"), "left").withColumn("status", status)
            .select("fiscal_quarter", "rep_number", "status", F.when(only, F.col("_current")).alias("current_rep_key"),
                    F.when(only, F.col("_geography")).alias("current_geography"), "lines", "sale_amount_usd"))


def bookings_by_current_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bookings under today's sales organisation."""
    inputs = Inputs(spark, data_dir)
    return restate_by_rep(inputs.booking_lines, inputs.rep_history, inputs.territories)


def settle_requests(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Approved, claimed and paid marketing funds per request and currency, with a
    status for money that is unclaimed, overpaid or belongs to no request."""
    asked = requests.select("request_number", "currency", parse_decimal(F.col("approved_amount")).alias("_approved"),
                            parse_day_first(F.col("claim_due_date")).alias("_due")).dropDuplicates(["request_number"])
    due = asked.select(F.col("request_number").alias("_number"), "_due")
    paid = (claims.select("claim_number", "request_number", "currency", "claimed_amount", "paid_amount",
                          F.to_date("claim_submitted_ts").alias("_day")).dropDuplicates(["claim_number"])
            .join(due, F.col("request_number") == F.col("_number"), "left"))
    nothing = F.lit(None).cast("decimal(18,2)")
    rows = asked.select("request_number", "currency", "_approved", F.lit(True).alias("_own"), F.lit(True).alias("_known"),
                        F.lit(0).alias("_claim"), nothing.alias("_claimed"), nothing.alias("_paid"),
                        F.lit(False).alias("_late")).unionByName(
        paid.select("request_number", "currency", nothing.alias("_approved"), F.lit(False).alias("_own"),
                    F.col("_number").isNotNull().alias("_known"), F.lit(1).alias("_claim"),
                    F.col("claimed_amount").alias("_claimed"), F.col("paid_amount").alias("_paid"),
                    (F.col("_day") > F.col("_due")).alias("_late")))
    summed = rows.groupBy("request_number", "currency").agg(
        F.max("_approved").alias("approved_amount"), F.sum("_claim").alias("claims"),
        _money(F.coalesce(F.sum("_claimed"), F.lit(0))).alias("claimed_amount"),
        _money(F.coalesce(F.sum("_paid"), F.lit(0))).alias("paid_amount"), F.count_if("_late").alias("late_claims"),
        F.max("_own").alias("_own"), F.max("_known").alias("_known"))
    status = (F.when(~F.col("_known"), "unknown_request").when(~F.col("_own"), "other_currency")
              .when(F.col("claims") == 0, "unclaimed").when(F.col("paid_amount") > F.col("approved_amount"), "overpaid")
              .otherwise("claimed"))
    return summed.withColumn("status", status).drop("_own", "_known")


def fund_request_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing funds asked for against funds claimed and paid."""
    inputs = Inputs(spark, data_dir)
    return settle_requests(inputs.fund_requests, inputs.fund_claims)


# Reference SQL (DuckDB).
INVOICE_DAY_FLAGS_SQL = f"""
WITH mn AS {master("upper(trim(partner_name))")}, ma AS {master("upper(trim(alternate_name))")},
days AS (
  SELECT DISTINCT coalesce(a.v, b.v, c.v, d.v) AS partner_id, {norm("i.sold_to_name")} AS sold_to_name_norm,
    CAST(i.invoice_ts AS DATE) AS invoice_date
  FROM invoice_lines i LEFT JOIN mn a ON i.distributor_name = a.k LEFT JOIN ma b ON i.distributor_name = b.k
    LEFT JOIN mn c ON i.distributor_parent_name = c.k LEFT JOIN ma d ON i.distributor_parent_name = d.k
  WHERE i.corporate_flag = 'Y' AND i.protection_class IN (1000, 2000, 3000) AND i.transaction_ts IS NOT NULL)
SELECT x.partner_id, x.sold_to_name_norm, x.invoice_date, {", ".join(
    f"CASE WHEN bool_or(abs(x.invoice_date - y.invoice_date) = {d}) THEN 'Y' ELSE 'N' END AS day_{d}_flag" for d in range(1, 8))}
FROM days x JOIN days y ON x.partner_id = y.partner_id AND x.sold_to_name_norm = y.sold_to_name_norm
  AND abs(x.invoice_date - y.invoice_date) BETWEEN 1 AND 7
WHERE x.sold_to_name_norm <> 'UNKNOWN'
GROUP BY ALL"""
DEAL_DESK_BACKLOG_SQL = ALL_BOOKINGS_CHAIN_SQL + """
SELECT f.fiscal_quarter, f.sales_geo, count(DISTINCT f.quote_number) AS flagged_quotes,
  count(DISTINCT CASE WHEN a.quote_number IS NULL THEN f.quote_number END) AS open_quotes,
  coalesce(sum(CASE WHEN a.quote_number IS NULL THEN f.sale_amount_usd END), 0) AS open_amount
FROM fb f JOIN (SELECT DISTINCT quote_number, fiscal_quarter FROM dd) q USING (quote_number, fiscal_quarter)
LEFT JOIN (SELECT DISTINCT quote_number FROM quote_approvals
           WHERE version_status IN ('Approved', 'Auto Approved', 'PVR Pre-Approved')) a ON a.quote_number = f.quote_number
GROUP BY f.fiscal_quarter, f.sales_geo"""
PRICE_EXCEPTION_REASONS_SQL = f"""
SELECT {fq("CAST(created_ts AS DATE)")} AS fiscal_quarter,
  nullif(replace(replace(replace(trim(reason_text), ' "', ''), '&#39;', ''''), '''''', ''''), '') AS reason,
  count(DISTINCT quote_number) AS quotes, sum(sale_amount) AS sale_amount,
  avg(discount_percent) AS mean_discount_percent
FROM (SELECT *, max(quote_version) OVER (PARTITION BY quote_number) AS latest FROM quote_approvals)
WHERE quote_version = latest GROUP BY ALL"""
SPLIT_DEAL_DETECTION_SQL = """
WITH once AS (
  SELECT DISTINCT booking_line_id, distributor_company_id, upper(trim(end_customer_name)) AS end_customer_norm, sales_geo,
    order_number, CAST(booked_ts AS DATE) AS day, sale_amount_usd
  FROM booking_lines WHERE corporate_flag = 'Y' AND distributor_company_id IS NOT NULL AND trim(end_customer_name) <> ''),
orders AS (
  SELECT distributor_company_id, end_customer_norm, sales_geo, order_number, min(day) AS day, sum(sale_amount_usd) AS amount
  FROM once GROUP BY ALL HAVING sum(sale_amount_usd) > 0),
marked AS (
  SELECT *, CASE WHEN day - lag(day) OVER same <= 7 THEN 0 ELSE 1 END AS starts FROM orders
  WINDOW same AS (PARTITION BY distributor_company_id, end_customer_norm, sales_geo ORDER BY day, order_number)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY distributor_company_id, end_customer_norm, sales_geo
                              ORDER BY day, order_number ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT distributor_company_id, end_customer_norm, sales_geo, min(day) AS first_day, max(day) AS last_day,
  count(*) AS orders, sum(amount) AS total_amount, max(amount) AS largest_order_amount,
  CASE WHEN sum(amount) > CASE sales_geo WHEN 'Americas' THEN 1000000 WHEN 'EMEA' THEN 1000000
      WHEN 'US Public Sector' THEN 10000000 WHEN 'Asia Pacific' THEN 500000 END
    AND max(amount) <= CASE sales_geo WHEN 'Americas' THEN 1000000 WHEN 'EMEA' THEN 1000000
      WHEN 'US Public Sector' THEN 10000000 WHEN 'Asia Pacific' THEN 500000 END THEN 'Y' ELSE 'N' END AS split_flag
FROM runs GROUP BY distributor_company_id, end_customer_norm, sales_geo, run HAVING count(*) >= 2"""
OUT_OF_TERRITORY_SALES_SQL = ALL_BOOKINGS_CHAIN_SQL + """,
listed AS (SELECT DISTINCT partner_id, upper(trim(c)) AS country
           FROM (SELECT partner_id, unnest(selling_territories) AS c FROM partner_master)),
total AS (SELECT partner_id, sum(sale_amount_usd) AS total FROM fb GROUP BY partner_id)
SELECT f.partner_id, upper(trim(f.ship_to_country)) AS country, count(*) AS lines,
  count(DISTINCT f.order_number) AS orders, sum(f.sale_amount_usd) AS sale_amount_usd,
  CAST(sum(f.sale_amount_usd) AS DOUBLE) / nullif(CAST(any_value(t.total) AS DOUBLE), 0) AS share
FROM fb f JOIN total t ON f.partner_id = t.partner_id
WHERE trim(f.ship_to_country) <> '' AND NOT EXISTS (
  SELECT 1 FROM listed l WHERE l.partner_id = f.partner_id AND l.country = upper(trim(f.ship_to_country)))
GROUP BY f.partner_id, upper(trim(f.ship_to_country))"""
BOOKINGS_BY_CURRENT_REP_SQL = f"""
WITH once AS (
  SELECT DISTINCT booking_line_id, rep_key, {fq("CAST(transaction_ts AS DATE)")} AS fiscal_quarter, sale_amount_usd
  FROM booking_lines WHERE corporate_flag = 'Y'),
booked AS (
  SELECT o.fiscal_quarter, (SELECT min(rep_number) FROM rep_history r WHERE r.rep_key = o.rep_key) AS rep_number,
    o.sale_amount_usd FROM once o),
sums AS (SELECT fiscal_quarter, rep_number, count(*) AS lines, sum(sale_amount_usd) AS sale_amount_usd
         FROM booked GROUP BY ALL),
cur AS (SELECT rep_number, count(*) AS n, any_value(rep_key) AS rep_key, any_value(territory_key) AS territory_key
        FROM rep_history WHERE current_flag = 'Y' GROUP BY rep_number)
SELECT s.fiscal_quarter, s.rep_number, s.lines, s.sale_amount_usd,
  CASE WHEN s.rep_number IS NULL THEN 'unknown_rep' WHEN c.n = 1 THEN 'current' WHEN c.n > 1 THEN 'ambiguous'
    ELSE 'no_current' END AS status,
  CASE WHEN c.n = 1 THEN c.rep_key END AS current_rep_key,
  CASE WHEN c.n = 1 THEN (SELECT min(geography) FROM territories t WHERE t.territory_key = c.territory_key) END
    AS current_geography
FROM sums s LEFT JOIN cur c ON s.rep_number = c.rep_number"""
FUND_REQUEST_SETTLEMENT_SQL = """
WITH r AS (
  SELECT request_number, any_value(currency) AS currency, any_value(TRY_CAST(trim(approved_amount) AS DECIMAL(18,2))) AS approved,
    any_value(CAST(try_strptime(trim(claim_due_date), '%d/%m/%Y') AS DATE)) AS due
  FROM fund_requests GROUP BY request_number),
c AS (SELECT DISTINCT ON (claim_number) * FROM fund_claims),
k AS (SELECT request_number, currency FROM r UNION SELECT request_number, currency FROM c),
s AS (
  SELECT c.request_number, c.currency, count(*) AS claims, sum(claimed_amount) AS claimed, sum(paid_amount) AS paid,
    count(*) FILTER (CAST(claim_submitted_ts AS DATE) > due) AS late
  FROM c LEFT JOIN r ON c.request_number = r.request_number GROUP BY c.request_number, c.currency)
SELECT k.request_number, k.currency, o.approved AS approved_amount, coalesce(s.claims, 0) AS claims,
  coalesce(s.claimed, 0) AS claimed_amount, coalesce(s.paid, 0) AS paid_amount, coalesce(s.late, 0) AS late_claims,
  CASE WHEN k.request_number IS NULL OR k.request_number NOT IN (SELECT request_number FROM r WHERE request_number IS NOT NULL)
         THEN 'unknown_request'
       WHEN o.request_number IS NULL THEN 'other_currency' WHEN coalesce(s.claims, 0) = 0 THEN 'unclaimed'
       WHEN s.paid > o.approved THEN 'overpaid' ELSE 'claimed' END AS status
FROM k LEFT JOIN r o ON o.request_number = k.request_number AND o.currency IS NOT DISTINCT FROM k.currency
LEFT JOIN s ON s.request_number IS NOT DISTINCT FROM k.request_number AND s.currency IS NOT DISTINCT FROM k.currency"""
