"""Reversals (debookings): orders booked in one quarter and reversed in month 1 of
the next, and the flag they leave on the accepted bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.plans.bookings import BOOKINGS_CHAIN_SQL, BookingsChain
from quartermart.plans.sql_text import fq
from quartermart.sources.tables import Inputs

DEFAULT_QUARTER = "2019Q3"
POSITION_COLUMNS = ["order_number", "transaction_quarter", "next_quarter", "net_amount"]
MATCH_COLUMNS = ["order_number", "booked_quarter", "reversal_quarter", "booked_net", "reversal_net"]
IN_PARTS_COLUMNS = ["order_number", "opened_date", "reversed_date", "opened_quarter", "reversed_quarter", "highest_balance",
                    "negative_lines", "negative_days"]
FLAGGED_COLUMNS = ["booking_line_id", "deal_desk_reason", "order_number", "fiscal_quarter", "debooked_flag",
                   "debooked_quarter"]


def positions(lines: DataFrame, quarter: fiscal.FiscalQuarter) -> DataFrame:
    """Net of non-zero corporate lines per (order, transaction quarter), over the
    whole previous quarter and month 1 of ``quarter``."""
    previous = quarter.previous
    ts = F.col("transaction_ts")
    in_scope = fiscal.quarter_contains_ts(previous, ts) | fiscal.quarter_contains_ts(quarter, ts, months=1)
    kept = lines.filter((F.col("corporate_flag") == "Y") & F.col("sale_amount_usd").isNotNull()
                        & (F.col("sale_amount_usd") != 0) & in_scope)
    day = F.to_date(ts)
    grouped = (kept.groupBy("order_number", fiscal.fiscal_quarter(day).alias("transaction_quarter"),
                            fiscal.next_quarter(day).alias("next_quarter"))
               .agg(F.sum("sale_amount_usd").cast("decimal(28,2)").alias("net_amount")))
    return grouped.select(*POSITION_COLUMNS)


def matches(pos: DataFrame, quarter: fiscal.FiscalQuarter, opposite_signs: bool = False) -> DataFrame:
    """Orders whose previous-quarter net has the same magnitude as the next
    quarter's month-1 net. Two negative nets never match; with ``opposite_signs``
    two positive nets do not either."""
    booked = pos.filter(F.col("transaction_quarter") == quarter.previous.label).alias("b")
    reversed_ = pos.filter(F.col("transaction_quarter") == quarter.label).alias("r")
    joined = booked.join(reversed_, (F.col("b.order_number") == F.col("r.order_number"))
                         & (F.col("b.next_quarter") == F.col("r.transaction_quarter"))
                         & (F.abs(F.col("b.net_amount")) == F.abs(F.col("r.net_amount"))), "inner")
    both_negative = (F.col("b.net_amount") < 0) & (F.col("r.net_amount") < 0)
    keep = ~both_negative
    if opposite_signs:
        keep = keep & ~((F.col("b.net_amount") > 0) & (F.col("r.net_amount") > 0))
    return joined.filter(keep).select(
        F.col("b.order_number").alias("order_number"), F.col("b.transaction_quarter").alias("booked_quarter"),
        F.col("r.transaction_quarter").alias("reversal_quarter"), F.col("b.net_amount").alias("booked_net"),
        F.col("r.net_amount").alias("reversal_net"))


def apply_matches(accepted: DataFrame, found: DataFrame) -> DataFrame:
    """Every accepted line of a matched (order, booked quarter) is flagged debooked
    with the reversal quarter; the row count does not change."""
    m = found.select(F.col("order_number").alias("_mo"), F.col("booked_quarter").alias("_mq"),
                     F.col("reversal_quarter").alias("debooked_quarter"))
    joined = accepted.join(m, (accepted["order_number"] == m["_mo"]) & (accepted["fiscal_quarter"] == m["_mq"]),
                           "left")
    return (joined.withColumn("debooked_flag", F.when(F.col("_mo").isNotNull(), F.lit("Y"))
                              .otherwise(F.col("debooked_flag")))
            .drop("_mo", "_mq"))


def month_one_as_of(quarter: fiscal.FiscalQuarter):
    """An as-of day in month 1 of ``quarter``: its closed window is the whole previous quarter."""
    return quarter.month_start(1).replace(day=15)


def debooking_positions(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return positions(Inputs(spark, data_dir).booking_lines, fiscal.FiscalQuarter.parse(quarter))


def debooking_matches(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    q = fiscal.FiscalQuarter.parse(quarter)
    return matches(positions(Inputs(spark, data_dir).booking_lines, q), q)


def apply_debookings(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    """Accepted bookings of the quarter before ``quarter`` with reversal flags."""
    q = fiscal.FiscalQuarter.parse(quarter)
    inputs = Inputs(spark, data_dir)
    accepted = BookingsChain(inputs, month_one_as_of(q)).accepted
    flagged = apply_matches(accepted, matches(positions(inputs.booking_lines, q), q))
    return flagged.select(*FLAGGED_COLUMNS)


def balances_back_to_zero(lines: DataFrame) -> DataFrame:
    """Every day on which an order's running balance returns to exactly zero, with what
    happened since it last left zero. This finds orders taken back in several lines, days
    or quarters, whose quarterly totals never match.

    Lines are summed per order and day first, so an order's window holds one row per day,
    however many lines it has."""
    kept = (lines.filter((F.col("corporate_flag") == "Y") & (F.col("sale_amount_usd") != 0))
            .select("booking_line_id", "order_number", F.to_date("transaction_ts").alias("day"), "sale_amount_usd")
            .dropDuplicates(["booking_line_id"]))
    daily = kept.groupBy("order_number", "day").agg(F.sum("sale_amount_usd").cast("decimal(28,2)").alias("amount"),
                                                    F.count_if(F.col("sale_amount_usd") < 0).alias("negative"))
    days = W.partitionBy("order_number").orderBy("day")
    balance = daily.withColumn("balance", F.sum("amount").over(days).cast("decimal(28,2)"))
    before = F.coalesce(F.lag("balance").over(days), F.lit(0))
    # Each time the balance leaves zero, a new run of days begins.
    runs = (balance.select("*", (before != 0).alias("was_open"), F.when((before == 0) & (F.col("balance") != 0), F.col("day"))
                           .alias("opened"))
            .withColumn("opened_date", F.last("opened", ignorenulls=True).over(days)))
    so_far = W.partitionBy("order_number", "opened_date").orderBy("day")
    described = runs.select(
        "order_number", "opened_date", F.col("day").alias("reversed_date"), "was_open", "balance",
        fiscal.fiscal_quarter(F.col("opened_date")).alias("opened_quarter"),
        fiscal.fiscal_quarter(F.col("day")).alias("reversed_quarter"),
        F.max("balance").over(so_far).alias("highest_balance"), F.sum("negative").over(so_far).alias("negative_lines"),
        F.count_if(F.col("negative") > 0).over(so_far).alias("negative_days"))
    return described.filter((F.col("balance") == 0) & F.col("was_open")).select(*IN_PARTS_COLUMNS)


def reversals_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders over all booking history of which nothing was left on some day."""
    return balances_back_to_zero(Inputs(spark, data_dir).booking_lines)


# Reference SQL (DuckDB) for quarter 2019Q3: the previous quarter 2019Q2 runs from
# August to October 2018 and month 1 of 2019Q3 is November 2018.
_POSITIONS_SQL = f"""
pos AS (
  SELECT order_number, {fq("CAST(transaction_ts AS DATE)")} AS transaction_quarter,
    {fq("CAST(CAST(transaction_ts AS DATE) + INTERVAL 3 MONTH AS DATE)")} AS next_quarter,
    sum(sale_amount_usd) AS net_amount
  FROM booking_lines
  WHERE corporate_flag = 'Y' AND sale_amount_usd IS NOT NULL AND sale_amount_usd <> 0
    AND transaction_ts >= TIMESTAMP '2018-08-01' AND transaction_ts < TIMESTAMP '2018-12-01'
  GROUP BY ALL),
found AS (
  SELECT b.order_number, b.transaction_quarter AS booked_quarter, r.transaction_quarter AS reversal_quarter,
    b.net_amount AS booked_net, r.net_amount AS reversal_net
  FROM pos b JOIN pos r ON b.order_number = r.order_number AND b.next_quarter = r.transaction_quarter
  WHERE b.transaction_quarter = '2019Q2' AND r.transaction_quarter = '2019Q3'
    AND abs(b.net_amount) = abs(r.net_amount) AND NOT (b.net_amount < 0 AND r.net_amount < 0))"""
DEBOOKING_POSITIONS_SQL = f"WITH {_POSITIONS_SQL.strip()} SELECT * FROM pos"
DEBOOKING_MATCHES_SQL = f"WITH {_POSITIONS_SQL.strip()} SELECT * FROM found"


APPLY_DEBOOKINGS_SQL = BOOKINGS_CHAIN_SQL + "," + _POSITIONS_SQL.strip() + """
SELECT a.booking_line_id, a.deal_desk_reason, a.order_number, a.fiscal_quarter,
  CASE WHEN f.order_number IS NOT NULL THEN 'Y' ELSE 'N' END AS debooked_flag, f.reversal_quarter AS debooked_quarter
FROM acc a LEFT JOIN found f ON a.order_number = f.order_number AND a.fiscal_quarter = f.booked_quarter"""
REVERSALS_IN_PARTS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (booking_line_id) order_number, CAST(transaction_ts AS DATE) AS day, sale_amount_usd AS amount
  FROM booking_lines WHERE corporate_flag = 'Y' AND sale_amount_usd <> 0),
days AS (
  SELECT order_number, day, count(*) FILTER (amount < 0) AS negative,
    sum(sum(amount)) OVER (PARTITION BY order_number ORDER BY day) AS balance
  FROM lines GROUP BY order_number, day),
steps AS (SELECT *, coalesce(lag(balance) OVER (PARTITION BY order_number ORDER BY day), 0) AS before FROM days),
ends AS (
  SELECT e.order_number, e.day AS reversed_date,
    (SELECT max(o.day) FROM steps o WHERE o.order_number = e.order_number AND o.day < e.day AND o.before = 0
       AND o.balance <> 0) AS opened_date
  FROM steps e WHERE e.balance = 0 AND e.before <> 0)
SELECT e.order_number, e.opened_date, e.reversed_date, {fq("e.opened_date")} AS opened_quarter,
  {fq("e.reversed_date")} AS reversed_quarter, max(d.balance) AS highest_balance, sum(d.negative) AS negative_lines,
  count(*) FILTER (d.negative > 0) AS negative_days
FROM ends e JOIN days d ON d.order_number = e.order_number AND d.day BETWEEN e.opened_date AND e.reversed_date
GROUP BY ALL"""
