"""Installed base: systems installed since a quarter's start, scored against the
accounts that bought them, to find systems held by someone other than the buyer."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.functions.similarity import attach_scores, distinct_pair_scores, score_distinct_pairs
from quartermart.functions.text import like_escape
from quartermart.plans.sql_text import fq
from quartermart.sources.tables import Inputs

DEFAULT_QUARTER = "2019Q2"
#: Object statuses of systems that count as installed.
OBJECT_STATUSES = ("INSTALLED", "SHIPPED", "IN_TRANSIT")
#: Support statuses of systems that count as installed.
SUPPORT_STATUSES = ("ACTIVE", "EXPIRED")
#: Scores below this (all three) mark a possible mismatch.
MISMATCH_THRESHOLD = 70

EXTRACT_COLUMNS = ["object_key", "serial_number", "order_number", "install_date", "shipped_date", "install_quarter",
                   "ship_quarter", "site_name", "site_parent_name", "owner_name", "owner_parent_name",
                   "account_name"]
SCORE_COLUMNS = ["customer_parent_score", "owner_parent_score", "owner_name_score"]
SCORED_COLUMNS = [*EXTRACT_COLUMNS, *SCORE_COLUMNS]
#: Order of the review list.
REVIEW_ORDER = ["order_number", "serial_number", "rep_number", "object_key", "account_name"]
LOOKUP_COLUMNS = ["order_number", "account_name", "rep_key", "sold_to_name"]


def extract(systems: DataFrame, lines: DataFrame, quarter: fiscal.FiscalQuarter,
            object_statuses: Iterable[str] = OBJECT_STATUSES,
            support_statuses: Iterable[str] = SUPPORT_STATUSES) -> DataFrame:
    """Distinct systems installed on or after the quarter's first day (no upper
    bound) with listed statuses and alerts, each joined to every booking line of
    its order shipped in the same fiscal quarter (the buying account)."""
    start = fiscal.midnight(quarter.start)
    kept = (systems.filter((F.col("install_ts") >= start) & F.col("object_status").isin(*object_statuses)
                           & F.col("support_status").isin(*support_statuses) & (F.col("alert_count") > 0))
            .distinct())
    shaped = kept.select("object_key", "serial_number", "order_number",
                         F.to_date("install_ts").alias("install_date"), F.to_date("shipped_ts").alias("shipped_date"),
                         "site_name", "site_parent_name", "owner_name", "owner_parent_name")
    shaped = (shaped.withColumn("install_quarter", fiscal.fiscal_quarter(F.col("install_date")))
              .withColumn("ship_quarter", fiscal.fiscal_quarter(F.col("shipped_date"))))
    # Booking lines are counted per (order, quarter, account) before the join and
    # expanded back to one row per line afterwards: the shuffle carries distinct
    # accounts only, however many lines an order has.
    accounts = (lines.select(F.col("order_number").alias("_order"),
                             fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias("_quarter"),
                             F.col("end_customer_name").alias("account_name"))
                .filter(F.col("_order").isNotNull())
                .groupBy("_order", "_quarter", "account_name").agg(F.count(F.lit(1)).alias("_lines")))
    joined = shaped.join(accounts, (shaped["order_number"] == accounts["_order"])
                         & (shaped["ship_quarter"] == accounts["_quarter"]), "left")
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("_lines"), F.lit(1)))))
    return repeated.select(*EXTRACT_COLUMNS)


def add_scores(df: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda scores: scores) -> DataFrame:
    """Account name scored against the site parent, owner parent and owner names.

    Names repeat on many rows, so each distinct pair is scored once and joined back.
    ``store`` may write the scores to a table, which three joins then read."""
    account = F.col("account_name")
    pairs = {score: (account, F.col(name)) for score, name in
             zip(SCORE_COLUMNS, ("site_parent_name", "owner_parent_name", "owner_name"), strict=True)}
    scores = store(distinct_pair_scores(df, list(pairs.values())))
    return attach_scores(df.select(*EXTRACT_COLUMNS), scores, pairs).select(*SCORED_COLUMNS)


def order_accounts(lines: DataFrame) -> DataFrame:
    """Distinct (order, account, rep, sold-to) over all booking history; NULLs are values."""
    return lines.select("order_number", F.col("end_customer_name").alias("account_name"), "rep_key",
                        "sold_to_name").distinct()


def quarter_orders(lines: DataFrame) -> DataFrame:
    """Distinct (fiscal quarter of the transaction, order) over all bookings."""
    return lines.select(fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias("fiscal_quarter"),
                        "order_number").distinct()


def rescore_by_order(scored: DataFrame, lookup: DataFrame,
                     store: Callable[[DataFrame], DataFrame] = lambda scores: scores) -> DataFrame:
    """Each system against every account that booked its order number, in any
    quarter; columns bind by name."""
    base = scored.drop("account_name", *SCORE_COLUMNS)
    accounts = lookup.select(F.col("order_number").alias("_order"), "account_name")
    joined = base.join(accounts, base["order_number"] == accounts["_order"], "inner")
    return add_scores(joined.select(*EXTRACT_COLUMNS), store)


def mismatches(scored: DataFrame, threshold: int = MISMATCH_THRESHOLD) -> DataFrame:
    """All three scores below ``threshold`` and the account name contains none of
    the three names (``%`` and ``_`` in names are wildcards); NULLs drop the row."""
    low = F.lit(True)
    for s in SCORE_COLUMNS:
        low = low & (F.col(s) < threshold)
    account = F.upper(F.col("account_name"))
    outside = F.lit(True)
    for name in ("site_parent_name", "owner_parent_name", "owner_name"):
        pattern = F.concat(F.lit("%"), like_escape(F.upper(F.col(name))), F.lit("%"))
        outside = outside & ~F.like(account, pattern)
    return scored.filter(low & outside).select(*SCORED_COLUMNS)


def review_rows(mismatched: DataFrame, lookup: DataFrame, reps: DataFrame) -> DataFrame:
    """Each mismatched system with every rep who booked its order for the account, as
    distinct rows in no order; a row without any rep keeps a NULL rep number."""
    booked = (lookup.join(reps.select(F.col("rep_key").alias("_rep"), "rep_number"), F.col("rep_key") == F.col("_rep"))
              .filter(F.col("rep_number").isNotNull())
              .select(F.col("order_number").alias("_order"), F.col("account_name").alias("_account"), "rep_number").distinct())
    joined = mismatched.join(booked, (F.col("order_number") == F.col("_order")) & (F.col("account_name") == F.col("_account")),
                             "left")
    return joined.groupBy(*REVIEW_ORDER).agg(F.min("site_name").alias("site_name"), F.min("owner_name").alias("owner_name"))


def _chain(spark, data_dir, quarter):
    inputs = Inputs(spark, data_dir)
    q = fiscal.FiscalQuarter.parse(quarter)
    return inputs, extract(inputs.installed_systems, inputs.booking_lines, q)


def installed_base_extract(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return _chain(spark, data_dir, quarter)[1]


def installed_base_scores(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return add_scores(_chain(spark, data_dir, quarter)[1])


def order_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_accounts(Inputs(spark, data_dir).booking_lines)


def quarter_order_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_orders(Inputs(spark, data_dir).booking_lines)


def installed_booking_scores(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    inputs, extracted = _chain(spark, data_dir, quarter)
    return rescore_by_order(add_scores(extracted), order_accounts(inputs.booking_lines))


def installed_booking_mismatches(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER,
                                 threshold: int = MISMATCH_THRESHOLD) -> DataFrame:
    return mismatches(installed_booking_scores(spark, data_dir, quarter), threshold)


def name_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (site name, owner name) pair of installed systems, scored once."""
    systems = Inputs(spark, data_dir).installed_systems
    return score_distinct_pairs(systems, "site_name", "owner_name")


# Reference SQL (DuckDB) for quarter 2019Q2, which starts on 2018-08-01.
INSTALLED_BASE_EXTRACT_SQL = f"""
WITH s AS (
  SELECT DISTINCT * FROM installed_systems
  WHERE install_ts >= TIMESTAMP '2018-08-01' AND object_status IN ('INSTALLED', 'SHIPPED', 'IN_TRANSIT')
    AND support_status IN ('ACTIVE', 'EXPIRED') AND alert_count > 0)
SELECT s.object_key, s.serial_number, s.order_number, CAST(s.install_ts AS DATE) AS install_date,
  CAST(s.shipped_ts AS DATE) AS shipped_date, {fq("CAST(s.install_ts AS DATE)")} AS install_quarter,
  {fq("CAST(s.shipped_ts AS DATE)")} AS ship_quarter, s.site_name, s.site_parent_name, s.owner_name,
  s.owner_parent_name, b.end_customer_name AS account_name
FROM s LEFT JOIN booking_lines b ON s.order_number = b.order_number
  AND {fq("CAST(s.shipped_ts AS DATE)")} = {fq("CAST(b.transaction_ts AS DATE)")}"""
ORDER_ACCOUNT_LOOKUP_SQL = """
SELECT DISTINCT order_number, end_customer_name AS account_name, rep_key, sold_to_name FROM booking_lines"""
QUARTER_ORDER_BRIDGE_SQL = f"""
SELECT DISTINCT {fq("CAST(transaction_ts AS DATE)")} AS fiscal_quarter, order_number FROM booking_lines"""
