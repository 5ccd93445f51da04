"""Invoices: from raw invoice lines to the invoice and invoice tier marts.

extract -> distributor match -> reseller match -> partner fallback -> publish ->
tiers, for the closed window of an as-of date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.functions.text import UNKNOWN, name_key, normalize_name
from quartermart.operators.lookups import master_by_key, waterfall_lookup
from quartermart.operators.tiers import split_tiers, tier_flags
from quartermart.plans.sql_text import fq, fw, master, moq, norm
from quartermart.sources.tables import Inputs

DEFAULT_AS_OF = dt.date(2018, 11, 15)
DEFAULT_VISIBLE = (1000, 2000, 3000)
#: Source name of automatically created invoice lines; every other source is manual.
AUTOMATIC_SOURCE = "RAXTRX"

ATTRIBUTES = ["invoice_number", "order_number", "invoice_date", "transaction_date", "revenue_date", "source_name",
              "manual_flag", "product_number", "product_family", "rep_key", "distributor_name",
              "distributor_parent_name", "sold_to_name", "sold_to_parent_name", "ship_to_country",
              "protection_class", "currency_code"]
AMOUNTS = ["list_amount", "standard_cost", "burdened_cost", "standard_margin", "burdened_margin",
           "billed_amount_usd", "billed_amount_local"]
EXTRACT_COLUMNS = ["invoice_line_id", *ATTRIBUTES, *AMOUNTS, "invoiced_quantity", "recognisable_revenue"]
MATCH_COLUMNS = [*EXTRACT_COLUMNS, "partner_id", "distributor_partner_id", "sold_to_partner_id",
                 "distributor_name_norm", "sold_to_name_norm"]
PUBLISHED_COLUMNS = [*MATCH_COLUMNS, "tier1_flag", "tier2_flag", "rep_label", "fiscal_date", "fiscal_quarter",
                     "fiscal_week", "month_of_quarter", "date_key"]
TIER_COLUMNS = ["invoice_line_id", "tier_label", "credited_partner_id", "fiscal_quarter", "order_number",
                "product_family", "list_amount", "billed_amount_usd", "invoiced_quantity"]


def in_scope(lines: DataFrame, window: fiscal.ClosedWindow, visible: Iterable[int] = DEFAULT_VISIBLE) -> DataFrame:
    """Raw corporate invoice lines of the window the user may see; filters reach the scan."""
    return lines.filter((F.col("corporate_flag") == "Y") & window.contains_ts(F.col("transaction_ts"))
                        & F.col("protection_class").isin(list(visible)))


def extract(lines: DataFrame, window: fiscal.ClosedWindow, visible: Iterable[int] = DEFAULT_VISIBLE) -> DataFrame:
    """Closed-window corporate invoice lines the user may see, one row per line;
    repeated copies add up."""
    kept = in_scope(lines, window, visible)
    shaped = kept.select(
        "invoice_line_id", "invoice_number", "order_number",
        F.to_date("invoice_ts").alias("invoice_date"), F.to_date("transaction_ts").alias("transaction_date"),
        F.to_date("revenue_ts").alias("revenue_date"), "source_name",
        F.when(F.col("source_name") == AUTOMATIC_SOURCE, F.lit("N")).otherwise(F.lit("Y")).alias("manual_flag"),
        "product_number", "product_family", "rep_key", "distributor_name", "distributor_parent_name",
        "sold_to_name", "sold_to_parent_name", "ship_to_country", "protection_class", "currency_code",
        "list_amount", "standard_cost", "burdened_cost",
        (F.col("billed_amount_usd") - F.col("standard_cost")).alias("standard_margin"),
        (F.col("billed_amount_usd") - F.col("burdened_cost")).alias("burdened_margin"),
        "billed_amount_usd", "billed_amount_local", "invoiced_quantity",
    )
    # Rows equal in invoice_line_id are copies: grouping by the id and its
    # attributes gives one row per line with a hash-based partial aggregation.
    summed = shaped.groupBy("invoice_line_id", *ATTRIBUTES).agg(
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in AMOUNTS],
        F.sum("invoiced_quantity").cast("bigint").alias("invoiced_quantity"),
    )
    return summed.withColumn("recognisable_revenue", F.lit(0).cast("decimal(28,2)")).select(*EXTRACT_COLUMNS)


def _keys(master: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (master_by_key(master, name_key(F.col("partner_name"))),
            master_by_key(master, name_key(F.col("alternate_name"))))


def _normalized(df: DataFrame | None, names: list[str], normalize: bool) -> DataFrame | None:
    """With ``normalize``, probe names get trimmed upper-cased copies ``_n_<name>``."""
    if df is None or not normalize:
        return df
    return df.withColumns({f"_n_{n}": name_key(F.col(n)) for n in names})


def _probe(name: str, normalize: bool) -> str:
    return f"_n_{name}" if normalize else name


def distributor_match(extracted: DataFrame, master: DataFrame, probe_source: DataFrame | None = None,
                      normalize_probes: bool = False) -> DataFrame:
    """Distributor partner by: distributor name = master name; = alternate name;
    distributor parent = master name; = alternate name. Probes are compared as
    stored unless ``normalize_probes`` trims and upper-cases them first."""
    names, alternates = _keys(master)
    probes = ["distributor_name", "distributor_parent_name"]
    name, parent = (_probe(p, normalize_probes) for p in probes)
    matched = waterfall_lookup(_normalized(extracted, probes, normalize_probes),
                               [(name, names), (name, alternates), (parent, names), (parent, alternates)],
                               "partner_id", _normalized(probe_source, probes, normalize_probes))
    return (matched.withColumn("distributor_partner_id", F.col("partner_id"))
            .withColumn("sold_to_partner_id", F.lit(None).cast("bigint"))
            .withColumn("distributor_name_norm", F.lit(None).cast("string"))
            .withColumn("sold_to_name_norm", F.lit(None).cast("string"))
            .select(*MATCH_COLUMNS))


def reseller_match(matched: DataFrame, master: DataFrame, probe_source: DataFrame | None = None,
                   normalize_probes: bool = False) -> DataFrame:
    """Sold-to partner by the same four rules on the sold-to names; normalised names."""
    names, alternates = _keys(master)
    probes = ["sold_to_name", "sold_to_parent_name"]
    name, parent = (_probe(p, normalize_probes) for p in probes)
    resolved = waterfall_lookup(_normalized(matched.drop("sold_to_partner_id"), probes, normalize_probes),
                                [(name, names), (name, alternates), (parent, names), (parent, alternates)],
                                "sold_to_partner_id", _normalized(probe_source, probes, normalize_probes))
    return (resolved.withColumn("distributor_name_norm", normalize_name(F.col("distributor_name")))
            .withColumn("sold_to_name_norm", normalize_name(F.col("sold_to_name")))
            .select(*MATCH_COLUMNS))


def partner_fallback(work: DataFrame) -> DataFrame:
    fallback = F.col("partner_id").isNull() & (F.col("distributor_parent_name") == UNKNOWN)
    return work.withColumn("partner_id", F.when(fallback, F.col("sold_to_partner_id"))
                           .otherwise(F.col("partner_id"))).select(*MATCH_COLUMNS)


def publish(work: DataFrame) -> DataFrame:
    """Tier flags, unknown-rep label and fiscal periods; no row is rejected."""
    tier1, tier2 = tier_flags(F.col("partner_id"), F.col("sold_to_partner_id"))
    day = F.col("transaction_date")
    return work.select(
        *MATCH_COLUMNS, tier1.alias("tier1_flag"), tier2.alias("tier2_flag"),
        F.coalesce(F.col("rep_key").cast("string"), F.lit(UNKNOWN)).alias("rep_label"),
        F.col("revenue_date").alias("fiscal_date"),
        fiscal.fiscal_quarter(day).alias("fiscal_quarter"), fiscal.fiscal_week(day).alias("fiscal_week"),
        fiscal.month_of_quarter(day).alias("month_of_quarter"),
        F.date_format("invoice_date", "yyyyMMdd").cast("int").alias("date_key"),
    )


def tiers(published: DataFrame) -> DataFrame:
    return split_tiers(published).select(*TIER_COLUMNS)


class InvoiceChain:
    """The invoice steps for one as-of date, built lazily."""

    def __init__(self, inputs: Inputs, as_of=DEFAULT_AS_OF, visible: Iterable[int] = DEFAULT_VISIBLE,
                 window: fiscal.AllDays | None = None):
        self.inputs = inputs
        self.window = window or fiscal.ClosedWindow.for_as_of(fiscal.as_date(as_of))
        self.visible = tuple(visible)

    @property
    def quarter(self) -> str:
        return self.window.quarter.label

    @cached_property
    def extract(self) -> DataFrame:
        return extract(self.inputs.invoice_lines, self.window, self.visible)

    @cached_property
    def scope(self) -> DataFrame:
        return in_scope(self.inputs.invoice_lines, self.window, self.visible)

    @cached_property
    def distributor_match(self) -> DataFrame:
        return distributor_match(self.extract, self.inputs.partner_master, self.scope)

    @cached_property
    def reseller_match(self) -> DataFrame:
        return reseller_match(self.distributor_match, self.inputs.partner_master, self.scope)

    @cached_property
    def partner_fallback(self) -> DataFrame:
        return partner_fallback(self.reseller_match)

    @cached_property
    def published(self) -> DataFrame:
        return publish(self.partner_fallback)

    @cached_property
    def tiers(self) -> DataFrame:
        return tiers(self.published)


def _chain(spark, data_dir, as_of, visible) -> InvoiceChain:
    return InvoiceChain(Inputs(spark, data_dir), as_of, visible)


def invoice_extract(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).extract


def invoice_distributor_match(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).distributor_match


def invoice_reseller_match(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).reseller_match


def invoice_partner_fallback(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).partner_fallback


def invoice_publish(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).published


def invoice_tier(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).tiers


# Reference SQL (DuckDB) for the default parameters: as-of 2018-11-15 selects all
# of fiscal 2019Q2 (August to October 2018); visible classes 1000, 2000, 3000.
INVOICE_CHAIN_SQL = f"""
WITH ext AS (
  SELECT invoice_line_id, invoice_number, order_number, CAST(invoice_ts AS DATE) AS invoice_date,
    CAST(transaction_ts AS DATE) AS transaction_date, CAST(revenue_ts AS DATE) AS revenue_date, source_name,
    CASE WHEN source_name = 'RAXTRX' THEN 'N' ELSE 'Y' END AS manual_flag, product_number, product_family, rep_key,
    distributor_name, distributor_parent_name, sold_to_name, sold_to_parent_name, ship_to_country,
    protection_class, currency_code, sum(list_amount) AS list_amount, sum(standard_cost) AS standard_cost,
    sum(burdened_cost) AS burdened_cost, sum(billed_amount_usd - standard_cost) AS standard_margin,
    sum(billed_amount_usd - burdened_cost) AS burdened_margin, sum(billed_amount_usd) AS billed_amount_usd,
    sum(billed_amount_local) AS billed_amount_local, CAST(sum(invoiced_quantity) AS BIGINT) AS invoiced_quantity,
    CAST(0 AS DECIMAL(28,2)) AS recognisable_revenue
  FROM invoice_lines
  WHERE corporate_flag = 'Y' AND transaction_ts >= TIMESTAMP '2018-08-01' AND transaction_ts < TIMESTAMP '2018-11-01'
    AND protection_class IN (1000, 2000, 3000)
  GROUP BY ALL),
mn AS {master("upper(trim(partner_name))")},
ma AS {master("upper(trim(alternate_name))")},
dm AS (
  SELECT e.*, coalesce(r1.v, r2.v, r3.v, r4.v) AS partner_id, coalesce(r1.v, r2.v, r3.v, r4.v) AS distributor_partner_id,
    CAST(NULL AS BIGINT) AS sold_to_partner_id, CAST(NULL AS VARCHAR) AS distributor_name_norm,
    CAST(NULL AS VARCHAR) AS sold_to_name_norm
  FROM ext e LEFT JOIN mn r1 ON e.distributor_name = r1.k LEFT JOIN ma r2 ON e.distributor_name = r2.k
    LEFT JOIN mn r3 ON e.distributor_parent_name = r3.k LEFT JOIN ma r4 ON e.distributor_parent_name = r4.k),
rm AS (
  SELECT d.* REPLACE (coalesce(s1.v, s2.v, s3.v, s4.v) AS sold_to_partner_id,
                      {norm("d.distributor_name")} AS distributor_name_norm,
                      {norm("d.sold_to_name")} AS sold_to_name_norm)
  FROM dm d LEFT JOIN mn s1 ON d.sold_to_name = s1.k LEFT JOIN ma s2 ON d.sold_to_name = s2.k
    LEFT JOIN mn s3 ON d.sold_to_parent_name = s3.k LEFT JOIN ma s4 ON d.sold_to_parent_name = s4.k),
fb AS (
  SELECT * REPLACE (CASE WHEN partner_id IS NULL AND distributor_parent_name = 'UNKNOWN'
                         THEN sold_to_partner_id ELSE partner_id END AS partner_id)
  FROM rm),
pub AS (
  SELECT *,
    CASE WHEN partner_id IS NOT NULL OR sold_to_partner_id IS NOT NULL THEN 'Y' ELSE 'N' END AS tier1_flag,
    CASE WHEN partner_id IS NOT NULL AND sold_to_partner_id IS NOT NULL AND partner_id <> sold_to_partner_id
         THEN 'Y' ELSE 'N' END AS tier2_flag,
    coalesce(CAST(rep_key AS VARCHAR), 'UNKNOWN') AS rep_label, revenue_date AS fiscal_date,
    {fq("transaction_date")} AS fiscal_quarter, {fw("transaction_date")} AS fiscal_week,
    {moq("transaction_date")} AS month_of_quarter, CAST(strftime(invoice_date, '%Y%m%d') AS INTEGER) AS date_key
  FROM fb),
tier AS (
  SELECT invoice_line_id, 'Tier 1' AS tier_label, partner_id AS credited_partner_id, fiscal_quarter, order_number,
    product_family, list_amount, billed_amount_usd, invoiced_quantity
  FROM pub WHERE tier1_flag = 'Y'
  UNION ALL
  SELECT invoice_line_id, 'Tier 2', sold_to_partner_id, fiscal_quarter, order_number, product_family, list_amount,
    billed_amount_usd, invoiced_quantity
  FROM pub WHERE tier2_flag = 'Y')
"""
INVOICE_EXTRACT_SQL = INVOICE_CHAIN_SQL + "SELECT * FROM ext"
INVOICE_DISTRIBUTOR_MATCH_SQL = INVOICE_CHAIN_SQL + "SELECT * FROM dm"
INVOICE_RESELLER_MATCH_SQL = INVOICE_CHAIN_SQL + "SELECT * FROM rm"
INVOICE_PARTNER_FALLBACK_SQL = INVOICE_CHAIN_SQL + "SELECT * FROM fb"
INVOICE_PUBLISH_SQL = INVOICE_CHAIN_SQL + "SELECT * FROM pub"
INVOICE_TIER_SQL = INVOICE_CHAIN_SQL + "SELECT * FROM tier"
