"""Partner discount depth: tier credit rows summed per partner and product family,
then banded by the rounded discount percentage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions.text import rounded_percent
from quartermart.plans.bookings import DEFAULT_AS_OF, DEFAULT_VISIBLE, BookingsChain
from quartermart.sources.tables import Inputs

SUMMARY_KEYS = ["fiscal_quarter", "partner_geo", "partner_country", "partner_name", "product_family",
                "order_number", "tier_label"]
SUMMARY_COLUMNS = [*SUMMARY_KEYS, "sale_amount", "list_amount", "discount_amount"]
#: Discount bands on the rounded percentage: (column, lowest percent, first percent above).
DISCOUNT_BANDS = (("band_lt_50", None, 50), ("band_50_69", 50, 70), ("band_70_79", 70, 80),
                  ("band_80_plus", 80, None))
BAND_COLUMNS = [*SUMMARY_COLUMNS, "discount_percent", *[b[0] for b in DISCOUNT_BANDS]]


def partner_product_summary(tier_rows: DataFrame, master: DataFrame) -> DataFrame:
    """Credit rows joined to their partner's distinct master rows (rows without a
    partner drop; several master rows fan out), summed per quarter, partner
    geography, country, name, product family, order and tier."""
    partners = (master.distinct()
                .select(F.col("partner_id").alias("_pid"), F.col("home_geo").alias("partner_geo"),
                        F.col("country").alias("partner_country"), "partner_name"))
    # Sums are taken per credited partner first (map-side combined), so a partner
    # with a large share of the rows reaches the join as one row per group; sums
    # distribute over the fan-out of several master rows.
    per_partner = tier_rows.groupBy("fiscal_quarter", "credited_partner_id", "product_family", "order_number",
                                    "tier_label").agg(
        F.sum("sale_amount_usd").alias("_sale"), F.sum("list_amount").alias("_list"),
        F.sum("discount_amount").alias("_discount"))
    joined = per_partner.join(partners, per_partner["credited_partner_id"] == partners["_pid"], "inner")
    summed = joined.groupBy(*SUMMARY_KEYS).agg(
        F.sum("_sale").cast("decimal(28,2)").alias("sale_amount"),
        F.sum("_list").cast("decimal(28,2)").alias("list_amount"),
        F.sum("_discount").cast("decimal(28,2)").alias("discount_amount"),
    )
    return summed.select(*SUMMARY_COLUMNS)


def partner_discount_bands(summary: DataFrame) -> DataFrame:
    """Drop groups with a zero or unknown list or discount amount, then flag exactly
    one band of the discount percentage rounded half away from zero."""
    kept = summary.filter((F.col("list_amount") != 0) & (F.col("discount_amount") != 0))
    percent = F.col("discount_percent")
    flags = []
    for name, low, high in DISCOUNT_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (percent >= low)
        if high is not None:
            cond = cond & (percent < high)
        flags.append(F.when(cond, 1).otherwise(0).alias(name))
    banded = kept.withColumn("discount_percent", rounded_percent(F.col("discount_amount"), F.col("list_amount")))
    return banded.select(*SUMMARY_COLUMNS, "discount_percent", *flags)


def partner_product_summary_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                visible=DEFAULT_VISIBLE) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return partner_product_summary(BookingsChain(inputs, as_of, visible).tiers, inputs.partner_master)


def partner_discount_bands_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               visible=DEFAULT_VISIBLE) -> DataFrame:
    return partner_discount_bands(partner_product_summary_job(spark, data_dir, as_of, visible))


def partner_discount_depth_last_period(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                       visible=DEFAULT_VISIBLE) -> DataFrame:
    """How deeply did each partner discount each product family in the last closed
    period: raw booking lines to discount bands as one Catalyst plan."""
    return partner_discount_bands_job(spark, data_dir, as_of, visible)
