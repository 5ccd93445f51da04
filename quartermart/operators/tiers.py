"""Tier credit rows and tier flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermart.functions.text import flag


def tier_flags(partner: Column, sold_to_partner: Column) -> tuple[Column, Column]:
    """Tier 1: either partner is known. Tier 2: both are known and differ."""
    tier1 = flag(partner.isNotNull() | sold_to_partner.isNotNull())
    tier2 = flag(partner.isNotNull() & sold_to_partner.isNotNull() & (partner != sold_to_partner))
    return tier1, tier2


def split_tiers(df: DataFrame, partner: str = "partner_id", sold_to_partner: str = "sold_to_partner_id",
                tier1: str = "tier1_flag", tier2: str = "tier2_flag") -> DataFrame:
    """Zero to two credit rows per input row, in one pass: a 'Tier 1' row credited
    to ``partner`` when ``tier1`` is 'Y', and a 'Tier 2' row credited to
    ``sold_to_partner`` when ``tier2`` is 'Y'. Both carry the full amounts."""
    candidates = F.array(
        F.struct(F.lit("Tier 1").alias("tier_label"), F.col(partner).alias("credited_partner_id"),
                 (F.col(tier1) == "Y").alias("keep")),
        F.struct(F.lit("Tier 2").alias("tier_label"), F.col(sold_to_partner).alias("credited_partner_id"),
                 (F.col(tier2) == "Y").alias("keep")),
    )
    kept = F.filter(candidates, lambda s: F.coalesce(s["keep"], F.lit(False)))
    exploded = df.withColumn("_tier", F.explode(kept))
    return (exploded.withColumn("tier_label", F.col("_tier.tier_label"))
            .withColumn("credited_partner_id", F.col("_tier.credited_partner_id"))
            .drop("_tier"))
