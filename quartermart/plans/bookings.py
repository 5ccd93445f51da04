"""Bookings: from raw booking lines to the accepted, rejected and tier marts.

Order of the steps: extract -> distributor match -> reseller match ->
(neighbour days -> day flags) -> partner fallback -> compliance -> deal-desk
flags -> accepted / rejected -> tiers. Each step is a pure function from
DataFrames to a DataFrame; :class:`BookingsChain` wires them for one as-of date,
and :mod:`quartermart.plans.refresh` persists them into the marts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.functions.similarity import attach_scores, distinct_pair_scores, name_score
from quartermart.functions.text import PROTECTED, UNKNOWN, join_parts, name_key, normalize_name
from quartermart.operators.bands import date_band_pairs, distance_flags
from quartermart.operators.lookups import master_by_key, waterfall_lookup
from quartermart.operators.tiers import split_tiers, tier_flags
from quartermart.plans.sql_text import fq, fw, master, norm
from quartermart.sources.tables import Inputs

DEFAULT_AS_OF = dt.date(2018, 11, 15)
#: Protection classes the default user may see.
DEFAULT_VISIBLE = (1000, 2000, 3000)
#: Protection class whose addresses are shown unmasked.
UNRESTRICTED_CLASS = 1000
#: Agreement codes that always need deal-desk review.
INITIAL_AGREEMENTS = ("ELA - Initial", "ESA - Initial")
#: Deal-desk thresholds on a quote's quarter total, per sales geography, with the reason suffix.
DEAL_DESK_THRESHOLDS = (
    ("Americas", 1_000_000, "- Booking Amount > $1M"),
    ("EMEA", 1_000_000, "- Booking Amount > $1M"),
    ("US Public Sector", 10_000_000, "- Booking Amount > $10M"),
    ("Asia Pacific", 500_000, "- Booking Amount > $500K"),
)

EXTRACT_ATTRIBUTES = [
    "order_number", "order_type", "quote_number", "opportunity_number", "transaction_date", "booked_date",
    "shipped_date", "product_number", "product_family", "rep_key", "territory_key", "sales_geo",
    "currency_code", "agreement_code", "distributor_company_id", "distributor_name", "distributor_parent_name",
    "sold_to_company_id", "sold_to_name", "sold_to_parent_name", "opp_distributor_name", "opp_reseller_name",
    "end_customer_name", "ship_to_line1", "ship_to_line2", "ship_to_line3", "ship_to_line4", "ship_to_city",
    "ship_to_postcode", "ship_to_country", "protection_class",
]
MASKED_COLUMNS = ["ship_to_line1", "ship_to_line2", "ship_to_line3", "ship_to_line4", "ship_to_city",
                  "ship_to_postcode", "end_customer_name"]
AMOUNTS = ["list_amount", "discount_amount", "standard_cost", "burdened_cost", "standard_margin",
           "burdened_margin", "sale_amount_usd", "sale_amount_local", "sale_amount_constant"]
COUNTS = ["quantity", "system_quantity"]
EXTRACT_COLUMNS = ["booking_line_id", *EXTRACT_ATTRIBUTES, *AMOUNTS, *COUNTS]
MATCH_COLUMNS = [*EXTRACT_COLUMNS, "partner_id", "distributor_partner_id"]
WORK_COLUMNS = [*MATCH_COLUMNS, "sold_to_partner_id", "distributor_name_norm", "sold_to_name_norm",
                "end_customer_norm", "fiscal_quarter", "fiscal_week"]
COMPLIANCE_COLUMNS = [*WORK_COLUMNS, "tier1_flag", "tier2_flag", "address_score", "partner_territory",
                      "debooked_flag"]
PUBLISHED_COLUMNS = [*COMPLIANCE_COLUMNS, "booked_quarter", "booked_week", "deal_desk_reason", "deal_desk_flag"]
TIER_COLUMNS = ["booking_line_id", "deal_desk_reason", "tier_label", "credited_partner_id", "fiscal_quarter",
                "order_number", "product_family", "sales_geo", "list_amount", "discount_amount",
                "sale_amount_usd", "quantity"]
DEAL_DESK_COLUMNS = ["quote_number", "fiscal_quarter", "deal_desk_reason", "deal_desk_flag"]
NEIGHBOR_COLUMNS = ["partner_id", "end_customer_norm", "booked_date", "neighbor_date", "day_distance"]
DAY_FLAG_COLUMNS = ["partner_id", "end_customer_norm", "booked_date", "day_0_flag",
                    *[f"day_{d}_flag" for d in range(1, 8)], "order_flag"]


def money(c) -> F.Column:
    return c.cast("decimal(28,2)")


def in_scope(lines: DataFrame, window: fiscal.ClosedWindow, visible: Iterable[int] = DEFAULT_VISIBLE) -> DataFrame:
    """Raw corporate lines of the window the user may see; the filters reach the scan."""
    return lines.filter((F.col("corporate_flag") == "Y") & window.contains_ts(F.col("transaction_ts"))
                        & F.col("protection_class").isin(list(visible)))


def extract(lines: DataFrame, window: fiscal.ClosedWindow, visible: Iterable[int] = DEFAULT_VISIBLE) -> DataFrame:
    """Closed-window corporate bookings the user may see, one row per booking line.

    Filters reach the Parquet scan; protected ship-to fields and end customer are
    masked before grouping; repeated copies of a line add up.
    """
    kept = in_scope(lines, window, visible)
    unrestricted = F.col("protection_class") == UNRESTRICTED_CLASS
    shaped = kept.select(
        "booking_line_id",
        *[F.col(c) for c in EXTRACT_ATTRIBUTES if c not in MASKED_COLUMNS and not c.endswith("_date")],
        F.to_date("transaction_ts").alias("transaction_date"),
        F.to_date("booked_ts").alias("booked_date"),
        F.to_date("shipped_ts").alias("shipped_date"),
        *[F.when(unrestricted, F.col(c)).otherwise(F.lit(PROTECTED)).alias(c) for c in MASKED_COLUMNS],
        "list_amount", "discount_amount", "standard_cost", "burdened_cost",
        (F.col("sale_amount_usd") - F.col("standard_cost")).alias("standard_margin"),
        (F.col("sale_amount_usd") - F.col("burdened_cost")).alias("burdened_margin"),
        "sale_amount_usd", "sale_amount_local", "sale_amount_constant", *COUNTS,
    )
    # Rows equal in booking_line_id are copies, so grouping by the id and its
    # attributes gives one row per line; attributes as grouping keys keep the
    # aggregation hash-based (no sort) with a map-side partial sum.
    summed = shaped.groupBy("booking_line_id", *EXTRACT_ATTRIBUTES).agg(
        *[money(F.sum(c)).alias(c) for c in AMOUNTS],
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
    )
    return summed.select(*EXTRACT_COLUMNS)


def partner_keys(master: DataFrame) -> dict[str, DataFrame]:
    """The three deduplicated master lookups used by every partner waterfall."""
    return {
        "name": master_by_key(master, name_key(F.col("partner_name"))),
        "company": master_by_key(master, F.col("company_master_id")),
        "alternate": master_by_key(master, name_key(F.col("alternate_name"))),
    }


def _probe_view(df: DataFrame | None, names: list[str], normalize: bool) -> DataFrame | None:
    """With ``normalize``, probe names get trimmed upper-cased copies ``_n_<name>``."""
    if df is None or not normalize:
        return df
    return df.withColumns({f"_n_{n}": name_key(F.col(n)) for n in names})


def _probe(name: str, normalize: bool) -> str:
    return f"_n_{name}" if normalize else name


#: Names that lead to a partner, per side of a booking: its own, the opportunity's and its parent's.
DISTRIBUTOR_NAMES = ["distributor_name", "opp_distributor_name", "distributor_parent_name"]
SOLD_TO_NAMES = ["sold_to_name", "opp_reseller_name", "sold_to_parent_name"]


def party_rules(keys: dict[str, DataFrame], side: str, normalize: bool = False) -> list[tuple[str, DataFrame]]:
    """The lookups that find the partner of a side (``distributor`` or ``sold_to``), in order."""
    own, opportunity, parent = (_probe(n, normalize) for n in
                                (DISTRIBUTOR_NAMES if side == "distributor" else SOLD_TO_NAMES))
    return [(own, keys["name"]), (f"{side}_company_id", keys["company"]), (own, keys["alternate"]),
            (opportunity, keys["alternate"]), (parent, keys["alternate"])]


def distributor_match(extracted: DataFrame, master: DataFrame, probe_source: DataFrame | None = None,
                      normalize_probes: bool = False) -> DataFrame:
    """Distributor partner by the first matching rule: distributor name = master
    name; company id; distributor name = alternate name; the opportunity's
    distributor = alternate name; distributor parent = alternate name. Probes are
    compared as stored, so mixed-case or padded names miss; ``normalize_probes``
    trims and upper-cases the name probes first."""
    matched = waterfall_lookup(_probe_view(extracted, DISTRIBUTOR_NAMES, normalize_probes),
                               party_rules(partner_keys(master), "distributor", normalize_probes), "partner_id",
                               _probe_view(probe_source, DISTRIBUTOR_NAMES, normalize_probes))
    return matched.withColumn("distributor_partner_id", F.col("partner_id")).select(*MATCH_COLUMNS)


def reseller_match(matched: DataFrame, master: DataFrame, probe_source: DataFrame | None = None,
                   normalize_probes: bool = False) -> DataFrame:
    """Sold-to partner by the same waterfall over the sold-to probes, normalised
    party names, and the fiscal quarter and week of the transaction date."""
    resolved = waterfall_lookup(_probe_view(matched, SOLD_TO_NAMES, normalize_probes),
                                party_rules(partner_keys(master), "sold_to", normalize_probes), "sold_to_partner_id",
                                _probe_view(probe_source, SOLD_TO_NAMES, normalize_probes))
    day = F.col("transaction_date")
    return resolved.select(
        *MATCH_COLUMNS, "sold_to_partner_id",
        normalize_name(F.col("distributor_name")).alias("distributor_name_norm"),
        normalize_name(F.col("sold_to_name")).alias("sold_to_name_norm"),
        normalize_name(F.col("end_customer_name")).alias("end_customer_norm"),
        fiscal.fiscal_quarter(day).alias("fiscal_quarter"),
        fiscal.fiscal_week(day).alias("fiscal_week"),
    )


def neighbor_days(work: DataFrame) -> DataFrame:
    """Pairs of distinct (partner, end customer, booked day) 1-7 days apart."""
    return date_band_pairs(work, ["partner_id", "end_customer_norm"], "booked_date").select(*NEIGHBOR_COLUMNS)


def day_flags(neighbors: DataFrame) -> DataFrame:
    """Per (partner, end customer, day) with a neighbour: Y/N flags per distance."""
    flags = distance_flags(neighbors, ["partner_id", "end_customer_norm"], "booked_date")
    return flags.select("partner_id", "end_customer_norm", "booked_date", F.lit("N").alias("day_0_flag"),
                        *[f"day_{d}_flag" for d in range(1, 8)], F.lit("N").alias("order_flag"))


def partner_fallback(work: DataFrame) -> DataFrame:
    """Direct bookings (no distributor partner, parent UNKNOWN) go to the sold-to partner."""
    fallback = F.col("partner_id").isNull() & (F.col("distributor_parent_name") == UNKNOWN)
    return work.withColumn("partner_id", F.when(fallback, F.col("sold_to_partner_id"))
                           .otherwise(F.col("partner_id"))).select(*WORK_COLUMNS)


def compliance(work: DataFrame, master: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Tier flags, partner-to-ship-to address score and out-of-territory country.

    With ``store``, which writes a table and reads it back, each distinct pair of addresses
    is scored once and joined back. Without it every row is scored in place, which costs
    nothing where the score is not used.

    Each partner's listed countries are gathered into one set (bounded by the
    number of countries) and attached to its distinct master rows, so the wide
    bookings are joined once for both the address and the territory check.
    """
    partners = master.filter(F.col("partner_id").isNotNull())
    listed = (partners.select("partner_id", F.explode("selling_territories").alias("_country"))
              .select("partner_id", F.upper(F.trim("_country")).alias("_country"))
              .filter(F.col("_country").isNotNull())
              .groupBy("partner_id").agg(F.collect_set("_country").alias("_listed")))
    address = (partners.distinct()
               .select("partner_id",
                       join_parts([F.col(c) for c in ("address_line1", "address_line2", "address_line3",
                                                       "city", "country", "zip")]).alias("_partner_address"))
               .join(listed, "partner_id", "left")
               .select(F.col("partner_id").alias("_addr_partner"), "_partner_address", "_listed"))
    ship_to = join_parts([F.col(c) for c in ("ship_to_line1", "ship_to_line2", "ship_to_line3", "ship_to_line4",
                                             "ship_to_city", "ship_to_country", "ship_to_postcode")],
                         blank_values=(UNKNOWN,))
    joined = work.join(address, work["partner_id"] == address["_addr_partner"], "left").withColumn("_ship_to", ship_to)
    addresses = F.col("_partner_address"), F.col("_ship_to")
    if store:
        joined = attach_scores(joined, store(distinct_pair_scores(joined, [addresses])), {"_address_score": addresses})
    else:
        joined = joined.withColumn("_address_score", name_score(*addresses))
    in_territory = F.coalesce(F.array_contains(F.col("_listed"), F.upper(F.trim(F.col("ship_to_country")))),
                              F.lit(False))
    tier1, tier2 = tier_flags(F.col("partner_id"), F.col("sold_to_partner_id"))
    return joined.select(
        *WORK_COLUMNS, tier1.alias("tier1_flag"), tier2.alias("tier2_flag"),
        F.when(F.col("_addr_partner").isNull(), F.lit(0)).otherwise(F.col("_address_score")).alias("address_score"),
        F.when(in_territory, F.lit("Null")).otherwise(F.col("ship_to_country")).alias("partner_territory"),
        F.lit("N").alias("debooked_flag"),
    )


def reviewed_quotes(work: DataFrame, thresholds=DEAL_DESK_THRESHOLDS) -> DataFrame:
    """Per quote and quarter the amounts by geography and agreement code (`parts`) and
    the `reasons` for a deal-desk review, none for most quotes. The lines are summed
    once; a quote's total and reasons follow from these few sums."""
    parts = (work.filter(F.col("quote_number").isNotNull())
             .groupBy("quote_number", "fiscal_quarter", "sales_geo", "agreement_code")
             .agg(F.sum("sale_amount_usd").alias("amount")))
    quotes = parts.groupBy("quote_number", "fiscal_quarter").agg(
        F.sum("amount").alias("_total"),
        F.collect_list(F.struct("sales_geo", "agreement_code", "amount")).alias("parts"))

    def reason(part: F.Column) -> F.Column:
        found = F.when(part["agreement_code"].isin(*INITIAL_AGREEMENTS), part["agreement_code"])
        for geography, limit, suffix in thresholds:
            found = found.when(part["agreement_code"].isNotNull() & (part["sales_geo"] == geography)
                               & (F.col("_total") > limit), F.lit(f"{geography}{suffix}"))
        return found

    reasons = F.array_distinct(F.filter(F.transform("parts", reason), lambda r: r.isNotNull()))
    return quotes.select("quote_number", "fiscal_quarter", "parts", reasons.alias("reasons"))


def deal_desk_flags(work: DataFrame, thresholds=DEAL_DESK_THRESHOLDS) -> DataFrame:
    """Quotes needing deal-desk review per quarter: initial enterprise agreements,
    or other coded lines whose quote total in the quarter exceeds the geography's
    threshold."""
    return (reviewed_quotes(work, thresholds)
            .select("quote_number", "fiscal_quarter", F.explode("reasons").alias("deal_desk_reason"))
            .withColumn("deal_desk_flag", F.lit("Y")).select(*DEAL_DESK_COLUMNS))


def enrich_published(compliant: DataFrame, deal_desk: DataFrame) -> DataFrame:
    """Booked-date quarter and week, and one row per deal-desk reason of the quote."""
    booked = F.col("booked_date")
    enriched = compliant.select("*", fiscal.fiscal_quarter(booked).alias("booked_quarter"),
                                fiscal.fiscal_week(booked).alias("booked_week"))
    reasons = deal_desk.select(F.col("quote_number").alias("_dq"), F.col("fiscal_quarter").alias("_dfq"),
                               "deal_desk_reason", "deal_desk_flag")
    joined = enriched.join(reasons, (enriched["quote_number"] == reasons["_dq"])
                           & (enriched["fiscal_quarter"] == reasons["_dfq"]), "left")
    return joined.select(*PUBLISHED_COLUMNS)


def accepted_condition() -> F.Column:
    both_unknown = (F.col("distributor_name") == UNKNOWN) & (F.col("sold_to_name") == UNKNOWN)
    return F.col("partner_id").isNotNull() | F.coalesce(both_unknown, F.lit(False))


def rejected_condition(exclusive: bool = False) -> F.Column:
    """Rows without a partner, or whose distributor and sold-to names are both
    known. This overlaps the accepted rows; ``exclusive`` gives their exact
    complement instead."""
    if exclusive:
        return ~accepted_condition()
    both_known = (F.col("distributor_name") != UNKNOWN) & (F.col("sold_to_name") != UNKNOWN)
    return F.col("partner_id").isNull() | F.coalesce(both_known, F.lit(False))


def tiers(accepted: DataFrame) -> DataFrame:
    """Tier-1 and tier-2 partner credit rows of accepted bookings."""
    return split_tiers(accepted).select(*TIER_COLUMNS)


class BookingsChain:
    """The bookings steps for one as-of date, built lazily from the raw inputs."""

    def __init__(self, inputs: Inputs, as_of: dt.date | str = DEFAULT_AS_OF,
                 visible: Iterable[int] = DEFAULT_VISIBLE, window: fiscal.AllDays | None = None):
        self.inputs = inputs
        self.window = window or fiscal.ClosedWindow.for_as_of(fiscal.as_date(as_of))
        self.visible = tuple(visible)

    @property
    def quarter(self) -> str:
        return self.window.quarter.label

    @cached_property
    def extract(self) -> DataFrame:
        return extract(self.inputs.booking_lines, self.window, self.visible)

    @cached_property
    def scope(self) -> DataFrame:
        """The raw lines behind the extract: probe tuples come from here, reading
        only the probe columns instead of recomputing the grouped extract."""
        return in_scope(self.inputs.booking_lines, self.window, self.visible)

    @cached_property
    def distributor_match(self) -> DataFrame:
        return distributor_match(self.extract, self.inputs.partner_master, self.scope)

    @cached_property
    def reseller_match(self) -> DataFrame:
        return reseller_match(self.distributor_match, self.inputs.partner_master, self.scope)

    @cached_property
    def neighbor_days(self) -> DataFrame:
        return neighbor_days(self.reseller_match)

    @cached_property
    def day_flags(self) -> DataFrame:
        return day_flags(self.neighbor_days)

    @cached_property
    def partner_fallback(self) -> DataFrame:
        return partner_fallback(self.reseller_match)

    @cached_property
    def compliance(self) -> DataFrame:
        return compliance(self.partner_fallback, self.inputs.partner_master)

    @cached_property
    def quote_lines(self) -> DataFrame:
        # Deal-desk reasons depend only on quote, quarter, geography, agreement code
        # and amounts, which the partner steps never change; reading them from the
        # window's raw lines (copies sum the same) avoids a second pass over the chain.
        return self.scope.select("quote_number", "agreement_code", "sales_geo", "sale_amount_usd",
                                 fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias("fiscal_quarter"))

    @cached_property
    def deal_desk(self) -> DataFrame:
        return deal_desk_flags(self.quote_lines)

    @cached_property
    def published(self) -> DataFrame:
        return enrich_published(self.compliance, self.deal_desk)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.published.filter(accepted_condition())

    @cached_property
    def rejected(self) -> DataFrame:
        return self.published.filter(rejected_condition())

    @cached_property
    def tiers(self) -> DataFrame:
        return tiers(self.accepted)


def _chain(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE) -> BookingsChain:
    return BookingsChain(Inputs(spark, data_dir), as_of, visible)


def bookings_extract(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).extract


def bookings_distributor_match(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).distributor_match


def bookings_reseller_match(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).reseller_match


def booking_neighbor_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).neighbor_days


def booking_day_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).day_flags


def bookings_partner_fallback(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).partner_fallback


def bookings_compliance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).compliance


def bookings_deal_desk_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).deal_desk


def bookings_accepted(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).accepted


def bookings_rejected(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).rejected


def bookings_tier(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE) -> DataFrame:
    return _chain(spark, data_dir, as_of, visible).tiers


# Reference SQL (DuckDB) for the default parameters: as-of 2018-11-15 is month 1
# of fiscal 2019Q3, so the closed window is all of 2019Q2 (August to October
# 2018); visible protection classes 1000, 2000 and 3000.
_MASK = "CASE WHEN protection_class = 1000 THEN {c} ELSE 'Protected Party' END AS {c}"
BOOKINGS_CHAIN_SQL = f"""
WITH ext AS (
  SELECT booking_line_id, order_number, order_type, quote_number, opportunity_number,
    CAST(transaction_ts AS DATE) AS transaction_date, CAST(booked_ts AS DATE) AS booked_date,
    CAST(shipped_ts AS DATE) AS shipped_date, product_number, product_family, rep_key, territory_key, sales_geo,
    currency_code, agreement_code, distributor_company_id, distributor_name, distributor_parent_name,
    sold_to_company_id, sold_to_name, sold_to_parent_name, opp_distributor_name, opp_reseller_name,
    {_MASK.format(c="end_customer_name")}, {_MASK.format(c="ship_to_line1")}, {_MASK.format(c="ship_to_line2")},
    {_MASK.format(c="ship_to_line3")}, {_MASK.format(c="ship_to_line4")}, {_MASK.format(c="ship_to_city")},
    {_MASK.format(c="ship_to_postcode")}, ship_to_country, protection_class,
    sum(list_amount) AS list_amount, sum(discount_amount) AS discount_amount, sum(standard_cost) AS standard_cost,
    sum(burdened_cost) AS burdened_cost, sum(sale_amount_usd - standard_cost) AS standard_margin,
    sum(sale_amount_usd - burdened_cost) AS burdened_margin, sum(sale_amount_usd) AS sale_amount_usd,
    sum(sale_amount_local) AS sale_amount_local, sum(sale_amount_constant) AS sale_amount_constant,
    CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(system_quantity) AS BIGINT) AS system_quantity
  FROM booking_lines
  WHERE corporate_flag = 'Y' AND transaction_ts >= TIMESTAMP '2018-08-01' AND transaction_ts < TIMESTAMP '2018-11-01'
    AND protection_class IN (1000, 2000, 3000)
  GROUP BY ALL),
mn AS {master("upper(trim(partner_name))")},
mc AS {master("company_master_id")},
ma AS {master("upper(trim(alternate_name))")},
dm AS (
  SELECT e.*, coalesce(r1.v, r2.v, r3.v, r4.v, r5.v) AS partner_id,
    coalesce(r1.v, r2.v, r3.v, r4.v, r5.v) AS distributor_partner_id
  FROM ext e LEFT JOIN mn r1 ON e.distributor_name = r1.k LEFT JOIN mc r2 ON e.distributor_company_id = r2.k
    LEFT JOIN ma r3 ON e.distributor_name = r3.k LEFT JOIN ma r4 ON e.opp_distributor_name = r4.k
    LEFT JOIN ma r5 ON e.distributor_parent_name = r5.k),
rm AS (
  SELECT d.*, coalesce(s1.v, s2.v, s3.v, s4.v, s5.v) AS sold_to_partner_id,
    {norm("d.distributor_name")} AS distributor_name_norm, {norm("d.sold_to_name")} AS sold_to_name_norm,
    {norm("d.end_customer_name")} AS end_customer_norm,
    {fq("d.transaction_date")} AS fiscal_quarter, {fw("d.transaction_date")} AS fiscal_week
  FROM dm d LEFT JOIN mn s1 ON d.sold_to_name = s1.k LEFT JOIN mc s2 ON d.sold_to_company_id = s2.k
    LEFT JOIN ma s3 ON d.sold_to_name = s3.k LEFT JOIN ma s4 ON d.opp_reseller_name = s4.k
    LEFT JOIN ma s5 ON d.sold_to_parent_name = s5.k),
tri AS (SELECT DISTINCT partner_id, end_customer_norm, booked_date FROM rm
        WHERE partner_id IS NOT NULL AND end_customer_norm IS NOT NULL),
nb AS (
  SELECT a.partner_id, a.end_customer_norm, a.booked_date, b.booked_date AS neighbor_date,
    CAST(abs(date_diff('day', a.booked_date, b.booked_date)) AS INTEGER) AS day_distance
  FROM tri a JOIN tri b ON a.partner_id = b.partner_id AND a.end_customer_norm = b.end_customer_norm
    AND abs(date_diff('day', a.booked_date, b.booked_date)) BETWEEN 1 AND 7),
fb AS (
  SELECT * REPLACE (CASE WHEN partner_id IS NULL AND distributor_parent_name = 'UNKNOWN'
                         THEN sold_to_partner_id ELSE partner_id END AS partner_id)
  FROM rm),
qt AS (SELECT quote_number, fiscal_quarter, sum(sale_amount_usd) AS total FROM fb
       WHERE quote_number IS NOT NULL GROUP BY ALL),
dd AS (
  SELECT DISTINCT quote_number, fiscal_quarter, agreement_code AS deal_desk_reason, 'Y' AS deal_desk_flag
  FROM fb WHERE quote_number IS NOT NULL AND agreement_code IN ('ELA - Initial', 'ESA - Initial')
  UNION
  SELECT DISTINCT f.quote_number, f.fiscal_quarter,
    f.sales_geo || CASE f.sales_geo WHEN 'US Public Sector' THEN '- Booking Amount > $10M'
                                    WHEN 'Asia Pacific' THEN '- Booking Amount > $500K'
                                    ELSE '- Booking Amount > $1M' END, 'Y'
  FROM fb f JOIN qt ON f.quote_number = qt.quote_number AND f.fiscal_quarter = qt.fiscal_quarter
  WHERE f.agreement_code IS NOT NULL AND f.agreement_code NOT IN ('ELA - Initial', 'ESA - Initial')
    AND ((f.sales_geo IN ('Americas', 'EMEA') AND qt.total > 1000000)
      OR (f.sales_geo = 'US Public Sector' AND qt.total > 10000000)
      OR (f.sales_geo = 'Asia Pacific' AND qt.total > 500000))),
pm AS (SELECT DISTINCT * FROM partner_master WHERE partner_id IS NOT NULL),
cm AS (SELECT f.* FROM fb f LEFT JOIN pm ON f.partner_id = pm.partner_id),
pub AS (
  SELECT c.*, {fq("c.booked_date")} AS booked_quarter, {fw("c.booked_date")} AS booked_week,
    d.deal_desk_reason, d.deal_desk_flag
  FROM cm c LEFT JOIN dd d ON c.quote_number = d.quote_number AND c.fiscal_quarter = d.fiscal_quarter),
acc AS (SELECT * FROM pub WHERE partner_id IS NOT NULL OR (distributor_name = 'UNKNOWN' AND sold_to_name = 'UNKNOWN')),
tier AS (
  SELECT booking_line_id, deal_desk_reason, 'Tier 1' AS tier_label, partner_id AS credited_partner_id,
    fiscal_quarter, order_number, product_family, sales_geo, list_amount, discount_amount, sale_amount_usd, quantity
  FROM acc WHERE partner_id IS NOT NULL OR sold_to_partner_id IS NOT NULL
  UNION ALL
  SELECT booking_line_id, deal_desk_reason, 'Tier 2', sold_to_partner_id, fiscal_quarter, order_number,
    product_family, sales_geo, list_amount, discount_amount, sale_amount_usd, quantity
  FROM acc WHERE partner_id IS NOT NULL AND sold_to_partner_id IS NOT NULL AND partner_id <> sold_to_partner_id),
summary AS (
  SELECT t.fiscal_quarter, p.home_geo AS partner_geo, p.country AS partner_country, p.partner_name,
    t.product_family, t.order_number, t.tier_label, sum(t.sale_amount_usd) AS sale_amount,
    sum(t.list_amount) AS list_amount, sum(t.discount_amount) AS discount_amount
  FROM tier t JOIN (SELECT DISTINCT * FROM partner_master) p ON t.credited_partner_id = p.partner_id
  GROUP BY ALL),
bands AS (
  SELECT *, CAST(round(discount_amount * 100.0 / list_amount) AS INTEGER) AS discount_percent
  FROM summary WHERE list_amount <> 0 AND discount_amount <> 0)
"""
#: The same chain over every transaction day.
ALL_BOOKINGS_CHAIN_SQL = BOOKINGS_CHAIN_SQL.replace(
    "transaction_ts >= TIMESTAMP '2018-08-01' AND transaction_ts < TIMESTAMP '2018-11-01'", "transaction_ts IS NOT NULL")
BOOKINGS_EXTRACT_SQL = BOOKINGS_CHAIN_SQL + "SELECT * FROM ext"
BOOKINGS_DISTRIBUTOR_MATCH_SQL = BOOKINGS_CHAIN_SQL + "SELECT * FROM dm"
BOOKINGS_RESELLER_MATCH_SQL = BOOKINGS_CHAIN_SQL + "SELECT * FROM rm"
BOOKING_NEIGHBOR_DAYS_SQL = BOOKINGS_CHAIN_SQL + "SELECT * FROM nb"
BOOKING_DAY_FLAGS_SQL = BOOKINGS_CHAIN_SQL + """
SELECT partner_id, end_customer_norm, booked_date, 'N' AS day_0_flag,
  """ + ", ".join(f"CASE WHEN bool_or(day_distance = {d}) THEN 'Y' ELSE 'N' END AS day_{d}_flag" for d in range(1, 8)) + """,
  'N' AS order_flag
FROM nb GROUP BY partner_id, end_customer_norm, booked_date"""
BOOKINGS_PARTNER_FALLBACK_SQL = BOOKINGS_CHAIN_SQL + "SELECT * FROM fb"
DEAL_DESK_FLAGS_SQL = BOOKINGS_CHAIN_SQL + "SELECT * FROM dd"
BOOKINGS_TIER_SQL = BOOKINGS_CHAIN_SQL + "SELECT * FROM tier"
PARTNER_PRODUCT_SUMMARY_SQL = BOOKINGS_CHAIN_SQL + "SELECT * FROM summary"
PARTNER_DISCOUNT_BANDS_SQL = BOOKINGS_CHAIN_SQL + """
SELECT fiscal_quarter, partner_geo, partner_country, partner_name, product_family, order_number, tier_label,
  sale_amount, list_amount, discount_amount, discount_percent,
  CASE WHEN discount_percent < 50 THEN 1 ELSE 0 END AS band_lt_50,
  CASE WHEN discount_percent >= 50 AND discount_percent < 70 THEN 1 ELSE 0 END AS band_50_69,
  CASE WHEN discount_percent >= 70 AND discount_percent < 80 THEN 1 ELSE 0 END AS band_70_79,
  CASE WHEN discount_percent >= 80 THEN 1 ELSE 0 END AS band_80_plus
FROM bands"""
#: The bands for as-of 2018-12-14, whose closed window is November 2018.
NOVEMBER_DISCOUNT_BANDS_SQL = PARTNER_DISCOUNT_BANDS_SQL.replace(
    "transaction_ts >= TIMESTAMP '2018-08-01' AND transaction_ts < TIMESTAMP '2018-11-01'",
    "transaction_ts >= TIMESTAMP '2018-11-01' AND transaction_ts < TIMESTAMP '2018-12-01'")
