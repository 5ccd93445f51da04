"""Partner master data: sheet loads, master deduplication and company groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.functions.text import name_key, yes_no_flag
from quartermart.operators.components import connected_components
from quartermart.operators.lookups import top_row_per_key
from quartermart.plans.calendar import DEFAULT_RUN_DATE
from quartermart.plans.sql_text import fq
from quartermart.sources.tables import Inputs

PARTNER_COLUMNS = ["partner_id", "partner_name", "company_master_id", "address_line1", "address_line2",
                   "address_line3", "city", "state", "zip", "country", "partner_level", "home_geo", "parent_name",
                   "partner_type", "primary_business_right", "business_right_status", "primary_cdm",
                   "primary_purchasing_channel", "alternate_name", "entry_date"]
PROGRAM_COLUMNS = ["partner_id", "program_name", "program_status", "program_business_right", "market_type",
                   "install_base_tier", "discount_level", "program_start_date", "program_end_date", "start_quarter",
                   "entry_date"]
CHANNEL_COLUMNS = ["partner_id", "primary_flag", "partner_tier", "tier1_channel", "tier2_channel",
                   "channel_start_date", "channel_end_date", "entry_date"]


def new_partners(sheet: DataFrame, existing: DataFrame | None, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Sheet rows whose partner id is NULL or not yet in the partner table, with
    upper-cased (untrimmed) names and the run date. Repeats in the sheet all pass."""
    rows = sheet.drop("selling_territories").withColumn("partner_name", F.upper("partner_name"))
    if existing is not None:
        held = existing.select(F.col("partner_id").alias("_held")).filter(F.col("_held").isNotNull()).distinct()
        rows = rows.join(held, rows["partner_id"] == held["_held"], "left_anti")
    return rows.withColumn("entry_date", F.lit(fiscal.as_date(run_date))).select(*PARTNER_COLUMNS)


def program_enrolments(programs: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    start = F.to_date("program_start_ts")
    return programs.select("partner_id", "program_name", "program_status", "program_business_right", "market_type",
                           "install_base_tier", "discount_level", start.alias("program_start_date"),
                           F.to_date("program_end_ts").alias("program_end_date"),
                           fiscal.fiscal_quarter(start).alias("start_quarter"),
                           F.lit(fiscal.as_date(run_date)).alias("entry_date"))


def purchasing_channels(channels: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Y/N primary flag from the typed answer; the spreadsheet zero date is kept."""
    return channels.select("partner_id", yes_no_flag(F.col("primary_channel_answer")).alias("primary_flag"),
                           "partner_tier", "tier1_channel", "tier2_channel",
                           F.to_date("channel_start_ts").alias("channel_start_date"),
                           F.to_date("channel_end_ts").alias("channel_end_date"),
                           F.lit(fiscal.as_date(run_date)).alias("entry_date"))


def selling_territories(master: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One row per listed country of each master row; repeats stay."""
    return master.select("partner_id", F.explode("selling_territories").alias("territory_country"),
                         F.lit(fiscal.as_date(run_date)).alias("entry_date"))


def business_models(rights: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One row per row of the business-rights sheet: the right a partner holds and its
    level, each with its days and the fiscal quarter it began in."""
    model_start, level_start = F.to_date("right_start_ts"), F.to_date("level_start_ts")
    return rights.select(
        "partner_id", "business_right", yes_no_flag(F.col("primary_model_answer")).alias("primary_flag"),
        "partner_level", "business_right_status",
        model_start.alias("model_start_date"), F.to_date("right_end_ts").alias("model_end_date"),
        fiscal.fiscal_quarter(model_start).alias("model_start_quarter"),
        level_start.alias("level_start_date"), F.to_date("level_end_ts").alias("level_end_date"),
        fiscal.fiscal_quarter(level_start).alias("level_start_quarter"),
        F.lit(fiscal.as_date(run_date)).alias("entry_date"))


def sales_team(master: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The vendor sales contact (primary channel development manager) of each partner."""
    return (master.filter(F.col("partner_id").isNotNull() & F.col("primary_cdm").isNotNull())
            .select("partner_id", F.col("primary_cdm").alias("sales_team_member"),
                    F.lit("Primary CDM").alias("contact_type"), F.lit(fiscal.as_date(run_date)).alias("entry_date"))
            .distinct())


def program_benefits(programs: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Benefits granted through active programmes: the discount level and install
    base tier each enrolment carries, one row per distinct benefit."""
    active = programs.filter(F.col("program_status") == "Active")
    benefits = active.select("partner_id", "program_name", F.explode(F.array(
        F.concat(F.lit("Discount level "), F.col("discount_level")),
        F.concat(F.lit("Install base tier "), F.col("install_base_tier")))).alias("program_benefit"))
    return (benefits.filter(F.col("program_benefit").isNotNull()).distinct()
            .withColumn("entry_date", F.lit(fiscal.as_date(run_date))))


def master_dedup(master: DataFrame) -> DataFrame:
    """One master partner per normalised name: smallest status (NULLs last), then
    the smallest partner id."""
    keyed = master.filter(F.col("partner_id").isNotNull()).withColumn("name_key", name_key(F.col("partner_name")))
    keyed = keyed.filter(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    picked = top_row_per_key(keyed, ["name_key"], [F.col("business_right_status").isNull(),
                                                   F.col("business_right_status"), F.col("partner_id")],
                             ["partner_id", "business_right_status"])
    return picked.select("name_key", "partner_id", "business_right_status")


def company_group_edges(master: DataFrame) -> DataFrame:
    """(partner_id, node) links from each partner to the names and company ids that
    can join it to others. An alternate name links only where it is some partner's
    name, so two partners sharing just an alternate name stay apart."""
    rows = master.filter(F.col("partner_id").isNotNull())
    names = rows.select("partner_id", name_key(F.col("partner_name")).alias("_k")).filter(
        F.col("_k").isNotNull() & (F.col("_k") != ""))
    by_name = names.select("partner_id", F.concat(F.lit("N:"), F.col("_k")).alias("node"))
    known = names.select(F.col("_k").alias("_known")).distinct()
    alternates = rows.select("partner_id", name_key(F.col("alternate_name")).alias("_a")).filter(
        F.col("_a").isNotNull() & (F.col("_a") != ""))
    by_alt = (alternates.join(known, alternates["_a"] == known["_known"], "left_semi")
              .select("partner_id", F.concat(F.lit("N:"), F.col("_a")).alias("node")))
    by_company = rows.filter(F.col("company_master_id").isNotNull()).select(
        "partner_id", F.concat(F.lit("C:"), F.col("company_master_id").cast("string")).alias("node"))
    return by_name.unionByName(by_alt).unionByName(by_company).distinct()


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest partner id that each partner reaches through shared names and company ids."""
    # One partner per name or company id stands for it, so partners link to partners.
    first = edges.groupBy("node").agg(F.min("partner_id").alias("first_partner"))
    groups = connected_components(edges.join(first, "node"), "partner_id", "first_partner")
    return (nodes.join(groups, nodes["partner_id"] == groups["node"], "left")
            .select("partner_id", F.coalesce("component", "partner_id").alias("label")))


def company_groups(master: DataFrame) -> DataFrame:
    nodes = master.filter(F.col("partner_id").isNotNull()).select("partner_id").distinct()
    labels = connected_groups(nodes, company_group_edges(master))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("partner_id", F.col("label").alias("group_id"), "group_size")


def partner_details_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return new_partners(Inputs(spark, data_dir).partner_master, None, run_date)


def partner_load_preview(spark: SparkSession, data_dir: str, existing: DataFrame | None = None, rows: int = 5,
                         run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The first rows that the partner load would append to `existing`, in a repeatable
    order. Nothing is written."""
    appended = new_partners(Inputs(spark, data_dir).partner_master, existing, run_date)
    return appended.orderBy(*[F.col(c).asc_nulls_last() for c in PARTNER_COLUMNS]).limit(rows)


def partner_program_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return program_enrolments(Inputs(spark, data_dir).partner_programs, run_date).select(*PROGRAM_COLUMNS)


def partner_purchasing_channel_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return purchasing_channels(Inputs(spark, data_dir).partner_channels, run_date).select(*CHANNEL_COLUMNS)


def partner_selling_territory_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return selling_territories(Inputs(spark, data_dir).partner_master, run_date)


def partner_business_model_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return business_models(Inputs(spark, data_dir).partner_rights, run_date)


def partner_sales_team_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return sales_team(Inputs(spark, data_dir).partner_master, run_date)


def partner_program_benefits_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return program_benefits(Inputs(spark, data_dir).partner_programs, run_date)


def partner_master_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_dedup(Inputs(spark, data_dir).partner_master)


def partner_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_groups(Inputs(spark, data_dir).partner_master)


# Reference SQL (DuckDB) with the default run date 2018-11-15.
PARTNER_DETAILS_LOAD_SQL = """
SELECT partner_id, upper(partner_name) AS partner_name, company_master_id, address_line1, address_line2,
  address_line3, city, state, zip, country, partner_level, home_geo, parent_name, partner_type,
  primary_business_right, business_right_status, primary_cdm, primary_purchasing_channel, alternate_name,
  DATE '2018-11-15' AS entry_date
FROM partner_master"""
PARTNER_LOAD_PREVIEW_SQL = f"""
SELECT * FROM ({PARTNER_DETAILS_LOAD_SQL})
ORDER BY {", ".join(f"{c} NULLS LAST" for c in PARTNER_COLUMNS)} LIMIT 5"""
PARTNER_BUSINESS_MODEL_LOAD_SQL = f"""
SELECT partner_id, business_right, CASE primary_model_answer WHEN 'Yes' THEN 'Y' WHEN 'No' THEN 'N' END AS primary_flag,
  partner_level, business_right_status, CAST(right_start_ts AS DATE) AS model_start_date,
  CAST(right_end_ts AS DATE) AS model_end_date, {fq("CAST(right_start_ts AS DATE)")} AS model_start_quarter,
  CAST(level_start_ts AS DATE) AS level_start_date, CAST(level_end_ts AS DATE) AS level_end_date,
  {fq("CAST(level_start_ts AS DATE)")} AS level_start_quarter, DATE '2018-11-15' AS entry_date
FROM partner_rights"""
PARTNER_PROGRAM_LOAD_SQL = f"""
SELECT partner_id, program_name, program_status, program_business_right, market_type, install_base_tier,
  discount_level, CAST(program_start_ts AS DATE) AS program_start_date, CAST(program_end_ts AS DATE) AS program_end_date,
  {fq("CAST(program_start_ts AS DATE)")} AS start_quarter, DATE '2018-11-15' AS entry_date
FROM partner_programs"""
PARTNER_PURCHASING_CHANNEL_LOAD_SQL = """
SELECT partner_id, CASE WHEN primary_channel_answer = 'Yes' THEN 'Y' WHEN primary_channel_answer = 'No' THEN 'N' END
  AS primary_flag, partner_tier, tier1_channel, tier2_channel, CAST(channel_start_ts AS DATE) AS channel_start_date,
  CAST(channel_end_ts AS DATE) AS channel_end_date, DATE '2018-11-15' AS entry_date
FROM partner_channels"""
PARTNER_SELLING_TERRITORY_LOAD_SQL = """
SELECT partner_id, territory_country, DATE '2018-11-15' AS entry_date
FROM (SELECT partner_id, unnest(selling_territories) AS territory_country FROM partner_master)"""
PARTNER_MASTER_DEDUP_SQL = """
SELECT name_key, partner_id, business_right_status FROM (
  SELECT upper(trim(partner_name)) AS name_key, partner_id, business_right_status,
    row_number() OVER (PARTITION BY upper(trim(partner_name))
                       ORDER BY business_right_status ASC NULLS LAST, partner_id ASC) AS rn
  FROM partner_master WHERE partner_id IS NOT NULL AND upper(trim(partner_name)) <> '')
WHERE rn = 1"""
PARTNER_COMPANY_GROUPS_SQL = """
WITH RECURSIVE
keys AS (SELECT DISTINCT partner_id, upper(trim(partner_name)) AS k FROM partner_master
         WHERE partner_id IS NOT NULL AND upper(trim(partner_name)) <> ''),
alts AS (SELECT DISTINCT partner_id, upper(trim(alternate_name)) AS a FROM partner_master
         WHERE partner_id IS NOT NULL AND upper(trim(alternate_name)) <> ''),
edges AS (
  SELECT a.partner_id AS x, b.partner_id AS y FROM keys a JOIN keys b ON a.k = b.k
  UNION SELECT a.partner_id, b.partner_id FROM partner_master a JOIN partner_master b
    ON a.company_master_id = b.company_master_id
    WHERE a.partner_id IS NOT NULL AND b.partner_id IS NOT NULL
  UNION SELECT a.partner_id, b.partner_id FROM alts a JOIN keys b ON a.a = b.k
  UNION SELECT b.partner_id, a.partner_id FROM alts a JOIN keys b ON a.a = b.k),
nodes AS (SELECT DISTINCT partner_id FROM partner_master WHERE partner_id IS NOT NULL),
reach(src, dst) USING KEY (src, dst) AS (
  SELECT partner_id, partner_id FROM nodes
  UNION SELECT r.src, e.y FROM reach r JOIN edges e ON r.dst = e.x),
groups AS (SELECT src AS partner_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT partner_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
