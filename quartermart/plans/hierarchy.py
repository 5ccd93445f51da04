"""Sales hierarchy and rep goals.

The hierarchy is three branches over the versioned rep table: current rows,
former reps' latest SR row, and former non-SR staff's latest row. Each branch
picks its rows first, then inner-joins its territory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.functions.text import cap_width, strip_leading_zeros
from quartermart.operators.lookups import not_in, top_row_per_key
from quartermart.sources.tables import Inputs

#: Target widths of the hierarchy table's text columns.
WIDTHS = {"rep_name": 50, "region": 50, "district": 50, "team": 50, "login": 10, "rep_type": 5}
#: Rep level of sales representatives.
SALES_REP_LEVEL = "SR"
#: Quarters a goal row may carry.
GOAL_QUARTERS = ("2017Q1", "2020Q2")

HIERARCHY_COLUMNS = ["rep_key", "rep_number", "rep_name", "employee_number", "login", "rep_type", "rep_level",
                     "status", "territory_key", "geography", "area", "region", "district", "team", "start_date",
                     "end_date", "current_flag", "branch"]
GOAL_COLUMNS = ["fiscal_quarter", "rep_number", "rep_name", "booking_amount", "goal_amount", "entry_date"]


def with_territory(reps: DataFrame, territories: DataFrame, branch: str) -> DataFrame:
    """Inner join to the territory (a fixed-size table, broadcast), zero-stripped
    employee number, day dates and capped text widths."""
    joined = reps.join(F.broadcast(territories.select("territory_key", "geography", "area", "region", "district",
                                                      "team")), "territory_key", "inner")
    return joined.select(
        "rep_key", "rep_number", cap_width(F.col("rep_name"), WIDTHS["rep_name"]).alias("rep_name"),
        strip_leading_zeros(F.col("employee_id")).alias("employee_number"),
        cap_width(F.col("login"), WIDTHS["login"]).alias("login"),
        cap_width(F.col("rep_type"), WIDTHS["rep_type"]).alias("rep_type"), "rep_level", "status",
        "territory_key", "geography", "area", cap_width(F.col("region"), WIDTHS["region"]).alias("region"),
        cap_width(F.col("district"), WIDTHS["district"]).alias("district"),
        cap_width(F.col("team"), WIDTHS["team"]).alias("team"),
        F.to_date("start_ts").alias("start_date"), F.to_date("end_ts").alias("end_date"), "current_flag",
        F.lit(branch).alias("branch"))


def latest_row(reps: DataFrame) -> DataFrame:
    """Each person's latest row: end date descending with an open end first, then
    the highest rep key. Aggregated per person, never gathered by a window."""
    return top_row_per_key(reps, ["rep_number"], [F.col("end_ts").isNull(), F.col("end_ts"), F.col("rep_key")],
                           reps.columns, descending=True)


def current_branch(reps: DataFrame, territories: DataFrame) -> DataFrame:
    return with_territory(reps.filter(F.col("current_flag") == "Y"), territories, "current")


def former_reps_branch(reps: DataFrame, territories: DataFrame) -> DataFrame:
    former = not_in(reps, "rep_number", reps.filter(F.col("current_flag") == "Y"), "rep_number")
    picked = latest_row(former.filter(F.col("rep_level") == SALES_REP_LEVEL))
    return with_territory(picked, territories, "former_sr")


def former_other_branch(reps: DataFrame, territories: DataFrame) -> DataFrame:
    former = not_in(reps, "rep_number", reps.filter(F.col("current_flag") == "Y"), "rep_number")
    never_rep = not_in(former, "rep_number", reps.filter(F.col("rep_level") == SALES_REP_LEVEL), "rep_number")
    return with_territory(latest_row(never_rep), territories, "former_other")


def hierarchy(reps: DataFrame, territories: DataFrame) -> DataFrame:
    return (current_branch(reps, territories).unionByName(former_reps_branch(reps, territories))
            .unionByName(former_other_branch(reps, territories)))


def rep_goals(staged: DataFrame, first: str = GOAL_QUARTERS[0], last: str = GOAL_QUARTERS[1]) -> DataFrame:
    """Actual rows paired with the goal rows of the same rep and quarter (every
    pair is a row; none gives goal 0); goal-only reps and quarters outside
    ``first``..``last`` are dropped."""
    actual = staged.filter(F.col("booking_amount").isNotNull())
    goals = staged.filter(F.col("goal_amount").isNotNull()).select(
        F.col("rep_number").alias("_g_rep"), F.col("fiscal_quarter").alias("_g_q"), F.col("goal_amount").alias("_goal"))
    paired = actual.join(goals, (actual["rep_number"] == goals["_g_rep"]) & (actual["fiscal_quarter"] == goals["_g_q"]),
                         "left")
    valid = fiscal.is_quarter_label(F.col("fiscal_quarter")) & (F.col("fiscal_quarter") >= first) \
        & (F.col("fiscal_quarter") <= last)
    return paired.filter(valid).select(
        "fiscal_quarter", "rep_number", "rep_name", "booking_amount",
        F.coalesce(F.col("_goal"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("goal_amount"),
        F.to_date("entry_ts").alias("entry_date"))


def sales_hierarchy_current(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return current_branch(inputs.rep_history, inputs.territories)


def sales_hierarchy_former_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return former_reps_branch(inputs.rep_history, inputs.territories)


def sales_hierarchy_former_other(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return former_other_branch(inputs.rep_history, inputs.territories)


def sales_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return hierarchy(inputs.rep_history, inputs.territories)


def sales_rep_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep_goals(Inputs(spark, data_dir).rep_goals)


# Reference SQL (DuckDB).
def _branch_sql(picked: str, branch: str) -> str:
    return f"""
WITH picked AS ({picked})
SELECT p.rep_key, p.rep_number, substr(p.rep_name, 1, 50) AS rep_name,
  NULLIF(ltrim(p.employee_id, '0'), '') AS employee_number, substr(p.login, 1, 10) AS login,
  substr(p.rep_type, 1, 5) AS rep_type, p.rep_level, p.status, p.territory_key, t.geography, t.area,
  substr(t.region, 1, 50) AS region, substr(t.district, 1, 50) AS district, substr(t.team, 1, 50) AS team,
  CAST(p.start_ts AS DATE) AS start_date, CAST(p.end_ts AS DATE) AS end_date, p.current_flag,
  '{branch}' AS branch
FROM picked p JOIN territories t ON p.territory_key = t.territory_key"""


_LATEST = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rep_number
  ORDER BY end_ts DESC NULLS FIRST, rep_key DESC) AS rn FROM ({rows})) WHERE rn = 1"""
_FORMER = ("SELECT * FROM rep_history WHERE rep_number NOT IN "
           "(SELECT rep_number FROM rep_history WHERE current_flag = 'Y')")
SALES_HIERARCHY_CURRENT_SQL = _branch_sql("SELECT * FROM rep_history WHERE current_flag = 'Y'", "current")
SALES_HIERARCHY_FORMER_REPS_SQL = _branch_sql(_LATEST.format(rows=_FORMER + " AND rep_level = 'SR'"), "former_sr")
SALES_HIERARCHY_FORMER_OTHER_SQL = _branch_sql(_LATEST.format(
    rows=_FORMER + " AND rep_number NOT IN (SELECT rep_number FROM rep_history WHERE rep_level = 'SR')"),
    "former_other")
SALES_HIERARCHY_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({q})" for q in (SALES_HIERARCHY_CURRENT_SQL, SALES_HIERARCHY_FORMER_REPS_SQL,
                                     SALES_HIERARCHY_FORMER_OTHER_SQL))
SALES_REP_GOALS_SQL = """
SELECT a.fiscal_quarter, a.rep_number, a.rep_name, a.booking_amount,
  coalesce(g.goal_amount, CAST(0 AS DECIMAL(18,2))) AS goal_amount, CAST(a.entry_ts AS DATE) AS entry_date
FROM rep_goals a LEFT JOIN rep_goals g ON g.goal_amount IS NOT NULL AND a.rep_number = g.rep_number
  AND a.fiscal_quarter = g.fiscal_quarter
WHERE a.booking_amount IS NOT NULL AND regexp_full_match(a.fiscal_quarter, '[0-9]{4}Q[1-4]')
  AND a.fiscal_quarter BETWEEN '2017Q1' AND '2020Q2'"""
