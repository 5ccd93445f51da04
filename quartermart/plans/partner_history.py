"""Dated versions of every partner, built from the sheets delivered over time, so that a
past booking can be read with the level and status that were valid then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quartermart.plans.refresh import reload_table
from quartermart.session import new_run_dir
from quartermart.sources.tables import Inputs
from quartermart.sources.warehouse import Warehouse

VALUES = ["partner_name", "country", "partner_level", "business_right_status", "primary_cdm"]
HISTORY_COLUMNS = ["partner_id", *VALUES, "valid_from", "valid_to"]
HISTORY_TABLE = "partner_history"
SHEETS_TABLE = "partner_history_sheets"


def versions(rows: DataFrame) -> DataFrame:
    """Versions from rows of (sheet_ts, partner_id, values): a new one wherever a value
    differs from the partner's row before. A missing row changes nothing.

    A partner has one row per sheet, so its window stays small."""
    in_order = W.partitionBy("partner_id").orderBy("sheet_ts")
    values = F.struct(*VALUES)
    known = (rows.withColumn("partner_name", F.upper("partner_name")).dropDuplicates(["partner_id", "sheet_ts"])
             .select("partner_id", "sheet_ts", *VALUES, F.lag(values).over(in_order).alias("_before"),
                     F.row_number().over(in_order).alias("_place")))
    changed = known.filter((F.col("_place") == 1) | ~F.col("_before").eqNullSafe(values))
    return changed.select("partner_id", *VALUES, F.col("sheet_ts").alias("valid_from"),
                          F.lead("sheet_ts").over(in_order).alias("valid_to"))


def load_sheets(warehouse: Warehouse, sheets: DataFrame) -> DataFrame:
    """Bring further sheets into the stored history and return it.

    Only the open versions are compared with the new sheets; closed ones are kept as they
    are, and earlier sheets are not read again. A sheet that was loaded before changes
    nothing. A new sheet older than a loaded one is refused, since versions may have
    started or ended after it.
    """
    w, job = warehouse, "partner_history"
    given = {row[0] for row in sheets.select("sheet_ts").distinct().collect()}  # one value per delivery
    loaded = {row[0] for row in w.read(SHEETS_TABLE).collect()} if w.exists(SHEETS_TABLE) else set()
    new = sorted(given - loaded)
    if new and loaded and new[0] < max(loaded):
        raise ValueError(f"the sheet of {new[0]} is older than one that is already in the history")
    if not new and w.exists(HISTORY_TABLE):
        return w.read(HISTORY_TABLE)
    rows = sheets.filter(F.col("sheet_ts").isin(new)).select("partner_id", "sheet_ts", *VALUES)
    if w.exists(HISTORY_TABLE):
        history = w.read(HISTORY_TABLE)
        still_open = history.filter(F.col("valid_to").isNull()).withColumnRenamed("valid_from", "sheet_ts")
        history = history.filter(F.col("valid_to").isNotNull()).unionByName(
            versions(still_open.select(*rows.columns).unionByName(rows)))
    else:
        history = versions(rows)
    stored = reload_table(w, job, HISTORY_TABLE, history.select(*HISTORY_COLUMNS))
    # Noted last: after a stop in between, loading the same sheets again gives the same history.
    w.append(SHEETS_TABLE, sheets.sparkSession.createDataFrame([(ts,) for ts in new], sheets.select("sheet_ts").schema))
    return stored


def partner_history(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Every version of every partner over all delivered sheets."""
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    with w.audit_batch():
        return load_sheets(w, Inputs(spark, data_dir).partner_sheets)


# Reference SQL (DuckDB).
PARTNER_HISTORY_SQL = """
WITH rows AS (
  SELECT DISTINCT partner_id, sheet_ts, upper(partner_name) AS partner_name, country, partner_level,
    business_right_status, primary_cdm
  FROM partner_sheets),
compared AS (
  SELECT *, row(partner_name, country, partner_level, business_right_status, primary_cdm) AS now,
    lag(now) OVER (PARTITION BY partner_id ORDER BY sheet_ts) AS before,
    row_number() OVER (PARTITION BY partner_id ORDER BY sheet_ts) AS place
  FROM rows),
changed AS (SELECT * FROM compared WHERE place = 1 OR before IS DISTINCT FROM now)
SELECT partner_id, partner_name, country, partner_level, business_right_status, primary_cdm, sheet_ts AS valid_from,
  lead(sheet_ts) OVER (PARTITION BY partner_id ORDER BY sheet_ts) AS valid_to
FROM changed"""
