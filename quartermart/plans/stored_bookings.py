"""Stored booking lines: checking them against the lines they should hold, and merging
approved corrections into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.plans.refresh import QUARTER, reload_table
from quartermart.plans.sql_text import fq
from quartermart.plans.validation import CLEAN_BOOKING_LINES_SQL, clean_lines
from quartermart.session import new_run_dir
from quartermart.sources.tables import Inputs
from quartermart.sources.warehouse import Warehouse

#: Compared columns; the first one dates a line.
COMPARED = ["transaction_ts", "order_number", "product_family", "rep_key", "sale_amount_usd", "quantity"]
DIFFERENCE_COLUMNS = ["booking_line_id", QUARTER, "difference", "stored_rows"]

MART = "booking_lines_mart"
CORRECTED = ["rep_key", "sale_amount_usd", "product_family"]


def _quarter(ts) -> F.Column:
    return fiscal.fiscal_quarter(F.to_date(ts))


def _compared(rows: DataFrame, side: str) -> DataFrame:
    return rows.select("booking_line_id", F.lit(side).alias("side"), F.struct(*COMPARED).alias("line"))


def compare_quarters(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per fiscal quarter the row counts of both sides and whether they hold the same rows.

    The rows of a quarter are summed up as fingerprints, so their order does not matter
    and only a few numbers are shuffled."""
    both = _compared(expected, "expected").unionByName(_compared(stored, "stored"))
    marks = both.select("side", _quarter("line.transaction_ts").alias(QUARTER), *[
        F.xxhash64(F.lit(seed), "booking_line_id", "line").cast("decimal(38,0)").alias(f"mark{seed}") for seed in (1, 2)])

    def side(name: str, value: F.Column) -> F.Column:
        return F.when(F.col("side") == name, value)

    sums = [F.coalesce(F.sum(side(s, F.col(m))), F.lit(0)).alias(f"{s}_{m}") for m in ("mark1", "mark2") for s in ("expected", "stored")]
    totals = marks.groupBy(QUARTER).agg(*[F.count_if(F.col("side") == s).alias(f"{s}_rows") for s in ("expected", "stored")], *sums)
    same = F.lit(True)
    for value in ("rows", "mark1", "mark2"):
        same = same & (F.col(f"expected_{value}") == F.col(f"stored_{value}"))
    return totals.select(QUARTER, "expected_rows", "stored_rows", same.alias("agrees"))


def _judge(both: DataFrame) -> DataFrame:
    """The difference of every line id between its expected row and its stored ones."""
    stored, expected = F.when(F.col("side") == "stored", F.col("line")), F.when(F.col("side") == "expected", F.col("line"))
    lines = both.groupBy("booking_line_id").agg(F.max(expected).alias("due"), F.min(stored).alias("least"),
                                                F.max(stored).alias("greatest"), F.count(stored).alias("stored_rows"))
    changed = ~(F.col("least").eqNullSafe(F.col("due")) & F.col("greatest").eqNullSafe(F.col("due")))
    difference = (F.when(F.col("stored_rows") == 0, "lost").when(F.col("due").isNull(), "extra").when(changed, "changed")
                  .when(F.col("stored_rows") > 1, "doubled"))
    return (lines.withColumn("difference", difference).filter(F.col("difference").isNotNull())
            .withColumn(QUARTER, _quarter(F.coalesce("due", "least")["transaction_ts"])).select(*DIFFERENCE_COLUMNS))


def find_differences(expected: DataFrame, stored: DataFrame, quarters: DataFrame) -> DataFrame:
    """Every line id on which both sides disagree: lost, extra, changed or doubled.

    Rows of quarters that agree (``quarters``, from :func:`compare_quarters`) are left out
    at first. Since a line may be stored under the wrong quarter, the ids found are then
    judged by all their rows."""
    both = _compared(expected, "expected").unionByName(_compared(stored, "stored"))
    differing = quarters.filter(~F.col("agrees")).select(F.col(QUARTER).alias("_quarter"))
    suspects = _judge(both.join(F.broadcast(differing), _quarter("line.transaction_ts") == F.col("_quarter"), "left_semi"))
    return _judge(both.join(suspects.select("booking_line_id"), "booking_line_id", "left_semi"))


def mart_reconciliation(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Differences between the clean booking lines and the stored ones. The outcome per
    fiscal quarter is kept in the table ``reconciled_quarters``."""
    inputs = Inputs(spark, data_dir)
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    expected, stored = clean_lines(inputs.booking_lines), inputs.stored_bookings.filter(F.col("batch_number").isNull())
    with w.audit_batch():
        quarters = reload_table(w, "mart_reconciliation", "reconciled_quarters", compare_quarters(expected, stored))
        return reload_table(w, "mart_reconciliation", "reconciled_lines", find_differences(expected, stored, quarters))


def merge_corrections(warehouse: Warehouse, corrections: DataFrame, mart: str = MART) -> DataFrame:
    """Merge batches of corrections into a mart of booking lines, and return the lines that
    an applied batch names, as the mart then holds them, with the last such batch.

    A correction replaces the values that it states and leaves those that are NULL. Later
    batches win. Since every line ends with the last value stated for each column, all
    batches merge at once. A batch that states different corrections for one line of the
    mart fails as a whole and is recorded in ``failed_corrections``. Corrections of absent
    lines are ignored. Only quarters with corrected lines are rewritten.
    """
    w, job = warehouse, "mart_corrections_merge"
    lines = w.read(mart)
    distinct = corrections.select("batch_number", "booking_line_id", *CORRECTED).distinct()
    held = distinct.join(lines.select("booking_line_id", QUARTER), "booking_line_id")
    contradicted = held.groupBy("batch_number", "booking_line_id").agg(F.count(F.lit(1)).alias("corrections")).filter(
        F.col("corrections") > 1)
    failed = reload_table(w, job, "failed_corrections", contradicted)
    applied = held.join(failed.select("batch_number").distinct(), "batch_number", "left_anti")

    def latest(column: str) -> F.Column:
        stated = F.when(F.col(column).isNotNull(), F.struct("batch_number", column))
        return F.max(stated)[column].alias(f"_{column}")

    merged = reload_table(w, job, "merged_corrections", applied.groupBy(QUARTER, F.col("booking_line_id").alias("_id")).agg(
        F.max("batch_number").alias("last_batch"), *[latest(c) for c in CORRECTED]))
    quarters = [row[0] for row in merged.select(QUARTER).distinct().collect()]  # one value per fiscal quarter
    concerned = lines.filter(F.col(QUARTER).isin(quarters))
    changes = merged.drop(QUARTER)
    if quarters:
        corrected = (concerned.join(changes, F.col("booking_line_id") == F.col("_id"), "left")
                     .withColumns({c: F.coalesce(f"_{c}", c) for c in CORRECTED}).select(*lines.columns))
        w.load(job, mart, lambda: w.replace_partitions(mart, corrected, QUARTER, quarters))
    return (w.read(mart).filter(F.col(QUARTER).isin(quarters)).join(changes, F.col("booking_line_id") == F.col("_id"))
            .select("booking_line_id", QUARTER, *CORRECTED, "last_batch"))


def mart_corrections_merge(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge all approved corrections into the mart of clean booking lines, which is built
    first where it is missing."""
    inputs = Inputs(spark, data_dir)
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    with w.audit_batch():
        if not w.exists(MART):
            lines = clean_lines(inputs.booking_lines).withColumn(QUARTER, _quarter("transaction_ts"))
            w.load("mart_corrections_merge", MART, lambda: w.replace_partitions(MART, lines, QUARTER))
        return merge_corrections(w, inputs.stored_bookings.filter(F.col("batch_number").isNotNull()))


# Reference SQL (DuckDB).
MART_RECONCILIATION_SQL = f"""
WITH due AS ({CLEAN_BOOKING_LINES_SQL.strip()}),
stored AS (SELECT * FROM stored_bookings WHERE batch_number IS NULL),
compared AS (
  SELECT coalesce(s.booking_line_id, d.booking_line_id) AS booking_line_id, count(s.booking_line_id) AS stored_rows,
    any_value(d.booking_line_id) AS due_id, coalesce(any_value(d.transaction_ts), min(s.transaction_ts)) AS ts,
    bool_or(s.order_number IS DISTINCT FROM d.order_number OR s.transaction_ts IS DISTINCT FROM d.transaction_ts
      OR s.product_family IS DISTINCT FROM d.product_family OR s.rep_key IS DISTINCT FROM d.rep_key
      OR s.sale_amount_usd IS DISTINCT FROM d.sale_amount_usd OR s.quantity IS DISTINCT FROM d.quantity) AS differs
  FROM due d FULL JOIN stored s ON s.booking_line_id = d.booking_line_id GROUP BY 1)
SELECT booking_line_id, {fq("CAST(ts AS DATE)")} AS fiscal_quarter,
  CASE WHEN stored_rows = 0 THEN 'lost' WHEN due_id IS NULL THEN 'extra' WHEN differs THEN 'changed' ELSE 'doubled' END AS difference,
  stored_rows
FROM compared WHERE stored_rows <> 1 OR due_id IS NULL OR differs"""
MART_CORRECTIONS_MERGE_SQL = f"""
WITH mart AS ({CLEAN_BOOKING_LINES_SQL.strip()}),
stated AS (
  SELECT DISTINCT batch_number, booking_line_id, rep_key, sale_amount_usd, product_family FROM stored_bookings
  WHERE batch_number IS NOT NULL AND booking_line_id IN (SELECT booking_line_id FROM mart)),
failed AS (SELECT DISTINCT batch_number FROM stated GROUP BY batch_number, booking_line_id HAVING count(*) > 1),
last AS (
  SELECT booking_line_id, max(batch_number) AS last_batch, arg_max(rep_key, batch_number) FILTER (rep_key IS NOT NULL) AS rep_key,
    arg_max(sale_amount_usd, batch_number) FILTER (sale_amount_usd IS NOT NULL) AS sale_amount_usd,
    arg_max(product_family, batch_number) FILTER (product_family IS NOT NULL) AS product_family
  FROM stated WHERE batch_number NOT IN (SELECT batch_number FROM failed) GROUP BY booking_line_id)
SELECT m.booking_line_id, {fq("CAST(m.transaction_ts AS DATE)")} AS fiscal_quarter, coalesce(l.rep_key, m.rep_key) AS rep_key,
  coalesce(l.sale_amount_usd, m.sale_amount_usd) AS sale_amount_usd,
  coalesce(l.product_family, m.product_family) AS product_family, l.last_batch
FROM mart m JOIN last l ON m.booking_line_id = l.booking_line_id"""
