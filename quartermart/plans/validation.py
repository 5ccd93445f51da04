"""Validation of raw booking lines before any load reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.sources.tables import Inputs

#: Days after the transaction beyond which an arriving line counts as late.
LATE_AFTER_DAYS = 30
#: Reasons that are reported but keep no line out: later reloads need these lines.
PASSING_REASONS = ["late_row", "repeated_row"]
#: Line ids fall into so many groups at most, which bounds the table of groups with repeated ids.
ID_GROUPS = 1 << 20
REASON_COLUMNS = ["booking_line_id", "reason", "row_count"]


def row_rules() -> list[tuple[str, F.Column]]:
    """(reason, failing condition) of the rules checked on each row alone."""
    return [
        ("missing_order", F.col("order_number").isNull() | (F.trim(F.col("order_number")) == "")),
        ("missing_transaction_date", F.col("transaction_ts").isNull()),
        ("amount_mismatch", F.col("list_amount").isNotNull() & F.col("discount_amount").isNotNull()
         & F.col("sale_amount_usd").isNotNull()
         & ((F.col("list_amount") - F.col("discount_amount")) != F.col("sale_amount_usd"))),
        ("bad_flag", ~F.coalesce(F.col("corporate_flag").isin("Y", "N"), F.lit(False))),
        ("late_row", F.col("extract_ts") > F.col("transaction_ts") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")),
    ]


def failures(lines: DataFrame) -> DataFrame:
    """One row per (line id, failed rule) with the number of rows failing it; a line
    id carried by several rows fails 'repeated_row'."""
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in row_rules()]),
                       lambda r: r.isNotNull())
    per_row = (lines.select("booking_line_id", F.explode(reasons).alias("reason"))
               .groupBy("booking_line_id", "reason").agg(F.count(F.lit(1)).alias("row_count")))
    repeated = (lines.groupBy("booking_line_id").agg(F.count(F.lit(1)).alias("row_count"))
                .filter(F.col("row_count") > 1).select("booking_line_id", F.lit("repeated_row").alias("reason"),
                                                       "row_count"))
    return per_row.unionByName(repeated).select(*REASON_COLUMNS)


def blocked_counts(quarantine: DataFrame) -> DataFrame:
    """Per reason that keeps lines out, the number of line ids failing it."""
    return (quarantine.filter(~F.col("reason").isin(PASSING_REASONS))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("line_ids")))


def clean_lines(lines: DataFrame, quarantine: DataFrame | None = None) -> DataFrame:
    """Lines that no rule keeps out, each line id once (copies collapse).

    Given the ``quarantine`` of the same lines, only groups of ids with a repeated one are
    brought together; all other lines stay where they were read."""
    passing = lines
    for name, cond in row_rules():
        if name not in PASSING_REASONS:
            passing = passing.filter(~F.coalesce(cond, F.lit(False)))
    if quarantine is None:
        return passing.dropDuplicates(["booking_line_id"])
    group = F.pmod(F.xxhash64("booking_line_id"), F.lit(ID_GROUPS)).alias("_group")
    repeated = F.broadcast(quarantine.filter(F.col("reason") == "repeated_row").select(group).distinct())
    grouped = passing.select("*", group)
    # Aggregated as one value, a row takes less room than column by column.
    row = F.any_value(F.struct(*lines.columns)).alias("_row")
    once = grouped.join(repeated, "_group", "left_semi").groupBy("booking_line_id").agg(row).select("_row.*")
    return grouped.join(repeated, "_group", "left_anti").select(*lines.columns).unionByName(once)


def booking_lines_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures(Inputs(spark, data_dir).booking_lines)


# Reference SQL (DuckDB).
BOOKING_LINES_VALIDATION_SQL = """
WITH reasons AS (
  SELECT booking_line_id, 'missing_order' AS reason FROM booking_lines
    WHERE order_number IS NULL OR trim(order_number) = ''
  UNION ALL SELECT booking_line_id, 'missing_transaction_date' FROM booking_lines WHERE transaction_ts IS NULL
  UNION ALL SELECT booking_line_id, 'amount_mismatch' FROM booking_lines
    WHERE list_amount - discount_amount <> sale_amount_usd
  UNION ALL SELECT booking_line_id, 'bad_flag' FROM booking_lines
    WHERE corporate_flag IS NULL OR corporate_flag NOT IN ('Y', 'N')
  UNION ALL SELECT booking_line_id, 'late_row' FROM booking_lines
    WHERE extract_ts > transaction_ts + INTERVAL 30 DAY)
SELECT booking_line_id, reason, count(*) AS row_count FROM reasons GROUP BY ALL
UNION ALL
SELECT booking_line_id, 'repeated_row', count(*) FROM booking_lines GROUP BY booking_line_id HAVING count(*) > 1"""
CLEAN_BOOKING_LINES_SQL = """
SELECT DISTINCT ON (booking_line_id) * FROM booking_lines
WHERE trim(order_number) <> '' AND transaction_ts IS NOT NULL AND corporate_flag IN ('Y', 'N')
  AND NOT coalesce(list_amount - discount_amount <> sale_amount_usd, false)"""
