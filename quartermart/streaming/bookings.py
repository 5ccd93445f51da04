"""Structured Streaming jobs over booking and invoice lines arriving as files.

Each job reads the raw Parquet files as a stream, keeps its state in the
checkpoint folder (so a restart resumes from the last committed micro-batch,
neither re-counting nor losing rows) and writes every micro-batch's changed rows
into a versioned table: ``<table>/batch=<id>``. Writing a batch folder with
overwrite makes a replayed batch idempotent; the current result is the newest
version of each key. After a run the newest versions are folded into one folder,
so that readers never go through the batches of earlier runs again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.functions import fiscal
from quartermart.functions.text import normalize_name
from quartermart.operators.bands import date_band_pairs, distance_flags
from quartermart.operators.lookups import top_row_per_key
from quartermart.session import new_run_dir
from quartermart.sources.schemas import SCHEMAS
from quartermart.plans.sql_text import fq

#: Files read per micro-batch: bounds the rows any one key brings into a batch
#: while keeping the number of batches small when many files have arrived.
FILES_PER_BATCH = 64

#: State store that keeps large keyed state on local disk of each executor, with
#: changelog checkpoints in the shared checkpoint folder.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, data_dir: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of one raw table, ``files_per_batch`` files per
    micro-batch: either the folder ``<data_dir>/<table>.parquet`` or the files
    ``<data_dir>/<table>*.parquet`` as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
    folder = f"{data_dir.rstrip('/')}/{table}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(data_dir)


def versioned_sink(path: str):
    """foreachBatch writer of a micro-batch's changed rows to ``path/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the folders ``path/batch=<id>`` that were written to their end, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(found.getPath().getParent().getName().split("=")[1]) for found in fs.globStatus(folder) or [])


def _unfolded(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """The batch up to which versions are folded (none or one), and the finished batches after it."""
    folded = _finished_batches(spark, f"{path}_folded")[-1:]
    return folded, [batch for batch in _finished_batches(spark, path) if [batch] > folded]


def latest_versions(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Newest version of every key of a versioned table; no rows before its first batch.

    Reads the last fold and the batches after it, however many came before."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    folded, newer = _unfolded(spark, path)
    parts = [spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/batch={batch}" for batch in batches])
             for base, batches in ((f"{path}_folded", folded), (path, newer)) if batches]
    versions = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], full)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = top_row_per_key(versions, keys, [F.col("batch")], ["batch", *values], descending=True)
    return latest.select(*schema.fieldNames())


def fold_versions(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Store the newest version of every key in one folder and return these rows.

    Call it between runs of the stream. The batch folders stay, so whoever reads them
    is not disturbed. A fold that was cut off is not read; its repetition adds the same
    rows once more, of which readers take one."""
    _, newer = _unfolded(spark, path)
    if newer:
        latest_versions(spark, path, schema, keys).write.mode("append").parquet(f"{path}_folded/batch={newer[-1]}")
    return latest_versions(spark, path, schema, keys)


def run_until_drained(query) -> None:
    """Block until an available-now query has processed every file present at start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, sink_path: str, checkpoint: str, mode: str = "update"):
    return (df.writeStream.outputMode(mode).foreachBatch(versioned_sink(sink_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _prepare(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


DEDUP_SCHEMA = T.StructType([T.StructField("booking_line_id", T.LongType()), T.StructField("copies", T.LongType()),
                             T.StructField("first_extract_ts", T.TimestampNTZType()),
                             T.StructField("last_extract_ts", T.TimestampNTZType())])


def start_dedup(spark: SparkSession, data_dir: str, root: str):
    """Two streams over booking lines: the clean table (each line id delivered once,
    exactly-once file sink) and the per-id copy statistics."""
    _prepare(spark)
    lines = stream_table(spark, data_dir, "booking_lines")
    clean = (lines.dropDuplicates(["booking_line_id"]).writeStream.format("parquet")
             .option("path", f"{root}/clean_booking_lines").option("checkpointLocation", f"{root}/_ckpt/clean")
             .trigger(availableNow=True).start())
    stats = lines.groupBy("booking_line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("extract_ts").alias("first_extract_ts"),
        F.max("extract_ts").alias("last_extract_ts"))
    return [clean, _start(stats, f"{root}/line_copies", f"{root}/_ckpt/copies")]


def bookings_stream_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream")
    for q in start_dedup(spark, data_dir, root):
        run_until_drained(q)
    return fold_versions(spark, f"{root}/line_copies", DEDUP_SCHEMA, ["booking_line_id"])


PARTNER_TOTALS_SCHEMA = T.StructType([
    T.StructField("fiscal_quarter", T.StringType()), T.StructField("distributor_company_id", T.LongType()),
    T.StructField("lines", T.LongType()), T.StructField("sale_amount_usd", T.DecimalType(28, 2))])


def start_partner_totals(spark: SparkSession, data_dir: str, root: str):
    """Running booked totals per transaction quarter and distributor company. No
    watermark: late lines still count, and the state is bounded by quarters times
    companies, not by rows."""
    _prepare(spark)
    lines = stream_table(spark, data_dir, "booking_lines")
    totals = (lines.groupBy(fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias("fiscal_quarter"),
                            "distributor_company_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("sale_amount_usd").cast("decimal(28,2)").alias("sale_amount_usd")))
    return _start(totals, f"{root}/partner_totals", f"{root}/_ckpt/partner_totals")


def bookings_stream_partner_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream")
    run_until_drained(start_partner_totals(spark, data_dir, root))
    return fold_versions(spark, f"{root}/partner_totals", PARTNER_TOTALS_SCHEMA,
                         ["fiscal_quarter", "distributor_company_id"])


INVOICE_TOTALS_SCHEMA = T.StructType([
    T.StructField("fiscal_quarter", T.StringType()), T.StructField("source_name", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("billed_amount_usd", T.DecimalType(28, 2)),
    T.StructField("invoiced_quantity", T.LongType())])


def start_invoice_totals(spark: SparkSession, data_dir: str, root: str):
    _prepare(spark)
    lines = stream_table(spark, data_dir, "invoice_lines")
    totals = (lines.groupBy(fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias("fiscal_quarter"), "source_name")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("billed_amount_usd").cast("decimal(28,2)").alias("billed_amount_usd"),
                   F.sum("invoiced_quantity").cast("bigint").alias("invoiced_quantity")))
    return _start(totals, f"{root}/invoice_totals", f"{root}/_ckpt/invoice_totals")


def invoice_stream_quarter_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream")
    run_until_drained(start_invoice_totals(spark, data_dir, root))
    return fold_versions(spark, f"{root}/invoice_totals", INVOICE_TOTALS_SCHEMA, ["fiscal_quarter", "source_name"])


NEIGHBOR_KEYS = ["distributor_company_id", "end_customer_norm"]


def start_booked_days(spark: SparkSession, data_dir: str, root: str):
    """Every (distributor company, end customer, booked day) once, as soon as it is seen.

    The state is keyed by all three, so one busy customer is spread over all tasks,
    and it is bounded by the calendar rather than by the number of rows."""
    _prepare(spark)
    days = (stream_table(spark, data_dir, "booking_lines")
            .select("distributor_company_id", normalize_name(F.col("end_customer_name")).alias("end_customer_norm"),
                    F.to_date("booked_ts").alias("booked_date")).dropna().dropDuplicates())
    return (days.writeStream.format("parquet").option("path", f"{root}/booked_days")
            .option("checkpointLocation", f"{root}/_ckpt/booked_days").trigger(availableNow=True).start())


def neighbor_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flags of all booked days so far that have another 1 to 7 days away. They follow
    from the distinct days, in whatever order these arrived."""
    days = spark.read.parquet(f"{root}/booked_days")
    return distance_flags(date_band_pairs(days, NEIGHBOR_KEYS, "booked_date"), NEIGHBOR_KEYS, "booked_date")


def booking_neighbor_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream")
    run_until_drained(start_booked_days(spark, data_dir, root))
    return neighbor_flags(spark, root)


# Reference SQL (DuckDB) of the final results once every row has arrived.
BOOKINGS_STREAM_DEDUP_SQL = """
SELECT booking_line_id, count(*) AS copies, min(extract_ts) AS first_extract_ts, max(extract_ts) AS last_extract_ts
FROM booking_lines GROUP BY booking_line_id"""
BOOKINGS_STREAM_PARTNER_TOTALS_SQL = f"""
SELECT {fq("CAST(transaction_ts AS DATE)")} AS fiscal_quarter, distributor_company_id, count(*) AS lines,
  sum(sale_amount_usd) AS sale_amount_usd
FROM booking_lines GROUP BY ALL"""
INVOICE_STREAM_QUARTER_TOTALS_SQL = f"""
SELECT {fq("CAST(transaction_ts AS DATE)")} AS fiscal_quarter, source_name, count(*) AS lines,
  sum(billed_amount_usd) AS billed_amount_usd, CAST(sum(invoiced_quantity) AS BIGINT) AS invoiced_quantity
FROM invoice_lines GROUP BY ALL"""
BOOKING_NEIGHBOR_STREAM_SQL = """
WITH tri AS (
  SELECT DISTINCT distributor_company_id, NULLIF(upper(trim(end_customer_name)), '') AS end_customer_norm,
    CAST(booked_ts AS DATE) AS booked_date
  FROM booking_lines
  WHERE distributor_company_id IS NOT NULL AND NULLIF(upper(trim(end_customer_name)), '') IS NOT NULL
    AND booked_ts IS NOT NULL),
nb AS (
  SELECT a.distributor_company_id, a.end_customer_norm, a.booked_date,
    abs(date_diff('day', a.booked_date, b.booked_date)) AS dist
  FROM tri a JOIN tri b ON a.distributor_company_id = b.distributor_company_id
    AND a.end_customer_norm = b.end_customer_norm
    AND abs(date_diff('day', a.booked_date, b.booked_date)) BETWEEN 1 AND 7)
SELECT distributor_company_id, end_customer_norm, booked_date,
  """ + ", ".join(f"CASE WHEN bool_or(dist = {d}) THEN 'Y' ELSE 'N' END AS day_{d}_flag" for d in range(1, 8)) + """
FROM nb GROUP BY ALL"""
