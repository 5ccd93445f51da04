"""Mart tables on shared storage: full refresh, quarter-partition replacement,
append, conditional delete, and the audit trail of every load.

Plain Parquet folders have no transactions, so changes are ordered to be safe to
rerun: quarter partitions are replaced with Spark's dynamic partition overwrite,
which writes the new rows to a job staging folder and swaps only the partitions
present when the job commits; a full refresh writes its rows to a fresh folder and
then swaps that in by renaming. A run that stops early leaves either the old or the
new content, and the next access puts back a table that was stopped between two
renames. Replaced versions stay under ``_replaced`` until the storage's own
retention rules remove them; the library deletes no table.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.session import shared_dir

AUDIT_TABLE = "load_audit"
AUDIT_SCHEMA = T.StructType([
    T.StructField("job_name", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("rows_supplied", T.LongType()), T.StructField("target_rows", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
])


class Warehouse:
    """A folder of mart tables, one Parquet dataset per table."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._pending_audit: list[tuple] | None = None
        self.root = (root or f"{shared_dir(spark)}/warehouse").rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths ---------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _staging(self, table: str) -> str:
        return f"{self.root}/_staging/{table}-{uuid.uuid4().hex}"

    def exists(self, table: str) -> bool:
        self._finish_swap(table)
        return bool(self._fs.exists(self._path(self.path(table))))

    def _move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def _finish_swap(self, table: str) -> None:
        """Complete or undo a swap that was stopped between its renames."""
        leaving = f"{self.root}/_leaving/{table}"
        if self._fs.exists(self._path(leaving)):
            arrived = self._fs.exists(self._path(self.path(table)))
            self._move(leaving, f"{self.root}/_replaced/{table}-{uuid.uuid4().hex}" if arrived else self.path(table))

    def _swap_in(self, table: str, fresh: str) -> None:
        """Put a completely written folder in the table's place."""
        if self.exists(table):
            self._move(self.path(table), f"{self.root}/_leaving/{table}")
        self._move(fresh, self.path(table))
        self._finish_swap(table)

    # -- reads ---------------------------------------------------------------
    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows; an absent or emptied table reads as no rows of ``schema``."""
        if not self.exists(table):
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(table))
        return df.select(*schema.fieldNames()) if schema is not None else df

    # -- writes --------------------------------------------------------------
    def full_refresh(self, table: str, df: DataFrame) -> int:
        """Reload the table with ``df`` (an empty ``df`` leaves it empty). ``df`` may
        read the table; the old rows stay in place until all new ones are written."""
        observation, fresh = Observation(), self._staging(table)
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(fresh)
        self._swap_in(table, fresh)
        return int(observation.get["rows"])

    def replace_partitions(self, table: str, df: DataFrame, column: str, values: Iterable[str] = ()) -> int:
        """Replace the partitions ``column=value`` present in ``df``, and empty each
        listed value that has no new rows; all other partitions stay as they were.
        ``df`` may read the table: Spark swaps the partitions only when all are written."""
        values = sorted(set(values))
        observation = Observation()
        counts = [F.count(F.lit(1)).alias("rows")] + [
            F.count_if(F.col(column) == v).alias(f"v{i}") for i, v in enumerate(values)]
        (df.observe(observation, *counts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(self.path(table)))
        seen = observation.get
        empty = self.spark.createDataFrame([], df.drop(column).schema)
        for i, v in enumerate(values):
            if int(seen[f"v{i}"]) == 0:
                empty.write.mode("overwrite").parquet(f"{self.path(table)}/{column}={v}")
        return int(seen["rows"])

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows, aligned to an existing table's columns by name; columns the
        rows lack stay NULL. Rows with a column that the table lacks are refused."""
        if self.exists(table):
            current = self.spark.read.parquet(self.path(table)).schema
            unknown = sorted(set(df.columns) - set(current.fieldNames()))
            if unknown:
                raise ValueError(f"{table} has no columns {', '.join(unknown)}")
            df = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in current.fields])
        observation = Observation()
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(self.path(table))
        return int(observation.get["rows"])

    def delete_where(self, table: str, condition: Column, schema: T.StructType | None = None) -> int:
        """Rewrite the table without rows matching ``condition``; rows for which the
        condition is unknown (NULL) stay."""
        current = self.read(table, schema)
        return self.full_refresh(table, current.filter(~F.coalesce(condition, F.lit(False))))

    def row_count(self, table: str) -> int:
        if not self.exists(table):
            return 0
        return self.spark.read.parquet(self.path(table)).count()

    # -- audit ---------------------------------------------------------------
    def record_audit(self, job_name: str, target_table: str, rows_supplied: int | None, status: str,
                     start_time: dt.datetime, end_time: dt.datetime | None = None,
                     target_rows: int | None = None) -> None:
        """Append one audit row; the target's row count is counted unless known."""
        if target_rows is None:
            target_rows = self.row_count(target_table)
        row = (job_name, target_table, rows_supplied, target_rows, status, start_time, end_time or dt.datetime.now())
        if self._pending_audit is not None:
            self._pending_audit.append(row)
        else:
            self.append(AUDIT_TABLE, self.spark.createDataFrame([row], AUDIT_SCHEMA))

    @contextlib.contextmanager
    def audit_batch(self):
        """Collect the audit rows of a multi-step run and append them in one write
        when the run ends, whether it succeeds or fails."""
        if self._pending_audit is not None:
            yield self
            return
        self._pending_audit = []
        try:
            yield self
        finally:
            rows, self._pending_audit = self._pending_audit, None
            if rows:
                self.append(AUDIT_TABLE, self.spark.createDataFrame(rows, AUDIT_SCHEMA))

    def load(self, job_name: str, target_table: str, action, replaces_table: bool = False) -> int:
        """Run ``action`` (returning rows written) and record an audit row, with
        status 'Failed' and the target count found when it raises. When the action
        replaces the whole table, the rows written are its row count."""
        start = dt.datetime.now()
        try:
            rows = action()
        except Exception:
            self.record_audit(job_name, target_table, None, "Failed", start)
            raise
        self.record_audit(job_name, target_table, rows, "Success", start,
                          target_rows=rows if replaces_table else None)
        return rows

    def audit(self) -> DataFrame:
        return self.read(AUDIT_TABLE, AUDIT_SCHEMA)
