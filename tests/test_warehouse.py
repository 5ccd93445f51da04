"""Mart maintenance: partition replacement, full refresh, conditional delete,
append alignment and the audit trail; reruns leave the same tables."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quartermart.sources.warehouse import Warehouse

SCHEMA = "line bigint, fiscal_quarter string, amount decimal(18,2)"


def _rows(df):
    return sorted((r.line, r.fiscal_quarter, r.amount) for r in df.collect())


def test_replace_keeps_other_quarters_and_clears_empty(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    base = spark.createDataFrame([(1, "2019Q1", Decimal("1.00")), (2, "2019Q2", Decimal("2.00")),
                                  (3, "2019Q3", Decimal("3.00"))], SCHEMA)
    w.replace_partitions("mart", base, "fiscal_quarter")
    other_files = sorted(p.name for p in (Path(scratch_dir) / "mart" / "fiscal_quarter=2019Q1").iterdir())
    new = spark.createDataFrame([(2, "2019Q2", Decimal("4.00"))], SCHEMA)
    for _ in range(2):
        w.replace_partitions("mart", new, "fiscal_quarter", ["2019Q2"])
    after = _rows(w.read("mart", base.schema))
    assert after == [(1, "2019Q1", Decimal("1.00")), (2, "2019Q2", Decimal("4.00")), (3, "2019Q3", Decimal("3.00"))]
    again = sorted(p.name for p in (Path(scratch_dir) / "mart" / "fiscal_quarter=2019Q1").iterdir())
    assert again == other_files
    w.replace_partitions("mart", spark.createDataFrame([], SCHEMA), "fiscal_quarter", ["2019Q3"])
    assert _rows(w.read("mart", base.schema)) == [(1, "2019Q1", Decimal("1.00")), (2, "2019Q2", Decimal("4.00"))]


def test_full_refresh_from_itself_and_delete_keeps_unknown(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    df = spark.createDataFrame([(1, 5, 3), (2, None, 3), (3, 1, 3), (3, 1, 3)], "id int, cost int, amount int")
    assert w.full_refresh("t", df) == 4
    w.full_refresh("t", w.read("t", df.schema).withColumn("cost", F.col("cost") + 0))
    w.delete_where("t", F.col("cost") > F.col("amount"), df.schema)
    assert sorted(tuple(r) for r in w.read("t", df.schema).collect()) == [(2, None, 3), (3, 1, 3), (3, 1, 3)]
    assert w.full_refresh("t", spark.createDataFrame([], df.schema)) == 0
    assert w.read("t", df.schema).count() == 0


def test_append_aligns_by_name_and_audit(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    w.append("p", spark.createDataFrame([(1, "a", "x")], "id bigint, name string, extra string"))
    w.append("p", spark.createDataFrame([("b", 2)], "name string, id bigint"))
    assert sorted(tuple(r) for r in w.read("p").select("id", "name", "extra").collect()) == [
        (1, "a", "x"), (2, "b", None)]
    w.load("job", "p", lambda: 2)
    audit = w.audit().collect()
    assert [(r.job_name, r.target_table, r.rows_supplied, r.target_rows, r.status) for r in audit] == [
        ("job", "p", 2, 2, "Success")]
    assert audit[0].start_time <= audit[0].end_time


def test_delete_without_declared_schema(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    w.replace_partitions("report", spark.createDataFrame([(1, "2019Q1"), (2, "2019Q2"), (3, "2019Q2")],
                                                         "id int, fiscal_quarter string"), "fiscal_quarter")
    with w.audit_batch():
        w.load("job", "report", lambda: w.delete_where("report", F.col("fiscal_quarter") == "2019Q2"))
    assert [r.id for r in w.read("report").collect()] == [1]
    assert [r.target_rows for r in w.audit().collect()] == [1]


def test_failed_load_is_audited(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    w.full_refresh("t", spark.createDataFrame([(1,), (2,)], "id int"))

    def broken():
        raise RuntimeError("source unavailable")

    with pytest.raises(RuntimeError):
        w.load("job", "t", broken)
    row = w.audit().collect()[0]
    assert (row.status, row.rows_supplied, row.target_rows) == ("Failed", None, 2)


def test_failed_refresh_leaves_the_old_rows(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    w.full_refresh("t", spark.range(5).select(F.col("id").cast("string").alias("id")))
    broken = spark.range(5).select(F.assert_true(F.col("id") < 3, F.lit("bad row")).cast("string").alias("id"))
    with pytest.raises(Exception, match="bad row"):
        w.full_refresh("t", broken)
    assert w.read("t").count() == 5


def test_swap_stopped_between_renames_is_undone(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    w.full_refresh("t", spark.range(5))
    (Path(scratch_dir) / "_leaving").mkdir(exist_ok=True)
    (Path(scratch_dir) / "t").rename(Path(scratch_dir) / "_leaving" / "t")
    assert w.read("t").count() == 5


def test_append_refuses_unknown_columns(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    w.append("t", spark.range(2))
    with pytest.raises(ValueError, match="extra"):
        w.append("t", spark.range(2).withColumn("extra", F.lit(1)))
    assert w.read("t").count() == 2
