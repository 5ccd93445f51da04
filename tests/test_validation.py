"""Booking lines with failing rules, and the clean lines that are left."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from quartermart.plans import validation

DAY = dt.datetime(2018, 11, 5)


def _lines(spark, rows):
    """Lines from (id, order number, corporate flag)."""
    return spark.createDataFrame(
        [(i, order, flag, DAY, DAY, Decimal(9), Decimal(2), Decimal(7)) for i, order, flag in rows],
        "booking_line_id long, order_number string, corporate_flag string, transaction_ts timestamp_ntz, extract_ts timestamp_ntz, "
        "list_amount decimal(18,2), discount_amount decimal(18,2), sale_amount_usd decimal(18,2)")


@pytest.mark.parametrize("groups", [1, 7, validation.ID_GROUPS])
def test_clean_lines_hold_each_id_once(spark, monkeypatch, groups):
    monkeypatch.setattr(validation, "ID_GROUPS", groups)
    lines = _lines(spark, [(1, "A", "Y"), (2, "B", "N"), (2, "B", "N"), (2, "B", "N"),
                           (3, "C", None), (4, " ", "Y"), (4, "D", "Y"),  # one row of line 4 passes
                           (5, None, "Y"), (5, None, "Y"), (None, "E", "Y"), (None, "E", "Y")])
    clean = validation.clean_lines(lines, validation.failures(lines))
    assert clean.schema == validation.clean_lines(lines).schema
    assert rows_of(clean) == rows_of(validation.clean_lines(lines))
    assert sorted(r.order_number for r in clean.collect()) == ["A", "B", "D", "E"]
    empty = lines.limit(0)
    assert validation.clean_lines(empty, validation.failures(empty)).collect() == []


def test_lines_without_copies_are_not_moved(spark):
    lines = _lines(spark, [(i, "A", "Y") for i in range(400)]).repartition(4).localCheckpoint()
    read_in = lines.withColumn("read_in", F.spark_partition_id())
    clean = validation.clean_lines(read_in, validation.failures(lines)).withColumn("written_in", F.spark_partition_id())
    assert clean.count() == 400
    assert clean.filter("read_in <> written_in").count() == 0
