"""Partner versions, corrections, reconciliation, reversals in parts and customer summaries
on small rows and over several loads."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from helpers import duck, rows_of
from pyspark.sql import functions as F

from quartermart.plans import customers, partner_history, reversals, stored_bookings
from quartermart.plans.validation import clean_lines
from quartermart.sources.tables import Inputs
from quartermart.sources.warehouse import Warehouse


def test_sheets_one_by_one_give_the_same_history(spark, tiny_dir, scratch_dir):
    sheets = Inputs(spark, tiny_dir).partner_sheets
    days = [row[0] for row in sheets.select("sheet_ts").distinct().sort("sheet_ts").collect()]
    at_once = rows_of(partner_history.load_sheets(Warehouse(spark, f"{scratch_dir}/at_once"), sheets))
    w = Warehouse(spark, f"{scratch_dir}/one_by_one")
    for some in (days[:1], days[1:2], days[2:4], days[1:2], days[4:]):
        loaded = partner_history.load_sheets(w, sheets.filter(F.col("sheet_ts").isin(some)))
    assert rows_of(loaded) == at_once
    assert rows_of(partner_history.load_sheets(w, sheets)) == at_once
    earlier = sheets.limit(1).withColumn("sheet_ts", F.lit("2001-01-01 00:00:00").cast("timestamp_ntz"))
    with pytest.raises(ValueError, match="older"):
        partner_history.load_sheets(w, earlier)


def test_partner_versions_follow_changes(spark):
    days = [dt.datetime(2019, month, 1) for month in range(1, 7)]
    rows = [(days[0], 1, "Acme", "DE", "Gold", None, None), (days[1], 1, "ACME", "DE", "Gold", None, None),
            (days[2], 1, "Acme", "DE", "Silver", None, None), (days[2], 1, "Acme", "DE", "Silver", None, None),
            (days[4], 1, "Acme", "DE", "Gold", None, None), (days[5], 2, "Bolt", None, None, None, None)]
    sheets = spark.createDataFrame(rows, "sheet_ts timestamp_ntz, partner_id long, partner_name string, country string, "
                                         "partner_level string, business_right_status string, primary_cdm string")
    found = partner_history.versions(sheets).select("partner_id", "partner_level", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, found), key=lambda r: r[2]) == [
        (1, "Gold", days[0], days[2]), (1, "Silver", days[2], days[4]), (1, "Gold", days[4], None), (2, None, days[5], None)]


@pytest.fixture()
def mart(spark, scratch_dir):
    """Four lines in two quarters."""
    w = Warehouse(spark, scratch_dir)
    rows = [(i, "2019Q1" if i < 3 else "2019Q2", 10, Decimal(i), "Disk") for i in range(1, 5)]
    lines = spark.createDataFrame(rows, "booking_line_id long, fiscal_quarter string, rep_key long, "
                                        "sale_amount_usd decimal(18,2), product_family string")
    w.replace_partitions(stored_bookings.MART, lines, "fiscal_quarter")
    return w


def test_corrections_apply_in_order_and_leave_other_quarters(spark, mart):
    corrections = spark.createDataFrame([
        (1, 1, 11, None, None), (1, 1, 11, None, None), (2, 1, None, Decimal(5), None), (3, 1, 12, None, "Tape"),
        (4, 1, 13, None, None), (4, 2, 1, None, None), (4, 2, 2, None, None), (5, 99, 1, None, None), (5, 99, 2, None, None),
        (5, 2, None, None, "Tape"),
    ], "batch_number long, booking_line_id long, rep_key long, sale_amount_usd decimal(18,2), product_family string")
    folder = f"{mart.path(stored_bookings.MART)}/fiscal_quarter=2019Q2"
    untouched = sorted(os.listdir(folder))
    expected = [(1, "2019Q1", 12, Decimal("5.00"), "Tape", 3), (2, "2019Q1", 10, Decimal("2.00"), "Tape", 5)]
    for _ in range(2):
        merged = stored_bookings.merge_corrections(mart, corrections)
        assert sorted(map(tuple, merged.collect())) == expected
        assert mart.read(stored_bookings.MART).count() == 4
    assert sorted(os.listdir(folder)) == untouched
    assert [tuple(r) for r in mart.read("failed_corrections").collect()] == [(4, 2, 2)]
    before = rows_of(mart.read(stored_bookings.MART))
    assert stored_bookings.merge_corrections(mart, corrections.limit(0)).collect() == []
    assert rows_of(mart.read(stored_bookings.MART)) == before


def test_reconciliation_names_changed_lost_and_doubled_rows(spark, tiny_dir):
    due = clean_lines(Inputs(spark, tiny_dir).booking_lines).select("booking_line_id", *stored_bookings.COMPARED)
    quarters = stored_bookings.compare_quarters(due, due)
    assert quarters.filter(~F.col("agrees")).isEmpty()
    assert stored_bookings.find_differences(due, due, quarters).isEmpty()

    ids = [row[0] for row in due.select("booking_line_id").sort("booking_line_id").limit(5).collect()]
    moved = F.when(F.col("booking_line_id") == ids[3], F.lit("2019-08-02 00:00:00").cast("timestamp_ntz"))
    stored = (due.filter(F.col("booking_line_id") != ids[0]).unionByName(due.filter(F.col("booking_line_id") == ids[1]))
              .withColumn("quantity", F.when(F.col("booking_line_id") == ids[2], -1).otherwise(F.col("quantity")))
              .withColumn("transaction_ts", F.coalesce(moved, "transaction_ts")))
    stored = stored.unionByName(due.filter(F.col("booking_line_id") == ids[4]).withColumn("booking_line_id", F.lit(-7).cast("long")))
    # A second copy under another quarter, while the line's own quarter holds it as well.
    stored = stored.unionByName(due.filter(F.col("booking_line_id") == ids[4]).withColumn(
        "transaction_ts", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")))
    found = stored_bookings.find_differences(due, stored, stored_bookings.compare_quarters(due, stored))
    assert {r.booking_line_id: (r.difference, r.stored_rows) for r in found.collect()} == {
        ids[0]: ("lost", 0), ids[1]: ("doubled", 2), ids[2]: ("changed", 1), ids[3]: ("changed", 1), -7: ("extra", 1),
        ids[4]: ("changed", 2)}


def test_orders_taken_back_in_parts(spark):
    day = [dt.datetime(2018, 7, 1) + dt.timedelta(days=40 * i) for i in range(6)]
    lines = [("a", day[0], 100), ("a", day[1], -40), ("a", day[2], -30), ("a", day[2], -30), ("a", day[3], 5), ("a", day[4], -5),
             ("b", day[0], 10), ("b", day[1], -9), ("c", day[0], 7), ("c", day[0], -7), ("d", day[0], -3), ("d", day[5], 3)]
    rows = [(i, order, ts, Decimal(amount), "Y") for i, (order, ts, amount) in enumerate(lines)]
    rows += [rows[0], (90, "b", day[1], Decimal(-1), "N"), (91, "a", day[5], Decimal(0), "Y")]
    table = spark.createDataFrame(rows, "booking_line_id long, order_number string, transaction_ts timestamp_ntz, "
                                        "sale_amount_usd decimal(18,2), corporate_flag string")
    found = {(r.order_number, r.opened_date, r.reversed_date): (r.highest_balance, r.negative_lines, r.negative_days,
                                                                r.opened_quarter, r.reversed_quarter)
             for r in reversals.balances_back_to_zero(table).collect()}
    assert found == {
        ("a", day[0].date(), day[2].date()): (100, 3, 2, "2019Q1", "2019Q2"),
        ("a", day[3].date(), day[4].date()): (5, 1, 1, "2019Q2", "2019Q3"),
        ("d", day[0].date(), day[5].date()): (0, 1, 1, "2019Q1", "2019Q3")}


def test_customers_of_any_range_are_close(spark, small_dir, scratch_dir):
    exact = {row[:3]: row[3] for row in duck(small_dir).execute(customers.CUSTOMERS_ANY_PERIOD_SQL).fetchall()}
    found = {(r.sales_geo, r.first_quarter, r.last_quarter): r.estimate
             for r in customers.customers_any_period(spark, small_dir, warehouse_root=scratch_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - number) <= 0.05 * number for key, number in exact.items())
    folder = f"{scratch_dir}/{customers.SUMMARY_TABLE}/fiscal_quarter=2019Q1"
    untouched = os.listdir(folder)
    w = Warehouse(spark, scratch_dir)
    customers.store_summaries(w, Inputs(spark, small_dir).booking_lines, ["2019Q2"])
    assert os.listdir(folder) == untouched
    again = customers.customers_per_range(w.read(customers.SUMMARY_TABLE)).collect()
    assert {(r.sales_geo, r.first_quarter, r.last_quarter): r.estimate for r in again} == found
