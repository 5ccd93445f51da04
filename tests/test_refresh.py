"""Refresh jobs: reruns and restarts leave the tables of one clean run."""

from __future__ import annotations

import os

from helpers import rows_of

from quartermart.plans import bookings, refresh
from quartermart.sources.tables import Inputs
from quartermart.sources.warehouse import Warehouse


def test_bookings_refresh_rerun_is_idempotent(spark, tiny_dir, scratch_dir):
    first = rows_of(refresh.bookings_quarter_refresh(spark, tiny_dir, warehouse_root=scratch_dir))
    w = Warehouse(spark, scratch_dir)
    accepted = rows_of(w.read("bookings"))
    second = rows_of(refresh.bookings_quarter_refresh(spark, tiny_dir, warehouse_root=scratch_dir))
    assert first == second
    assert rows_of(w.read("bookings")) == accepted
    expected = rows_of(bookings.bookings_tier(spark, tiny_dir))
    assert first == expected


def test_restart_after_partial_run(spark, tiny_dir, scratch_dir):
    # A stopped run that only got as far as the extract and distributor match.
    w = Warehouse(spark, scratch_dir)
    chain = bookings.BookingsChain(Inputs(spark, tiny_dir))
    w.full_refresh("work_bookings_dataprep", chain.extract)
    w.full_refresh("stg_bookings", chain.distributor_match)
    tiers = rows_of(refresh.bookings_quarter_refresh(spark, tiny_dir, warehouse_root=scratch_dir))
    assert tiers == rows_of(chain.tiers)


def test_other_quarters_untouched_and_empty_window(spark, tiny_dir, scratch_dir):
    refresh.bookings_quarter_refresh(spark, tiny_dir, warehouse_root=scratch_dir)
    refresh.bookings_quarter_refresh(spark, tiny_dir, as_of="2018-08-15", warehouse_root=scratch_dir)
    w = Warehouse(spark, scratch_dir)
    quarters = {r.fiscal_quarter for r in w.read("bookings").select("fiscal_quarter").distinct().collect()}
    assert quarters == {"2019Q1", "2019Q2"}
    # A window before any data empties only its own quarter.
    refresh.bookings_quarter_refresh(spark, tiny_dir, as_of="2010-08-15", warehouse_root=scratch_dir)
    quarters = {r.fiscal_quarter for r in w.read("bookings").select("fiscal_quarter").distinct().collect()}
    assert quarters == {"2019Q1", "2019Q2"}


def test_gate_closed_writes_nothing(spark, tiny_dir, scratch_dir):
    out = refresh.reversal_and_discount_run(spark, tiny_dir, as_of="2018-11-15", warehouse_root=scratch_dir)
    assert out.count() == 0
    assert not Warehouse(spark, scratch_dir).exists("bookings")


def test_load_audit_records_counts(spark, tiny_dir, scratch_dir):
    row = refresh.load_audit(spark, tiny_dir, warehouse_root=scratch_dir).collect()
    assert len(row) == 1
    supplied = Inputs(spark, tiny_dir).partner_master.count()
    assert (row[0].rows_supplied, row[0].target_rows, row[0].status) == (supplied, supplied, "Success")


def test_publishing_runs_are_rerunnable(spark, tiny_dir, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    for _ in range(2):
        refresh.run_reports(spark, tiny_dir, w)
        refresh.run_sales_organisation(spark, tiny_dir, w)
        refresh.run_partner_loads(spark, tiny_dir, w)
        refresh.run_validation(spark, tiny_dir, w)
    from quartermart.plans import hierarchy, reports
    report = reports.product_report_with_counts(spark, tiny_dir)
    assert rows_of(w.read("product_booking_report", report.schema)) == rows_of(report)
    assert rows_of(w.read("sales_hierarchy")) == rows_of(hierarchy.sales_hierarchy(spark, tiny_dir))
    partner_rows = Inputs(spark, tiny_dir).partner_master
    null_ids = partner_rows.filter("partner_id IS NULL").count()
    # The second load appends only the rows without a partner id again.
    assert w.read("partner").count() == partner_rows.count() + null_ids
    clean = w.read("booking_lines_clean")
    assert clean.count() == clean.select("booking_line_id").distinct().count()
    assert w.audit().filter("status = 'Success'").count() > 20


def test_csv_export_is_one_file_and_reruns_overwrite(spark, tiny_dir, scratch_dir):
    first = rows_of(refresh.mart_csv_export(spark, tiny_dir, single_file=True, export_root=scratch_dir))
    second = rows_of(refresh.mart_csv_export(spark, tiny_dir, single_file=True, export_root=scratch_dir))
    assert first == second
    files = [f for f in os.listdir(f"{scratch_dir}/partner_discount_bands") if f.endswith(".csv")]
    assert len(files) == 1


def test_quarter_replace_twice_equals_once(spark, tiny_dir, scratch_dir):
    once = rows_of(refresh.quarter_partition_replace(spark, tiny_dir, warehouse_root=scratch_dir))
    other = sorted(os.listdir(f"{scratch_dir}/quarter_mart/fiscal_quarter=2019Q1"))
    twice = rows_of(refresh.quarter_partition_replace(spark, tiny_dir, warehouse_root=scratch_dir))
    assert once == twice
    empty = rows_of(refresh.quarter_partition_replace(spark, tiny_dir, quarter="2030Q1",
                                                      warehouse_root=f"{scratch_dir}/c"))
    assert len(empty) == len(once)
    assert sorted(os.listdir(f"{scratch_dir}/quarter_mart/fiscal_quarter=2019Q1")) == other


def test_reversals_build_a_missing_previous_quarter(spark, tiny_dir, scratch_dir):
    w = Warehouse(spark, f"{scratch_dir}/partly_filled")
    refresh.run_bookings(spark, tiny_dir, w, "2018-12-14")
    assert refresh.run_reversals_and_discounts(spark, tiny_dir, w).count() > 0
    flagged = w.read("bookings").filter("debooked_flag = 'Y'")
    assert flagged.filter("debooked_quarter is null").isEmpty()
