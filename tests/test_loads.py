"""Loads of single tables store what the job's plan gives, stop there, and leave an audit row."""

from __future__ import annotations

import pytest
from helpers import rows_of

from quartermart.plans import bookings, funds, hierarchy, installed, invoices, loads, partners, reports, reversals
from quartermart.sources.warehouse import Warehouse

#: Load, the plan that gives its rows, its table, and a table of a later step.
CASES = {
    "extract": (loads.bookings_extract, bookings.bookings_extract, "work_bookings_dataprep", "stg_bookings"),
    "fallback": (loads.bookings_partner_fallback, bookings.bookings_partner_fallback, "work_bookings",
                 "deal_desk_flags"),
    "compliance": (loads.bookings_compliance, bookings.bookings_compliance, "bookings_dataprep", "bookings"),
    "rejected": (loads.bookings_rejected, bookings.bookings_rejected, "bookings_rej", "bookings"),
    "accepted": (loads.bookings_accepted, bookings.bookings_accepted, "bookings", "bookings_tier"),
    "invoices": (loads.invoice_publish, invoices.invoice_publish, "invoice", "invoice_tier"),
    "reversals": (loads.debooking_matches, reversals.debooking_matches, "work_debooking", "bookings"),
    "scores": (loads.installed_base_scores, installed.installed_base_scores, "installedbase",
               "stg_installedbase_bookings"),
    "mismatches": (loads.installed_booking_mismatches, installed.installed_booking_mismatches,
                   "installedbase_bookings", "bookings_fiscal_qtr_so"),
    "report": (loads.product_booking_report, reports.product_booking_report, "product_booking_report",
               "full_discount_orders"),
    "hierarchy": (loads.sales_hierarchy, hierarchy.sales_hierarchy, "sales_hierarchy", "sr_goal"),
    "goals": (loads.sales_rep_goals, hierarchy.sales_rep_goals, "sr_goal", "sales_hierarchy"),
    "partners": (loads.partner_details_load, partners.partner_details_load, "partner", "partner_program"),
    "claims": (loads.fund_claims_load, funds.fund_claims_load, "partner_mdf", "partner_requests"),
}


@pytest.mark.parametrize("name", CASES)
def test_load_stores_its_table_and_stops(spark, tiny_dir, scratch_dir, name):
    load, plan, table, later = CASES[name]
    stored = load(spark, tiny_dir, warehouse_root=scratch_dir)
    expected = plan(spark, tiny_dir)
    assert stored.columns == expected.columns
    assert rows_of(stored) == rows_of(expected)
    w = Warehouse(spark, scratch_dir)
    assert w.row_count(table) == expected.count()
    assert not w.exists(later)
    assert w.audit().filter(f"target_table = '{table}' AND status = 'Success'").count() >= 1


def test_report_load_leaves_other_quarters(spark, tiny_dir, scratch_dir):
    first = rows_of(loads.product_report_with_counts(spark, tiny_dir, "2019Q1", warehouse_root=scratch_dir))
    for _ in range(2):
        loads.product_report_with_counts(spark, tiny_dir, "2019Q2", warehouse_root=scratch_dir)
    mart = Warehouse(spark, scratch_dir).read("product_booking_report")
    kept = mart.filter("fiscal_quarter = '2019Q1'").select(*reports.product_booking_report(spark, tiny_dir).columns)
    assert first and rows_of(kept) == first
    assert mart.filter("fiscal_quarter = '2019Q2'").count() == reports.product_booking_report(spark, tiny_dir).count()
