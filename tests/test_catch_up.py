"""Late bookings reload only the quarters they belong to; reversals see whole quarters."""

from __future__ import annotations

import os

from helpers import assert_same, duck, rows_of

from quartermart.functions import fiscal
from quartermart.plans import bookings, catch_up, discounts, installed, invoices, loads, refresh, reversals
from quartermart.sources.tables import Inputs
from quartermart.sources.warehouse import Warehouse


def _files(root, mart):
    return {folder: sorted(os.listdir(f"{root}/{mart}/{folder}")) for folder in os.listdir(f"{root}/{mart}")
            if folder.startswith("fiscal_quarter")}


def test_only_quarters_with_late_lines_are_reloaded(spark, small_dir, scratch_dir):
    w = Warehouse(spark, scratch_dir)
    refresh.run_reversals_and_discounts(spark, small_dir, w)
    before = _files(scratch_dir, "bookings")
    marked = rows_of(w.read("bookings").filter("debooked_flag = 'Y'").select("order_number", "debooked_quarter").distinct())
    found = catch_up.late_bookings_catch_up(spark, small_dir, warehouse_root=scratch_dir)
    assert_same(found, duck(small_dir), catch_up.LATE_BOOKINGS_CATCH_UP_SQL)
    late = {row.fiscal_quarter for row in found.collect()}
    after = _files(scratch_dir, "bookings")
    assert {q for q in after if after[q] != before.get(q)} == {f"fiscal_quarter={q}" for q in late}
    assert "fiscal_quarter=2019Q3" in before

    inputs = Inputs(spark, small_dir)
    inputs.booking_lines = catch_up.arrived_lines(inputs.booking_lines, catch_up.RUN_DAY)
    quarter = fiscal.FiscalQuarter.parse(max(late))
    expected = bookings.BookingsChain(inputs, reversals.month_one_as_of(quarter.next))
    columns = [c for c in bookings.PUBLISHED_COLUMNS if c != "debooked_flag"]
    for mart, plan, kept in (("bookings", expected.accepted, columns), ("bookings_tier", expected.tiers, bookings.TIER_COLUMNS)):
        stored = w.read(mart).filter(f"fiscal_quarter = '{quarter}'")
        assert rows_of(stored.select(*kept)) == rows_of(plan.select(*kept))
    assert marked
    assert rows_of(w.read("bookings").filter("debooked_flag = 'Y'").select("order_number", "debooked_quarter").distinct()) == marked

    marts = rows_of(w.read("bookings")), rows_of(w.read("bookings_tier"))
    catch_up.late_bookings_catch_up(spark, small_dir, warehouse_root=scratch_dir)
    assert (rows_of(w.read("bookings")), rows_of(w.read("bookings_tier"))) == marts


def test_reversals_reload_a_partly_loaded_quarter(spark, tiny_dir, scratch_dir):
    whole = rows_of(loads.apply_debookings(spark, tiny_dir))
    w = Warehouse(spark, scratch_dir)
    refresh.run_bookings(spark, tiny_dir, w, "2018-09-14")
    assert refresh.loaded_months(w, "2019Q2") == 1
    assert rows_of(loads.apply_debookings(spark, tiny_dir, warehouse_root=scratch_dir)) == whole
    assert refresh.loaded_months(w, "2019Q2") == 3


def test_discount_bands_do_not_depend_on_earlier_loads(spark, tiny_dir, scratch_dir):
    expected = rows_of(discounts.partner_discount_bands_job(spark, tiny_dir, refresh.REVERSAL_AS_OF))
    w = Warehouse(spark, scratch_dir)
    refresh.run_bookings(spark, tiny_dir, w, "2019-02-15")
    held = rows_of(w.read("bookings").filter("fiscal_quarter = '2019Q3'"))
    assert rows_of(refresh.run_reversals_and_discounts(spark, tiny_dir, w)) == expected
    assert rows_of(w.read("bookings").filter("fiscal_quarter = '2019Q3'")) == held


def test_month_end_reports_what_every_mart_holds(spark, tiny_dir, scratch_dir):
    as_of = refresh.REVERSAL_AS_OF
    found = {r.mart: (r.fiscal_quarter, r.row_count, r.amount)
             for r in refresh.monthly_close_run(spark, tiny_dir, warehouse_root=scratch_dir).collect()}
    plans = {"bookings": (bookings.bookings_accepted(spark, tiny_dir, as_of), "sale_amount_usd"),
             "bookings_tier": (bookings.bookings_tier(spark, tiny_dir, as_of), "sale_amount_usd"),
             "invoice": (invoices.invoice_publish(spark, tiny_dir, as_of), "billed_amount_usd"),
             "invoice_tier": (invoices.invoice_tier(spark, tiny_dir, as_of), "billed_amount_usd"),
             "discount_bands": (discounts.partner_discount_bands_job(spark, tiny_dir, as_of), "sale_amount")}
    for mart, (rows, amount) in plans.items():
        assert found[mart] == ("2019Q3", rows.count(), rows.agg({amount: "sum"}).first()[0] or 0)
    flagged = loads.apply_debookings(spark, tiny_dir).filter("debooked_flag = 'Y'").count()
    assert found["debooked"][:2] == ("2019Q2", flagged)
    assert found["installed_mismatches"] == (
        "2019Q3", installed.installed_booking_mismatches(spark, tiny_dir, "2019Q3").count(), None)
    audit = Warehouse(spark, scratch_dir).audit()
    assert audit.filter("status <> 'Success'").isEmpty()

    again = refresh.monthly_close_run(spark, tiny_dir, warehouse_root=scratch_dir).collect()
    assert {r.mart: (r.fiscal_quarter, r.row_count, r.amount) for r in again} == found
    closed = refresh.monthly_close_run(spark, tiny_dir, "2018-11-15", warehouse_root=scratch_dir).collect()
    assert {r.mart for r in closed} == set(found) - {"discount_bands", "debooked"}
