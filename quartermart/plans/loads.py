"""Loads of single tables: each runs its job as far as the named table, writes every
table on the way with an audit row, and returns the rows it stored.

Tables go to the warehouse folder ``warehouse_root``, by default a new one under the
shared folder of the session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from quartermart.plans import calendar, funds, hierarchy, installed, partners, refresh, reversals
from quartermart.plans.bookings import DEFAULT_AS_OF, DEFAULT_VISIBLE
from quartermart.plans.calendar import DEFAULT_RUN_DATE
from quartermart.plans.reports import DEFAULT_QUARTER
from quartermart.session import new_run_dir
from quartermart.sources.tables import Inputs
from quartermart.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_run_dir(spark, "warehouse"))


def _run_to(last: str, steps: Callable[..., Iterator[tuple[str, DataFrame]]], spark: SparkSession, data_dir: str,
            root: str | None, *parameters) -> DataFrame:
    """The stored rows of step ``last``; later steps do not run."""
    warehouse = _warehouse(spark, root)
    with warehouse.audit_batch():
        return next(rows for name, rows in steps(spark, data_dir, warehouse, *parameters) if name == last)


def _reload(spark: SparkSession, root: str | None, job: str, table: str, rows: DataFrame) -> DataFrame:
    """Empty ``table``, fill it with ``rows`` and return what it holds."""
    return refresh.reload_table(_warehouse(spark, root), job, table, rows)


# Bookings.
def bookings_extract(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                     warehouse_root: str | None = None) -> DataFrame:
    """Corporate bookings of the closed window, one row per line."""
    return _run_to("extract", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def bookings_distributor_match(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                               warehouse_root: str | None = None) -> DataFrame:
    """Extracted bookings with the partner found for the distributor."""
    return _run_to("distributor_match", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def bookings_reseller_match(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                            warehouse_root: str | None = None) -> DataFrame:
    """The work table: bookings with the partners of both sides."""
    return _run_to("reseller_match", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def booking_neighbor_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                          warehouse_root: str | None = None) -> DataFrame:
    """Days on which a partner booked for a customer, with those 1 to 7 days away."""
    return _run_to("neighbor_days", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def booking_day_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                      warehouse_root: str | None = None) -> DataFrame:
    """A flag per distance to a neighbouring booking day."""
    return _run_to("day_flags", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def bookings_partner_fallback(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                              warehouse_root: str | None = None) -> DataFrame:
    """The work table, updated: direct bookings credited to the sold-to partner."""
    return _run_to("partner_fallback", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def deal_desk_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                    warehouse_root: str | None = None) -> DataFrame:
    """Quotes that need a deal-desk review, with the reason."""
    return _run_to("deal_desk", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def bookings_compliance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                        warehouse_root: str | None = None) -> DataFrame:
    """Bookings with tier flags, address score and selling territory."""
    return _run_to("compliance", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def bookings_rejected(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                      warehouse_root: str | None = None) -> DataFrame:
    """Bookings that no partner could be found for."""
    return _run_to("rejected", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def bookings_accepted(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                      warehouse_root: str | None = None) -> DataFrame:
    """The window's quarter of the bookings mart, replaced."""
    return _run_to("accepted", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


def bookings_tier(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                  warehouse_root: str | None = None) -> DataFrame:
    """The window's quarter of the partner credit mart, replaced."""
    return _run_to("tiers", refresh.booking_steps, spark, data_dir, warehouse_root, as_of, visible)


# Invoices.
def invoice_extract(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                    warehouse_root: str | None = None) -> DataFrame:
    """Invoice lines of the closed window."""
    return _run_to("extract", refresh.invoice_steps, spark, data_dir, warehouse_root, as_of, visible)


def invoice_distributor_match(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                              warehouse_root: str | None = None) -> DataFrame:
    """Extracted invoices with the partner found for the distributor."""
    return _run_to("distributor_match", refresh.invoice_steps, spark, data_dir, warehouse_root, as_of, visible)


def invoice_reseller_match(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                           warehouse_root: str | None = None) -> DataFrame:
    """The work table: invoices with the partners of both sides."""
    return _run_to("reseller_match", refresh.invoice_steps, spark, data_dir, warehouse_root, as_of, visible)


def invoice_partner_fallback(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                             warehouse_root: str | None = None) -> DataFrame:
    """The work table, updated: direct invoices credited to the sold-to partner."""
    return _run_to("partner_fallback", refresh.invoice_steps, spark, data_dir, warehouse_root, as_of, visible)


def invoice_publish(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                    warehouse_root: str | None = None) -> DataFrame:
    """The window's quarter of the invoice mart, replaced."""
    return _run_to("published", refresh.invoice_steps, spark, data_dir, warehouse_root, as_of, visible)


def invoice_tier(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                 warehouse_root: str | None = None) -> DataFrame:
    """The window's quarter of the invoice credit mart, replaced."""
    return _run_to("tiers", refresh.invoice_steps, spark, data_dir, warehouse_root, as_of, visible)


# Reversals and discounts.
def debooking_positions(spark: SparkSession, data_dir: str, quarter: str = reversals.DEFAULT_QUARTER,
                        warehouse_root: str | None = None) -> DataFrame:
    """Net amount of each order before and after the quarter's start."""
    return _run_to("positions", refresh.reversal_steps, spark, data_dir, warehouse_root, quarter)


def debooking_matches(spark: SparkSession, data_dir: str, quarter: str = reversals.DEFAULT_QUARTER,
                      warehouse_root: str | None = None) -> DataFrame:
    """Orders booked in the previous quarter and reversed in this one."""
    return _run_to("matches", refresh.reversal_steps, spark, data_dir, warehouse_root, quarter)


def apply_debookings(spark: SparkSession, data_dir: str, quarter: str = reversals.DEFAULT_QUARTER,
                     warehouse_root: str | None = None) -> DataFrame:
    """The previous quarter of the bookings mart, rewritten with its reversal flags."""
    mart = _run_to("debooked", refresh.reversal_steps, spark, data_dir, warehouse_root, quarter)
    return mart.select(*reversals.FLAGGED_COLUMNS)


def _discounts_to(last: str, spark: SparkSession, data_dir: str, root: str | None, as_of, visible) -> DataFrame:
    warehouse = _warehouse(spark, root)
    with warehouse.audit_batch():
        tiers = refresh.run_bookings(spark, data_dir, warehouse, as_of, visible)["tiers"]
        steps = refresh.discount_steps(warehouse, tiers, Inputs(spark, data_dir).partner_master)
        return next(rows for name, rows in steps if name == last)


def partner_product_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                            warehouse_root: str | None = None) -> DataFrame:
    """Amounts per credited partner and product family."""
    return _discounts_to("summary", spark, data_dir, warehouse_root, as_of, visible)


def partner_discount_bands(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, visible=DEFAULT_VISIBLE,
                           warehouse_root: str | None = None) -> DataFrame:
    """The summary with its discount percent and bands."""
    return _discounts_to("bands", spark, data_dir, warehouse_root, as_of, visible)


# Installed base.
def installed_base_extract(spark: SparkSession, data_dir: str, quarter: str = installed.DEFAULT_QUARTER,
                           warehouse_root: str | None = None) -> DataFrame:
    """Systems installed since the quarter's start, with the account that bought them."""
    return _run_to("extract", refresh.installed_steps, spark, data_dir, warehouse_root, quarter)


def installed_base_scores(spark: SparkSession, data_dir: str, quarter: str = installed.DEFAULT_QUARTER,
                          warehouse_root: str | None = None) -> DataFrame:
    """The install quarters present, replaced in the installed-base mart with name scores."""
    return _run_to("scores", refresh.installed_steps, spark, data_dir, warehouse_root, quarter)


def installed_booking_scores(spark: SparkSession, data_dir: str, quarter: str = installed.DEFAULT_QUARTER,
                             warehouse_root: str | None = None) -> DataFrame:
    """Installed systems scored against the accounts of their order."""
    return _run_to("booking_scores", refresh.installed_steps, spark, data_dir, warehouse_root, quarter)


def installed_booking_mismatches(spark: SparkSession, data_dir: str, quarter: str = installed.DEFAULT_QUARTER,
                                 warehouse_root: str | None = None) -> DataFrame:
    """Installed systems whose names do not fit the accounts of their order."""
    return _run_to("mismatches", refresh.installed_steps, spark, data_dir, warehouse_root, quarter)


def installed_mismatch_review_list(spark: SparkSession, data_dir: str, quarter: str = installed.DEFAULT_QUARTER,
                                   warehouse_root: str | None = None) -> DataFrame:
    """Numbered work list of systems held by someone other than the buyer, with their reps."""
    warehouse = _warehouse(spark, warehouse_root)
    with warehouse.audit_batch():
        return refresh.replace_review_list(spark, data_dir, warehouse, quarter)


def order_account_lookup(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Accounts of each order."""
    return _reload(spark, warehouse_root, "installed_base_run", "install_booking_lkup",
                   installed.order_account_lookup(spark, data_dir))


def quarter_order_bridge(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Orders of each fiscal quarter."""
    return _reload(spark, warehouse_root, "installed_base_run", "bookings_fiscal_qtr_so",
                   installed.quarter_order_bridge(spark, data_dir))


# Reports.
def product_booking_report(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER,
                           warehouse_root: str | None = None) -> DataFrame:
    """The quarter of the product report, replaced."""
    return _run_to("report", refresh.report_steps, spark, data_dir, warehouse_root, quarter)


def product_report_with_counts(spark: SparkSession, data_dir: str, quarter: str = DEFAULT_QUARTER,
                               warehouse_root: str | None = None) -> DataFrame:
    """The quarter of the product report, replaced, with its full-discount order counts."""
    return _run_to("report_with_counts", refresh.report_steps, spark, data_dir, warehouse_root, quarter)


def internal_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    warehouse_root: str | None = None) -> DataFrame:
    """The window's quarter of the mart of demo and evaluation orders, replaced."""
    return refresh.replace_internal_orders(spark, data_dir, _warehouse(spark, warehouse_root), as_of)


def price_approvals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    warehouse_root: str | None = None) -> DataFrame:
    """The window's quarter of the price-approval mart, replaced."""
    return refresh.replace_price_approvals(spark, data_dir, _warehouse(spark, warehouse_root), as_of)


# Sales organisation.
def sales_hierarchy(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Every rep's place in the sales hierarchy."""
    return _reload(spark, warehouse_root, "sales_organisation", "sales_hierarchy",
                   hierarchy.sales_hierarchy(spark, data_dir))


def sales_rep_goals(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Bookings and goals per rep; the quarters present are replaced in the goal mart."""
    return refresh.replace_rep_goals(spark, data_dir, _warehouse(spark, warehouse_root))


# Partners and funds.
def partner_details_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                         warehouse_root: str | None = None) -> DataFrame:
    """The partners appended to the partner table: those it did not hold yet."""
    warehouse = _warehouse(spark, warehouse_root)
    with warehouse.audit_batch():
        return refresh.append_partners(spark, data_dir, warehouse, run_date)


def partner_program_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                         warehouse_root: str | None = None) -> DataFrame:
    """Programme enrolments of the partners."""
    return _reload(spark, warehouse_root, "partner_loads", "partner_program",
                   partners.partner_program_load(spark, data_dir, run_date))


def partner_purchasing_channel_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                                    warehouse_root: str | None = None) -> DataFrame:
    """Purchasing channels of the partners."""
    return _reload(spark, warehouse_root, "partner_loads", "partner_purchasing_channel",
                   partners.partner_purchasing_channel_load(spark, data_dir, run_date))


def partner_selling_territory_load(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                                   warehouse_root: str | None = None) -> DataFrame:
    """Countries that each partner may sell to."""
    return _reload(spark, warehouse_root, "partner_loads", "partner_selling_territory",
                   partners.partner_selling_territory_load(spark, data_dir, run_date))


def fund_claims_load(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Marketing fund payments of the partners."""
    return _reload(spark, warehouse_root, "partner_loads", "partner_mdf", funds.fund_claims_load(spark, data_dir))


def fund_requests_load(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Marketing fund requests of the partners."""
    return _reload(spark, warehouse_root, "partner_loads", "partner_requests",
                   funds.fund_requests_load(spark, data_dir))


# Validation and calendar.
def booking_lines_validation(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The quarantine of failing booking lines; the passing ones go to the clean table."""
    warehouse = _warehouse(spark, warehouse_root)
    with warehouse.audit_batch():
        return refresh.run_validation(spark, data_dir, warehouse)["quarantine"]


def clean_booking_lines_load(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The clean table: booking lines that pass every rule, once each."""
    warehouse = _warehouse(spark, warehouse_root)
    with warehouse.audit_batch():
        return refresh.run_validation(spark, data_dir, warehouse)["clean"]


def fiscal_calendar_days(spark: SparkSession, data_dir: str, first_day=None, last_day=None,
                         warehouse_root: str | None = None) -> DataFrame:
    """The day calendar with its month and quarter keys."""
    return _reload(spark, warehouse_root, "fiscal_calendar", "fiscal_calendar",
                   calendar.fiscal_calendar_days(spark, data_dir, first_day, last_day))
