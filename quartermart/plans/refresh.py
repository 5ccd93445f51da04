"""Scheduled refresh jobs: each runs a chain of steps, persists every step into
the warehouse, reads the persisted table back as the next step's input (which
cuts the lineage, so a lost executor recomputes one step, not the chain) and
records one audit row per table written.

Every job can be rerun, also after a stop at any point: each step overwrites its
own table (or its quarter), so a rerun leaves the same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quartermart.functions import fiscal
from quartermart.plans import (bookings, discounts, funds, hierarchy, installed, invoices, partners, reports,
                               reversals, validation)
from quartermart.plans.calendar import DEFAULT_RUN_DATE, month_gate
from quartermart.session import new_run_dir
from quartermart.sources.files import read_csv, write_csv
from quartermart.sources.tables import Inputs
from quartermart.plans.sql_text import fq
from quartermart.sources.warehouse import Warehouse

QUARTER = "fiscal_quarter"
#: Column of the bookings marts: how many months of the quarter its last load covered.
LOADED_MONTHS = "loaded_months"


def reload_table(w: Warehouse, job: str, table: str, df: DataFrame) -> DataFrame:
    """Full refresh of ``table`` with ``df`` (audited), read back for the next step."""
    w.load(job, table, lambda: w.full_refresh(table, df), replaces_table=True)
    return w.read(table, df.schema)


def number_rows(w: Warehouse, rows: DataFrame, order: list[str], column: str) -> DataFrame:
    """Number all rows 1, 2, 3 and so on in ascending order, NULLs last, without bringing
    them into one task: rows are dealt to tasks by range and sorted there, and each range
    is numbered on from the rows of the ranges before it."""
    keys = [F.col(c).asc_nulls_last() for c in order]
    # The id holds the range in its upper bits and the row's place in the range below them.
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    w.full_refresh("rows_in_ranges", dealt)
    stored = w.read("rows_in_ranges", dealt.schema)
    row_range, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    # One row per task of the sort, so the window over them is small.
    starts = (stored.groupBy(row_range.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_start", F.sum("_rows").over(W.orderBy("_range")) - F.col("_rows")).select("_range", "_start"))
    return (stored.join(F.broadcast(starts), row_range == F.col("_range"))
            .select((F.col("_start") + place + 1).alias(column), *rows.columns))


def stage_quarters(w: Warehouse, job: str, table: str, df: DataFrame, quarters, column: str = QUARTER) -> DataFrame:
    """Replace the given quarters (and any present) of ``table`` with ``df`` (audited)."""
    w.load(job, table, lambda: w.replace_partitions(table, df, column, quarters))
    return w.read(table, df.schema)


def booking_steps(spark: SparkSession, data_dir: str, warehouse: Warehouse, as_of=bookings.DEFAULT_AS_OF,
                  visible=bookings.DEFAULT_VISIBLE) -> Iterator[tuple[str, DataFrame]]:
    """Raw booking lines to the accepted, rejected and tier marts for one as-of date.

    Yields each step's name and stored rows once its table is written, so a caller
    that stops after a step leaves the later tables alone."""
    inputs = Inputs(spark, data_dir)
    window = fiscal.ClosedWindow.for_as_of(fiscal.as_date(as_of))
    quarter = window.quarter.label
    master = inputs.partner_master
    job = "bookings_quarter_refresh"
    w = warehouse
    extracted = reload_table(w, job, "work_bookings_dataprep", bookings.extract(inputs.booking_lines, window, visible))
    yield "extract", extracted
    matched = reload_table(w, job, "stg_bookings", bookings.distributor_match(extracted, master))
    yield "distributor_match", matched
    work = reload_table(w, job, "work_bookings", bookings.reseller_match(matched, master))
    yield "reseller_match", work
    neighbors = reload_table(w, job, "bookings_day_flag_temp", bookings.neighbor_days(work))
    yield "neighbor_days", neighbors
    yield "day_flags", reload_table(w, job, "day_flag_bookings", bookings.day_flags(neighbors))
    work = reload_table(w, job, "work_bookings", bookings.partner_fallback(work))
    yield "partner_fallback", work
    deal_desk = reload_table(w, job, "deal_desk_flags", bookings.deal_desk_flags(work))
    yield "deal_desk", deal_desk
    compliant = reload_table(w, job, "bookings_dataprep", bookings.compliance(
        work, master, lambda scores: reload_table(w, job, "address_scores", scores)))
    yield "compliance", compliant
    published = bookings.enrich_published(compliant, deal_desk)
    yield "rejected", reload_table(w, job, "bookings_rej", published.filter(bookings.rejected_condition()))
    months = F.lit(len(window.months)).alias(LOADED_MONTHS)
    # The reversal run fills the reversal quarter later.
    accepted = stage_quarters(w, job, "bookings", published.filter(bookings.accepted_condition())
                              .select("*", F.lit(None).cast("string").alias("debooked_quarter"), months), [quarter])
    accepted = accepted.filter(F.col(QUARTER) == quarter).select(*bookings.PUBLISHED_COLUMNS)
    yield "accepted", accepted
    tiers = stage_quarters(w, job, "bookings_tier", bookings.tiers(accepted).select("*", months), [quarter])
    yield "tiers", tiers.filter(F.col(QUARTER) == quarter).select(*bookings.TIER_COLUMNS)


def run_bookings(spark: SparkSession, data_dir: str, warehouse: Warehouse, as_of=bookings.DEFAULT_AS_OF,
                 visible=bookings.DEFAULT_VISIBLE) -> dict[str, DataFrame]:
    """All booking steps; the stored rows by step name."""
    return dict(booking_steps(spark, data_dir, warehouse, as_of, visible))


def bookings_quarter_refresh(spark: SparkSession, data_dir: str, as_of=bookings.DEFAULT_AS_OF,
                             visible=bookings.DEFAULT_VISIBLE, warehouse_root: str | None = None) -> DataFrame:
    """The tier mart's rows for the window's quarter after a full bookings run."""
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    with w.audit_batch():
        return run_bookings(spark, data_dir, w, as_of, visible)["tiers"]


def invoice_steps(spark: SparkSession, data_dir: str, warehouse: Warehouse, as_of=invoices.DEFAULT_AS_OF,
                  visible=invoices.DEFAULT_VISIBLE) -> Iterator[tuple[str, DataFrame]]:
    """Raw invoice lines to the invoice and tier marts, step by step."""
    inputs = Inputs(spark, data_dir)
    window = fiscal.ClosedWindow.for_as_of(fiscal.as_date(as_of))
    quarter = window.quarter.label
    master = inputs.partner_master
    job = "invoice_quarter_refresh"
    w = warehouse
    extracted = reload_table(w, job, "work_invoice_dataprep", invoices.extract(inputs.invoice_lines, window, visible))
    yield "extract", extracted
    matched = reload_table(w, job, "stg_invoice", invoices.distributor_match(extracted, master))
    yield "distributor_match", matched
    work = reload_table(w, job, "work_invoice", invoices.reseller_match(matched, master))
    yield "reseller_match", work
    work = reload_table(w, job, "work_invoice", invoices.partner_fallback(work))
    yield "partner_fallback", work
    published = stage_quarters(w, job, "invoice", invoices.publish(work), [quarter]).filter(F.col(QUARTER) == quarter)
    yield "published", published
    tiers = stage_quarters(w, job, "invoice_tier", invoices.tiers(published), [quarter])
    yield "tiers", tiers.filter(F.col(QUARTER) == quarter).select(*invoices.TIER_COLUMNS)


def run_invoices(spark: SparkSession, data_dir: str, warehouse: Warehouse, as_of=invoices.DEFAULT_AS_OF,
                 visible=invoices.DEFAULT_VISIBLE) -> DataFrame:
    return dict(invoice_steps(spark, data_dir, warehouse, as_of, visible))["tiers"]


def invoice_quarter_refresh(spark: SparkSession, data_dir: str, as_of=invoices.DEFAULT_AS_OF,
                            visible=invoices.DEFAULT_VISIBLE, warehouse_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    with w.audit_batch():
        return run_invoices(spark, data_dir, w, as_of, visible)


def installed_steps(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                    quarter: str = installed.DEFAULT_QUARTER) -> Iterator[tuple[str, DataFrame]]:
    """Installed systems to the installed-base mart and its mismatches with bookings, step by step."""
    inputs = Inputs(spark, data_dir)
    q = fiscal.FiscalQuarter.parse(quarter)
    job = "installed_base_run"
    w = warehouse
    extracted = reload_table(w, job, "stg_installedbase",
                       installed.extract(inputs.installed_systems, inputs.booking_lines, q))
    yield "extract", extracted

    def stored(scores: DataFrame) -> DataFrame:
        return reload_table(w, job, "name_scores", scores)

    # Every install quarter present in the new rows is replaced, so reruns never
    # duplicate rows of other quarters.
    scored = stage_quarters(w, job, "installedbase", installed.add_scores(extracted, stored), [], column="install_quarter")
    current = scored.filter(F.col("install_date") >= F.lit(q.start))
    yield "scores", current
    lookup = reload_table(w, job, "install_booking_lkup", installed.order_accounts(inputs.booking_lines))
    yield "order_accounts", lookup
    rescored = reload_table(w, job, "stg_installedbase_bookings", installed.rescore_by_order(current, lookup, stored))
    yield "booking_scores", rescored
    yield "mismatches", reload_table(w, job, "installedbase_bookings", installed.mismatches(rescored))
    orders = installed.quarter_orders(inputs.booking_lines)
    yield "quarter_orders", reload_table(w, job, "bookings_fiscal_qtr_so", orders)


def replace_review_list(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                        quarter: str = installed.DEFAULT_QUARTER) -> DataFrame:
    """The mismatched systems with the reps who booked them, numbered and stored in order."""
    steps = dict(installed_steps(spark, data_dir, warehouse, quarter))
    rows = installed.review_rows(steps["mismatches"], steps["order_accounts"], Inputs(spark, data_dir).rep_history)
    numbered = number_rows(warehouse, rows, installed.REVIEW_ORDER, "list_position")
    return reload_table(warehouse, "installed_base_run", "installed_review_list", numbered.sort("list_position"))


def run_installed_base(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                       quarter: str = installed.DEFAULT_QUARTER) -> DataFrame:
    return dict(installed_steps(spark, data_dir, warehouse, quarter))["mismatches"]


def installed_base_run(spark: SparkSession, data_dir: str, quarter: str = installed.DEFAULT_QUARTER,
                       warehouse_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    with w.audit_batch():
        return run_installed_base(spark, data_dir, w, quarter)


REVERSAL_AS_OF = dt.date(2018, 12, 14)


def loaded_months(warehouse: Warehouse, quarter: str) -> int:
    """Months of a quarter that both bookings marts hold; 0 where one has no row of it."""
    months = []
    for mart in ("bookings", "bookings_tier"):
        rows = warehouse.read(mart) if warehouse.exists(mart) else None
        if rows is None or LOADED_MONTHS not in rows.columns:
            return 0
        months.append(rows.filter(F.col(QUARTER) == quarter).agg(F.min(LOADED_MONTHS)).first()[0] or 0)
    return min(months)


def reversal_steps(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                   quarter: str = reversals.DEFAULT_QUARTER) -> Iterator[tuple[str, DataFrame]]:
    """Orders reversed in month 1 of ``quarter``, flagged on the previous quarter of the
    bookings mart, which is loaded first unless the mart holds all of it; step by step."""
    q = fiscal.FiscalQuarter.parse(quarter)
    previous = q.previous.label
    job = "reversal_and_discount_run"
    w = warehouse
    positions = reload_table(w, job, "stg_debooking_pos", reversals.positions(Inputs(spark, data_dir).booking_lines, q))
    yield "positions", positions
    found = reload_table(w, job, "work_debooking", reversals.matches(positions, q))
    yield "matches", found
    if loaded_months(w, previous) < 3:
        run_bookings(spark, data_dir, w, reversals.month_one_as_of(q))
    # Flags start afresh, so a line whose match has gone is no longer debooked.
    accepted = (w.read("bookings").filter(F.col(QUARTER) == previous).select(*bookings.PUBLISHED_COLUMNS)
                .select("*", F.lit(3).alias(LOADED_MONTHS)).withColumn("debooked_flag", F.lit("N")))
    flagged = reversals.apply_matches(accepted, found)
    # The quarter's new rows come from the same mart, so they are staged before
    # the quarter is swapped.
    debooked = reload_table(w, job, "bookings_debooked",
                            flagged.select(*bookings.PUBLISHED_COLUMNS, "debooked_quarter", LOADED_MONTHS))
    mart = stage_quarters(w, job, "bookings", debooked, [previous])
    yield "debooked", mart.filter(F.col(QUARTER) == previous)


def discount_steps(warehouse: Warehouse, tier_rows: DataFrame, master: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Partner credit rows to the discount bands of each partner and product family, step by step."""
    job = "reversal_and_discount_run"
    summary = reload_table(warehouse, job, "stg_partner_product", discounts.partner_product_summary(tier_rows, master))
    yield "summary", summary
    yield "bands", reload_table(warehouse, job, "partner_product", discounts.partner_discount_bands(summary))


def gate_is_open(spark: SparkSession, as_of: dt.date) -> bool:
    """Whether the reversal and discount loads may run on a day."""
    return month_gate(spark.range(1).select(F.lit(as_of).alias("as_of"))).select("gate_open").first()[0]


def run_reversals_and_discounts(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                                as_of=REVERSAL_AS_OF, quarter: str | None = None) -> DataFrame:
    """Behind the month-two gate: reversal positions and matches, debooked flags on the
    quarter before ``quarter`` of the bookings mart, then the discount bands of the
    as-of date's closed window. A closed gate writes nothing and returns no rows."""
    as_of = fiscal.as_date(as_of)
    if not gate_is_open(spark, as_of):
        return discounts.partner_discount_bands_job(spark, data_dir).limit(0)
    for _ in reversal_steps(spark, data_dir, warehouse, quarter or fiscal.FiscalQuarter.of_day(as_of).label):
        pass
    window = fiscal.ClosedWindow.for_as_of(as_of)
    held = loaded_months(warehouse, window.quarter.label)
    inputs = Inputs(spark, data_dir)
    if held > len(window.months):  # a later load has filled the quarter further; it stays as it is
        tier_rows = bookings.BookingsChain(inputs, as_of).tiers
    elif held == len(window.months):
        tier_rows = warehouse.read("bookings_tier").filter(F.col(QUARTER) == window.quarter.label)
    else:
        tier_rows = run_bookings(spark, data_dir, warehouse, as_of)["tiers"]
    return dict(discount_steps(warehouse, tier_rows, inputs.partner_master))["bands"]


def reversal_and_discount_run(spark: SparkSession, data_dir: str, as_of=REVERSAL_AS_OF, quarter: str | None = None,
                              warehouse_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    with w.audit_batch():
        return run_reversals_and_discounts(spark, data_dir, w, as_of, quarter)


MART_TOTALS = "mart string, fiscal_quarter string, row_count long, amount decimal(28,2)"


def run_month_end(spark: SparkSession, data_dir: str, warehouse: Warehouse, as_of=REVERSAL_AS_OF) -> DataFrame:
    """Every load of a month end in the order of their inputs, and what each mart then
    holds: rows and their amount (NULL for systems, which have none).

    A load that fails stops the run, so none starts on missing inputs. Each load replaces
    its own tables or quarters, so the run can be started again after a stop at any point.
    """
    as_of, w = fiscal.as_date(as_of), warehouse
    quarter = fiscal.ClosedWindow.for_as_of(as_of).quarter
    steps = dict(booking_steps(spark, data_dir, w, as_of))
    billed = dict(invoice_steps(spark, data_dir, w, as_of))
    held = [("bookings", quarter, steps["accepted"], "sale_amount_usd"), ("bookings_tier", quarter, steps["tiers"], "sale_amount_usd"),
            ("invoice", quarter, billed["published"], "billed_amount_usd"), ("invoice_tier", quarter, billed["tiers"], "billed_amount_usd"),
            ("installed_mismatches", quarter, run_installed_base(spark, data_dir, w, quarter.label), None)]
    bands = run_reversals_and_discounts(spark, data_dir, w, as_of)
    if gate_is_open(spark, as_of):
        flagged = w.read("bookings").filter((F.col(QUARTER) == quarter.previous.label) & (F.col("debooked_flag") == "Y"))
        held += [("discount_bands", quarter, bands, "sale_amount"), ("debooked", quarter.previous, flagged, "sale_amount_usd")]
    totals = spark.createDataFrame([], MART_TOTALS)
    for mart, of_quarter, rows, amount in held:
        total = F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)
        totals = totals.unionByName(rows.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(28,2)").alias("amount"))
                                    .select(F.lit(mart).alias("mart"), F.lit(of_quarter.label).alias(QUARTER), "row_count", "amount"))
    return reload_table(w, "monthly_close_run", "month_end_totals", totals)


def monthly_close_run(spark: SparkSession, data_dir: str, as_of=REVERSAL_AS_OF,
                      warehouse_root: str | None = None) -> DataFrame:
    """The whole month-end load of an as-of date, reported mart by mart."""
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    with w.audit_batch():
        return run_month_end(spark, data_dir, w, as_of)


def quarter_partition_replace(spark: SparkSession, data_dir: str, quarter: str = "2019Q2",
                              warehouse_root: str | None = None) -> DataFrame:
    """A mart of (line, quarter, amount) partitioned by quarter, with one quarter
    replaced by its rows at double amount. The mart is built from the booking
    lines when absent; the new rows are computed from the lines too, so applying
    the replacement again gives the same mart, and no other quarter's files are
    touched."""
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    lines = Inputs(spark, data_dir).booking_lines
    mart = lines.select("booking_line_id", fiscal.fiscal_quarter(F.to_date("transaction_ts")).alias(QUARTER),
                        "sale_amount_usd")
    if not w.exists("quarter_mart"):
        w.replace_partitions("quarter_mart", mart, QUARTER)
    new_rows = (mart.filter(F.col(QUARTER) == quarter)
                .withColumn("sale_amount_usd", (F.col("sale_amount_usd") * 2).cast("decimal(18,2)")))
    w.load("quarter_partition_replace", "quarter_mart",
           lambda: w.replace_partitions("quarter_mart", new_rows, QUARTER, [quarter]))
    return w.read("quarter_mart", mart.schema)


def report_quarter_delete(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """A (line, cost, amount) mart rewritten without rows whose cost exceeds the
    amount; rows with an unknown comparison stay."""
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    mart = Inputs(spark, data_dir).booking_lines.select("booking_line_id", "standard_cost", "sale_amount_usd")
    w.full_refresh("report_mart", mart)
    w.delete_where("report_mart", F.col("standard_cost") > F.col("sale_amount_usd"), mart.schema)
    return w.read("report_mart", mart.schema)


def load_audit(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
               warehouse_root: str | None = None) -> DataFrame:
    """The audit row of loading the partner sheet into an empty partner table."""
    w = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    sheet = Inputs(spark, data_dir).partner_master
    existing = w.read("partner", None) if w.exists("partner") else None
    rows = partners.new_partners(sheet, existing, run_date)
    start = dt.datetime.now()
    try:
        supplied = sheet.count()
        w.append("partner", rows)
        w.record_audit("partner_details_load", "partner", supplied, "Success", start)
    except Exception:
        w.record_audit("partner_details_load", "partner", None, "Failed", start)
        raise
    return w.audit().filter(F.col("job_name") == "partner_details_load")


def mart_csv_export(spark: SparkSession, data_dir: str, as_of=bookings.DEFAULT_AS_OF, single_file: bool = False,
                    export_root: str | None = None) -> DataFrame:
    """The partner discount band mart exported as CSV with a header, read back typed."""
    bands = discounts.partner_discount_bands_job(spark, data_dir, as_of)
    folder = (export_root or new_run_dir(spark, "export")) + "/partner_discount_bands"
    write_csv(bands, folder, single_file=single_file)
    return read_csv(spark, folder, bands.schema)


# Reference SQL (DuckDB).
QUARTER_PARTITION_REPLACE_SQL = f"""
WITH t AS (SELECT booking_line_id, {fq("CAST(transaction_ts AS DATE)")} AS fiscal_quarter, sale_amount_usd
           FROM booking_lines)
SELECT booking_line_id, fiscal_quarter, sale_amount_usd FROM t WHERE fiscal_quarter <> '2019Q2'
UNION ALL
SELECT booking_line_id, fiscal_quarter, CAST(sale_amount_usd * 2 AS DECIMAL(18,2)) FROM t WHERE fiscal_quarter = '2019Q2'"""
REPORT_QUARTER_DELETE_SQL = """
SELECT booking_line_id, standard_cost, sale_amount_usd FROM booking_lines
WHERE NOT coalesce(standard_cost > sale_amount_usd, false)"""


def report_steps(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                 quarter: str = reports.DEFAULT_QUARTER) -> Iterator[tuple[str, DataFrame]]:
    """The product report's quarter replaced, then replaced again with its counts of
    full-discount orders filled in; step by step."""
    inputs = Inputs(spark, data_dir)
    q = fiscal.FiscalQuarter.parse(quarter)
    w, job = warehouse, "quarterly_reports"
    report = stage_quarters(w, job, "product_booking_report",
                             reports.product_report(inputs.booking_lines, inputs.partner_master, q), [quarter])
    report = report.filter(F.col(QUARTER) == quarter)
    yield "report", report
    counts = reload_table(w, job, "full_discount_orders",
                    reports.full_discount_counts(inputs.booking_lines, inputs.partner_master, q))
    filled = reload_table(w, job, "product_report_filled", reports.report_with_counts(report, counts))
    yield "report_with_counts", stage_quarters(w, job, "product_booking_report", filled, [quarter]).filter(
        F.col(QUARTER) == quarter)


def replace_internal_orders(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                            as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """The window quarter of the internal-order mart, replaced."""
    quarter = fiscal.ClosedWindow.for_as_of(fiscal.as_date(as_of)).quarter.label
    return stage_quarters(warehouse, "quarterly_reports", "internal_orders",
                           reports.internal_orders(spark, data_dir, as_of), [quarter],
                           column="transaction_quarter").filter(F.col("transaction_quarter") == quarter)


def replace_price_approvals(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                            as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """The window quarter of the price-approval mart, replaced."""
    quarter = fiscal.ClosedWindow.for_as_of(fiscal.as_date(as_of)).quarter.label
    return stage_quarters(warehouse, "quarterly_reports", "pvr_approval",
                           reports.price_approvals(spark, data_dir, as_of), [quarter],
                           column="created_quarter").filter(F.col("created_quarter") == quarter)


def run_reports(spark: SparkSession, data_dir: str, warehouse: Warehouse, quarter: str = reports.DEFAULT_QUARTER,
                as_of=reports.DEFAULT_AS_OF) -> None:
    """The quarterly product report, internal orders and price approvals."""
    for _ in report_steps(spark, data_dir, warehouse, quarter):
        pass
    replace_internal_orders(spark, data_dir, warehouse, as_of)
    replace_price_approvals(spark, data_dir, warehouse, as_of)


def replace_rep_goals(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Every quarter present in the reps' goals, replaced in the goal mart."""
    rows = hierarchy.sales_rep_goals(spark, data_dir)
    replaced = [r[0] for r in rows.select(QUARTER).distinct().collect()]
    mart = stage_quarters(warehouse, "sales_organisation", "sr_goal", rows, [])
    return mart.filter(F.col(QUARTER).isin(replaced))


def run_sales_organisation(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> None:
    """Full refresh of the sales hierarchy, and the goal mart's present quarters replaced."""
    inputs = Inputs(spark, data_dir)
    job = "sales_organisation"
    reload_table(warehouse, job, "sales_hierarchy", hierarchy.hierarchy(inputs.rep_history, inputs.territories))
    replace_rep_goals(spark, data_dir, warehouse)


def append_partners(spark: SparkSession, data_dir: str, warehouse: Warehouse, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Append the sheet's partners that the partner table does not hold yet, and return them."""
    w, job = warehouse, "partner_loads"
    existing = w.read("partner") if w.exists("partner") else None
    sheet = Inputs(spark, data_dir).partner_master
    # The new rows are decided against the current table, so they are staged before
    # the append changes it.
    new_rows = reload_table(w, job, "partner_new_rows",
                            partners.new_partners(sheet, existing, run_date))

    def append() -> int:
        w.append("partner", new_rows)
        return sheet.count()  # the audit compares the rows supplied with those the table then holds

    w.load(job, "partner", append)
    return new_rows


def run_partner_loads(spark: SparkSession, data_dir: str, warehouse: Warehouse, run_date=DEFAULT_RUN_DATE) -> None:
    """Partner sheets and fund feeds into their tables: new partner ids are
    appended, every other table is emptied and reloaded; one audit row each."""
    inputs = Inputs(spark, data_dir)
    w = warehouse
    job = "partner_loads"
    append_partners(spark, data_dir, w, run_date)
    reload_table(w, job, "partner_program", partners.program_enrolments(inputs.partner_programs, run_date))
    reload_table(w, job, "partner_purchasing_channel", partners.purchasing_channels(inputs.partner_channels, run_date))
    reload_table(w, job, "partner_selling_territory", partners.selling_territories(inputs.partner_master, run_date))
    reload_table(w, job, "partner_business_model", partners.business_models(inputs.partner_rights, run_date))
    reload_table(w, job, "partner_sales_team", partners.sales_team(inputs.partner_master, run_date))
    reload_table(w, job, "partner_program_benefits", partners.program_benefits(inputs.partner_programs, run_date))
    reload_table(w, job, "partner_mdf", funds.claims(inputs.fund_claims, inputs.partner_master))
    reload_table(w, job, "partner_requests", funds.requests(inputs.fund_requests, inputs.partner_master))


def run_validation(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Failing booking lines with their reasons, the number of lines kept out per
    reason, and the clean lines (each line id once) that loads read."""
    lines = Inputs(spark, data_dir).booking_lines
    w, job = warehouse, "booking_lines_validation"
    quarantine = reload_table(w, job, "booking_lines_quarantine", validation.failures(lines))
    return {"quarantine": quarantine,
            "counts": reload_table(w, job, "booking_lines_quarantine_counts", validation.blocked_counts(quarantine)),
            "clean": reload_table(w, job, "booking_lines_clean", validation.clean_lines(lines, quarantine))}
