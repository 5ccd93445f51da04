"""Command line for scheduled runs.

    python -m quartermart bookings --data /data/raw --warehouse /shared/warehouse --as-of 2018-11-15
    python -m quartermart reports --data /data/raw --warehouse /shared/warehouse --quarter 2019Q2
    python -m quartermart job insights.top_partners_per_quarter --data /data/raw --out /data/marts/top_partners

``job`` runs any job function ``plans.<module>.<function>(spark, data_dir)`` and
writes its rows as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from quartermart.plans import refresh
from quartermart.session import build_session
from quartermart.sources.warehouse import Warehouse

RUNS = {
    "bookings": lambda s, a, w: refresh.run_bookings(s, a.data, w, a.as_of),
    "invoices": lambda s, a, w: refresh.run_invoices(s, a.data, w, a.as_of),
    "installed-base": lambda s, a, w: refresh.run_installed_base(s, a.data, w, a.quarter),
    "reversals": lambda s, a, w: refresh.run_reversals_and_discounts(s, a.data, w, a.as_of),
    "reports": lambda s, a, w: refresh.run_reports(s, a.data, w, a.quarter, a.as_of),
    "sales-organisation": lambda s, a, w: refresh.run_sales_organisation(s, a.data, w),
    "partner-loads": lambda s, a, w: refresh.run_partner_loads(s, a.data, w, a.run_date),
    "validation": lambda s, a, w: refresh.run_validation(s, a.data, w),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quartermart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("run", choices=[*RUNS, "job"])
    parser.add_argument("name", nargs="?", help="plans.<module>.<function> for 'job'")
    parser.add_argument("--data", required=True, help="folder of the raw tables (<table>.parquet)")
    parser.add_argument("--warehouse", help="folder of the marts (default: under spark.checkpoint.dir)")
    parser.add_argument("--out", help="output folder for 'job'")
    parser.add_argument("--as-of", dest="as_of", default="2018-11-15")
    parser.add_argument("--quarter", default="2019Q2")
    parser.add_argument("--run-date", dest="run_date", default="2018-11-15")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.run == "job":
        if not args.name or not args.out:
            parser.error("'job' needs a name and --out")
        module_name, function_name = args.name.rsplit(".", 1)
        job = getattr(importlib.import_module(f"quartermart.plans.{module_name}"), function_name)
        job(spark, args.data).write.mode("overwrite").parquet(args.out)
        return
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.audit_batch():
        RUNS[args.run](spark, args, warehouse)


if __name__ == "__main__":
    main()
