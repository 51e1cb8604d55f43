"""Command line for the stage jobs.

    python -m tillroll load    --input FEEDS --tables TABLES [--csv]
    python -m tillroll reports --tables TABLES
    python -m tillroll price   --tables TABLES --output PRICED
    python -m tillroll validate --input FEEDS --tables TABLES --output OUT
    python -m tillroll apply   --input FEEDS --tables PRICED
    python -m tillroll export  --tables PRICED --output OUT [--per-customer]
    python -m tillroll summary --input FEEDS --output OUT [--without-totals]
    python -m tillroll stock   --input FEEDS --output OUT
    python -m tillroll allocate --tables TABLES --output OUT
    python -m tillroll history --input FEEDS --tables TABLES --output OUT
    python -m tillroll erase   --tables TABLES --output OUT

Run under spark-submit on a cluster (ship the package with --py-files); the
jobs write their intermediate tables below spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse

from tillroll.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["load", "reports", "price", "validate", "apply", "export", "summary", "stock",
                                        "allocate", "history", "erase"])
    parser.add_argument("--input", help="folder of the raw feeds and change tables")
    parser.add_argument("--tables", help="folder of the loaded tables")
    parser.add_argument("--output", help="output folder")
    parser.add_argument("--csv", action="store_true", help="the raw feeds are headed CSV files")
    parser.add_argument("--per-customer", action="store_true", help="export one folder per customer id")
    parser.add_argument("--without-totals", action="store_true", help="summary documents without order totals")
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    from tillroll.plans import change, export, fulfil, load, price, privacy, report, sales

    if args.job == "load":
        result = load.run_load(spark, args.input, args.tables, args.csv)
    elif args.job == "reports":
        result = report.run_reports(spark, args.tables)
    elif args.job == "price":
        result = price.run_pricing(spark, args.tables, args.output)
    elif args.job == "validate":
        result = change.run_validation(spark, args.tables, args.input, args.output)
    elif args.job == "apply":
        result = change.run_apply(spark, args.tables, args.input)
    elif args.job == "export":
        result = export.run_export(spark, args.tables, args.output, args.per_customer)
    elif args.job == "summary":
        result = export.run_summary_export(spark, args.input, args.output, not args.without_totals)
    elif args.job == "stock":
        result = change.run_stock_decisions(spark, args.input, args.output)
    elif args.job == "allocate":
        result = fulfil.run_allocation(spark, args.tables, args.output)
    elif args.job == "history":
        result = sales.run_sales_history(spark, args.tables, args.input, args.output)
    else:
        result = privacy.run_erasure(spark, args.tables, args.output)
    summary = result if args.job in ("load", "reports") else result.groupBy().count()
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
