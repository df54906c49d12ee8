"""Command line: run one job over a folder of tables, or keep and question a bar store.

    python -m pricebars list
    python -m pricebars run top_gainer --tables /data/market --out /data/out/top_gainer
    python -m pricebars run worst_week --tables /data/market --show 20
    python -m pricebars report --tables /data/market --out /data/reports/latest
    python -m pricebars refresh --store /data/store --tables /data/market --reports /data/reports/refresh --portfolio cedar_1
    python -m pricebars ask --store /data/store --portfolio cedar_1 --start 2023-01-01 --end 2023-06-30
    python -m pricebars upsert --store /data/store --tables /data/market
    python -m pricebars compact --store /data/store

Submit the same module with ``spark-submit`` on a cluster; the session then
comes from the cluster's configuration.
"""

from __future__ import annotations

import argparse
import sys

from pricebars.jobs import JOBS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricebars", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    def command(name: str, text: str, *options: str) -> argparse.ArgumentParser:
        found = commands.add_parser(name, help=text)
        for option in options:
            found.add_argument(f"--{option}", required=True, help=HELP[option])
        return found

    run = command("run", "run one job", "tables")
    run.add_argument("job", choices=sorted(JOBS))
    command("report", "write the four answers and their detail tables", "tables").add_argument(
        "--out", required=True, help="folder for the report tables"
    )
    refresh = command("refresh", "replace stored bars with landed downloads, then answer the questions", "store", "tables", "reports")
    ask = command("ask", "answer the four questions from the store", "store")
    command("upsert", "merge the bars of landed responses into the store", "store", "tables")
    command("compact", "rewrite the store into fewer, larger files", "store")
    for found in (refresh, ask):
        for option in ("portfolio", "start", "end"):
            found.add_argument(f"--{option}", help=HELP[option])
    for found in (run, refresh, ask):
        found.add_argument("--out", help="write the result as Parquet to this folder")
        found.add_argument("--show", type=int, default=0, help="print this many rows")
    return parser


HELP = {
    "tables": "folder holding <table>.parquet inputs",
    "store": "folder of the bar store",
    "reports": "folder for requests and rejected responses with their reasons",
    "portfolio": "only this portfolio",
    "start": "first day (yyyy-MM-dd) that the questions cover",
    "end": "last day that the questions cover",
}


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    dates = (getattr(args, "start", None), getattr(args, "end", None))
    if (dates[0] is None) != (dates[1] is None):
        parser.error("give both --start and --end, or neither")
    dates = None if dates[0] is None else dates

    from pyspark.sql import SparkSession

    from pricebars.operators.responses import decode_bars
    from pricebars.plans import report, store
    from pricebars.sources.tables import read_portfolios, read_responses

    spark = SparkSession.builder.appName(f"pricebars-{args.command}").getOrCreate()
    if args.command == "report":
        report.write_report(spark, args.tables, args.out).show(truncate=False)
        return 0
    if args.command == "upsert":
        store.upsert(decode_bars(read_responses(spark, args.tables)), args.store, spark)
        return 0
    if args.command == "compact":
        store.compact(spark, args.store)
        return 0
    if args.command == "refresh":
        tables = read_portfolios(spark, args.tables), read_responses(spark, args.tables)
        result = store.refresh_and_answer(*tables, args.store, args.reports, args.portfolio, dates)
    elif args.command == "ask":
        result = store.answer_questions(spark, args.store, args.portfolio, dates)
    else:
        result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
