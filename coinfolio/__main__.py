"""Run one report from the command line.

    python -m coinfolio REPORT DATA_DIR [--out PATH] [--show N] [--master URL]
    python -m coinfolio --list

DATA_DIR holds members.parquet, prices.parquet and trades.parquet.  With
``--out`` the result is written as Parquet, as a new run under PATH: earlier
runs are kept and ``coinfolio.sources.read_latest`` reads the newest.  Otherwise
the first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import jobs, member_reports, portfolio_reports, price_reports, profit_reports, strategy_reports
from .plans import trade_reports
from .sources.sinks import write_table

MODULES = [strategy_reports, member_reports, price_reports, trade_reports, portfolio_reports, profit_reports, jobs]


def reports() -> dict:
    """Public functions of (spark, data_dir) in the report modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            required = [p.name for p in inspect.signature(fn).parameters.values()
                        if p.default is inspect.Parameter.empty]
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and required == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m coinfolio", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        for name, fn in sorted(available.items()):
            summary = ((fn.__doc__ or "").strip().splitlines() or [""])[0]
            print(f"{name:32s} {summary}")
        return
    builder = SparkSession.builder.appName(f"coinfolio-{args.report}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = available[args.report](spark, args.data_dir)
    if args.out:
        write_table(df, args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
