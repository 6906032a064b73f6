"""Command line: run one report over a folder of base tables.

    python -m orderlens list
    python -m orderlens <report> <tables folder> [--out FOLDER] [--show N]

Without ``--out`` the first rows are printed; with it the report is
written there as Parquet.
"""

from __future__ import annotations

import argparse

from .plans.catalog import REPORTS
from .session import build_session
from .sources.writer import write_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens")
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("path", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the report here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.report == "list":
        print("\n".join(sorted(REPORTS)))
        return
    if args.report not in REPORTS or not args.path:
        parser.error("give a report name (see 'list') and a tables folder")
    spark = build_session(args.master)
    df = REPORTS[args.report](spark, args.path)
    if args.out:
        print(f"wrote {args.report} to {write_table(df, args.out)}")
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
