"""Run one stockflow job from the command line.

    python -m stockflow JOB TABLES_DIR [--out FOLDER] [--show N]

JOB is any job of stockflow.plans (daily_sales, publish_inventory_ledger,
stream_carts, ...); `python -m stockflow --list` prints them. The result is
written as Parquet to --out when given, else its first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stockflow.plans import catalogue, exports, history, intake, maintenance, reporting, streams, tills
from stockflow.session import build_session

MODULES = [reporting, catalogue, intake, maintenance, tills, exports, history, streams]


def jobs() -> dict:
    """Public functions of the plan modules from (spark, tables_dir) to a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            is_job = list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame"
            if fn.__module__ == module.__name__ and not name.startswith("_") and is_job:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stockflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    spark = build_session()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
