"""Run one job on a folder of input tables: ``python -m lakeledger JOB ROOT [--show N | --out PATH]``.

``--list`` prints the job names. ``--out`` writes the result as Parquet; otherwise the first
rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lakeledger.plans import layout, loading, monitoring, publication, quality, raw, refine, streams
from lakeledger.session import build_session


def jobs() -> dict:
    """Every public job of the plan modules, by function name."""
    found = {}
    for module in (raw, loading, refine, publication, quality, monitoring, layout, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeledger", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; use --list")
    spark = build_session(args.master)
    df = available[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
