"""Run one job over a folder of Parquet tables.

    python -m tabulon <job> <tables_dir> [--out PATH] [--rows N]

Without ``--out`` the first ``--rows`` rows are shown; with it the whole
result is written as Parquet to ``PATH`` (which must not exist yet).
``python -m tabulon --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tabulon.plans import evaluation, measurements, regression, sales, scores, training

_MODULES = (evaluation, sales, scores, training, measurements, regression)


def jobs() -> dict:
    """Every job function of the plans modules that takes (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabulon", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = SparkSession.builder.appName(f"tabulon-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
