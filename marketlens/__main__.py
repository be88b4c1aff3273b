"""Run a job from the command line.

    python -m marketlens list
    python -m marketlens run daily_sales /data/staged --show 20
    python -m marketlens run kpi_summary /data/staged --out /data/reports/kpi

Jobs are the functions of ``marketlens.plans`` and ``marketlens.streaming``
that take a session and a folder of source tables.  ``--out`` writes Parquet
to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

PACKAGES = ("marketlens.plans", "marketlens.streaming")


def jobs() -> dict:
    found = {}
    for package_name in PACKAGES:
        package = importlib.import_module(package_name)
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package_name}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if fn.__module__ != module.__name__ or name.startswith("_"):
                    continue
                params = list(inspect.signature(fn).parameters.values())
                names = [p.name for p in params]
                optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if names[:2] == ["spark", "folder"] and optional_rest:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding one <table>.parquet per source table")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see: python -m marketlens list", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from marketlens.session import with_recommended_settings

    spark = with_recommended_settings(SparkSession.builder.appName(f"marketlens {args.job}")).getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
