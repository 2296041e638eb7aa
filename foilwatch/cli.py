"""Command-line runner: ``python -m foilwatch run JOB --tables DIR --out PATH``.

Runs one job over a folder of landed tables and writes its result as a
Parquet table (or shows the first rows with ``--show``).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foilwatch.plans import dashboards, feed_quality, metrics, race, replay, telemetry, tracks
from foilwatch.session import build_session
from foilwatch.sources.sinks import write_table

_MODULES = [telemetry, race, feed_quality, tracks, metrics, dashboards, replay]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans, by name."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith("_")
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
                    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="foilwatch", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder of landed tables")
    run.add_argument("--out", help="where to write the result as Parquet")
    run.add_argument("--partition-by", nargs="*", default=[], help="partition columns of the output")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    run.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'foilwatch list'")
    if not args.out and not args.show:
        parser.error("give --out or --show")
    spark = build_session(args.master, f"foilwatch-{args.job}")
    result = registry[args.job](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        write_table(result, args.out, args.partition_by)
    return 0


if __name__ == "__main__":
    sys.exit(main())
