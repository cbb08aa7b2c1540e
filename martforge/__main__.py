"""Run one job from the command line and write its result.

    python -m martforge list
    python -m martforge run mart_merchant_daily --source /data/raw --out /data/marts/merchant_daily
    python -m martforge run check_suite_report --source /data/raw --show 100

Options for the session (master, shuffle partitions, extra --conf key=value)
are passed to :func:`martforge.session.build_session`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from martforge.jobs import checks, history, lineage, maintenance, warehouse

MODULES = [warehouse, checks, history, lineage, maintenance]


def available_jobs() -> dict:
    """Every public job function taking (spark, path), by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = "DataFrame" in str(sig.return_annotation)
            if list(sig.parameters)[:2] == ["spark", "path"] and returns_frame:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martforge")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder with one Parquet dataset per raw table")
    run.add_argument("--out", help="write the result here as Parquet (a new folder)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="overrides the launcher's master")
    run.add_argument("--shuffle-partitions", type=int)
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'list'")

    from martforge.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions, conf=conf)
    result = jobs[args.job](spark, args.source)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
