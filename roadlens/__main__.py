"""Run a job from the command line.

    python -m roadlens list
    python -m roadlens run violation_reports /data/tables --out /data/out/reports
    python -m roadlens reports /data/violations.csv /data/out/reports --threshold 1000
    python -m roadlens ingest /data/evidence /data/evidence_table /data/quarantine

``reports`` cleans a violation log (header CSV, or Parquet with
``--format parquet``) and writes the hourly, hotspot and type reports;
``ingest`` loads every JSON sidecar under an evidence folder into the
evidence table, quarantining failures, and prints the counts.
``run`` starts (or joins) a Spark session, runs the job over the tables in
the folder and writes its result as Parquet (or CSV) at ``--out`` (which
must not exist yet), or shows the first rows when no output is given. Jobs are the ``(spark, tables_dir)``
functions of ``roadlens.jobs``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadlens.jobs import evidence, media, plates, review, streams, violations

MODULES = (violations, evidence, plates, review, media, streams)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params == ["spark", "tables_dir"] and returns == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    rep = sub.add_parser("reports", help="violation log -> hourly, hotspot and type reports")
    rep.add_argument("log")
    rep.add_argument("out_root")
    rep.add_argument("--format", choices=["csv", "parquet"], default="csv")
    rep.add_argument("--threshold", type=int, default=1000)
    ing = sub.add_parser("ingest", help="evidence sidecar folder -> evidence table")
    ing.add_argument("folder")
    ing.add_argument("table")
    ing.add_argument("quarantine")
    args = parser.parse_args(argv)
    if args.command in ("reports", "ingest"):
        return _pipeline(args)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m roadlens list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roadlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        if args.format == "csv":
            from roadlens.sources.reports import write_csv_files

            write_csv_files(result, args.out)
        else:
            result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


def _pipeline(args) -> int:
    from pyspark.sql import SparkSession

    from roadlens.plans.ingest import ingest_files
    from roadlens.plans.reports import violation_reports
    from roadlens.sources.sidecars import read_sidecars
    from roadlens.sources.violations import read_violations
    from roadlens.sources.workspace import shared_dir

    spark = SparkSession.builder.appName(f"roadlens-{args.command}").getOrCreate()
    shared_dir(spark)
    if args.command == "reports":
        folders = violation_reports(read_violations(spark, args.log, args.format), args.out_root,
                                    args.threshold)
        print(f"reports written under {folders.root}")
    else:
        summary = ingest_files(read_sidecars(spark, args.folder), args.table, args.quarantine).first()
        print(f"processed {summary.processed} files, {summary.errors} errors")
    return 0


if __name__ == "__main__":
    sys.exit(main())
