"""Run one job from the command line:

    python -m obsflow weekday_completeness /data/tables --param start=2020-02-23 --show 20
    spark-submit --py-files obsflow.zip obsflow/__main__.py current_vs_previous /data/tables \
        --out /data/out/day_over_day --format parquet

Parameters are passed as ``--param name=value``; ISO dates and integers are converted.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

MODULES = ("analytics", "quality", "merges", "staging", "streams", "exports", "ingest", "trends", "monitoring", "bootstrap")


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"obsflow.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def parse_value(text: str):
    for parse in (int, dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="obsflow", description="Run one obsflow job over a table folder.")
    ap.add_argument("job")
    ap.add_argument("folder", help="folder holding <table>.parquet datasets")
    ap.add_argument("--param", action="append", default=[], help="job parameter name=value")
    ap.add_argument("--out", help="write the result here instead of showing it")
    ap.add_argument("--format", default="parquet", help="output format (parquet, json, csv, noop)")
    ap.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = ap.parse_args(argv)

    from pyspark.sql import SparkSession
    from obsflow.session import apply_job_conf
    spark = SparkSession.builder.appName(f"obsflow-{args.job}").getOrCreate()
    apply_job_conf(spark)
    params = dict(p.split("=", 1) for p in args.param)
    df = find_job(args.job)(spark, args.folder, **{k: parse_value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
