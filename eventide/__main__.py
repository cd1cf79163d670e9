"""Run one job over a folder of exported tables.

    python -m eventide refresh_reports /data/export --start 2026-03-15 --end 2026-04-14
    spark-submit --py-files eventide.zip eventide/__main__.py top_banners /data/export --show 30
    python -m eventide count_by_keys /data/export --output /data/out/banner_pairs

The job's rows are shown (``--show``) or written as Parquet (``--output``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from eventide.plans import jobs


def job_names() -> list[str]:
    """Names of the jobs that take ``(spark, data_dir)``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job, and show or write its rows."""
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding app_events.parquet and the other tables")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first shard date (inclusive)")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="last shard date (inclusive)")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="the one shard date of an intraday job")
    parser.add_argument("--every", help="keep a stream running and look for new files at this interval, e.g. '5 minutes'")
    parser.add_argument("--tz", help="zone of report days, e.g. UTC or Asia/Taipei")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the rows as Parquet here instead of printing")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    options = {k: getattr(args, k) for k in ("start", "end", "day", "tz", "every") if getattr(args, k)}
    if unknown := [k for k in options if k not in accepted]:
        parser.error(f"{args.job} does not take --{' or --'.join(unknown)}")
    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
