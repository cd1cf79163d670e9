"""Recompute a set of reports for one range and replace their stored tables.

The range is fixed once. The range's events are aggregated once into the
event summary, which is checkpointed to the shared folder: every report reads
that small table, and losing an executor never sends a report back to the
raw scan. Only first launches read the session rows a second time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.dates import range_label
from eventide.operators.filters import exclude_devices, name_in
from eventide.operators.quality import heavy_devices
from eventide.plans import reports
from eventide.plans.events import (
    BANNER_CLICK,
    HOME_CLICKS,
    PURCHASE,
    SHOPPING_EVENTS,
    SESSION_START,
    UI_OPERATION,
    event_summary,
)
from eventide.sources.storage import ensure_checkpoint_dir
from eventide.plans.settings import ALL_REPORTS, MAILED_REPORTS, REPORT_DAYS
from eventide.sources.events import default_range, scan_shards
from eventide.sources.reports import write_reports

# Event names read by at least one report.
REPORT_EVENTS = tuple(dict.fromkeys((SESSION_START, UI_OPERATION) + HOME_CLICKS + SHOPPING_EVENTS))

# Event names read by the mailed reports.
MAILED_EVENTS = (PURCHASE, SESSION_START, BANNER_CLICK)

# The only events a summary-based report reads per day (daily purchases).
DAILY_EVENTS = (PURCHASE, SESSION_START)

# A report is built from the event summary and the sessions per user and day.
Builder = Callable[[DataFrame, DataFrame], DataFrame]

BUILDERS: dict[str, Builder] = {
    "daily_sessions": lambda summary, user_days: reports.finish_daily_sessions(user_days),
    "home_marketing": lambda summary, user_days: reports.home_marketing(summary),
    "events_per_session": lambda summary, user_days: reports.events_per_session(summary),
    "search_source_mix": lambda summary, user_days: reports.search_source_mix(summary),
    "daily_purchases": lambda summary, user_days: reports.daily_purchases(summary),
    "top_banners": lambda summary, user_days: reports.top_banners(summary),
}

COUNTS_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())]
)


def build_reports(
    events: DataFrame, tz: str, names: Sequence[str] = ALL_REPORTS
) -> dict[str, DataFrame]:
    """The named reports over ``events`` (already limited to the range)."""
    unknown = [n for n in names if n not in BUILDERS]
    if unknown:
        raise ValueError(f"unknown reports {unknown}")
    ensure_checkpoint_dir(events.sparkSession)
    mailed_only = set(names) <= set(MAILED_REPORTS)
    rows = events.where(name_in(*(MAILED_EVENTS if mailed_only else REPORT_EVENTS)))
    summary = event_summary(rows, tz, amount=True, day_for=DAILY_EVENTS).checkpoint()
    user_days = reports.user_day_sessions(events, tz)
    return {name: BUILDERS[name](summary, user_days) for name in names}


def refresh_reports(
    events: DataFrame,
    start: dt.date,
    end: dt.date,
    tz: str,
    names: Sequence[str] = ALL_REPORTS,
    root: str | None = None,
    suffix: str = "",
    exclude_share_pct: float | None = None,
) -> DataFrame:
    """Replace the stored tables of ``names`` for ``[start, end]``; one row per report.

    Tables are stored as ``name + suffix``. With ``exclude_share_pct`` the
    events of devices holding at least that percentage of the range's
    events (automated test devices) are left out of every report.

    ``events`` is the whole export; the range is applied here, once. The
    reports are independent small jobs over the checkpointed summary, so
    they are submitted together and Spark runs them side by side. Any
    failure propagates, and the tables stored before stay as they were.
    """
    spark = events.sparkSession
    in_range = scan_shards(events, start, end)
    if exclude_share_pct is not None:
        # At most 100 / exclude_share_pct devices; written once, as every report reads them.
        ensure_checkpoint_dir(spark)
        heavy = heavy_devices(in_range, exclude_share_pct).checkpoint()
        in_range = exclude_devices(in_range, heavy, bounded=True)
    built = build_reports(in_range, tz, names)

    stored = write_reports({name + suffix: report for name, report in built.items()}, root)
    counts = [(name, report.count()) for name, report in stored.items()]
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def refresh_mailed_reports(
    events: DataFrame, start: dt.date, end: dt.date, tz: str, root: str | None = None
) -> DataFrame:
    """Refresh only the reports sent in the digest, with the digest's range label."""
    counts = refresh_reports(events, start, end, tz, MAILED_REPORTS, root)
    return counts.withColumn("range_label", range_label(start, end))


def scheduled_run(events: DataFrame, run_time: dt.datetime, tz: str, root: str | None = None) -> DataFrame:
    """Refresh all six reports for the trailing shards up to the run's date; what the digest needs, one row per report.

    ``run_time`` is an aware time; its date in ``tz`` is the last shard read. The
    six tables are replaced together, and a run that fails leaves them unchanged.
    """
    if run_time.tzinfo is None:
        raise ValueError("run_time needs a time zone")
    run_date = run_time.astimezone(ZoneInfo(tz)).date()
    start, end = default_range(run_date, days=REPORT_DAYS)
    return refresh_reports(events, start, end, tz, root=root).select(
        "report", "row_count", F.col("report").isin(list(MAILED_REPORTS)).alias("mailed"),
        F.lit(f"{run_date.year}/{run_date.month}/{run_date.day}").alias("run_date"), range_label(start, end).alias("range_label"),
    )
