"""Keep the six reports current by reading only the shards that changed.

Every shard that is read leaves two small tables: its event summary, and its
sessions per user and day with the earliest time. Summed over the shards of a
range they give the same reports as the events themselves, first launches
included, so a refresh reads new and changed shards and takes the rest from
what earlier runs have stored.

Which stored tables belong to which state of a shard is itself a table,
published in the same step as the reports. So a run that fails at any
point leaves the last reports and what they were built from as they were.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.filters import name_in
from eventide.plans import reports
from eventide.plans.events import event_summary
from eventide.plans.refresh import BUILDERS, DAILY_EVENTS, REPORT_EVENTS
from eventide.plans.settings import ALL_REPORTS
from eventide.schema import EVENT_SCHEMA
from eventide.sources.events import read_shards, shard_versions
from eventide.sources.reports import read_report, report_path, reports_root, write_reports
from eventide.sources.storage import list_names, remove_made

# Raised whenever the stored tables of a shard change their meaning.
STATE_FORMAT = 1

SHARDS_READ = "shards_read"
SHARDS_READ_SCHEMA = T.StructType([
    T.StructField("shard_date", T.DateType()),
    T.StructField("version", T.StringType()),
    T.StructField("run", T.StringType()),
])


def summarise_shards(events: DataFrame, tz: str) -> dict[str, DataFrame]:
    """What is stored of each shard: its event summary, and its sessions per user and day."""
    rows = events.where(name_in(*REPORT_EVENTS))
    return {
        "summary": event_summary(rows, tz, day_for=DAILY_EVENTS, keep=("shard_date",)),
        "user_days": reports.user_day_sessions(events, tz, keep=("shard_date",)),
    }


def _stored(spark: SparkSession, folder: str, schema: T.StructType, runs: Mapping[dt.date, str]) -> DataFrame:
    """The stored tables of the given shards, each from the run that read it last."""
    if not runs:
        return spark.createDataFrame([], schema)
    shards = {run: [day for day in runs if runs[day] == run] for run in sorted(set(runs.values()))}
    wanted = reduce(or_, [(F.col("run") == run) & F.col("shard_date").isin(days) for run, days in shards.items()])
    return (
        spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
        .option("basePath", folder).parquet(*[f"{folder}/run={run}" for run in shards]).where(wanted).drop("run")
    )


def refresh_changed(
    spark: SparkSession, path: str, start: dt.date, end: dt.date, tz: str, root: str | None = None
) -> dict[str, DataFrame]:
    """Replace the six reports for ``[start, end]`` of the export at ``path``; events are read from changed shards only.

    The stored reports are returned by name. A shard counts as changed if its
    files have, also if it lost rows; one that vanished no longer counts. In an
    export without a folder for each shard, any change means that all are read.
    What earlier runs have stored of a shard stays in ``shards`` beside the reports
    until the folder's owner removes it; a shard whose tables are gone is read again.
    """
    root = (root or reports_root(spark)).rstrip("/")
    state = f"{root}/shards"
    source = hashlib.sha1(repr((STATE_FORMAT, path, tz)).encode()).hexdigest()[:16]
    # Versions come before the events: a shard that changes in between is read again next time.
    versions = {day: f"{source}-{version}" for day, version in shard_versions(spark, path, start, end).items()}
    read_before = read_report(spark, SHARDS_READ, root).collect() if report_path(spark, SHARDS_READ, root) else []
    kept = set.intersection(*[set(list_names(spark, f"{state}/{table}")) for table in ("summary", "user_days")])
    known = {row["shard_date"]: row for row in read_before if f"run={row['run']}" in kept}
    runs = {day: known[day]["run"] for day in versions if day in known and known[day]["version"] == versions[day]}
    changed = [day for day in versions if day not in runs]

    made = []
    try:
        if changed:
            run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            for name, table in summarise_shards(read_shards(spark, path, changed), tz).items():
                made.append(f"{state}/{name}/run={run}")
                # Few files for each shard, however many tasks counted; a large one is split.
                table.hint("rebalance", F.col("shard_date")).write.partitionBy("shard_date").parquet(made[-1])
            runs |= dict.fromkeys(changed, run)

        schemas = {name: table.schema for name, table in summarise_shards(spark.createDataFrame([], EVENT_SCHEMA), tz).items()}
        summary, user_days = (_stored(spark, f"{state}/{name}", schemas[name], runs) for name in ("summary", "user_days"))
        # A user's day can be spread over several shards.
        user_days = user_days.groupBy("user_pseudo_id", "date").agg(
            F.sum("sessions").alias("sessions"), F.min("first_ts").alias("first_ts")
        )
        built = {name: BUILDERS[name](summary, user_days) for name in ALL_REPORTS}
        now = [(day, versions[day], runs[day]) for day in versions]
        before = [(day, row["version"], row["run"]) for day, row in known.items() if not start <= day <= end]
        ledger = spark.createDataFrame(now + before, SHARDS_READ_SCHEMA)
        stored = write_reports({**built, SHARDS_READ: ledger}, root)
    except BaseException:
        for folder in made:
            remove_made(spark, folder)
        raise
    return {name: stored[name] for name in ALL_REPORTS}
