"""A clean event log beside the raw one: copies removed, unusable events set aside with a reason.

Both are stored by one pass, as folders of one published table. The clean log has
the columns of the export and a folder for each shard, so every report can read it
in place of the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventide.functions.dates import local_date
from eventide.operators.quality import split_by_copies
from eventide.schema import EXPORT_SCHEMA
from eventide.sources.reports import report_path, write_report

EVENT_LOG = "event_log"
CLEAN, BAD_CLOCK, REPEATED_KEY = "clean", "bad_clock", "repeated_key"
#: Events may reach their shard so many days late.
MOST_DAYS_LATE = 3


def route(tz: str) -> Column:
    """Why an event is set aside, or ``clean``; the first reason that holds counts.

    ``bad_clock``: its date in zone ``tz`` is after its shard or long before it.
    ``repeated_key``: two of its parameters have the same key, so that a lookup is ambiguous.
    """
    days_late = F.date_diff("shard_date", local_date("event_timestamp", tz))
    keys = F.array_compact(F.col("event_params.key"))
    return (
        F.when(~days_late.between(0, MOST_DAYS_LATE), BAD_CLOCK)
        .when(F.size(F.array_distinct(keys)) < F.size(keys), REPEATED_KEY)
        .otherwise(CLEAN)
    )


def clean_event_log(export: DataFrame, tz: str, root: str | None = None) -> DataFrame:
    """Store the clean events and those set aside; how many rows of each shard went where.

    Rows equal in every column are one event. Rows without a copy are written by the task
    that reads them, so an export stored by shard gives few files for each shard. The others
    are compared, then dealt by shard; a large shard is written by several tasks.
    """
    single, others = split_by_copies(export)
    compared = others.distinct().withColumn("reason", route(tz)).hint("rebalance", "reason", "shard_date")
    events = single.withColumn("reason", route(tz)).unionByName(compared)
    routed = write_report(events, EVENT_LOG, root, files=None, partition_by=("reason", "shard_date"))

    def events_with(reason: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("reason") == reason, F.col("rows"))), F.lit(0)).cast("long").alias(reason)

    counts = export.groupBy("shard_date").agg(F.count("*").alias("rows")).withColumn("reason", F.lit("stored")).unionByName(
        routed.groupBy("shard_date", "reason").agg(F.count("*").alias("rows"))
    )
    found = counts.groupBy("shard_date").agg(*[events_with(reason) for reason in ("stored", BAD_CLOCK, REPEATED_KEY, CLEAN)])
    repeats = F.col("stored") - F.col(BAD_CLOCK) - F.col(REPEATED_KEY) - F.col(CLEAN)
    return found.select("shard_date", "stored", repeats.alias("repeats"), BAD_CLOCK, REPEATED_KEY, CLEAN)


def _stored(spark: SparkSession, root: str | None) -> str:
    path = report_path(spark, EVENT_LOG, root)
    if path is None:
        raise FileNotFoundError("no clean event log was stored")
    return path


def read_clean_events(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The clean events stored last, with the columns of the export."""
    columns = EXPORT_SCHEMA.fieldNames()
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{_stored(spark, root)}/reason={CLEAN}").select(*columns)


def read_events_set_aside(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The events set aside last, with their ``reason``."""
    schema = StructType([*EXPORT_SCHEMA.fields, StructField("reason", StringType())])
    rows = spark.read.schema(schema).parquet(_stored(spark, root))
    return rows.where(F.col("reason") != CLEAN).select(*EXPORT_SCHEMA.fieldNames(), "reason")
