"""Reports kept current as event files arrive.

The event export grows by files. A file stream reads each new file once and
records its progress in the checkpoint, so a stopped job resumes without
losing or double-counting a file. The aggregate has no watermark: a late
file, even one holding old days, updates those days, as a rerun of the batch
report would. State is one row per day (daily purchases) or per banner pair
(top banners), independent of the number of events.

After every trigger the complete aggregate is handed to ``foreachBatch``,
which finishes the report exactly as the batch job does and replaces the
stored table in one step. Rewriting the same batch after a failure gives the same table,
so the output is exactly-once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.dates import local_date
from eventide.operators.filters import name_in
from eventide.operators.ordering import top_k
from eventide.plans import reports
from eventide.plans.events import BANNER_CLICK, PURCHASE, SESSION_START, event_facts, event_summary
from eventide.schema import EVENT_SCHEMA
from eventide.functions.amounts import purchase_amount
from eventide.sources.reports import read_report, report_path, write_report
from eventide.sources.storage import remove_made, shared_dir


# Version of the streams' aggregates and state. A checkpoint can only be
# resumed by the query that wrote it, so this is part of every stream's
# identity and is raised whenever an aggregate below changes.
STATE_FORMAT = 4

# The reports on the dashboard that a stream keeps current.
DASHBOARD = ("home_marketing", "events_per_session", "search_source_mix")


@dataclass(frozen=True)
class StreamLocations:
    """Where a stream keeps its progress and its report table."""

    checkpoint: str
    table: str


def stream_locations(spark: SparkSession, name: str, *identity: object) -> StreamLocations:
    """Locations in the shared folder, keyed by report name and stream identity.

    The same source, range and state format resume the same progress; any
    other starts its own. The table sits beside the progress so the two are
    never out of step.
    """
    digest = hashlib.sha1(repr((STATE_FORMAT, *identity)).encode()).hexdigest()[:16]
    base = f"{shared_dir(spark)}/eventide/streams/{name}-{digest}"
    return StreamLocations(checkpoint=f"{base}/checkpoint", table=f"{base}/report")


def read_event_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New event files under ``folder`` (optionally only names matching ``file_glob``)."""
    # Old shards may arrive at any time: no file is too old to be read.
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _in_range(start: dt.date, end: dt.date):
    return F.col("shard_date").between(F.lit(start), F.lit(end))


def _replace_table(path: str):
    """A function that publishes each batch as the table at ``path``, and removes what it published two batches ago."""
    root, name = path.rsplit("/", 1)
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        write_report(batch.repartition(1), name, root)
        made.append(report_path(batch.sparkSession, name, root))
        if len(made) > 2:
            remove_made(batch.sparkSession, made.pop(0))

    return write


def read_stored(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    """The report that a stream has stored last."""
    root, name = locations.table.rsplit("/", 1)
    return read_report(spark, name, root)


def daily_purchases_stream(
    events: DataFrame,
    start: dt.date,
    end: dt.date,
    tz: str,
    locations: StreamLocations,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the streaming daily purchases report over an event stream."""
    rows = events.where(_in_range(start, end) & name_in(PURCHASE, SESSION_START)).select(
        "event_name",
        local_date("event_timestamp", tz).alias("day"),
        F.when(F.col("event_name") == F.lit(PURCHASE), purchase_amount()).alias("amount"),
    )
    totals = reports.purchase_day_totals(rows, F.lit(1))
    write = _replace_table(locations.table)

    def finish(batch: DataFrame, batch_id: int) -> None:
        write(reports.finish_daily_purchases(batch), batch_id)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(finish)
        .option("checkpointLocation", locations.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def top_banners_stream(
    events: DataFrame,
    start: dt.date,
    end: dt.date,
    tz: str,
    locations: StreamLocations,
    k: int = reports.TOP_BANNERS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the streaming top banners report over an event stream.

    State holds every pair's clicks, so a pair that drops out of the top k
    while others grow is replaced in the stored table.
    """
    facts = event_facts(events.where(_in_range(start, end) & name_in(BANNER_CLICK)), tz)
    pairs = (
        facts.where(F.col("topic").isNotNull() & (F.col("topic") != F.lit("null")))
        .groupBy("topic", "store")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    write = _replace_table(locations.table)

    def finish(batch: DataFrame, batch_id: int) -> None:
        write(top_k(batch, k, reports.banner_order()), batch_id)

    return (
        pairs.writeStream.outputMode("complete")
        .foreachBatch(finish)
        .option("checkpointLocation", locations.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def dashboard_stream(
    events: DataFrame,
    start: dt.date,
    end: dt.date,
    locations: StreamLocations,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the dashboard of home clicks, shopping actions and search methods over an event stream.

    It goes on every five minutes until it is stopped, unless ``trigger`` says otherwise. State
    holds one row per event name, platform and label. Its counts are stored as
    ``<table>_counts`` and the three reports are built from there.
    """
    names = {name for report in DASHBOARD for name in reports.INPUTS[report][0]}
    rows = events.where(_in_range(start, end) & name_in(*sorted(names)))
    counts = event_summary(rows, "UTC", ("platform", "dated", "category", "source"), amount=False)
    counted = StreamLocations(locations.checkpoint, f"{locations.table}_counts")
    write_counts, write = _replace_table(counted.table), _replace_table(locations.table)

    def finish(batch: DataFrame, batch_id: int) -> None:
        write_counts(batch, batch_id)
        write(reports.dashboard(read_stored(batch.sparkSession, counted)), batch_id)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(finish)
        .option("checkpointLocation", locations.checkpoint)
        .trigger(**(trigger or {"processingTime": "5 minutes"}))
        .start()
    )


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process what has arrived, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
