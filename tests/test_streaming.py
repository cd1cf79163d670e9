"""Streaming reports equal the batch reports as files arrive, across restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.plans import jobs, reports
from eventide.plans.events import event_summary
from eventide.schema import EVENT_SCHEMA
from eventide.streaming import (
    StreamLocations,
    daily_purchases_stream,
    dashboard_stream,
    read_event_stream,
    read_stored,
    run_to_completion,
    top_banners_stream,
)
from tests.fixtures import GOLDEN_ROWS, event, events_frame, param

START, END = dt.date(2020, 6, 1), dt.date(2020, 6, 5)


def arrive(spark, folder, rows):
    events_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def stream_once(spark, folder, starter, locations, **kwargs):
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(folder)
    run_to_completion(starter(events, START, END, "UTC", locations, **kwargs))
    return read_stored(spark, locations)


def batch_purchases(spark, rows):
    summary = event_summary(events_frame(spark, rows).where(F.col("shard_date").between(START, END)), "UTC")
    return reports.daily_purchases(summary)


def as_rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_daily_purchases_stream_takes_late_files_across_a_restart(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    folder, locations = f"{scratch}/in", StreamLocations(f"{scratch}/ck", f"{scratch}/out")
    newer = [r for r in GOLDEN_ROWS if r[0].day >= 4]
    older = [r for r in GOLDEN_ROWS if r[0].day < 4]

    arrive(spark, folder, newer)
    first = stream_once(spark, folder, daily_purchases_stream, locations)
    assert as_rows(first) == as_rows(batch_purchases(spark, newer))

    arrive(spark, folder, older)
    arrive(spark, folder, newer[:3])
    everything = newer + older + newer[:3]
    second = stream_once(spark, folder, daily_purchases_stream, locations)
    assert as_rows(second) == as_rows(batch_purchases(spark, everything))

    again = stream_once(spark, folder, daily_purchases_stream, locations)
    assert as_rows(again) == as_rows(batch_purchases(spark, everything))


def banner(day, topic, store="SOGO"):
    return event(day, day, 1, "mt_home_banner_click", "IOS", "u", [param("content", f"{store} Banner@{{{topic}}}")])


def test_top_banners_stream_replaces_pairs_that_leave_the_top(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    folder, locations = f"{scratch}/in", StreamLocations(f"{scratch}/ck", f"{scratch}/out")
    arrive(spark, folder, [banner(2, "a"), banner(2, "a"), banner(2, "b"), banner(3, "c")])
    first = stream_once(spark, folder, top_banners_stream, locations, k=2)
    assert as_rows(first) == [("a", "SOGO", 2), ("b", "SOGO", 1)]

    arrive(spark, folder, [banner(1, "c"), banner(1, "c"), banner(1, "null"), banner(9, "c")])
    second = stream_once(spark, folder, top_banners_stream, locations, k=2)
    assert as_rows(second) == [("a", "SOGO", 2), ("c", "SOGO", 3)]


def test_one_file_per_micro_batch_gives_the_same_report(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    folder, locations = f"{scratch}/in", StreamLocations(f"{scratch}/ck", f"{scratch}/out")
    for day in (5, 3, 4, 1):
        arrive(spark, folder, [r for r in GOLDEN_ROWS if r[0].day == day])
    events = read_event_stream(spark, folder, max_files_per_trigger=1)
    query = daily_purchases_stream(events, START, END, "UTC", locations)
    run_to_completion(query)
    assert len(query.recentProgress) >= 4
    assert as_rows(read_stored(spark, locations)) == as_rows(batch_purchases(spark, GOLDEN_ROWS))


def test_dashboard_goes_on_until_stopped_and_resumes_with_late_files(spark):
    scratch = tempfile.mkdtemp(prefix="stream-")
    locations = StreamLocations(f"{scratch}/ck", f"{scratch}/out")
    today = [r for r in GOLDEN_ROWS if r[0].day == 5]
    newer = [r for r in GOLDEN_ROWS if r[0].day in (4, 6)]
    older = [r for r in GOLDEN_ROWS if r[0].day < 4]
    arrive(spark, f"{scratch}/daily", newer)
    arrive(spark, f"{scratch}/today", today)

    def start():
        daily, intraday = (read_event_stream(spark, f"{scratch}/{name}") for name in ("daily", "today"))
        return dashboard_stream(daily.unionByName(intraday), START, END, locations, {"processingTime": "1 second"})

    def batch(rows):
        return reports.dashboard(event_summary(events_frame(spark, [r for r in rows if START <= r[0] <= END]), "UTC"))

    def ordered(frame):
        return sorted((tuple(row) for row in frame.collect()), key=repr)

    query = start()
    query.processAllAvailable()
    assert query.isActive
    assert ordered(read_stored(spark, locations)) == ordered(batch(newer + today))
    arrive(spark, f"{scratch}/today", today)
    query.processAllAvailable()
    query.stop()
    arrive(spark, f"{scratch}/daily", older)
    query = start()
    query.processAllAvailable()
    query.stop()
    assert ordered(read_stored(spark, locations)) == ordered(batch(GOLDEN_ROWS + today))


def test_a_dashboard_without_todays_export_is_an_error(spark, tmp_path):
    arrive(spark, f"{tmp_path}/app_events.parquet", GOLDEN_ROWS)
    with pytest.raises(FileNotFoundError, match="app_events_intraday"):
        jobs.stream_dashboard(spark, str(tmp_path))
