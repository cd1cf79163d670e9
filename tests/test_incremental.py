"""Refreshes that read only changed shards give what a full refresh gives, whatever changed."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.plans import incremental, jobs, refresh, reports
from eventide.plans.settings import ALL_REPORTS
from eventide.sources import reports as stored
from eventide.sources.reports import read_report
from tests.fixtures import GOLDEN_ROWS, event, events_frame

FIRST, LAST = dt.date(2020, 6, 1), dt.date(2020, 6, 6)


def write_shards(spark, path, rows, days):
    """Write the given shards anew; a shard without rows vanishes."""
    for day in days:
        folder = path / f"shard_date=2020-06-{day:02}"
        if folder.exists():
            for file in folder.iterdir():
                file.unlink()
            folder.rmdir()
        shard = [row for row in rows if row[0].day == day]
        if shard:
            events_frame(spark, shard).drop("shard_date").coalesce(1).write.parquet(str(folder))


def as_rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def full(spark, rows, start, end):
    events = events_frame(spark, [row for row in rows if start <= row[0] <= end])
    return as_rows(reports.in_one_table(refresh.build_reports(events, "UTC")))


def test_any_series_of_changes_ends_in_the_full_refresh(spark, tmp_path, monkeypatch):
    opened = []
    read = incremental.read_shards
    monkeypatch.setattr(incremental, "read_shards", lambda spark, path, days: opened.append(list(days)) or read(spark, path, days))
    path, root = tmp_path / "app_events.parquet", str(tmp_path / "reports")
    path.mkdir()
    late = event(6, 1, 2, "session_start", "IOS", "u1")
    rows = [*GOLDEN_ROWS, late, late]
    day = lambda n: dt.date(2020, 6, n)

    def run(start, end):
        got = incremental.refresh_changed(spark, str(path), day(start), day(end), "UTC", root)
        assert as_rows(reports.in_one_table(got)) == full(spark, rows, day(start), day(end))
        return opened.pop() if opened else []

    write_shards(spark, path, rows, range(1, 7))
    assert run(1, 5) == [day(n) for n in range(1, 6)]
    assert run(3, 6) == [day(6)]
    rows = [row for row in rows if row[0].day != 4 and not (row[0].day == 3 and row[3] == "search")]
    write_shards(spark, path, rows, (3, 4))
    assert run(1, 6) == [day(3)]
    rows = [row for row in rows if row[0].day < 5]
    write_shards(spark, path, rows, (5, 6))
    assert run(2, 6) == []

    draw = random.Random(1)
    for _ in range(2):
        changed = draw.sample(range(1, 7), 2)
        rows = [row for row in rows if row[0].day not in changed]
        rows += [row for row in GOLDEN_ROWS if row[0].day in changed and draw.random() < 0.6]
        write_shards(spark, path, rows, changed)
        run(*sorted(draw.sample(range(1, 7), 2)))


@pytest.mark.parametrize("failing", ["report", "publication"])
def test_a_failed_run_changes_nothing_and_the_next_one_catches_up(spark, tmp_path, monkeypatch, failing):
    path, root = tmp_path / "app_events.parquet", str(tmp_path / "reports")
    path.mkdir()
    write_shards(spark, path, GOLDEN_ROWS[:12], range(1, 7))
    incremental.refresh_changed(spark, str(path), FIRST, LAST, "UTC", root)
    tables = lambda: {name: as_rows(read_report(spark, name, root)) for name in ALL_REPORTS}
    before = tables()
    write_shards(spark, path, GOLDEN_ROWS, range(1, 7))

    def stop(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch:
        if failing == "report":
            patch.setitem(refresh.BUILDERS, "top_banners", stop)
        else:
            patch.setattr(stored, "create_file", stop)
        with pytest.raises(RuntimeError, match="on purpose"):
            incremental.refresh_changed(spark, str(path), FIRST, LAST, "UTC", root)
    assert tables() == before
    got = incremental.refresh_changed(spark, str(path), FIRST, LAST, "UTC", root)
    assert as_rows(reports.in_one_table(got)) == full(spark, GOLDEN_ROWS, FIRST, LAST)


def test_a_table_without_shard_folders_is_read_whole(spark, sf001):
    want = reports.in_one_table(refresh.build_reports(jobs.scan_shards(spark, sf001), "UTC"))
    rounded = F.round("value", 6).alias("value")
    got = jobs.incremental_refresh(spark, sf001)
    assert as_rows(got.withColumn("value", rounded)) == as_rows(want.withColumn("value", rounded))
