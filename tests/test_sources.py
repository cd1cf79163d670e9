"""Shard ranges, trailing windows and SQL with bound dates."""

import datetime as dt
import tempfile

import pytest

from eventide.plans import jobs
from eventide.sources import default_range, read_events, run_sql, scan_shards, trailing_window
from tests.fixtures import GOLDEN_ROWS, events_frame, write_export


def test_default_range_holds_31_shards():
    assert default_range(dt.date(2020, 6, 30)) == (dt.date(2020, 5, 31), dt.date(2020, 6, 30))
    assert default_range(dt.date(2020, 6, 30), dt.date(2020, 6, 1)) == (dt.date(2020, 6, 1), dt.date(2020, 6, 30))


def test_scan_and_trailing_window_select_shards_not_event_days(spark):
    events = events_frame(spark, GOLDEN_ROWS)
    in_range = scan_shards(events, dt.date(2020, 6, 5), dt.date(2020, 6, 5)).collect()
    assert sorted(r.user_pseudo_id for r in in_range) == ["u1", "u4"]
    assert trailing_window(events, dt.date(2020, 6, 2), days=2).count() == 2
    with pytest.raises(ValueError):
        scan_shards(events, dt.date(2020, 6, 5), dt.date(2020, 6, 1))


def test_run_sql_binds_the_range(spark):
    folder = write_export(events_frame(spark, GOLDEN_ROWS), tempfile.mkdtemp(prefix="sql-"))
    query = (
        "SELECT event_name, count(*) AS n FROM events "
        "WHERE shard_date BETWEEN :start AND :end AND event_name = :name GROUP BY event_name"
    )
    events = read_events(spark, f"{folder}/app_events.parquet")
    got = run_sql(spark, events, query, dt.date(2020, 6, 3), dt.date(2020, 6, 4), name="session_start").collect()
    assert [tuple(r) for r in got] == [("session_start", 5)]
    default = jobs.run_sql(spark, folder, dt.date(2020, 6, 1), dt.date(2020, 6, 5))
    assert sorted((r.platform or "", r["count"]) for r in default.collect()) == [("", 1), ("ANDROID", 4), ("IOS", 3)]
