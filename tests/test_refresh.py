"""The refresh replaces stored reports and touches only the reports it runs."""

import datetime as dt
import tempfile

from eventide.plans import refresh, reports
from eventide.plans.events import event_summary
from eventide.sources.reports import read_report, write_report
from tests.fixtures import GOLDEN_END, GOLDEN_ROWS, GOLDEN_START, events_frame


def as_rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_refresh_stores_what_each_report_computes(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    events = events_frame(spark, GOLDEN_ROWS)
    counts = dict(refresh.refresh_reports(events, GOLDEN_START, GOLDEN_END, "UTC", root=root).collect())
    in_range = events.where(events.shard_date.between(GOLDEN_START, GOLDEN_END))
    summary = event_summary(in_range, "UTC")
    expected = {
        "daily_sessions": reports.daily_sessions(in_range, "UTC"),
        "home_marketing": reports.home_marketing(summary),
        "events_per_session": reports.events_per_session(summary),
        "search_source_mix": reports.search_source_mix(summary),
        "daily_purchases": reports.daily_purchases(summary),
        "top_banners": reports.top_banners(summary),
    }
    for name, report in expected.items():
        stored = read_report(spark, name, root)
        assert as_rows(stored) == as_rows(report), name
        assert counts[name] == stored.count()


def test_mailed_refresh_replaces_only_its_reports(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    events = events_frame(spark, GOLDEN_ROWS)
    refresh.refresh_reports(events, GOLDEN_START, GOLDEN_END, "UTC", root=root)
    before = as_rows(read_report(spark, "home_marketing", root))
    short_end = dt.date(2020, 6, 3)
    got = refresh.refresh_mailed_reports(events, GOLDEN_START, short_end, "UTC", root=root)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("daily_purchases", 1, "2020/06/01~2020/06/03"),
        ("top_banners", 1, "2020/06/01~2020/06/03"),
    ]
    assert as_rows(read_report(spark, "home_marketing", root)) == before
    assert [r.date.day for r in read_report(spark, "daily_purchases", root).collect()] == [3]


def test_write_report_overwrites_earlier_content(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "n long, s string")
    write_report(first, "sample", root)
    second = spark.createDataFrame([(3, "c")], "n long, s string")
    stored = write_report(second, "sample", root)
    assert as_rows(stored) == [(3, "c")]
    assert stored.schema == second.schema


def test_a_failing_report_fails_the_refresh(spark, monkeypatch):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="reports-")
    events = events_frame(spark, GOLDEN_ROWS)

    def broken(summary, user_days):
        return summary.select(F.raise_error(F.lit("report failed")).alias("x"))

    monkeypatch.setitem(refresh.BUILDERS, "top_banners", broken)
    import pytest

    with pytest.raises(Exception, match="report failed"):
        refresh.refresh_reports(events, GOLDEN_START, GOLDEN_END, "UTC", root=root)
