"""The six reports over a hand-built five-day log, against tables worked out by hand."""

import datetime as dt
import tempfile

import pytest

from eventide.plans import jobs
from tests.fixtures import GOLDEN_END, GOLDEN_ROWS, GOLDEN_START, events_frame, write_export

D = dt.date


@pytest.fixture(scope="module")
def golden_dir(spark):
    return write_export(events_frame(spark, GOLDEN_ROWS), tempfile.mkdtemp(prefix="golden-"))


def rows(frame, *order):
    return [tuple(r) for r in frame.orderBy(*order).collect()]


def run(spark, golden_dir, name, **kwargs):
    return getattr(jobs, name)(spark, golden_dir, GOLDEN_START, GOLDEN_END, **kwargs)


def test_daily_sessions(spark, golden_dir):
    got = rows(run(spark, golden_dir, "daily_sessions", tz="UTC"), "date")
    assert got == [(D(2020, 6, 3), 1, 3), (D(2020, 6, 4), 0, 1), (D(2020, 6, 5), 1, 1)]


def test_home_marketing(spark, golden_dir):
    got = rows(run(spark, golden_dir, "home_marketing", tz="UTC"), "category")
    assert got == [
        ("Session Start", 4, 3, 8, None),
        ("ad_banner", 2, 3, 5, 62.5),
        ("coin", 1, 0, 1, 12.5),
        ("deal", 1, 1, 2, 25.0),
        ("tag", 0, 1, 1, 12.5),
    ]


def test_events_per_session(spark, golden_dir):
    got = rows(run(spark, golden_dir, "events_per_session", tz="UTC"), "event_name", "platform")
    assert got == [
        ("add_to_cart", "ANDROID", 1, 4, 0.25),
        ("begin_check", "IOS", 1, 3, 0.33),
        ("ecommerce_purchase", "ANDROID", 3, 4, 0.75),
        ("ecommerce_purchase", "IOS", 2, 3, 0.67),
        ("search", "ANDROID", 3, 4, 0.75),
        ("search", "IOS", 1, 3, 0.33),
    ]


def test_search_source_mix(spark, golden_dir):
    got = rows(run(spark, golden_dir, "search_source_mix", tz="UTC"), "platform", "source")
    assert got == [
        ("ANDROID", "history", 1, 33.3),
        ("ANDROID", "keyboard", 1, 33.3),
        ("ANDROID", "unknown", 1, 33.3),
        ("IOS", "keyboard", -1, None),
        ("IOS", "popular", 1, None),
        ("IOS", "voice", 1, None),
    ]


def test_daily_purchases(spark, golden_dir):
    got = rows(run(spark, golden_dir, "daily_purchases", tz="UTC"), "date")
    assert got == [
        (D(2020, 6, 3), 3, 3, 1.0, 350.5, 350.5 / 1e6),
        (D(2020, 6, 4), 1, 2, 0.5, 0.0, 0.0),
        (D(2020, 6, 5), 1, 1, 1.0, -20.0, -20.0 / 1e6),
    ]


def test_unbounded_sessions_count_the_late_session(spark, golden_dir):
    got = rows(run(spark, golden_dir, "daily_purchases_unbounded_sessions", tz="UTC"), "date")
    assert got[-1][:4] == (D(2020, 6, 5), 1, 2, 0.5)
    assert got[:2] == rows(run(spark, golden_dir, "daily_purchases", tz="UTC"), "date")[:2]


def test_top_banners(spark, golden_dir):
    got = rows(run(spark, golden_dir, "top_banners", tz="UTC"), "topic", "store")
    assert got == [("SOGO sale", "SOGO", 2), ("anner@plai", "Others", 1), ("friDay city", "city'super", 1)]


def test_refresh_reports_store_every_report(spark, golden_dir):
    counts = dict(run(spark, golden_dir, "refresh_reports", tz="UTC").collect())
    assert counts == {
        "daily_sessions": 3, "home_marketing": 5, "events_per_session": 6,
        "search_source_mix": 6, "daily_purchases": 3, "top_banners": 3,
    }
    from eventide.sources.reports import read_report

    stored = read_report(spark, "home_marketing")
    assert stored.count() == 5


def test_daily_kpis_full_join(spark, golden_dir):
    got = rows(run(spark, golden_dir, "daily_kpis", tz="UTC"), "date")
    assert [r[0] for r in got] == [D(2020, 6, 3), D(2020, 6, 4), D(2020, 6, 5)]
    assert got[0] == (D(2020, 6, 3), 3, 1, 3, 3, 1.0, 350.5)


def test_strict_content_fails_on_the_tables_and_reads_clean_rows(spark, golden_dir, sf001):
    with pytest.raises(Exception, match="repeated"):
        jobs.event_param_strict(spark, sf001).collect()
    got = run(spark, golden_dir, "event_param_strict").where("content IS NOT NULL").count()
    assert got == 13
