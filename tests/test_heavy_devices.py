"""Leaving automated test traffic out of the reports."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from eventide.operators import exclude_devices, heavy_devices
from eventide.plans import jobs, refresh, reports
from eventide.plans.events import event_summary
from eventide.sources.reports import read_report
from eventide.sources.events import read_events, scan_shards
from tests.fixtures import GOLDEN_END, GOLDEN_ROWS, GOLDEN_START, event, events_frame, param


def test_heavy_devices_match_a_count_in_python(spark):
    rows = GOLDEN_ROWS + [event(3, 3, h % 24, "screen_view", "IOS", "robot") for h in range(40)]
    counts = Counter(r[5] for r in rows)
    expected = sorted(u for u, n in counts.items() if u is not None and n * 100 >= len(rows) * 10)
    got = sorted(r.user_pseudo_id for r in heavy_devices(events_frame(spark, rows), 10).collect())
    assert got == expected and "robot" in got


def test_exclude_devices_keeps_rows_without_a_device(spark):
    frame = events_frame(spark, GOLDEN_ROWS)
    listed = spark.createDataFrame([("u1",), ("u1",)], "user_pseudo_id string")
    kept = exclude_devices(frame, listed, bounded=True).collect()
    assert len(kept) == sum(1 for r in GOLDEN_ROWS if r[5] != "u1")
    assert any(r.user_pseudo_id is None for r in kept)


def as_rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_refresh_without_heavy_devices_equals_reports_on_filtered_rows(spark):
    robot = [
        event(3, 3, h % 24, name, "ANDROID", "robot", [param("content", "Banner@{robot}")])
        for h, name in enumerate(["session_start", "mt_home_banner_click"] * 20)
    ]
    rows = GOLDEN_ROWS + robot
    root = tempfile.mkdtemp(prefix="reports-")
    counts = dict(
        refresh.refresh_reports(
            events_frame(spark, rows), GOLDEN_START, GOLDEN_END, "UTC", root=root,
            suffix="_clean", exclude_share_pct=30.0,
        ).collect()
    )
    in_range_rows = [r for r in rows if GOLDEN_START <= r[0] <= GOLDEN_END]
    counts_by_device = Counter(r[5] for r in in_range_rows)
    heavy = {u for u, n in counts_by_device.items() if u and n * 100 >= len(in_range_rows) * 30}
    assert heavy == {"robot"}
    filtered = events_frame(spark, [r for r in rows if r[5] not in heavy])
    in_range = filtered.where(F.col("shard_date").between(GOLDEN_START, GOLDEN_END))
    summary = event_summary(in_range, "UTC")
    expected = {
        "daily_sessions_clean": reports.daily_sessions(in_range, "UTC"),
        "home_marketing_clean": reports.home_marketing(summary),
        "top_banners_clean": reports.top_banners(summary),
        "daily_purchases_clean": reports.daily_purchases(summary),
    }
    for name, report in expected.items():
        assert as_rows(read_report(spark, name, root)) == as_rows(report), name
        assert counts[name] == report.count()


def test_the_tables_test_device_is_left_out(spark, sf001):
    events = scan_shards(read_events(spark, f"{sf001}/app_events.parquet"), *jobs._window(spark, sf001, None, None))
    heavy = [r.user_pseudo_id for r in heavy_devices(events, 5.0).collect()]
    assert len(heavy) == 1
    counts = dict(jobs.refresh_reports_without_heavy_devices(spark, sf001).collect())
    assert set(counts) == {f"{n}_without_heavy_devices" for n in refresh.ALL_REPORTS}
    clean = events.where(F.col("user_pseudo_id").isNull() | (F.col("user_pseudo_id") != heavy[0]))
    expected = reports.home_marketing(event_summary(clean, "UTC"))
    assert as_rows(read_report(spark, "home_marketing_without_heavy_devices")) == as_rows(expected)
