"""Visits, funnels and activity on rows written out by hand."""

import datetime as dt

from eventide.operators import journeys

MINUTE = 60_000_000
EVENT = "user_pseudo_id string, platform string, event_name string, event_timestamp long"


def test_a_visit_continues_at_exactly_thirty_minutes(spark):
    times = [0, 30 * MINUTE, 30 * MINUTE, 60 * MINUTE + 1, -5 * MINUTE]
    rows = [("a", "IOS", "buy" if t == 0 else "view", t) for t in times] + [(None, "IOS", "buy", 0), ("b", None, "view", 7)]
    found = journeys.visits(spark.createDataFrame(rows, EVENT), "buy").collect()
    assert sorted(map(tuple, found)) == [
        ("a", -5 * MINUTE, 30 * MINUTE, True), ("a", 60 * MINUTE + 1, 60 * MINUTE + 1, False), ("b", 7, 7, False),
    ]


def test_funnel_steps_must_be_in_order_on_one_platform(spark):
    rows = [
        ("a", "IOS", "view", 5), ("a", "IOS", "cart", 5), ("a", "IOS", "pay", 4),
        ("b", "IOS", "cart", 1), ("b", "IOS", "view", 2), ("b", "WEB", "cart", 3),
        ("c", None, "view", 1), (None, "IOS", "view", 1),
    ]
    found = journeys.funnel(spark.createDataFrame(rows * 2, EVENT), ("view", "cart", "pay")).collect()
    assert sorted(map(tuple, found)) == [
        ("IOS", 1, "view", 2, 100.0, None), ("IOS", 2, "cart", 1, 50.0, 50.0), ("IOS", 3, "pay", 0, 0.0, 0.0),
    ]


def test_active_users_keep_counting_until_the_window_has_passed(spark):
    day = dt.date(2026, 1, 1)
    rows = [("a", day), ("a", day), ("a", day + dt.timedelta(5)), ("b", day + dt.timedelta(12)), (None, day)]
    activity = spark.createDataFrame(rows, "user string, date date")
    found = journeys.active_users(activity, day + dt.timedelta(11), day + dt.timedelta(40)).orderBy("date").collect()
    counts = [tuple(row)[1:4] for row in found]
    assert len(counts) == 30
    assert counts[:2] == [(0, 1, 1), (1, 1, 2)]
    assert counts[21:23] == [(0, 0, 2), (0, 0, 1)]
    assert counts[28:] == [(0, 0, 1), (0, 0, 0)] and found[-1]["stickiness"] is None
