"""Operators against brute-force answers on rows the tests build."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import aggregates, filters, joins, ordering, quality, sets, windows
from tests.fixtures import event, events_frame, param


def test_number_rows_matches_a_sort_in_python(spark):
    rng = random.Random(7)
    rows = [(f"t{rng.randrange(50)}", f"s{rng.randrange(5)}", rng.randrange(20)) for _ in range(400)]
    rows = list({(t, s): (t, s, c) for t, s, c in rows}.values())
    frame = spark.createDataFrame(rows, "topic string, store string, clicks long").repartition(5)
    order = [F.col("clicks").desc(), F.col("topic").asc(), F.col("store").asc()]
    got = [tuple(r) for r in ordering.sort_rows(frame, order).collect()]
    expected = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    assert got == [(i + 1, *r) for i, r in enumerate(expected)]


def test_top_k_breaks_ties_at_the_cut(spark):
    rows = [(f"topic{i:02d}", "SOGO", 5) for i in range(31)]
    frame = spark.createDataFrame(rows, "topic string, store string, clicks long")
    got = ordering.top_k(frame, 30, [F.col("clicks").desc(), F.col("topic"), F.col("store")]).collect()
    assert [r.topic for r in got] == [f"topic{i:02d}" for i in range(30)]


def test_trim_leading_days(spark):
    days = [(dt.date(2026, 3, d), d) for d in (9, 3, 5, 4)]
    frame = spark.createDataFrame(days, "date date, sessions long")
    assert [r.date.day for r in ordering.trim_leading_days(frame).orderBy("date").collect()] == [5, 9]
    short = spark.createDataFrame(days[:2], "date date, sessions long")
    assert ordering.trim_leading_days(short).count() == 0


def test_share_within_group_nulls_a_group_with_a_negative_row(spark):
    rows = [("A", "x", 1), ("A", "y", 3), ("B", "x", 2), ("B", "keyboard", -1), ("C", "x", 0)]
    frame = spark.createDataFrame(rows, "platform string, source string, searches long")
    got = {(r.platform, r.source): r.share for r in windows.share_within_group(frame, "platform", "searches").collect()}
    assert got == {("A", "x"): 25.0, ("A", "y"): 75.0, ("B", "x"): None, ("B", "keyboard"): None, ("C", "x"): None}


def test_residual_count_over_both_sides(spark):
    total = spark.createDataFrame([("A", 5), ("B", 1)], "platform string, searches long")
    parts = spark.createDataFrame([("B", 3), ("C", 2)], "platform string, recorded long")
    got = sorted(tuple(r) for r in joins.residual_count(total, parts, "platform", "searches", "recorded", "keyboard").collect())
    assert got == [("A", 5, 0, 5), ("B", 1, 3, -2), ("C", 0, 2, -2)]


def test_rate_per_baseline_is_null_without_baseline(spark):
    counts = spark.createDataFrame([("search", "A", 3), ("search", "W", 2)], "event_name string, platform string, events long")
    base = spark.createDataFrame([("A", 4)], "platform string, sessions long")
    got = {r.platform: (r.sessions, r.rate) for r in joins.rate_per_baseline(counts, base, "platform", "events", "sessions").collect()}
    assert got == {"A": (4, 0.75), "W": (0, None)}


def test_count_pivot_wide_and_long(spark):
    rows = [("a", "IOS"), ("a", "IOS"), ("a", None), (None, "IOS"), ("b", "ANDROID")]
    frame = spark.createDataFrame(rows, "event_name string, platform string")
    long = sorted(tuple(r) for r in aggregates.count_pivot(frame, "event_name", "platform").collect())
    assert long == [("a", "IOS", 2), ("b", "ANDROID", 1)]
    wide = sorted(tuple(r) for r in aggregates.count_pivot(frame, "event_name", "platform", ["ANDROID", "IOS"]).collect())
    assert wide == [("a", 0, 2), ("b", 1, 0)]


def test_count_by_platform_keeps_the_null_group(spark):
    frame = spark.createDataFrame([("s", None), ("s", "IOS"), ("s", None)], "event_name string, platform string")
    got = sorted(((r.platform or ""), r["count"]) for r in aggregates.count_by_platform(frame).collect())
    assert got == [("", 2), ("IOS", 1)]


def test_append_labelled_row_matches_columns_by_name(spark):
    table = spark.createDataFrame([("A", "x", 1)], "platform string, source string, searches long")
    extra = spark.createDataFrame([(2, "A")], "searches long, platform string")
    got = sorted((tuple(r) for r in sets.append_labelled_row(table, extra).collect()), key=repr)
    assert sorted(got, key=lambda r: r[2]) == [("A", "x", 1), ("A", None, 2)]


def test_explode_params_numbers_entries_and_skips_empty_lists(spark):
    rows = [
        event(1, 1, 1, "a", "IOS", "u", [param("k1", "v"), param("k2", integer=3)]),
        event(1, 1, 2, "b", "IOS", "u", []),
        event(1, 1, 3, "c", "IOS", "u", None),
    ]
    got = [tuple(r) for r in filters.explode_params(events_frame(spark, rows), ["event_name"]).orderBy("entry_index").collect()]
    assert got == [("a", 1, "k1", "v", None, None), ("a", 2, "k2", None, 3, None)]


def test_repeated_param_keys(spark):
    rows = [
        event(1, 1, 1, "a", "IOS", "u", [param("k", "1"), param("k", "2"), param("k", "3"), param("j")]),
        event(1, 1, 1, "a", "IOS", "u", [param("k", "1"), param("k", "2")]),
        event(1, 1, 2, "a", "IOS", "u", [param(None), param(None)]),
        event(1, 1, 3, "b", "IOS", "u", [param("k")]),
    ]
    got = [tuple(r) for r in quality.repeated_param_keys(events_frame(spark, rows)).collect()]
    assert got == [("a", "k", 2, 3)]


def test_duplicate_events_compare_nested_values_and_nan(spark):
    nan = float("nan")
    rows = [
        event(1, 1, 1, "a", None, "u", [param("v", double=nan)]),
        event(1, 1, 1, "a", None, "u", [param("v", double=nan)]),
        event(1, 1, 1, "a", None, "u", [param("v", double=1.0)]),
        event(2, 2, 1, "a", None, "u", None),
    ]
    got = sorted(tuple(r) for r in quality.duplicate_events(events_frame(spark, rows)).collect())
    assert got == [(dt.date(2020, 6, 1), 3, 2, 1), (dt.date(2020, 6, 2), 1, 1, 0)]


@pytest.mark.parametrize("most", [quality.MOST_SHARED_HASHES, 0])
def test_only_rows_that_may_have_a_copy_are_compared(spark, monkeypatch, most):
    monkeypatch.setattr(quality, "MOST_SHARED_HASHES", most)
    rows = [
        event(1, 1, 1, "zero", None, "u", [param("v", double=0.0)]),
        event(1, 1, 1, "zero", None, "u", [param("v", double=-0.0)]),
        event(1, 1, 1, "once", None, "u", [param("v", double=1.0)]),
        event(2, 2, 1, "once", None, "u", None),
    ]
    export = events_frame(spark, rows)
    single, others = quality.split_by_copies(export)
    assert [single.count(), others.count()] == ([2, 2] if most else [0, 4])
    got = sorted(tuple(r) for r in quality.duplicate_events(export).collect())
    assert got == [(dt.date(2020, 6, 1), 3, 2, 1), (dt.date(2020, 6, 2), 1, 1, 0)]


def test_shard_date_mismatch(spark):
    rows = [event(3, 2, 20, "a", None, None), event(3, 3, 1, "a", None, None), event(3, 3, 17, "a", None, None)]
    got = [tuple(r) for r in quality.shard_date_mismatch(events_frame(spark, rows), "Asia/Taipei").collect()]
    assert got == [(dt.date(2020, 6, 3), 3, 0, 1)]


def test_conversion_rate_keeps_days_with_both(spark):
    rows = [("d1", "ecommerce_purchase"), ("d1", "session_start"), ("d1", "session_start"), ("d2", "session_start"), ("d3", "ecommerce_purchase")]
    frame = spark.createDataFrame(rows, "day string, event string")
    got = [tuple(r) for r in aggregates.conversion_rate(frame, "day", "event", "ecommerce_purchase", "session_start").collect()]
    assert got == [("d1", 1, 2, 0.5)]
