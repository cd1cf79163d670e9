"""The clean event log: where each row goes, and that a clean log stays as it is."""

import datetime as dt

from eventide.plans import cleaning, jobs
from eventide.schema import EXPORT_SCHEMA
from tests.fixtures import event, param


def test_events_go_where_the_first_reason_sends_them(spark, tmp_path):
    twice = [param("k", "a"), param("k", "b")]
    events = [
        event(5, 5, 1, "fine", "IOS", "u"), event(5, 5, 1, "fine", "IOS", "u"), event(5, 5, 1, "fine", "IOS", None),
        event(5, 2, 1, "three days late", "IOS", "u"), event(5, 1, 1, "four days late", "IOS", "u", twice),
        event(5, 5, 16, "tomorrow in Taipei", "IOS", "u"), event(5, 4, 17, "today in Taipei", "IOS", "u", [param(None), param(None)]),
        event(6, 6, 1, "ambiguous", "IOS", "u", twice), event(6, 6, 1, "ambiguous", "IOS", "u", twice),
    ]
    export = spark.createDataFrame([(*row, *[None] * 6) for row in events], EXPORT_SCHEMA)
    root = str(tmp_path)
    day5, day6 = dt.date(2020, 6, 5), dt.date(2020, 6, 6)
    got = sorted(tuple(r) for r in cleaning.clean_event_log(export, "Asia/Taipei", root).collect())
    assert got == [(day5, 7, 1, 2, 0, 4), (day6, 2, 1, 0, 1, 0)]
    aside = cleaning.read_events_set_aside(spark, root)
    assert aside.columns == [*EXPORT_SCHEMA.fieldNames(), "reason"]
    assert {(r["event_name"], r["reason"]) for r in aside.collect()} == {
        ("four days late", "bad_clock"), ("tomorrow in Taipei", "bad_clock"), ("ambiguous", "repeated_key"),
    }


def test_cleaning_twice_removes_nothing(spark, odd, tmp_path):
    root = str(tmp_path)
    first = cleaning.clean_event_log(jobs._export(spark, odd, EXPORT_SCHEMA), "Asia/Taipei", root).collect()
    clean = cleaning.read_clean_events(spark, root)
    assert clean.schema == EXPORT_SCHEMA
    assert clean.count() == sum(r["clean"] for r in first)
    again = cleaning.clean_event_log(clean, "Asia/Taipei", root).collect()
    assert sorted((r["shard_date"], r["stored"], 0, 0, 0, r["clean"]) for r in again) == sorted(map(tuple, again))
    assert all(r["stored"] == r["clean"] for r in again)
    assert cleaning.read_clean_events(spark, root).exceptAll(clean).isEmpty()


def test_rows_without_a_copy_are_stored_by_the_task_that_reads_them(spark, tmp_path):
    events = [event(5, 5, 1, f"event {n}", "IOS", "u") for n in range(40)]
    export = spark.createDataFrame([(*row, *[None] * 6) for row in events], EXPORT_SCHEMA).coalesce(1)
    cleaning.clean_event_log(export, "Asia/Taipei", str(tmp_path))
    stored = cleaning.read_clean_events(spark, str(tmp_path))
    # A shuffle would have mixed the rows.
    assert [r["event_name"] for r in stored.collect()] == [f"event {n}" for n in range(40)]
