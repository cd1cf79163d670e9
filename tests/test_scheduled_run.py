"""The scheduled refresh: its range, what it lists, and what a failure at any point leaves."""

import datetime as dt

import pytest

from eventide.plans import jobs, refresh
from eventide.plans.settings import ALL_REPORTS
from eventide.sources import reports as stored
from eventide.sources.reports import read_report
from tests.fixtures import GOLDEN_ROWS, UTC, event, events_frame

RUN_TIME = dt.datetime(2020, 6, 5, 20, tzinfo=UTC)


def tables(spark, root):
    return {name: sorted((tuple(r) for r in read_report(spark, name, root).collect()), key=repr) for name in ALL_REPORTS}


def test_the_range_ends_on_the_run_date_in_its_zone(spark, tmp_path):
    outside = [event(6, 3, 4, "ecommerce_purchase", "IOS", "u1"), event(5, 3, 4, "ecommerce_purchase", "IOS", "u1", month=5)]
    events = events_frame(spark, GOLDEN_ROWS + outside)
    got = {r["report"]: tuple(r)[1:] for r in refresh.scheduled_run(events, RUN_TIME, "UTC", str(tmp_path)).collect()}
    now = tables(spark, str(tmp_path))
    label = "2020/05/06~2020/06/05"
    assert got == {name: (len(now[name]), name in ("daily_purchases", "top_banners"), "2020/6/5", label) for name in ALL_REPORTS}
    assert {row[0].day: row[1] for row in now["daily_purchases"]}[3] == 3
    later = refresh.scheduled_run(events, RUN_TIME, "Asia/Taipei", str(tmp_path)).first()
    assert (later["run_date"], later["range_label"]) == ("2020/6/6", "2020/05/07~2020/06/06")
    with pytest.raises(ValueError):
        refresh.scheduled_run(events, dt.datetime(2020, 6, 5), "UTC")


@pytest.mark.parametrize("failing", ["report", "publication"])
def test_a_failure_leaves_all_six_old_tables(spark, tmp_path, monkeypatch, failing):
    root = str(tmp_path)
    refresh.scheduled_run(events_frame(spark, GOLDEN_ROWS), RUN_TIME, "UTC", root)
    before = tables(spark, root)
    reading = read_report(spark, "daily_purchases", root)

    def stop(*_):
        raise RuntimeError("stopped on purpose")

    if failing == "report":
        monkeypatch.setitem(refresh.BUILDERS, "top_banners", stop)
    else:
        monkeypatch.setattr(stored, "create_file", stop)
    with pytest.raises(RuntimeError, match="on purpose"):
        refresh.scheduled_run(events_frame(spark, GOLDEN_ROWS[:9]), RUN_TIME, "UTC", root)
    assert tables(spark, root) == before
    monkeypatch.undo()
    refresh.scheduled_run(events_frame(spark, GOLDEN_ROWS[:9]), RUN_TIME, "UTC", root)
    assert tables(spark, root)["top_banners"] == []
    assert sorted(map(tuple, reading.collect())) == before["daily_purchases"]


def test_only_the_shards_of_the_range_are_opened(spark, tmp_path):
    """Shards outside the range aren't even Parquet, and the newest one is known by its folder."""
    table = tmp_path / "app_events.parquet"
    events_frame(spark, GOLDEN_ROWS).write.partitionBy("shard_date").parquet(str(table))
    for day in ("2020-04-01", "2020-05-06"):
        (table / f"shard_date={day}").mkdir()
        (table / f"shard_date={day}" / "part-0.parquet").write_text("not an event file")
    assert jobs.scan_shards(spark, str(tmp_path)).count() == len(GOLDEN_ROWS)
