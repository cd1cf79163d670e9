"""The command line lists every job and runs one."""

import datetime as dt
import tempfile

import pytest

from eventide.__main__ import job_names, main
from eventide.plans import jobs


def test_every_job_is_listed():
    names = job_names()
    assert {"refresh_reports", "daily_purchases", "top_banners", "stream_daily_purchases"} <= set(names)
    assert not any(name.startswith("_") for name in names)


def test_runs_a_job_and_writes_its_rows(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/pairs"
    assert main(["count_by_keys", sf001, "--tz", "UTC", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_trailing_window_takes_its_end_date(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/window"
    assert main(["trailing_window", sf001, "--end", "2026-04-01", "--output", out]) == 0
    days = {r.shard_date for r in spark.read.parquet(out).select("shard_date").distinct().collect()}
    assert min(days).isoformat() == "2026-03-02" and max(days).isoformat() == "2026-04-01"


def test_without_dates_the_window_ends_at_the_newest_shard(spark, sf001):
    days = sorted(r.shard_date for r in jobs.scan_shards(spark, sf001).select("shard_date").distinct().collect())
    assert (days[0], days[-1], len(days)) == (dt.date(2026, 3, 15), dt.date(2026, 4, 14), 31)


def test_options_that_a_job_does_not_take_are_refused(sf001, capsys):
    with pytest.raises(SystemExit):
        main(["stream_intraday_purchases", sf001, "--start", "2020-01-01"])
    assert "does not take --start" in capsys.readouterr().err
