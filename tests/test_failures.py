"""What must not be lost: unusual amounts, stored reports, old and rewritten files, repeated keys."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventide.functions import amounts, rules
from eventide.plans import jobs
from eventide.sources.reports import read_report, write_reports
from tests.fixtures import GOLDEN_ROWS, events_frame

START, END = dt.date(2020, 6, 1), dt.date(2020, 6, 5)


@pytest.mark.parametrize("values, total", [
    ([1e30, 5.0, 1e-10], 1e30), ([5.0, 1e-10], 5.0000000001), ([1e-10], 1e-10), ([math.inf, 5.0], math.inf),
    ([9e28] * 20, 1.8e30), ([0.1] * 10, 1.0), ([None], None), ([-3.0, 3.0], 0.0),
])
def test_every_amount_counts_in_any_order(spark, values, total):
    for ordered in (values, values[::-1]):
        frame = spark.createDataFrame([(x,) for x in ordered], "amount double")
        found = frame.agg(amounts.exact_sum(F.col("amount"))).first()[0]
        assert found == total if total is None or math.isinf(total) else math.isclose(found, total, rel_tol=1e-12)


def test_a_failed_refresh_leaves_all_stored_reports(spark, tmp_path):
    root = str(tmp_path)
    old = {name: spark.range(3).toDF(name) for name in ("one", "two")}
    write_reports(old, root)
    broken = spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("two"))
    with pytest.raises(Exception, match="stop"):
        write_reports({"one": spark.range(9).toDF("one"), "two": broken}, root)
    assert [read_report(spark, name, root).count() for name in old] == [3, 3]
    assert [len(list((tmp_path / name).iterdir())) for name in old] == [1, 1]


def test_strict_content_fails_whatever_is_read(spark, sf001):
    for read in (lambda rows: rows.count(), lambda rows: rows.select("event_name").collect()):
        with pytest.raises(Exception, match="repeated in one event"):
            read(jobs.event_param_strict(spark, sf001))


def test_more_rules_than_an_expression_could_hold(spark):
    rows = [("s", None, f"<{i}>", f"label {i}", i, i) for i in range(10_001)]
    table = spark.createDataFrame(rows, "rule_set string, event_name string, match_text string, label string, priority int, rule_id long")
    texts = spark.createDataFrame([("see <10000>",), ("none",)], "text string")
    label = rules.first_label(F.col("rules"), F.col("text"), F.lit("e"))
    assert [r[0] for r in texts.crossJoin(rules.ordered_rules(table, "s")).select(label).collect()] == ["label 10000", None]


def write(spark, rows, path, old_days=0):
    """Store events; ``old_days`` dates the files back, as if they had waited that long."""
    import os
    import time

    events_frame(spark, rows).coalesce(1).write.mode("append").parquet(str(path))
    for file in path.glob("*.parquet"):
        if old_days:
            past = time.time() - old_days * 86_400
            os.utime(file, (past, past))


def reports_agree(spark, folder):
    got = jobs.stream_daily_purchases(spark, str(folder), START, END).collect()
    assert got and sorted(got) == sorted(jobs.daily_purchases(spark, str(folder), START, END).collect())


def test_a_stream_over_a_folder_of_shards_takes_old_files(spark, tmp_path):
    table = tmp_path / "app_events.parquet"
    write(spark, [r for r in GOLDEN_ROWS if r[0].day >= 4], table)
    reports_agree(spark, tmp_path)
    late = tmp_path / "late"
    write(spark, [r for r in GOLDEN_ROWS if r[0].day < 4], late, old_days=10)
    for file in late.glob("*.parquet"):
        file.rename(table / file.name)
    reports_agree(spark, tmp_path)


def test_a_stream_over_one_file_notices_that_it_is_rewritten(spark, tmp_path):
    for place, rows in enumerate(([r for r in GOLDEN_ROWS if r[0].day >= 4], GOLDEN_ROWS)):
        write(spark, rows, tmp_path / f"made{place}")
        next((tmp_path / f"made{place}").glob("*.parquet")).replace(tmp_path / "app_events.parquet")
        reports_agree(spark, tmp_path)


def test_a_stream_without_input_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_top_banners(spark, str(tmp_path), START, END)
