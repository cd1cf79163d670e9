"""Reports do not depend on row order or partitioning of their input."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.plans import reports
from eventide.plans.events import event_summary
from tests.fixtures import GOLDEN_ROWS, event, events_frame, param


def shuffled_log(seed: int):
    rng = random.Random(seed)
    rows = list(GOLDEN_ROWS)
    platforms = ["ANDROID", "IOS", None, "WEB"]
    texts = ["Banner@{a}", "SOGO Banner@{b}", "f幣", None, "search_use history", "search_use ATT"]
    for _ in range(300):
        day = rng.randrange(1, 6)
        name = rng.choice(["session_start", "ecommerce_purchase", "mt_home_banner_click", "UIOperation", "search"])
        params = [param("content", rng.choice(texts)), param("value", double=rng.choice([0.0, 5.5, float("nan"), -2.0]))]
        rows.append(event(day, day, rng.randrange(24), name, rng.choice(platforms), rng.choice(["u1", "u2", None, "U3"]), params))
    rng.shuffle(rows)
    return rows


def build_all(frame):
    summary = event_summary(frame, "UTC")
    return {
        "daily_sessions": reports.daily_sessions(frame, "UTC"),
        "home_marketing": reports.home_marketing(summary),
        "events_per_session": reports.events_per_session(summary),
        "search_source_mix": reports.search_source_mix(summary),
        "daily_purchases": reports.daily_purchases(summary),
        "top_banners": reports.top_banners(summary),
    }


def canonical(frame):
    rows = []
    for row in frame.collect():
        rows.append(tuple(round(v, 9) if isinstance(v, float) else v for v in row))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_ignore_order_and_partitioning(spark, seed):
    rows = shuffled_log(seed)
    one = events_frame(spark, rows).coalesce(1)
    many = events_frame(spark, list(reversed(rows))).repartition(7, F.rand(seed))
    first, second = build_all(one), build_all(many)
    for name in first:
        assert canonical(first[name]) == canonical(second[name]), name


def test_first_launches_never_exceed_sessions(spark):
    frame = events_frame(spark, shuffled_log(3))
    for row in reports.daily_sessions(frame, "UTC").collect():
        assert 0 <= row.first_launches <= row.sessions


def test_search_mix_rows_sum_to_the_platform_searches(spark):
    frame = events_frame(spark, shuffled_log(4))
    summary = event_summary(frame, "UTC")
    mix = reports.search_source_mix(summary).groupBy("platform").agg(F.sum("searches").alias("n"))
    searches = reports.platform_searches(summary)
    joined = mix.join(searches, "platform", "full").collect()
    for row in joined:
        assert (row.n or 0) == (row.searches or 0)
