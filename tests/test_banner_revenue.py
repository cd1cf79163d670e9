"""Purchases credited to earlier clicks: a join in time, by brute force and on worked-out rows."""

import random

import pytest

from eventide.operators.joins import join_latest_before
from eventide.plans import reports
from tests.fixtures import event, events_frame, param


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_latest_before_agrees_with_brute_force(spark, span):
    """Few users and times, so that there are many ties; one user has most rows."""
    rng = random.Random(span)

    def rows(n):
        return [(rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, *range(-5, 60)]), rng.choice("xyz"), i % 3) for i in range(n)]

    wanted, earlier = rows(150), rows(80)
    found = join_latest_before(
        spark.createDataFrame(wanted, "key string, time long, found string, row int"),
        spark.createDataFrame(earlier, "key string, time long, topic string, store int"), "key", "time", within=9, span=span,
    )

    def best(key, time):
        known = [x for x in earlier if key is not None and x[0] == key and None not in (time, x[1]) and 0 <= time - x[1] <= 9]
        return min(((-t, topic, store) for _, t, topic, store in known), default=None)

    want = [(*row, best(row[0], row[1])) for row in wanted]
    got = [(*row[:4], (-row[4][0], *row[4][1:]) if row[4] else None) for row in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def click(day, hour, user, text):
    return event(day, day, hour, "mt_home_banner_click", "IOS", user, [param("content", text)])


def buy(day, hour, user, amount=None):
    return event(day, day, hour, "ecommerce_purchase", "IOS", user, [param("value", double=amount)] if amount else [])


def test_a_purchase_is_credited_to_the_last_click_of_a_week(spark):
    rows = [
        click(1, 5, "u1", "SOGO Banner@{a}"), click(2, 5, "u1", "SOGO Banner@{b}"), click(2, 5, "u1", "SOGO Banner@{c}"),
        click(9, 6, "u1", "SOGO Banner@{late}"), click(3, 1, "u1", "SOGO Banner@{null}"), click(1, 1, None, "Banner@{a}"),
        buy(2, 4, "u1", 1.0), buy(2, 5, "u1", 2.0), buy(2, 5, "u1", 2.0), buy(9, 5, "u1"), buy(10, 4, "u2", 8.0), buy(1, 2, None, 16.0),
    ]
    got = sorted(tuple(r) for r in reports.banner_revenue(events_frame(spark, rows)).collect())
    assert got == [("a", "Others", 1, 0, 0.0), ("a", "SOGO", 1, 1, 1.0), ("b", "SOGO", 1, 3, 4.0), ("c", "SOGO", 1, 0, 0.0), ("late", "SOGO", 1, 0, 0.0)]
