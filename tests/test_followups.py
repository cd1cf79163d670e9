"""Screens in a row, what follows a search, items left in carts and the exact median, on small rows made up here."""

import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from eventide.functions.text import search_key
from eventide.operators import journeys
from eventide.operators.ordering import exact_median
from eventide.plans import jobs
from eventide.schema import EXPORT_SCHEMA
from eventide.sources import read_report

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def test_screen_moves_agree_with_a_walk_through_each_visit(spark):
    rng = random.Random(5)
    rows = [(f"u{rng.randint(0, 3)}", rng.randint(-300, 900) * 2 * MINUTE, rng.choice(["A", "B", "É", None, None])) for _ in range(400)]
    rows += rows[:50] + [(None, 0, "A"), ("quiet", 0, None)]
    by_user = defaultdict(set)
    for user, time, screen in rows:
        if user:
            by_user[user].add((time, screen or ""))
    want = Counter()
    for own in by_user.values():
        before, place = None, None
        for time, screen in sorted(own):
            if before is not None and time - before > 30 * MINUTE:
                want[place, None] += place is not None
                place = None
            if screen and screen != place:
                want[place, screen] += 1
                place = screen
            before = time
        want[place, None] += place is not None
    found = journeys.screen_moves(spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp long, screen string"))
    assert {(a, b): n for a, b, n in found.collect()} == {move: n for move, n in want.items() if n}


def test_followed_searches_agree_with_brute_force(spark):
    rng = random.Random(8)
    rows = set()
    for _ in range(500):
        name = rng.choice(["search", "view", "buy"])
        rows.add((f"u{rng.randint(0, 4)}", rng.randint(-90, 900) * MINUTE, rng.choice("xyz") if name == "search" else None, name))
    want = []
    for user, time, term, name in rows:
        if term:
            later = min((t for u, t, other, _ in rows if u == user and other and t > time), default=10**18)
            after = {n for u, t, _, n in rows if u == user and time <= t <= time + 30 * MINUTE and t < later}
            want.append((user, time, term, "view" in after, "buy" in after))
    actions = spark.createDataFrame([*rows, *rows, (None, 0, "x", "search")], "user string, time long, term string, event_name string")
    found = journeys.followed_searches(actions, {"view": "viewed", "buy": "bought"})
    assert sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize(
    ("actions", "left"),
    [
        ([("i", 5, 0, 0)], ["i"]),
        ([("i", 5, 0, 0), ("i", 5, 0, 0), ("j", 1, 0, 0)], ["i", "j"]),
        ([("i", 5, 0, 0), ("j", 0.5, 0, 0)], []),  # still choosing
        ([("i", 168, 0, 0), ("j", 168.1, 0, 0)], ["i"]),  # a week counts, more doesn't
        ([("i", 5, 0, 0), (None, 0, 5, 0)], []),  # bought at the same time
        ([("i", 5, 0, 0), ("j", 3, 0, 0), (None, 0, 4, 0)], ["j"]),
        ([("i", 5, 0, 0), (None, 0, 0, 4)], []),  # reminded already
        ([("i", 5, 0, 0), (None, 0, 0, 4), ("j", 3, 0, 0)], ["i", "j"]),  # added more since the reminder
        ([("i", 5, 0, 0), (None, 0.5, 0, 0), (None, 0, -1, -1)], ["i"]),  # no item, and events after now
    ],
)
def test_carts_are_left_until_bought_or_reminded(spark, actions, left):
    """Each action names an item and how many hours ago it was added, something bought, or a reminder sent."""
    now = 1000 * HOUR
    rows = [("u", item, *[int(now - ago * HOUR) if ago else None for ago in times]) for item, *times in actions]
    frame = spark.createDataFrame(rows, "user string, item string, added long, bought long, reminded long")
    assert sorted(row["item"] for row in journeys.left_in_carts(frame, now, 168 * HOUR, HOUR).collect()) == left


@pytest.mark.parametrize("values", [[], [3.0], [1.0, 2.0], [5.0] * 9 + [1.0, 7.0], [float(x * x % 101) for x in range(200)]])
def test_exact_median(spark, values):
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(5)
    assert exact_median(rows, "v") == (median(values) if values else None)


def test_spellings_of_a_search_are_one(spark):
    texts = ["  Ｒed　  SHOES\t", "red shoes", " ", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(search_key("t")).collect()
    assert [row[0] for row in found] == ["red shoes", "red shoes", "", ""]


def test_suspicious_purchases_are_stored_whole(spark, sf001):
    daily = jobs.revenue_outliers(spark, sf001).agg({"suspicious": "sum"}).first()[0]
    stored = read_report(spark, "suspicious_purchases")
    assert stored.columns == [*EXPORT_SCHEMA.fieldNames(), "amount"]
    assert stored.count() == daily > 0
