"""Scores of likely buyers: good enough to aim by, and blind to what comes after the cutoff."""

import datetime as dt

from eventide.plans import buyers, jobs
from tests.fixtures import event, events_frame

CUTOFF = dt.date(2020, 6, 21)


def weekly_log():
    """Made-up users: a third buys every week, the others only look; one is new and one has no id."""
    rows = []
    for user in range(30):
        for day in range(1, 29):
            if (day + user) % 7 == 0:
                rows.append(event(day, day, 1, "session_start", "IOS", f"u{user}"))
                rows.append(event(day, day, 2, "ecommerce_purchase" if user % 3 == 0 else "view_item", "IOS", f"u{user}"))
    return rows + [event(25, 25, 1, "ecommerce_purchase", "IOS", "new"), event(5, 5, 1, "ecommerce_purchase", "IOS", None)]


def scores(spark, rows):
    return {r[0]: tuple(r)[1:] for r in buyers.likely_buyers(events_frame(spark, rows), CUTOFF).collect()}


def test_regular_buyers_score_higher_and_later_rows_change_no_score(spark):
    rows = weekly_log()
    got = scores(spark, rows)
    assert got.keys() == {f"u{user}" for user in range(30)}
    assert {user for user, (_, bought) in got.items() if bought} == {f"u{user}" for user in range(0, 30, 3)}
    assert min(s for s, bought in got.values() if bought) > max(s for s, bought in got.values() if not bought)
    assert all(0 <= score <= 1 for score, _ in got.values())

    later = [event(23, 2, 1, "ecommerce_purchase", "IOS", f"u{user}") for user in range(30)]
    changed = scores(spark, [row for row in rows if row[0] <= CUTOFF] + later)
    assert all(bought for _, bought in changed.values())
    assert all(abs(changed[user][0] - got[user][0]) < 1e-9 for user in got)


def test_without_buyers_to_learn_from_all_scores_are_zero(spark):
    looking = [row for row in weekly_log() if row[3] != "ecommerce_purchase"]
    assert {score for score, _ in scores(spark, looking).values()} == {0.0}
    assert scores(spark, []) == {}


def test_the_best_tenth_holds_as_many_buyers_as_the_most_active_tenth(spark, sf001):
    rows = jobs.likely_buyers(spark, sf001).collect()
    events = spark.read.parquet(f"{sf001}/app_events.parquet").where("shard_date <= '2026-04-07'")
    active = {r[0]: r[1] for r in events.groupBy("user_pseudo_id").count().collect() if r[0] is not None}
    assert {r["user_pseudo_id"] for r in rows} == active.keys()

    def found(key):
        return sum(r["bought"] for r in sorted(rows, key=key, reverse=True)[: len(rows) // 10])

    assert found(lambda r: r["score"]) >= 0.8 * found(lambda r: active[r["user_pseudo_id"]])
