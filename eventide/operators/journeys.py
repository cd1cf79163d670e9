"""What users do over time: activity, return, steps in order and visits.

Repeated rows change none of these results. Each reduces a user's events to a
few rows per day inside every task before it shuffles, so that a device with a
large share of all events is no heavier than others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VISIT_GAP_MICROS = 30 * 60 * 1_000_000


def first_rows(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """For each non-null ``key``, its row with the smallest ``order`` columns, compared in turn; nulls come last."""
    compared = F.struct(*[part for name in order for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    found = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(compared).alias("first"))
    return found.select(key, *[F.col(f"first.{name}") for name in order])


def active_users(activity: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct users of ``activity(user, date)`` per day and per trailing 7 and 28 days, for each calendar day.

    An active day makes its user count from then until the window has passed or
    the user is active again. Only the changes in these counts are added up.
    """
    days = activity.where(F.col("user").isNotNull()).select("user", "date").distinct()
    again = F.lead("date").over(Window.partitionBy("user").orderBy("date"))

    def change(day, daily, weekly, monthly):
        return F.struct(
            day.alias("date"), F.lit(daily).alias("daily"), F.lit(weekly).alias("weekly"), F.lit(monthly).alias("monthly")
        )

    date = F.col("date")
    changes = days.withColumn("again", again).select(
        F.inline(
            F.array(
                change(date, 1, 1, 1),
                change(F.date_add(date, 1), -1, 0, 0),
                change(F.least(F.date_add(date, 7), "again"), 0, -1, 0),
                change(F.least(F.date_add(date, 28), "again"), 0, 0, -1),
            )
        )
    )
    counts = ("daily", "weekly", "monthly")
    calendar = activity.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    # Changes before the first day are one row, so the running sum reads one row per calendar day.
    per_day = (
        changes.where(F.col("date") <= F.lit(end))
        .unionByName(calendar.select("date", *[F.lit(0).alias(name) for name in counts]))
        .groupBy(F.greatest("date", F.lit(start)).alias("date"))
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("date", *[F.sum(name).over(running).alias(f"{name}_users") for name in counts])
    return totals.withColumn("stickiness", F.try_divide("daily_users", "monthly_users").cast("double"))


def retention(activity: DataFrame) -> DataFrame:
    """Users of ``activity(user, date)`` by their first day, and how many were active so many days later."""
    days = activity.where(F.col("user").isNotNull()).select("user", "date").distinct()
    first = F.min("date").over(Window.partitionBy("user"))
    counts = (
        days.withColumn("cohort_date", first)
        .groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_date"))
    return counts.select(
        "cohort_date", "days_later", size.alias("cohort_size"), "users", (F.col("users") / size * 100).alias("retention_pct")
    )


def funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Users per platform who took the first steps in order, for each step.

    ``events`` has ``platform``, ``user_pseudo_id``, ``event_name`` and
    ``event_timestamp``. A user reaches a step at its earliest time that isn't
    before they reached the step before.
    """
    keys = ["platform", "user_pseudo_id"]
    known = events.where(F.col("platform").isNotNull() & F.col("user_pseudo_id").isNotNull())
    reached, counts = None, None
    for place, name in enumerate(steps, 1):
        taken = known.where(F.col("event_name") == F.lit(name)).select(*keys, "event_timestamp")
        if reached is not None:
            taken = taken.join(reached, keys).where(F.col("event_timestamp") >= F.col("since"))
        reached = taken.groupBy(*keys).agg(F.min("event_timestamp").alias("since")).checkpoint()
        users = reached.groupBy("platform").agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(place))
        counts = users if counts is None else counts.unionByName(users)
    per_platform = counts.groupBy("platform").agg(
        *[F.coalesce(F.max(F.when(F.col("step") == place, F.col("users"))), F.lit(0)).alias(f"users_{place}") for place in range(1, len(steps) + 1)]
    )
    rows = [
        F.struct(
            F.lit(place).alias("step"),
            F.lit(name).alias("event_name"),
            F.col(f"users_{place}").alias("users"),
            (F.col(f"users_{place}") / F.col("users_1") * 100).alias("pct_of_first"),
            (F.try_divide(f"users_{place}", f"users_{place - 1}") * 100 if place > 1 else F.lit(None).cast("double")).alias("pct_of_previous"),
        )
        for place, name in enumerate(steps, 1)
    ]
    return per_platform.select("platform", F.inline(F.array(*rows)))


def _span(time: Column, length: int) -> Column:
    """The number of the span of ``length`` microseconds that holds ``time``."""
    return ((time - F.pmod(time, F.lit(length))) / length).cast("long")


def _visited_spans(events: DataFrame, gap: int, *measures: Column) -> DataFrame:
    """Each user's spans of length ``gap`` that have events, with the number of the visit they belong to.

    A visit goes on while no event comes more than ``gap`` after the one before.
    Events of one user within the same span always belong together, so they are
    combined first: ``first`` and ``last`` time and the ``measures``.
    """
    time = F.col("event_timestamp")
    spans = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy(F.col("user_pseudo_id").alias("user"), _span(time, gap).alias("span"))
        .agg(F.min(time).alias("first"), F.max(time).alias("last"), *measures)
    )
    order = Window.partitionBy("user").orderBy("span")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True)).cast("int")
    return (
        spans.withColumn("begins", begins)
        .withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("begins")
    )


def visits(events: DataFrame, goal: str, gap: int = VISIT_GAP_MICROS) -> DataFrame:
    """One row per visit: ``user``, first and last time in microseconds, and whether it had a ``goal`` event.

    A visit goes on while no event comes more than ``gap`` after the one before.
    """
    spans = _visited_spans(events, gap, F.max(F.col("event_name") == F.lit(goal)).alias("reached"))
    return (
        spans.groupBy("user", "visit")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("reached").alias("reached"))
        .drop("visit")
    )


def screen_moves(events: DataFrame, gap: int = VISIT_GAP_MICROS) -> DataFrame:
    """How often each ``next_screen`` comes directly after ``screen`` in a visit.

    ``events`` has ``user_pseudo_id``, ``event_timestamp`` and ``screen``, which is null
    where no screen was viewed; such events still keep a visit going. Screens at the same
    time are taken in code-point order, and a screen seen several times in a row is one
    stay. A null ``screen`` is the start of a visit, a null ``next_screen`` its end.

    Moves inside a span are found there, and each span hands on only its first and last
    screen, so that a device with very many events is split by time.
    """
    time, screen = F.col("event_timestamp"), F.col("screen")
    inside = Window.partitionBy("user_pseudo_id", _span(time, gap)).orderBy(time, screen)
    seen = events.where(F.col("user_pseudo_id").isNotNull() & screen.isNotNull())
    within_spans = seen.select(screen, F.lead(screen).over(inside).alias("next_screen")).where(screen != F.col("next_screen"))

    viewed = F.when(screen.isNotNull(), F.struct(time, screen))
    spans = _visited_spans(events, gap, F.min(viewed).alias("entry"), F.max(viewed).alias("exit"))
    order = Window.partitionBy("user", "visit").orderBy("span")
    ends = spans.where(F.col("entry").isNotNull()).select(
        F.lag("exit.screen").over(order).alias("before"), F.col("entry.screen").alias("entry"),
        F.col("exit.screen").alias("exit"), F.lead("entry.screen").over(order).isNull().alias("over"),
    )

    def move(start: Column, end: Column) -> Column:
        return F.struct(start.alias("screen"), end.alias("next_screen"))

    arrives = F.when(~F.col("before").eqNullSafe(F.col("entry")), move(F.col("before"), F.col("entry")))
    leaves = F.when(F.col("over"), move(F.col("exit"), F.lit(None).cast("string")))
    between_spans = ends.select(F.inline(F.array_compact(F.array(arrives, leaves))))
    return within_spans.unionByName(between_spans).groupBy("screen", "next_screen").agg(F.count(F.lit(1)).alias("moves"))


def followed_searches(actions: DataFrame, outcomes: dict[str, str], within: int = VISIT_GAP_MICROS) -> DataFrame:
    """Each search of ``actions(user, time, term, event_name)``, and which outcomes followed it.

    Rows with a ``term`` are searches; equal ones are one search. ``outcomes`` gives a column
    name for each event name. An outcome follows a search if it comes at the same time or
    up to ``within`` microseconds later, and before the user's next later search.
    """
    time, is_search = F.col("time"), F.col("term").isNotNull()
    # What follows a search lies in its own span or the next one, so each row is also sent to the span before its own.
    sent = actions.where(F.col("user").isNotNull()).distinct().select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")
    )
    latest_first = Window.partitionBy("user", _span(time, within) - F.col("ahead")).orderBy(time.desc())
    from_now = latest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    until = F.least(time + within, F.min(F.when(is_search, time)).over(later) - 1)
    followed = [
        F.coalesce(F.min(F.when(F.col("event_name") == F.lit(name), time)).over(from_now) <= until, F.lit(False)).alias(column)
        for name, column in outcomes.items()
    ]
    return sent.select("user", "time", "term", "ahead", *followed).where(is_search & (F.col("ahead") == 0)).drop("ahead")


def left_in_carts(actions: DataFrame, now: int, within: int, wait: int) -> DataFrame:
    """Items that users left in their carts and should be reminded of: ``user``, ``item`` and ``last_added``.

    ``actions`` has ``user``, ``item`` and the times ``added``, ``bought`` and ``reminded``, one of
    them in each row. An item is left if it was last added at most ``within`` microseconds
    before ``now`` and its user has bought nothing since. Users are due if they added a left
    item last at least ``wait`` ago and weren't reminded since.

    Only the latest times of each user and item are brought together, so a user has no
    more rows there than there are items.
    """
    times = ("added", "bought", "reminded")
    recent = F.coalesce(*times).between(now - within, now)
    latest = actions.where(F.col("user").isNotNull() & recent).groupBy("user", "item").agg(*[F.max(name).alias(name) for name in times])
    own = Window.partitionBy("user")

    def not_since(event: str, time: str) -> Column:
        return F.coalesce(F.col(event) < F.col(time), F.lit(True))

    left = (
        latest.withColumns({name: F.max(name).over(own) for name in ("bought", "reminded")})
        .where(F.col("item").isNotNull() & F.col("added").isNotNull() & not_since("bought", "added"))
        .withColumn("newest", F.max("added").over(own))
    )
    due = (F.col("newest") <= now - wait) & not_since("reminded", "newest")
    return left.where(due).select("user", "item", F.col("added").alias("last_added"))


def weekday_volumes(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Events per name, platform and calendar day beside the median of that weekday in the four weeks before."""
    keys = ["event_name", "platform"]
    counts = events.where(F.col("platform").isNotNull()).groupBy(*keys, "shard_date").agg(F.count(F.lit(1)).alias("events"))
    # Each count is sent to its own day and to the same weekday of the next four weeks; each pair has a zero on every day.
    weeks = F.explode(F.sequence(F.lit(0), F.lit(4))).alias("weeks")
    sent = counts.select(*keys, "shard_date", "events", weeks).select(
        *keys, F.date_add("shard_date", F.col("weeks") * 7).alias("date"), "weeks", "events"
    )
    zeros = counts.select(*keys).distinct().select(
        *keys, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"), F.lit(0).alias("weeks"), F.lit(0).cast("long").alias("events")
    )
    past = [F.coalesce(F.max(F.when(F.col("weeks") == week, F.col("events"))), F.lit(0)) for week in range(1, 5)]
    middle = (past[0] + past[1] + past[2] + past[3] - F.greatest(*past) - F.least(*past)) / 2
    return (
        sent.unionByName(zeros)
        .where(F.col("date").between(F.lit(start), F.lit(end)))
        .groupBy("date", *keys)
        .agg(F.sum(F.when(F.col("weeks") == 0, F.col("events"))).alias("events"), middle.alias("usual"))
        .withColumn("ratio", F.try_divide("events", "usual"))
    )
