"""Learn from past weeks which users will buy in the coming one.

Each of several earlier cutoffs shows what users had done until then and who
bought in the week after it, all of it before the cutoff that is asked for. A
logistic regression learns from them and scores every user at that cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.filters import name_in
from eventide.plans.events import PURCHASE, SESSION_START
from eventide.sources.storage import ensure_checkpoint_dir

USER = "user_pseudo_id"
# What is counted of each user and day.
ACTIONS = {
    "events": None,
    "sessions": (SESSION_START,),
    "views": ("view_item",),
    "cart_steps": ("add_to_cart", "begin_check", "checkout_progress"),
    "purchases": (PURCHASE,),
}
# Trailing days over which actions are counted, beside a user's whole past.
RECENT_DAYS = (7, 28)
AHEAD_DAYS = 7
PAST_CUTOFFS = 4


def user_days(events: DataFrame) -> DataFrame:
    """Each user's actions per shard: at most one row per user and day, however active the user."""
    return events.where(F.col(USER).isNotNull()).groupBy(USER, "shard_date").agg(
        *[(F.count_if(name_in(*names)) if names else F.count(F.lit(1))).alias(action) for action, names in ACTIONS.items()]
    )


def user_features(days: DataFrame, cutoffs: list[dt.date], first: dt.date) -> DataFrame:
    """What each user had done up to each cutoff, and whether they ``bought`` in the days after it.

    One row per cutoff and user with a row up to it. Counts over the whole past are
    taken per day since ``first``, so that cutoffs with a longer past compare.
    """
    age = F.datediff("cutoff", "shard_date")
    past = age >= 0

    def total(action: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(action)).otherwise(0))

    known_days = F.datediff("cutoff", F.lit(first)) + 1
    counts = [F.log1p(total(a, past) * 28 / known_days).alias(f"{a}_all") for a in ACTIONS]
    counts += [F.log1p(total(a, past & (age < n))).alias(f"{a}_{n}") for a in ACTIONS for n in RECENT_DAYS]
    at_cutoffs = days.withColumn("cutoff", F.explode(F.array(*[F.lit(day) for day in cutoffs])))
    return at_cutoffs.where(age >= -AHEAD_DAYS).groupBy("cutoff", USER).agg(
        *counts,
        F.log1p(F.min(F.when(past, age))).alias("days_away"),
        F.log1p(F.count_if(past)).alias("active_days"),
        (total("purchases", ~past) > 0).alias("bought"),
    ).where(F.col("days_away").isNotNull())


def likely_buyers(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per user seen up to the shard ``cutoff``: the learned chance to buy in the week after it, and whether they did.

    Later shards only tell ``bought``; no score depends on them. If nobody bought in the
    weeks to learn from, all scores are 0.
    """
    ensure_checkpoint_dir(events.sparkSession)
    days = user_days(events).checkpoint()
    past = days.where(F.col("shard_date") <= F.lit(cutoff))
    first = past.agg(F.min("shard_date")).first()[0] or cutoff
    earlier = [cutoff - dt.timedelta(days=AHEAD_DAYS * (n + 1)) for n in range(PAST_CUTOFFS)]
    examples = user_features(past, earlier, first).checkpoint()
    users = user_features(days, [cutoff], first)
    if examples.where("bought").isEmpty():
        return users.select(USER, F.lit(0.0).alias("score"), "bought")
    inputs = VectorAssembler(inputCols=[c for c in examples.columns if c not in ("cutoff", USER, "bought")], outputCol="features")
    model = LogisticRegression(regParam=0.02, labelCol="label").fit(
        inputs.transform(examples).select("features", F.col("bought").cast("double").alias("label"))
    )
    scored = model.transform(inputs.transform(users))
    return scored.select(USER, vector_to_array("probability")[1].alias("score"), "bought")
