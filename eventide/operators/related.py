"""What is often chosen by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items of one user that a task pairs with all the others at a time.
ITEMS_AT_ONCE = 1_000


def related_items(views: DataFrame, k: int, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """For each item of ``views(user, item)``, the ``k`` items that most of its users viewed too.

    ``place`` counts from 1, most ``shared_users`` first, then by item in code-point
    order. Repeated rows don't matter, and rows with a null are left out. Every user
    counts: the items of one with very many are dealt to several tasks, each of
    which pairs its part with all of them.
    """
    chosen = views.where(F.col("user").isNotNull() & F.col("item").isNotNull()).select("user", "item").distinct()
    parts = chosen.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / items_at_once).cast("int").alias("parts"), F.count(F.lit(1)).alias("items"))
    several = chosen.join(parts.where("items > 1").select("user", "parts"), "user")
    dealt = several.select("user", "item", F.pmod(F.xxhash64("item"), "parts").cast("int").alias("part"))
    others = several.select("user", F.col("item").alias("related_item"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    shared = (
        dealt.join(others, ["user", "part"]).where(F.col("item") != F.col("related_item"))
        .groupBy("item", "related_item").agg(F.count(F.lit(1)).alias("shared_users"))
    )
    order = Window.partitionBy("item").orderBy(F.col("shared_users").desc(), "related_item")
    return shared.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select(
        "item", "place", "related_item", "shared_users"
    )
