"""Joins of small aggregates (series side by side, ratios to a baseline, remainders), and a join in time.

But for the join in time, every join here runs after aggregation, on tables keyed
by day, category or platform. Adaptive execution measures them at run time and broadcasts the
small side when it is below the broadcast threshold; beyond it the plan stays
a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.sources.storage import ensure_checkpoint_dir

MICROS_PER_MINUTE = 60_000_000


def align_series(
    base: DataFrame, other: DataFrame, on: str | Sequence[str], fill: dict | None = None
) -> DataFrame:
    """``other`` beside ``base`` on ``base``'s keys; missing values take ``fill``."""
    joined = base.join(other, on=on, how="left")
    return joined.na.fill(fill) if fill else joined


def join_daily_revenue(
    conversion: DataFrame, revenue: DataFrame, day: str = "date", scale: float = 1e6
) -> DataFrame:
    """Daily revenue, divided by ``scale``, attached to every day of ``conversion``.

    A conversion day without revenue gets 0.
    """
    joined = conversion.join(revenue, on=day, how="left")
    return joined.withColumn(
        "revenue_millions", F.coalesce(F.col("revenue"), F.lit(0.0)) / F.lit(scale)
    )


def rate_per_baseline(
    counts: DataFrame,
    baseline: DataFrame,
    on: str,
    value: str,
    base: str,
    name: str = "rate",
) -> DataFrame:
    """Each count divided by the baseline of its group; NULL when the baseline is 0."""
    joined = counts.join(baseline, on=on, how="left").withColumn(
        base, F.coalesce(F.col(base), F.lit(0)).cast("long")
    )
    return joined.withColumn(name, F.try_divide(F.col(value), F.col(base)).cast("double"))


def residual_count(
    total: DataFrame, parts: DataFrame, on: str, total_col: str, parts_col: str, name: str
) -> DataFrame:
    """``total - parts`` per key over the keys of either side; a missing side is 0.

    The remainder may be negative when the parts outnumber the total.
    """
    joined = total.join(parts, on=on, how="full")
    joined = joined.select(
        on,
        F.coalesce(F.col(total_col), F.lit(0)).cast("long").alias(total_col),
        F.coalesce(F.col(parts_col), F.lit(0)).cast("long").alias(parts_col),
    )
    return joined.withColumn(name, F.col(total_col) - F.col(parts_col))


def percent_of_baseline(rows: DataFrame, value: str, baseline: Column, name: str = "pct") -> DataFrame:
    """``value / baseline x 100``; NULL when the baseline is 0 or missing.

    ``baseline`` is a scalar column, typically ``DataFrame.scalar()`` of a
    one-row aggregate, which Spark evaluates once as a subquery.
    """
    return rows.withColumn(
        name, (F.try_divide(F.col(value), baseline) * F.lit(100.0)).cast("double")
    )


def join_latest_before(
    rows: DataFrame, earlier: DataFrame, key: str, time: str, within: int, span: int = MICROS_PER_MINUTE, name: str = "latest",
) -> DataFrame:
    """``rows`` with a struct column ``name``: the latest row of ``earlier`` with the same key, or null.

    It must not come after the row's ``time``, nor more than ``within`` before it.
    Of several at that time, the one with the smallest other columns is taken, in
    their order. Keys and times that are null match nothing; every row stays, once.

    Each key's rows are split into spans of time and ordered within them. From one
    span to the next only the latest row is carried, so a key with a large share
    of all rows is no heavier for any task than its busiest ``span``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    values = [column for column in earlier.columns if column not in (key, time)]
    at = F.col(time)
    candidates = (
        earlier.where(F.col(key).isNotNull() & at.isNotNull()).groupBy(key, time).agg(F.min(F.struct(*values)).alias("values"))
        .select(F.col(key).alias("key"), at.alias("time"), F.struct(at.alias("time"), "values").alias("found"))
    )
    wanted = rows.select(F.col(key).alias("key"), at.alias("time"), F.struct(*rows.columns).alias("row"))
    both = wanted.unionByName(candidates, allowMissingColumns=True).withColumn(
        "span", F.floor(F.col("time") / F.lit(span))
    ).checkpoint()

    in_span = Window.partitionBy("key", "span").orderBy("time", F.col("row").isNotNull())
    marked = both.withColumn("near", F.last("found", ignorenulls=True).over(in_span.rowsBetween(Window.unboundedPreceding, 0)))
    spans = both.where(F.col("key").isNotNull()).groupBy("key", "span").agg(F.max("found").alias("found"))
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("key", "span", F.last("found", ignorenulls=True).over(before).alias("carried"))
    joined = marked.where(F.col("row").isNotNull()).join(carried, ["key", "span"], "left")
    found = joined.select("row", "time", F.coalesce("near", "carried").alias("found"))
    latest = F.when(F.col("time") - F.col("found.time") <= within, F.struct(F.col("found.time").alias(time), "found.values.*"))
    return found.select("row.*", latest.alias(name))
