"""Grouped counts and sums.

All of them are hash aggregates with a map-side partial step, so a hot key
(one device holding a tenth of the rows, say) is combined inside each task
before the shuffle and never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.amounts import exact_sum


def count_by_platform(events: DataFrame, column: str = "event_name") -> DataFrame:
    """Non-null ``column`` values per platform; a NULL platform is its own group."""
    return events.groupBy("platform").agg(F.count(column).alias("count"))


def daily_count(rows: DataFrame, day: str, value: str, name: str) -> DataFrame:
    """Rows per day with a non-null ``value`` (not distinct values)."""
    return (
        rows.where(F.col(value).isNotNull())
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias(name))
    )


def first_per_key(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Smallest ``order`` per non-null ``key``."""
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order).alias(name))
    )


def count_pivot(
    rows: DataFrame,
    row: str,
    column: str,
    values: Sequence[str] | None = None,
    name: str = "count",
) -> DataFrame:
    """Cross-tab of row counts, NULL keys dropped.

    Without ``values`` the result is long, one row per non-empty cell. With
    ``values`` it is wide, one column per value (0 for an empty cell); giving
    the values avoids a job to discover them.
    """
    kept = rows.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    if values is None:
        return kept.groupBy(row, column).agg(F.count(F.lit(1)).alias(name))
    wide = kept.groupBy(row).pivot(column, list(values)).agg(F.count(F.lit(1)))
    return wide.select(row, *[F.coalesce(F.col(v), F.lit(0)).alias(v) for v in values])


def count_by_keys(rows: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per composite key."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def daily_sum(rows: DataFrame, day: str, value: str, name: str) -> DataFrame:
    """Sum of ``value`` per day, skipping NULLs; 0 for a day without any value.

    The sum is exact (decimal), so it does not depend on the order of rows.
    """
    total = exact_sum(F.col(value)).cast("double")
    return rows.groupBy(day).agg(F.coalesce(total, F.lit(0.0)).alias(name))


def row_totals(table: DataFrame, row: str, value: str, name: str = "total") -> DataFrame:
    """Sum across the columns of a long cross-tab: one total per row key."""
    return table.groupBy(row).agg(F.sum(value).cast("long").alias(name))


def column_totals(table: DataFrame, column: str, value: str, name: str = "total") -> DataFrame:
    """Sum down each column of a long cross-tab: one total per column key."""
    return table.groupBy(column).agg(F.sum(value).cast("long").alias(name))


def value_extent(rows: DataFrame, column: str, scale: float = 1.0) -> DataFrame:
    """Smallest and largest value of ``column`` divided by ``scale``, as one row."""
    return rows.agg(
        (F.min(column) / F.lit(scale)).alias("begin_time"),
        (F.max(column) / F.lit(scale)).alias("finish_time"),
    )


def conversion_rate(
    rows: DataFrame, day: str, event: str, converted: str, baseline: str
) -> DataFrame:
    """Per day: ``converted`` events, ``baseline`` events and their ratio.

    Only days having both kinds survive, so the ratio is always defined.
    """
    daily = rows.groupBy(day).agg(
        F.count_if(F.col(event) == F.lit(converted)).alias("orders"),
        F.count_if(F.col(event) == F.lit(baseline)).alias("sessions"),
    )
    return daily.where((F.col("orders") > 0) & (F.col("sessions") > 0)).withColumn(
        "conversion_rate", F.col("orders") / F.col("sessions")
    )
