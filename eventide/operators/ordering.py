"""Sorting, positions, top-k and trimming of ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.sources.storage import ensure_checkpoint_dir

_PART = "_range_part"
_LOCAL = "_local_place"
_SIZE = "_part_rows"
_OFFSET = "_part_offset"


def number_rows(
    rows: DataFrame, order: Sequence[Column], name: str = "place", partitions: int | None = None
) -> DataFrame:
    """1-based positions in a total order, computed without a single-task window.

    The rows are range-partitioned on the order and sorted within each range;
    the ranges are then checkpointed so both uses below see the same split.
    Each row's place is its position inside its range plus the sizes of all
    earlier ranges. Only the per-range sizes (one row per partition) are
    combined in one place. ``order`` must be a total order for the places to
    be unique.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        rows.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
    )
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    # One row per range partition: a size bounded by the partition count.
    placed = local.join(F.broadcast(offsets), _PART)
    return placed.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long")).drop(
        _PART, _LOCAL, _OFFSET
    )


def _ranked_values(rows: DataFrame, value: str, lower: str) -> DataFrame:
    """Each different ``value`` with its number of rows, and the number of rows that have a strictly lower one.

    Rows are counted for each value first. The values are split into ranges, and only
    the sums of whole ranges are added up in one place.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias(_SIZE))
    ranged = counts.repartitionByRange(value).withColumn(_PART, F.spark_partition_id()).checkpoint()
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(_PART).agg(F.sum(_SIZE).alias(_OFFSET)).select(
        _PART, F.coalesce(F.sum(_OFFSET).over(before), F.lit(0)).alias(_OFFSET)
    )
    in_range = Window.partitionBy(_PART).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn(_LOCAL, F.coalesce(F.sum(_SIZE).over(in_range), F.lit(0)))
    # One row per range partition: a size bounded by the partition count.
    return placed.join(F.broadcast(offsets), _PART).select(
        value, _SIZE, (F.col(_LOCAL) + F.col(_OFFSET)).cast("long").alias(lower)
    )


def count_lower(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``rows`` with the number of rows that have a strictly lower ``value``, so equal values get equal numbers.

    Values must not be null.
    """
    return rows.join(_ranked_values(rows, value, name).drop(_SIZE), value)


def exact_median(rows: DataFrame, value: str) -> float | None:
    """The middle ``value`` of all rows that have one, or the mean of the middle two; None without any.

    However many different values there are, no task holds all of them.
    """
    ranked = _ranked_values(rows.where(F.col(value).isNotNull()), value, "lower")
    total = F.lit(ranked.agg(F.coalesce(F.sum(_SIZE), F.lit(0))).first()[0])
    middle = ranked.where((F.col("lower") <= F.floor(total / 2)) & (F.col("lower") + F.col(_SIZE) > F.floor((total - 1) / 2)))
    return middle.agg((F.min(value) / 2 + F.max(value) / 2).cast("double")).first()[0]


def sort_rows(rows: DataFrame, order: Sequence[Column], name: str = "place") -> DataFrame:
    """All rows with their 1-based place in ``order``, ordered by it."""
    placed = number_rows(rows, order, name)
    return placed.select(name, *rows.columns).orderBy(name)


def top_k(rows: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as a per-partition top-k followed by a merge of at most ``k`` rows
    per partition (``TakeOrderedAndProject``), never a full sort.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    return rows.orderBy(*order).limit(k)


def trim_leading_days(series: DataFrame, day: str = "date", days: int = 2) -> DataFrame:
    """Drop the ``days`` earliest days present in a daily series.

    A daily series holds at most one row per calendar day, so numbering its
    rows in one ordered window is bounded by the calendar, not by the data;
    the series is evaluated once. With ``days`` days or fewer the result is
    empty.
    """
    numbered = series.withColumn("_day_number", F.row_number().over(Window.orderBy(F.col(day))))
    return numbered.where(F.col("_day_number") > days).drop("_day_number")
