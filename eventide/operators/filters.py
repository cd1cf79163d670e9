"""Row filters and the parameter explode."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.params import has_param_like


def name_in(*names: str, column: str = "event_name") -> Column:
    """Exact, case-sensitive event name test; pushed to Parquet as an ``In`` filter."""
    if len(names) == 1:
        return F.col(column) == F.lit(names[0])
    return F.col(column).isin(list(names))


def filter_param_like(events: DataFrame, key: str, *patterns: str) -> DataFrame:
    """Events with some ``key`` entry whose text matches one of the LIKE patterns.

    An event with several matching entries is kept once.
    """
    return events.where(has_param_like(key, *patterns))


def drop_incomplete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``; empty strings stay."""
    return rows.na.drop(how="any", subset=list(columns))


def exclude_values(rows: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``column`` equals one of ``values``; NULLs stay."""
    value = F.col(column)
    return rows.where(value.isNull() | ~value.isin(list(values)))


def select_slice(
    table: DataFrame, key: str, value: str, columns: Sequence[str | Column]
) -> DataFrame:
    """One slice of a long cross-tab: rows with ``key == value``, as ``columns``."""
    return table.where(F.col(key) == F.lit(value)).select(*columns)


def exclude_devices(events: DataFrame, devices: DataFrame, bounded: bool = False) -> DataFrame:
    """Events of every device not listed in ``devices``; events without a device stay.

    An anti join on ``user_pseudo_id``. With ``bounded`` (a list whose size is
    known to be small, such as :func:`eventide.operators.quality.heavy_devices`)
    the list is broadcast; otherwise adaptive execution chooses from its
    measured size.
    """
    listed = devices.select("user_pseudo_id").distinct()
    if bounded:
        listed = F.broadcast(listed)
    return events.join(listed, on="user_pseudo_id", how="left_anti")


def explode_params(events: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per parameter entry with its 1-based place in the list.

    Events with a NULL or empty list give no row. Key and slots are copied as
    stored.
    """
    exploded = events.select(
        *keep, F.posexplode("event_params").alias("position", "entry")
    )
    return exploded.select(
        *keep,
        (F.col("position") + 1).cast("int").alias("entry_index"),
        F.col("entry.key").alias("key"),
        F.col("entry.value.string_value").alias("string_value"),
        F.col("entry.value.int_value").alias("int_value"),
        F.col("entry.value.double_value").alias("double_value"),
    )
