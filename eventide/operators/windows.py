"""Shares within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.formatting import round_half_even


def share_within_group(
    rows: DataFrame,
    group: str | Sequence[str],
    value: str,
    name: str = "share",
    places: int | None = None,
) -> DataFrame:
    """Each row's percentage of its group's sum.

    A group whose sum is not positive, or that holds a negative value, has no
    meaningful split: every share of that group is NULL. The window is
    partitioned by the group, so each group's rows are combined in one task;
    callers apply it to aggregated rows (a handful per group).
    """
    keys = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*keys)
    total = F.sum(value).over(window)
    smallest = F.min(value).over(window)
    share = F.when(
        (total > 0) & (smallest >= 0), F.col(value) / total * F.lit(100.0)
    ).cast("double")
    if places is not None:
        share = round_half_even(share, places)
    return rows.withColumn(name, share)
