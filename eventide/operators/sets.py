"""Appending labelled rows to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_labelled_row(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` under ``table``, columns matched by name; absent columns become NULL."""
    return table.unionByName(rows, allowMissingColumns=True)
