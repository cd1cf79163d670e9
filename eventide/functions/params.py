"""Typed lookups in the nested ``event_params`` array.

A parameter is read by locating the first entry with the key in the array of
keys (``array_position``) and indexing the slot array at that place. Both are
plain array expressions, so the lookup stays inside whole-stage code
generation and needs no lambda or explode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = ("string_value", "int_value", "double_value")


def _check_slot(slot: str) -> None:
    if slot not in SLOTS:
        raise ValueError(f"unknown parameter slot {slot!r}; expected one of {SLOTS}")


def event_param(key: str, slot: str = "string_value", params: str = "event_params") -> Column:
    """Value in ``slot`` of the first parameter whose key is exactly ``key``.

    NULL when the list is NULL or empty, when no entry has the key, or when
    the slot of that first entry is empty. A repeated key yields its first
    entry, in list order.
    """
    _check_slot(slot)
    position = F.array_position(F.col(f"{params}.key"), F.lit(key))
    return F.get(F.col(f"{params}.value.{slot}"), (position - 1).cast("int"))


def param_key_count(key: str, params: str = "event_params") -> Column:
    """How many entries of the list carry ``key`` (0 for a NULL or empty list)."""
    keys = F.col(f"{params}.key")
    return F.coalesce(F.size(F.filter(keys, lambda k: k == F.lit(key))), F.lit(0))


def has_single_param(key: str, within: Column, params: str = "event_params") -> Column:
    """Filter condition: ``within``, but the job fails if such a row repeats ``key``.

    The failure is raised by the executors while the rows are read, so the whole
    job fails and no partial result is produced. As a filter it applies whichever
    columns are read later. Rows outside ``within`` may repeat the key.
    """
    repeated = F.raise_error(F.lit(f"event parameter {key!r} is repeated in one event")).cast("boolean")
    return F.when(within & (param_key_count(key, params) > 1), repeated).otherwise(within)


def has_param_like(key: str, *patterns: str, params: str = "event_params") -> Column:
    """True when some entry with ``key`` has a string value matching a SQL LIKE pattern.

    Matching is case-sensitive and ``_`` matches any one character. Several
    patterns are alternatives. Never NULL: a missing list or value is False.
    Only the key and string slots are zipped and scanned, so Parquet reads no
    other parameter slot for the test.
    """
    if not patterns:
        raise ValueError("at least one LIKE pattern is required")
    entries = F.arrays_zip(
        F.col(f"{params}.key").alias("key"), F.col(f"{params}.value.string_value").alias("text")
    )

    def matches(entry: Column) -> Column:
        text = entry["text"]
        hit = text.like(patterns[0])
        for pattern in patterns[1:]:
            hit = hit | text.like(pattern)
        return (entry["key"] == F.lit(key)) & F.coalesce(hit, F.lit(False))

    return F.coalesce(F.exists(entries, matches), F.lit(False))
