"""Data quality checks on the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.dates import local_date
from eventide.sources.storage import ensure_checkpoint_dir

#: Row hashes, 8 bytes each, that are sent to every executor at most.
MOST_SHARED_HASHES = 4_000_000


def repeated_param_keys(events: DataFrame) -> DataFrame:
    """Per (event name, key): events whose parameter list repeats the key.

    Keys are counted inside each row with array functions, so no row id or
    per-row shuffle is needed; only rows with a repeated key are exploded.
    NULL keys are ignored.
    """
    keys = F.col("event_params.key")
    distinct_keys = F.array_distinct(F.filter(keys, lambda k: k.isNotNull()))
    counted = F.transform(
        distinct_keys,
        lambda k: F.struct(
            k.alias("key"), F.size(F.filter(keys, lambda x: x == k)).cast("long").alias("n")
        ),
    )
    repeated = F.filter(counted, lambda c: c["n"] >= 2)
    rows = events.select("event_name", F.explode(repeated).alias("r"))
    return rows.groupBy("event_name", F.col("r.key").alias("key")).agg(
        F.count(F.lit(1)).alias("events"), F.max("r.n").alias("max_entries")
    )


def heavy_devices(events: DataFrame, min_share_pct: float) -> DataFrame:
    """Devices holding at least ``min_share_pct`` percent of the events.

    No more than ``100 / min_share_pct`` devices can pass, so the result is
    bounded by the threshold, not by the data. Counting is a partial
    aggregate per device; the total is a one-row subquery.
    """
    if not 0 < min_share_pct <= 100:
        raise ValueError("min_share_pct must lie in (0, 100]")
    total = events.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    per_device = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return per_device.where(F.col("events") * F.lit(100.0) >= total * F.lit(float(min_share_pct)))


def shard_date_mismatch(events: DataFrame, tz: str) -> DataFrame:
    """Per shard: rows, and rows whose local date is before or after the shard."""
    day = local_date("event_timestamp", tz)
    return events.groupBy("shard_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(day < F.col("shard_date")).alias("earlier"),
        F.count_if(day > F.col("shard_date")).alias("later"),
    )


def split_by_copies(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that surely have no copy, and all others, which may have one.

    Equal rows have equal hashes, so only the hashes of all rows are shuffled. Those
    that several rows share go to every executor, and whole rows need to be compared
    only among these. If a large part of the export is repeated, all rows are.
    """
    ensure_checkpoint_dir(export.sparkSession)
    hashed = export.withColumn("_hash", F.xxhash64(*export.columns))
    shared = hashed.groupBy("_hash").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("_hash").checkpoint()
    if shared.count() > MOST_SHARED_HASHES:
        return export.where(F.lit(False)), export
    few = F.broadcast(shared)
    return hashed.join(few, "_hash", "left_anti").drop("_hash"), hashed.join(few, "_hash", "left_semi").drop("_hash")


def duplicate_events(export: DataFrame) -> DataFrame:
    """Per shard: stored rows, distinct rows and the repeats between them.

    Rows are compared on every column, nested values included; Spark's
    grouping treats NULL as equal to NULL and NaN as equal to NaN. Only rows
    whose hash occurs again are shuffled, and copies are combined inside each
    task first, so a row repeated many times costs one shuffled row per task.
    """
    _, others = split_by_copies(export)
    copies = others.groupBy(*export.columns).agg(F.count(F.lit(1)).alias("_copies"))
    stored = export.select("shard_date", F.lit(1).alias("_rows"), F.lit(0).alias("_repeats"))
    repeated = copies.select("shard_date", F.lit(0).alias("_rows"), (F.col("_copies") - 1).alias("_repeats"))
    per_shard = stored.unionByName(repeated).groupBy("shard_date").agg(
        F.sum("_rows").alias("row_count"), F.sum("_repeats").alias("repeats")
    )
    return per_shard.select("shard_date", "row_count", (F.col("row_count") - F.col("repeats")).alias("distinct_rows"), "repeats")
