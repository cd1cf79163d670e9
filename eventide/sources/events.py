"""The event export as a DataFrame, pruned to a range of daily shards.

At scale the export is laid out by ``shard_date`` (one folder or file per
day); the range filter then becomes a partition filter and only the range's
shards are listed and read. Within a file it is pushed to Parquet as a row
group filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.schema import EVENT_SCHEMA
from eventide.sources.storage import list_names

DEFAULT_WINDOW_DAYS = 31
SHARD_FOLDER = "shard_date="


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_events(
    spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Read an event export (a Parquet file or folder) with the declared event schema."""
    return spark.read.schema(schema).parquet(path)


def scan_shards(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose shard lies in ``[start, end]``; nothing is deduplicated or repaired."""
    if start > end:
        raise ValueError(f"empty shard range {start} > {end}")
    return events.where(F.col("shard_date").between(F.lit(start), F.lit(end)))


def shard_versions(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> dict[dt.date, str]:
    """A version for each shard in ``[start, end]`` of the export at ``path``; it changes with the shard's files.

    Only names, sizes and times of files are looked up, by the executors. Where there
    is no folder for each shard, all days share the version of the whole export.
    """
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    names = list_names(spark, path)
    by_shard = any(name.startswith(SHARD_FOLDER) for name in names)
    folders = [f"{path}/{SHARD_FOLDER}{day}" for day in days if f"{SHARD_FOLDER}{day}" in names] if by_shard else [path]
    if not folders:
        return {}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    shard = F.regexp_extract("path", rf".*/{SHARD_FOLDER}([0-9-]+)/", 1) if by_shard else F.lit("")
    found = files.groupBy(shard.alias("shard")).agg(
        F.concat_ws("-", F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).alias("version")
    )
    versions = {row["shard"]: row["version"] for row in found.collect()}
    return {day: versions[key] for day in days if (key := str(day) if by_shard else "") in versions}


def read_shards(spark: SparkSession, path: str, days: Sequence[dt.date]) -> DataFrame:
    """The given shards of the export at ``path``; with a folder for each shard no other one is even listed."""
    names = list_names(spark, path)
    folders = [f"{path}/{SHARD_FOLDER}{day}" for day in days if f"{SHARD_FOLDER}{day}" in names]
    reader = spark.read.schema(EVENT_SCHEMA)
    events = reader.option("basePath", path).parquet(*folders) if folders else reader.parquet(path)
    return events.where(F.col("shard_date").isin(list(days)))


def newest_shard(spark: SparkSession, data_dir: str, name: str) -> dt.date | None:
    """The latest shard stored in table ``name``; None for an empty one.

    If there is a folder for each shard, the names tell, and no shard is opened.
    Only a table without such folders is read, one column of it.
    """
    names = list_names(spark, table_path(data_dir, name))
    folders = [found[len(SHARD_FOLDER) :] for found in names if found.startswith(SHARD_FOLDER)]
    days = [dt.date.fromisoformat(day) for day in folders if day[:1].isdigit()]
    if days:
        return max(days)
    return read_table(spark, data_dir, name, EVENT_SCHEMA).agg(F.max("shard_date")).first()[0]


def default_range(
    end: dt.date, start: dt.date | None = None, days: int = DEFAULT_WINDOW_DAYS
) -> tuple[dt.date, dt.date]:
    """The reports' range: ``start`` defaults to ``end`` minus ``days - 1`` days.

    With the default 31 days both ends are included, so the range holds 31
    daily shards.
    """
    if start is None:
        start = end - dt.timedelta(days=days - 1)
    return start, end


def trailing_window(events: DataFrame, end: dt.date, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """The trailing ``days`` daily shards ending at ``end``, the reports' default range."""
    start, end = default_range(end, days=days)
    return scan_shards(events, start, end)
