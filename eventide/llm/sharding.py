"""Training shards of near-equal size through fixed virtual slots.

Records hash into a fixed number of slots, far more than there are shards. A
small map gives each slot its shard. It is made from the bytes in each slot and
stored with a version; rebalancing edits the map, so only records of the slots
that move change their shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.storage import list_names

SLOTS = 16_384
MAP_SCHEMA = "slot int, shard int, rows long, bytes long, first long"


def slot_of(id_col: str, slots: int = SLOTS):
    """The slot of a record: a hash of its id, or slot 0 to ``slots`` - 1 of the null id."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame, size_col: str, id_col: str, slots: int = SLOTS) -> list[tuple[int, int, int]]:
    """``(slot, rows, bytes)`` of every slot that has records; at most ``slots`` entries."""
    totals = records.groupBy(slot_of(id_col, slots).alias("slot")).agg(
        F.count("*").alias("rows"), F.sum(F.coalesce(F.col(size_col), F.lit(0))).cast("long").alias("bytes")
    )
    return sorted((row["slot"], row["rows"], row["bytes"]) for row in totals.collect())


def balanced_map(totals: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """Slot to shard: the largest slot first, each to the shard with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot, _, size in sorted(totals, key=lambda x: (-x[2], x[0])):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def rebalanced_map(totals: list[tuple[int, int, int]], old: dict[int, int], shards: int, spread: float = 0.02) -> dict[int, int]:
    """``old`` edited for ``shards`` shards with few moves.

    Slots of shards that no longer exist and slots new to the map go to the
    emptiest shards. Then slots leave the fullest shard for the emptiest until
    the two differ by at most ``spread`` of a shard's mean size, or no slot fits.
    """
    sizes = {slot: size for slot, _, size in totals}
    loads = dict.fromkeys(range(shards), 0)
    members: dict[int, list[tuple[int, int]]] = {shard: [] for shard in range(shards)}
    placed = {slot: old[slot] for slot in sizes if old.get(slot, shards) < shards}
    for slot, shard in placed.items():
        loads[shard] += sizes[slot]
        members[shard].append((sizes[slot], slot))
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda x: (-sizes[x], x)):
        shard = min(loads, key=lambda x: (loads[x], x))
        placed[slot] = shard
        loads[shard] += sizes[slot]
        members[shard].append((sizes[slot], slot))
    while True:
        full, empty = max(loads, key=loads.get), min(loads, key=loads.get)
        gap = loads[full] - loads[empty]
        moves = [x for x in members[full] if 0 < x[0] < gap]
        if not moves or gap <= spread * sum(loads.values()) / shards:
            return placed
        size, slot = min(moves, key=lambda x: (abs(gap - 2 * x[0]), x[1]))
        members[full].remove((size, slot))
        members[empty].append((size, slot))
        placed[slot] = empty
        loads[full] -= size
        loads[empty] += size


def map_table(spark: SparkSession, totals: list[tuple[int, int, int]], placed: dict[int, int]) -> DataFrame:
    """The map as a table; ``first`` is the place in its shard of a slot's first record."""
    seen: dict[int, int] = {}
    rows = []
    for slot, count, size in totals:
        shard = placed[slot]
        rows.append((slot, shard, count, size, seen.get(shard, 0)))
        seen[shard] = seen.get(shard, 0) + count
    return spark.createDataFrame(rows, MAP_SCHEMA)


def save_map(table: DataFrame, folder: str, version: int) -> DataFrame:
    """Store ``table`` as one version of the map in ``folder`` and read it back; a version is never replaced."""
    path = f"{folder.rstrip('/')}/version={version}"
    table.coalesce(1).write.mode("error").parquet(path)
    return load_map(table.sparkSession, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One stored version of the map."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder.rstrip('/')}/version={version}")


def newest_version(spark: SparkSession, folder: str) -> int | None:
    """The highest version of the map that was stored completely; None if there is none."""
    complete = [name for name in list_names(spark, folder) if "_SUCCESS" in list_names(spark, f"{folder}/{name}")]
    return max((int(name.removeprefix("version=")) for name in complete), default=None)


def update_map(spark: SparkSession, totals: list[tuple[int, int, int]], shards: int, folder: str) -> DataFrame:
    """The newest map in ``folder``, edited for the records' present sizes and number of shards.

    The edited map is stored as the next version; without any change the newest one stays.
    The first map is made from the sizes alone.
    """
    folder = folder.rstrip("/")
    newest = newest_version(spark, folder)
    if newest is None:
        placed = balanced_map(totals, shards)
    else:
        stored = load_map(spark, folder, newest)
        old = {row["slot"]: row["shard"] for row in stored.collect()}
        placed = rebalanced_map(totals, old, shards)
    table = map_table(spark, totals, placed)
    if newest is not None and not table.exceptAll(stored).count() and len(old) == len(placed):
        return stored
    taken = [int(name.removeprefix("version=")) for name in list_names(spark, folder)]
    return save_map(table, folder, max(taken, default=0) + 1)


def assign_shards(
    records: DataFrame, slot_map: DataFrame, id_col: str, order: list[str], slots: int = SLOTS, out: str = "placed"
) -> DataFrame:
    """``records`` with a struct column ``out`` of ``shard`` and ``place``, which counts from 0 in each shard.

    Within a slot, records are placed by id, then by the columns ``order``;
    rows equal in all of them are interchangeable. Every slot numbers its own
    records, and the map says where in the shard they begin, so no task handles
    a whole shard. The map has at most ``slots`` rows and is broadcast. A column
    already named ``out`` is replaced.
    """
    names = [name for name in records.columns if name.lower() != out.lower()]
    slot = records.select(F.struct(*names).alias("record"), slot_of(id_col, slots).alias("slot"))
    by_id = Window.partitionBy("slot").orderBy(*[F.col("record")[name] for name in [id_col, *order]])
    found = slot.withColumn("number", F.row_number().over(by_id)).join(F.broadcast(slot_map), "slot")
    place = (F.col("first") + F.col("number") - 1).alias("place")
    return found.select(
        *[F.col("record")[name].alias(name) for name in names], F.struct("shard", place).alias(out)
    )
