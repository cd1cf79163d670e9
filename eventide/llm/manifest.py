"""A Merkle manifest of a dataset: one digest that covers every record, and short proofs for each.

The records of a group (a source, say) are the leaves of one tree, and the roots
of these trees are the leaves of a tree above them. Every three consecutive
nodes have one parent; the last run of a level may be shorter.

Trees are built in aligned subtrees of up to ``3 ** height`` leaves. A builder appends
each node to its subtree's log when the node is complete, children before their
parent, and its last node is a leaf of the subtree above. So the place of any
node in a log follows from the number of leaves alone, and a proof is read from
the logs without a search.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources.storage import shared_dir

ARITY = 3
#: Levels of a builder's subtree, which then has at most 19,683 leaves and half as many other nodes.
HEIGHT = 9
_HEX = 64
_LOG_SCHEMA = "tree string, place long, size long, leaves int, levels int, digest string, nodes binary"
_EMPTY_TREE = hashlib.sha256(b"").hexdigest()


def field_text(column: Column) -> Column:
    """A value with its length in front, so that no two lists of values give the same text; ``-`` for null."""
    value = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record's values, in lower-case hex."""
    return F.sha2(F.concat(*[field_text(column) for column in columns]), 256)


def parent(nodes: list[str]) -> str:
    """The digest of a run of nodes."""
    return hashlib.sha256("".join(nodes).encode("ascii")).hexdigest()


def levels_above(leaves: int) -> int:
    """How many levels lie above ``leaves`` leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


def postorder(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete; the root comes last."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels)]

    def append(node: str, level: int) -> None:
        log.append(node)
        while level < levels:
            runs[level].append(node)
            if len(runs[level]) < ARITY:
                return
            node = parent(runs[level])
            runs[level].clear()
            log.append(node)
            level += 1

    for leaf in leaves:
        append(leaf, 0)
    for level in range(levels):
        if runs[level]:
            node = parent(runs[level])
            runs[level].clear()
            append(node, level + 1)
    return log


def node_place(index: np.ndarray, level: int, leaves: int, levels: int) -> np.ndarray:
    """Where a log of a tree with so many ``leaves`` and ``levels`` holds the nodes ``index`` of ``level``.

    Before a node come those of its level and below up to its own last leaf, and
    above it those whose last leaf comes before its first.
    """
    last = np.minimum((index + 1) * ARITY**level, leaves) - 1
    below = sum(last // ARITY**depth + 1 for depth in range(level + 1))
    above = sum((index // ARITY ** (depth - level) for depth in range(level + 1, levels + 1)), np.zeros_like(index))
    return below + above - 1


def _subtree_builder(height: int):
    span = ARITY**height

    def build(leaves: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("place")
        tree, place, size = leaves.iloc[0][["tree", "place", "size"]]
        levels = height if size > span else levels_above(len(leaves))
        log = postorder(leaves["digest"].tolist(), levels)
        row = (tree, place // span, -(-size // span), len(leaves), levels, log[-1], bytes.fromhex("".join(log)))
        return pd.DataFrame([row], columns=["tree", "place", "size", "leaves", "levels", "digest", "nodes"])

    return build


def _subtree(height: int) -> Column:
    return F.expr(f"place DIV {ARITY**height}").alias("subtree")


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: its leaves and the logs of all trees, lowest first."""

    leaves: DataFrame
    logs: list[DataFrame]
    top_leaves: DataFrame
    top_logs: list[DataFrame]
    root: str
    height: int


def build_manifest(
    records: DataFrame, digest_col: str, group_col: str, id_col: str, folder: str | None = None, height: int = HEIGHT
) -> Manifest:
    """Build the trees over ``records`` and store them in ``folder`` (by default a new one in the shared folder).

    ``digest_col`` holds each record's SHA-256 in hex. Groups are ordered by
    name, a null group first, and the records of a group by id, a null id first;
    records with the same id are ordered by digest. Other columns are kept with
    the leaves. A table without records has the digest of nothing as its root.
    """
    spark = records.sparkSession
    folder = (folder or f"{shared_dir(spark)}/eventide/manifests/{uuid.uuid4().hex}").rstrip("/")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    # A name that is never null and sorts like the group itself.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    # Digests are stored before they are sorted, so that no text is read or shuffled again for it.
    digests = stored(records.select(F.struct(*records.columns).alias("record"), tree.alias("tree")), "digests")
    id_, digest = F.col("record")[id_col], F.col("record")[digest_col]
    leaves = stored(_number_leaves(stored(_in_order(digests, "tree", id_, digest), "ordered")), "leaves")
    logs = _build_logs(leaves.select("tree", "place", "size", digest.alias("digest")), height, stored, "log")

    subroots = logs[-1].select("tree", "digest")
    names = stored(_in_order(subroots.withColumn("name", F.col("tree")).withColumn("tree", F.lit("")), "name"), "groups")
    top_leaves = stored(_number_leaves(names), "top_leaves")
    top_logs = _build_logs(top_leaves.select("tree", "place", "size", "digest"), height, stored, "top_log")
    top = top_logs[-1].select("digest").first()
    return Manifest(leaves, logs, top_leaves, top_logs, top["digest"] if top else _EMPTY_TREE, height)


def _in_order(rows: DataFrame, *order) -> DataFrame:
    """``rows`` sorted over all partitions, with a growing number ``row`` that shows its partition."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())


def _number_leaves(ordered: DataFrame) -> DataFrame:
    """The sorted rows with their ``place`` in their tree and the tree's ``size``.

    Only the number of rows of each tree in each partition is summed up in order.
    """
    part = F.shiftright("row", 33).alias("part")
    counts = ordered.groupBy("tree", part).agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    of_tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("tree", "part", "first", before.alias("before"), F.sum("rows").over(of_tree).alias("size"))
    place = (F.col("before") + F.col("row") - F.col("first")).alias("place")
    kept = [name for name in ordered.columns if name not in ("tree", "row")]
    return ordered.withColumn("part", part).join(offsets, ["tree", "part"]).select("tree", place, "size", *kept)


def _build_logs(leaves: DataFrame, height: int, stored, name: str) -> list[DataFrame]:
    """The logs of all subtrees, and of those above them, until every tree has one root."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    logs: list[DataFrame] = []
    while not logs or largest > 1:
        built = leaves.groupBy("tree", _subtree(height)).applyInPandas(_subtree_builder(height), _LOG_SCHEMA)
        logs.append(stored(built, f"{name}={len(logs)}"))
        leaves = logs[-1].select("tree", "place", "size", "digest")
        largest = -(-largest // ARITY**height)
    return logs


def prove(manifest: Manifest) -> DataFrame:
    """Every record with the nodes that lead from its leaf to the root.

    The result has the columns of the records, ``subroot``, ``root``, and
    ``proof``: for each level upwards ``siblings``, the other digests of the
    node's run in order, joined, and ``place``, the node's place in the run.
    :func:`fold` computes the root from them.
    """
    above = manifest.top_logs[-1].select(
        "tree", F.col("place").alias("subtree"), F.lit(None).cast("string").alias("subroot"),
        F.array().cast("array<string>").alias("siblings"), F.array().cast("array<int>").alias("places"),
    )
    for entries, log in _downwards(manifest.top_leaves, manifest.top_logs):
        groups = _prove_leaves(entries, log, above, manifest.height)
        above = groups.withColumn("subtree", F.col("place"))
    above = groups.select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("subtree"), F.col("digest").alias("subroot"), "siblings", "places"
    )
    for entries, log in _downwards(manifest.leaves, manifest.logs):
        found = _prove_leaves(entries, log, above, manifest.height)
        above = found.withColumn("subtree", F.col("place"))
    steps = F.arrays_zip("siblings", F.col("places").alias("place"))
    return found.select("record.*", "subroot", F.lit(manifest.root).alias("root"), steps.alias("proof"))


def _downwards(leaves: DataFrame, logs: list[DataFrame]):
    """The logs from the highest down, each with the nodes that are its leaves."""
    return reversed(list(zip([leaves, *[log.select("tree", "place") for log in logs]], logs)))


def _prove_leaves(leaves: DataFrame, log: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``leaves`` with the steps from each to the root: those in its subtree's log, then those ``above`` the subtree."""
    leaves = leaves.drop("size").withColumn("subtree", _subtree(height))
    subtrees = log.select("tree", F.col("place").alias("subtree"), "leaves", "levels", "nodes").join(
        above.select("tree", "subtree", "subroot", "siblings", "places"), ["tree", "subtree"]
    )
    schema = T.StructType([
        *leaves.schema.fields,
        T.StructField("subroot", T.StringType()),
        T.StructField("siblings", T.ArrayType(T.StringType())),
        T.StructField("places", T.ArrayType(T.IntegerType())),
    ])
    keys = ["tree", "subtree"]
    return leaves.groupBy(*keys).cogroup(subtrees.groupBy(*keys)).applyInArrow(_proof_reader(height), schema).drop("subtree")


def _proof_reader(height: int):
    def read(leaves: pa.Table, subtree: pa.Table) -> pa.Table:
        (found,) = subtree.to_pylist()
        steps = _siblings(found["nodes"], found["leaves"], found["levels"])
        siblings, places = [], []
        for place in (leaves["place"].to_numpy() % ARITY**height).tolist():
            path = [place // ARITY**level for level in range(found["levels"])]
            siblings.append([level[index] for level, index in zip(steps, path)] + found["siblings"])
            places.append([index % ARITY for index in path] + found["places"])
        columns = {
            "subroot": pa.array([found["subroot"]] * len(leaves), pa.string()),
            "siblings": pa.array(siblings, pa.list_(pa.string())),
            "places": pa.array(places, pa.list_(pa.int32())),
        }
        for name, column in columns.items():
            leaves = leaves.append_column(name, column)
        return leaves

    return read


def _siblings(nodes: bytes, leaves: int, levels: int) -> list[list[str]]:
    """For each level below the root, what stands beside each node in its run."""
    text, found = nodes.hex(), []
    for level in range(levels):
        places = node_place(np.arange(-(-leaves // ARITY**level)), level, leaves, levels) * _HEX
        digests = [text[place : place + _HEX] for place in places.tolist()]
        runs = [digests[i : i + ARITY] for i in range(0, len(digests), ARITY)]
        found.append(["".join(run[:i] + run[i + 1 :]) for run in runs for i in range(len(run))])
    return found


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's if nothing was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(_with_siblings(node, step), 256))


def _with_siblings(node: Column, step: Column) -> Column:
    before = step["place"] * _HEX
    return F.concat(F.substr(step["siblings"], F.lit(1), before), node, F.substr(step["siblings"], before + 1))
