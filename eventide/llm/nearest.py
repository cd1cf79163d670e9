"""Exact nearest vectors by inner product, as a Voronoi join.

Pivots cut the space into cells. Each cell's summary (its number of vectors and
its radius) bounds the inner products that a query can have there. A query goes
only to the cells that may hold one of its best partners, and is compared there
with every vector. Queries are compared in blocks of neighbours, and a cell's
vectors go only to the blocks that ask for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.sources.storage import ensure_checkpoint_dir

#: Pivots are this many vectors, taken by the hash of their ids; they affect speed only.
PIVOTS = 32
#: Most vectors and most queries that one task compares at a time.
CELL_ROWS = 8_192
QUERY_ROWS = 16_384
_PLACED = "id long, is_query boolean, cell int, reach double, vector binary"


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype="<f8").reshape(len(packed), -1)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores, an earlier column first among equals."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        found = np.r_[above, np.flatnonzero(scores == least)[: k - len(above)]]
    else:
        found = np.arange(len(scores))
    return found[np.lexsort((found, -scores[found]))]


def _in_a_chain(points: np.ndarray) -> np.ndarray:
    """The points in an order in which each is followed by the nearest of those that are left."""
    left = list(range(1, len(points)))
    order = [0][: len(points)]
    while left:
        gaps = ((points[left] - points[order[-1]]) ** 2).sum(axis=1)
        order.append(left.pop(int(gaps.argmin())))
    return points[order]


def block_of(id_: int, blocks: int) -> int:
    """One of ``blocks`` for a query: mixed bits of its id, as ids picked by a rule often share a factor with ``blocks``."""
    return ((int(id_) * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> 32) % blocks


def nearest_by_product(
    vectors: DataFrame,
    is_query,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = PIVOTS,
    cell_rows: int = CELL_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best partners of every row for which ``is_query`` holds.

    Components x count as floor(``scale`` * x), and a score is the inner product
    of two such vectors. All rows but those with the query's own id are
    candidates; equal scores go to the smaller id. A query with fewer candidates
    gets them all.

    Vectors that are null or hold a null, NaN or infinite component, and rows
    without an id, take no part. Shorter vectors count as if filled up with
    zeros. A query that repeats an id is answered once, by one of its vectors.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)

    def packed(batch: pd.Series) -> np.ndarray:
        out = np.zeros((len(batch), width))
        for row, vector in zip(out, batch):
            row[: len(vector)] = np.floor(np.asarray(vector, dtype=float) * scale)
        return out

    drawn = [row["vector"] for row in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    # Neighbouring cells get neighbouring numbers.
    centres = _in_a_chain(packed(pd.Series(drawn, dtype=object)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = packed(batch["vector"])
            squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
            cell = squares.argmin(axis=1)
            reach = np.sqrt(((points - centres[cell]) ** 2).sum(axis=1))
            yield batch.assign(cell=cell, reach=reach, vector=[x.tobytes() for x in points])

    placed = rows.mapInPandas(place, _PLACED).checkpoint()
    summary = {
        row["cell"]: (row["rows"], row["reach"])
        for row in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("reach").alias("reach")).collect()
    }
    cells = np.array(sorted(summary), dtype=int)
    counts = np.array([summary[c][0] for c in cells], dtype=float)
    radii = np.array([summary[c][1] for c in cells], dtype=float)
    pieces = {int(c): ceil(summary[c][0] / cell_rows) for c in cells}
    queries = placed.where("is_query").dropDuplicates(["id"]).checkpoint()
    # Queries are numbered cell by cell and cut into blocks, so those of a block need much the same data.
    asking = {row["cell"]: row["count"] for row in queries.groupBy("cell").count().collect()}
    before = {cell: sum(n for other, n in asking.items() if other < cell) for cell in asking}

    def visits(vector: np.ndarray) -> np.ndarray:
        """Cells that may hold one of the best partners."""
        middle = centres[cells] @ vector
        slack = np.sqrt(vector @ vector) * radii * (1 + 1e-9) + 1e-6
        order = np.argsort(slack - middle)
        # Cells holding k vectors besides the query's own are sure to reach this score.
        sure = np.searchsorted(np.cumsum(counts[order]), k + 1)
        bound = (middle - slack)[order[sure]] if sure < len(order) else -np.inf
        return cells[middle + slack >= bound]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "id": batch["id"],
                "block": [(before[c] + block_of(i, asking[c])) // query_rows for i, c in zip(batch["id"], batch["cell"])],
                "cells": [visits(vector) for vector in (_matrix(batch["vector"]) if len(batch) else ())],
                "vector": batch["vector"],
            })

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("id", kind="stable")
            ids, matrix = held["id"].to_numpy(), _matrix(held["vector"])
            for start in range(0, len(asked), 256):
                part = asked.iloc[start : start + 256]
                for query, scores in zip(part["id"], _matrix(part["vector"]) @ matrix.T):
                    other = np.flatnonzero(ids != query)
                    best = other[_best(scores[other], k)]
                    found.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": scores[best].astype("int64")}))
        if not found:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        return pd.concat(found)

    in_cell = F.element_at(F.create_map(*[F.lit(x) for kv in pieces.items() for x in kv]), F.col("cell")) if pieces else F.lit(1)
    sent = queries.mapInPandas(send, "id long, block int, cells array<int>, vector binary").select(
        "id", "block", F.explode("cells").alias("cell"), "vector"
    )
    asked = sent.withColumn("piece", F.explode(F.sequence(F.lit(0), in_cell - 1)))
    # A vector goes only to the blocks with a query that visits its cell.
    wanted = sent.select("cell", F.col("block").alias("for_block")).distinct()
    held = placed.join(wanted, "cell").select(
        "id", "cell", F.pmod(F.xxhash64("id"), in_cell).cast("int").alias("piece"), F.col("for_block").alias("block"), "vector"
    )
    keys = ["cell", "piece", "block"]
    local = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
