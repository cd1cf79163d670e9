"""Connected components of an edge table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.storage import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``edges(a, b)``; a component is named by its smallest node.

    Each round puts the nodes in a new random order, moves every node to the
    first of itself and its neighbours, and keeps the edges between different
    places. A quarter of the nodes or more is expected to vanish each time,
    whatever the graph's shape. Edges and moves stay distributed and are written
    to the shared folder each round, so a lost executor costs one round at most.
    Edges with a null end or two equal ends are left out.
    """
    spark = edges.sparkSession
    folder = f"{shared_dir(spark)}/eventide/components/{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    edges = stored(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "edges")
    places, number = None, 0
    while not edges.isEmpty():
        number += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(
            F.min(F.struct(F.xxhash64("b", F.lit(number)).alias("order"), F.col("b").alias("place"))),
            F.struct(F.xxhash64("a", F.lit(number)).alias("order"), F.col("a").alias("place")),
        )
        moves = stored(both.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), "first.place"), f"moves={number}")
        if places is None:
            places = moves
        else:
            later = moves.select(F.col("node").alias("place"), F.col("place").alias("next"))
            places = places.join(later, "place", "left").select("node", F.coalesce("next", "place").alias("place"))
        at_a = moves.select(F.col("node").alias("a"), F.col("place").alias("to_a"))
        at_b = moves.select(F.col("node").alias("b"), F.col("place").alias("to_b"))
        joined = edges.join(at_a, "a").join(at_b, "b").where(F.col("to_a") != F.col("to_b"))
        edges = stored(
            joined.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), f"edges={number}"
        )
    if places is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    places = stored(places, "places")
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
