import math
import random

from pyspark.sql import functions as F

from eventide.llm import jobs
from eventide.llm.nearest import block_of, nearest_by_product


def brute_force(rows, every, k):
    vectors = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for query, q in {i: v for i, v in vectors if i % every == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != query)
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_neighbours_agree_with_all_pairs(spark, tables):
    rows = [(r["vec_id"], r["embedding"]) for r in jobs.read(spark, tables, "embeddings").collect()]
    assert sorted(map(tuple, jobs.nearest_embeddings(spark, tables).collect())) == brute_force(rows, 50, 5)


def test_clusters_ties_and_odd_vectors(spark):
    """Tight clusters, so that cells are skipped; copies, so that scores tie; small cells, so that they are cut."""
    draw = random.Random(2)
    centres = [[draw.uniform(-3, 3) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + draw.uniform(-0.05, 0.05) for x in draw.choice(centres)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 500)]
    rows += [(500, None), (501, [1.0, None]), (502, [math.nan] * 6), (503, [math.inf] * 6), (None, [1.0] * 6), (504, []), (505, [9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_by_product(table, F.col("vec_id") % 20 == 0, k=4, cell_rows=40, query_rows=10, pivots=8)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 20, 4)


def test_vectors_go_only_to_blocks_that_ask_for_them(spark, monkeypatch):
    """Eight far clusters of 50 vectors; every block holds queries of at most two of them."""
    draw = random.Random(3)
    corners = [[1000.0 * (axis == place) for axis in range(8)] for place in range(8)]
    rows = [(i, [x + draw.random() for x in corners[i // 50]]) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    sent = []
    plain = type(table).groupBy

    def watched(frame, *columns):
        if columns == ("cell", "piece", "block"):
            sent.append(frame)
        return plain(frame, *columns)

    monkeypatch.setattr(type(table), "groupBy", watched)
    found = nearest_by_product(table, F.lit(True), k=3, pivots=64, query_rows=50)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 1, 3)
    held = sent[-1]
    assert held.select("block").distinct().count() >= 8
    assert held.count() <= 3 * len(rows)


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_by_product(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest_by_product(table.limit(1), F.lit(True)).count() == 0
    assert nearest_by_product(table.limit(0), F.lit(True)).count() == 0


def test_queries_spread_over_blocks_whatever_their_ids():
    for blocks in (2, 5, 10, 25, 50, 64):
        for step in (1, 50, 64, 1000):
            sizes = [0] * blocks
            for number in range(100 * blocks):
                sizes[block_of(number * step, blocks)] += 1
            assert max(sizes) < 200
