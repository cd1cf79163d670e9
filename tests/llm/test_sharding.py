import zlib

from pyspark.sql import functions as F

from eventide.llm import jobs, sharding


def test_shards_are_complete_even_and_gapless(spark, tables):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in jobs.read(spark, tables, "documents").collect()}
    rows = jobs.document_shards(spark, tables, shards=4).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted(
        (i, len(t) + 16, zlib.crc32(t)) for i, t in texts.items()
    )
    loads = []
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        loads.append(sum(r["size"] for r in own))
    assert max(loads) - min(loads) <= 0.02 * sum(loads) / 4


def test_rebalancing_moves_few_slots():
    totals = [(slot, 10, 1000 + slot % 97) for slot in range(2000)]
    old = sharding.balanced_map(totals, 10)
    new = sharding.rebalanced_map(totals, old, 11)
    moved = [slot for slot in old if old[slot] != new[slot]]
    assert all(new[slot] == 10 for slot in moved) and len(moved) < 2000 / 10
    loads = [sum(size for slot, _, size in totals if new[slot] == shard) for shard in range(11)]
    assert max(loads) - min(loads) <= 0.02 * sum(loads) / 11
    fewer = sharding.rebalanced_map(totals, new, 9)
    assert set(fewer.values()) == set(range(9)) and fewer.keys() == old.keys()


def test_later_runs_edit_the_stored_map(spark, tables, tmp_path):
    def placed(shards):
        return {r["doc_id"]: (r["shard"], r["slot"]) for r in jobs.document_shards(spark, tables, shards, str(tmp_path)).collect()}

    first, again, grown = placed(4), placed(4), placed(5)
    assert again == first and sharding.newest_version(spark, str(tmp_path)) == 2
    moved = [doc for doc in first if first[doc][0] != grown[doc][0]]
    assert len(moved) < len(first) / 3 and {grown[doc][0] for doc in moved} >= {4}
    assert len(set(grown.values())) == len(first)


def test_versions_are_kept_and_odd_rows_are_placed(spark, tmp_path):
    rows = [(None, 5), (None, None), (1, 3), (1, 3), (2, 0)]
    records = spark.createDataFrame(rows, "id long, size long").withColumn("slot", F.lit("own")).withColumn("placed", F.lit(0))
    totals = sharding.slot_totals(records, "size", "id", slots=8)
    for version, shards in enumerate((2, 3)):
        table = sharding.map_table(spark, totals, sharding.balanced_map(totals, shards))
        sharding.save_map(table, str(tmp_path), version)
    assert sharding.load_map(spark, str(tmp_path), 0).count() == len(totals)
    placed = sharding.assign_shards(records, sharding.load_map(spark, str(tmp_path), 1), "id", ["size"], slots=8)
    assert placed.columns == ["id", "size", "slot", "placed"]
    places = [tuple(r["placed"]) for r in placed.collect()]
    assert len(places) == len(set(places)) == 5
    empty = records.limit(0)
    assert sharding.slot_totals(empty, "size", "id") == []
    assert sharding.assign_shards(empty, sharding.map_table(spark, [], {}), "id", []).count() == 0
