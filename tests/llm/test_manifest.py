import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import jobs, manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over ``nodes`` and, for each of them, the digests left and right of its path in each run."""
    paths = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for place in range(len(run)):
                for owner in owners[start + place]:
                    paths[owner].append((run[:place], run[place + 1 :]))
            above.append(sha("".join(run)))
            above_owners.append([x for group in owners[start : start + 3] for x in group])
        nodes, owners = above, above_owners
    return nodes[0], paths


def brute_force(rows):
    """``rows`` are (group, id, digest, digest of the copy); all results by id."""
    groups = defaultdict(list)
    for group, id_, digest, copy in rows:
        groups[(group is not None, (group or "").encode())].append((id_, digest, copy))
    names = sorted(groups)
    trees = {name: tree([x[1] for x in sorted(groups[name])]) for name in names}
    root, top_paths = tree([trees[name][0] for name in names])
    found = []
    for name, top_path in zip(names, top_paths):
        subroot, paths = trees[name]
        for (id_, digest, copy), path in zip(sorted(groups[name]), paths):
            node = copy
            for before, after in path + top_path:
                node = sha("".join(before) + node + "".join(after))
            siblings = sha("".join(x for step in path + top_path for side in step for x in side))
            found.append((id_, digest, subroot, root, siblings, node, node == root))
    return sorted(found)


def test_proofs_and_copies_agree_with_brute_force(spark, sf001):
    rows = []
    for r in jobs.read(spark, sf001, "documents").collect():
        head = (r["doc_id"], r["source"], r["lang"], r["n_chars"])
        text = r["text"]
        if text is not None and zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0:
            text = text.replace("\n", "")
        rows.append((r["source"], r["doc_id"], leaf(*head, r["text"]), leaf(*head, text)))
    assert sorted(map(tuple, jobs.tampered_documents(spark, sf001).collect())) == brute_force(rows)


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 27, 28, 80])
def test_places_follow_from_the_number_of_leaves(leaves):
    digests = [sha(str(i)) for i in range(leaves)]
    levels = manifest.levels_above(leaves)
    log = manifest.postorder(digests, levels)
    nodes = digests
    for level in range(levels + 1):
        places = manifest.node_place(np.arange(len(nodes)), level, leaves, levels)
        assert [log[place] for place in places] == nodes
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    assert log[-1] == tree(digests)[0]


def test_trees_of_many_subtrees_give_the_same_proofs(spark):
    """Groups of 0 to 200 records in subtrees of nine; one group has no name, and one sorts by its bytes."""
    sizes = {None: 1, "": 82, "a": 200, "Z": 9, "é": 10, "\U00010000": 3, "￿": 4} | {f"s{i}": 1 for i in range(30)}
    rows = [(g, i + 1000 * n, sha(f"{g}{i}"), sha("other" if i % 2 else f"{g}{i}")) for n, (g, size) in enumerate(sizes.items()) for i in range(size)]
    records = spark.createDataFrame(rows, "place string, size long, root string, copy string").repartition(7)
    found = manifest.prove(manifest.build_manifest(records, "root", "place", "size", height=2)).toDF(
        "group", "id", "digest", "copy", "subroot", "top", "proof"
    )
    got = found.select(
        "id", "digest", "subroot", "top", F.sha2(F.array_join("proof.siblings", ""), 256),
        manifest.fold(F.col("copy"), F.col("proof")).alias("folded"),
    ).withColumn("same", F.col("folded") == F.col("top"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_missing_values_and_repeated_rows(spark, odd):
    documents = jobs.read(spark, odd, "documents")
    found = jobs.tampered_documents(spark, odd).cache()
    assert found.count() == documents.count()
    assert found.select("root").distinct().count() == 1
    untouched = ~F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    assert found.where(untouched & ~F.col("verified")).isEmpty()


def test_an_empty_table_has_a_root_and_no_proofs(documents):
    empty = documents([]).select("doc_id", "source", F.sha2("text", 256).alias("leaf"))
    made = manifest.build_manifest(empty, "leaf", "source", "doc_id")
    assert made.root == sha("")
    assert manifest.prove(made).collect() == []


def test_lengths_keep_values_apart(spark):
    rows = [("a", "b:c"), ("a1:", "c"), (None, "-"), ("-", None), ("", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    assert df.select(manifest.record_digest(F.col("a"), F.col("b"))).distinct().count() == len(rows)
