import random

import numpy as np
import pytest
import xxhash

from eventide.llm import jobs, simhash
from eventide.llm.components import connected_components


def plain_fingerprint(text, shingle=4):
    words, word = [], ""
    for char in (text or "") + " ":
        if char in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += chr(ord(char) + 32) if "A" <= char <= "Z" else char
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints, distance=4):
    """Smallest id reachable from each row, over all pairs."""
    ids, bits = zip(*fingerprints)
    group = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(i):
                if group[i] != group[j] and (bits[i] ^ bits[j]).bit_count() <= distance:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return dict(zip(ids, group))


def test_groups_agree_with_all_pairs(spark, tables):
    docs = jobs.read(spark, tables, "documents")
    prints = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    groups = plain_groups(prints)
    want = sorted((i, f"{bits:016x}", groups[i]) for i, bits in prints)
    assert sorted(map(tuple, jobs.near_duplicate_documents(spark, tables).collect())) == want


@pytest.mark.parametrize("anchor_rows", [20_000, 7])
def test_near_fingerprints_meet_at_an_anchor(spark, anchor_rows):
    """Chains of fingerprints, each up to 4 bits from the one before, also when crowded anchors are cut."""
    draw = random.Random(3)
    prints = []
    for _ in range(25):
        bits = draw.getrandbits(64)
        for _ in range(draw.randint(1, 12)):
            prints.append((len(prints), bits))
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                bits ^= 1 << bit
    rows = [(i, int(np.uint64(bits).astype(np.int64))) for i, bits in prints]
    links = simhash._links(spark.createDataFrame(rows, "node long, bits long"), 4, anchor_rows)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = plain_groups(prints)
    assert {i: found.get(i, i) for i in want} == want


def test_large_groups_give_a_forest_instead_of_all_pairs():
    bits = np.arange(4096, dtype=np.uint64)  # each is one bit from twelve others
    a, b = simhash._forest(np.zeros(4096, dtype=np.int64), bits, 1)
    assert len(a) == 4095 and len(set(b.tolist())) == 4095


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, x) for x in range(1001, 1040)] + [(None, 1), (5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 1000 for i in range(1000, 1040)}}


def test_defined_results_for_odd_rows(documents):
    text = "one two three four five six seven"
    docs = documents([(4, text), (9, text.upper()), (2, None), (3, " \n"), (None, "only here without an id"), (None, text)])
    out = [tuple(r) for r in simhash.near_duplicates(docs).collect()]
    assert {(i, c) for i, _, c in out} == {(4, 4), (9, 4), (2, 2), (3, 2), (None, None), (None, 4)}
    assert {f for i, f, _ in out if i in (2, 3)} == {"0" * 16}
    assert simhash.near_duplicates(documents([])).count() == 0
