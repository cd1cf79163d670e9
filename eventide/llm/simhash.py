"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found with anchor points. The 64 bits
are cut into three parts; two fingerprints within ``max_distance`` bits differ
in at most a third of that in one of them. Each part has a covering code of
anchors: a Hamming code on its first 15 bits and every value of the others, so
each value lies within one bit of an anchor. A fingerprint is sent to all
anchors within the covering radius plus the part's share of the distance, and
so meets every near fingerprint at some anchor.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.sources.storage import ensure_checkpoint_dir

SEED = 42
COVERING_RADIUS = 1
#: First bit and width of each part.
PARTS = ((0, 22), (22, 21), (43, 21))
#: The 15 bits under the Hamming code, by the digit of their place (from 1) that each check reads.
CHECKS = tuple(sum(1 << bit for bit in range(15) if (bit + 1) >> digit & 1) for digit in range(4))
#: Anchors with more fingerprints than this are compared in several tasks.
ANCHOR_ROWS = 20_000
_SMALL = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 without words.

    A bit is 1 if it is set in over half the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :])
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for block in np.array_split(hashes, ceil(len(hashes) / 65_536)):
        votes += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def _syndrome(value: int) -> int:
    return sum((value & mask).bit_count() % 2 << digit for digit, mask in enumerate(CHECKS))


def _changes(width: int, reach: int) -> Column:
    """For each of the 16 check results, the bit changes that lead to an anchor ``reach`` bits away or nearer."""
    by_syndrome: list[list[int]] = [[] for _ in range(16)]
    for size in range(reach + 1):
        for bits in combinations(range(width), size):
            change = sum(1 << bit for bit in bits)
            by_syndrome[_syndrome(change)].append(change)
    return F.array(*[F.lit(changes) for changes in by_syndrome])


def _part_anchors(part: int, max_distance: int) -> Column:
    """Anchors of one part that the fingerprint in column ``bits`` is sent to, with the part's number above their bits."""
    first, width = PARTS[part]
    value = F.shiftrightunsigned("bits", first).bitwiseAND(F.lit((1 << width) - 1))
    syndrome = sum(
        (F.bit_count(value.bitwiseAND(F.lit(mask))) % 2 * (1 << digit) for digit, mask in enumerate(CHECKS)), F.lit(0)
    )
    changes = F.get(_changes(width, COVERING_RADIUS + max_distance // len(PARTS)), syndrome)
    return F.transform(changes, lambda change: value.bitwiseXOR(change) + F.lit(part << 32))


def _forest(anchor: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that join the rows linked within each anchor, at most one pair for each row.

    ``anchor`` is sorted. All rows of an anchor are compared: small anchors
    together by their distance in the sort order, large ones from row to row.
    """
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    left, right = [], []
    size = np.repeat(sizes, sizes)
    rows = np.flatnonzero((size <= _SMALL) & (size > 1))
    last = np.repeat(starts + sizes, sizes)
    for step in range(1, _SMALL):
        rows = rows[rows + step < last[rows]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= max_distance]
        left.append(near)
        right.append(near + step)
    a = np.concatenate([*left, np.empty(0, dtype=np.int64)]).astype(np.int64)
    b = np.concatenate([*right, np.empty(0, dtype=np.int64)]).astype(np.int64)
    root = np.arange(len(anchor))
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    joined = np.flatnonzero(root != np.arange(len(anchor)))
    pairs = [(root[joined], joined)]
    for start, count in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL]):
        unseen = np.arange(start, start + count)
        while len(unseen):
            queue, unseen = [unseen[0]], unseen[1:]
            while queue and len(unseen):
                row = queue.pop()
                near = np.bitwise_count(bits[unseen] ^ bits[row]) <= max_distance
                found = unseen[near]
                unseen = unseen[~near]
                queue.extend(found)
                pairs.append((np.full(len(found), row), found))
    return np.concatenate([x for x, _ in pairs]), np.concatenate([x for _, x in pairs])


def _links(nodes: DataFrame, max_distance: int, anchor_rows: int) -> DataFrame:
    """Edges ``(a, b)`` between the nodes of near fingerprints, enough to join all that are linked."""
    anchors = F.concat(*[_part_anchors(part, max_distance) for part in range(len(PARTS))])
    sent = nodes.select("node", "bits", F.explode(anchors).alias("anchor"))
    crowded = (
        sent.groupBy("anchor").count().where(F.col("count") > anchor_rows)
        .select("anchor", F.ceil(F.col("count") / anchor_rows).cast("int").alias("cuts"))
    )
    # A crowded anchor is cut into pieces by hash, and each pair of pieces is compared in a task of its own.
    piece = F.pmod(F.xxhash64("bits"), F.col("cuts"))
    cells = F.when(F.col("cuts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("cuts") - 1),
            lambda other: F.least(piece, other) * F.col("cuts") + F.greatest(piece, other),
        )
    )
    placed = sent.join(crowded, "anchor", "left").select("node", "bits", "anchor", F.explode(cells).alias("cell"))
    tasks = max(1, ceil(nodes.count() * 48 / anchor_rows))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows["anchor"].to_numpy(), rows["cell"].to_numpy()
        order = np.lexsort(key)
        group = np.cumsum(np.r_[0, (np.diff(key[0][order]) != 0) | (np.diff(key[1][order]) != 0)])
        node = rows["node"].to_numpy()[order]
        a, b = _forest(group, rows["bits"].to_numpy()[order].view("u8"), max_distance)
        return pd.DataFrame({"a": node[a], "b": node[b]})

    return placed.groupBy(F.pmod(F.xxhash64("anchor", "cell"), F.lit(tasks))).applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    max_distance: int = 4,
    anchor_rows: int = ANCHOR_ROWS,
) -> DataFrame:
    """``(id, fingerprint, component)`` of every document; ids are integers.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and a
    component is named by the smallest id that links lead to. Copies share one
    fingerprint, which is compared once however many copies there are, and each
    anchor hands on a spanning forest of its links instead of all pairs.

    Texts without words (null, empty, blank) have fingerprint 0 and are linked
    like others. Repeated rows stay. A fingerprint that only rows without an id
    have links nothing, and its component is null.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    marked = docs.select(
        F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col)).alias("bits")
    ).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("id").alias("node"))
    found = connected_components(_links(nodes.where(F.col("node").isNotNull()), max_distance, anchor_rows))
    placed = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))
    return marked.join(placed, "bits").select(
        "id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component"
    )
