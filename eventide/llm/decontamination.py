"""Benchmark passages in training documents, found by winnowing.

A benchmark item's windows are its runs of ``window`` words (the whole item, if
it is shorter). Both sides hash every k-gram of words and keep the smallest hash
of each run of neighbouring k-grams. With k-grams of half a window, any window
that both sides share contains a k-gram that both have kept, so joining the kept
hashes misses none. An item joined to a text is then followed through it window by
window, which leaves out chance matches and finds every shared span in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import free_name

#: A word is a run of letters of A-Z, digits and everything beyond ASCII; other bytes separate words.
_WORD_BYTES = bytes(x if x >= 0x80 or chr(x).isalnum() else 0x20 for x in range(256))
#: Benchmark fingerprints up to this many are broadcast (24 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def words(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z lower-cased."""
    return (text or "").encode("utf-8").lower().translate(_WORD_BYTES).split()


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """The different k-gram hashes kept of a word-hash sequence, for shared spans of ``window`` words."""
    size = (window + 1) // 2
    count = len(hashes) - size + 1
    if len(hashes) < window:
        return np.empty(0, dtype=np.int64)
    grams = np.full(count, window, dtype=np.uint64)
    for step in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[step : step + count]
        grams ^= grams >> np.uint64(29)
    runs = np.lib.stride_tricks.sliding_window_view(grams, window - size + 1)
    return np.unique(runs.min(axis=1)).view(np.int64)


def _word_hashes(text: str | None) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found))


def _windows(found: list[bytes], size: int) -> Iterator[bytes]:
    return (b" ".join(found[at : at + size]) for at in range(len(found) - size + 1))


def _extended(texts: pd.Series, seeds: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, seeds):
        doc = words(text)
        hit = np.zeros(len(doc) + 1, dtype=np.int64)
        #: For each length, the windows of the items that share a hash with the text.
        known: dict[int, dict[bytes, set]] = {}
        for seed in found if found is not None else ():
            own = known.setdefault(seed["window"], {})
            for window in set(_windows(words(seed["text"]), seed["window"])):
                own.setdefault(window, set()).add(seed["item"])
        items = set()
        for size, own in known.items():
            for at, window in enumerate(_windows(doc, size)):
                if window in own:
                    hit[at] += 1
                    hit[at + size] -= 1
                    items |= own[window]
        inside = np.cumsum(hit[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.r_[0, inside.astype(np.int8), 0]))
        spans = [{"first": int(a), "last": int(b)} for a, b in zip(edges[::2], edges[1::2])]
        rows.append((len(doc), int(inside.sum()), sorted(items - {None}), spans))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    out: str = "contamination",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """``docs`` with a struct column ``out`` of ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A word is hit if it lies in any occurrence of any item's window. ``items``
    are the ids of the items with such windows, as sorted strings, and ``spans``
    the hit word ranges (first word, word after the last).

    Null and empty texts have no words and no hits; an item without words has
    no window. An item without an id hits words but is not listed. Items that
    repeat an id count as one. Documents that repeat an id are each judged by
    their own text. A column already named ``out`` is replaced.
    """

    # Spark may compute a deterministic function once more to filter by its result. Each copy takes
    # a Python process of its own in every task, and reads all texts again.
    @F.pandas_udf("window int, kept array<long>")
    def of_item(texts: pd.Series) -> pd.DataFrame:
        hashes = [_word_hashes(text) for text in texts]
        sizes = [max(1, min(len(own), window)) for own in hashes]
        return pd.DataFrame({"window": sizes, "kept": [winnow(own, size) for own, size in zip(hashes, sizes)]})

    @F.pandas_udf("array<long>")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate([winnow(own, size) for size in windows]) for own in map(_word_hashes, texts)])

    known = (
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("item_text"))
        .distinct()
        .withColumn("marks", of_item.asNondeterministic()("item_text"))
        .select("item", "item_text", "marks.window", F.explode("marks.kept").alias("hash"))
    )
    # At most `window` different lengths.
    counts = {row["window"]: row["count"] for row in known.groupBy("window").count().collect()}
    windows = sorted(counts)
    doc, seeds = free_name(docs, "seeded"), free_name(docs, "seeds")
    if windows:
        if sum(counts.values()) <= broadcast_rows:
            known = F.broadcast(known)
        found = (
            docs.select(F.col(id_col).alias(doc), of_text.asNondeterministic()(F.col(text_col)).alias("kept"))
            .select(doc, F.explode("kept").alias("hash"))
            .join(known, "hash")
            .select(doc, "item", "item_text", "window")
            .distinct()
            .groupBy(doc)
            .agg(F.collect_list(F.struct("item", F.col("item_text").alias("text"), "window")).alias(seeds))
        )
        joined = docs.join(found, docs[id_col].eqNullSafe(found[doc]), "left")
    else:
        none = "array<struct<item: string, text: string, window: int>>"
        joined = docs.withColumn(seeds, F.lit(None).cast(none))
    extended = F.pandas_udf(_extended, "n_words long, n_hit long, items array<string>, spans array<struct<first: int, last: int>>")
    return joined.withColumn(out, extended(docs[text_col], F.col(seeds))).select(
        *[docs[c] for c in docs.columns if c.lower() != out.lower()], out
    )
