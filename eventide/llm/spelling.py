"""Spelling variants: words that differ by one character, found exactly.

The prefixes of all words are the nodes of a trie, and their suffixes those of a
second one. With these nodes numbered, a word cut in two is a pair of integers,
and so is a word with one character skipped. Two words are neighbours exactly if
they share a pair: by a replaced character if both skip one, by an inserted
character if only one does. No two words are ever compared letter by letter.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.storage import shared_dir

#: Words numbered by one task.
WORDS_PER_PART = 200_000
#: Distinct words that a task counts before it hands them on.
_COUNTED_AT_ONCE = 500_000
#: Nodes numbered by the driver come first; each part then has as many numbers for its own.
_PART_NODES = 1 << 40


def count_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 7, noise: int = 0
) -> DataFrame:
    """``(word, n)``: how often each run of Latin letters of at least ``min_chars`` characters occurs.

    Only A to Z lose their case. With ``noise``, about one in so many distinct
    words of a document loses one character wherever it stands there, picked by a
    checksum of the document's id and the word: misspellings to measure recall
    with. Null texts have no words, and a null id counts as an empty one.
    """
    letters = re.compile(f"[a-zÀ-ÿ]{{{min_chars},}}")

    def spoilt(word: str, start: int) -> str:
        check = zlib.crc32(word.encode("utf-8"), start)
        if check % noise:
            return word
        place = check % len(word)
        return word[:place] + word[place + 1 :]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()

        def taken() -> pd.DataFrame:
            found = pd.DataFrame({"word": list(total), "n": list(total.values())})
            total.clear()
            return found

        for batch in batches:
            for id_, text in zip(batch["id"], batch["text"]):
                # Bytes only change the case of A to Z.
                words = letters.findall((text or "").encode("utf-8").lower().decode("utf-8"))
                if not noise:
                    total.update(words)
                else:
                    start = zlib.crc32(f"{id_ or ''}:".encode("utf-8"))
                    for word, n in Counter(words).items():
                        total[spoilt(word, start)] += n
                if len(total) >= _COUNTED_AT_ONCE:
                    yield taken()
        if total:
            yield taken()

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    counted = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.char_length("word") >= min_chars)


def _common(a: str, b: str) -> int:
    """How many characters two words share at their start."""
    return len(os.path.commonprefix((a, b)))


def number_prefixes(words: list[str], first: int, path: np.ndarray | None = None, next_word: str = "",
                    next_path: np.ndarray | None = None) -> list[np.ndarray]:
    """For each of the sorted ``words``, the trie nodes of all its prefixes from the empty one to itself.

    New nodes are numbered from ``first``. ``path`` holds known nodes of the first
    word and ``next_path`` those of ``next_word``, the first word after the list.
    """
    paths, last = [], words[0] if path is not None else ""
    nodes = list(path) if path is not None else [first]
    first += path is None
    for word in words:
        known = _common(word, next_word) if next_path is not None else -1
        del nodes[_common(last, word) + 1 :]
        for length in range(len(nodes), len(word) + 1):
            if length <= known:
                nodes.append(next_path[length])
            else:
                nodes.append(first)
                first += 1
        paths.append(np.array(nodes, dtype="int64"))
        last = word
    return paths


def _trie_paths(words: DataFrame, folder: str, parts: int) -> DataFrame:
    """``(id, path)``: the trie nodes of each row's ``word``; words are distinct.

    Sorted words are split into parts, which number their nodes side by side. A
    prefix found in several parts also begins the first word of each part but
    the earliest, so nodes of these words, one for each part, are numbered first.
    """
    spark = words.sparkSession
    words.repartitionByRange(parts, "word").select("id", "word", F.spark_partition_id().alias("part")).write.parquet(folder)
    placed = spark.read.parquet(folder)
    starts = placed.groupBy("part").agg(F.min("word").alias("word")).orderBy("part").collect()
    paths = dict(enumerate(number_prefixes([row["word"] for row in starts], 0))) if starts else {}
    place_of = {row["part"]: place for place, row in enumerate(starts)}
    names = [row["word"] for row in starts]

    def number(part: pd.DataFrame) -> pd.DataFrame:
        part = part.iloc[np.argsort(part["word"].to_numpy(dtype=object), kind="stable")]
        place = place_of[part["part"].iloc[0]]
        following = names[place + 1] if place + 1 in paths else ""
        found = number_prefixes(part["word"].tolist(), (place + 1) * _PART_NODES, paths[place], following, paths.get(place + 1))
        return pd.DataFrame({"id": part["id"].to_numpy(), "path": found})

    return placed.groupBy("part").applyInPandas(number, "id long, path array<long>")


def _pairs(words: DataFrame) -> DataFrame:
    """Every word's pairs of nodes: ``skips`` is false where it is only cut, true where a character is left out.

    Leaving out any character of a run of equal ones gives the same word;
    ``inserts`` is true for the first of them.
    """
    length = F.size("letters")

    def pair(place, skips):
        inserts = (place == 0) | (F.get("letters", place) != F.get("letters", place - 1))
        return F.struct(
            F.get("prefixes", place).alias("prefix"),
            F.get("suffixes", length - place - (1 if skips else 0)).alias("suffix"),
            F.lit(skips).alias("skips"),
            (inserts if skips else F.lit(False)).alias("inserts"),
        )

    places = F.sequence(F.lit(0), length - 1)
    cuts = F.transform(F.sequence(F.lit(0), length), lambda place: pair(place, False))
    return words.select("id", "n", F.inline(F.concat(cuts, F.transform(places, lambda place: pair(place, True)))))


def find_neighbours(words: DataFrame, folder: str | None = None, words_per_part: int = WORDS_PER_PART) -> DataFrame:
    """``words(word, n)`` with ``n_near`` and ``near``, the number of words one character away and the most frequent one.

    One character away means one inserted, deleted or replaced. ``near`` is a
    struct of ``n`` and ``word``, null if there is none; of equally frequent words
    it is the first in code-point order. Words must be distinct and not null.

    Words that share a pair differ in one place only, so there are at most as many
    as letters, and every neighbour is met in exactly one pair.
    """
    spark = words.sparkSession
    folder = folder or f"{shared_dir(spark)}/eventide/spelling/{uuid.uuid4().hex}"
    words.write.parquet(f"{folder}/words")
    parts = spark.read.schema(words.schema).parquet(f"{folder}/words").count() // words_per_part + 1
    # Numbers in order of the words: comparing them compares the words.
    ordered = spark.read.schema(words.schema).parquet(f"{folder}/words").repartitionByRange(parts, "word").sortWithinPartitions("word")
    ordered.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")

    prefixes = _trie_paths(numbered.select("id", "word"), f"{folder}/forward", parts).withColumnRenamed("path", "prefixes")
    suffixes = _trie_paths(numbered.select("id", F.reverse("word").alias("word")), f"{folder}/reversed", parts)
    letters = numbered.select("id", "n", F.split("word", "").alias("letters"))
    pairs = _pairs(letters.join(prefixes, "id").join(suffixes.withColumnRenamed("path", "suffixes"), "id"))

    member = F.struct("n", (-F.col("id")).alias("order"), "inserts").alias("member")
    groups = pairs.groupBy("prefix", "suffix").agg(
        F.sort_array(F.collect_list(F.when(F.col("skips"), member)), asc=False).alias("skipping"),
        F.max(F.when(~F.col("skips"), F.struct("n", (-F.col("id")).alias("order")))).alias("whole"),
    ).where((F.size("skipping") > 1) | ((F.size("skipping") == 1) & F.col("whole").isNotNull()))
    found = groups.select(F.inline(_neighbours_in_group())).where("n_near > 0")
    best = found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    result = numbered.join(best, "id", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best")
    names = numbered.select((-F.col("id")).alias("order"), F.col("word").alias("near_word"))
    near = F.when(F.col("best").isNotNull(), F.struct(F.col("best.n").alias("n"), F.col("near_word").alias("word")))
    return result.withColumn("order", F.col("best.order")).join(names, "order", "left").select("word", "n", "n_near", near.alias("near"))


def _neighbours_in_group():
    """For each word of a group, how many neighbours it has there and the first of them in order."""
    skipping, whole = F.col("skipping"), F.col("whole")

    def plain(member):
        return F.struct(member["n"].alias("n"), member["order"].alias("order"))

    def of_skipping(member, place):
        other = F.get(skipping, F.when(place == 0, 1).otherwise(0))
        shorter = F.when(member["inserts"], whole)
        return F.struct(
            (-member["order"]).alias("id"),
            (F.size(skipping) - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
            F.greatest(F.when(other.isNotNull(), plain(other)), shorter).alias("best"),
        )

    longer = F.filter(skipping, lambda member: member["inserts"])
    first = F.get(longer, F.lit(0))
    of_whole = F.struct(
        (-whole["order"]).alias("id"), F.size(longer).alias("n_near"), F.when(first.isNotNull(), plain(first)).alias("best")
    )
    return F.concat(F.transform(skipping, of_skipping), F.when(whole.isNotNull(), F.array(of_whole)).otherwise(F.array().cast(_MEMBERS)))


_MEMBERS = "array<struct<id: bigint, n_near: int, best: struct<n: bigint, order: bigint>>>"


def group_variants(words: DataFrame, min_ratio: int = 10, folder: str | None = None) -> DataFrame:
    """Each word of ``words(word, n)`` with the form it is a variant of and the root that this leads to.

    A word's ``form`` is its most frequent neighbour if that is at least
    ``min_ratio`` times as frequent, else null; ``form_n`` is how often that occurs.
    ``root`` is where following forms ends, the word itself if it has none. As
    forms are ever more frequent, the way there is short.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be 2 or more, or forms could lead in a circle")
    spark = words.sparkSession
    folder = folder or f"{shared_dir(spark)}/eventide/spelling/{uuid.uuid4().hex}"
    taken = F.col("near.n") >= F.col("n") * min_ratio
    found = find_neighbours(words, folder).select(
        "word", "n", "n_near", F.when(taken, F.col("near.word")).alias("form"), F.when(taken, F.col("near.n")).alias("form_n")
    )
    found.write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")

    # Each round doubles the steps taken; the words that lead on shrink with it.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    number = 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved.write.parquet(f"{folder}/roots={number}")
        moved = spark.read.parquet(f"{folder}/roots={number}")
        roots, number = moved.select("word", "root"), number + 1
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
