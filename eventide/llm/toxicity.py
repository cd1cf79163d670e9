"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Unlabelled text holds toxic texts too, so it can't serve as the clean class.
Non-negative positive-unlabelled learning corrects for that: the clean class's
loss is the loss of the unlabelled text less the share that toxic texts cause,
given how common they are, and it is never let fall below zero.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Signs are hashed into this many places; the most telling ones are kept.
PLACES = 1 << 20
KEPT_SIGNS = 4_000
#: A sign is telling if it stands in so many toxic texts or more, and toxic texts account for at least this share of all that hold it.
LEAST_TEXTS = 5
LEAST_SHARE = 0.8
#: Beginnings of words, in bytes, that count as signs besides the whole word.
STEMS = (4, 5, 6, 7, 8)
_WORD_BYTES = bytes(x if x >= 0x80 or chr(x).isalnum() else 0x20 for x in range(256))
#: Different sets of signs that one task takes in a round of the fit, about.
SETS_IN_BLOCK = 50_000
#: Words whose telling signs, and words whose signs a worker remembers.
_REMEMBERED = 500_000
_REMEMBERED_WHOLE = 150_000


def distinct_words(text: str | None) -> set[bytes]:
    """The different words of a text, in lower case."""
    return set((text or "").lower().encode("utf-8").translate(_WORD_BYTES).split())


def signs(word: bytes) -> list[int]:
    """Places of a word and of its beginnings."""
    parts = [b"=" + word, *(word[:size] for size in STEMS if size <= len(word))]
    return [xxhash.xxh32_intdigest(part) % PLACES for part in parts]


def signs_among(text: str | None, wanted: Container[int], known: dict[bytes, tuple[int, ...]]) -> list[int]:
    """Those of the ``wanted`` signs that a text holds, in order. ``known`` remembers those of words between calls."""
    if len(known) > _REMEMBERED:
        known.clear()
    found = set()
    for word in distinct_words(text):
        own = known.get(word)
        if own is None:
            own = known[word] = tuple(x for x in signs(word) if x in wanted)
        if own:
            found.update(own)
    return sorted(found)


@dataclass
class Classifier:
    """A logistic scorer over the presence of signs."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series, known: dict[bytes, tuple[int, ...]]) -> np.ndarray:
        """Scores from 0 to 1. ``known`` remembers the telling signs of words between calls."""
        weight = dict(zip(self.places.tolist(), self.weights.tolist()))
        out = np.full(len(texts), self.bias)
        for row, text in enumerate(texts):
            out[row] += sum(weight[x] for x in signs_among(text, weight, known))
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def count_signs(rows: DataFrame) -> pd.DataFrame:
    """In how many toxic and other texts each sign stands that may be telling; the place ``PLACES`` stands for all texts.

    ``rows`` has the columns ``toxic`` and ``value``, the text.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, PLACES + 1), dtype=np.int32)
        known: dict[bytes, bytes] = {}

        def packed(word: bytes) -> bytes:
            own = known.get(word)
            if own is None:
                own = array("i", signs(word)).tobytes()
                if len(known) < _REMEMBERED_WHOLE:
                    known[word] = own
            return own

        for batch in batches:
            for toxic, text in zip(batch["toxic"].astype(int), batch["value"]):
                found = np.frombuffer(b"".join(map(packed, distinct_words(text))), dtype="i")
                counts[toxic, found] += 1  # once, even if several words have the sign
                counts[toxic, PLACES] += 1
        places = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"place": places, "toxic": counts[1, places], "other": counts[0, places]})

    return (
        rows.mapInPandas(counted, "place int, toxic long, other long")
        .groupBy("place").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= LEAST_TEXTS) | (F.col("place") == PLACES))
        .toPandas().sort_values("place")
    )


def telling_signs(counts: pd.DataFrame, n_toxic: int, n_other: int, prior: float) -> pd.DataFrame:
    """The rows of the most telling signs.

    Only signs are used that most texts holding them owe to being toxic, so that
    a long clean text doesn't gather a high score from many weak ones.
    """
    expected = (counts["other"] + 1) / (n_other + 2)
    surplus = (counts["toxic"] / n_toxic - expected) / np.sqrt(expected * (1 - expected) / n_toxic)
    telling = (surplus > 4) & (prior * counts["toxic"] / n_toxic > LEAST_SHARE * (counts["other"] + 1) / n_other)
    return counts.loc[surplus[telling].sort_values(ascending=False, kind="stable").index[:KEPT_SIGNS]].sort_values("place")


def _block(rows: Iterator[Row], places: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """A partition's sets of signs as arrays: each sign's set and its number among ``places``, and the texts with each set."""
    rows = sorted(rows, key=lambda row: row["signs"])
    if not rows:
        return
    owner = np.repeat(np.arange(len(rows)), [len(row["signs"]) for row in rows])
    sign = np.searchsorted(places, np.array([x for row in rows for x in row["signs"]], dtype=int))
    yield owner, sign, np.array([row["toxic"] for row in rows], dtype=float), np.array([row["other"] for row in rows], dtype=float)


def _sums(block: tuple[np.ndarray, ...], weights: np.ndarray, bias: float) -> np.ndarray:
    """For toxic and for other texts: the sum of their scores by sign, that of all, and the loss if all were clean."""
    owner, sign, *counts = block
    logit = bias + np.bincount(owner, weights[sign], len(counts[0]))
    chance, loss = 1 / (1 + np.exp(-np.clip(logit, -30, 30))), np.logaddexp(0, logit)
    return np.array([np.r_[np.bincount(sign, (chance * n)[owner], len(weights)), chance @ n, loss @ n] for n in counts])


def _fit(
    sums: Callable[[np.ndarray, float], np.ndarray], in_toxic: np.ndarray, n_toxic: int, n_other: int, prior: float, rounds: int
) -> tuple[np.ndarray, float]:
    """Weights of the signs and the bias, from what ``sums`` gives for those of each round."""
    weights, bias = np.zeros(len(in_toxic)), np.log(prior / (1 - prior))
    moment, spread = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, rounds + 1):
        toxic, other = sums(weights, bias)
        *pull, clean_loss = other / n_other - prior * toxic / n_toxic  # of the clean class's loss
        pull = np.array(pull)
        slope = pull - prior * (np.r_[in_toxic, n_toxic] - toxic[:-1]) / n_toxic if clean_loss >= 0 else -pull
        slope[:-1] += 1e-5 * weights
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = np.maximum(weights - change[:-1], 0), bias - change[-1]
    return weights, float(bias)


def fit(blocks: RDD, in_toxic: np.ndarray, n_toxic: int, n_other: int, prior: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights of the signs and the bias that suit all texts best.

    ``in_toxic`` counts the toxic texts with each sign, and ``prior`` is the share of toxic texts. Every round adds up
    what the blocks say, each where it is. A single block is small, so all rounds are done beside it.
    """
    known = in_toxic, n_toxic, n_other, prior, rounds
    if blocks.getNumPartitions() == 1:
        return blocks.map(lambda block: _fit(partial(_sums, block), *known)).first()
    return _fit(lambda weights, bias: blocks.map(lambda block: _sums(block, weights, bias)).reduce(add), *known)


def train(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    texts: DataFrame | None = None,
) -> Classifier:
    """Fit a classifier on all toxic and all unlabelled texts; ``prior`` is the share of toxic texts.

    With ``texts``, the first two tables need only ids, and their texts are looked
    up there. Rows without an id are never learned from.

    Without any toxic text, every score is 0; without unlabelled text, it is ``prior``.
    """

    def rows(value: Column) -> DataFrame:
        """Whether each text is toxic, with a ``value`` made from it."""
        own = [value.alias("value")] if texts is None else []
        parts = [docs.select(F.col(id_col).alias("id"), F.lit(kind).alias("toxic"), *own) for docs, kind in ((toxic, True), (unlabelled, False))]
        known = parts[0].unionByName(parts[1]).where("id is not null")
        if texts is None:
            return known
        classes = known.groupBy("id").agg(F.max("toxic").alias("toxic"))
        return texts.select(F.col(id_col).alias("id"), value.alias("value")).join(classes, "id")

    prior = min(max(prior, 1e-4), 0.5)
    counts = count_signs(rows(F.col(text_col)).select("toxic", "value"))
    total = counts[counts["place"] == PLACES]
    n_toxic, n_other = int(total["toxic"].sum()), int(total["other"].sum())
    none = np.empty(0, dtype=int), np.empty(0)
    if not n_toxic or not n_other:
        return Classifier(*none, float(np.log(prior / (1 - prior))) if n_toxic else -30.0)
    telling = telling_signs(counts[counts["place"] < PLACES], n_toxic, n_other, prior)
    if telling.empty:
        return Classifier(*none, float(np.log(prior / (1 - prior))))
    places = telling["place"].to_numpy()
    wanted = frozenset(places.tolist())

    @F.pandas_udf("array<int>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, tuple[int, ...]] = {}
        for batch in batches:
            yield batch.map(lambda text: signs_among(text, wanted, known))

    # Texts with the same telling signs count as one with their number.
    sets = rows(found(text_col)).groupBy(F.col("value").alias("signs")).agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")
    ).rdd.persist()
    blocks = sets.coalesce(1 + sets.count() // SETS_IN_BLOCK).mapPartitions(lambda part: _block(part, places)).persist()
    try:
        return Classifier(places, *fit(blocks, telling["toxic"].to_numpy(), n_toxic, n_other, prior))
    finally:
        blocks.unpersist()
        sets.unpersist()


def score(docs: DataFrame, model: Classifier, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with each whole text's toxicity, 0 to 1, in column ``out``; null and empty texts get the base rate.

    A column already named ``out`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, tuple[int, ...]] = {}
        for texts in batches:
            yield pd.Series(model.scores(texts, known))

    return docs.withColumn(out, scored(F.col(text_col)))
