"""Text quality learned from weak heuristics instead of hand-made labels.

Several simple labellers vote good, bad or nothing on each text. They overlap
and err, and nobody says how often. Expectation-maximisation estimates each
labeller's accuracy from how the votes of all documents agree. The votes then
give every text a probability of being good, and a linear scorer over hashed
word shapes learns these probabilities and so judges texts beyond the votes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOOD, BAD, NO_VOTE = 1, 0, 2
#: Labellers: a measure, and the bounds within which a text is good and outside which it is bad.
LABELLERS = {
    "signs": ("share of characters that are neither letters, digits, blanks nor common punctuation", (-1, 0.01), (-1, 0.04)),
    "capitals": ("share of A-Z among the letters a-z and A-Z", (-1, 0.12), (-1, 0.4)),
    "variety": ("different words for the length of the text: their number by the number of words to the power 0.75", (1, 99), (0.5, 99)),
    "repeats": ("share of words equal to the word before", (-1, 0.02), (-1, 0.15)),
    "word_length": ("mean bytes in a word", (3, 9), (2, 14)),
    "endings": ("share of words that end with a sign other than common punctuation", (-1, 0.02), (-1, 0.1)),
    "stops": ("share of words that end with . , ; : ! or ?", (0.01, 0.3), (0.002, 0.6)),
}
#: Texts with fewer words get no votes on measures that need some text.
FEW_WORDS = 8
#: Most texts that the scorer is fitted on, taken by the hash of their ids.
SAMPLE = 8_000
SHAPES = 1 << 12
_PLAIN = bytes(x for x in range(256) if x >= 0x80 or chr(x).isalnum() or chr(x) in " \t\n\r\x0b\x0c.,;:!?'\"()-")
_RUN = re.compile(rb"(.)\1\1+", re.DOTALL)
_SHAPE = bytes(
    ord("X") if chr(x).isupper() and x < 0x80 else ord("9") if chr(x).isdigit() and x < 0x80
    else ord("x") if x >= 0x80 or chr(x).isalpha() else x
    for x in range(256)
)


def measures(data: bytes, words: list[bytes]) -> list[float]:
    """The labellers' measures of one text, in their order."""
    count = len(words)
    upper = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lower = len(data) - len(data.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    ends = bytes([word[-1] for word in words])
    different = len(set(words)) / count**0.75 if count else 0.0
    return [
        len(data.translate(None, _PLAIN)) / max(1, len(data)),
        upper / max(1, upper + lower),
        different,
        sum(map(eq, words, words[1:])) / max(1, count - 1),
        sum(map(len, words)) / max(1, count),
        len(ends.translate(None, _PLAIN)) / max(1, count),
        (count - len(ends.translate(None, b".,;:!?"))) / max(1, count),
    ]


def votes(text: str | None) -> str:
    """One digit for each labeller: 1 good, 0 bad, 2 no vote; texts without words are voted bad by all."""
    data = (text or "").encode("utf-8")
    words = data.split()
    if not words:
        return str(BAD) * len(LABELLERS)
    if len(words) < FEW_WORDS:
        return str(NO_VOTE) * len(LABELLERS)
    out = ""
    for value, (_, good, fair) in zip(measures(data, words), LABELLERS.values()):
        out += str(GOOD if good[0] <= value <= good[1] else NO_VOTE if fair[0] <= value <= fair[1] else BAD)
    return out


def label_model(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that a text is good, for each pattern of votes; ``patterns`` counts their texts.

    A labeller has a chance to vote right on good and on bad texts, and no vote says nothing. The first
    guess is the majority, which also settles which class is the good one.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    count = np.array([patterns[x] for x in names], dtype=float)
    cast = np.array([[int(vote) for vote in x] for x in names])
    chance = (1 + (cast == GOOD).sum(axis=1)) / (2 + (cast != NO_VOTE).sum(axis=1))
    for _ in range(rounds):
        sides = np.stack([(1 - chance) * count, chance * count])
        prior = (sides.sum(axis=1) + 1) / (count.sum() + 2)
        logs = np.log(prior)[:, None].repeat(len(names), axis=1)
        for labeller in range(cast.shape[1]):
            seen = np.stack([sides @ (cast[:, labeller] == vote) for vote in (BAD, GOOD)], axis=1) + 1
            logs += np.c_[np.log(seen / seen.sum(axis=1, keepdims=True)), [0, 0]][:, cast[:, labeller]]
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return dict(zip(names, chance.tolist()))


class Shapes(dict):
    """Places of words by their shape: capitals, small letters, digits and signs, long runs cut to two."""

    def __missing__(self, word: bytes) -> int:
        shape = word.translate(_SHAPE)
        short = _RUN.sub(rb"\1\1", shape)
        self[word] = place = 1 + xxhash.xxh32_intdigest(short) % (SHAPES - 1)
        return place


def shape_shares(text: str | None, shapes: Shapes) -> tuple[np.ndarray, np.ndarray]:
    """Places of the text's word shapes and each one's share of the words; place 0 is a word said twice running."""
    words = (text or "").encode("utf-8").split()
    places = np.fromiter(map(shapes.__getitem__, words), dtype=np.int64, count=len(words))
    places, counts = np.unique(places, return_counts=True)
    twice = sum(map(eq, words, words[1:]))
    return np.r_[0, places], np.r_[twice, counts] / max(1, len(words))


def fit_scorer(shares: list[tuple[np.ndarray, np.ndarray]], chance: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Logistic weights of the shapes, with the bias last, for the given probabilities."""
    row = np.repeat(np.arange(len(shares)), [len(x) for x, _ in shares])
    place = np.concatenate([x for x, _ in shares])
    value = np.sqrt(np.concatenate([x for _, x in shares]))
    weights, moment, spread = np.zeros(SHAPES + 1), np.zeros(SHAPES + 1), np.zeros(SHAPES + 1)
    # Bad texts are rarer; both classes weigh the same.
    mean = min(max(chance.mean(), 1e-3), 1 - 1e-3)
    weight = (chance / mean + (1 - chance) / (1 - mean)) / 2 / len(chance)
    for step in range(1, rounds + 1):
        logit = weights[-1] + np.bincount(row, value * weights[place], len(shares))
        miss = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - chance) * weight
        slope = np.r_[np.bincount(place, value * miss[row], SHAPES) + 1e-5 * weights[:-1], miss.sum()]
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def score_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE, out: str = "quality"
) -> DataFrame:
    """``docs`` with a struct column ``out`` of ``votes``, ``chance`` and ``score``.

    ``chance`` is the label model's probability of a good text, estimated from
    the votes on all documents; ``score`` is the linear scorer's, from 0 to 1.
    Null and blank texts are voted bad by every labeller and score 0. Texts of a
    few words get no votes. A column already named ``out`` is replaced.
    """

    @F.pandas_udf("string")
    def voted(texts: pd.Series) -> pd.Series:
        return texts.map(votes)

    # At most 3 to the power of the number of labellers.
    counts = docs.groupBy(voted(F.col(text_col)).alias("votes")).count().collect()
    chances = label_model({row["votes"]: row["count"] for row in counts})

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows, known = rows.sort_values("id", kind="stable"), Shapes()
        shares = [shape_shares(text, known) for text in rows["text"]]
        return pd.DataFrame({"weights": [fit_scorer(shares, rows["text"].map(votes).map(chances).to_numpy(dtype=float))]})

    ids = docs.select(F.col(id_col).alias("id")).where("id is not null").orderBy(F.xxhash64("id"), "id").limit(sample)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(ids), "id", "left_semi")
    model = chosen.groupBy(F.lit("all")).applyInPandas(fitted, "weights array<double>").first()
    weights = np.array(model["weights"]) if model else np.zeros(SHAPES + 1)

    @F.pandas_udf("votes string, chance double, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Shapes()
        for texts in batches:
            if len(known) > 500_000:
                known.clear()
            rows = []
            for text in texts:
                places, shares = shape_shares(text, known)
                logit = weights[-1] + weights[places] @ np.sqrt(shares)
                cast = votes(text)
                empty = not (text or "").strip()
                rows.append((cast, chances.get(cast), 0.0 if empty else 1 / (1 + np.exp(-np.clip(logit, -30, 30)))))
            yield pd.DataFrame(rows, columns=["votes", "chance", "score"])

    return docs.withColumn(out, scored(F.col(text_col)))
