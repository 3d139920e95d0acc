"""Toxicity of documents by logistic regression over hashed word n-grams.

The features of a text are its words, pairs of neighbouring words and pairs with
one word between them, each present or absent, hashed to fixed places. The
weights are learned by follow-the-regularised-leader (FTRL-proximal): every
feature has its own learning rate, which falls as the feature is seen, and the
weights of features that tell little stay exactly zero. The few that remain are
broadcast, whatever the number of documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places for hashed features. The constant feature, which every text has, comes after them.
PLACES = 1 << 20
#: Learning rate and the strength of the penalty on the sum of weights.
RATE, PENALTY = 2.0, 4.0
#: Labelled documents learned from, for each label, and how often they are gone through.
MOST_ROWS, PASSES = 5_000, 4
#: Features held for all passes, 4 bytes each. Documents beyond them are gone through once.
MOST_HELD = 50_000_000
_WORD = re.compile(r"\w+")
_SLICE = 500


def features(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and place of each feature; a feature that repeats in a text may come repeatedly."""
    said = [_WORD.findall((text or "").lower()) for text in texts]
    owner = np.repeat(np.arange(len(said)), [len(words) for words in said])
    word = np.fromiter((zlib.crc32(w.encode()) for w in chain.from_iterable(said)), np.uint64, len(owner))
    owners, places = [np.arange(len(said))], [np.full(len(said), PLACES)]
    for apart in range(3):
        first, second = slice(len(owner) - apart if apart else None), slice(apart, None)
        joined = (word[first] * np.uint64(2 * apart) + word[second]) * np.uint64(0x9E3779B97F4A7C15)
        together = owner[first] == owner[second]
        owners.append(owner[second][together])
        places.append((joined[together] >> np.uint64(44)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(places)


def _probability(total: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


class Leader:
    """Weights that follow from two sums for each feature: what pulls at it, and its squared errors.

    The constant feature pays no penalty.
    """

    def __init__(self):
        self.pull, self.seen = np.zeros(PLACES + 1), np.zeros(PLACES + 1)
        self.penalty = np.append(np.full(PLACES, PENALTY), 0)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[places]
        return -np.sign(pull) * np.maximum(np.abs(pull) - self.penalty[places], 0) * RATE / (
            1 + np.sqrt(self.seen[places]))

    def learn(self, places: np.ndarray, label: int) -> None:
        weights, seen = self.weights(places), self.seen[places]
        error = _probability(weights.sum()) - label
        self.seen[places] = seen + error * error
        self.pull[places] += error - (np.sqrt(self.seen[places]) - np.sqrt(seen)) / RATE * weights


def _learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    leader, held, n = Leader(), [], 0
    for batch in batches:
        for label, places in zip(batch["label"], batch["places"]):
            leader.learn(places, label)
            if n + len(places) <= MOST_HELD:
                held.append((places, label))
                n += len(places)
    for _ in range(PASSES - 1):
        for example in held:
            leader.learn(*example)
    weights = leader.weights()
    place = np.flatnonzero(weights)
    yield pd.DataFrame({"place": place, "weight": weights[place]})


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id",
                   text: str = "text") -> dict[int, float]:
    """Weight of each feature that tells toxic texts (``label`` 1) from others (0).

    ``labels`` has the id and ``label``; rows with another or no label, or
    without a document, are left out. At most ``MOST_ROWS`` rows of each label
    are used, chosen by a hash of the id. With none, every text scores near 0.
    """
    shuffled = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    sample = (labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
              .filter("id IS NOT NULL AND label IN (0, 1)")
              .withColumn("n", F.row_number().over(shuffled)).filter(F.col("n") <= MOST_ROWS).drop("n"))

    @F.pandas_udf("array<int>")
    def places(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(features([t])[1]).astype(np.int32))

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    examples = texts.join(F.broadcast(sample), "id").select("id", "label", places("text").alias("places"))
    # The order of learning is fixed, so that a task that runs again learns the same.
    in_order = examples.repartition(1).sortWithinPartitions(F.xxhash64("id", F.lit(1)), "id", "label", "places")
    weights = in_order.select("label", "places").mapInPandas(_learned, "place int, weight double")
    return {row["place"]: row["weight"] for row in weights.collect()} or {PLACES: -30.0}


def toxicity_scorer(weights: dict[int, float]) -> Callable[[str | Column], Column]:
    """A function of a text column: how likely the text is toxic, 0 to 1. A null counts as empty."""
    kept, weight = np.array(sorted(weights), np.int64), np.array([weights[p] for p in sorted(weights)])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table = np.zeros(PLACES + 1)
        table[kept] = weight
        scores = []
        for start in range(0, len(texts), _SLICE):
            part = texts.iloc[start:start + _SLICE]
            owner, place = features(part)
            telling = table[place] != 0
            once = np.unique(owner[telling] * (PLACES + 1) + place[telling])
            scores.append(_probability(np.bincount(once // (PLACES + 1), table[once % (PLACES + 1)], len(part))))
        return pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return score
