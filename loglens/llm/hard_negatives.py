"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

Scores are inner products of whole numbers, so they are exact and ties are real.
To leave most of them out, each vector's angles to a few reference directions are
stored beside it. The angle between two vectors lies between the difference and
the sum of their angles to any reference; with the norms this bounds their score.
Rows are stored in windows of near vectors, and a window is scored for an anchor
only if its bounds overlap the range of scores that the anchor still asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import checkpoint_root, scratch_path

#: Reference directions, rows scored at once, and anchors scored at once.
REFERENCES, WINDOW, TOGETHER = 8, 512, 1024
#: Numbers broadcast at a time: each scan of the rows serves as many anchors as fit.
MOST_BROADCAST = 1_000_000
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Up to here sums of products are exact as floating-point numbers.
_EXACT = 2.0 ** 52


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for a null vector or one with a null, NaN or infinity."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one is filled up with zeros."""
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        table[row, :len(vector)] = vector
    return table


def _angles(table: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norm of each row and its angle to each reference, which has norm 1. A row of zeros has right angles."""
    norms = np.linalg.norm(table.astype(float), axis=1)
    cosines = table @ references.T / np.maximum(norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(norms: np.ndarray, angles: np.ndarray, least_norm: float, most_norm: float, nearest: np.ndarray,
                 farthest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any row of a window.

    The window is given by the ranges of its norms and of its angles to each
    reference. The bounds are widened by more than any rounding error.
    """
    apart = np.maximum(nearest - angles, angles - farthest).max(axis=1).clip(0, np.pi)
    together = np.minimum(angles + farthest, 2 * np.pi - angles - nearest).min(axis=1).clip(0, np.pi)
    least, most = np.cos(together) - 1e-6, np.cos(apart) + 1e-6
    low = norms * np.where(least < 0, most_norm, least_norm) * least - 1
    high = norms * np.where(most > 0, most_norm, least_norm) * most + 1
    return low, high


class FirstRows:
    """For each question the ``k`` best rows so far: highest score first, then smallest id."""

    def __init__(self, questions: int, k: int):
        self.k = k
        self.scores = np.full((questions, k), _LOWEST)
        self.ids = np.full((questions, k), _HIGHEST)

    def add(self, questions: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(questions)
        question = np.concatenate([np.repeat(touched, self.k), questions])
        score = np.concatenate([self.scores[touched].ravel(), scores])
        row = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((row, ~score, question))
        starts = np.searchsorted(question[order], touched)
        first = order[starts[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = score[first], row[first]


def _products(anchors: np.ndarray, rows: np.ndarray, largest: float) -> np.ndarray:
    if largest < _EXACT:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def first_in_range(stored: DataFrame, anchors: pd.DataFrame, references: np.ndarray, width: int, same_label: bool,
                   k: int) -> DataFrame:
    """(anchor_id, question, row_id, score): for each range of scores that an anchor asks for, its first ``k`` rows.

    ``anchors`` has id, label, vector and the lists ``low`` and ``high``, a range for
    each question. Rows are of the anchor's label or, if not ``same_label``, of any
    other. Each task returns its own first rows, and the best of them are kept.
    """
    table = _matrix(anchors["vector"], width)
    own = {"ids": anchors["id"].to_numpy(np.int64), "labels": anchors["label"].to_numpy(np.int64), "table": table,
           "low": np.stack(anchors["low"]).astype(np.int64), "high": np.stack(anchors["high"]).astype(np.int64)}
    sent = stored.sparkSession.sparkContext.broadcast(own)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, table, low, high = (sent.value[name] for name in ("ids", "labels", "table", "low", "high"))
        norms, angles = _angles(table, references)
        asked = low.shape[1]
        best = FirstRows(len(ids) * asked, k)
        for batch in batches:
            for start in range(0, len(batch), WINDOW):
                window = batch.iloc[start:start + WINDOW]
                rows = _matrix(window["vector"], width)
                row_ids, row_labels = window["id"].to_numpy(), window["label"].to_numpy()
                row_norms, row_angles = window["norm"].to_numpy(), np.stack(window["angles"])
                least, most = score_bounds(norms, angles, row_norms.min(), row_norms.max(), row_angles.min(axis=0),
                                           row_angles.max(axis=0))
                # What an anchor has found already raises what it still asks for.
                floor = np.maximum(low, best.scores[:, -1].reshape(low.shape))
                wanted = np.flatnonzero(((most[:, None] >= floor) & (least[:, None] <= high) & (low <= high)).any(axis=1))
                for few in (wanted[i:i + TOGETHER] for i in range(0, len(wanted), TOGETHER)):
                    scores = _products(table[few], rows, norms[few].max() * row_norms.max())
                    fits = (labels[few, None] == row_labels) == same_label
                    if same_label:
                        fits &= ids[few, None] != row_ids
                    for question in range(asked):
                        last = few * asked + question
                        hit = fits & (scores >= low[few, question, None]) & (scores <= high[few, question, None])
                        hit &= (scores > best.scores[last, -1:]) | (
                            (scores == best.scores[last, -1:]) & (row_ids < best.ids[last, -1:]))
                        anchor, row = np.nonzero(hit)
                        if len(anchor):
                            best.add(last[anchor], scores[anchor, row], row_ids[row])
        found = best.ids.ravel() != _HIGHEST
        question = np.repeat(np.arange(len(ids) * asked), k)[found]
        yield pd.DataFrame({"anchor_id": ids[question // asked], "question": question % asked,
                            "row_id": best.ids.ravel()[found], "score": best.scores.ravel()[found]})

    found = stored.mapInPandas(scan, "anchor_id long, question int, row_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "question").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("place", place).filter(F.col("place") <= k)


def _reference_directions(rows: DataFrame, width: int) -> np.ndarray:
    """Directions of a few rows chosen by hash, and the first axis, so that there is one in any case."""
    some = rows.filter(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vector"), "id").limit(REFERENCES).toPandas()
    table = np.vstack([np.eye(1, width), _matrix(some["vector"], width)])
    return table / np.linalg.norm(table, axis=1)[:, None]


def _stored(rows: DataFrame, references: np.ndarray, width: int) -> DataFrame:
    """The rows with norm and angles, written in the order of their nearest reference and their angle to it."""
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            norms, angles = _angles(_matrix(batch["vector"], width), references)
            yield batch.assign(norm=norms, angles=list(angles), near=angles.argmin(axis=1), angle=angles.min(axis=1))

    schema = "id long, label long, vector array<long>, norm double, angles array<double>, near int, angle double"
    path = scratch_path(rows.sparkSession, "hard_negatives", fresh=True)
    # The id splits a vector that very many rows share.
    in_order = rows.mapInPandas(measured, schema).repartitionByRange("near", "angle", "id")
    in_order.sortWithinPartitions("near", "angle", "id").drop("near", "angle").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each of them, its hard negatives are the ``negatives`` rows of
    other labels with the highest scores between ``least`` and ``most`` percent of the
    positive's. Ties go to the smaller id. Rows without an id or label, and vectors
    that are null or hold a null, NaN or infinity, take no part. Of rows with the
    same id, the one with the smallest label and vector counts. Shorter vectors
    are filled up with zeros. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    numbered = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                              whole_numbers(vector).alias("vector"), is_anchor.alias("anchor"))
    rows = (numbered.filter("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
            .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    rows = rows.checkpoint()
    anchors = rows.filter("anchor")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    references = _reference_directions(rows, width)
    stored = _stored(rows.drop("anchor"), references, width)

    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long")
    shares = -(-anchors.count() * width // MOST_BROADCAST)
    for share in range(shares):
        some = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(shares)) == share).toPandas()
        if some.empty:
            continue
        some["low"], some["high"] = [[_LOWEST]] * len(some), [[_HIGHEST]] * len(some)
        found = first_in_range(stored, some, references, width, True, positives).toPandas()
        # One range for each positive; the ranges of positives that an anchor lacks are empty.
        low, high = np.ones((len(some), positives), np.int64), np.zeros((len(some), positives), np.int64)
        at = pd.Index(some["id"]).get_indexer(found["anchor_id"]), found["place"].to_numpy() - 1
        low[at], high[at] = -(-least * found["score"].to_numpy() // 100), most * found["score"].to_numpy() // 100
        some["low"], some["high"] = list(low), list(high)
        close = first_in_range(stored, some, references, width, False, negatives)
        of = spark.createDataFrame([(int(r.anchor_id), int(r.place) - 1, int(r.row_id), int(r.score)) for r in found.itertuples()],
                                   "anchor_id long, question int, positive_id long, positive_score long")
        path = scratch_path(spark, "hard_negatives", fresh=True)
        close.join(of, ["anchor_id", "question"]).select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("row_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")).write.parquet(path)
        result = result.unionAll(spark.read.parquet(path))
    return result
