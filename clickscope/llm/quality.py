"""Document quality by pairwise ranking.

Each document gets a worth so that, of a good and a bad one, the good one is worth more.  The loss
is the mean of ``exp(worth of the bad one - worth of the good one)`` over all pairs.  It is a product
of one sum over the good documents and one over the bad ones, so a pass over the documents covers
every pair.  The share of bad documents then sets the quantile of the worths at which a document
counts as good.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import keyed_text, saved, text_features, thinned

#: A document that scores at least this counts as good.
GOOD = 0.7
#: Labelled documents whose features one task adds up in each pass of the fit.
ROWS_PER_TASK = 100_000

_KINDS = np.zeros((256, 6))
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-()", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n", bytes(range(128, 256)))):
    _KINDS[list(_bytes), _kind] = 1


def features(text: bytes) -> list[float]:
    """Shape of a text: shares of kinds of characters and words, repetition and length; none depends on the vocabulary."""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    lines = [x for x in text.split(b"\n") if x.strip()]
    kinds = (np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / size).tolist()
    seen = Counter(words)
    again = sum(map(eq, words, words[1:])) / n
    top = max(seen.values(), default=0) / n
    distinct = len(seen) / n
    one_line = 1 - len(set(lines)) / max(1, len(lines))
    shares = [*kinds[:4], again, top, one_line]
    return [*shares, *(np.log(np.array(shares) + 0.003)).tolist(), kinds[4], distinct, np.log(distinct + 0.01) * np.log(n + 1), np.log(n), (size - n) / n / 10, float(not words)]


@dataclass
class QualityModel:
    """Feature weights of the worth, and the worth that scores ``GOOD``."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -8, 8)

    def worth(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Worth as a number from 0 to 1, with the threshold at ``GOOD``."""
        above = np.clip(self.worth(rows) - self.threshold, -500, 500)
        return 1 / (1 + np.exp(-above) * (1 - GOOD) / GOOD)


#: Adds up what a function returns for blocks of rows: their features, and whether each is good.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _kth_worth(model: QualityModel, total: Total, place: float, weights: tuple[float, float]) -> float:
    """The worth at which the summed weight of (bad, good) rows, from the lowest worth on, reaches ``place``."""
    low, width = -8 * np.abs(model.weights).sum() - 1e-9, 16 * np.abs(model.weights).sum() + 2e-9
    for _ in range(4):  # each pass looks into one of 4096 bins of the last one

        def count(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
            cell = np.clip(np.floor((model.worth(rows) - low) / width * 4096), -1, 4096).astype(int) + 1
            return np.bincount(cell, np.where(good, weights[1], weights[0]), 4098)

        upto = np.cumsum(total(count))[:-1]
        low, width = low + width * (min(max(1, int(np.searchsorted(upto, place))), 4096) - 1) / 4096, width / 4096
    return low + width / 2


def _fit(total: Total, size: int, ridge: float, good_share: float | None) -> QualityModel:
    """Fit worths to all pairs of a good and a bad row by Newton's method; ``total`` reaches the rows."""
    sums = total(lambda rows, good: np.concatenate([[len(rows), good.sum()], rows.sum(axis=0), (rows**2).sum(axis=0)]))
    n, n_good = sums[:2]
    if n_good in (0, n):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    mean = sums[2 : size + 2] / n
    model = QualityModel(mean, np.sqrt(np.maximum(sums[size + 2 :] / n - mean**2, 0)) + 1e-6, np.zeros(size), 0.0)

    def moments(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        scaled, found = model.scaled(rows), []
        for rows_of_label, sign in ((scaled[good], -1), (scaled[~good], 1)):
            share = np.exp(np.clip(sign * (rows_of_label @ model.weights), -600, 600))
            found += [[share.sum()], share @ rows_of_label, ((rows_of_label * share[:, None]).T @ rows_of_label).ravel()]
        return np.concatenate(found)

    for _ in range(50):
        slope, curve = ridge * model.weights, ridge * np.eye(size)
        for part, sign in zip(np.split(total(moments), 2), (-1, 1)):
            centre = part[1 : size + 1] / part[0]
            slope, curve = slope + sign * centre, curve + part[size + 1 :].reshape(size, size) / part[0] - np.outer(centre, centre)
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights - step * min(1, 1 / max(1e-300, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    share = n_good / n if good_share is None else good_share
    weights = ((1 - share) * n / (n - n_good), share * n / n_good)
    model.threshold = float(np.mean([_kth_worth(model, total, (1 - share) * n + x, weights) for x in (-0.5, 0.5)]))
    return model


def fit_ranking(rows: np.ndarray, good: np.ndarray, ridge: float = 0.01, good_share: float | None = None) -> QualityModel:
    """Fit worths to all pairs of one good and one bad row.

    ``good_share`` is the share of good documents where ``rows`` were sampled; without it, that of ``rows``.
    Without both kinds there is nothing to rank: every text then scores ``GOOD``.
    """
    return _fit(lambda block: block(rows, good), rows.shape[1], ridge, good_share)


def _total(shapes: DataFrame, size: int) -> Total:
    """Sums over the rows ``(features, label)`` of a table; only one list of sums for each partition reaches the driver."""

    def total(block: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        nothing = block(np.zeros((0, size)), np.zeros(0, bool))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = nothing
            for batch in batches:
                rows = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                found = found + block(rows, batch.column("label").to_numpy(zero_copy_only=False) == 1)
            yield pa.RecordBatch.from_arrays([pa.array([found.astype(np.float64).tobytes()], pa.binary())], names=["sums"])

        parts = shapes.select("features", "label").mapInArrow(run, "sums binary").collect()
        return sum((np.frombuffer(part.sums) for part in parts), nothing)

    return total


def fit_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", documents: int | None = None) -> QualityModel:
    """Learn from all documents that ``labels`` marks 1 (good) or 0 (bad).

    For a quick trial, ``documents`` restricts each label to about so many; the threshold follows the
    share of good ones among all labelled ids even then.  Ids with contradicting labels are left out,
    and repeated ids count once.
    """
    marks = labels.select(labels[doc_id].alias("doc_id"), labels[label].cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    marks = marks.groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most")).where("label = most").drop("most")
    share = None
    if documents is not None:
        share = marks.agg(F.avg("label")).first()[0]
        marks = thinned(marks, "label", "doc_id", documents)
    column = T.StructField("features", T.ArrayType(T.DoubleType()))
    shapes = text_features(keyed_text(docs, doc_id, text), [column], lambda texts: [[features(x) for x in texts]])
    shapes = saved(shapes.join(marks, "doc_id").groupBy("doc_id").agg(F.min("features").alias("features"), F.min("label").alias("label")))
    # The fit passes over these short rows dozens of times, so a task should have many of them.
    shapes = shapes.coalesce(1 + shapes.count() // ROWS_PER_TASK)
    size = len(features(b""))
    return _fit(_total(shapes, size), size, 0.01, share)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if good) of every row, from its whole text alone; null counts as empty."""

    def score(texts: list[bytes]) -> list:
        scores = model.score(np.array([features(x) for x in texts]).reshape(-1, len(model.weights)))
        return [scores, (scores >= GOOD).astype(np.int32)]

    return text_features(keyed_text(docs, doc_id, text), [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], score)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text counts as good."""

    @F.udf("boolean", useArrow=True)
    def good(value: str | None) -> bool:
        return bool(model.score(np.array([features((value or "").encode())]))[0] >= GOOD)

    return docs.where(good(docs[text].cast("string")))
