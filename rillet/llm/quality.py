"""A quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a few log-ratios: how much of it is capitals, digits,
punctuation or other symbols, how long its words are and how often they
repeat.  Each class is a Gaussian over them whose covariance is shrunk towards
the pooled one.  A score is the logistic of the difference of the two log
densities, from Mahalanobis distances with Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import LOWER, slices, split_words, text_bytes
from rillet.sources.workspace import stored

#: Weight of the pooled covariance, in documents: a class of this many is shrunk by half.
SHRINK = 50.0
RIDGE = 1e-3


def _members(*chars: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


CLASSES = [
    _members(*range(65, 91)),
    _members(*range(48, 58)),
    _members(10, 13),
    _members(*b".,;:?'\""),
    _members(*b"!#$%&()*+-/<=>@[\\]^_`{|}~"),
]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null counts as empty."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    words = split_words(LOWER[data], offsets)
    count = np.diff(words.texts)

    def within(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])

    text = np.repeat(np.arange(len(size)), count)
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words.hashes, text))
    seen = np.zeros(len(text), bool)
    seen[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    chars = [np.log((within(c[data], offsets) + 0.5) / (size + 10.0)) for c in CLASSES]
    repeats = [np.log((within(flags, words.texts) + 0.5) / (count + 5.0)) for flags in (again, seen)]
    lengths = [np.log(size + 10.0), np.log((size + 5.0) / (count + 1.0))]
    return np.stack([*chars, *repeats, *lengths], 1)


WIDTH = len(CLASSES) + 4


def features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics ``x`` of every text, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(list(statistics(part["text"])), pa.list_(pa.float64()))], names=["doc_id", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, x array<double>"), "statistics")


@dataclass
class Discriminant:
    """For label 0 and 1: log prior less half the log determinant, mean, and inverse Cholesky factor."""

    parts: list[tuple[float, np.ndarray, np.ndarray]]
    share: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        if len(self.parts) < 2:
            return np.full(len(x), self.share)
        low, high = (base - 0.5 * (((x - mean) @ factor.T) ** 2).sum(1) for base, mean, factor in self.parts)
        return 1.0 / (1.0 + np.exp(np.clip(low - high, -700, 700)))


def fit(rows: DataFrame) -> Discriminant:
    """Fit from ``x`` and ``label`` (0 or 1; others are ignored) of all rows.

    Only sums of ``x`` and of its products leave the tasks.  With one class the
    score is 0 or 1, and with no rows it is 0.5.
    """

    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + WIDTH + WIDTH * WIDTH))
        for part in parts:
            for label in (0, 1):
                x = np.array(part["x"][part["label"] == label].tolist()).reshape(-1, WIDTH)
                total[label] += np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])
        at = np.arange(total.shape[1])
        for label in (0, 1):
            yield pd.DataFrame({"label": label, "at": at, "value": total[label]})

    gathered = rows.select("x", "label").mapInPandas(sums, "label int, at int, value double").groupBy("label", "at").agg(F.sum("value").alias("value"))
    total = np.zeros((2, 1 + WIDTH + WIDTH * WIDTH))
    for row in gathered.collect():
        total[row["label"], row["at"]] = row["value"]
    count = total[:, 0]
    if not count.all():
        return Discriminant([], float(count[1] / count.sum()) if count.any() else 0.5)
    means = total[:, 1 : 1 + WIDTH] / count[:, None]
    spread = [total[k, 1 + WIDTH :].reshape(WIDTH, WIDTH) / count[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled = (spread[0] * count[0] + spread[1] * count[1]) / count.sum()
    parts = []
    for k in (0, 1):
        weight = SHRINK / (SHRINK + count[k])
        factor = np.linalg.cholesky((1 - weight) * spread[k] + weight * pooled + RIDGE * np.eye(WIDTH))
        parts.append((float(np.log(count[k] / count.sum()) - np.log(np.diag(factor)).sum()), means[k], np.linalg.inv(factor)))
    return Discriminant(parts, 0.5)


def score(rows: DataFrame, model: Discriminant) -> DataFrame:
    """Replace ``x`` by ``score``, the probability of label 1."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["score"] = model.score(np.array(part.pop("x").tolist()).reshape(-1, WIDTH))
            yield part

    kept = [f for f in rows.schema if f.name != "x"]
    return rows.select(*[f.name for f in kept], "x").mapInPandas(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"]))


def keep_good(docs: DataFrame, model: Discriminant, least: float) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(model.score(statistics(part["text"])) >= least))

    return docs.mapInArrow(run, docs.schema)
