"""Toxic spans by a linear-chain conditional random field.

Documents are labelled, tokens are not.  Words and beginnings of words that
occur in toxic documents far more often than chance allows form a lexicon, and
their occurrences in toxic documents are the labelled tokens.  Beginnings catch
a stem whose every inflected form is rare.  The field has a weight for each
lexicon entry, one for all other words and one for each transition.  Texts are
tagged in segments of fixed length; forward-backward marginals give the
offending spans and, together, the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import LOWER, Words, hash_spans, mix, slices, split_words, text_bytes
from rillet.sources.workspace import stored

#: At most this many labelled documents, chosen by a hash of their id, are used for training.
TRAINING_DOCUMENTS = 20_000
#: Least log-likelihood ratio of an entry of the lexicon, and the size of the lexicon.
LEAST_RATIO, LEXICON = 30.0, 10_000
#: Least share of toxic texts among those with an entry.  Where no such entry explains a toxic text, weaker ones may.
CLEAR_SHARE, LEAST_SHARE = 0.8, 0.5
#: Lengths in bytes of the beginnings, the longest first.
STEMS = np.arange(10, 3, -1)
SEGMENT = 50
STEPS, RATE, PENALTY = 300, 0.5, 1e-4

#: Letters of words: a-z and all bytes beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[128:] = True


@dataclass
class Field:
    """Sorted hashes of the lexicon, its words' weights after that of all others, and the transitions."""

    lexicon: np.ndarray
    weights: np.ndarray
    moves: np.ndarray  #: from normal and toxic to normal and toxic

    def marginals(self, seen: np.ndarray, real: np.ndarray) -> np.ndarray:
        return forward_backward(self.weights[seen], self.moves, real)[0]


def forward_backward(score: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of tokens, the chance that each is toxic, and the expected count of each transition.

    ``score`` is the weight of the toxic tag; ``real`` is false beyond the end of a short row.
    """
    rows, length = score.shape
    emit = np.stack([np.ones_like(score), np.exp(np.where(real, score, 0.0))], 2)
    step = np.exp(moves)
    ahead, back = np.empty((length, rows, 2)), np.ones((length, rows, 2))
    ahead[0] = emit[:, 0]
    ahead[0] /= ahead[0].sum(1, keepdims=True)
    for t in range(1, length):
        ahead[t] = (ahead[t - 1] @ step) * emit[:, t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        after = (back[t + 1] * emit[:, t + 1]) @ step.T
        after /= after.sum(1, keepdims=True)
        back[t] = np.where(real[:, t + 1, None], after, 1.0)
    both = ahead * back
    chance = (both[:, :, 1] / both.sum(2)).T
    pairs = ahead[:-1, :, :, None] * step * (back[1:] * emit[:, 1:].transpose(1, 0, 2))[:, :, None, :]
    pairs = pairs / pairs.sum((2, 3), keepdims=True) * real[:, 1:].T[:, :, None, None]
    return np.where(real, chance, 0.0), pairs.sum(0)


def _entries(data: np.ndarray, words: Words) -> np.ndarray:
    """The codes under which each word may stand in the lexicon, the most specific first; 0 where it is too short."""
    ends = words.starts[:, None] + STEMS
    longer = ends < words.ends[:, None]
    stems = hash_spans(LOWER[data], words.starts[:, None], np.where(longer, ends, words.starts[:, None]))
    return np.concatenate([words.hashes[:, None], np.where(longer, mix(stems + np.uint64(1)), np.uint64(0))], 1)


def _segments(entries: np.ndarray, texts: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into segments: numbers of lexicon entries (0: other word), which places are real, the text and first word of each."""
    number = np.zeros(len(entries), np.int32)
    for codes in entries.T if len(lexicon) else ():
        at = np.minimum(np.searchsorted(lexicon, codes), len(lexicon) - 1)
        number = np.where((number == 0) & (lexicon[at] == codes), at + 1, number).astype(np.int32)
    parts = -(-np.diff(texts) // SEGMENT)
    text = np.repeat(np.arange(len(parts)), parts)
    first = texts[:-1][text] + SEGMENT * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
    place = first[:, None] + np.arange(SEGMENT)
    real = place < texts[1:][text][:, None]
    return np.where(real, number[np.minimum(place, max(len(number) - 1, 0))], 0) if len(text) else place, real, text, first


def _words(part: pa.RecordBatch):
    data, offsets = text_bytes(part["text"])
    return data, offsets, split_words(LOWER[data], offsets, LETTERS)


def _telling(sample: DataFrame, least: float) -> np.ndarray:
    """Sorted codes of the entries that toxic texts hold more often than chance allows, in a share of ``least`` or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, _, words = _words(part)
                entries = _entries(data, words)
                text = np.repeat(np.arange(part.num_rows), np.diff(words.texts))
                text, codes = np.broadcast_to(text[:, None], entries.shape)[entries != 0], entries[entries != 0]
                once = np.unique(mix(codes ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
                toxic = np.asarray(part["label"])[text[once]]
                codes, at = np.unique(codes[once], return_inverse=True)
                bad = np.bincount(at, toxic, minlength=len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(codes)))], names=["word", "bad", "all"])

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    bad, every = totals.get(1, 0), sum(totals.values())
    if not 0 < bad < every:
        return np.zeros(0, np.uint64)
    words = sample.mapInArrow(count, "word bigint, bad bigint, all bigint").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
    share, rate = F.col("bad") / F.col("all"), bad / every
    ratio = 2 * (F.col("bad") * F.log(share / rate) + F.when(share < 1, (F.col("all") - F.col("bad")) * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    found = words.where((F.col("bad") > 0) & (share >= least)).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
    return np.sort(np.array([r["word"] for r in found.orderBy(F.desc("ratio"), "word").limit(LEXICON).collect()], np.int64).view(np.uint64))


def _without(sample: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """The texts that hold no entry of ``lexicon``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, _, words = _words(part)
                text = np.repeat(np.arange(part.num_rows), np.diff(words.texts))
                held = np.bincount(text, np.isin(_entries(data, words), lexicon).any(1), part.num_rows)
                yield part.filter(pa.array(held == 0))

    return stored(sample.mapInArrow(run, sample.schema), "unexplained")


def train(docs: DataFrame, labels: DataFrame) -> Field:
    """Learn from the documents that ``labels`` (``doc_id``, ``label`` 0 or 1) marks.

    Without both classes nothing is toxic.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("label in (0, 1)").orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS).select("doc_id", F.col("label").cast("int").alias("label"))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").distinct(), "labelled")

    labels = {r[0] for r in sample.select("label").distinct().collect()}
    if labels != {0, 1}:
        return Field(np.zeros(0, np.uint64), np.array([-30.0]), np.zeros((2, 2)))
    clear = _telling(sample, CLEAR_SHARE)
    lexicon = np.union1d(clear, _telling(_without(sample, clear), LEAST_SHARE))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, _, words = _words(part)
                seen, real, text, _ = _segments(_entries(data, words), words.texts, lexicon)
                label = np.asarray(part["label"])[text]
                rows = np.concatenate([label[:, None], real.sum(1)[:, None], seen], 1).astype(np.int32) if len(text) else np.zeros((0, SEGMENT + 2), np.int32)
                rows, times = np.unique(rows, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(times)], names=["row", "times"])

    segments = sample.mapInArrow(cut, "row binary, times bigint").groupBy("row").agg(F.sum("times").alias("times")).orderBy("row").collect()
    rows = np.array([np.frombuffer(s["row"], np.int32) for s in segments]).reshape(-1, SEGMENT + 2)
    return _ascend(lexicon, rows[:, 0], rows[:, 1], rows[:, 2:], np.array([float(s["times"]) for s in segments]))


def _ascend(lexicon: np.ndarray, label: np.ndarray, length: np.ndarray, seen: np.ndarray, times: np.ndarray) -> Field:
    """Maximise the penalised likelihood of the labelled tokens, by gradient steps scaled per weight."""
    real = np.arange(SEGMENT) < length[:, None]
    tag = ((seen > 0) & (label[:, None] == 1)).astype(np.int64)
    weights, moves = np.full(len(lexicon) + 1, -3.0), np.zeros((2, 2))
    each = np.repeat(times, SEGMENT)
    want = np.bincount(seen.ravel(), (tag * real).ravel() * each, len(weights))
    known = np.zeros((2, 2))
    np.add.at(known, (tag[:, :-1], tag[:, 1:]), real[:, 1:] * times[:, None])
    mass, squares = np.bincount(seen.ravel(), real.ravel() * each, len(weights)), [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(STEPS):
        chance, pairs = forward_backward(weights[seen], moves, real)
        up = (want - np.bincount(seen.ravel(), chance.ravel() * each, len(weights))) / np.maximum(mass, 1) - PENALTY * weights
        turn = (known - np.einsum("r,rij->ij", times, pairs)) / np.maximum(known.sum(), 1) - PENALTY * moves
        for value, slope, square in ((weights, up, squares[0]), (moves, turn, squares[1])):
            square += slope**2
            value += RATE * slope / np.sqrt(square + 1e-12)
    return Field(lexicon, weights, moves)


def tag(docs: DataFrame, field: Field, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` of every text.

    The score is the chance that at least one lexicon word is toxic, taking
    words as independent given their marginals; it is 0 without such words and
    for null and empty texts.  ``spans`` holds the words with a marginal of
    ``least`` or more, in code points.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets, words = _words(part)
                seen, real, text, first = _segments(_entries(data, words), words.texts, field.lexicon)
                calm, spans = np.zeros(part.num_rows), [[] for _ in range(part.num_rows)]
                busy = np.flatnonzero(seen.any(1)) if len(text) else np.zeros(0, np.int64)
                if len(busy):
                    chance = np.where(seen[busy] > 0, field.marginals(seen[busy], real[busy]), 0.0)
                    np.add.at(calm, text[busy], np.log1p(-np.minimum(chance, 1 - 1e-12)).sum(1))
                    for row, place in zip(*np.nonzero(chance >= least)):
                        word, doc = first[busy[row]] + place, text[busy[row]]
                        start = len(data[offsets[doc] : words.starts[word]].tobytes().decode())
                        size = len(data[words.starts[word] : words.ends[word]].tobytes().decode())
                        spans[doc].append({"start": start, "end": start + size})
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(-np.expm1(calm) + 0.0), pa.array(spans, kind)], names=["doc_id", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, spans array<struct<start:int,end:int>>")
