"""Ranked lexical search by the Best Position Algorithm.

Tasks search the documents of their own partitions.  For each term of the
queries a task keeps an impact list: the documents that hold the term, those
with the greatest contribution to a score first.  A query reads its lists from
the top.  Each document met is looked up directly in all lists, which marks its
positions as seen.  No unseen document can score more than the contributions at
the last positions up to which everything is seen; once that is strictly below
the k-th best score, the search ends.  The best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.words import LOWER, Words, slices, split_words, text_bytes
from rillet.sources.workspace import stored

#: True for bytes of a term: digits, letters and all beyond ASCII.
TERM = np.zeros(256, bool)
TERM[48:58] = TERM[65:91] = TERM[97:123] = TERM[128:] = True

#: Queries are answered in blocks of about this many different terms each, which go to every task.
BLOCK_TERMS = 1_000_000
#: Postings that a task gathers before it searches them.
POSTINGS = 2_000_000
#: Positions read from each list at first; then twice as many, and so on.
FIRST_DEPTH = 32
#: Look-ups made at once.
LOOKUPS = 2_000_000


def _terms(part: pa.RecordBatch) -> Words:
    data, offsets = text_bytes(part["text"])
    return split_words(LOWER[data], offsets, TERM)


def query_terms(queries: DataFrame) -> DataFrame:
    """The different terms of each query and how often it holds them: ``item_id``, ``terms``, ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = _terms(part)
                found = [np.unique(words.hashes[a:b], return_counts=True) for a, b in zip(words.texts[:-1], words.texts[1:])]
                columns = [pa.array([f[i].astype(np.int64) for f in found], pa.list_(pa.int64())) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part["item_id"], *columns], names=["item_id", "terms", "times"])

    kind = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", "text").distinct().mapInArrow(run, f"item_id {kind}, terms array<bigint>, times array<bigint>").where("size(terms) > 0")


@dataclass
class Statistics:
    """Documents with a term, all their terms, and for each query term (sorted) its weight."""

    documents: int
    length: int
    terms: np.ndarray
    weights: np.ndarray


def statistics(docs: DataFrame, terms: np.ndarray) -> Statistics:
    """Count over all documents; one row for each query term reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch):
                words = _terms(part)
                _, term, _ = _counted(words, terms)
                holding += np.bincount(term, minlength=len(terms))
                documents, length = documents + int(np.count_nonzero(np.diff(words.texts))), length + len(words.hashes)
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, [-1, -2])), pa.array(np.append(holding[at], [documents, length]))], names=["term", "n"])

    sums = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = dict(zip(sums["term"].tolist(), sums["n"].tolist()))
    n = found.get(-1, 0)
    holding = np.zeros(len(terms))
    holding[[t for t in found if t >= 0]] = [c for t, c in found.items() if t >= 0]
    return Statistics(n, found.get(-2, 0), terms, np.floor(1000 * np.log((2 * n + 2) / (2 * holding + 1))).astype(np.int64))


def _counted(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and term number of each query term that occurs, and its occurrences there."""
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == words.hashes)
    document = np.searchsorted(words.texts, hit, "right") - 1
    pairs, times = np.unique(document * len(terms) + at[hit], return_counts=True)
    return pairs // len(terms), pairs % len(terms), times


class ImpactLists:
    """The postings of many documents, to be read by impact and looked up by document."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.ids, self.width = ids, max(len(ids), 1)
        keys = term * self.width + document
        order = np.argsort(keys)
        self.keys, self.impact, term = keys[order], impact[order], term[order]
        self.ranked = np.lexsort((-self.impact, term))  #: places in ``keys``, list by list, greatest impact first
        self.rank = np.empty_like(self.ranked)
        self.rank[self.ranked] = np.arange(len(self.ranked))
        self.seen = np.zeros(len(keys), bool)

    def search(self, terms: np.ndarray, times: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Add to ``best`` (scores and ids, best first) what these documents hold for one query."""
        start, end = np.searchsorted(self.keys, terms * self.width), np.searchsorted(self.keys, (terms + 1) * self.width)
        filled = end > start
        terms, times, start, end = terms[filled], times[filled], start[filled], end[filled]
        reached, depth, to, met, marked = start.copy(), 0, FIRST_DEPTH, np.zeros(0, np.int64), []
        while len(terms):
            read = [self.ranked[a + depth : min(a + to, b)] for a, b in zip(start, end)]
            fresh = np.setdiff1d(self.keys[np.concatenate(read)] % self.width, met)
            for some in np.array_split(fresh, len(fresh) * len(terms) // LOOKUPS + 1):
                wanted = terms[:, None] * self.width + some
                at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                there = self.keys[at] == wanted
                marked.append(self.rank[at[there]])
                self.seen[marked[-1]] = True
                best = _merged(best, ((np.where(there, self.impact[at], 0) * times[:, None]).sum(0), self.ids[some]), k)
            limit = 0
            for i, b in enumerate(end):
                ahead = self.seen[reached[i] : b]
                reached[i] += len(ahead) if ahead.all() else int(ahead.argmin())
                limit += int(times[i] * self.impact[self.ranked[reached[i] - 1]]) if reached[i] < b else 0
            if limit == 0 or len(best[0]) == k and limit < best[0][-1]:
                break
            met, depth, to = np.union1d(met, fresh), to, 2 * to
        for places in marked:
            self.seen[places] = False
        return best


def _merged(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    score, own = np.concatenate([one[0], two[0]]), np.concatenate([one[1], two[1]])
    if len(score) > k:
        keep = score >= np.partition(score, -k)[-k]
        score, own = score[keep], own[keep]
    order = np.lexsort((own, -score))[:k]
    return score[order], own[order]


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``.  A term weighs more the fewer
    documents hold it, and its repeats count less the more there are and the
    longer the document is.  Equal scores go to the smaller id; a score of 0 is
    no match.  Null and empty texts match nothing.  Repeated queries count
    once, repeated documents one by one; documents without an id count in the
    statistics but can't be returned.
    """
    asked = stored(query_terms(queries), "query-terms")
    total = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).head()[0]
    blocks = -(-total // BLOCK_TERMS)
    block = F.pmod(F.xxhash64("item_id", "terms"), F.lit(max(blocks, 1)))
    kind = queries.schema["item_id"].dataType.simpleString()
    every = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for i in range(blocks):
        if items := asked.where(block == i).orderBy("item_id", "terms").collect():
            names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], f"item bigint, item_id {kind}")
            every = every.unionByName(_search_block(docs, items, k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return every


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The results for some queries, by their place in ``items``: ``item``, ``rank``, ``doc_id`` and ``score``."""
    asked = [np.array(r["terms"], np.int64).view(np.uint64) for r in items]
    terms = np.unique(np.concatenate(asked))
    known = docs.sparkSession.sparkContext.broadcast((statistics(docs, terms), [np.searchsorted(terms, a) for a in asked], [np.array(r["times"], np.int64) for r in items]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats, numbers, times = known.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in numbers]
        ids, postings, held, count = [], [], 0, 0

        def finish() -> None:
            lists = ImpactLists(np.concatenate(ids), *(np.concatenate(x) for x in zip(*postings)))
            for i, (own, often) in enumerate(zip(numbers, times)):
                best[i] = lists.search(own, often, best[i], k)

        for batch in batches:
            for part in slices(batch):
                words = _terms(part)
                document, term, tf = _counted(words, stats.terms)
                length = 75 + 25 * np.diff(words.texts) * stats.documents // max(stats.length, 1)
                impact = stats.weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[document]))
                ids.append(part["doc_id"].to_numpy(zero_copy_only=False))
                postings.append((document + count, term, impact))
                held, count = held + len(term), count + part.num_rows
                if held >= POSTINGS:
                    finish()
                    ids, postings, held, count = [], [], 0, 0
        if held:
            finish()
        item = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        score, own = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, own, score)], names=["item", "doc_id", "score"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return rows.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
