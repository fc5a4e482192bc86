"""Grouping of spelling variants by k-d trees over letter counts.

One inserted or deleted letter changes the letter counts of a word by one, one
replaced letter by two at most.  So the words one edit away from a word lie
within a small L1 distance among those of its own length and of the next.  K-d
trees find them, and the order of the letters is then checked.

Words of one length are dealt to cells by the top of such a tree, which is
built from a sample.  A word is looked up in every cell that may hold a near
one, so no search is lost to the cut, and no task needs all words of a length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources.workspace import stored

#: Letters a to z have a count each; all other characters share the rest.
LETTERS = 32
#: Counts are held in unary, up to this number: bit (letter, i) says that the letter occurs more than i times.  So the
#: bits in which two words differ are the L1 distance of their counts, or less if a letter occurs more often.
LEVELS = 4
#: Most words of a leaf, unless their counts are equal, and pairs compared at once.
LEAF, PAIRS = 32, 2_000_000
#: About this many words make a cell, and this many look-ups are made by one task.
CELL_WORDS, TASK_LOOKUPS = 50_000, 50_000
#: Words from which the top of the trees is built; it decides how even the cells are, not what is found.
SAMPLE_WORDS = 200_000


def code_points(words: pd.Series, length: int) -> np.ndarray:
    """One row of ``length`` code points for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of code points, as two 64-bit integers in unary."""
    at = np.where((letters >= 97) & (letters < 123), letters - 97, 26 + letters % (LETTERS - 26)).astype(np.int64)
    at += np.arange(len(letters))[:, None] * LETTERS
    counts = np.bincount(at.ravel(), minlength=len(letters) * LETTERS).reshape(-1, LETTERS, 1)
    return np.packbits((counts > np.arange(LEVELS)).reshape(len(letters), -1), 1, "little").view(np.uint64)


def _bits(codes: np.ndarray) -> np.ndarray:
    """The number of bits set in each row."""
    return np.bitwise_count(codes).sum(-1, dtype=np.uint8)


class Node:
    """A box around some points, cut at a count of one letter until few or equal points are left."""

    def __init__(self, points: np.ndarray, members: np.ndarray, size: int):
        own = points[members]
        self.low, self.high = np.bitwise_and.reduce(own), np.bitwise_or.reduce(own)
        self.members, self.parts, self.leaf = members, [], -1
        if len(members) > size and (self.low != self.high).any():
            bits = np.unpackbits(own.view(np.uint8), axis=1, bitorder="little")
            at = int(np.argmin(np.abs(bits.mean(0) - 0.5)))
            self.bit = np.packbits(np.arange(bits.shape[1]) == at, bitorder="little").view(np.uint64)
            self.parts = [Node(points, members[bits[:, at] == side], size) for side in (0, 1)]

    def leaves(self) -> Iterator[Node]:
        if self.parts:
            for part in self.parts:
                yield from part.leaves()
        else:
            yield self

    def meet(self, asked: np.ndarray, rows: np.ndarray, far: int) -> Iterator[tuple[Node, np.ndarray]]:
        """Each leaf with the rows of ``asked`` whose L1 distance from its box may be ``far`` or less."""
        own = asked[rows]
        rows = rows[_bits(self.low & ~own | own & ~self.high) <= far]
        if len(rows) and self.parts:
            for part in self.parts:
                yield from part.meet(asked, rows, far)
        elif len(rows):
            yield self, rows

    def open_up(self, low: np.ndarray, high: np.ndarray) -> None:
        """Widen the boxes so that together they hold every possible point."""
        self.low, self.high = low, high
        if self.parts:
            self.parts[0].open_up(low, high & ~self.bit)
            self.parts[1].open_up(low | self.bit, high)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the rows of ``b``, as long as those of ``a`` or one longer, are exactly one edit away."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(1) == 1
    ahead = np.cumprod(a == b[:, :size], 1).sum(1)
    back = np.cumprod((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return ahead + back >= size


def near_pairs(own: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``own`` and of ``asked``, as long or one shorter, that are one edit apart."""
    points, wanted = letter_counts(own), letter_counts(asked)
    far, found = 2 - own.shape[1] + asked.shape[1], [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for leaf, every in Node(points, np.arange(len(own)), LEAF).meet(wanted, np.arange(len(asked)), far) if len(own) else ():
        for rows in np.array_split(every, len(leaf.members) * len(every) // PAIRS + 1):
            at, to = np.nonzero(_bits(points[leaf.members][:, None] ^ wanted[rows]) <= far)
            one, two = leaf.members[at], rows[to]
            good = one_edit(asked[two], own[one])
            found.append((one[good], two[good]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def cells(words: DataFrame) -> dict[int, Node]:
    """For each length, the top of its k-d tree; its leaves are numbered cells."""
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    total = max(sum(sizes.values()), 1)
    share = min(1.0, SAMPLE_WORDS / total)
    few = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    large = [length for length, n in sizes.items() if n > CELL_WORDS]
    sample = words.where(F.col("length").isin(large) & few).select("length", "word").toPandas() if large else pd.DataFrame({"length": [], "word": []})
    tops, number = {}, 0
    for length in sizes:
        some = sample["word"][sample["length"] == length]
        points = letter_counts(code_points(some, length)) if len(some) else np.zeros((1, 2), np.uint64)
        tops[length] = Node(points, np.arange(len(points)), max(1, int(CELL_WORDS * share)))
        tops[length].open_up(np.zeros(2, np.uint64), ~np.zeros(2, np.uint64))
        for leaf in tops[length].leaves():
            leaf.leaf, number, leaf.members = number, number + 1, None
    return tops


def near_words(words: DataFrame) -> DataFrame:
    """For each word (``word``, ``n``) with others one edit away: their number and the most frequent.

    Columns: ``word``, ``n_near``, ``form`` and ``form_n``; ties go to the word
    that is first in code-point order.
    """
    words = words.withColumn("length", F.length("word"))
    tops = words.sparkSession.sparkContext.broadcast(cells(words))

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for length, own in part.groupby("length"):
                points = letter_counts(code_points(own["word"], length))
                for longer in (0, 1):
                    for leaf, rows in tops.value[length + longer].meet(points, np.arange(len(points)), 2 - longer) if length + longer in tops.value else ():
                        yield own.iloc[rows].assign(cell=leaf.leaf, asks=True)
                for leaf, rows in tops.value[length].meet(points, np.arange(len(points)), 0):
                    yield own.iloc[rows].assign(cell=leaf.leaf, asks=False)

    dealt = stored(words.select("word", "n", "length").mapInPandas(deal, "word string, n bigint, length int, cell int, asks boolean"), "spelling-cells")
    # One row a cell, so at most one for every few thousand words.
    shares = dealt.where("asks").groupBy("cell").agg(F.ceil(F.count("*") / TASK_LOOKUPS).cast("int").alias("shares"))
    dealt = dealt.join(F.broadcast(shares), "cell")
    every, one = F.sequence(F.lit(0), F.col("shares") - 1), F.array(F.pmod(F.xxhash64("word"), "shares").cast("int"))
    dealt = dealt.withColumn("share", F.explode(F.when(F.col("asks"), one).otherwise(every)))

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        own, asks = tile[~tile["asks"]], tile[tile["asks"]]
        found = []
        for length, asked in asks.groupby("length") if len(own) else ():
            size = int(own["length"].iloc[0])
            a, b = near_pairs(code_points(own["word"], size), code_points(asked["word"], length))
            one, two = own.iloc[a].reset_index(drop=True), asked.iloc[b].reset_index(drop=True)
            found.append(pd.DataFrame({"word": two["word"], "near": one["word"], "near_n": one["n"]}))
            if length < size:
                found.append(pd.DataFrame({"word": one["word"], "near": two["word"], "near_n": two["n"]}))
        if not found:
            return pd.DataFrame({"word": [], "near": [], "near_n": [], "n_near": []})
        pairs = pd.concat(found)
        pairs["n_near"] = pairs.groupby("word")["near"].transform("size")
        return pairs.sort_values(["near_n", "near"], ascending=[False, True]).drop_duplicates("word")

    tiles = dealt.groupBy("cell", "share").applyInPandas(search, "word string, near string, near_n bigint, n_near bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return tiles.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to through ``form``: ``word`` and ``root``.

    Each round doubles the steps taken, so their number grows with the
    logarithm of the longest chain only.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = stored(now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not after.where("moved").take(1):
            return after.drop("moved")
        now = after.drop("moved")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Lead rare spellings back to frequent ones.

    ``words`` has one row for each occurrence of a ``word``.  Words of
    ``least_length`` characters that occur ``least_count`` times are compared.
    The ``form`` of a word is the most frequent one that differs by exactly one
    inserted, deleted or replaced character, if that is ``ratio`` times as
    frequent.  Columns: ``word``, ``form``, ``root`` (the end of the chain of
    forms), ``n``, ``n_near`` (words one edit away) and ``form_n``.  Nulls are
    no words; no words give no rows.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counts = stored(counts, "word-counts")
    near = counts.join(near_words(counts), "word", "left")
    often = F.col("form_n") >= ratio * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(often, F.col(c)).alias(c) for c in ("form", "form_n")]), "forms")
    ends = roots(near.where("form is not null"))
    return near.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
