"""Near-duplicate documents by a join on the coordinates of MinHash signatures.

A document is its set of five-word shingles.  Documents with equal sets form a
class with one representative.  Representatives are posted under each pair of
signature coordinate and value.  Two documents that agree in MATCHES of WIDTH
coordinates must meet under one of the rarest pairs of each, so only that
prefix is merged and common passages are skipped.  Agreeing coordinates of
those that meet are counted.  Documents with enough of them form families, in
which links are confirmed on full sets.

The smallest document under a pair is its head.  Most copies agree with one
head in enough coordinates, which a count per document tells without comparing
any two.  Only the others are compared with those they meet, in tiles of
bounded size, and documents of a family that are already linked are not
compared again.  So a large group of copies costs little more than one
comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import LOWER, mix, slices, split_words, text_bytes
from rillet.sources.workspace import stored

SHINGLE = 5
#: Links have a Jaccard similarity of this many hundredths or more.
SIMILAR = 75
#: Of 64 coordinates, a pair at the limit agrees in 48 on average and in fewer than 34 once in 20,000 times.
WIDTH, MATCHES = 64, 34
#: Shingles of one side of a tile.
TILE = 2_000_000
#: Documents of one side of a tile in which signatures are compared.
TILE_MARKS = 20_000

_FACTORS = np.random.default_rng(3).integers(1, 1 << 62, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, offsets = text_bytes(texts)
    words = split_words(LOWER[data], offsets)
    codes = np.zeros(max(len(words.hashes) - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE):
        codes = codes * _BASE + words.hashes[i : i + len(codes)]
    codes, sets = mix(codes), []
    for start, end in zip(words.texts[:-1], words.texts[1:]):
        if end - start >= SHINGLE:
            sets.append(np.unique(codes[start : end - SHINGLE + 1]))
        else:
            code = np.full(min(1, end - start), end - start, np.uint64)
            for word in words.hashes[start:end]:
                code = code * _BASE + word
            sets.append(mix(code))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least hash of each non-empty set under each of WIDTH functions, tagged with the coordinate."""
    starts = np.cumsum([0, *map(len, sets[:-1])]) if sets else np.zeros(0, np.int64)
    every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    out = np.empty((len(sets), WIDTH), np.int64)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat((every * factor) >> np.uint64(24), starts).astype(np.int64) * WIDTH + k if len(sets) else 0
    return out


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, the fingerprints ``one`` and ``two`` of the set, and its signature as ``pairs`` and as ``marks``, a byte a coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part["text"])
                sizes = np.array([len(s) for s in sets], np.int64)
                made = signatures([s for s in sets if len(s)])
                rows, short = iter(made), iter((made // WIDTH).astype(np.uint8))
                pairs = pa.array([next(rows) if n else None for n in sizes], pa.list_(pa.int64()))
                marks = pa.array([next(short).tobytes() if n else None for n in sizes], pa.binary())
                prints = [pa.array(np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)) for f in (np.copy, mix)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), *prints, pairs, marks], names=["doc_id", "n_shingles", "one", "two", "pairs", "marks"])

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, one bigint, two bigint, pairs array<bigint>, marks binary"), "signatures")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach: ``node``, ``root``.

    Alternating stars: every node passes its smallest neighbour to its larger
    neighbours and then to the smaller ones, until only stars are left.
    """
    edges, before = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        rest = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(rest.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def linked(sets: list[np.ndarray], marks: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all members connected by any link: a breadth-first search over sets and signatures."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    has = np.zeros(codes.max() + 1, bool)
    free, links = np.arange(len(sets)), []
    while len(free) > 1:
        queue, free = [free[0]], free[1:]
        while queue and len(free):
            own = queue.pop()
            near = (marks[free] == marks[own]).sum(1) >= MATCHES
            near &= 100 * np.minimum(sizes[free], sizes[own]) >= SIMILAR * np.maximum(sizes[free], sizes[own])
            has[codes[starts[own] : starts[own] + sizes[own]]] = True
            for at in np.flatnonzero(near):
                other = free[at]
                common = int(np.count_nonzero(has[codes[starts[other] : starts[other] + sizes[other]]]))
                near[at] = 100 * common >= SIMILAR * (int(sizes[own] + sizes[other]) - common)
            has[codes[starts[own] : starts[own] + sizes[own]]] = False
            links += [(own, other) for other in free[near]]
            queue += list(free[near])
            free = free[~near]
    return links


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Null and empty texts have no shingles and belong to themselves, and so do
    rows without an id.  Repeated rows are copies of each other.
    """
    rows = signed(docs)
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("one", "two", "n_shingles").agg(F.min("doc_id").alias("own"), F.first("pairs").alias("pairs"), F.first("marks").alias("marks")), "classes")
    links = components(_confirmed(docs, classes, families(classes)))
    roots = classes.join(links, classes["own"] == links["node"], "left").select("one", "two", F.col("n_shingles").alias("size"), F.coalesce("root", "own").alias("component_id"))
    same = (filled["one"] == roots["one"]) & (filled["two"] == roots["two"]) & (filled["n_shingles"] == roots["size"])
    grouped = filled.join(roots, same).select("doc_id", "n_shingles", "component_id")
    return grouped.unionByName(rows.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def families(classes: DataFrame) -> DataFrame:
    """Documents joined by others that agree in MATCHES coordinates: ``node``, and ``root``, the smallest of them.

    ``classes`` has ``own`` (an id), ``pairs`` and ``marks``.  Documents that resemble no other are left out.
    """
    posts = classes.select("own", F.explode("pairs").alias("pair"))
    heads = posts.groupBy("pair").agg(F.count("*").alias("n"), F.min("own").alias("head")).where("n > 1")
    ranked = posts.join(heads, "pair").groupBy("own").agg(F.array_sort(F.collect_list(F.struct("n", "pair", "head"))).alias("shared"))
    ranked = ranked.where(F.size("shared") >= MATCHES)
    # More than half of all coordinates are needed, so a head with enough of them stands at this place of the sorted heads.
    ranked = ranked.withColumn("most", F.expr(f"array_sort(shared.head)[{MATCHES - 1}]"))
    leader = F.expr(f"if(size(filter(shared, s -> s.head = most)) >= {MATCHES}, most, own)")
    prefix = F.expr(f"array_distinct(slice(shared, 1, size(shared) - {MATCHES - 1}).head)")
    seats = stored(ranked.select("own", leader.alias("leader"), prefix.alias("heads")).join(classes.select("own", "marks"), "own"), "seats")
    met = seats.where("own <> leader").select(F.col("own").alias("a"), F.col("leader").alias("b"))
    found = components(stored(met.unionByName(_agreeing(seats)), "alike"))
    return stored(found.unionByName(found.select(F.col("root").alias("node"), "root").distinct()), "families")


def find(up: dict[int, int], node: int) -> int:
    """The top of a node in a forest of parents; paths are halved on the way."""
    while node in up:
        if up[node] in up:
            up[node] = up[up[node]]
        node = up[node]
    return node


def _agreeing(seats: DataFrame) -> DataFrame:
    """Links between the leaders ``a`` and ``b`` of documents that agree, where they meet under another head than their leader.

    Each tile returns as many as join its documents, never all pairs.
    """
    seats = seats.select("own", "leader", "marks", F.explode("heads").alias("head")).withColumn("asks", F.expr("leader <> head and own <> head"))
    rooms = seats.groupBy("head").agg(F.ceil(F.count_if("asks") / TILE_MARKS).cast("int").alias("down"), F.ceil(F.count("*") / TILE_MARKS).cast("int").alias("across"), F.count("*").alias("n"))
    rooms = stored(rooms.where("down > 0 and n > 1"), "rooms")
    bundles = 1 + (rooms.agg(F.sum("n")).head()[0] or 0) // TILE_MARKS
    # Small rooms share a group, as each group of rows costs a call.
    seats = seats.join(rooms, "head").withColumn("bundle", F.when(F.col("across") == 1, F.pmod(F.xxhash64("head"), F.lit(bundles))).otherwise(F.col("head")))

    def side(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("own"), own).cast("int")).withColumn(other, F.explode(F.expr(f"sequence(0, {other} - 1)")))
        return rows.select("bundle", "down", "across", "head", "own", "leader", "marks", F.lit(asks).alias("asks"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(["head", "asks"])
        marks = np.frombuffer(b"".join(tile["marks"]), np.uint8).reshape(-1, WIDTH)
        head, asks, leader = (tile[c].to_numpy() for c in ("head", "asks", "leader"))
        ends, links = [*(np.flatnonzero(np.diff(head)) + 1), len(head)], []
        up: dict[int, int] = {}
        for start, end in zip([0, *ends], ends):
            middle = end - int(asks[start:end].sum())
            there, leaders = np.ascontiguousarray(marks[start:middle].T), leader[start:middle]
            for i in range(middle, end):
                near = (there == marks[i][:, None]).sum(0, dtype=np.uint8) >= MATCHES
                for b in np.unique(leaders[near]).tolist():
                    ends_of = find(up, int(leader[i])), find(up, b)
                    if ends_of[0] != ends_of[1]:  # a link between parts that are joined already says nothing new
                        up[max(ends_of)] = min(ends_of)
                        links.append((int(leader[i]), b))
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    tiles = side(seats.where("asks"), "down", "across", True).unionByName(side(seats, "across", "down", False))
    return tiles.groupBy("bundle", "down", "across").applyInPandas(compare, "a bigint, b bigint")


def _confirmed(docs: DataFrame, classes: DataFrame, families: DataFrame) -> DataFrame:
    """Links within families, checked on full sets: ``a`` and ``b``."""
    members = families.join(classes, families["node"] == classes["own"]).select("own", "root", "n_shingles", "marks")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / TILE).cast("int").alias("blocks"))
    blocks = members.join(sizes, "root").select("own", "root", "marks", "blocks")
    texts = docs.select(F.col("doc_id").cast("long").alias("own"), "text").join(blocks, "own")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())
                yield pa.RecordBatch.from_arrays([part["own"], part["root"], part["marks"], part["blocks"], found], names=["own", "root", "marks", "blocks", "shingles"])

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("own").sort_values("own")
        own = tile["own"].to_numpy()
        links = linked([np.frombuffer(s, np.uint64) for s in tile["shingles"]], np.frombuffer(b"".join(tile["marks"]), np.uint8).reshape(-1, WIDTH))
        return pd.DataFrame({"a": [own[a] for a, _ in links], "b": [own[b] for _, b in links]}, dtype=np.int64)

    tiles = texts.mapInArrow(sets, "own bigint, root bigint, marks binary, blocks int, shingles binary")
    tiles = tiles.withColumn("block", F.pmod(F.xxhash64("own"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    tiles = tiles.withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other"))
    return stored(tiles.select("root", "x", "y", "own", "marks", "shingles").groupBy("root", "x", "y").applyInPandas(search, "a bigint, b bigint"), "links")


def keep_first(docs: DataFrame) -> DataFrame:
    """Keep one document of each group, that with the smallest id; all columns stay.

    Of rows with the same id one is kept if the id is; rows without an id stay.
    """
    groups = duplicate_groups(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
