"""Text scores from a probabilistic suffix tree over characters.

A text is its lower-cased words, each closed by a space and the last by an end
mark.  The tree keeps a context only if the bytes that follow it are
distributed differently from those after its shorter suffix; each distribution
is smoothed by that of the suffix.  What it takes to keep a context does not
depend on the size of the corpus, so the tree grows with it.

All contexts that end in the same three bytes are in one bucket, and so is all
that a byte after them needs.  The distinct windows of the training texts meet
by bucket, where the tree is grown and pruned at once.  The buckets that answer
most for their size go to every task, up to a fixed number of bytes.  Only
windows of other buckets travel to their part of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import LOWER, NOT_SPACE, Words, mix, slices, split_words, text_bytes
from rillet.sources.workspace import stored

#: Longest context, in bytes: with the symbol after it, a window fills 64 bits.
DEPTH = 7
#: Contexts shorter than this are few, whatever the corpus, and go to every task.
ROOT = 3
BUCKETS = 2048
#: Least occurrences of a context and least gain in log-likelihood over the whole corpus for it to be kept, and the weight of the suffix.
LEAST, GAIN, SMOOTH = 10, 10.0, 5.0
#: Words from this share of all words on are few and go to every task; the counts of others are joined.
FREQUENT = 4e-7
END, GAP = 10, 32
#: Distinct windows that a task gathers before it passes them on.
GATHERED = 2_000_000
#: Bytes of the tree that go to every task.
TREE_BYTES = 100_000_000
#: Bytes of text scored at a time: sorting and looking up their windows takes some 60 times as much memory, beside the tree.
SCORED_BYTES = 1 << 20
#: Windows that are looked up at a time in a part of the tree that only one task has.
ANSWERED = 250_000
#: Windows for a bucket that a task does not hold, with the row of each.
ASKED = pa.list_(pa.struct([("bucket", pa.int32()), ("rows", pa.binary()), ("codes", pa.binary())]))


def symbols(part: pa.RecordBatch) -> tuple[np.ndarray, Words]:
    """The symbols of all texts, each after DEPTH end marks and closed by one; and the words."""
    data, offsets = text_bytes(part["text"])
    data = LOWER[data]
    words = split_words(data, offsets)
    count = np.diff(words.texts)
    sizes = np.insert(words.ends - words.starts, words.texts[:-1][count == 0], 0)
    units = np.cumsum(np.maximum(count, 1))
    first = np.concatenate([[0], units[:-1]]).astype(np.int64)
    lead = np.zeros(len(sizes), np.int64)
    lead[first] = DEPTH
    ends = np.cumsum(sizes + lead + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, END, np.uint8)
    inner = np.ones(len(out), bool)
    inner[ends - 1] = False
    out[ends - 1] = GAP
    out[ends[units - 1] - 1] = END
    starts = ends[first] - sizes[first] - 1
    inner[(starts[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    out[inner] = data[NOT_SPACE[data]]
    return out, words


def windows(out: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol of the texts, itself (lowest byte) below the ``depth`` bytes before it, the last one highest; and the length of each text."""
    marks = np.flatnonzero(out == END).reshape(-1, DEPTH + 1)
    kind = np.uint64 if depth > 3 else np.uint32
    code = out[DEPTH:].astype(kind)
    for back in range(1, depth + 1):
        code |= out[DEPTH - back : len(out) - back].astype(kind) << kind(8 * (depth + 1 - back))
    real = np.ones(len(out), bool)
    real[marks[:, :DEPTH].ravel()] = False
    return code[real[DEPTH:]], marks[:, DEPTH] - marks[:, DEPTH - 1]


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several sorted lists, and their counts in all of them."""
    if len(found) == 1:
        return found[0]
    keys = np.concatenate([k for k, _ in found])
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], np.concatenate([n for _, n in found])[order]
    starts = _starts(keys)
    return keys[starts], np.add.reduceat(times, starts, dtype=times.dtype) if len(starts) else times


def _buckets(codes: np.ndarray) -> np.ndarray:
    return (mix(codes >> np.uint64(8 * (DEPTH + 1 - ROOT))) % np.uint64(BUCKETS)).astype(np.int16)


def _deal(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of windows by bucket, the buckets that occur and the end of each."""
    bucket = _buckets(codes)
    sizes = np.bincount(bucket, minlength=BUCKETS)
    return np.argsort(bucket, kind="stable"), np.flatnonzero(sizes).astype(np.int32), np.cumsum(sizes[sizes > 0])


def _squeeze(values: np.ndarray) -> bytes:
    """Compress integers; the first bytes of sorted ones hardly change, so equal bytes are put together."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T), "zstd", asbytes=True)


def _unsqueeze(data: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(data, n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(width, n).T).view(kind).ravel()


@dataclass
class Level:
    """The kept contexts of one length: how often each occurs, and the chance of each symbol seen after it."""

    length: int
    contexts: np.ndarray
    totals: np.ndarray
    pairs: np.ndarray  #: place of the context, then symbol
    chances: np.ndarray

    def __getstate__(self) -> tuple:
        arrays = (self.contexts, self.totals, self.pairs, self.chances)
        return self.length, [(_squeeze(a), len(a), a.dtype.str) for a in arrays]

    def __setstate__(self, state: tuple) -> None:
        self.length, arrays = state
        self.contexts, self.totals, self.pairs, self.chances = (_unsqueeze(*a) for a in arrays)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which windows have a context here, its place, and the chance of their symbol after it (0 if never seen there)."""
        context = _contexts(codes, self.length)
        starts = _starts(context)
        if not len(self.contexts) or not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.contexts, context[starts]), len(self.contexts) - 1)
        at = np.where(self.contexts[at] == context[starts], at, -1)
        at = np.repeat(at, np.diff(starts, append=len(codes)))
        known = np.flatnonzero(at >= 0)
        at = at[known]
        pair = (at << 8 | (codes[known] & np.uint64(255)).astype(np.int64)).astype(self.pairs.dtype)
        seen = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return known, at, np.where(self.pairs[seen] == pair, self.chances[seen], 0.0)


def joined(levels: list[Level]) -> Level:
    """One level from those of the same length of several buckets."""
    contexts = np.concatenate([x.contexts for x in levels])
    order = np.argsort(contexts)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    starts = np.cumsum([0, *(len(x.contexts) for x in levels)])
    pairs = np.concatenate([place[(x.pairs >> 8) + start] << 8 | x.pairs & 255 for x, start in zip(levels, starts)])
    by = np.argsort(pairs)
    kind = np.uint32 if len(contexts) < 1 << 24 else np.int64
    return Level(levels[0].length, contexts[order], np.concatenate([x.totals for x in levels])[order], pairs[by].astype(kind), np.concatenate([x.chances for x in levels])[by])


def _contexts(codes: np.ndarray, length: int) -> np.ndarray:
    return codes >> np.uint64(8 * (DEPTH + 1 - length)) if length else np.zeros(len(codes), np.uint64)


def chances(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The chance of each window's symbol after its longest context; fastest for sorted windows.

    A symbol never seen after that context has a share of its chance after the next shorter one.
    """
    chance, open_ones = np.full(len(codes), 1.0), np.arange(len(codes))
    for level in reversed(levels):
        known, at, own = level.find(codes[open_ones])
        chance[open_ones[known]] *= np.where(own > 0, own, SMOOTH / (level.totals[at] + SMOOTH))
        done = np.zeros(len(open_ones), bool)
        done[known[own > 0]] = True
        open_ones = open_ones[~done]
    chance[open_ones] /= 256
    return chance


def grow(codes: np.ndarray, times: np.ndarray, levels: list[Level], upto: int) -> list[Level]:
    """Add the levels below ``upto`` to those given, from distinct sorted windows and their counts."""
    levels, chance = list(levels), chances(codes, levels)
    for length in range(len(levels), upto if len(codes) else 0):
        context = _contexts(codes, length)
        starts = _starts(context)
        totals, sizes = np.add.reduceat(times, starts), np.diff(starts, append=len(codes))
        enough = (totals >= LEAST) | (length == 0)
        some = np.flatnonzero(np.repeat(enough, sizes))
        pair = np.repeat(np.arange(enough.sum()), sizes[enough]) << 8 | (codes[some] & np.uint64(255)).astype(np.int64)
        order = np.argsort(pair, kind="stable")
        pair, some = pair[order], some[order]
        first = _starts(pair)
        n, shorter, own_total = np.add.reduceat(times[some], first) if len(first) else first, chance[some[first]], totals[enough]
        pair = pair[first]
        own = (n + SMOOTH * shorter) / (own_total[pair >> 8] + SMOOTH)
        gain = np.bincount(pair >> 8, n * np.log(own / shorter), len(own_total))
        keep = (gain >= GAIN) | (length == 0)
        kept = keep[pair >> 8]
        chance[some] = np.repeat(np.where(kept, own, shorter), np.diff(first, append=len(some)))
        place = (np.cumsum(keep) - 1)[pair[kept] >> 8]
        levels.append(Level(length, context[starts[enough][keep]], own_total[keep].astype(np.float32), place << 8 | pair[kept] & 255, own[kept].astype(np.float32)))
    return levels


def corpus_counts(docs: DataFrame) -> DataFrame:
    """How often words (``short`` is false) and runs of three bytes (true) occur: ``short``, ``code``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = [], []
        for batch in batches:
            for part in slices(batch):
                out, found = symbols(part)
                grams.append(np.unique(windows(out, ROOT - 1)[0], return_counts=True))
                words.append(np.unique(found.hashes, return_counts=True))
                if len(words) == 16:
                    grams, words = [_merged(grams)], [_merged(words)]
                    if len(words[0][0]) > GATHERED:
                        yield from rows(False, *words[0])
                        words = []
        if grams:
            yield from rows(True, *_merged(grams))
        if words:
            yield from rows(False, *_merged(words))

    def rows(short: bool, codes: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(codes), 200_000):
            part = codes[at : at + 200_000].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), short)), pa.array(part), pa.array(n[at : at + 200_000])], names=["short", "code", "n"])

    found = docs.select("text").mapInArrow(run, "short boolean, code bigint, n bigint")
    return stored(found.groupBy("short", "code").agg(F.sum("n").alias("n")), "counts")


def short_contexts(counts: DataFrame) -> list[Level]:
    """The levels of the tree above the buckets, from one row at most for each three bytes that occur."""
    sums = counts.where("short").select("code", "n").orderBy("code").toArrow()
    codes = sums["code"].to_numpy().view(np.uint64)
    whole = codes >> np.uint64(8) << np.uint64(8 * (DEPTH + 2 - ROOT)) | codes & np.uint64(255)
    return grow(whole, sums["n"].to_numpy(), [], ROOT)


#: Of each packed column, the number of values and their type.
PACKED = {"contexts": ("n", np.uint64), "totals": ("n", np.float32), "pairs": ("m", np.int64), "chances": ("m", np.float32)}
LEVELS = "bucket int, length int, windows bigint, n bigint, m bigint, contexts binary, totals binary, pairs binary, chances binary"


def long_contexts(docs: DataFrame, top: Broadcast) -> DataFrame:
    """The other levels of the tree, one row for each bucket and length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = []
        for batch in batches:
            for part in slices(batch):
                codes, times = np.unique(windows(symbols(part)[0])[0], return_counts=True)
                grams.append((codes, times.astype(np.uint32)))
                if len(grams) == 3:
                    grams = [_merged(grams)]
                    if len(grams[0][0]) > GATHERED:
                        yield dealt(*grams[0])
                        grams = []
        if grams:
            yield dealt(*_merged(grams))

    def dealt(codes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        order, buckets, ends = _deal(codes)
        codes, times, starts = codes[order], times[order], [0, *ends[:-1].tolist()]
        packed = [[_squeeze(v[a:b]) for a, b in zip(starts, ends)] for v in (codes, times)]
        return pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(ends - np.array(starts, np.int64)[: len(ends)]), *(pa.array(p, pa.binary()) for p in packed)], names=["bucket", "n", "codes", "times"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, grams = -1, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != now and grams:
                    yield grown(now, *_merged(grams))
                    grams = []
                now = row["bucket"]
                grams.append((_unsqueeze(row["codes"], row["n"], np.uint64), _unsqueeze(row["times"], row["n"], np.uint32).astype(np.int64)))
        if grams:
            yield grown(now, *_merged(grams))

    def grown(bucket: int, codes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        levels = grow(codes, times, top.value, DEPTH + 1)[ROOT:]
        made = [(bucket, x.length, int(times.sum()), len(x.contexts), len(x.pairs), *(_squeeze(getattr(x, c)) for c in PACKED)) for x in levels]
        kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 3, *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([m[i] for m in made], kind) for i, kind in enumerate(kinds)], names=["bucket", "length", "windows", "n", "m", *PACKED])

    found = docs.select("text").mapInArrow(count, "bucket int, n bigint, codes binary, times binary")
    return stored(found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(learn, LEVELS), "tree")


def _level(row: dict) -> Level:
    return Level(row["length"], *(_unsqueeze(row[c], row[n], kind) for c, (n, kind) in PACKED.items()))


def shared_levels(tree: DataFrame, top: list[Level]) -> tuple[list[Level], np.ndarray]:
    """The part of the tree for every task, and which buckets it covers."""
    sizes = tree.groupBy("bucket").agg(F.sum(12 * F.col("n") + 8 * F.col("m")).alias("size"), F.max("windows").alias("windows")).toPandas()  # at most BUCKETS rows
    sizes = sizes.assign(worth=sizes["windows"] / (sizes["size"] + 1)).sort_values(["worth", "bucket"], ascending=[False, True])
    covered = sizes["bucket"][sizes["size"].cumsum() <= TREE_BYTES].tolist()
    held = np.ones(BUCKETS, bool)  # buckets without contexts need none
    held[sizes["bucket"]] = False
    held[covered] = True
    levels = list(top)
    for length in range(ROOT, DEPTH + 1) if covered else ():
        rows = tree.where((F.col("length") == length) & F.col("bucket").isin(covered)).orderBy("bucket").toArrow()
        levels.append(joined([_level(row) for batch in rows.to_batches(100) for row in batch.to_pylist()]))
    return levels, held


def near_scores(batch: pa.RecordBatch, levels: list[Level], held: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, list[dict]]]:
    """Score a batch piece by piece as far as the tree is here.

    With each piece come its words, the score of each text, and the windows for
    other parts of the tree, whose ``rows`` count from the start of the piece.
    """
    for part in slices(batch, most=SCORED_BYTES):
        out, words = symbols(part)
        codes, sizes = windows(out)
        text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        order = np.argsort(codes)
        codes, text = codes[order], text[order]
        bucket, far = _buckets(codes), []
        here = held[bucket]
        if not here.all():
            some = np.flatnonzero(~here)
            some = some[np.argsort(bucket[some], kind="stable")]
            far = [{"bucket": bucket[own[0]], "rows": text[own], "codes": codes[own].tobytes()} for own in np.split(some, _starts(bucket[some])[1:])]
            codes, text = codes[here], text[here]
        starts = _starts(codes)
        value = np.repeat(np.log10(chances(codes[starts], levels)), np.diff(starts, append=len(codes)))
        yield part, words, np.bincount(text, value, len(sizes)), far


def far_scores(asked: DataFrame, tree: DataFrame, top: Broadcast) -> DataFrame:
    """Sums of log10 chances of windows sent to their part of the tree: ``_row`` and ``_far``."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, levels, rows, codes, size = -1, [], [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if codes and (row["bucket"] != now or size >= ANSWERED):
                    yield sums(np.concatenate(rows), np.concatenate(codes), levels)
                    rows, codes, size = [], [], 0
                if row["bucket"] != now:
                    now, levels = row["bucket"], []
                if row["length"] is not None:
                    levels.append(_level(row))
                    continue
                rows.append(np.frombuffer(row["rows"], np.int64))
                codes.append(np.frombuffer(row["codes"], np.uint64))
                size += len(codes[-1])
        if codes:
            yield sums(np.concatenate(rows), np.concatenate(codes), levels)

    def sums(rows: np.ndarray, codes: np.ndarray, levels: list[Level]) -> pa.RecordBatch:
        rows, at = np.unique(rows, return_inverse=True)
        value = np.log10(chances(codes, top.value + levels))
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.bincount(at, value, len(rows)))], names=["_row", "_far"])

    both = tree.unionByName(asked, allowMissingColumns=True).repartition("bucket").sortWithinPartitions("bucket", F.col("length").asc_nulls_last())
    return both.mapInArrow(answer, "_row bigint, _far double").groupBy("_row").agg(F.sum("_far").alias("_far"))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score all ``docs`` with a tree learnt from ``training``.

    Columns: those of ``docs`` but ``text`` and any named like these:
    ``n_tokens`` (words and one end); ``n_known`` (tokens that training holds);
    ``train_tokens``; ``base_score``, the log10 probability under smoothed word
    frequencies; and ``score``, that under the tree.  Null and empty texts
    consist of the end alone.  Repeated rows are scored one by one.  Without
    training texts both models are uniform.
    """
    spark, made_here = docs.sparkSession, {"text", "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    counts = corpus_counts(training)
    words = counts.where("not short").select(F.col("code").alias("word"), "n")
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).head()
    ends = training.count()
    total, distinct = sums["n"] + ends, sums["v"] + (ends > 0)
    often = words.where(F.col("n") >= FREQUENT * max(total, 1)).toArrow()  # 1 / FREQUENT rows at most
    order = np.argsort(often["word"].to_numpy().view(np.uint64))
    common = spark.sparkContext.broadcast((np.append(often["word"].to_numpy().view(np.uint64)[order], np.uint64(2**64 - 1)), np.append(often["n"].to_numpy()[order], 0)))
    floor = float(np.log10(total + 0.1 * (distinct + 1)))
    short = spark.sparkContext.broadcast(short_contexts(counts))
    tree = long_contexts(training, short)
    shared = spark.sparkContext.broadcast(shared_levels(tree, short.value))
    kept = [f for f in docs.schema if f.name not in made_here and not f.name.startswith("_")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, times = common.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part, found, score, far in near_scores(batch, *shared.value):
                far = [x | {"rows": (row + x["rows"].astype(np.int64)).tobytes()} for x in far]
                at = np.searchsorted(hashes, found.hashes)
                met = (hashes[at] == found.hashes) & (times[at] > 0)
                value = np.concatenate([[0.0], np.cumsum(np.where(met, np.log10(times[at] + 0.1), 0.0))])[found.texts]
                known, rest = (np.concatenate([[0], np.cumsum(flags)])[found.texts] for flags in (met, ~met))
                tail = pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(found.hashes[~met].view(np.int64)))
                made = [np.diff(found.texts) + 1, np.diff(known) + (ends > 0), np.diff(value) + np.log10(ends + 0.1), score, row + np.arange(part.num_rows)]
                asked = pa.array([far] + [None] * (part.num_rows - 1), ASKED)
                row += part.num_rows
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), *(pa.array(m) for m in made), tail, asked], names=[*(f.name for f in kept), "_tokens", "_known", "_value", "_near", "_row", "_tail", "_asked"])

    asked = "array<struct<bucket:int,rows:binary,codes:binary>>"
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"_tokens bigint, _known bigint, _value double, _near double, _row bigint, _tail array<bigint>, _asked {asked}"])
    rows = stored(docs.mapInArrow(run, schema), "scores")
    rare = rows.select("_row", F.explode("_tail").alias("word")).join(words, "word", "left")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("_more"), F.count("n").alias("_met"))
    far = far_scores(rows.select(F.inline("_asked")), tree, short)
    nothing = F.lit(0)
    return rows.drop("_tail", "_asked").join(rare, "_row", "left").join(far, "_row", "left").select(
        *[f.name for f in kept],
        F.col("_tokens").alias("n_tokens"),
        (F.col("_known") + F.coalesce("_met", nothing)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_value") + F.coalesce("_more", nothing) - F.col("_tokens") * floor).alias("base_score"),
        (F.col("_near") + F.coalesce("_far", F.lit(0.0))).alias("score"),
    )
