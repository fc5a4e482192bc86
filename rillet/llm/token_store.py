"""Binary shards of token ids with constant-time access by document key.

Shards are raw runs of unsigned little-endian ids, 16 bits wide if the
vocabulary allows and 32 bits if not, in ascending key order.  An index in hash
buckets maps a key to its payload: a minimal perfect hash gives each key of a
bucket a slot of its own, and the slot holds a fingerprint that exposes unknown
keys, the shard, the offset and the number of ids.  Every attempt of a task
writes files of its own, and only those named in the store's tables count, so
repeated tasks do no harm.
"""

from __future__ import annotations

import io
import os
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm.bpe import byte_symbols
from rillet.llm.words import mix, slices
from rillet.sources.workspace import stored

BUCKET_KEYS = 500_000
REMEMBERED = 1_000_000
_PIECES = r"'(?:s|t|re|ve|m|ll|d)| ?{L}+| ?{N}+| ?[^\s{P}]+|\s+(?!\S)|\s+"


class Pieces(dict):
    """Maps each piece of text to its ids, as bytes; the tokenizers library encodes missing ones.

    Byte-level encoding never merges across pieces, so a text's ids are those
    of its pieces in order.
    """

    def __init__(self, file: str, width: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.symbols = self.tokenizer.model, byte_symbols()
        self.kind = "H" if width == 2 else "I"
        self.plain = re.compile(_PIECES.format(L="[A-Za-z]", N="[0-9]", P="A-Za-z0-9")).findall
        self.any = regex.compile(_PIECES.format(L=r"\p{L}", N=r"\p{N}", P=r"\p{L}\p{N}")).findall
        #: Controls that the libraries class differently as white space, and special tokens.
        self.odd = re.compile("[\x1c-\x1f\x85]|<\\|").search

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.kind}", *ids)

    def __missing__(self, piece: str) -> bytes:
        # The vocabulary is over stand-ins for bytes; a piece needs no further splitting.
        ids = self[piece] = self.pack([t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.symbols))])
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if self.odd(t) else self.plain(t) if t.isascii() else self.any(t) for t in texts]
        if len(self) > REMEMBERED:
            self.clear()

        def whole(text: str) -> bytes:
            return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

        return [whole(t) if pieces is None else b"".join(map(self.__getitem__, pieces)) for t, pieces in zip(texts, split)]


@lru_cache(maxsize=1)
def _pieces(file: str, width: int) -> Pieces:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Pieces(file, width)


def perfect_hash(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level sizes and bits of a minimal perfect hash of distinct 64-bit codes.

    Codes that meet no other at their position of a level set its bit; the
    others go on to the next level.  A code's slot is the rank of its bit.
    """
    sizes, bits = [], []
    while len(codes):
        size = 2 * len(codes) + 1
        at = _position(codes, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        codes = codes[~alone[at]]
    return np.array(sizes, np.int64), np.concatenate([*bits, np.zeros(0, bool)])


def _position(codes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(codes + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def slots(codes: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot of each code; any slot or -1 for unknown codes."""
    ranks = np.cumsum(bits) - 1
    found, open_ones, base = np.full(len(codes), -1), np.arange(len(codes)), 0
    for level, size in enumerate(sizes):
        at = base + _position(codes[open_ones], level, int(size))
        hit = bits[at]
        found[open_ones[hit]] = ranks[at[hit]]
        open_ones, base = open_ones[~hit], base + size
    return found


def _codes(keys: pd.Series | np.ndarray) -> np.ndarray:
    return mix(np.asarray(keys, np.int64).view(np.uint64))


def _fingerprints(codes: np.ndarray) -> np.ndarray:
    return (mix(codes ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@dataclass
class TokenStore:
    """Where a store lies, and its tables: one row per payload, shard and index bucket."""

    path: str
    width: int
    buckets: int
    payloads: DataFrame
    shards: DataFrame
    index: DataFrame


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> TokenStore:
    """Encode all texts, each closed by ``end_id``, into shards below ``path`` and index them.

    Null and empty texts hold the end id only.  Every row gets its payload; a
    repeated key leads to the first of them, and rows without a key come first
    and have no index entry.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    width = 2 if Tokenizer.from_str(spec).get_vocab_size() <= 1 << 16 else 4
    spec = docs.sparkSession.sparkContext.broadcast(spec)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, store, out, at = _pieces(spec.value, width), None, None, 0
        name, number = f"ids-{uuid.uuid4().hex}.bin", TaskContext.get().partitionId()
        end = end_id.to_bytes(width, "little")
        for batch in batches:
            for part in slices(batch):
                if out is None:
                    store, folder = _open(path)
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(f"{folder}/{name}")
                ids = [x + end for x in pieces.encode([t or "" for t in part["text"].to_pylist()])]
                out.write(b"".join(ids))
                sizes = np.array([len(x) // width for x in ids], np.int64)
                offsets = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array([number] * len(ids), pa.int32()), pa.array([name] * len(ids)), pa.array(offsets), pa.array(sizes)],
                    names=["key", "shard", "file", "at", "n"],
                )
        if out is not None:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    payloads = stored(ordered.mapInArrow(shard, "key bigint, shard int, file string, at bigint, n bigint"), "payloads")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = payloads.groupBy("shard", "file").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(parts, -(-payloads.count() // BUCKET_KEYS))

    def bucket(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["shard", "at"]).drop_duplicates("key")
        codes = _codes(rows["key"])
        sizes, bits = perfect_hash(codes)
        order = np.empty(len(codes), np.int64)
        order[slots(codes, sizes, bits)] = np.arange(len(codes))
        data = io.BytesIO()
        columns = {c: rows[c].to_numpy()[order] for c in ("shard", "at", "n")}
        np.savez(data, sizes=sizes, bits=np.packbits(bits), prints=_fingerprints(codes)[order], **columns)
        store, folder = _open(path)
        name = f"index-{uuid.uuid4().hex}.npz"
        with store.open_output_stream(f"{folder}/{name}") as out:
            out.write(data.getvalue())
        return pd.DataFrame({"bucket": [int(rows["bucket"].iloc[0])], "index": [name]})

    keyed = payloads.where("key is not null").withColumn("bucket", _bucket(buckets))
    index = stored(keyed.groupBy("bucket").applyInPandas(bucket, "bucket int, index string"), "index")
    return TokenStore(path, width, buckets, payloads, shards, index)


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")


def look_up(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Find the payload of each ``key`` through the index: ``key``, ``shard``, ``at`` and ``n``; unknown keys are left out."""
    path = store.path

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        files, folder = _open(path)
        with files.open_input_stream(f"{folder}/{rows['index'].iloc[0]}") as data:
            index = dict(np.load(io.BytesIO(data.read())))
        codes = _codes(rows["key"])
        at = slots(codes, index["sizes"], np.unpackbits(index["bits"], count=int(index["sizes"].sum())).astype(bool))
        known = (at >= 0) & (index["prints"][at] == _fingerprints(codes))
        at = at[known]
        return pd.DataFrame({"key": rows["key"][known], "shard": index["shard"][at], "at": index["at"][at], "n": index["n"][at]})

    wanted = keys.select(F.col("key").cast("long").alias("key")).where("key is not null").withColumn("bucket", _bucket(store.buckets))
    return wanted.join(store.index, "bucket").groupBy("bucket").applyInPandas(find, "key bigint, shard int, at bigint, n bigint")


def read_ids(store: TokenStore, keys: DataFrame) -> DataFrame:
    """The ids of each ``key``: ``start`` (ids of all payloads before), ``n`` and ``ids``, as 32-bit little-endian bytes."""
    path, width = store.path, store.width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        files, folder = _open(path)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, found = batch.slice(i, 500), []
                for wanted, at, n in zip(*(part[c].to_pylist() for c in ("file", "at", "n"))):
                    if wanted != name:
                        name, file = wanted, files.open_input_file(f"{folder}/{wanted}")
                    ids = file.read_at(n * width, at * width)
                    found.append(np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes())
                starts = pa.array(np.asarray(part["start"]) + np.asarray(part["at"]))
                yield pa.RecordBatch.from_arrays([part["key"], starts, part["n"], pa.array(found, pa.binary())], names=["key", "start", "n", "ids"])

    places = look_up(store, keys).join(F.broadcast(store.shards), "shard")
    return places.repartition("shard").sortWithinPartitions("shard", "at").mapInArrow(read, "key bigint, start bigint, n bigint, ids binary")
