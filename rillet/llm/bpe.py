"""Byte-pair encoding and decoding with the word-level vocabulary of a tokenizer file.

A word starts as a doubly linked list of its symbols.  A priority queue holds
every mergeable pair of neighbours by merge rank; the best pair is merged, its
new neighbours are queued, and entries whose symbols have changed since are
skipped.  Decoding concatenates the vocabulary strings of the ids.  Words
repeat, so each Python worker remembers the ids of those it has met, up to a
fixed number.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rillet.llm.words import slices

REMEMBERED = 400_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Coder(dict):
    """Maps each word to its ids as decimal text; missing words are encoded on demand."""

    def __init__(self, spec: str):
        super().__init__()
        model = json.loads(spec)
        self.vocabulary: dict[str, int] = model["model"]["vocab"]
        self.end = model["model"]["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings = {str(i): s for s, i in [*self.vocabulary.items(), *self.special.items()]}
        pattern = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> str:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = " ".join(str(self.vocabulary[s]) for s in self.merge(word) if s in self.vocabulary)
        return ids

    def merge(self, word: str) -> list[str]:
        """The symbols of one word after all merges."""
        parts = [self.symbols[b] for b in word.encode()]
        parts[-1] += self.end
        size, ranks = len(parts), self.ranks
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [(r, i, parts[i], parts[i + 1]) for i in range(size - 1) if (r := ranks.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= size or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[j] < size:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (r := ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(queue, (r, a, parts[a], parts[b]))
        return [p for p in parts if p]

    def encode(self, text: str) -> str:
        """The ids of a text, as decimal numbers joined by one space."""
        found = []
        for part in self.marks(text) if "<" in text else [text]:
            if part in self.special:
                found.append(str(self.special[part]))
                continue
            # Lower-casing goes letter by letter, without the rule for a final sigma.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found.extend(map(self.__getitem__, self.words(plain)))
        return " ".join(filter(None, found))

    def decode(self, ids: str) -> str:
        """The vocabulary strings of ids, joined by one space as the file has no decoder."""
        return " ".join(map(self.strings.__getitem__, ids.split(" "))) if ids else ""


@lru_cache(maxsize=1)
def coder(spec: str) -> Coder:
    return Coder(spec)


def _mapped(docs: DataFrame, tokenizer: str, schema: str, columns: Callable[[Coder, list[str]], list[pa.Array]]) -> DataFrame:
    """``doc_id`` and the columns made from the encoded texts of each slice."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(spec.value)
        for batch in batches:
            for part in slices(batch):
                made = columns(code, [code.encode(t or "") for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *made], names=["doc_id", *names])

    names = [c.split()[0] for c in schema.split(",")]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text.  Null and empty texts have no ids."""

    def columns(_: Coder, texts: list[str]) -> list[pa.Array]:
        return [pa.array([list(map(int, t.split())) for t in texts], pa.list_(pa.int32()))]

    return _mapped(docs, tokenizer, "ids array<int>", columns)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text: ``n_tokens`` and the SHA-256 of the ids and of the decoded text."""

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def columns(code: Coder, texts: list[str]) -> list[pa.Array]:
        counts = pa.array([t.count(" ") + 1 if t else 0 for t in texts], pa.int64())
        return [counts, pa.array(map(sha, texts), pa.string()), pa.array([sha(code.decode(t)) for t in texts], pa.string())]

    return _mapped(docs, tokenizer, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", columns)
