"""Ranked search, spelling variants and chat formatting on small tables that the tests build, against plain Python."""

from __future__ import annotations

import hashlib
import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import chat_format, queries, search, spelling


def words_of(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(["ka", "to", "mi", "é", "sol", "va"], k=draw.randint(1, 3))) for _ in range(n)]


def best_documents(docs: dict, query: str, k: int) -> list[tuple[int, int]]:
    terms = {i: Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())) for i, t in docs.items()}
    n, length = sum(map(bool, terms.values())), sum(sum(t.values()) for t in terms.values())
    found = []
    for i, own in terms.items():
        m, score = 75 + 25 * sum(own.values()) * n // length, 0
        for term, times in Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", query.lower())).items():
            df = sum(term in t for t in terms.values())
            score += times * math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * own[term] // (1000 * own[term] + 12 * m))
        found.append((-score, i))
    return [(i, -s) for s, i in sorted(found) if s < 0][:k]


@pytest.mark.parametrize("postings", [search.POSTINGS, 50])
def test_search_equals_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(search, "POSTINGS", postings)
    docs = {i: " ".join(words_of(i, 5 + 40 * (i % 7))) for i in range(300)} | {300: None, 301: "", 302: "...", 303: " ".join(words_of(1, 3000)), 304: " ".join(words_of(4, 165))}
    asked = {1: " ".join(words_of(900, 12)), 2: "ka, KA ka!", 3: None, 4: "nowhere", 5: " ".join(words_of(7, 2))}
    table = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").withColumn("score", F.lit("x")).repartition(3)
    items = spark.createDataFrame([*asked.items(), (2, asked[2])], "item_id bigint, text string")
    got: dict = {}
    for r in search.search(table, items, 7).orderBy("item_id", "rank").collect():
        got.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
    assert got == {i: best_documents(docs, q, 7) for i, q in asked.items() if i in (1, 2, 5)}
    assert search.search(table.limit(0), items).count() == search.search(table, items.limit(0)).count() == 0


def test_search_reads_only_the_top_of_long_lists():
    # One document beats all others by far, so a few positions settle the query.
    n = 50_000
    impact = np.concatenate([[1_000_000], np.arange(n - 1, 0, -1)])
    lists = search.ImpactLists(np.arange(n), np.tile(np.arange(n), 2), np.repeat([0, 1], n), np.tile(impact, 2))
    read, ranked = [], lists.ranked

    class Watched:
        def __getitem__(self, at):
            read.append(at)
            return ranked[at]

    lists.ranked = Watched()
    score, own = lists.search(np.array([0, 1]), np.array([1, 1]), (np.zeros(0, np.int64), np.zeros(0, np.int64)), 1)
    assert (score.tolist(), own.tolist()) == ([2_000_000], [0])
    assert sum(at.stop - at.start for at in read if isinstance(at, slice)) == 2 * search.FIRST_DEPTH


def forms(words: list[str]) -> dict:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    others = {w: sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: x[0] if x and n[x[0]] >= 2 * n[w] else None for w, x in others.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(others[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.mark.parametrize("cell", [spelling.CELL_WORDS, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "TASK_LOOKUPS", cell)
    draw, words = random.Random(2), []
    for word in ["katomi", "solvaka", "éétomiso", "aaaaaaaaaa", "mitoka"]:
        words += [word] * 50
        for _ in range(40):
            at, letter = draw.randrange(len(word)), draw.choice("abkzé")
            other = draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            words += [other] * draw.randint(2, 9)
            at = draw.randrange(len(other))
            words += [other[:at] + draw.choice("xy") + other[at + 1 :]] * 3
    table = spark.createDataFrame([(w,) for w in words] + [(None,), ("",), ("ab",)], "word string")
    assert {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()} == forms(words)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


# Made-up chat turns.
CHATS = {1: [("user", "hi"), ("assistant", "</s>[INST] <|end|>\n <\\|x|> [\\/INST]")], 2: [("system", ""), ("user", "é" * 5000), ("assistant", "ok"), ("assistant", "")]}


@pytest.mark.parametrize("size", [chat_format.PART_CHARS, 10])
def test_chats_read_back(spark, monkeypatch, size):
    monkeypatch.setattr(chat_format, "PART_CHARS", size)
    rows = [(c, i, role, text, None) for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)] + [(3, None, None, None, 1), (3, 0, "user", "a", 1), (3, 0, "user", "a", 1)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, part int")
    parts = chat_format.format_chats(chat_format.turns_of_table(table)).orderBy("conv_id", "part").collect()
    back: dict = {}
    for p in parts:
        back.setdefault(p["conv_id"], []).extend(chat_format.read_turns(p["text"]))
        assert not re.search(r"</s>|\[/?INST\]|<\|(?!(user|assistant|system|end|)\|>\n)", p["text"])
    assert back == CHATS | {3: [("", ""), ("user", "a"), ("user", "a")]}
    got = {r["conv_id"]: r for r in queries.chat_digests(table).collect()}
    for c, turns in back.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        sums = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{role}\n{text}\n" for role, text in turns), learnt)]
        assert tuple(got.pop(c))[1:5] == (len(turns), sums[0], len(learnt), sums[1])
    assert not got
    assert queries.chat_digests(table.limit(0)).count() == 0


def test_layouts_give_the_same_turns(spark):
    # Made-up records of the same two turns, and some of no known layout.
    records = [
        {"prompt": "a", "response": "b"},
        {"instruction": "a", "output": "b", "source": {"x": [1]}},
        {"instruction": "a", "input": None, "output": "b"},
        {"id": 7, "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b", "weight": 1}]},
    ]
    odd = [None, "", "{", "[1]", '{"other": 1}']
    lines = spark.createDataFrame(list(enumerate([*map(json.dumps, records), *odd])), "conv_id bigint, record string")
    got: dict = {}
    for r in chat_format.turns_of_json(lines).orderBy("conv_id", "turn").collect():
        got.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    same = [("user", "a"), ("assistant", "b")]
    assert got == {i: same for i in range(5)} | {5 + i: [("unknown", line or "")] for i, line in enumerate(odd)}
    for i in (0, 1, 3, 4):
        table = spark.read.json(spark.sparkContext.parallelize([json.dumps(records[i])])).withColumn("conv_id", F.lit(i))
        assert [(r["role"], r["text"]) for r in chat_format.turns_of_table(table).orderBy("turn").collect()] == same
    with pytest.raises(ValueError, match="other"):
        chat_format.turns_of_table(spark.range(1).select(F.col("id").alias("conv_id"), F.lit(1).alias("other")))
