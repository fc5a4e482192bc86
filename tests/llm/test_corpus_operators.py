"""The corpus operators on small tables that the tests build, against plain Python."""

from __future__ import annotations

import os
import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import bpe, decontamination, near_duplicates, neighbours, personal_data, quality, sharding, suffix_tree, token_store, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, at int, w string"


def prose(seed: int, n: int, syllables: str = "ka to mi ren sol va du pe") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty, one word, repeated texts, a long text, columns with clashing names."""
    texts = [None, "", " \n\t", "one", "One", prose(1, 60), prose(1, 60), prose(2, 4000), "É Σας <|endoftext|> don't\x85x 　日本 12 34", prose(3, 40)]
    return spark.createDataFrame([(i, t, None, None if i % 3 else "a", None, i, "w") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_store_round_trip(spark, docs, empty, tmp_path):
    store = token_store.write_store(docs, str(tmp_path / "a"), path("byte_bpe_50k.json"))
    rows = {r["key"]: r for r in token_store.read_ids(store, docs.select(F.col("doc_id").alias("key")).union(spark.range(900, 905))).collect()}
    assert len(rows) == docs.count()  # unknown keys are told by their fingerprint
    tokenizer, start = Tokenizer.from_file(path("byte_bpe_50k.json")), 0
    for row in docs.orderBy("doc_id").collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [0]
        got = rows[row["doc_id"]]
        assert (got["start"], got["n"], bytes(got["ids"])) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    nothing = token_store.write_store(empty, str(tmp_path / "b"), path("byte_bpe_50k.json"))
    assert token_store.read_ids(nothing, empty.select(F.col("doc_id").alias("key"))).count() == 0


def test_perfect_hash_is_minimal():
    codes = token_store._codes(np.arange(-500, 5000))
    assert sorted(token_store.slots(codes, *token_store.perfect_hash(codes))) == list(range(5500))


def test_word_bpe_equals_the_library(docs, empty):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    coder = bpe.coder(open(path("word_bpe_49k.json"), encoding="utf-8").read())
    for row in bpe.encode_documents(docs, path("word_bpe_49k.json")).join(docs, "doc_id").collect():
        assert row["ids"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert coder.decode(" ".join(map(str, row["ids"]))) == tokenizer.decode(row["ids"], skip_special_tokens=False)
    assert bpe.round_trip(empty, path("word_bpe_49k.json")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    draw = random.Random(5)
    base = prose(9, 200).split()
    for i in range(100, 160):  # copies with more and more edits
        words = list(base)
        for _ in range((i - 100) // 6):
            words[draw.randrange(len(words))] = f"x{i}"
        texts[i] = " ".join(words)
    sets = {k: (lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())((t or "").lower().split()) for k, t in texts.items() if k != 8}
    root = {k: k for k in sets}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    table = spark.createDataFrame([(k, texts[k]) for k in sets], "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.duplicate_groups(table).collect()}
    assert got == {k: (len(sets[k]), find(k)) for k in sets}
    assert {r["doc_id"] for r in near_duplicates.keep_first(table).collect()} == {k for k in sets if find(k) == k}
    assert near_duplicates.duplicate_groups(empty).count() == 0


def test_texts_of_common_lines_form_no_family(spark):
    lines, draw = [prose(i, 12) for i in range(80)], random.Random(6)
    rows = [(i, " ".join(draw.sample(lines, 8))) for i in range(1500)]
    rows += [(2000 + i, rows[i][1] + f" end{i}") for i in range(100)]
    signed = near_duplicates.signed(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = near_duplicates.families(signed.withColumnRenamed("doc_id", "own"))
    assert found.groupBy("root").count().agg(F.max("count")).head()[0] < 100
    alike = {r["node"]: r["root"] for r in found.collect()}
    assert all(alike[i] == alike[2000 + i] for i in range(100))


def test_links_at_the_limit_are_found(spark):
    # Each pair shares 300 of 400 shingles, in groups of words that no other pair has.
    rows = []
    for i in range(400):
        words = [f"w{i}x{n}" for n in range(354)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:304], *(f"v{i}x{n}" for n in range(50))]))]
    got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert got.where("component_id = doc_id - doc_id % 2").count() == 800


def test_suffix_tree_comes_close_to_the_source_of_unseen_text(spark, docs, empty):
    # The probability of each text is known: one of 12 syllables, each followed by a space one time in four.
    def made_up(seed: int) -> str:
        draw = random.Random(seed)
        return "".join(draw.choice("ka to mi ren sol va du pe lor bin tas gul".split()) + " " * (draw.random() < 0.25) for _ in range(300))

    training = spark.createDataFrame([(i, made_up(i)) for i in range(400)], "doc_id bigint, text string")
    unseen = spark.createDataFrame([(i, made_up(i)) for i in range(900, 940)], "doc_id bigint, text string")
    rows = suffix_tree.score_texts(unseen, training).collect()
    spaces = sum(made_up(i).count(" ") for i in range(900, 940))
    true = 40 * 300 * np.log10(1 / 12) + spaces * np.log10(0.25) + (40 * 300 - spaces) * np.log10(0.75)
    assert 1.03 * true < sum(r["score"] for r in rows) < 0.99 * true
    odd = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, training).collect()}
    assert len(odd) == docs.count() and odd[0]["n_tokens"] == odd[1]["n_tokens"] == odd[2]["n_tokens"] == 1
    assert all(np.isfinite(r["score"]) for r in odd.values())
    assert suffix_tree.score_texts(docs, empty).count() == docs.count()


def test_suffix_tree_keeps_a_rare_language_in_a_large_corpus(spark):
    # Made-up text: 10 MB in one language and 30 short texts in another.
    common = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(prose(3, 2000)).alias("text"))
    draw = random.Random(4)
    rare = [" ".join(draw.sample("żółwiątko łódeczką śnieżyście".split(), 3)) for _ in range(31)]
    training = common.unionByName(spark.createDataFrame(list(enumerate(rare[:30])), "doc_id bigint, text string"))
    got = suffix_tree.score_texts(spark.createDataFrame([(0, rare[30])], "doc_id bigint, text string"), training).head()
    assert got["score"] > -0.25 * len(rare[30].encode())


@pytest.mark.parametrize("shared", [suffix_tree.TREE_BYTES, 20_000, 0])
def test_suffix_tree_scores_equal_a_plain_one(spark, monkeypatch, shared):
    monkeypatch.setattr(suffix_tree, "TREE_BYTES", shared)
    texts = [prose(i, 200) for i in range(40)] + [None, "", "É ß  x"]

    def symbols_of(text: str | None) -> bytes:
        return b"\n" * suffix_tree.DEPTH + b" ".join((text or "").lower().encode().split()) + (b" " if (text or "").split() else b"") + b"\n"

    def steps(text: str | None):
        own = symbols_of(text)
        own = own[:-2] + b"\n" if own[-2:-1] == b" " else own
        return [(own[i - suffix_tree.DEPTH : i], own[i]) for i in range(suffix_tree.DEPTH, len(own))]

    seen: dict = {}
    for context, symbol in (step for text in texts for step in steps(text)):
        for length in range(suffix_tree.DEPTH + 1):
            own = seen.setdefault(context[suffix_tree.DEPTH - length :], {})
            own[symbol] = own.get(symbol, 0) + 1
    known: dict = {}

    def chance(context: bytes, symbol: int) -> float:
        if (context, symbol) not in known:
            below = chance(context[1:], symbol) if context else 1 / 256
            own = seen.get(context, {})
            total = sum(own.values())
            kept = not context or total >= suffix_tree.LEAST and gain(context, own, total) >= suffix_tree.GAIN
            known[context, symbol] = (own.get(symbol, 0) + suffix_tree.SMOOTH * below) / (total + suffix_tree.SMOOTH) if kept else below
        return known[context, symbol]

    def gain(context: bytes, own: dict, total: int) -> float:
        below = {s: chance(context[1:], s) for s in own}
        return sum(n * np.log((n + suffix_tree.SMOOTH * below[s]) / (total + suffix_tree.SMOOTH) / below[s]) for s, n in own.items())

    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    for row in suffix_tree.score_texts(table, table).collect():
        want = sum(np.log10(chance(*step)) for step in steps(texts[row["doc_id"]]))
        assert row["score"] == pytest.approx(want, rel=1e-5)


def test_suffix_tree_scores_a_large_batch_in_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": [prose(i, 1000) for i in range(1200)]})
    codes, times = np.unique(suffix_tree.windows(suffix_tree.symbols(batch.slice(0, 100))[0])[0], return_counts=True)
    levels, held = suffix_tree.grow(codes, times, [], suffix_tree.DEPTH + 1), np.ones(suffix_tree.BUCKETS, bool)
    tracemalloc.start()
    try:
        scores = np.concatenate([score for _, _, score, _ in suffix_tree.near_scores(batch, levels, held)])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(scores) == 1200 and (scores < 0).all()
    assert peak < 15 * batch.nbytes


def test_quality_on_held_out_rows(spark, docs, empty):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i, 60).split()), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    features = quality.features(table)
    model = quality.fit(features.where("doc_id < 100").join(table.select("doc_id", "label"), "doc_id"))
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in quality.score(features.where("doc_id >= 100"), model).collect())
    assert {r["doc_id"] for r in quality.keep_good(table, model, 0.3).collect()} == set(range(1, 200, 2))
    assert all(0 <= r["score"] <= 1 for r in quality.score(quality.features(docs), model).collect())
    nothing = quality.fit(quality.features(empty).withColumn("label", F.lit(1)))
    assert nothing.score(np.zeros((2, quality.WIDTH))).tolist() == [0.5, 0.5]


def test_toxic_words_are_found_with_offsets(spark, docs, empty):
    # Made-up text with made-up offensive words.
    rows = [(i, prose(i, 50) + " é" + (" Grobzak, " + "frump" if i % 4 == 0 else "") + " " + prose(-i, 20), int(i % 4 == 0)) for i in range(1, 600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    field = toxicity.train(table.drop("label"), table.where("doc_id < 400").select("doc_id", "label"))
    for row in toxicity.tag(table, field).join(table, "doc_id").where("doc_id >= 400").collect():
        assert (row["score"] >= 0.3) == bool(row["label"])
        assert [row["text"][s["start"] : s["end"]] for s in row["spans"]] == (["Grobzak", "frump"] if row["label"] else [])
    assert toxicity.tag(docs, field).count() == docs.count()
    none = toxicity.train(empty, table.select("doc_id", "label"))
    assert {r["score"] for r in toxicity.tag(docs, none).collect()} == {0.0}


def test_rare_forms_of_a_toxic_stem_are_found(spark):
    # Made-up text with a made-up offensive stem; hardly any of its forms occurs twice.
    rows = [(i, prose(i, 40) + (f" grobzak{prose(-i, 1)}" if i % 8 == 0 else "") + " grob " + prose(-i, 20), int(i % 8 == 0)) for i in range(1, 800)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    field = toxicity.train(table.drop("label"), table.where("doc_id < 500").select("doc_id", "label"))
    for row in toxicity.tag(table, field).join(table, "doc_id").where("doc_id >= 500").collect():
        assert (row["score"] >= 0.3) == bool(row["label"])
        assert all(row["text"][s["start"] : s["end"]].startswith("grobzak") for s in row["spans"])


def test_contamination_and_removal(spark, docs, empty):
    test = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(1, test), (2, "Kurz. und gut"), (3, None), (4, "--")], "item_id bigint, text string")
    extra = spark.createDataFrame([(50, f"Vor {test.upper()}! nach"), (51, "nicht kurz,und GUT so"), (52, test[6:40])], "doc_id bigint, text string")
    table = docs.select("doc_id", "text").unionByName(extra)
    got = {r["doc_id"]: r for r in decontamination.contamination(table, benchmark).collect()}
    assert len(got) == table.count()
    assert {k: (r["n_words"], r["n_hit"], r["items"]) for k, r in got.items() if r["n_hit"]} == {50: (13, 11, ["1"]), 51: (5, 3, ["2"])}
    left = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(table, benchmark).collect()}
    assert left == {r["doc_id"]: r["text"] for r in table.collect()} | {50: "Vor! nach", 51: "nicht so"}
    assert decontamination.contamination(table, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_personal_data_by_format_and_context(spark, docs, empty):
    # Made-up contact details.
    rows = [(i, f"é {prose(i, 3)} call me +1 (555) 010-{1000 + i} or a.b{i}@mail.example.com now") for i in range(20)]
    rows += [(30, "please call me 555-0199, thanks"), (31, "ip 10.0.0.1 999.1.1.1 card 4111 1111 1111 1111 and 4111 1111 1111 1112"), (32, "x" * 50_000 + "7" * 50_000), (33, "please call me A1B2C3D4 thanks")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in personal_data.redact(table).collect()}
    assert all(got[i] == f"é {prose(i, 3)} call me [phone] or [email] now" for i in range(20))
    assert got[30] == "please call me [phone], thanks"
    assert got[31] == "ip [ip] 999.1.1.1 card [card] and 4111 1111 1111 1112"
    assert got[32] == rows[-2][1]
    assert got[33] == "please call me [phone] thanks"
    assert personal_data.personal_spans(docs).count() == docs.count()
    assert personal_data.redact(empty).count() == 0


def test_personal_data_follows_chains_of_patterns(spark):
    # Made-up numbers: each phrase shares most of its identifiers with the one before.
    texts = [f"call me +1 (555) 010-{1000 + i} now" for i in range(40)]
    texts += [f"{words} id-{i} now" for words, first, last in (("call me", 1000, 1016), ("ring up", 1000, 1022), ("write to", 1016, 1024)) for i in range(first, last)]
    got = personal_data.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["text"] for r in got} == {"call me [phone] now", "ring up [phone] now", "write to [phone] now"}


def test_nearest_equals_brute_force_on_few_vectors(spark):
    random_state = np.random.default_rng(1)
    vectors = {i: random_state.normal(size=6).tolist() for i in range(60)}
    vectors[7] = vectors[8]
    odd = [(100, None), (101, [0.0] * 6), (102, [float("nan")] * 6), (103, [None] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in (0, 20, 40):
        order = sorted((-float((np.array(v) * vectors[q]).sum()), k) for k, v in vectors.items() if k != q)
        assert got.pop(q) == [k for _, k in order[:10]]
    assert not got
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_shards_follow_the_mixture(spark, docs, empty):
    rows = [(i, f"t{i}", "big" if i % 3 else f"s{i % 9}") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    placed = sharding.assign_shards(table, 7).join(table, "doc_id").collect()
    for shard in range(7):
        own = [r for r in placed if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own))) and len(own) in (128, 129)
        assert abs(sum(r["source"] == "big" for r in own) - 600 / 7) <= 3
    assert sharding.assign_shards(docs, 40).count() == docs.count()
    assert sharding.assign_shards(empty, 3).count() == 0


def test_unknown_pieces_are_encoded_when_looked_up():
    pieces = token_store.Pieces(open(path("byte_bpe_50k.json"), encoding="utf-8").read(), 2)
    assert pieces[" gr\u00fcn"] == pieces.pack(pieces.tokenizer.encode(" gr\u00fcn", add_special_tokens=False).ids)
