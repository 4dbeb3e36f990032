"""Operators on whole tables, against brute-force versions and exact round trips."""

from __future__ import annotations

import glob
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storepulse.llm import ngram_join, packing, source_mix, training_order, vector_search
from storepulse.llm.common import tokenizer_file
from storepulse.llm.tokens import WordEncoder
from storepulse.session import fresh_dir

TOKENIZER = tokenizer_file("word_bpe_49k.json")


def test_tokens_equal_the_tokenizers():
    odd = ["it's THE'RE.%% áb É!!", "don't\x1cx y\x1f", "<|endoftext|> a", "İI ΑΣ. ①² ½a 日本 é", "", None, " \n",
           "a b\u00a0c\u0085d", "'s x's's, 123abc..45", "\u0301 \u0301a", "K Å µ ß. ÿ! Ÿ. ×. é÷.", "a.\u200bb \x00 \x07.", "é." * 50]
    encoder = WordEncoder(TOKENIZER, max_pieces=20)
    for _ in range(3):  # learned, looked up, and after it forgot
        ids, ends = encoder.encode(pa.array(odd))
        for i, text in enumerate(odd):
            assert ids[ends[i]:ends[i + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def _near_copies() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "..!", "one two", "One, two.", None]
    for size in (30, 60, 200):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for changes in (0, 0, 1, 2, 3, 5, 9):
            words = list(base)
            for k in rng.sample(range(size), changes):
                words[k] = "new"
            texts.append(" ".join(words))
    return texts


def test_near_copies_match_all_pairs(spark, monkeypatch):
    texts = _near_copies()
    # small blocks, so that clusters are cut and blocks of different parts meet
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 3)
    rows = [(10 + i, t, 5) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + [rows[8]], "doc_id long, text string, n_links int")
    sets = [(i, set(ngram_join.shingles(t).tolist())) for i, t, _ in rows + [rows[8]]]
    links = {k: [j for j, other in enumerate(sets) if j != k and own[1] and other[1]
                 and len(own[1] & other[1]) >= 0.8 * len(own[1] | other[1])] for k, own in enumerate(sets)}
    name = [i for i, _ in sets]
    while (new := [min([name[k], *(name[j] for j in links[k])]) for k in links]) != name:
        name = new
    expected = sorted((i, name[k], len(links[k])) for k, (i, _) in enumerate(sets))
    found = ngram_join.link_near_copies(table)
    assert sorted(map(tuple, found.collect())) == expected
    kept = ngram_join.drop_near_copies(table).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(name))
    assert ngram_join.link_near_copies(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7), (200, 200)]
    found = dict(map(tuple, ngram_join.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_water_filling_clamps_and_shares_the_rest(spark):
    rows = [("a", 10, 5.0), ("b", 100, 5.0), ("c", 1000, 1.0), (None, 50, 2.0), ("d", 40, None), ("e", 0, 1.0)]
    target = {r["source"]: r["target"] for r in
              source_mix.water_fill(spark.createDataFrame(rows, "source string, size long, weight double")).collect()}
    assert target["a"] == 30 and target["b"] == 300 and target[None] == 150 and target["d"] == 0 and target["e"] == 0
    assert sum(target.values()) == pytest.approx(1200)


def test_mix_takes_whole_documents_near_the_target(spark):
    rows = [(i, "w " * (i % 50 + 1), "abc"[i % 3]) for i in range(600)] + [(600, None, None), (601, "x y", None), (601, "x y", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 8.0), ("b", 1.0), ("c", 1.0), (None, 1.0)], "source string, weight double")
    mix = source_mix.mix_sources(table, weights)
    found = mix.collect()
    assert len(found) == len(rows) and all(r["taken"] == r["size"] * r["copies"] and r["copies"] <= 3 for r in found)
    for source in "abc":
        own = [r for r in found if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, source_mix.mix_sources(table, weights).collect()), key=str)
    taken = source_mix.take_mix(table, mix).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in taken if r["doc_id"] < 600} == {r["doc_id"]: r["copies"] for r in found if r["copies"] and r["doc_id"] < 600}


def test_mix_comes_close_with_few_long_documents(spark):
    sizes = {"a": [900, 700, 410, 300, 150, 80, 40, 20, 10, 5], "b": [5000, *[7] * 300], "c": [1000] * 3, "d": [0, 0, 50]}
    rows = [(i, "w " * n, source) for i, (source, n) in enumerate((s, n) for s, own in sizes.items() for n in own)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 1.5)], "source string, weight double")
        found = source_mix.mix_sources(table, weights, seed=seed).collect()
        off = {s: abs(sum(r["taken"] for r in found if r["source"] == s) - next(r["target"] for r in found if r["source"] == s))
               for s in sizes}
        assert off["a"] <= 5 and off["b"] <= 7 and off["c"] <= 500 and off["d"] == 0
        assert len(found) == len(rows) and not any(r["copies"] for r in found if r["source"] == "d")


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 65, 400)
    window, offset = packing.best_fit(lengths, 64)
    rooms: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in rooms if r >= lengths[i]]
        if not fits:
            rooms.append(64)
        assert 64 - offset[i] == min(fits, default=64)
        rooms[rooms.index(64 - offset[i])] -= lengths[i]
    assert window.max() + 1 == len(rooms)


def test_packing_gives_back_every_document(spark):
    texts = [None, "", "a", "word " * 5000, *(f"text number {i} " * (i % 40) for i in range(300))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string").coalesce(2)
    pieces = packing.pack_documents(table, TOKENIZER, capacity=256).collect()
    encode = WordEncoder(TOKENIZER).tokenizer.encode
    ids: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids.setdefault(p["doc_id"], [])
        assert p["start"] == len(own)
        own.extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert ids == {i: encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    used: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == used.get(p["sequence_id"], 0)
        used[p["sequence_id"]] = p["offset"] + len(p["ids"]) // 4
    assert max(used.values()) <= 256
    padding = sum(256 - n for n in used.values() if n & (n - 1))
    assert padding <= 0.02 * sum(used.values())
    assert packing.pack_documents(table.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_feistel_permutes(n):
    order = training_order.feistel(np.arange(n), n, key=9)
    assert sorted(order) == list(range(n))
    if n >= 1000:
        assert abs(np.corrcoef(order, np.arange(n))[0, 1]) < 0.1
        assert (order != training_order.feistel(np.arange(n), n, key=10)).mean() > 0.9
        assert len(np.unique(np.diff(order))) > n / 4, "neighbours are not spread evenly"


def test_training_shards_round_trip(spark):
    texts = [None, "", *(f"some text {i} " * (i % 30 + 1) for i in range(200))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(3)
    sequences = training_order.cut_sequences(table, TOKENIZER, length=64)
    path = fresh_dir(spark, "shards")
    index = {r["slot"]: r for r in training_order.write_training_order(sequences, path, shard_records=10).collect()}
    encode = WordEncoder(TOKENIZER).tokenizer.encode
    stream = {i: encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert sorted(index) == list(range(len(index)))
    seen = 0
    for shard in range(-(-len(index) // 10)):
        (file,) = glob.glob(os.path.join(path, f"shard={shard}", "part-*"))
        with open(file, "rb") as handle:
            content = handle.read()
        rows = training_order.read_records(content, 64)
        assert (training_order.read_records(content, 64, start=len(rows) - 1) == rows[-1:]).all()
        for position, row in enumerate(rows):
            at = index[shard * 10 + position]
            first = stream[at["first_doc"]][at["first_start"]:][:at["n_tokens"]]
            assert row[:len(first)].tolist() == first and (row[at["n_tokens"]:] == 1).all()
            seen += at["n_tokens"]
    assert seen == sum(map(len, stream.values()))


def test_vector_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 150)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    rng = np.random.default_rng(2)
    # made-up: three tight groups, ties and exact copies, unequal lengths and unusable vectors
    base = rng.normal(size=(3, 8)) * 2
    rows = [(i, (base[i % 3] + rng.normal(size=8) * 0.05).round(2).tolist()) for i in range(600)]
    rows += [(600 + i, [1.0] * 8) for i in range(30)] + [(700, [3.0, 1.0]), (710, [])]
    bad = [(720, None), (730, [None, 1.0]), (740, [float("nan")] * 8), (750, [float("inf")]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + bad + [rows[10]], "vec_id long, embedding array<double>")
    ids = np.array([i for i, _ in rows])
    x = np.array([np.floor(np.array(v + [0.0] * (8 - len(v))) * 1024) for _, v in rows]).astype(np.int64)
    expected = []
    for q in np.flatnonzero(ids % 10 == 0):
        score = x @ x[q]
        best = [k for k in np.lexsort((ids, -score)) if ids[k] != ids[q]][:5]
        expected += [(ids[q], rank + 1, ids[k], score[k]) for rank, k in enumerate(best)]
    found = vector_search.search_top_k(table, F.col("id") % 10 == 0, k=5).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.search_top_k(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_near_queries_share_groups():
    groups = vector_search.query_groups({0: 15_000, 3: 5_000, 4: 1, 7: 50_000, 9: 10})
    assert groups == {0: (0, 1), 3: (0, 1), 4: (1, 1), 7: (2, 3), 9: (5, 1)}
    assert vector_search.query_groups({}) == {}


def test_blocks_go_only_to_the_queries_that_ask(spark, monkeypatch):
    """Made-up vectors in two far corners: no query needs the other corner's vectors."""
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    rng = np.random.default_rng(5)
    corner = lambda i: np.eye(2)[i % 2] * 100
    rows = [(i, (corner(i) + rng.normal(size=2) * 0.01).tolist()) for i in range(400)]
    same, other = (spark.sparkContext.accumulator(0) for _ in range(2))
    search = vector_search.DualTreeSearch

    def counting(queries, query_ids, floors, data, data_ids, k):
        apart = query_ids[:, None] % 2 != data_ids % 2
        same.add(int((~apart).sum()))
        other.add(int(apart.sum()))
        return search(queries, query_ids, floors, data, data_ids, k)

    monkeypatch.setattr(vector_search, "DualTreeSearch", counting)
    found = vector_search.search_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 5 == 0, k=3)
    assert {(r["query_id"] - r["vec_id"]) % 2 for r in found.collect()} == {0}
    assert same.value > 0 and other.value == 0


@pytest.mark.parametrize("sample", [4096, 60])
def test_vector_search_counts_a_repeated_id_once(spark, monkeypatch, sample):
    monkeypatch.setattr(vector_search, "SAMPLE", sample)
    rng = np.random.default_rng(4)
    # made-up: copies of long vectors, which are among the best of many queries, and ids with several vectors
    rows = [(i, rng.normal(size=6).round(2).tolist()) for i in range(300)]
    rows += [(i, [4 * c for c in rows[i][1]]) for i in range(1, 40)] * 3
    rows += [(7, (np.array(rows[7][1]) * 5 + rng.normal(size=6) * 0.1).round(2).tolist()) for _ in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    x = np.floor(np.array([v for _, v in rows]) * 1024).astype(np.int64)
    ids = np.array([i for i, _ in rows])
    expected = []
    for q in range(0, 300, 10):
        score = (x @ x[ids == q].T).max(axis=1)
        best = sorted((-score[ids == i].max(), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    found = vector_search.search_top_k(table, F.col("id") % 10 == 0, k=5).collect()
    assert sorted(map(tuple, found)) == expected
