"""Periodic runs, benchmark passages and conversation prefixes, against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from storepulse.llm import decontamination, prefix_trie, repeated_runs


def _runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        while start < len(same):
            end = start
            while same[end]:
                end += 1
            length = end - start + q
            part = words[start:start + length]
            if end > start and length >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((start, length, q))
            start = end + 1
    return sorted(found)


def test_runs_match_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(4)):
            words += ([rng.choice("abc") for _ in range(rng.randrange(1, 6))] * 8)[:rng.randrange(40)]
        assert repeated_runs.text_runs([w.encode() for w in words]) == _runs(words)


def test_runs_of_odd_documents(spark):
    texts = [None, "", " \n", "x " * 6, "x  " * 5, "so la\tla la la la la\nla so", "é b " * 5 + "c", "a b " * 30_000]
    rows = [(i, t, [1]) for i, t in enumerate(texts)] + [(None, texts[3], [2]), (3, texts[3], None)]
    table = spark.createDataFrame(rows, "doc_id int, text string, runs array<int>")
    found = repeated_runs.find_runs(table).collect()
    assert len(found) == len(rows)
    for row, (name, text, _) in zip(sorted(found, key=lambda r: (r["doc_id"] is None, r["doc_id"])),
                                    sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 60_000, 2)] if name == 7 else _runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert (row["doc_id"], row["n_words"], [tuple(r) for r in row["runs"]]) == (name, len(words), runs)
        assert row["collapsed_text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repeated_runs.find_runs(table.limit(0)).count() == 0


def _overlap(text: str | None, items: list) -> tuple[set[int], set[str]]:
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, names = words(text), set(), set()
    for name, other in items:
        theirs = words(other)
        width = min(10, len(theirs))
        for k in range(len(theirs) - width + 1 if theirs else 0):
            for i in range(len(own) - width + 1):
                if own[i:i + width] == theirs[k:k + width]:
                    hit |= set(range(i, i + width))
                    names |= {str(name)} - {"None"}
    return hit, names


def test_benchmark_passages_match_plain_search(spark):
    rng = random.Random(8)
    prose = [f"{rng.choice('XyÉz')}{rng.randrange(40)}" for _ in range(400)]
    # made-up benchmark: null, empty and short items, an id on two texts, a text without id, a long item
    items = [(1, None), (2, "--"), (3, "Two words"), (4, " ".join(prose[:25])), (4, "single"), (None, "no name here"),
             (5, " ".join(prose[20:300])), (6, " ".join(prose[5:16]))]
    docs = [None, "", "?!", "TWO-words, two", "a single", "no name here: no", ", ".join(prose[3:19]).upper().replace("É", "é"),
            " ".join(prose[290:310]), " ".join(["q", *prose[:9], "q", *prose[30:60]]), " ".join(prose * 3)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)] + [(6, docs[6], "x")], "doc_id int, text string, items string")
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, spans int")
    # one set of windows, and several that the documents pass in turn
    for limit in (decontamination.BLOCK_WORDS, 120):
        found = decontamination.find_benchmark_passages(table, benchmark, block_words=limit).collect()
        assert len(found) == len(docs) + 1
        for row in found:
            hit, names = _overlap(row["text"], items)
            assert {i for s in row["spans"] for i in range(s["start"], s["start"] + s["length"])} == hit
            assert row["items"] == sorted(names)
    none = decontamination.find_benchmark_passages(table, benchmark.limit(0)).collect()
    assert len(none) == len(found) and not any(r["spans"] or r["items"] for r in none)
    assert decontamination.find_benchmark_passages(table.limit(0), benchmark).count() == 0


def test_passages_are_cut_and_copied_documents_dropped(spark):
    leaked = " ".join(f"t{i}" for i in range(12))
    clean = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"({clean})\n{leaked}! Ünd so"), (2, leaked), (3, None), (4, clean), (None, "")]
    kept = decontamination.remove_benchmark_passages(
        spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame([(9, leaked.upper())], "item_id int, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, f"({clean})\n! Ünd so"), rows[2], rows[3], rows[4]], key=str)


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for name, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(name)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(node[-1][1]) * (len(members[node]) - 1) if node else 0)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(below[n]), leaves[n], saved[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items())


def test_prefix_trie_matches_plain_trie(spark, monkeypatch):
    rng = random.Random(2)
    # made-up chat turns: few different ones, so that prefixes are shared; one long conversation; silent ones
    say = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["", "hi", "ok then", "é" * 30]))
    talks = {c: [say() for _ in range(rng.randrange(5))] for c in range(-3, 120)}
    talks |= {200 + c: [("user", "same"), ("bot", "words")] for c in range(30)} | {300: [("u", str(k)) for k in range(500)]}
    rows = [(c, None if k == 0 else k, r or None, t or None, "x") for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    # with hardly any cells the sketch proves little, and with few children a node counts as crowded
    for cells, children in [(prefix_trie.MOST_CELLS, prefix_trie.MANY_CHILDREN), (1 << 15, 3)]:
        monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
        monkeypatch.setattr(prefix_trie, "MANY_CHILDREN", children)
        found = prefix_trie.prefix_trie(table, ids).collect()
        assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == _trie(talks)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_repeated_turns_stay_turns_of_their_own(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "a")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r["conv_id"], r["depth"], r["n_convs"], r["n_children"]) for r in found) == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)]
