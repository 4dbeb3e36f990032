"""Operators on single documents and urls, against plain Python versions."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from storepulse.llm import language_id, license_scan, line_crf, quality_classifier, quality_rules, url_filter
from storepulse.llm.url_filter import Rule

# made-up texts with the odd cases: null, empty, white space, repeats, other spaces, long
TEXTS = [None, "", " \n\t ", "one", "a b c d e a b c d e", "x\ny\nx\n\ny \ny", "a\u00a0b c\x0bd\x0c e|f #$ <g>",
         "same line here\n" * 4, "w " * 300, " ".join(f"w{i % 40}" for i in range(3000)), "É ÀB ÇD!! ß"]
DOCS = "doc_id long, text string, lang string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[4], (None, "no id", "de", None)], DOCS)


def test_text_counts_match_plain_counting():
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = defaultdict(list)
        for k in range(len(words) - 4):
            runs[tuple(words[k:k + 5])].append(k)
        repeated = {j for starts in runs.values() if len(starts) > 1 for k in starts for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        found = dict(zip(quality_rules.COUNTS, quality_rules.text_counts(text)))
        assert found["n_words"] == len(words)
        assert found["word_chars"] == sum(map(len, words))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found["n_repeat_words"] == len(repeated)
        assert found["n_dup_lines"] == len(lines) - len(set(lines))


def test_binomial_tail_is_exact():
    from math import comb
    for k, n, p in [(0, 10, 0.1), (3, 50, 0.05), (49, 50, 0.5), (50, 50, 0.5), (0, 0, 0.2), (7, 400, 0.05)]:
        exact = sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(min(k, n) + 1))
        assert quality_rules.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_quality_rules_reject_symbols_and_spare_good_text(spark):
    # made-up: good and bad documents alternate; every text has 20 different words
    text = lambda i, end: " ".join(f"w{i}x{k}{end if k % 2 else ''}" for k in range(20))
    rows = [(i, text(i, "%%" if i % 2 else ""), "en") for i in range(900)] + [(900, text(900, "%%"), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(900)] + [(3, None), (None, 1)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(table, labels).collect()}
    assert all(kept[i] == (i % 2 == 0) for i in range(900))
    assert kept[900], "a stratum without labels rejects nothing"


def test_quality_rules_without_labels_and_on_odd_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_rules.apply_quality_rules(docs, labels).collect()
    assert len(found) == docs.count()
    assert all(r["kept"] != r["base_failed"] for r in found)
    assert quality_rules.apply_quality_rules(docs.limit(0), labels).count() == 0


def test_rules_drop_the_rejected_rows_only(spark, small_dir):
    good = " ".join(f"word{chr(97 + i)}" for i in range(20))
    rows = [(None, good, None), (None, "too short", None), (-5, good, None), (-5, "short as well", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.apply_rules(spark, table, small_dir)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2]], key=str)


def test_license_phrases_and_notices(spark):
    texts = ["the MIT License, mit license", "gnu general\npublic license cc by cc by", "Licensed under CC BY-NC 4.0.",
             "licence cc\x00by mit-license", None, "", "mit licenses", "ALL other rights are reserved",
             "reserved, rights all\nelse"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(table).collect()}
    for i, text in enumerate(texts):
        words = license_scan.words_of(text or "")
        assert found[i]["n_words"] == len(words)
        for phrase, places in zip(license_scan.PHRASES, found[i]["places"]):
            own = phrase.text.split()
            assert places == [k for k in range(len(words)) if words[k:k + len(own)] == own]
        # every line against every notice
        exact = {(n, notice.label) for n, line in enumerate((text or "").split("\n")) for notice in license_scan.NOTICES
                 if len((t := set(license_scan.words_of(notice.text))) & set(license_scan.words_of(line))) >= 0.9 * len(t)}
        assert {(m["line"], m["label"]) for m in found[i]["matches"]} == exact


def test_notices_across_lines_and_scattered_words(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software"
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted"
    filler = " ".join(f"w{i}" for i in range(50))
    far = f"all {filler} rights {filler} reserved"
    cases = {mit: [(0, "mit")], bsd: [(0, "bsd")], far: [], f"{far} all rights reserved": [(0, "all-rights-reserved")],
             "all the rights of the author are reserved": [],
             f"of\n{mit}\n{bsd}": [(1, "mit"), (3, "bsd")], "Permission\n" + mit[11:]: [(0, "mit")],
             "All rights reserved\n" * 30: [(i, "all-rights-reserved") for i in range(30)]}
    # wherever in the text a notice starts, among words that notices use as well
    cases |= {"to any of " * k + "\n" + mit: [(1, "mit")] for k in range(1, 30)}
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = license_scan.scan_licenses(table).orderBy("doc_id").collect()
    assert [[(m["line"], m["label"]) for m in r["matches"]] for r in found] == list(cases.values())


def test_url_rules_and_terms(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "a.com", "/x/"), Rule("allow", "w.a.com", "/x/")]
    cases = {"http://A.com/x/1?q#f": ("a.com", "/x/1", "a.com/x/", "block"), "https://w.a.com/x/": ("w.a.com", "/x/", "w.a.com/x/", "allow"),
             "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"), "http://b.com": ("b.com", "", None, "allow"),
             "http://free-bets.org/": ("free-bets.org", "/", None, "block"), "http://free-free.org/": ("free-free.org", "/", None, "allow"),
             "http://essex.org/casinos": ("essex.org", "/casinos", None, "allow"), "ftp://x.org?casino": ("x.org", "", None, "block"),
             "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "x://y://z/": ("y:", "//z/", None, "allow"),
             "http://x.org/a%20b?q=buy%20viagra": ("x.org", "/a%20b", None, "block"),
             "http://x.org/%70orn": ("x.org", "/%70orn", None, "block"), "http://x.org/%C3%A9porn": ("x.org", "/%C3%A9porn", None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == list(cases.values())


def test_language_model_tells_languages_apart(spark, docs):
    # made-up words of two invented languages
    rng = np.random.default_rng(0)
    text = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(20))
    rows = [(i, text(["ka", "to", "mi"]) if i % 2 else text(["sch", "ung", "eit"]), "k" if i % 2 else "s") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(table.where("doc_id < 150"))
    found = language_id.identify_languages(table.where("doc_id >= 150"), model).collect()
    assert all(r["lang_pred"] == ("k" if r["doc_id"] % 2 else "s") and 0 <= r["score"] <= 1 for r in found)
    odd = language_id.identify_languages(docs.select("doc_id", "text"), model).collect()
    assert len(odd) == docs.count() and {r["lang_pred"] for r in odd if r["doc_id"] in (0, 1, 2)} == {"und"}
    empty = language_id.fit_language_model(table.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_languages(table, empty).collect()} == {"und"}


def test_crf_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    lengths, links = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    score = rng.normal(size=8)
    good, pairs, log_z = line_crf.marginals(score, links, lengths)
    start, total = 0, 0.0
    for n in lengths:
        weights, mass = np.zeros(n), 0.0
        for code in range(2 ** n):
            y = [(code >> k) & 1 for k in range(n)]
            w = np.exp(sum(score[start + k] for k in range(n) if y[k]) + sum(links[a, b] for a, b in zip(y, y[1:])))
            weights, mass = weights + w * np.array(y), mass + w
        assert good[start:start + n] == pytest.approx(weights / mass)
        start, total = start + n, total + np.log(mass)
    assert log_z == pytest.approx(total)
    assert pairs.sum() == pytest.approx((lengths - 1).sum())


def test_quality_classifier_learns_held_out_documents(spark, docs):
    # made-up: bad documents shout or repeat one word, and may begin with a good line
    good = lambda i: "\n".join(" ".join(f"w{i}{k}{j}" for j in range(8)) for k in range(4))
    bad = lambda i: good(i).split("\n")[0] + "\n" + ("STOP!! " * 60 if i % 4 == 1 else f"w{i} " * 60)
    rows = [(i, bad(i) if i % 2 else good(i), 1 - i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit_quality_model(table.where("doc_id < 200"))
    found = quality_classifier.score_quality(table.where("doc_id >= 200"), model).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in found)
    odd = quality_classifier.score_quality(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    unlearned = quality_classifier.fit_quality_model(table.limit(0))
    assert {r["score"] for r in quality_classifier.score_quality(docs, unlearned).collect()} == {0.5}
