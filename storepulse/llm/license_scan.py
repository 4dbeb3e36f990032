"""License scan: license phrases, and runs of words that hold a known notice.

A text states a notice where a run of its words, at most ``SPARE`` longer than
the notice and across any line breaks, holds at least ``threshold`` of the
notice's distinct words.  Texts are cut into blocks that overlap by the longest
such run, so each run lies in one block whole.  All blocks with enough words of
a notice are found by an exact set-similarity join: words are put in one global
order, rarest first, and a match must share one of the first few words of both
sides (prefix filter), have enough words (length filter), and still be able to
reach the threshold from where the shared word stands (positional filter).
Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, stage


class Phrase(NamedTuple):
    """Consecutive words that name a license."""
    text: str
    label: str


class Notice(NamedTuple):
    """A sentence by which texts state their license."""
    text: str
    label: str


PHRASES = (
    Phrase("gnu general public license", "gpl"),
    Phrase("apache license", "apache"),
    Phrase("cc by", "cc-by"),
    Phrase("mit license", "mit"),
)

NOTICES = (
    Notice("All rights reserved", "all-rights-reserved"),
    Notice("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    Notice("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    Notice("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    Notice("This work is licensed under the GNU General Public License, version 3", "gpl"),
    Notice("Licensed under the Apache License, Version 2.0", "apache"),
    Notice("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    Notice("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    Notice("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    Notice("This is free and unencumbered software released into the public domain", "public-domain"),
)

#: So many other words may stand among those of a notice.
SPARE = 2
#: ASCII characters that part words, but for the line feed.
_BETWEEN = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]++"


def words_of(text: str) -> list[str]:
    """The words of a short text: runs of a-z, 0-9 and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _places(words: Column, phrase: Sequence[str]) -> Column:
    """Word numbers at which the words of ``phrase`` stand one after another."""
    here = lambda w, i: F.forall(F.array(w == phrase[0], *(F.get(words, i + k) == x for k, x in enumerate(phrase) if k)),
                                 lambda x: F.coalesce(x, F.lit(False)))
    return F.array_compact(F.transform(words, lambda w, i: F.when(here(w, i), i)))


def _least(notice: Notice, threshold: float) -> int:
    """How many distinct words of the notice a match holds at least."""
    return ceil(threshold * len(set(words_of(notice.text))) - 1e-9)


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def read_words(docs: DataFrame, notices: Sequence[Notice], phrases: Sequence[Phrase], threshold: float,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: row, id, n_words, places (of each phrase), and known:
    the words that stand in notices, in order (at, line, token)."""
    vocabulary = sorted({w for n in notices for w in words_of(n.text)})
    plain = F.regexp_replace(ascii_lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), _BETWEEN, " ")
    lines = docs.select(F.col(id_col).alias("id"), plain.alias("plain"))
    # only texts that hold the longest word of a phrase are cut into words for it
    some = _any([F.contains("plain", F.lit(max(words_of(p.text), key=len))) for p in phrases])
    cut = F.when(some, F.filter(F.split("plain", r"[ \n]+"), lambda w: w != "")).otherwise(F.array().cast("array<string>"))
    # a match lacks too few words of its notice to lack all of these
    telling = {w for n in notices for own in [sorted(set(words_of(n.text)), key=lambda w: (-len(w), w))]
               for w in own[:len(own) - _least(n, threshold) + 1]}
    words = F.flatten(F.transform(F.split("plain", "\n"), lambda line, i: F.transform(
        F.filter(F.split(line, " "), lambda w: w != ""), lambda w: F.struct(i.alias("line"), w.alias("token")))))
    numbered = F.transform(words, lambda w, i: F.struct(i.alias("at"), w["line"].alias("line"), w["token"].alias("token")))
    known = F.when(_any([F.contains("plain", F.lit(w)) for w in sorted(telling)]),
                   F.filter(numbered, lambda w: w["token"].isin(vocabulary)))
    return (lines.withColumn("words", cut)
            .select("id", F.regexp_count("plain", F.lit(r"[^ \n]++")).cast("long").alias("n_words"),
                    F.array(*(_places(F.col("words"), words_of(p.text)) for p in phrases)).alias("places"),
                    F.coalesce(known, F.array().cast("array<struct<at:int,line:int,token:string>>")).alias("known"))
            .withColumn("row", F.monotonically_increasing_id()))


def match_notices(texts: DataFrame, notices: Sequence[Notice], threshold: float) -> DataFrame:
    """All places where a text states a notice: row, notice (its number), label
    and runs (array of at, end, line and shared, in order; none overlap).

    ``texts`` has row and known, as ``read_words`` returns them.
    """
    sets = [set(words_of(n.text)) for n in notices]
    counts = {r["token"]: r["count"] for r in
              texts.select(F.explode("known.token").alias("token")).groupBy("token").count().collect()}
    order = {w: i for i, w in enumerate(sorted(set().union(*sets), key=lambda w: (counts.get(w, 0), w)))}
    need = [_least(n, threshold) for n in notices]
    reach = [len(words_of(n.text)) + SPARE for n in notices]
    entries = [F.struct(F.lit(order[w]).alias("token"), F.lit(k).alias("notice"), F.lit(at).alias("at"),
                        F.lit(need[k]).alias("need"), F.lit(reach[k]).alias("reach"), F.lit(notices[k].label).alias("label"),
                        F.array(*(F.lit(order[x]) for x in s)).alias("all"), F.array(*map(F.lit, s)).alias("names"))
               for k, s in enumerate(sets)
               for at, w in enumerate(sorted(s, key=order.get)[:len(s) - need[k] + 1])]
    index = texts.sparkSession.range(1).select(F.inline(F.array(*entries)))
    rank = F.create_map(*(F.lit(x) for item in order.items() for x in item))
    # a run starts in the first half of one block, and no run is longer than half a block
    half = max(reach)
    blocks = texts.where(F.size("known") >= min(need)).select("row", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("known"), F.lit(half)), lambda start: F.slice("known", start, 2 * half))).alias("block"))
    ordered = blocks.select("row", "block", F.array_sort(F.transform(
        F.array_distinct("block.token"), lambda t: F.element_at(rank, t))).alias("own"))
    prefix = F.slice("own", F.lit(1), F.greatest(F.size("own") - min(need) + 1, F.lit(0)))
    most = 1 + F.least(F.size("own") - F.col("pos") - 1, F.size("all") - F.col("at") - 1)
    pairs = (ordered.select("row", "block", "own", F.posexplode(prefix).alias("pos", "token"))
             .join(index, "token").where(most >= F.col("need"))
             .where(F.size(F.array_intersect("own", "all")) >= F.col("need"))
             .select("row", "notice", "label", "need", "reach", "names", "block",
                     F.explode(F.slice("block", 1, half)).alias("first")))
    # from each word of the notice on: its words within reach, up to the last one that is new
    near = F.filter("block", lambda w: (w["at"] >= F.col("first.at")) & (w["at"] < F.col("first.at") + F.col("reach"))
                    & F.array_contains("names", w["token"]))
    runs = (pairs.where(F.array_contains("names", F.col("first.token"))).withColumn("near", near)
            .withColumn("kinds", F.array_distinct("near.token")).where(F.size("kinds") >= F.col("need"))
            .withColumn("n", F.array_position("near.token", F.element_at("kinds", -1)).cast("int"))
            # a first word that comes again is not where the notice starts
            .where(~F.array_contains(F.slice("near.token", F.lit(2), F.col("n") - 1), F.col("first.token")))
            .select("row", "notice", "label", F.struct(
                F.col("first.at").alias("at"), F.element_at("near", F.col("n"))["at"].alias("end"),
                F.col("first.line").alias("line"), F.size("kinds").alias("shared")).alias("run")))

    def part(kept: Column, run: Column) -> Column:
        """Of runs that overlap the fullest stays, or else the first."""
        last = F.get(kept, F.size(kept) - 1)
        return (F.when((F.size(kept) == 0) | (run["at"] > last["end"]), F.concat(kept, F.array(run)))
                .when(run["shared"] > last["shared"], F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(run)))
                .otherwise(kept))

    none = F.array().cast("array<struct<at:int,end:int,line:int,shared:int>>")
    return (runs.groupBy("row", "notice", "label").agg(F.sort_array(F.collect_set("run")).alias("runs"))
            .withColumn("runs", F.aggregate("runs", none, part)))


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, phrases: Sequence[Phrase] = PHRASES,
                  threshold: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices in every row of ``docs``.

    Returns id, n_words, places (array, for each phrase the word numbers at
    which it stands), phrase_labels and matches (array of line, label and
    containment: the line in which a notice starts, and the share of its distinct
    words that stand there).  A null text counts as empty and has neither.  Repeated rows are scanned each.
    """
    rows = stage(read_words(docs, notices, phrases, threshold, id_col, text_col), "license-words")
    sizes = F.array(*(F.lit(len(set(words_of(n.text)))) for n in notices))
    found = (match_notices(rows.select("row", "known"), notices, threshold)
             .select("row", "label", F.get(sizes, F.col("notice")).alias("size"), F.explode("runs").alias("run"))
             .groupBy("row", F.col("run.line").alias("line"), "label")
             .agg(F.max(F.col("run.shared") / F.col("size")).alias("containment"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("line", "label", "containment"))).alias("matches")))
    named = F.array(*(F.when(F.size(F.col("places")[k]) > 0, p.label) for k, p in enumerate(phrases)))
    none = F.array().cast("array<struct<line:int,label:string,containment:double>>")
    return (rows.drop("known").join(found, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", "places",
                    F.array_distinct(F.array_compact(named)).alias("phrase_labels"),
                    F.coalesce("matches", none).alias("matches")))
