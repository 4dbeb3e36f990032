"""URL filter: domain rules first, then a weighted vocabulary of URL terms.

A rule names a host and a path start and fits that host with all its
subdomains.  A url that no rule fits is judged by its terms: one strict term
rejects it, soft terms reject it once enough different ones stand in it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower


class Rule(NamedTuple):
    """``host`` and its subdomains, for paths that start with ``path``."""
    verdict: str
    host: str
    path: str


#: Terms that reject a url on their own.
STRICT_TERMS = ("casino", "cialis", "escorts", "hentai", "porn", "pornhub", "viagra", "warez", "xxx")
#: Terms that also stand in harmless urls; several different ones reject.
SOFT_TERMS = ("adult", "bet", "bets", "bonus", "cheap", "crack", "dating", "farm", "free", "jackpot", "keygen",
              "loans", "nude", "pharmacy", "pills", "poker", "replica", "sex", "slots", "spam", "torrent", "win")


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def url_terms(url: str | None, strict: tuple[str, ...] = STRICT_TERMS,
              soft: tuple[str, ...] = SOFT_TERMS) -> tuple[int, int]:
    """Number of strict hits and of different soft terms in one url.

    A hit counts only as a whole word: the characters beside it are no
    letters or digits, so ``essex`` holds no ``sex``.  Percent-encoded
    characters count as what they stand for.
    """
    text = unquote(url or "").lower()
    n_strict, soft_found = 0, set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(text) if text else ():
        start = end - len(term)
        if (start >= 0 and text[start].isalnum()) or (end + 1 < len(text) and text[end + 1].isalnum()):
            continue
        if is_strict:
            n_strict += 1
        else:
            soft_found.add(term)
    return n_strict, len(soft_found)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.

    The rules are a short list of the caller's own and become one expression.
    Of rules equally long, the one with the longer host wins.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(none, *(F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"),
                                                        F.lit(r.verdict).alias("verdict"))) for r in ordered))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url",
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               min_soft: int = 2) -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule, verdict
    (``allow`` or ``block``), strict_hits, soft_hits.

    A null or empty url has no host, fits no rule and is allowed.  Repeated
    rows are judged each; other columns of ``pages`` are not read.
    """
    @F.pandas_udf("struct<strict:int,soft:int>")
    def terms(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([url_terms(u, strict, soft) for u in urls], columns=["strict", "soft"])

    host, path = host_and_path(F.col("url"))
    found = (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
             .select("id", host.alias("host"), path.alias("path"), terms("url").alias("terms")))
    by_terms = F.when((F.col("terms.strict") > 0) | (F.col("terms.soft") >= min_soft), "block").otherwise("allow")
    return (found.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
            .select(F.col("id").alias(id_col), "host", "path", F.col("by_rule.rule").alias("rule"),
                    F.coalesce("by_rule.verdict", by_terms).alias("verdict"),
                    F.col("terms.strict").alias("strict_hits"), F.col("terms.soft").alias("soft_hits")))
