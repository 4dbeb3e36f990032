"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a table of log probabilities, one row per hash bucket and one
column per language.  It is small (``BUCKETS`` x languages) and broadcast;
documents are scored in numpy, a batch at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices

#: Hash buckets of the n-grams of two and three characters.
BUCKETS = 1 << 14
_LETTER = re.compile(r"[^\W\d_]")
_GAP = "\0\0"


@dataclass
class LanguageModel:
    """``log_prob[bucket, language]`` and the log share of each language."""
    languages: list[str]
    log_prob: np.ndarray
    prior: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all 2-grams and 3-grams of the lower-cased texts, as an array
    (2, positions), and the position at which each text starts.

    Two zero characters stand before each text and after the last, so the
    n-grams see where a text starts and ends and none spans two texts.
    """
    lowered = [t.lower() for t in texts]
    starts = np.cumsum([0] + [len(t) + len(_GAP) for t in lowered[:-1]], dtype=np.int64)
    codes = np.frombuffer((_GAP + _GAP.join(lowered) + _GAP).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    two = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
    three = (two ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.stack([(two * np.uint32(0x165667B1)) >> shift, three >> shift]).astype(np.int64), starts


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       docs_per_language: int = 5000) -> LanguageModel:
    """Count n-grams of labelled documents and turn them into log probabilities.

    Learns from about ``docs_per_language`` documents of each language, chosen
    by a hash of the text, so the model does not grow with the corpus.  Rows
    with a null text or language teach nothing.  Languages are a closed set of
    codes.  Without any labelled row the model knows no language.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                langs = np.searchsorted(languages, part.column("lang").to_pylist())
                buckets, starts = ngram_buckets(part.column("text").to_pylist())
                owner = np.repeat(langs, np.diff(np.append(starts, buckets.shape[1])))
                totals += np.bincount((owner * BUCKETS + buckets).ravel(),
                                      minlength=totals.size).reshape(totals.shape)
        lang, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(totals[lang, bucket])],
                                         names=["lang", "bucket", "n"])

    # the sample is bounded, so a few tasks suffice and few partial counts move
    counts = (chosen.repartition(12).mapInArrow(count, "lang long, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((BUCKETS, len(languages)))
    table[counts["bucket"], counts["lang"]] = counts["n"]
    table += 0.5
    total = sum(sizes.values())
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32),
                         np.log([sizes[k] / total for k in languages]).astype(np.float32))


def score_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability;
    ``und`` and 0 for a null text, one without letters, or an empty model."""
    known = [bool(t and model.languages and _LETTER.search(t)) for t in texts]
    names, score = ["und"] * len(texts), np.zeros(len(texts))
    used = [t for t, k in zip(texts, known) if k]
    if used:
        buckets, starts = ngram_buckets(used)
        logs = np.stack([np.add.reduceat(column[buckets[0]] + column[buckets[1]], starts, dtype=np.float64)
                         for column in model.log_prob.T], axis=1) + model.prior
        best = logs.argmax(axis=1)
        score[np.flatnonzero(known)] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        for i, b in zip(np.flatnonzero(known), best):
            names[i] = model.languages[b]
    return names, score


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """id, lang_pred and score (0 to 1) for every row of ``docs``.

    Whole texts are scored.  Repeated rows get the same result each; columns
    other than the id and the text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                names, scores = score_texts(part.column("text").to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["id", "lang_pred", "score"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)
