"""Document quality from labelled lines.

A linear-chain conditional random field marks every line good or bad from its
own features and those of the lines beside it.  The length-weighted share of
good text, put on the scale of the document labels, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import line_crf
SYMBOLS = "#*$%&<>"
#: What ``line_features`` measures, each as a share between 0 and 1 but for the length.
FEATURES = ("length", "symbols", "bars", "capitals", "stutter", "exclamations", "digits", "short_words", "repeated_line")


@dataclass
class QualityModel:
    """The line model, and the logistic curve from a document's share of bad
    text to the probability of label 1."""
    lines: line_crf.LineCrf
    level: float
    slope: float


def _measure(line: str, seen: set[str]) -> tuple[float, ...]:
    words = line.split()
    n = max(len(words), 1)
    repeated = bool(words) and line in seen
    seen.add(line)
    return (np.log1p(len(words)), min(1.0, sum(map(line.count, SYMBOLS)) / n), min(1.0, line.count("|") / n),
            sum(map(str.isupper, words)) / n, sum(map(eq, words, islice(words, 1, None))) / n,
            min(1.0, line.count("!") / n),
            sum(map(str.isdigit, words)) / n, sum(len(w) < 3 for w in words) / n, float(repeated))


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines (own, of the line before, of the line after, and
    a constant), the number of lines of each text, and the lines' lengths.

    Lines without words are left out; a null or empty text, or one of white
    space alone, counts as a single empty line.
    """
    own, lengths, sizes = [], [], []
    for text in texts:
        seen: set[str] = set()
        lines = [x for x in (text or "").split("\n") if x and not x.isspace()] or [""]
        own.extend(_measure(x, seen) for x in lines)
        sizes.extend(len(x) for x in lines)
        lengths.append(len(lines))
    own, lengths = np.array(own).reshape(-1, len(FEATURES)), np.array(lengths, np.int64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(lengths)
    before[(ends - lengths)[lengths > 0]], after[ends - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), lengths, np.array(sizes, float)


def bad_share(model: line_crf.LineCrf, features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Share of each document's text that stands in bad lines."""
    bad, weight = 1 - line_crf.good_lines(model, features, lengths), np.maximum(sizes, 1)
    starts = np.cumsum(lengths) - lengths
    return np.add.reduceat(bad * weight, starts) / np.add.reduceat(weight, starts)


def fit_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                      max_docs: int = 4000, max_lines: int = 400) -> QualityModel:
    """Learn from documents labelled 1 (good) or 0.

    At most about ``max_docs`` documents, chosen by a hash of the text, are
    learned from, equal ones once; those of more than ``max_lines`` lines teach
    nothing.  Only their line features reach the driver.  Every line first
    takes its document's label.  As bad documents also hold good lines, the
    lines that a first model finds good in them, but for each one's worst
    line, are then labelled good and the model is fitted again.  Other or null
    labels are skipped; without labels every document scores one half.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"),
                           F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, max_docs / max(rows.count(), 1))
    rows = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
            .where(F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) < max_lines)
            .withColumn("key", F.xxhash64("text")).dropDuplicates(["key", "label"]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                x, _, sizes = line_features([text])
                yield pa.RecordBatch.from_arrays([pa.array([label], pa.int32()), pa.array([x.tobytes()]),
                                                  pa.array([sizes.tobytes()])], names=["label", "x", "sizes"])

    sample = rows.mapInArrow(measure, "label int, x binary, sizes binary").toPandas().sort_values(["label", "x"])
    width = 3 * len(FEATURES) + 1
    if sample.empty:
        return QualityModel(line_crf.LineCrf(np.zeros(width), np.zeros((2, 2)), np.ones(width)), 0.0, 0.0)
    x = np.frombuffer(b"".join(sample["x"])).reshape(-1, width)
    sizes = np.frombuffer(b"".join(sample["sizes"]))
    lengths = sample["sizes"].map(len).to_numpy() // 8
    labels = sample["label"].to_numpy()
    of_line = np.repeat(labels, lengths)
    model = line_crf.fit(x, of_line, lengths)
    good = line_crf.good_lines(model, x, lengths)
    worst = np.repeat(np.minimum.reduceat(good, np.cumsum(lengths) - lengths), lengths)
    model = line_crf.fit(x, np.where((good > 0.5) & (good > worst), 1, of_line), lengths)
    return QualityModel(model, *_logistic(bad_share(model, x, lengths, sizes), labels))


def _logistic(share: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Level and slope of P(label 1) = 1 / (1 + exp(-(level + slope * share))),
    by Newton steps with a small penalty that keeps separable labels finite."""
    x, theta = np.stack([np.ones_like(share), share], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ theta))
        theta += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(2), x.T @ (labels - p) - 0.05 * theta)
    return float(theta[0]), float(theta[1])


def quality_score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """The score (0 to 1, higher is better) of a text column.

    Whole texts are read; null and empty texts are scored as one empty line.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        shares = [bad_share(shared.value.lines, *line_features(texts[k:k + 500].tolist()))
                  for k in range(0, len(texts), 500)]
        share = np.concatenate(shares) if shares else np.empty(0)
        return pd.Series(1 / (1 + np.exp(-(shared.value.level + shared.value.slope * share))))

    return score(text.cast("string"))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and score of every row of ``docs``; repeated rows get the same score
    each, and other columns are not read."""
    return docs.select(id_col, quality_score(F.col(text_col), model, docs.sparkSession).alias("score"))
