"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

Every document gets a few signals (shares of symbols, repeats, capitals ...).
For each stratum, labelled documents propose sets of cutoffs, from loose to
strict, and *other* labelled documents test them: a set is certified when an
exact binomial test shows that it rejects at most ``max_loss`` of the good
documents.  Within a stratum the sets are tested in a fixed order up to the
first failure; across strata the error rate is divided by their number.  So
all guarantees hold together with probability ``1 - error``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice
from math import exp, lgamma, log, log1p
from operator import eq

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, stage

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_stutters")
#: Signals of the rules: each the ratio of two counts; high values are bad.
SIGNALS = {"symbols": ("n_symbols", "n_words"), "repeats": ("n_repeat_words", "n_words"),
           "capitals": ("n_upper_words", "n_words"), "stutter": ("n_stutters", "n_words")}
#: Sets of cutoffs, from the loosest to the strictest: the share of proposing good
#: documents beyond each cutoff, and a factor by which the cutoff is then widened.
LEVELS = ((0.0, 2.0), (0.0, 1.0), (0.001, 1.0), (0.002, 1.0), (0.005, 1.0), (0.01, 1.0), (0.02, 1.0))
#: No cutoff lies below this, however clean the good documents are.
LEAST_CUTOFF = 0.05


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words that stand in a window of ``window`` words found at
    least twice in the text; the first occurrence counts too."""
    runs = list(zip(*(islice(words, k, None) for k in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen, covered, end = Counter(runs), 0, 0
    for start, run in enumerate(runs):
        if seen[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one whole text; all zero for a null text.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return, which is how ``bytes.split`` cuts.
    """
    if not text:
        return (0,) * len(COUNTS)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), sum(map(bytes.isupper, words)),
            sum(map(eq, words, islice(words, 1, None))))


def count_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                stratum_col: str = "lang", carry: Sequence[str] = ()) -> DataFrame:
    """id, stratum, the columns ``carry`` and the ``COUNTS`` (long) of every row of ``docs``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"),
                       F.col(text_col).cast("string").alias("text"), *carry)
    given = ("id", "stratum", *carry)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = zip(*map(text_counts, part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, given), *(pa.array(c, pa.int64()) for c in found)], names=[*given, *COUNTS])

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in given]
    return rows.mapInArrow(count, ", ".join([*kinds, *(f"{c} long" for c in COUNTS)]))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(at most ``k`` of ``n``) when each happens with probability ``p``."""
    if k >= n:
        return 1.0
    term = lambda i: lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p)
    top = min(k, int(n * p))
    total, peak = 0.0, term(top)
    for way in (range(top, -1, -1), range(top + 1, k + 1)):
        for i in way:
            part = exp(term(i) - peak)
            total += part
            if part < 1e-17 * total:
                break
    return min(1.0, exp(peak) * total)


def choose_cutoffs(counts: DataFrame, labels: DataFrame, max_loss: float = 0.05, error: float = 0.05,
                   id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """One row per stratum with certified cutoffs: stratum, level, loss_bound_p
    and ``cut_<signal>`` for every signal.

    ``counts`` is what ``count_texts`` returns, without documents that other
    rules reject.  ``labels`` gives 1 (good) or 0; rows with null or
    contradicting labels are not used.  A third of the labelled documents (by a
    hash of the id) propose cutoffs, the others test them.  Among the
    certified sets the one that best tells bad from good is taken, the
    loosest if several do.  Strata without certified cutoffs have no row.
    """
    marks = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("label in (0, 1)").groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
             .where("label = most").drop("most"))
    ratio = lambda s: F.col(SIGNALS[s][0]) / F.greatest(F.col(SIGNALS[s][1]), F.lit(1))
    known = stage(counts.join(marks, "id").select(
        "stratum", "label", (F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(3)) == 0).alias("proposes"),
        *(ratio(s).alias(s) for s in SIGNALS)), "rule-labels")
    points = F.array(*(F.lit(1 - beyond) for beyond, _ in LEVELS))
    factors = F.array(*(F.lit(factor) for _, factor in LEVELS))
    widened = lambda cuts: F.zip_with(cuts, factors, lambda cut, f: F.greatest(cut * f, F.lit(LEAST_CUTOFF)))
    proposed = (known.where("proposes and label = 1").groupBy("stratum")
                .agg(*(F.percentile_approx(s, points, F.lit(10000)).alias(f"cuts_{s}") for s in SIGNALS))
                .select("stratum", *(widened(f"cuts_{s}").alias(f"cuts_{s}") for s in SIGNALS)))
    levels = proposed.select("stratum", F.posexplode(F.arrays_zip(*(f"cuts_{s}" for s in SIGNALS)))) \
        .select("stratum", F.col("pos").alias("level"), *(F.col(f"col.cuts_{s}").alias(f"cut_{s}") for s in SIGNALS))
    # one row per labelled document: how many of the sets of cutoffs, loosest first, let it pass
    by_stratum = proposed.withColumnRenamed("stratum", "of")
    passes = [F.forall(F.array(*(F.col(s) <= F.col(f"cuts_{s}")[k] for s in SIGNALS)), lambda x: x)
              for k in range(len(LEVELS))]
    tested = (known.join(by_stratum, F.col("stratum").eqNullSafe(F.col("of")))
              .groupBy("stratum").agg(
                  F.sum(F.expr("int(label = 1 and not proposes)")).alias("n"),
                  F.sum(F.expr("int(label = 1 and proposes)")).alias("n_good"),
                  F.sum(F.expr("int(label = 0 and proposes)")).alias("n_bad"),
                  F.array(*(F.sum(((F.col("label") == 1) & ~F.col("proposes") & ~p).cast("int")) for p in passes))
                  .alias("lost"),
                  F.array(*(F.sum(((F.col("label") == 1) & F.col("proposes") & ~p).cast("int")) for p in passes))
                  .alias("good_hit"),
                  F.array(*(F.sum(((F.col("label") == 0) & F.col("proposes") & ~p).cast("int")) for p in passes))
                  .alias("bad_hit")))
    alpha = error / max(proposed.count(), 1)

    @F.pandas_udf("struct<level:int,p:double>")
    def certify(n: pd.Series, n_good: pd.Series, n_bad: pd.Series, lost: pd.Series, good_hit: pd.Series,
                bad_hit: pd.Series) -> pd.DataFrame:
        found = []
        for size, good, bad, k, g, b in zip(n, n_good, n_bad, lost, good_hit, bad_hit):
            best = (None, None, 0.0)
            for level in range(len(LEVELS)):
                p = binomial_tail(int(k[level]), int(size), max_loss)
                if p > alpha:
                    break
                gain = b[level] / max(bad, 1) - g[level] / max(good, 1)
                if gain > best[2]:
                    best = (level, p, gain)
            found.append(best[:2])
        return pd.DataFrame(found, columns=["level", "p"]).astype({"level": "Int32", "p": "float64"})

    chosen = tested.select(F.col("stratum").alias("of"), certify("n", "n_good", "n_bad", "lost", "good_hit", "bad_hit")
                           .alias("c")).select("of", F.col("c.level").alias("chosen"), F.col("c.p").alias("loss_bound_p"))
    return levels.join(chosen, F.col("stratum").eqNullSafe(F.col("of")) & (F.col("level") == F.col("chosen"))) \
        .drop("of", "chosen")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                        max_loss: float = 0.05, error: float = 0.05, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang", carry: Sequence[str] = ()) -> DataFrame:
    """id, the columns ``carry``, the ``COUNTS``, base_failed, kept and failed_signals for every row of ``docs``.

    The base rules reject a document of fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent repeated words.  The rest is
    rejected when a signal lies above its stratum's certified cutoff.  A null
    text has no words and fails the base rules; rows with a null stratum form
    a stratum of their own; a stratum without certified cutoffs rejects
    nothing.  Repeated rows are judged each.
    """
    counts = stage(count_texts(docs, id_col, text_col, stratum_col, carry), "text-counts").withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    cutoffs = choose_cutoffs(counts.where("not base_failed"), labels, max_loss, error, id_col) \
        .withColumnRenamed("stratum", "of")
    above = [F.when(F.col(a) / F.greatest(F.col(b), F.lit(1)) > F.col(f"cut_{s}"), s) for s, (a, b) in SIGNALS.items()]
    return (counts.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .withColumn("failed_signals", F.array_compact(F.array(*above)))
            .select(F.col("id").alias(id_col), *carry, *COUNTS, "base_failed",
                    (~F.col("base_failed") & (F.size("failed_signals") == 0)).alias("kept"), "failed_signals"))
