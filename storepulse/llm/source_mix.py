"""Mixing sources to target weights with a limit on repetition.

Capped water-filling: every source gets its weight's share of the total; a
source that would have to be repeated more than ``max_epochs`` times is
clamped there and what it cannot take is shared among the others by weight,
until none is above its limit.  Documents are then taken whole: as many full
passes as the target holds, and one more time for a seeded choice of
documents that makes up the fraction.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_name, stage

#: Each source is dealt into so many slots by a seeded hash of the document id;
#: some of the slots are taken once more.
SLOTS = 4096
#: A slot with more than this share of its source is decided before the others.
LARGE = 1 / 512
#: So many choices of slots are compared, each leaving out one more of the first slots.
TRIES = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]++")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` (double) to ``sources`` (source, size, weight).

    The targets add up to the sum of all sizes, as far as the limits allow.  A
    round computes one level (target per unit of weight) for the sources not
    clamped yet; only that number reaches the driver.  Sources of no positive
    weight get nothing.
    """
    limit, share = F.col("size") * max_epochs, F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    total = sources.agg(F.sum("size")).first()[0] or 0
    level = 0.0
    while True:
        full = (share * level >= limit) & (share > 0)
        left = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(share))).first()
        if not left[1] or (reached := (total - left[0]) / left[1]) <= level * (1 + 1e-12):
            break
        level = reached
    return sources.withColumn("target", F.least(share * level, limit).cast("double"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has the columns source and weight; null is a source like any
    other.  Returns id, source, size (words), source_size, target, copies (int, at most
    ``max_epochs``) and taken (words, repeats counted) for every row of
    ``docs``.  The slots taken once more are chosen to come close to the target:
    large ones first, then the others in seeded order, each if it still fits.
    The same documents and seed give the same mix.  Null and empty texts have size 0; sources without
    a weight are not taken.
    """
    # equal rows of one id share a slot; a null id has one as well
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(SLOTS)).cast("int")
    sized = stage(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              word_count(F.col(text_col)).alias("size"), slot.alias("slot")), "mix-sizes")
    by_slot = sized.groupBy("source", "slot").agg(F.sum("size").alias("size"))
    sources = by_slot.groupBy("source").agg(
        F.sum("size").alias("size"), F.sort_array(F.collect_list(F.struct("slot", "size"))).alias("slots"))
    large = lambda x: x["size"] > F.col("size") * LARGE
    by_size = F.transform(F.sort_array(F.transform(F.filter("slots", large), lambda x: F.struct(x["size"], x["slot"])), False),
                          lambda x: F.struct(x["size"].alias("size"), x["slot"].alias("slot")))
    others = F.transform(F.filter("slots", lambda x: ~large(x)), lambda x: F.struct(x["size"].alias("size"), x["slot"].alias("slot")))
    sources = sources.withColumn("slots", F.concat(by_size, others))
    of = weights.select(F.col("source").cast("string").alias("of"), F.col("weight").cast("double").alias("weight"))
    weighed = stage(sources.join(of, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-sources")
    plan = water_fill(weighed, max_epochs).withColumn("passes", F.col("target") / F.greatest("size", F.lit(1))) \
        .withColumn("whole", F.floor(F.col("passes") + 1e-9).cast("int"))
    plan = plan.withColumn("missing", F.col("target") - F.col("whole") * F.col("size"))
    fits = lambda total, x: (F.col("missing") > 0) & (total + x["size"] <= F.col("missing"))
    # what fits, and the smallest slot that does not: it is taken as well when that comes nearer
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(None).cast("struct<size:bigint,slot:int>").alias("next"))
    step = lambda s, x: F.struct(F.when(fits(s["sum"], x), s["sum"] + x["size"]).otherwise(s["sum"]).alias("sum"),
                                 F.when(fits(s["sum"], x), s["next"]).otherwise(F.least(s["next"], x)).alias("next"))

    def outcome(skip: Column, s: Column) -> Column:
        off, over = F.col("missing") - s["sum"], s["sum"] + s["next"]["size"] - F.col("missing")
        return F.struct(F.least(off, over).alias("off"), skip.alias("skip"),
                        F.when((over < off) & (F.col("missing") > 0), s["next"]["slot"]).alias("extra"))

    rest = lambda skip: F.slice("slots", skip + 1, F.size("slots"))
    tries = F.transform(F.sequence(F.lit(0), F.least(F.size("slots"), F.lit(TRIES)) - 1),
                        lambda skip: F.aggregate(rest(skip), start, step, lambda s: outcome(skip, s)))
    plan = plan.withColumn("best", F.array_min(tries))
    none = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<int>").alias("again"))
    keep = lambda s, x: F.when(fits(s["sum"], x), F.struct(
        (s["sum"] + x["size"]).alias("sum"), F.array_append(s["again"], x["slot"]).alias("again"))).otherwise(s)
    again = F.concat(F.aggregate(rest(F.col("best.skip")), none, keep)["again"], F.array_compact(F.array("best.extra")))
    plan = plan.withColumn("again", again)
    # one row per slot, so that a source with most of the documents is joined in many parts
    copies = lambda slots, more: F.transform(slots, lambda x: F.struct(
        x.alias("nth"), F.least(F.col("whole") + more, F.lit(max_epochs)).alias("copies")))
    plan = plan.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target", F.inline(F.concat(
        copies(F.col("again"), 1), copies(F.array_except("slots.slot", "again"), 0))))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("nth")))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` says.

    ``mix`` is the result of ``mix_sources``; rows that share id and source also
    share their number of copies.  All columns of ``docs`` are kept."""
    times = mix.groupBy(F.col(id_col).alias("id"), F.col("source")).agg(F.max("copies").alias("copies")).where("copies > 0")
    same = (docs[id_col].eqNullSafe(times["id"])) & docs[source_col].cast("string").eqNullSafe(times["source"])
    nth = free_name(docs, "_nth")
    return docs.join(times, same).select(
        *[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), times["copies"])).alias(nth)).drop(nth)
