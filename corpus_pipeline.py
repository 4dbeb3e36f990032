"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept and is written to
the shared work folder before the next one starts, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import ngram_join, packing, quality_classifier, quality_rules, queries, source_mix
from storepulse.llm.common import number_rows, read_table, stage, tokenizer_file


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier finds likelier bad than good."""
    model = quality_classifier.fit_quality_model(queries.labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(quality_classifier.quality_score(F.col("text"), model, spark) >= 0.5)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    rows, row = number_rows(docs, "numbered-documents")
    verdicts = quality_rules.apply_quality_rules(rows, read_table(spark, sf_dir, "labels"), carry=[row])
    return rows.join(verdicts.where("not kept").select(row), row, "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights."""
    return source_mix.take_mix(docs, source_mix.mix_sources(docs, queries.source_weights(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", apply_rules),
    ("n-gram Jaccard join", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` to pieces of packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
