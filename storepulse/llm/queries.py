"""Every corpus operator applied to the tables of one input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from . import (decontamination, language_id, license_scan, ngram_join, packing, quality_classifier, quality_rules,
               source_mix, training_order, url_filter, vector_search)
from .common import dense_index, id_remainder, read_table, tokenizer_file
from .url_filter import Rule

#: Hosts and path starts that are allowed or blocked whatever their terms.
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Weights of the sources in code point order, repeated from the start as needed.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return vector_search.search_top_k(read_table(spark, sf_dir, "embeddings"), F.col("id") % 100 == 0)


def quality_rules_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    return quality_rules.apply_quality_rules(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return ngram_join.link_near_copies(read_table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document, with places of the license phrases."""
    found = license_scan.scan_licenses(read_table(spark, sf_dir, "documents"))
    places = F.flatten("places")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.array_max(F.transform("matches", lambda m: m["containment"]))
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        listed(F.col("phrase_labels")).alias("base_labels"),
        listed(F.concat("phrase_labels", F.transform("matches", lambda m: m["label"]))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"), "matches")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def source_weights(docs: DataFrame) -> DataFrame:
    """source and weight: ``SOURCE_WEIGHTS`` dealt out in the sources' code
    point order, null last."""
    order = F.col("source").asc_nulls_last()
    sources = dense_index(docs.select("source").distinct().repartitionByRange(order).sortWithinPartitions(order),
                          "nth", "sources")
    return sources.select("source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)),
                                                 (F.col("nth") % len(SOURCE_WEIGHTS) + 1).cast("int")).alias("weight"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    docs = read_table(spark, sf_dir, "documents")
    return source_mix.mix_sources(docs, source_weights(docs))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and quality of the documents that have a label."""
    return docs.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id").select("text", "quality")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids teaches nothing."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    labelled = labelled_texts(docs.where(~held_out), read_table(spark, sf_dir, "labels"))
    scores = quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids teaches nothing."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of the documents stands in the packed sequences, with
    a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def training_order_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as shuffled training shards to the shared work
    folder and return the index of the order."""
    sequences = training_order.cut_sequences(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return training_order.write_training_order(sequences, fresh_dir(spark, "training-shards"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and in which of its items."""
    found = decontamination.find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
