"""The corpus operators over whole landed tables, one row per document, page or query.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentryline.llm import (decontaminate, language, lines, mixing, modelling, neighbours, pages, quality, search,
                            sharding, simhash)
from sentryline.llm.texts import fold, word_count
from sentryline.session import scratch_path
from sentryline.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items; contaminated from a twentieth of its words."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("words").alias("n_words"), F.col("hit_words").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, radius=3)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def repeated_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus."""
    return lines.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a model of four fifths of those with a known one."""
    docs = read_table(spark, base_dir, "documents")
    model = language.train(docs.where(fold("doc_id", 5) != 0))
    return language.identify(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, by a model of three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.train(docs, read_table(spark, base_dir, "labels").where(fold("doc_id", 4) != 2))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, with scores learned from the pages that mark their article."""
    table = read_table(spark, base_dir, "pages")
    return pages.extract(table, pages.train(table), ["page_id", "url"]).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document's text is, by a language model of four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold("doc_id", 5) == 1
    return modelling.score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth vector."""
    return neighbours.search(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), k=10)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written to eight shards of nearly equal size, with their place and a checksum of their text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    written = sharding.write_shards(sharding.assign_shards(docs, shards=8), scratch_path(spark, "shards"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
