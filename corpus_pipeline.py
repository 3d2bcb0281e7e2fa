"""From raw documents to a training mix, one written table per stage.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of the documents table.  Columns that no stage needs may have any
name and keep their values.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentryline.llm import decontaminate, language, lines, mixing, simhash
from sentryline.llm.columns import keep_apart
from sentryline.llm.texts import word_count
from sentryline.session import scratch_path
from sentryline.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def using(*columns: str) -> Callable[[Stage], Stage]:
    """Marks a stage that needs only these columns of its documents; others can't clash with what it adds."""
    def with_columns(stage: Stage) -> Stage:
        @wraps(stage)
        def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
            return keep_apart(docs, list(columns), lambda seen: stage(spark, seen, sf_dir))

        return run_stage

    return with_columns


@using("doc_id", "text", "lang")
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those unlike every language that the table names."""
    found = language.identify(docs, language.train(docs), docs.columns)
    return found.where(F.col("likeness") >= language.LEAST_LIKENESS).select(docs.columns)


@using("doc_id", "text")
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of three or more lines that occur in an earlier document out of the texts."""
    return lines.drop_repeated_lines(docs).select(docs.columns)


@using("doc_id", "text")
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=3)


@using("text")
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of whose words at least a twentieth repeat benchmark items."""
    found = decontaminate.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~decontaminate.is_contaminated()).select(docs.columns)


@using("doc_id", "text", "source")
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or cuts sources to their target weights: one row per document and epoch.

    The epoch's number is in ``epoch``, or in ``new_epoch`` if documents have a column of that name.
    """
    return mixing.write_out(mixing.mix_sources(docs.withColumn("size", word_count(F.col("text")))))


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
