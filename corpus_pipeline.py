"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, drops or cuts some
of them, and hands the rest on with the same columns.  The last stage says
where in which training sequence each document's characters go.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.near_duplicates import one_of_each
from playmart.llm.packing import packed_sequences
from playmart.llm.phrase_index import without_benchmark
from playmart.llm.quality_rules import good_documents
from playmart.llm.queries import vocabulary_path
from playmart.llm.repeated_passages import without_repeats
from playmart.llm.tables import stored
from playmart.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs, vocabulary_path("piece_bpe_32k.model"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return one_of_each(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes, that occur more than once; n_chars follows the text."""
    return _measured(without_repeats(docs, words=51))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words of a benchmark item in a row."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed_sequences(docs).withColumnRenamed("id", "doc_id")


STAGES = [("quality rules", quality), ("near duplicates", near_dedup), ("repeated passages", passage_dedup),
          ("benchmark matches", decontaminate), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
