"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder and covers whole tables and
whole texts.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import toxicity
from playmart.llm.near_duplicates import near_duplicates
from playmart.llm.packing import packed_sequences
from playmart.llm.phrase_index import benchmark_matches, phrase_index
from playmart.llm.quality_rules import quality_verdicts
from playmart.llm.quality_votes import fit, scored
from playmart.llm.repeated_passages import repeated_passages
from playmart.llm.shards import shuffled_shards
from playmart.llm.tables import text_digest
from playmart.llm.token_files import read_tokens, write_tokens
from playmart.llm.url_rules import GENERAL_RULES, UrlRule, judged_pages
from playmart.llm.web_archive import capture_history, read_archives, write_archives
from playmart.session import scratch_location
from playmart.sources.tables import read_table


def vocabulary_path(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, its fit to a public vocabulary, and the verdict."""
    return quality_verdicts(read_table(spark, data_dir, "documents"),
                            vocabulary_path("piece_bpe_32k.model")).drop("node", "lang").withColumnRenamed("id", "doc_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document, named by its smallest doc_id."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "class_size", "keeper")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that begin anywhere else."""
    docs = read_table(spark, data_dir, "documents")
    cut = repeated_passages(docs).drop("text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    whole = docs.select("doc_id", text_digest("text").alias("node"), size.alias("n_bytes"),
                        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.`to` - s.`from`)")
    none = F.lit(0).cast("bigint")
    return whole.join(cut, "node", "left").select(
        "doc_id", "n_bytes", F.coalesce(removed, none).alias("n_removed"),
        F.when(F.col("spans").isNull(), none).otherwise(F.size("spans")).alias("n_spans"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"))


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each document, and the words they cover."""
    found = benchmark_matches(phrase_index(read_table(spark, data_dir, "documents")),
                              read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("bigint").alias("n_near_items"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences that hold each document's characters."""
    return packed_sequences(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in 40 shards whose sizes differ by one document at most."""
    placed = shuffled_shards(read_table(spark, data_dir, "documents"), shards=40)
    text = F.coalesce("record.text", F.lit(""))
    return placed.select(
        "record.doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged capture history of all pages, read back from the archives written for them."""
    path = scratch_location(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return capture_history(read_archives(spark, path)).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", "range", "position")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the compressed token files, read back from them."""
    path = scratch_location(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path).withColumnRenamed("id", "doc_id")


#: Hosts with the beginning of a path, and what holds for them.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
              "com/de/": "block"}


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the site rule that says so."""
    rules = [UrlRule(f"||{site}", verdict, site) for site, verdict in SITE_RULES.items()]
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judged_pages(pages, [*rules, *GENERAL_RULES]).select("page.page_id", "host", "path", "rule", "verdict")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score; every fifth id, by its CRC-32, is held out of the training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, labels, training=~held_out)
    return scored(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score; every fifth id, by its CRC-32, is held out of the training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, labels, training=~held_out)
    return toxicity.scored(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "flagged")
