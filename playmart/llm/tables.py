"""Spark helpers shared by the corpus operators."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import scratch_location


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    It is computed once, later steps start from the files, and losing an
    executor costs no recomputation of what came before.
    """
    path = scratch_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_min(df: DataFrame, key: str, value: str, least: int = 2, spread: int = 64) -> DataFrame:
    """Rows whose ``key`` occurs at least ``least`` times, with ``group_min``, ``group_max`` and ``group_rows``.

    Both sides of the join are spread over ``spread`` salts, so a key that
    holds a large part of all rows is worked on by as many tasks.  Rows with
    a null key are left out.
    """
    salted = df.where(F.col(key).isNotNull()).withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(spread)))
    part = salted.groupBy(key, "_salt").agg(F.min(value).alias("_min"), F.max(value).alias("_max"),
                                              F.count(F.lit(1)).alias("_rows"))
    whole = (part.groupBy(key)
             .agg(F.min("_min").alias("group_min"), F.max("_max").alias("group_max"), F.sum("_rows").alias("group_rows"),
                  F.collect_list("_salt").alias("_salts"))
             .where(F.col("group_rows") >= least))
    back = whole.select(key, "group_min", "group_max", "group_rows", F.explode("_salts").alias("_salt"))
    return salted.join(back, [key, "_salt"]).drop("_salt")


def text_digest(text: str):
    """16 bytes that stand for a text; null for a null text."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def as_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` as one column ``row`` beside the given ones, whatever its own columns are called.

    ``select("row.*")`` gives the documents back.
    """
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       *(value.alias(name) for name, value in columns.items()))
