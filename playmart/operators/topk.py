"""Top-k and sorting helpers.

``top_k`` becomes ``TakeOrderedAndProject``: every partition keeps its own k
best rows and only those reach the final merge.  ``top_k_per_group`` filters
on ``row_number`` so Spark applies a partial ``WindowGroupLimit`` before the
shuffle.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first k rows under ``order``; give a total order to make ties repeatable."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k in ``rank_name``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def sort_multi_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort ascending on several keys, NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
