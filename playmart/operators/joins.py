"""Joins used by the star schema.

No join here forces a strategy.  Catalyst and adaptive execution pick a
broadcast when the measured size of a side is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and fall back to a
sort-merge join otherwise; skewed partitions (a few very popular songs) are
split at run time by the adaptive skew-join rule.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_songs(plays: DataFrame, songs: DataFrame,
                keys: tuple[tuple[str, str], ...] = (("artist", "artist_name"), ("song", "title")),
                how: str = "inner") -> DataFrame:
    """Pair each play with every song row equal on all key pairs, byte for byte.

    NULL never matches.  A play matching several song rows yields one row per
    match; ``how='left'`` keeps unmatched plays with NULL song columns.
    """
    cond = None
    for left, right in keys:
        c = plays[left] == songs[right]
        cond = c if cond is None else cond & c
    return plays.join(songs, cond, how)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a fact to a dimension on one shared key column, keeping both sides' other columns."""
    return fact.join(dim, key, how)


def join_star(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join a fact to several dimensions, each on its own shared key column."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def null_safe_anti_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``cols`` equal no row of ``right`` (NULLs compare equal)."""
    r = right.select(*cols).distinct()
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[c])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_anti")


def spread_join(rows: DataFrame, table: DataFrame, keys: list[tuple[str, str]], spread: int = 16) -> DataFrame:
    """Inner equality join in which the rows of one key go to up to ``spread`` tasks.

    For streams, whose joins adaptive execution does not split: each row draws
    one of ``spread`` numbers by its contents, and ``table`` is there once for
    each number.
    """
    numbered = rows.withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    copies = table.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    cond = numbered["__part"] == copies["__copy"]
    for left, right in keys:
        cond &= numbered[left] == copies[right]
    return numbered.join(copies, cond).drop("__part", "__copy")
