"""Window operators: numbering, latest row per key and runs of equal values.

Filtering ``row_number() == 1`` lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so a listener with a large share of
all rows sends at most one row per map partition across the network.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, partition: list[str], order: list[Column], name: str = "rank",
                bucket: Column | None = None, descending: bool = False) -> DataFrame:
    """Number rows 1, 2, ... within each partition in the given order.

    With ``bucket`` (an integer expression that never decreases along
    ``order``, or never increases when ``descending``), rows are numbered per
    (partition, bucket) and each bucket adds the number of rows in the
    partition's earlier buckets, taken from a small table of bucket counts.
    A partition holding a large share of all rows is then spread over many
    tasks instead of one.
    """
    if bucket is None:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
    rows = df.withColumn("__bk", bucket)
    local = rows.withColumn("__local", F.row_number().over(
        Window.partitionBy(*partition, "__bk").orderBy(*order)))
    counts = rows.groupBy(*partition, "__bk").agg(F.count(F.lit(1)).alias("__n"))
    bucket_order = F.col("__bk").desc() if descending else F.col("__bk").asc()
    before = Window.partitionBy(*partition).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition, "__bk", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    keys = [*partition, "__bk"]
    cond = None
    for k in keys:
        c = local[k].eqNullSafe(offsets[k])
        cond = c if cond is None else cond & c
    out = local.join(offsets, cond).select(
        *[local[c] for c in df.columns], (offsets["__off"] + local["__local"]).cast("int").alias(name))
    return out


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first whole row per key under ``order`` (newest first when ordered descending)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def value_runs(df: DataFrame, key: str, ts: str, tie: str, value: str,
               bucket_size: int = 3_600_000) -> DataFrame:
    """Maximal runs of equal ``value`` in each key's rows ordered by (ts, tie); one row per run.

    Returns key, ``run_no`` (1-based, in order), value, ``first_ts``,
    ``last_ts`` and ``rows``; NULL is a value of its own.  A key's rows never
    go through one task: rows are sorted per (key, time bucket of
    ``bucket_size`` ts units) and collapsed into local runs in one pass; a
    window over those few local runs per key then joins neighbours that
    continue across bucket edges.  Only the local runs are shuffled by key.
    """
    b = F.floor(F.col(ts) / F.lit(bucket_size)).cast("long")
    w = Window.partitionBy(key, "__b").orderBy(F.col(ts), F.col(tie).asc_nulls_first())
    first = F.row_number().over(w) == 1
    starts = F.when(first | ~F.lag(value).over(w).eqNullSafe(F.col(value)), 1).otherwise(0)
    rows = (df.select(*dict.fromkeys([key, ts, tie, value])).withColumn("__b", b)
              .withColumn("__start", starts)
              .withColumn("__local", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    local = rows.groupBy(key, "__b", "__local").agg(
        F.max(F.struct(F.col(value).alias("v"))).alias("__v"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("rows"))
    per_key = Window.partitionBy(key).orderBy("__b", "__local")
    prev = F.lag("__v").over(per_key)
    local = local.withColumn("__s", F.when(prev.isNull() | ~prev["v"].eqNullSafe(F.col("__v")["v"]), 1)
                                     .otherwise(0))
    local = local.withColumn("run_no", F.sum("__s").over(per_key.rowsBetween(Window.unboundedPreceding, 0))
                             .cast("int"))
    return local.groupBy(key, "run_no").agg(
        F.max("__v")["v"].alias(value), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), F.sum("rows").cast("long").alias("rows"))


def latest_so_far(df: DataFrame, key: str, ts: str, value: str, name: str, bucket_size: int = 86_400_000) -> DataFrame:
    """Add ``name``: the greatest non-NULL ``value`` among a key's rows up to and including each row's ``ts``.

    With values that begin with their time, that is the latest one.  Rows are
    sorted per (key, time bucket of ``bucket_size`` ts units); what earlier
    buckets leave comes from one summary row per bucket, so a key's rows never
    go through one task.
    """
    rows = df.withColumn("__b", F.floor(F.col(ts) / F.lit(bucket_size)).cast("long"))
    before = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(key, "__b").agg(F.max(value).alias("__top"))
               .select(F.col(key).alias("__k"), F.col("__b").alias("__kb"), F.max("__top").over(before).alias("__carried")))
    own = F.max(value).over(Window.partitionBy(key, "__b").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("__own", own)
            .join(carried, F.col(key).eqNullSafe(F.col("__k")) & F.col("__b").eqNullSafe(F.col("__kb")))
            .select(*df.columns, F.coalesce("__own", "__carried").alias(name)))
