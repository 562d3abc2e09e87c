"""Dealing a corpus out to training shards in random order, with a two-pass external shuffle.

The first pass scatters the documents by a seeded hash into buckets that fit a
task's memory.  The second shuffles each bucket (Fisher-Yates) and writes it.
Bucket after bucket gives one random order of all documents, which is cut into
shards of equal length.
"""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.tables import stored
from playmart.session import scratch_location


def shuffled_order(tickets: np.ndarray, seed: int, bucket: int) -> np.ndarray:
    """A random order of one bucket's rows that depends only on their tickets, the seed and the bucket."""
    order = np.argsort(tickets, kind="stable")
    np.random.Generator(np.random.PCG64([seed, bucket])).shuffle(order)
    return order


def _shuffle(total: int, shards: int, seed: int):
    def run(rows: pa.Table) -> pa.Table:
        bucket = rows.column("bucket")[0].as_py()
        order = shuffled_order(rows.column("ticket").to_numpy(), seed, bucket)
        place = rows.column("before")[0].as_py() + np.arange(len(order))
        shard = (place * shards + shards - 1) // total if total else place
        shard = np.where(shard * total // shards > place, shard - 1, shard)
        return pa.table({"record": rows.column("record").take(pa.array(order)),
                         "shard": pa.array(shard, pa.int32()),
                         "slot": pa.array(place - shard * total // shards, pa.int64())})
    return run


def shuffled_shards(docs: DataFrame, shards: int, text_col: str = "text", seed: int = 17,
                    bucket_bytes: int = 8 << 20, path: str | None = None) -> DataFrame:
    """Write ``docs`` in random order as ``shards`` folders and read them back.

    Each row has the document as ``record`` (so any column names will do), its
    ``shard`` and its ``slot`` there, counted from 0 without gaps.  Shard sizes
    differ by one document at most.  The order depends on the seed and the
    rows' contents only; a row with nulls is a row like any other.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 16
    buckets = (docs.agg(F.sum(size)).first()[0] or 0) // bucket_bytes + 1
    ticket = F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in docs.columns))
    bucket = F.pmod(ticket, F.lit(buckets))
    counts = docs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    # One small row for each bucket: the running total needs no partitioning key.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("bucket", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "buckets")
    total = starts.agg(F.sum("n")).first()[0] or 0
    scattered = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"),
                            ticket.alias("ticket"), bucket.alias("bucket")).join(starts.drop("n"), "bucket")
    record = scattered.schema["record"].dataType.simpleString()
    schema = f"record {record}, shard int, slot bigint"
    path = path or scratch_location(spark, "shards")
    (scattered.groupBy("bucket").applyInArrow(_shuffle(total, shards, seed), schema)
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    return spark.read.schema(schema).parquet(path)
