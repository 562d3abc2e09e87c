"""Surrogate keys for fact rows.

Two ways to number rows, both without sending all rows through one task:

* ``fast_ids``: ``start + monotonically_increasing_id()``.  Unique,
  non-negative and free (no shuffle), but sparse and tied to the partitioning.
* ``dense_ids``: ``start, start + 1, ...`` in a total order.  The rows are
  range-partitioned and sorted (Spark's global sort), checkpointed to the
  shared folder so every pass sees the same partitions, and each partition's
  offset is the running total of the partition counts, one row per partition.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def fast_ids(df: DataFrame, name: str, start: Column | int = 0) -> DataFrame:
    """Prepend a unique id column: ``start`` plus a partition-local increasing id."""
    s = start if isinstance(start, Column) else F.lit(start).cast("long")
    return df.select((s + F.monotonically_increasing_id()).cast("long").alias(name), *df.columns)


def dense_ids(df: DataFrame, name: str, order: list[Column], start: Column | int = 0) -> DataFrame:
    """Prepend ids ``start .. start + n - 1`` following ``order`` (a total order gives repeatable ids).

    An empty ``order`` numbers the rows as they come.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order) if order else df).checkpoint(eager=True)
    pid = F.spark_partition_id()
    counts = ordered.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the running total needs no partitioning key.
    offsets = counts.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_BITS)
    numbered = ordered.select(pid.alias("__pid"), local.alias("__local"), *df.columns)
    s = start if isinstance(start, Column) else F.lit(start).cast("long")
    out = numbered.join(F.broadcast(offsets), "__pid")
    return out.select((s + F.col("__off") + F.col("__local")).cast("long").alias(name), *df.columns)
