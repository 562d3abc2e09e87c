"""Session settings and shared storage locations.

Jobs that write intermediate or warehouse data use the shared folder named by
the session's ``spark.checkpoint.dir`` so that every executor sees the same
files.  A caller may pass an explicit location instead.
"""
from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the command-line runner applies.  ANSI mode makes bad casts fail
# loudly; adaptive execution re-plans joins by measured size and splits skewed
# partitions; the RocksDB state store keeps large streaming dedup state off
# the JVM heap.  None of them changes a result.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if it is unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; pass an explicit location or set it to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder if it has no directory yet."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/playmart/{purpose}-{uuid.uuid4().hex[:12]}"
