"""Streaming pipelines over files arriving in a folder.

Each pipeline has a ``build_*`` function returning the streaming DataFrame
and a ``run_*`` function that starts it with a sink and a checkpoint folder,
processes everything available (``availableNow``) and returns the result
read back from the sink.  Restarting with the same checkpoint resumes from
the recorded offsets and state, so nothing is emitted twice or lost.

Sinks:

* File sinks (Parquet) for append-only outputs; Spark's sink log makes each
  micro-batch commit exactly once.
* For running counts, ``foreachBatch`` appends every update, tagged with its
  batch id, to a change log; the current value of a key is its row from the
  latest batch.  A replayed batch writes identical rows, so reads drop
  duplicates.

Deduplication "however late" remembers every row it has passed.  It keeps a
digest of each, not the row, and the state of all pipelines lies in RocksDB on
the executors' disks, so it may outgrow their memory.
"""
from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.time import epoch_ms_to_timestamp, floor_seconds
from playmart.operators.joins import spread_join
from playmart.plans import star
from playmart.plans.incremental import INTAKE_SCHEMA, intake_rows
from playmart.schemas import STAGING_EVENTS
from playmart.sources import json_load

LOG_LINES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                                 T.StructField("line_no", T.IntegerType()),
                                 T.StructField("line", T.StringType())])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream with an explicit schema.

    A micro-batch takes all files that have arrived, or ``files_per_batch`` of
    them.  Every batch joins the whole catalog and commits every state
    partition, so many small batches cost far more than one large one.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # counting looks every new key up once more
}


def _run(spark: SparkSession, query_writer, checkpoint: str) -> None:
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    try:
        for key, value in _STATE_CONF.items():
            spark.conf.set(key, value)
        # A query keeps the settings that it starts with.
        q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    q.awaitTermination()


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row of a stream once, however late its copies arrive (NULLs are equal).

    The state holds 128 bits for a row, whatever the row's width.
    """
    values, nulls = [F.col(c) for c in rows.columns], [F.col(c).isNull() for c in rows.columns]
    return (rows.withColumn("__first", F.xxhash64(*values, *nulls)).withColumn("__second", F.xxhash64(*nulls, *reversed(values)))
            .dropDuplicates(["__first", "__second"]).drop("__first", "__second"))


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def latest_values(spark: SparkSession, path: str, keys: list[str], values: list[str],
                  schema: T.StructType) -> DataFrame:
    """Current value per key from a change log: the row of the key's latest batch."""
    try:
        log = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "batch_id"]))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


# ---------------------------------------------------------------- ingest
def build_log_ingest(lines: DataFrame, paths: list[str]) -> DataFrame:
    return intake_rows(json_load.parse_log_lines(lines, paths))


def run_log_ingest(spark: SparkSession, source: str, paths: list[str], out: str, checkpoint: str) -> DataFrame:
    """Load arriving log-line files into an intake folder (loaded and quarantined by outcome)."""
    stream = build_log_ingest(read_stream(spark, source, LOG_LINES_SCHEMA), paths)
    _run(spark, stream.writeStream.format("parquet").partitionBy("outcome", "file_day").option("path", out), checkpoint)
    return (spark.read.schema(INTAKE_SCHEMA).parquet(out).where(F.col("outcome") == "loaded")
            .select(*STAGING_EVENTS.columns, "file_path", "line_no"))


# ---------------------------------------------------------------- fact rows
def build_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct fact rows (without ids) from a stream of events and a static catalog."""
    p = star.plays(events).select(
        "artist", "song", epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"))
    s = songs.select("artist_name", "title", "song_id", "artist_id").distinct()
    matched = spread_join(p, s, [("artist", "artist_name"), ("song", "title")])
    return distinct_rows(matched.select(*star.FACT_COLUMNS))


def run_songplays(spark: SparkSession, source: str, songs: DataFrame, out: str, checkpoint: str) -> DataFrame:
    stream = build_songplays(read_stream(spark, source, STAGING_EVENTS.schema), songs)
    _run(spark, stream.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out).select(*star.FACT_COLUMNS)


# ---------------------------------------------------------------- evening counts
def build_evening_artist_counts(events: DataFrame, songs: DataFrame, first_hour: int = 18,
                                last_hour: int = 23) -> DataFrame:
    fact = build_songplays(events, songs)
    evening = fact.where(F.hour("start_time").between(first_hour, last_hour))
    artists = star.dim_artists(songs).select(F.col("artist_id").alias("id"), "name")
    return spread_join(evening, artists, [("artist_id", "id")]).groupBy("name").agg(F.count(F.lit(1)).alias("songplays"))


_COUNTS_LOG = T.StructType([T.StructField("name", T.StringType()), T.StructField("songplays", T.LongType()),
                            T.StructField("batch_id", T.LongType())])


def run_evening_artist_counts(spark: SparkSession, source: str, songs: DataFrame, out: str,
                              checkpoint: str) -> DataFrame:
    stream = build_evening_artist_counts(read_stream(spark, source, STAGING_EVENTS.schema), songs)
    _run(spark, stream.writeStream.outputMode("update").foreachBatch(_changelog_writer(out)), checkpoint)
    return latest_values(spark, out, ["name"], ["songplays"], _COUNTS_LOG)


# ---------------------------------------------------------------- hourly plays
def build_hourly_listener_plays(events: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Plays per (one-hour event-time window, userId); windows stay open ``lateness`` for late rows."""
    # Watermarks need an instant (TIMESTAMP); windows are aligned to the epoch, so hours are UTC hours.
    p = star.plays(events).select(F.timestamp_seconds(floor_seconds("ts")).alias("event_time"), "userId")
    return (p.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", "1 hour").alias("w"), "userId")
             .agg(F.count(F.lit(1)).alias("plays"))
             .select(epoch_ms_to_timestamp(F.unix_millis(F.col("w.start"))).alias("window_start"),
                     "userId", "plays"))


_HOURLY_LOG = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                            T.StructField("userId", T.StringType()), T.StructField("plays", T.LongType()),
                            T.StructField("batch_id", T.LongType())])


def hourly_totals(per_user: DataFrame) -> DataFrame:
    identified = F.when(F.col("userId") != F.lit(""), F.col("userId"))
    return per_user.groupBy("window_start").agg(
        F.sum("plays").cast("long").alias("plays"), F.count_distinct(identified).alias("listeners"))


def run_hourly_plays(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    stream = build_hourly_listener_plays(read_stream(spark, source, STAGING_EVENTS.schema))
    _run(spark, stream.writeStream.outputMode("update").foreachBatch(_changelog_writer(out)), checkpoint)
    return hourly_totals(latest_values(spark, out, ["window_start", "userId"], ["plays"], _HOURLY_LOG))


# ---------------------------------------------------------------- record dedup
def build_dedup_records(events: DataFrame) -> DataFrame:
    return distinct_rows(events.select(*STAGING_EVENTS.columns))


def run_dedup_records(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    stream = build_dedup_records(read_stream(spark, source, STAGING_EVENTS.schema))
    _run(spark, stream.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out).select(*STAGING_EVENTS.columns)
