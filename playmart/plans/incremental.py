"""Incremental loads that can stop at any point and restart without loading anything twice.

* ``load_new_log_files``: each run takes the log files (by path) that no
  committed run took.  It writes loaded and quarantined lines to a folder of
  its own, partitioned by outcome and by the day in the file's name, and then
  commits the folder with one row.  What a stopped run has written is never
  read, and its files are taken again.  A run looks up taken files only in the
  day partitions its input names, so it never rereads the whole intake.
* ``append_new_songplays``: appends a batch's fact rows that equal no stored
  row (NULLs equal), with ids above the stored maximum.  Only stored rows of
  the batch's time range are compared, which Parquet statistics prune.
* ``merge_users``: upserts a batch's latest-play user rows into a versioned
  users table (copy-on-write); a small commit log names the current version
  and the batches already merged.
"""
from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators.joins import null_safe_anti_join
from playmart.operators.keys import fast_ids
from playmart.operators.windows import latest_per_key
from playmart.plans import star
from playmart.plans.quality import file_day
from playmart.schemas import STAGING_EVENTS, USERS
from playmart.sources import json_load
from playmart.sources.tables import read_if_stored
from playmart.warehouse import Warehouse


# ---------------------------------------------------------------- log files
INTAKE_SCHEMA = T.StructType(STAGING_EVENTS.schema.fields + [
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("file_day", T.DateType())])
_RUN = T.StructField("run", T.StringType())


def intake_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines as intake rows: loaded lines drop their text, quarantined ones keep it."""
    bad = F.col("reason").isNotNull()
    return parsed.select(*STAGING_EVENTS.columns, "file_path", "line_no",
                         F.when(bad, F.col("line")).alias("line"), "reason",
                         F.when(bad, F.lit("quarantined")).otherwise(F.lit("loaded")).alias("outcome"),
                         file_day().alias("file_day"))


def committed_lines(spark: SparkSession, intake: str) -> DataFrame | None:
    """Intake rows of all committed runs; None before the first."""
    commits = read_if_stored(spark, f"{intake}/commits", T.StructType([_RUN]))
    if commits is None:
        return None
    rows = spark.read.schema(T.StructType([*INTAKE_SCHEMA.fields, _RUN])).parquet(f"{intake}/rows")
    return rows.join(commits, "run", "left_semi").drop("run")


def taken_files(spark: SparkSession, intake: str, days: list) -> DataFrame | None:
    """Paths already loaded, looked up only in the given file-day partitions."""
    stored = committed_lines(spark, intake)
    if stored is None:
        return None
    dated = [d for d in days if d is not None]
    in_days = F.col("file_day").isin(dated) if dated else F.lit(False)
    if len(dated) < len(days):
        in_days = in_days | F.col("file_day").isNull()
    return stored.where(in_days).select("file_path").distinct()


def load_new_log_files(spark: SparkSession, intake: str, lines: DataFrame, paths: list[str],
                       through_day: dt.date | None = None) -> None:
    """One run: load every file not taken before (optionally only those named up to ``through_day``)."""
    new = lines
    if through_day is not None:
        new = new.where(file_day() <= F.lit(through_day))
    # The days named by this run's files: a short list, used to prune the intake.
    days = [r[0] for r in new.select(file_day().alias("d")).distinct().collect()]
    done = taken_files(spark, intake, days)
    if done is not None:
        new = new.join(done, "file_path", "left_anti")
    rows = intake_rows(json_load.parse_log_lines(new, paths))
    run = uuid.uuid4().hex[:16]
    rows.write.partitionBy("outcome", "file_day").parquet(f"{intake}/rows/run={run}")
    spark.createDataFrame([(run,)], T.StructType([_RUN])).coalesce(1).write.mode("append").parquet(f"{intake}/commits")


def staged_lines(spark: SparkSession, intake: str) -> DataFrame:
    """Loaded lines: the staging columns plus file_path and line_no."""
    return (committed_lines(spark, intake).where(F.col("outcome") == "loaded")
            .select(*STAGING_EVENTS.columns, "file_path", "line_no"))


def quarantined_lines(spark: SparkSession, intake: str) -> DataFrame:
    return (committed_lines(spark, intake).where(F.col("outcome") == "quarantined")
            .select("file_path", "line_no", "line", "reason"))


def arrival_months(lines: DataFrame) -> list[dt.date]:
    """Last day of every month named in the log files' paths, in order (a short list)."""
    month_end = F.last_day(file_day())
    return [r[0] for r in lines.select(month_end.alias("m")).where(F.col("m").isNotNull())
            .distinct().orderBy("m").collect()]


def load_log_files_monthly(spark: SparkSession, intake: str, lines: DataFrame, paths: list[str]) -> DataFrame:
    """Run the incremental load once per arrival month, then once more for anything left."""
    for month_end in arrival_months(lines):
        load_new_log_files(spark, intake, lines, paths, through_day=month_end)
    load_new_log_files(spark, intake, lines, paths)
    return staged_lines(spark, intake)


# ---------------------------------------------------------------- fact rows
def month_bounds(events: DataFrame) -> list[tuple[dt.datetime, dt.datetime]]:
    """[start, end) of every UTC calendar month with events, in order (a short list)."""
    from playmart.functions.time import epoch_ms_to_date
    months = (events.select(F.trunc(epoch_ms_to_date("ts"), "month").alias("m")).where("m is not null")
              .distinct().orderBy("m").collect())
    out = []
    for (m,) in months:  # dates, so that no time zone plays a part
        start = dt.datetime(m.year, m.month, 1)
        end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append((start, end))
    return out


def _ntz(t: dt.datetime):
    """A zone-less timestamp literal (built from text: a datetime literal would pass through the session zone)."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _ms(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def append_new_songplays(wh: Warehouse, batch_events: DataFrame, songs: DataFrame,
                         start: dt.datetime, end: dt.datetime) -> int:
    """Append the batch's fact rows (start_time in [start, end)) not already stored."""
    rows = star.songplay_rows(batch_events, songs)
    lo, hi = _ntz(start), _ntz(end)
    stored = wh.read("songplays").where((F.col("start_time") >= lo) & (F.col("start_time") < hi))
    new = null_safe_anti_join(rows, stored, star.FACT_COLUMNS)
    _, n = wh.append("songplays", fast_ids(new, "songplay_id", wh.next_songplay_id()), validate=False)
    return n


def load_songplays_monthly(wh: Warehouse, events: DataFrame, songs: DataFrame) -> DataFrame:
    wh.require()
    for start, end in month_bounds(events):
        batch = events.where((F.col("ts") >= _ms(start)) & (F.col("ts") < _ms(end)))
        append_new_songplays(wh, batch, songs, start, end)
    return wh.read("songplays")


# ---------------------------------------------------------------- users
_LOG_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("batch", T.StringType()),
                            T.StructField("version", T.StringType())])
_USERS_TS = T.StructType(USERS.schema.fields + [T.StructField("latest_ts", T.LongType())])


def batch_users(events: DataFrame) -> DataFrame:
    """dim_users rows of one batch, with the ts of the play they came from."""
    p = star.plays(events).where(F.col("userId").isNotNull())
    latest = latest_per_key(p, ["userId"], [
        F.col("ts").desc(), F.col("level").asc_nulls_last(), F.col("firstName").asc_nulls_last(),
        F.col("lastName").asc_nulls_last(), F.col("gender").asc_nulls_last()])
    return latest.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level",
                         F.col("ts").alias("latest_ts"))


class UsersDimension:
    """A users table kept by upserts: versions under ``root/versions``, commits in ``root/log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_if_stored(self.spark, f"{self.root}/log", _LOG_SCHEMA)

    def commits(self) -> list[tuple[int, str, str]]:
        log = self._log()
        return [] if log is None else [tuple(r) for r in log.orderBy("seq").collect()]

    def current(self) -> DataFrame:
        commits = self.commits()
        if not commits:
            return self.spark.createDataFrame([], _USERS_TS)
        return self.spark.read.schema(_USERS_TS).parquet(f"{self.root}/versions/{commits[-1][2]}")

    def merge(self, batch_name: str, batch_events: DataFrame) -> None:
        """Upsert one batch; a batch already committed is skipped, so restarts are safe."""
        commits = self.commits()
        if any(c[1] == batch_name for c in commits):
            return
        old, new = self.current().alias("o"), batch_users(batch_events).alias("n")
        take_new = F.col("o.user_id").isNull() | (
            F.col("n.user_id").isNotNull() & (F.col("n.latest_ts") >= F.col("o.latest_ts")))
        merged = old.join(new, F.col("o.user_id") == F.col("n.user_id"), "full_outer").select(
            *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in _USERS_TS.names])
        version = uuid.uuid4().hex[:16]
        merged.write.mode("errorifexists").parquet(f"{self.root}/versions/{version}")
        seq = (commits[-1][0] + 1) if commits else 0
        self.spark.createDataFrame([(seq, batch_name, version)], _LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{self.root}/log")

    def table(self) -> DataFrame:
        return self.current().select(*USERS.columns)


def merge_users_monthly(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    dim = UsersDimension(spark, root)
    for start, end in month_bounds(events):
        batch = events.where((F.col("ts") >= _ms(start)) & (F.col("ts") < _ms(end)))
        dim.merge(start.strftime("%Y-%m"), batch)
    return dim.table()
