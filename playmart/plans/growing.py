"""The whole warehouse kept current from files that arrive over time.

Each run takes the log files and song files that no earlier run took, and
brings all seven tables to where one load of all files so far would leave them:

* staging rows, artists, seconds and songs are only added;
* fact rows come from the new plays with all songs, and from the plays loaded
  earlier with the new songs, so a play waits for a song that arrives late;
* the users table is written anew, since a listener's row follows their latest
  play.

Layout under the root: ``<table>/run=<id>`` and ``commits``, one row for each
completed run.  What a stopped run has written is never read, and its files are
taken again by the next one.  Rows that break a rule are kept beside the others
with the name of the ``rule``, so they too are stored once.  One writer at a
time is assumed.
"""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators.constraints import first_broken_rule
from playmart.operators.joins import null_safe_anti_join
from playmart.operators.keys import fast_ids
from playmart.operators.windows import latest_per_key
from playmart.plans import star
from playmart.plans.etl import RAW_TEXT, RawSources, parsed_sources, staging_rows
from playmart.plans.incremental import batch_users
from playmart.schemas import APPEND_ORDER, SPECS
from playmart.sources.tables import read_if_stored
from playmart.warehouse import written_schema

_COMMITS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("run", T.StringType()),
                         T.StructField("next_id", T.LongType())])
_FILES = T.StructType([T.StructField("kind", T.StringType()), T.StructField("file_path", T.StringType())])
_RUN = T.StructField("run", T.StringType())
_LATEST = T.StructField("latest_ts", T.LongType())


def _schema(name: str) -> T.StructType:
    if name == "files":
        return _FILES
    return T.StructType(written_schema(name).fields + ([_LATEST] if name == "users" else []))


class GrowingWarehouse:
    """Tables made of the rows that completed runs have added."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> DataFrame:
        found = read_if_stored(self.spark, f"{self.root}/commits", _COMMITS)
        return self.spark.createDataFrame([], _COMMITS) if found is None else found

    def last_commit(self) -> T.Row | None:
        return self._commits().orderBy(F.col("seq").desc()).first()

    def commit(self, run: str, next_id: int) -> None:
        last = self.last_commit()
        row = self.spark.createDataFrame([(last["seq"] + 1 if last else 0, run, next_id)], _COMMITS)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def write(self, name: str, run: str, rows: DataFrame) -> DataFrame:
        """Store a run's rows of a table, to be read by others once the run is committed."""
        path = f"{self.root}/{name}/run={run}"
        rows.select(*_schema(name).names).write.parquet(path)
        return self.spark.read.schema(_schema(name)).parquet(path)

    def stored(self, name: str) -> DataFrame:
        """All rows of a table, those that were refused included."""
        rows = read_if_stored(self.spark, f"{self.root}/{name}", T.StructType([*_schema(name).fields, _RUN]))
        if rows is None:
            return self.spark.createDataFrame([], _schema(name))
        if name == "users":  # each run leaves the whole table
            last = self.last_commit()
            return rows.where(F.col("run") == (last["run"] if last else None)).drop("run")
        return rows.join(self._commits().select("run"), "run", "left_semi").drop("run")

    def read(self, name: str) -> DataFrame:
        """The table's rows."""
        why = "reason" if name in RAW_TEXT else "rule"
        return self.stored(name).where(F.col(why).isNull()).select(*SPECS[name].columns)

    def rejected(self, name: str) -> DataFrame:
        """Lines and files that could not load, or rows that break a rule."""
        why = "reason" if name in RAW_TEXT else "rule"
        return self.stored(name).where(F.col(why).isNotNull())


def _checked(name: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn("rule", first_broken_rule(SPECS[name]))


def _latest_users(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Each listener's row after the new plays, by the order that a single load uses."""
    columns = [*SPECS["users"].columns, "latest_ts"]
    both = stored.select(*columns).unionByName(batch_users(events).select(*columns))
    return latest_per_key(both, ["user_id"], [F.col("latest_ts").desc(), *(
        F.col(c).asc_nulls_last() for c in ("level", "first_name", "last_name", "gender"))])


def load_new_files(wh: GrowingWarehouse, src: RawSources) -> None:
    """One run: take the files not taken before and bring every table up to date."""
    run, last = uuid.uuid4().hex, wh.last_commit()
    next_id = last["next_id"] if last else 0

    def untaken(files: DataFrame, kind: str) -> DataFrame:
        return files.join(wh.stored("files").where(F.col("kind") == kind), "file_path", "left_anti")

    src = RawSources(untaken(src.log_lines, "log"), src.manifest_paths, untaken(src.song_files, "song"))
    old, new = {}, {}
    for name, parsed in parsed_sources(src).items():
        old[name] = wh.read(name)
        new[name] = wh.write(name, run, staging_rows(parsed, name))
    wh.write("files", run, new["staging_events"].select(F.lit("log").alias("kind"), "file_path").distinct().unionByName(
        new["staging_songs"].select(F.lit("song").alias("kind"), "file_path").distinct()))
    events, songs = (new[n].where("reason is null").select(*SPECS[n].columns) for n in ("staging_events", "staging_songs"))

    added = {"artists": star.dim_artists(songs), "time": star.dim_time(events), "songs": star.dim_songs(songs),
             "songplays": star.songplay_rows(events, old["staging_songs"].unionByName(songs)).unionByName(
                 star.songplay_rows(old["staging_events"], songs)).distinct()}
    wh.write("users", run, _checked("users", _latest_users(wh.stored("users"), events)))
    for name, rows in added.items():
        rows = _checked(name, null_safe_anti_join(rows, wh.stored(name), rows.columns))
        if name == "songplays":
            numbered = fast_ids(rows, "songplay_id", next_id)
            rows = numbered.withColumn("songplay_id", F.when(F.col("rule").isNull(), F.col("songplay_id")))
        new[name] = wh.write(name, run, rows)
    top = new["songplays"].agg(F.max("songplay_id")).first()[0]
    wh.commit(run, next_id if top is None else top + 1)


def table_sizes(wh: GrowingWarehouse) -> DataFrame:
    """``table_name`` and ``row_count`` of the seven tables."""
    counts = [wh.read(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name in ("staging_events", "staging_songs", *APPEND_ORDER)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
