"""What becomes of each raw log line in the batch job."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_timestamp
from playmart.operators.constraints import first_broken_rule
from playmart.operators.joins import match_songs
from playmart.plans.star import FACT_COLUMNS
from playmart.schemas import PLAY_PAGE, SONGPLAYS
from playmart.session import scratch_location


def line_fates(parsed: dict[str, DataFrame]) -> DataFrame:
    """Lines of each log file, and how many met each fate.

    A line is quarantined if it cannot load, else on another page than a play's,
    unmatched by any song, rejected because all its fact rows break a rule,
    repeated because earlier lines (by file, then number) give the same fact
    rows, or stored.

    The lines are counted in three ways.  Parsing them costs far more than
    that, so what is counted is stored once in the shared scratch folder.
    """
    songs = parsed["staging_songs"].where("reason is null").select("artist_name", "title", "song_id", "artist_id").distinct()
    line = F.struct("file_path", "line_no")
    lines = parsed["staging_events"].select(
        line.alias("line"), F.col("reason").isNotNull().alias("bad"), F.col("page").eqNullSafe(PLAY_PAGE).alias("play"),
        "artist", "song", epoch_ms_to_timestamp("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    path = scratch_location(lines.sparkSession, "log_line_fates")
    lines.write.parquet(path)
    lines = lines.sparkSession.read.schema(lines.schema).parquet(path)
    plays = lines.where("play and not bad")
    facts = match_songs(plays, songs).withColumn("songplay_id", F.lit(0)).withColumn("ok", first_broken_rule(SONGPLAYS).isNull())

    per_line = facts.groupBy("line").agg(F.max("ok").alias("ok"))
    matched = per_line.groupBy("line.file_path").agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.col("ok")).alias("kept"))
    first = facts.where("ok").groupBy(*FACT_COLUMNS).agg(F.min("line").alias("line")).select("line").distinct()
    stored = first.groupBy("line.file_path").agg(F.count(F.lit(1)).alias("stored"))
    files = lines.groupBy("line.file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("bad")).alias("quarantined"),
        F.count_if(F.expr("not bad and not play")).alias("other_pages"), F.count_if(F.expr("play and not bad")).alias("plays"))
    n = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("matched", "kept", "stored")}
    return files.join(matched, "file_path", "left").join(stored, "file_path", "left").select(
        "file_path", "lines", "quarantined", "other_pages", (F.col("plays") - n["matched"]).alias("unmatched"),
        (n["matched"] - n["kept"]).alias("rejected"), (n["kept"] - n["stored"]).alias("repeated"), n["stored"].alias("stored"))
