"""Data-quality reports: song matching, duplicates, late arrivals, profiles and file inventory.

Matching reports first count plays per (artist, title) pair on every map task
and then join those counts to the catalog's distinct keys, so the join sees
one row per pair instead of one per play.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.time import epoch_ms_to_date, floor_seconds
from playmart.plans.star import plays
from playmart.schemas import PLAY_PAGE, STAGING_EVENTS, STAGING_SONGS


def _play_pairs(events: DataFrame, *extra) -> DataFrame:
    return plays(events).groupBy(*extra, "artist", "song").agg(F.count(F.lit(1)).alias("plays"))


def _catalog_keys(songs: DataFrame) -> DataFrame:
    return songs.select(F.col("artist_name").alias("__a"), F.col("title").alias("__t")).distinct()


def _norm(c):
    return F.lower(F.trim(c))


def unmatched_song_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """(artist, song) pairs of plays matching no catalog row, with a near-match flag."""
    pairs = _play_pairs(events)
    keys = _catalog_keys(songs)
    unmatched = pairs.join(keys, (pairs["artist"] == keys["__a"]) & (pairs["song"] == keys["__t"]),
                           "left_anti")
    near = songs.select(_norm(F.col("artist_name")).alias("__na"), _norm(F.col("title")).alias("__nt")
                        ).distinct().withColumn("__hit", F.lit(True))
    flagged = unmatched.join(near, (_norm(unmatched["artist"]) == near["__na"])
                             & (_norm(unmatched["song"]) == near["__nt"]), "left")
    return flagged.select("artist", "song", "plays",
                          F.coalesce(F.col("__hit"), F.lit(False)).alias("near_match"))


def song_match_rate_by_day(events: DataFrame, songs: DataFrame) -> DataFrame:
    pairs = _play_pairs(events, epoch_ms_to_date("ts").alias("play_date"))
    keys = _catalog_keys(songs).withColumn("__hit", F.lit(True))
    flagged = pairs.join(keys, (pairs["artist"] == keys["__a"]) & (pairs["song"] == keys["__t"]), "left")
    out = flagged.groupBy("play_date").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("__hit"), F.col("plays"))), F.lit(0)).cast("long").alias("matched_plays"))
    return out.withColumn("match_rate", (F.col("matched_plays") / F.col("plays")).cast("double"))


def ambiguous_song_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    ids = (songs.groupBy(F.col("artist_name").alias("__a"), F.col("title").alias("__t"))
                .agg(F.count_distinct("song_id").alias("song_ids"))
                .where(F.col("song_ids") >= 2))
    pairs = _play_pairs(events)
    joined = pairs.join(ids, (pairs["artist"] == ids["__a"]) & (pairs["song"] == ids["__t"]))
    return joined.select("artist", "song", "song_ids", "plays")


def namesake_artists(songs: DataFrame) -> DataFrame:
    return (songs.where(F.col("artist_name").isNotNull())
                 .groupBy(F.col("artist_name").alias("name"))
                 .agg(F.count_distinct("artist_id").alias("artist_ids"),
                      F.count_distinct("song_id").alias("songs"))
                 .where(F.col("artist_ids") >= 2))


def catalog_by_year(songs: DataFrame) -> DataFrame:
    return songs.groupBy("year").agg(F.count_distinct("song_id").alias("songs"),
                                     F.count_distinct("artist_id").alias("artists"))


def log_duplicate_summary(events: DataFrame) -> DataFrame:
    """One row counting all, distinct, distinct-to-the-second and play records.

    Exact copies are counted before the first shuffle, so a record with very
    many copies reaches the next task as one row per scan task.
    """
    others = [c for c in STAGING_EVENTS.columns if c != "ts"]
    exact = events.withColumn("__sec", floor_seconds("ts")).groupBy(*others, "__sec", "ts").agg(F.count(F.lit(1)).alias("__n"))
    second = (exact.groupBy(*others, "__sec")
                   .agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__d")))
    is_play = F.col("page") == F.lit(PLAY_PAGE)
    return second.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("__d"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_to_second"),
        F.coalesce(F.sum(F.when(is_play, F.col("__n"))), F.lit(0)).cast("long").alias("plays"),
        F.count_if(is_play).alias("distinct_plays_to_second"))


def _profile_rows(df: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Unpivot every column to (table, column, value text, is-empty) rows for counting."""
    parts = []
    for f in schema.fields:
        c = F.col(f.name)
        empty = (c == F.lit("")) if isinstance(f.dataType, T.StringType) else (c == F.lit(0))
        parts.append(F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("value"),
                              F.coalesce(empty, F.lit(False)).alias("is_empty")))
    exploded = df.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    return exploded.withColumn("table_name", F.lit(table))


def staging_null_profile(events: DataFrame, songs: DataFrame) -> DataFrame:
    """NULLs, empties ('' or 0) and distinct non-NULL values for every staged column."""
    rows = _profile_rows(events, "listen_log", STAGING_EVENTS.schema).unionByName(
        _profile_rows(songs, "song_catalog", STAGING_SONGS.schema))
    per_value = rows.groupBy("table_name", "column_name", "value", "is_empty").agg(
        F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("is_empty"), F.col("n"))), F.lit(0)).cast("long").alias("empties"),
        F.count(F.col("value")).alias("distinct_values"))


def file_day(path_col: str = "file_path"):
    """The YYYY-MM-DD date in a log file's name."""
    return F.to_date(F.regexp_extract(F.col(path_col), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_arrivals_by_file_day(parsed_lines: DataFrame) -> DataFrame:
    """Per file day: records, late records (event day earlier), max days late, early records.

    ``parsed_lines`` is log lines parsed by the loader; only complete objects
    whose ``ts`` converts to an integer count, whatever their other fields.
    """
    ok = parsed_lines.where((F.col("reason").isNull() | ~F.col("reason").startswith("not one"))
                            & F.col("ts").isNotNull())
    d = ok.select(file_day().alias("file_day"), epoch_ms_to_date("ts").alias("event_day"))
    lag_days = F.datediff("file_day", "event_day")
    return d.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("event_day") < F.col("file_day")).alias("late_records"),
        F.coalesce(F.max(F.when(lag_days > 0, lag_days)), F.lit(0)).cast("int").alias("max_days_late"),
        F.count_if(F.col("event_day") > F.col("file_day")).alias("early_records"))


def log_file_inventory(parsed_lines: DataFrame) -> DataFrame:
    good = F.col("reason").isNull()
    return parsed_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~good).alias("bad_lines"),
        F.min(F.when(good, F.col("ts"))).alias("min_ts"), F.max(F.when(good, F.col("ts"))).alias("max_ts"),
        F.count_if(good & (F.col("page") == F.lit(PLAY_PAGE))).alias("plays"))


# Expected-result SQL (DuckDB) over views listen_log and song_catalog.
_PAIRS = "(SELECT artist, song, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2)"

UNMATCHED_SONG_PLAYS_SQL = f"""
SELECT p.artist, p.song, p.plays,
       EXISTS (SELECT 1 FROM song_catalog s WHERE lower(trim(s.artist_name)) = lower(trim(p.artist))
               AND lower(trim(s.title)) = lower(trim(p.song))) AS near_match
FROM {_PAIRS} p
WHERE NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = p.artist AND s.title = p.song)
"""

SONG_MATCH_RATE_BY_DAY_SQL = """
WITH p AS (SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS play_date,
             EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = l.artist AND s.title = l.song) AS hit
           FROM listen_log l WHERE page = 'NextSong')
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched_plays,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS match_rate
FROM p GROUP BY 1
"""

AMBIGUOUS_SONG_MATCHES_SQL = f"""
SELECT p.artist, p.song, s.song_ids, p.plays
FROM {_PAIRS} p JOIN (SELECT artist_name, title, count(DISTINCT song_id) AS song_ids FROM song_catalog
                      GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2) s
  ON s.artist_name = p.artist AND s.title = p.song
"""

NAMESAKE_ARTISTS_SQL = """
SELECT artist_name AS name, count(DISTINCT artist_id) AS artist_ids, count(DISTINCT song_id) AS songs
FROM song_catalog WHERE artist_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT artist_id) >= 2
"""

CATALOG_BY_YEAR_SQL = """
SELECT year, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists FROM song_catalog GROUP BY 1
"""

LOG_DUPLICATE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM listen_log) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM listen_log)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ts), ts // 1000 AS sec FROM listen_log))
         AS distinct_to_second,
       (SELECT count(*) FROM listen_log WHERE page = 'NextSong') AS plays,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ts), ts // 1000 AS sec FROM listen_log
                              WHERE page = 'NextSong')) AS distinct_plays_to_second
"""


def _null_profile_sql() -> str:
    parts = []
    for table, spec in (("listen_log", STAGING_EVENTS), ("song_catalog", STAGING_SONGS)):
        for f in spec.schema.fields:
            empty = "''" if isinstance(f.dataType, T.StringType) else "0"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls, "
                         f"count(*) FILTER (WHERE \"{f.name}\" = {empty}) AS empties, "
                         f"count(DISTINCT \"{f.name}\") AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


STAGING_NULL_PROFILE_SQL = _null_profile_sql()
