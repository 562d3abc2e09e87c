"""Star-schema transforms: staged events and songs to one fact and four dimensions.

All five are pure DataFrame functions.  They read only the staging columns
they need, so Catalyst prunes the Parquet scans, and the ``page`` filter is
pushed into the scan.

* ``dim_users``: each listener's latest play (``row_number`` top-1, which
  Spark limits per partition before the shuffle, so a hot listener is cheap).
* ``dim_artists`` / ``dim_songs``: distinct catalog tuples (partial
  aggregation before the shuffle).
* ``dim_time``: distinct play seconds with calendar fields, computed after
  the distinct so each second is expanded once.
* ``fact_songplays``: plays joined to distinct catalog matches on (artist,
  title), then distinct on the eight fact columns.  Few joined rows repeat, so
  they are shuffled as they come: collecting them before the shuffle would hold
  all plays of a popular song in one task.  Join strategy is left to adaptive
  execution.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_timestamp, time_parts
from playmart.operators.joins import match_songs
from playmart.operators.keys import dense_ids, fast_ids
from playmart.operators.windows import latest_per_key
from playmart.schemas import PLAY_PAGE

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]


def plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly the play page."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def dim_users(events: DataFrame) -> DataFrame:
    """Name, gender and level from each non-NULL user id's latest play ('' is an id)."""
    p = plays(events).where(F.col("userId").isNotNull()).select(
        "userId", "firstName", "lastName", "gender", "level", "ts")
    latest = latest_per_key(p, ["userId"], [
        F.col("ts").desc(), F.col("level").asc_nulls_last(), F.col("firstName").asc_nulls_last(),
        F.col("lastName").asc_nulls_last(), F.col("gender").asc_nulls_last()])
    return latest.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level")


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct (id, name, location, latitude, longitude) tuples; an id may appear twice."""
    return songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) tuples; year 0 is kept."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_time(events: DataFrame) -> DataFrame:
    """One row per distinct play second, matched to a song or not, with calendar fields."""
    seconds = plays(events).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *time_parts("start_time"))


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct fact rows without ids: plays paired with every byte-exact catalog match."""
    p = plays(events).select(
        "artist", "song", epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"))
    s = songs.select("artist_name", "title", "song_id", "artist_id").distinct()
    return match_songs(p, s).select(*FACT_COLUMNS).repartition(*FACT_COLUMNS).distinct()


def fact_order() -> list:
    """A total order on the fact columns, used for repeatable dense ids."""
    return [F.col(c).asc_nulls_first() for c in FACT_COLUMNS]


def fact_songplays(events: DataFrame, songs: DataFrame, ids: str = "dense", start=0) -> DataFrame:
    """The songplays fact with ``songplay_id``.

    ``ids='dense'`` numbers rows ``start, start + 1, ...`` in fact-column order
    (repeatable); ``ids='fast'`` gives unique sparse ids with no extra pass.
    """
    rows = songplay_rows(events, songs)
    if ids == "dense":
        return dense_ids(rows, "songplay_id", fact_order(), start)
    if ids == "fast":
        return fast_ids(rows, "songplay_id", start)
    raise ValueError(f"unknown id mode {ids!r}")


# Expected-result SQL (DuckDB) for the transforms, over views named listen_log and song_catalog.
PLAY_SECOND_SQL = "make_timestamp((ts // 1000) * 1000000)"

SONGPLAY_ROWS_SQL = """
SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_log p JOIN song_catalog s ON s.artist_name = p.artist AND s.title = p.song
WHERE p.page = 'NextSong'
"""

FACT_SONGPLAYS_SQL = f"""
WITH f AS ({SONGPLAY_ROWS_SQL})
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
         level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST,
         location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
FROM f
"""

DIM_USERS_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level ASC NULLS LAST,
        firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST) AS rn
      FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL)
WHERE rn = 1
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

DIM_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"

DIM_TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, dayofweek(start_time) <> 0 AS weekday
FROM (SELECT DISTINCT {PLAY_SECOND_SQL} AS start_time FROM listen_log WHERE page = 'NextSong')
"""
