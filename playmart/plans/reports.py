"""Reports over the star schema.

Reports that join the fact to a dimension first count fact rows per
dimension key (partial aggregation on every map task, so a hot artist or
listener costs one row per task), then join the small per-key counts to the
dimension and add them up.  The result equals counting joined rows, including
the doubling that a dimension key with two rows causes.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import day_of_week
from playmart.operators.topk import sort_multi_key, top_k, top_k_per_group
from playmart.plans.star import SONGPLAY_ROWS_SQL


def _count(name: str = "songplays"):
    return F.count(F.lit(1)).alias(name)


def evening_counts_by_name(fact: DataFrame, artists: DataFrame, time: DataFrame | None = None,
                           first_hour: int = 18, last_hour: int = 23) -> DataFrame:
    """Joined fact rows per artist name with start hour in [first_hour, last_hour].

    With ``time`` given, fact rows join the time rows of those hours on
    start_time (duplicated time rows multiply, as a join does).  Without it the
    hour is read from start_time directly, which is the same result whenever
    the time table holds each play second once, as ``dim_time`` builds it.
    """
    if time is not None:
        evening = time.where(F.col("hour").between(first_hour, last_hour)).select("start_time")
        f = fact.select("start_time", "artist_id").join(evening, "start_time")
    else:
        f = fact.where(F.hour("start_time").between(first_hour, last_hour))
    per_id = f.groupBy("artist_id").agg(_count("n"))
    joined = per_id.join(artists.select("artist_id", "name"), "artist_id")
    return joined.groupBy("name").agg(F.sum("n").cast("long").alias("songplays"))


def top_evening_artists(fact: DataFrame, artists: DataFrame, time: DataFrame | None = None,
                        first_hour: int = 18, last_hour: int = 23, k: int = 10) -> DataFrame:
    """The k artist names with most evening plays; ties by name ascending."""
    counts = evening_counts_by_name(fact, artists, time, first_hour, last_hour)
    return top_k(counts, [F.col("songplays").desc(), F.col("name").asc_nulls_last()], k)


def plays_by_gender_level(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Fact rows per (user gender, level at play time), sorted on both, NULLs last."""
    per_user = fact.groupBy("user_id", "level").agg(_count("n"))
    joined = per_user.join(users.select("user_id", "gender"), "user_id")
    out = joined.groupBy("gender", "level").agg(F.sum("n").cast("long").alias("songplays"))
    return sort_multi_key(out, ["gender", "level"]).select("gender", "level", "songplays")


def top_songs(fact: DataFrame, k: int = 10) -> DataFrame:
    counts = fact.groupBy("song_id").agg(_count())
    return top_k(counts, [F.col("songplays").desc(), F.col("song_id").asc_nulls_last()], k)


def plays_by_hour(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.hour("start_time").cast("int").alias("hour")).agg(_count())


def plays_by_day_of_week(fact: DataFrame) -> DataFrame:
    return fact.groupBy(day_of_week("start_time").alias("day_of_week")).agg(_count())


def plays_by_location(fact: DataFrame) -> DataFrame:
    return fact.groupBy("location").agg(
        _count(), F.count_distinct("user_id").alias("listeners"))


def artist_play_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("artist_id").agg(
        _count(), F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"))


def approx_artist_listeners(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct listeners per artist id (see ``approx_daily_listeners``).

    Sketches skip empty strings; the prefix makes the user id '' count as one listener.
    """
    return fact.groupBy("artist_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)).cast("double")
        .alias("listeners"))


def weekly_top_artists(fact: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Per ISO week (Monday start), the k names with most joined rows, ranked 1..k."""
    week = F.date_trunc("week", F.col("start_time")).cast("date")
    per_id = fact.groupBy(week.alias("week_start"), "artist_id").agg(_count("n"))
    joined = per_id.join(artists.select("artist_id", "name"), "artist_id")
    counts = joined.groupBy("week_start", "name").agg(F.sum("n").cast("long").alias("songplays"))
    ranked = top_k_per_group(counts, ["week_start"],
                             [F.col("songplays").desc(), F.col("name").asc_nulls_last()], k)
    return ranked.select("week_start", "rank", "name", "songplays")


def frequent_songs(fact: DataFrame, support: float = 0.001) -> DataFrame:
    """Songs holding at least ``support`` of all fact rows, with their counts and shares.

    Counts are exact (map-side combined per song), so every estimate is within
    any tolerance; the total comes from a scalar subquery.
    """
    counts = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()  # same plan as the counts, so the shuffle can be reused
    share = F.col("n") / total
    return counts.where(share >= support).select(
        "song_id", F.col("n").cast("double").alias("songplays"), share.cast("double").alias("share"))


# Expected-result SQL (DuckDB).  FACT is the fact rows, ARTISTS the artist rows.
_FACT = f"fact AS ({SONGPLAY_ROWS_SQL})"
_ARTISTS = """artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
    artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog)"""
_USERS = """users AS (SELECT userId AS user_id, gender FROM (SELECT *, row_number() OVER (
    PARTITION BY userId ORDER BY ts DESC, level ASC NULLS LAST, firstName ASC NULLS LAST,
    lastName ASC NULLS LAST, gender ASC NULLS LAST) AS rn
    FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL) WHERE rn = 1)"""

TOP_EVENING_ARTISTS_SQL = f"""
WITH {_FACT}, {_ARTISTS}
SELECT a.name, count(*) AS songplays
FROM fact f JOIN artists a ON f.artist_id = a.artist_id
WHERE hour(f.start_time) BETWEEN 18 AND 23
GROUP BY a.name ORDER BY songplays DESC, a.name ASC NULLS LAST LIMIT 10
"""

PLAYS_BY_GENDER_LEVEL_SQL = f"""
WITH {_FACT}, {_USERS}
SELECT u.gender, f.level, count(*) AS songplays
FROM fact f JOIN users u ON f.user_id = u.user_id
GROUP BY u.gender, f.level ORDER BY u.gender ASC NULLS LAST, f.level ASC NULLS LAST
"""

TOP_SONGS_SQL = f"""
WITH {_FACT}
SELECT song_id, count(*) AS songplays FROM fact GROUP BY song_id
ORDER BY songplays DESC, song_id ASC NULLS LAST LIMIT 10
"""

PLAYS_BY_HOUR_SQL = f"""
WITH {_FACT}
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS songplays FROM fact GROUP BY 1
"""

PLAYS_BY_DAY_OF_WEEK_SQL = f"""
WITH {_FACT}
SELECT CAST(dayofweek(start_time) AS INTEGER) AS day_of_week, count(*) AS songplays FROM fact GROUP BY 1
"""

PLAYS_BY_LOCATION_SQL = f"""
WITH {_FACT}
SELECT location, count(*) AS songplays, count(DISTINCT user_id) AS listeners FROM fact GROUP BY location
"""

ARTIST_PLAY_COUNTS_SQL = f"""
WITH {_FACT}
SELECT artist_id, count(*) AS songplays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_id) AS songs
FROM fact GROUP BY artist_id
"""

WEEKLY_TOP_ARTISTS_SQL = f"""
WITH {_FACT}, {_ARTISTS},
c AS (SELECT CAST(date_trunc('week', f.start_time) AS DATE) AS week_start, a.name, count(*) AS songplays
      FROM fact f JOIN artists a ON f.artist_id = a.artist_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start
        ORDER BY songplays DESC, name ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT week_start, rank, name, songplays FROM r WHERE rank <= 10
"""
