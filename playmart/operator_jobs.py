"""Jobs that apply one building-block operator to the whole input tables.

Each shows one step of the star build or the reports on its own (a filter,
a join, a window, a scalar function, a check), so it can be run, timed and
checked separately.  Signatures match ``playmart.jobs``: (spark, data_dir).
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import jobs
from playmart.functions.json import json_path_values
from playmart.functions.time import day_of_week, epoch_ms_to_timestamp, time_parts
from playmart.operators import joins, topk, windows
from playmart.plans import checks, reports, star
from playmart.sources import json_load, tables

_events, _songs, _fact = jobs._events, jobs._songs, jobs._fact


# Sources and sinks
def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line bound to staging columns by manifest position, with its failure reason (or NULL)."""
    src = jobs.raw_sources(spark, data_dir)
    return json_load.parse_log_lines(src.log_lines, src.manifest_paths).drop("line")


def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song file bound to staging columns by key name, with its failure reason (or NULL)."""
    return json_load.parse_song_files(tables.song_files(spark, data_dir).select("file_path", "body")).drop("body")


def load_coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose values cannot take their column types, or are not one JSON object."""
    src = jobs.raw_sources(spark, data_dir)
    lines = json_load.parse_log_lines(src.log_lines, src.manifest_paths)
    files = json_load.parse_song_files(src.song_files)
    a = lines.where("reason IS NOT NULL").select(F.lit("log_lines").alias("source"), "file_path",
                                                 "line_no", "reason")
    b = files.where("reason IS NOT NULL").select(F.lit("song_files").alias("source"), "file_path",
                                                 F.lit(None).cast("int").alias("line_no"), "reason")
    return a.unionByName(b)


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs dimension appended twice to a new table, bound by column position."""
    wh = jobs._warehouse(spark, "insert_append")
    wh.reset()
    rows = star.dim_songs(_songs(spark, data_dir))
    wh.append("songs", rows.toDF("a", "b", "c", "d", "e"))
    wh.append("songs", rows)
    return wh.read("songs")


# Projections and filters
def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog artist columns picked and renamed as the artists dimension names them."""
    s = _songs(spark, data_dir)
    return s.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play events (page exactly NextSong)."""
    return star.plays(_events(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play events with a user id ('' included)."""
    return star.plays(_events(spark, data_dir)).where(F.col("userId").isNotNull())


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose start hour lies in 18..23."""
    return _fact(spark, data_dir).where(F.hour("start_time").between(18, 23))


def cte_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users dimension written as SQL with a named intermediate result."""
    return spark.sql("""
        WITH ranked AS (
          SELECT userId, firstName, lastName, gender, level,
                 row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level ASC NULLS LAST,
                   firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST) AS rank
          FROM {events} WHERE page = 'NextSong' AND userId IS NOT NULL)
        SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
        FROM ranked WHERE rank = 1""", events=_events(spark, data_dir))


# Joins
def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays paired with every catalog row equal on artist name and title (fan-out kept)."""
    p = star.plays(_events(spark, data_dir))
    s = _songs(spark, data_dir)
    return joins.match_songs(p, s).select("ts", "userId", "artist", "song", "song_id", "artist_id")


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined to the users dimension on user_id."""
    users = star.dim_users(_events(spark, data_dir)).withColumnRenamed("level", "user_level")
    return joins.join_dimension(_fact(spark, data_dir), users, "user_id")


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined to the artists and time dimensions."""
    events, songs = _events(spark, data_dir), _songs(spark, data_dir)
    fact = star.songplay_rows(events, songs).drop("location")
    return joins.join_star(fact, [(star.dim_artists(songs), "artist_id"), (star.dim_time(events), "start_time")])


# Aggregations
def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event-log records over all columns."""
    return _events(spark, data_dir).distinct()


def distinct_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct play seconds."""
    return star.plays(_events(spark, data_dir)).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined fact and artist rows per artist name, all hours."""
    return reports.evening_counts_by_name(_fact(spark, data_dir), star.dim_artists(_songs(spark, data_dir)),
                                          first_hour=0, last_hour=23)


def group_count_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per user gender and level at play time."""
    return reports.plays_by_gender_level(_fact(spark, data_dir), star.dim_users(_events(spark, data_dir)))


# Windows, sorts and top-k
def _play_order():
    from playmart.schemas import STAGING_EVENTS
    return [F.col("ts").desc()] + [F.col(c).asc_nulls_last() for c in STAGING_EVENTS.columns if c != "ts"]


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's plays numbered newest first (rank 1 is the latest), bucketed by hour of ts."""
    p = star.plays(_events(spark, data_dir)).where(F.col("userId").isNotNull())
    hour = F.floor(F.col("ts") / F.lit(3_600_000))
    return windows.number_rows(p, ["userId"], _play_order(), "rank", bucket=hour, descending=True)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's latest play as a whole row."""
    p = star.plays(_events(spark, data_dir)).where(F.col("userId").isNotNull())
    return windows.latest_per_key(p, ["userId"], _play_order())


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artist names with most joined plays, all hours."""
    counts = group_count(spark, data_dir)
    return topk.top_k(counts, [F.col("songplays").desc(), F.col("name").asc_nulls_last()], 10)


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by gender and level, sorted on both keys."""
    return topk.sort_multi_key(group_count_multi(spark, data_dir), ["gender", "level"])


# Scalar functions
def _seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_expression(spark, data_dir)


def epoch_ms_to_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play's epoch milliseconds and zone-less start second."""
    return star.plays(_events(spark, data_dir)).select("ts", epoch_ms_to_timestamp("ts").alias("start_time"))


def extract_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day, ISO week, month and year of every play second."""
    return _seconds(spark, data_dir).select("start_time", *time_parts("start_time")[:5])


def extract_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week (Sunday 0) of every play second."""
    return _seconds(spark, data_dir).select("start_time", day_of_week("start_time").alias("day_of_week"))


def cast_int_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day number stored into a boolean column: 0 (Sunday) is false, any other day true."""
    d = day_of_week("start_time")
    return _seconds(spark, data_dir).select("start_time", d.alias("day_of_week"), d.cast("boolean").alias("weekday"))


def json_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest path's value, as text, read from every log line."""
    src = jobs.raw_sources(spark, data_dir)
    return json_path_values(src.log_lines, "line", src.manifest_paths).drop("line")


# Keys and constraints
def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with dense ids in fact-column order."""
    return jobs.fact_songplays(spark, data_dir)


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.constraint_violations(jobs._star_rows(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null rule violations of the five star tables."""
    return _rules(spark, data_dir).where(F.col("rule") == "not_null")


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-width rule violations of the five star tables."""
    return _rules(spark, data_dir).where(F.col("rule").startswith("max_bytes"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values held by more than one star row."""
    return jobs.duplicate_key_report(spark, data_dir)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values without a valid parent row."""
    return jobs.orphan_key_report(spark, data_dir)


# Expected-result SQL (DuckDB) for the operators above.
_PLAY = "(SELECT * FROM listen_log WHERE page = 'NextSong')"
_SECOND = "make_timestamp((ts // 1000) * 1000000)"
_SECONDS = f"(SELECT DISTINCT {_SECOND} AS start_time FROM {_PLAY})"

FILTER_EQUALS_SQL = f"SELECT * FROM {_PLAY}"
FILTER_NOT_NULL_SQL = f"SELECT * FROM {_PLAY} WHERE userId IS NOT NULL"
PROJECT_RENAME_SQL = """SELECT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM listen_log"
DISTINCT_EXPRESSION_SQL = f"SELECT * FROM {_SECONDS}"
JOIN_COMPOSITE_KEY_SQL = f"""SELECT p.ts, p.userId, p.artist, p.song, s.song_id, s.artist_id
  FROM {_PLAY} p JOIN song_catalog s ON s.artist_name = p.artist AND s.title = p.song"""
EPOCH_MS_TO_TIMESTAMP_SQL = f"SELECT ts, {_SECOND} AS start_time FROM {_PLAY}"
EXTRACT_DATE_PARTS_SQL = f"""SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
  CAST(day(start_time) AS INTEGER) AS day, CAST(week(start_time) AS INTEGER) AS week,
  CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year FROM {_SECONDS}"""
EXTRACT_DAY_OF_WEEK_SQL = f"SELECT start_time, CAST(dayofweek(start_time) AS INTEGER) AS day_of_week FROM {_SECONDS}"
CAST_INT_TO_BOOLEAN_SQL = f"""SELECT start_time, CAST(dayofweek(start_time) AS INTEGER) AS day_of_week,
  dayofweek(start_time) <> 0 AS weekday FROM {_SECONDS}"""


# Table lifecycle, shown on a warehouse loaded from the given tables
def _loaded_warehouse(spark: SparkSession, data_dir: str, purpose: str):
    from playmart.plans import etl
    wh = jobs._warehouse(spark, purpose)
    wh.reset()
    etl.run_etl_quarantine(wh, jobs.raw_sources(spark, data_dir))
    return wh, {t: wh.count(t) for t in etl.WAREHOUSE_TABLES}


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, then reset: table_name, rows before the reset and rows after (always 0)."""
    wh, before = _loaded_warehouse(spark, data_dir, "reset_warehouse")
    wh.reset()
    rows = [(t, n, wh.count(t)) for t, n in before.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, then drop: table_name, rows before the drop and whether the table remains."""
    wh, before = _loaded_warehouse(spark, data_dir, "drop_tables")
    wh.drop_tables()
    wh.drop_tables()  # dropping again is not an error
    remaining = set(wh.tables())
    rows = [(t, n, t in remaining) for t, n in before.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, exists_after boolean")


def _with_fact(sql: str) -> str:
    from playmart.plans.star import DIM_ARTISTS_SQL, DIM_TIME_SQL, DIM_USERS_SQL, SONGPLAY_ROWS_SQL
    return (f"WITH fact AS ({SONGPLAY_ROWS_SQL}), users AS ({DIM_USERS_SQL}), "
            f"artists AS ({DIM_ARTISTS_SQL}), time AS ({DIM_TIME_SQL})\n{sql}")


FILTER_BETWEEN_SQL = _with_fact("SELECT * FROM fact WHERE hour(start_time) BETWEEN 18 AND 23")
GROUP_COUNT_SQL = _with_fact("""SELECT a.name, count(*) AS songplays FROM fact f
  JOIN artists a ON f.artist_id = a.artist_id GROUP BY a.name""")
JOIN_DIMENSION_SQL = _with_fact("""SELECT f.user_id, f.start_time, f.level, f.song_id, f.artist_id, f.session_id,
  f.location, f.user_agent, u.first_name, u.last_name, u.gender, u.level AS user_level
  FROM fact f JOIN users u ON f.user_id = u.user_id""")
JOIN_STAR_SQL = _with_fact("""SELECT f.start_time, f.artist_id, f.user_id, f.level, f.song_id, f.session_id,
  f.user_agent, a.name, a.location, a.latitude, a.longitude, t.hour, t.day, t.week, t.month, t.year, t.weekday
  FROM fact f JOIN artists a ON f.artist_id = a.artist_id JOIN time t ON f.start_time = t.start_time""")
CHECK_NOT_NULL_SQL = f"SELECT * FROM ({checks.CONSTRAINT_VIOLATIONS_SQL}) WHERE rule = 'not_null'"
CHECK_MAX_LENGTH_SQL = f"SELECT * FROM ({checks.CONSTRAINT_VIOLATIONS_SQL}) WHERE rule LIKE 'max_bytes%'"
