"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the input tables as ``<name>.parquet``.  Jobs read
only the tables they need and compose the transforms in ``playmart.plans``;
Spark evaluates them lazily when the caller collects or writes the result.
"""
from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans import accounting, activity, checks, erasure, etl, incremental, listening, paths, predictive, quality, reports, star
from playmart.session import scratch_location
from playmart.sources import json_load, tables
from playmart.streaming import pipelines
from playmart.warehouse import Warehouse


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listen_log(spark, data_dir)


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.song_catalog(spark, data_dir)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.songplay_rows(_events(spark, data_dir), _songs(spark, data_dir))


def _parsed_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = json_load.manifest_paths(tables.log_manifest(spark, data_dir))
    return json_load.parse_log_lines(tables.log_lines(spark, data_dir), keys)


# Star schema
def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension: name, gender and level from each user id's latest play."""
    return star.dim_users(_events(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension: distinct (id, name, location, latitude, longitude) catalog tuples."""
    return star.dim_artists(_songs(spark, data_dir))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension: distinct (song_id, title, artist_id, year, duration) catalog tuples."""
    return star.dim_songs(_songs(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: one row per play second with calendar fields and a weekday flag."""
    return star.dim_time(_events(spark, data_dir))


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play fact: plays matched to catalog songs, distinct per second, with dense ids."""
    return star.fact_songplays(_events(spark, data_dir), _songs(spark, data_dir), ids="dense")


# Reports over the star schema
def top_evening_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artist names with most plays between 18:00 and 23:59:59 UTC."""
    return reports.top_evening_artists(_fact(spark, data_dir), star.dim_artists(_songs(spark, data_dir)))


def plays_by_gender_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per user gender and level at play time."""
    return reports.plays_by_gender_level(_fact(spark, data_dir), star.dim_users(_events(spark, data_dir)))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played catalog songs."""
    return reports.top_songs(_fact(spark, data_dir))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays per UTC hour of day."""
    return reports.plays_by_hour(_fact(spark, data_dir))


def plays_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays per day of week, Sunday 0."""
    return reports.plays_by_day_of_week(_fact(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays and distinct listeners per listener location."""
    return reports.plays_by_location(_fact(spark, data_dir))


def artist_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist id: fact plays, distinct listeners and distinct songs."""
    return reports.artist_play_counts(_fact(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct listeners per artist id."""
    return reports.approx_artist_listeners(_fact(spark, data_dir))


def weekly_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week, the ten artist names with most plays."""
    return reports.weekly_top_artists(_fact(spark, data_dir), star.dim_artists(_songs(spark, data_dir)))


def frequent_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs holding at least 0.1% of fact plays, with counts and shares."""
    return reports.frequent_songs(_fact(spark, data_dir))


# Activity reports over the event log
def daily_plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays and listeners per level, matched or not."""
    return activity.daily_plays_by_level(_events(spark, data_dir))


def daily_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily seconds of music played per level."""
    return activity.daily_listening_time(_events(spark, data_dir))


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct identified listeners and events."""
    return activity.daily_active_listeners(_events(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of daily distinct identified listeners."""
    return activity.approx_daily_listeners(_events(spark, data_dir))


def peak_concurrent_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most listeners playing music at one moment, and when that was first reached."""
    return activity.peak_concurrent_listeners(_events(spark, data_dir))


def top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten identified listeners with most plays."""
    return activity.top_listeners(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (session, user): events, plays, distinct songs, first and last event time."""
    return activity.session_summary(_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener, runs of consecutive plays at one level."""
    return activity.user_level_history(_events(spark, data_dir))


def first_and_last_play_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: first and last play second, plays and levels seen."""
    return activity.first_and_last_play_per_user(_events(spark, data_dir))


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and identified users per (page, auth state)."""
    return activity.page_counts(_events(spark, data_dir))


def listener_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners, churned listeners (quiet for the last 14 days) and churn rate per last level."""
    return activity.listener_churn(_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners per first-activity week still active N weeks later."""
    return activity.weekly_retention(_events(spark, data_dir))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of played song length."""
    return activity.approx_play_length_quantiles(_events(spark, data_dir))


# Catalog and data quality
def catalog_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songs and artists per release year (0 is unknown)."""
    return quality.catalog_by_year(_songs(spark, data_dir))


def namesake_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names used by more than one artist id."""
    return quality.namesake_artists(_songs(spark, data_dir))


def unmatched_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist-title pairs of plays matching no song, with a near-match flag."""
    return quality.unmatched_song_plays(_events(spark, data_dir), _songs(spark, data_dir))


def song_match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of plays matching at least one catalog song."""
    return quality.song_match_rate_by_day(_events(spark, data_dir), _songs(spark, data_dir))


def ambiguous_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist-title pairs of plays matching several song ids."""
    return quality.ambiguous_song_matches(_events(spark, data_dir), _songs(spark, data_dir))


def log_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of all, distinct, distinct-to-the-second and play records."""
    return quality.log_duplicate_summary(_events(spark, data_dir))


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, empties and distinct values of every staged column."""
    return quality.staging_null_profile(_events(spark, data_dir), _songs(spark, data_dir))


def late_arrivals_by_file_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day: records, late and early records, most days late."""
    return quality.late_arrivals_by_file_day(_parsed_log_lines(spark, data_dir))


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw log file: lines, bad lines, time range and plays."""
    return quality.log_file_inventory(_parsed_log_lines(spark, data_dir))


# Key and rule reports over star rows built from the staged tables
def _star_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    events, songs = _events(spark, data_dir), _songs(spark, data_dir)
    return {"songplays": star.fact_songplays(events, songs, ids="fast"),
            "users": star.dim_users(events), "songs": star.dim_songs(songs),
            "artists": star.dim_artists(songs), "time": star.dim_time(events)}


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each not-null and width rule of the star tables."""
    return checks.constraint_violations(_star_rows(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values held by more than one star row."""
    return checks.duplicate_key_report(_star_rows(spark, data_dir))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values with no parent among rule-passing dimension rows."""
    return checks.orphan_key_report(_star_rows(spark, data_dir))


# Loads and the batch job.  Each call writes to a new warehouse folder under the
# session's shared checkpoint folder and returns what it stored.
def raw_sources(spark: SparkSession, data_dir: str) -> etl.RawSources:
    """The raw inputs of the batch job: log lines, manifest paths and song files."""
    return etl.RawSources(
        log_lines=tables.log_lines(spark, data_dir).select("file_path", "line_no", "line"),
        manifest_paths=json_load.manifest_paths(tables.log_manifest(spark, data_dir)),
        song_files=tables.song_files(spark, data_dir).select("file_path", "body"))


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_location(spark, purpose))


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of raw log lines; fails and writes nothing if a line is bad."""
    return etl.load_staging(_warehouse(spark, "load_staging_events"), raw_sources(spark, data_dir),
                            "staging_events", quarantine=False)


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of raw song files; fails and writes nothing if a file is bad."""
    return etl.load_staging(_warehouse(spark, "load_staging_songs"), raw_sources(spark, data_dir),
                            "staging_songs", quarantine=False)


def load_staging_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw log lines, diverting bad lines to quarantine."""
    return etl.load_staging(_warehouse(spark, "load_staging_events_quarantine"),
                            raw_sources(spark, data_dir), "staging_events", quarantine=True)


def load_staging_songs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw song files, diverting bad files to quarantine."""
    return etl.load_staging(_warehouse(spark, "load_staging_songs_quarantine"),
                            raw_sources(spark, data_dir), "staging_songs", quarantine=True)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict batch job; returns rows appended per table written before any stop."""
    result, _ = etl.run_etl(_warehouse(spark, "run_etl"), raw_sources(spark, data_dir))
    return result


def run_etl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job that diverts bad records and rule-breaking rows; counts per table."""
    return etl.run_etl_quarantine(_warehouse(spark, "run_etl_quarantine"), raw_sources(spark, data_dir))


def rerun_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job twice without a reset; every table doubles, ids stay unique."""
    return etl.rerun_etl_append(_warehouse(spark, "rerun_etl_append"), raw_sources(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, then the quarantining batch job; row counts of the seven tables."""
    return etl.full_refresh(_warehouse(spark, "full_refresh"), raw_sources(spark, data_dir))


def erase_cancelled_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warehouse of the staged tables, without the listeners who cancelled; rows of each table before and after."""
    wh = _warehouse(spark, "erase_cancelled_listeners")
    wh.reset()
    nowhere = F.lit(None)
    wh.append("staging_events", _events(spark, data_dir).select("*", nowhere, nowhere), validate=False)
    wh.append("staging_songs", _songs(spark, data_dir).select("*", nowhere), validate=False)
    etl.append_star(wh, wh.read("staging_events"), wh.read("staging_songs"))
    return erasure.erase_cancelled_listeners(wh)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored reports as one frame with report name and position."""
    events, songs = _events(spark, data_dir), _songs(spark, data_dir)
    return etl.run_reports(star.songplay_rows(events, songs), star.dim_artists(songs),
                           star.dim_time(events), star.dim_users(events))


# Incremental loads, each into a new folder under the shared checkpoint folder
def stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports over a warehouse freshly loaded from the raw files (stored tables joined as stored)."""
    wh = _warehouse(spark, "stored_reports")
    wh.reset()
    etl.run_etl_quarantine(wh, raw_sources(spark, data_dir))
    return etl.run_stored_reports(wh)


def run_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named SQL reports over a freshly loaded warehouse, one row per result cell."""
    wh = _warehouse(spark, "run_sql_reports")
    wh.reset()
    etl.run_etl_quarantine(wh, raw_sources(spark, data_dir))
    return etl.report_cells(etl.sql_reports(wh, etl.STORED_REPORTS))


def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw log files month by month, each file exactly once."""
    src = raw_sources(spark, data_dir)
    return incremental.load_log_files_monthly(spark, scratch_location(spark, "log_intake"),
                                              src.log_lines, src.manifest_paths)


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append song plays month by month, each fact row exactly once."""
    return incremental.load_songplays_monthly(_warehouse(spark, "incremental_fact_load"),
                                              _events(spark, data_dir), _songs(spark, data_dir))


def merge_users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the users dimension by monthly upserts."""
    return incremental.merge_users_monthly(spark, scratch_location(spark, "users_merge"),
                                           _events(spark, data_dir))


# Streaming jobs: the table's files are the stream; sinks and checkpoints go to
# a new folder under the shared checkpoint folder.
def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = scratch_location(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def stream_log_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming load of raw log files with quarantine."""
    keys = json_load.manifest_paths(tables.log_manifest(spark, data_dir))
    out, ck = _stream_dirs(spark, "stream_log_files_to_staging")
    return pipelines.run_log_ingest(spark, tables.stream_path(data_dir, tables.LOG_LINES), keys, out, ck)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming fact build, each distinct fact row emitted once."""
    out, ck = _stream_dirs(spark, "stream_songplays")
    return pipelines.run_songplays(spark, tables.stream_path(data_dir, tables.LISTEN_LOG),
                                   _songs(spark, data_dir), out, ck)


def stream_evening_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming evening play counts per artist name."""
    out, ck = _stream_dirs(spark, "stream_evening_artist_counts")
    return pipelines.run_evening_artist_counts(spark, tables.stream_path(data_dir, tables.LISTEN_LOG),
                                               _songs(spark, data_dir), out, ck)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming plays and listeners per hour, late records within four days."""
    out, ck = _stream_dirs(spark, "stream_hourly_plays")
    return pipelines.run_hourly_plays(spark, tables.stream_path(data_dir, tables.LISTEN_LOG), out, ck)


def stream_dedup_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming dedup of log records, however late a copy arrives."""
    out, ck = _stream_dirs(spark, "stream_dedup_log_records")
    return pipelines.run_dedup_records(spark, tables.stream_path(data_dir, tables.LISTEN_LOG), out, ck)


# Reports that relate plays to each other
def artists_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, the ten artists most often played in the same sessions."""
    return listening.artists_played_together(_fact(spark, data_dir))


def artist_fee_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly subscription fees split among artists, by each listener's own plays and pooled."""
    return listening.artist_fee_shares(_fact(spark, data_dir))


def plays_with_level_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play with the level that the listener's latest upgrade or downgrade had put in force."""
    return listening.plays_with_level_in_force(_events(spark, data_dir))


def paths_to_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of pages that often lead to an upgrade within a session."""
    return paths.paths_to_upgrade(_events(spark, data_dir))


def publish_anonymous_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of plays for outside analysts; the secret behind its listener keys is drawn anew and kept nowhere."""
    plays = listening.anonymous_plays(_fact(spark, data_dir), dim_users(spark, data_dir), secrets.token_hex(32))
    path = scratch_location(spark, "anonymous_plays")
    plays.write.parquet(path)
    return spark.read.schema(plays.schema).parquet(path)


def account_for_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every raw log line, counted per file."""
    return accounting.line_fates(etl.parsed_sources(raw_sources(spark, data_dir)))


# Learned reports
def predict_level_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each recent listener changes level within two weeks."""
    return predictive.predict_level_change(_events(spark, data_dir))


def level_change_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the level-change prediction in each of the last four weeks."""
    return predictive.level_change_evaluation(_events(spark, data_dir))


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed artists per listener from implicit ALS on play counts."""
    return predictive.recommend_artists(_fact(spark, data_dir))
