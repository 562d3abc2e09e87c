"""The batch job: load raw JSON into staging, then append the star tables.

``run_etl`` stops at the first refused step and keeps earlier writes;
``run_etl_quarantine`` never stops on bad data, diverting lines, files and
star rows that break a rule to side tables.  The star transforms read only
the staging rows this run loaded, read back from their Parquet batch, so the
JSON is parsed once.  Song-play ids continue above the largest stored id.
"""
from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators.constraints import first_broken_rule
from playmart.operators.keys import dense_ids, fast_ids
from playmart.plans import star
from playmart.schemas import APPEND_ORDER, SPECS
from playmart.sources import json_load
from playmart.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class RawSources:
    """Raw inputs: log lines (file_path, line_no, line), manifest paths, song files (file_path, body)."""
    log_lines: DataFrame
    manifest_paths: list[str]
    song_files: DataFrame


def file_sources(spark: SparkSession, log_prefix: str, song_prefix: str, manifest_file: str) -> RawSources:
    """Raw inputs of the batch job from two storage prefixes and a manifest file."""
    return RawSources(json_load.read_json_lines(spark, log_prefix), json_load.read_manifest(spark, manifest_file),
                      json_load.read_json_files(spark, song_prefix))


STAGING_EXTRA = {"staging_events": ["file_path", "line_no"], "staging_songs": ["file_path"]}
RAW_TEXT = {"staging_events": "line", "staging_songs": "body"}


def staging_rows(parsed: DataFrame, name: str) -> DataFrame:
    """Parsed records as written: staging columns, lineage, and raw text kept only for failures."""
    text = RAW_TEXT[name]
    return parsed.select(*SPECS[name].columns, *STAGING_EXTRA[name],
                         F.when(F.col("reason").isNotNull(), F.col(text)).alias(text), "reason")


def parsed_sources(src: RawSources) -> dict[str, DataFrame]:
    return {"staging_events": json_load.parse_log_lines(src.log_lines, src.manifest_paths),
            "staging_songs": json_load.parse_song_files(src.song_files)}


def _star_frames(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    return {"users": star.dim_users(events), "artists": star.dim_artists(songs),
            "time": star.dim_time(events), "songs": star.dim_songs(songs),
            "songplays": star.songplay_rows(events, songs)}


def next_songplay_id(wh: Warehouse) -> int:
    return wh.next_songplay_id()


def _with_ids(wh: Warehouse, rows: DataFrame) -> DataFrame:
    return fast_ids(rows, "songplay_id", next_songplay_id(wh))


RESULT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("rows_appended", T.LongType())])
QUARANTINE_RESULT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                         T.StructField("rows_appended", T.LongType()),
                                         T.StructField("rows_rejected", T.LongType())])


def run_etl(wh: Warehouse, src: RawSources) -> tuple[DataFrame, Exception | None]:
    """Strict job.  Returns (one row per table written, the error that stopped it or None)."""
    spark = wh.spark
    wh.require()
    written: list[tuple[str, int]] = []
    batches: dict[str, str] = {}
    try:
        for name, parsed in parsed_sources(src).items():
            spec = SPECS[name]
            rows = json_load.fail_on_bad_records(parsed, STAGING_EXTRA[name]).select(
                *spec.columns, *STAGING_EXTRA[name])
            batches[name], n = wh.append(name, rows)
            written.append((name, n))
        frames = _star_frames(wh.read_batch("staging_events", batches["staging_events"]),
                              wh.read_batch("staging_songs", batches["staging_songs"]))
        for name in APPEND_ORDER:
            df = _with_ids(wh, frames[name]) if name == "songplays" else frames[name]
            _, n = wh.append(name, df, validate=True)
            written.append((name, n))
        error = None
    except Exception as exc:
        if not json_load.is_refusal(exc):
            raise
        log.warning("batch job stopped: %s", str(exc).splitlines()[0] if str(exc) else exc)
        error = exc
    return spark.createDataFrame(written, RESULT_SCHEMA), error


def _star_rows_with_rules(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Star rows tagged with the first rule they break; only passing song plays get ids."""
    tagged = rows.withColumn("rule", first_broken_rule(SPECS[name]))
    if name != "songplays":
        return tagged
    with_ids = fast_ids(tagged, "songplay_id", next_songplay_id(wh))
    return with_ids.select(F.when(F.col("rule").isNull(), F.col("songplay_id")).alias("songplay_id"),
                           *star.FACT_COLUMNS, "rule")


def append_star(wh: Warehouse, events: DataFrame, songs: DataFrame) -> list[tuple[str, int, int]]:
    """Append the star rows of staged events and songs; (table, rows appended, rows that break a rule) of each."""
    frames, out = _star_frames(events, songs), []
    for name in APPEND_ORDER:
        _, n_good, n_bad = wh.append_split(name, _star_rows_with_rules(wh, name, frames[name]))
        out.append((name, n_good, n_bad))
    return out


def run_etl_quarantine(wh: Warehouse, src: RawSources) -> DataFrame:
    """Job that never stops on bad data; one row per target with appended and rejected counts.

    Each table is one write job: accepted rows and diverted ones (bad records,
    rule-breaking rows) are written together, so nothing is computed twice.
    """
    wh.require()
    out: list[tuple[str, int, int]] = []
    batches: dict[str, str] = {}
    for name, parsed in parsed_sources(src).items():
        batches[name], n_loaded, n_bad = wh.append_split(name, staging_rows(parsed, name))
        out.append((name, n_loaded, n_bad))
    out += append_star(wh, wh.read_batch("staging_events", batches["staging_events"]),
                       wh.read_batch("staging_songs", batches["staging_songs"]))
    return wh.spark.createDataFrame(out, QUARANTINE_RESULT_SCHEMA)


WAREHOUSE_TABLES = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")


def full_refresh(wh: Warehouse, src: RawSources) -> DataFrame:
    """Reset, then run the quarantining job; returns row counts of the seven tables."""
    wh.reset()
    run_etl_quarantine(wh, src).collect()
    rows = [(t, wh.count(t)) for t in WAREHOUSE_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return wh.spark.createDataFrame(rows, schema)


def rerun_etl_append(wh: Warehouse, src: RawSources) -> DataFrame:
    """Run the quarantining job twice without a reset and report how every table grew."""
    targets = [r["table_name"] for r in run_etl_quarantine(wh, src).collect()]
    first = {t: wh.count(t) for t in targets}
    run_etl_quarantine(wh, src).collect()
    second = {t: wh.count(t) for t in targets}
    ids = wh.read("songplays").select("songplay_id").distinct().count()
    rows = [(t, first[t], second[t], ids if t == "songplays" else None) for t in targets]
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rows_after_first", T.LongType()),
                           T.StructField("rows_after_second", T.LongType()),
                           T.StructField("distinct_ids", T.LongType())])
    return wh.spark.createDataFrame(rows, schema)


def load_staging(wh: Warehouse, src: RawSources, name: str, quarantine: bool) -> DataFrame:
    """Load one staging table; strict mode raises ``LoadError`` and writes nothing on a bad record."""
    parsed = parsed_sources(src)[name]
    spec = SPECS[name]
    extra = STAGING_EXTRA[name]
    if not quarantine:
        rows = json_load.fail_on_bad_records(parsed, extra).select(*spec.columns, *extra)
        try:
            batch, _ = wh.append(name, rows, validate=False)
        except Exception as exc:
            if not json_load.is_refusal(exc):
                raise
            raise json_load.LoadError(f"{name} load failed; nothing was written") from exc
        return wh.read_batch(name, batch).select(*spec.columns)
    batch, _, _ = wh.append_split(name, staging_rows(parsed, name))
    return wh.read_batch(name, batch)


def report_rows(top_artists: DataFrame, gender_level: DataFrame) -> DataFrame:
    """Both reports as one frame: report, position (1-based order), name, gender, level, songplays.

    Both inputs are already small (a top-k and one row per gender and level),
    so numbering them needs no partitioning key.
    """
    from pyspark.sql import Window
    a = top_artists.select(
        F.lit("top_evening_artists").alias("report"),
        F.row_number().over(Window.orderBy(F.col("songplays").desc(), F.col("name").asc_nulls_last()))
         .cast("int").alias("position"),
        "name", F.lit(None).cast("string").alias("gender"), F.lit(None).cast("string").alias("level"),
        "songplays")
    b = gender_level.select(
        F.lit("plays_by_gender_level").alias("report"),
        F.row_number().over(Window.orderBy(F.col("gender").asc_nulls_last(), F.col("level").asc_nulls_last()))
         .cast("int").alias("position"),
        F.lit(None).cast("string").alias("name"), "gender", "level", "songplays")
    return a.unionByName(b)


def run_reports(fact: DataFrame, artists: DataFrame, time: DataFrame, users: DataFrame) -> DataFrame:
    """The two stored reports over star rows, as ``report_rows``."""
    from playmart.plans.reports import plays_by_gender_level, top_evening_artists
    return report_rows(top_evening_artists(fact, artists, time), plays_by_gender_level(fact, users))


def run_stored_reports(wh: Warehouse) -> DataFrame:
    """The two reports over the warehouse's stored tables (duplicates included, as SQL would)."""
    return run_reports(wh.read("songplays"), wh.read("artists"), wh.read("time"), wh.read("users"))


def sql_reports(wh: Warehouse, reports: dict[str, str]) -> dict[str, DataFrame]:
    """Results of named SQL queries over the stored tables, which the queries call by their plain names.

    The names are temporary views while the queries are planned; a view of
    the caller's own that has the same name raises an error.
    """
    named = []
    try:
        for table in WAREHOUSE_TABLES:
            wh.read(table).createTempView(table)
            named.append(table)
        return {name: wh.spark.sql(query) for name, query in reports.items()}
    finally:
        for table in named:
            wh.spark.catalog.dropTempView(table)


#: Reports over the stored tables, by name.
STORED_REPORTS = {
    "top_evening_artists": """
SELECT name, count(*) AS songplays
FROM songplays JOIN artists USING (artist_id) JOIN time USING (start_time)
WHERE time.hour BETWEEN 18 AND 23
GROUP BY name ORDER BY songplays DESC, name NULLS LAST LIMIT 10""",
    "plays_by_gender_level": """
SELECT users.gender, songplays.level, count(*) AS songplays
FROM songplays JOIN users USING (user_id)
GROUP BY users.gender, songplays.level ORDER BY gender NULLS LAST, level NULLS LAST""",
    "top_titles": """
SELECT title, count(DISTINCT user_id) AS listeners
FROM songplays JOIN songs USING (song_id)
GROUP BY title ORDER BY listeners DESC, title LIMIT 10""",
}


def report_cells(results: dict[str, DataFrame]) -> DataFrame:
    """Results of any columns as one table: report, position (of the row), column_no, column_name, value.

    Positions follow each result's own order.  ``results`` must not be empty.
    """
    cells = []
    for name, df in results.items():
        values = [F.struct(F.lit(i + 1).alias("column_no"), F.lit(c).alias("column_name"),
                           F.col(f"_{i}").cast("string").alias("value")) for i, c in enumerate(df.columns)]
        rows = dense_ids(df.toDF(*(f"_{i}" for i in range(len(df.columns)))), "position", [], start=1)
        cells.append(rows.select(F.lit(name).alias("report"), F.col("position").cast("int"),
                                 F.inline(F.array(*values))))
    return reduce(DataFrame.unionByName, cells)


def _run_reports_sql() -> str:
    from playmart.plans.reports import PLAYS_BY_GENDER_LEVEL_SQL, TOP_EVENING_ARTISTS_SQL
    return f"""
SELECT 'top_evening_artists' AS report, CAST(row_number() OVER (ORDER BY songplays DESC, name ASC NULLS LAST)
         AS INTEGER) AS position, name, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS VARCHAR) AS level, songplays
FROM ({TOP_EVENING_ARTISTS_SQL})
UNION ALL
SELECT 'plays_by_gender_level', CAST(row_number() OVER (ORDER BY gender ASC NULLS LAST, level ASC NULLS LAST)
         AS INTEGER), CAST(NULL AS VARCHAR), gender, level, songplays
FROM ({PLAYS_BY_GENDER_LEVEL_SQL})
"""


RUN_REPORTS_SQL = _run_reports_sql()
