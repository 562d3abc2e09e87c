"""Reading the input tables.

Every input is a Parquet table named ``<name>.parquet`` inside a data folder
given by the caller.  Reads are lazy, so Catalyst prunes columns and pushes
filters into each scan.
"""
from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS

LISTEN_LOG = "listen_log"
SONG_CATALOG = "song_catalog"
LOG_LINES = "log_lines"
SONG_FILES = "song_files"
LOG_MANIFEST = "log_manifest"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A Parquet folder, or None where nothing has been written; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged app-log events, in staging column order."""
    return read_table(spark, data_dir, LISTEN_LOG).select(*STAGING_EVENTS.columns)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged song records, in staging column order."""
    return read_table(spark, data_dir, SONG_CATALOG).select(*STAGING_SONGS.columns)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw app-log lines (file_path, line_no, line)."""
    return read_table(spark, data_dir, LOG_LINES)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files (file_path, body)."""
    return read_table(spark, data_dir, SONG_FILES)


def log_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_MANIFEST)


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern for reading table ``name`` as a file stream.

    The streaming file source needs a folder or a glob, not a single file.
    Wrapping the last character of the table's name in a character class
    makes a glob that matches exactly that name, whether it is one Parquet
    file or a folder of them.
    """
    file = f"{name}.parquet"
    return f"{data_dir.rstrip('/')}/{file[:-1]}[{file[-1]}]"
