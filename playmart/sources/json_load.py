"""Loading raw JSON records into typed staging rows.

Two bindings from JSON keys to staging columns are supported:

* by manifest position (app-log lines): the i-th path of an ordered list of
  JSON paths feeds the i-th staging column, whatever the column is called;
* by name (song files): each staging column takes the key spelled the same.

Keys match case-exactly.  A missing key or JSON ``null`` gives NULL and other
keys are ignored.  Strings are unescaped; a number bound for a string column
keeps its written text; quoted digits convert to a numeric column.  A record
fails when it is not one JSON object, when a value cannot convert to its
column type (ANSI rules), or when a string is longer than the column's
declared byte width.

Parsing runs inside the JVM (``regexp_replace`` then ``from_json`` with every
field read as text, then ``try_cast``), one pass per record, with no Python
in the data path.  Each parsed row carries ``reason``: NULL when the record
loads, else the first rule it broke.
"""
from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.json import json_path_key, quote_bare_numbers
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec

_CORRUPT = "__corrupt"
# One JSON object, possibly surrounded by whitespace and written over lines.  Java steps over "." much faster than over a
# class such as [\s\S], which means the same here.
_OBJECT_SHAPE = r"(?s)^\s*\{.*\}\s*$"
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}


class LoadError(RuntimeError):
    """A strict load met a record that cannot load."""


def is_refusal(error: Exception) -> bool:
    """Whether data was refused (a bad record, a broken rule), as opposed to a fault of the system."""
    return isinstance(error, LoadError) or "USER_RAISED_EXCEPTION" in str(error)


def manifest_paths(manifest: DataFrame) -> list[str]:
    """The manifest's JSON paths in position order.

    The manifest is configuration with one row per staging column, so it is
    read to the driver once, like a schema.
    """
    rows = manifest.select("position", "json_path").orderBy("position").collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise LoadError(f"manifest positions must be 1..n without gaps, got {positions}")
    return [r["json_path"] for r in rows]


def parse_records(df: DataFrame, text_col: str, keys: list[str], spec: TableSpec) -> DataFrame:
    """Add the spec's typed columns and ``reason`` to every row of ``df``.

    ``keys[i]`` is the JSON key that feeds ``spec.columns[i]``.
    """
    if len(keys) != len(spec.columns):
        raise LoadError(f"{len(keys)} keys for {len(spec.columns)} columns of {spec.name}")
    unique = list(dict.fromkeys(keys))
    text = F.col(text_col)
    # Spark's parser stops at the end of the first value, so the text is parsed inside a wrapper
    # whose own end must be reached: once as the only element of an array, once as a plain value.
    record = T.StructType([T.StructField(k, T.StringType()) for k in unique])
    end = [T.StructField("end", T.IntegerType()), T.StructField(_CORRUPT, T.StringType())]
    listed = F.from_json(F.concat(F.lit('{"r":['), quote_bare_numbers(text, unique), F.lit('],"end":1}')),
                         T.StructType([T.StructField("r", T.ArrayType(record)), *end]), _STRICT)
    plain = F.from_json(F.concat(F.lit('{"r":'), text, F.lit(',"end":1}')), T.StructType(end), _STRICT)
    staged = df.withColumn("__l", listed).withColumn("__p", plain).withColumn("__j", F.get("__l.r", F.lit(0)))
    is_object = F.coalesce(
        text.rlike(_OBJECT_SHAPE) & (F.size("__l.r") == 1) & (F.col("__l.end") == 1) & (F.col("__p.end") == 1)
        & F.col("__j").isNotNull() & F.col(f"__l.{_CORRUPT}").isNull() & F.col(f"__p.{_CORRUPT}").isNull(), F.lit(False))

    values, checks = [], []
    for field, key in zip(spec.schema.fields, keys):
        raw = F.col("__j").getField(key)
        if isinstance(field.dataType, T.StringType):
            value = raw
        else:
            value = raw.try_cast(field.dataType)
            checks.append((raw.isNotNull() & value.isNull(),
                           F.concat(F.lit(f"column {field.name}: cannot convert '"), raw,
                                    F.lit(f"' to {field.dataType.simpleString()}"))))
        width = spec.max_bytes.get(field.name)
        if width is not None:
            checks.append((F.coalesce(F.octet_length(value) > width, F.lit(False)),
                           F.lit(f"column {field.name}: longer than {width} byte(s)")))
        values.append(value.alias(field.name))

    reason = F.lit(None).cast("string")
    for test, message in reversed(checks):
        reason = F.when(test, message).otherwise(reason)
    reason = F.when(~is_object, F.lit("not one complete JSON object")).otherwise(reason)
    keep = [c for c in df.columns]
    return staged.select(*keep, *values, reason.alias("reason"))


def parse_log_lines(lines: DataFrame, paths: list[str], spec: TableSpec = STAGING_EVENTS,
                    text_col: str = "line") -> DataFrame:
    """Parse app-log lines, binding the i-th manifest path to the i-th staging column."""
    return parse_records(lines, text_col, [json_path_key(p) for p in paths], spec)


def parse_song_files(files: DataFrame, spec: TableSpec = STAGING_SONGS,
                     text_col: str = "body") -> DataFrame:
    """Parse song files, binding each staging column to the key spelled the same."""
    return parse_records(files, text_col, spec.columns, spec)


def fail_on_bad_records(parsed: DataFrame, where: list[str]) -> DataFrame:
    """Rows of a parsed frame, guarded so evaluating a bad record fails the whole job.

    The guard is a filter, so it runs for every row even when later steps
    read only some columns.
    """
    origin = F.concat_ws(":", *[F.col(c).cast("string") for c in where])
    msg = F.concat(F.lit("cannot load record "), origin, F.lit(": "), F.col("reason"))
    return parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(msg)).otherwise(F.lit(True)))


def _hidden_files(spark: SparkSession, prefix: str) -> list[str]:
    """Files below a prefix that Spark leaves out: their name, or that of a folder on the way, starts with ``_`` or ``.``.

    Each level of folders is asked for such names alone, so only they come to
    the driver's Python process.
    """
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    root = path_of(prefix)
    storage = root.getFileSystem(spark._jsc.hadoopConfiguration())
    level, found = storage.makeQualified(root).toString(), []
    while len(storage.globStatus(path_of(f"{level}/*")) or []):
        for entry in storage.globStatus(path_of(f"{level}/[_.]*")) or []:
            files = storage.listFiles(entry.getPath(), True)
            while files.hasNext():
                found.append(files.next().getPath().toString())
        level += "/*"
    return list(dict.fromkeys(found))


_SHOWN = "@hidden@"


def _text_below(spark: SparkSession, prefix: str, **how) -> DataFrame:
    """``file_path``, ``block``, ``at`` and ``value`` of every line (or file) below a prefix, whatever the files are called.

    Spark's readers skip hidden files even when they are named one by one.
    These are read through a path mapping under which their names are plain.
    """
    def read(paths: str | list[str], **more: str) -> DataFrame:
        return spark.read.options(**more).text(paths, **how).select(
            F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"), "value")

    rows = read(prefix, recursiveFileLookup="true")
    hidden = _hidden_files(spark, prefix)
    if not hidden:
        return rows
    store = re.match(r"(?:[^/:]+:(?://[^/]*)?)?", hidden[0])[0]
    name = f"m{uuid.uuid4().hex}"
    plain = [f"viewfs://{name}" + re.sub(r"/([_.])", rf"/{_SHOWN}\1", path[len(store):]) for path in hidden]
    rule = f"replaceresolveddstpath:{_SHOWN}([_.]):$1;replaceresolveddstpath: :%20#.^(?<path>/.*)$"
    shown = read(plain, **{f"fs.viewfs.mounttable.{name}.linkRegex.{rule}": f"{store}${{path}}"})
    return rows.unionByName(shown.withColumn("file_path", F.replace(
        F.replace("file_path", F.lit(f"viewfs://{name}"), F.lit(store)), F.lit(_SHOWN), F.lit(""))))


def read_json_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Lines of every file under a storage prefix, at any depth, with path and 1-based line number.

    Names that start with ``_`` or ``.`` count too, and so do blank lines.
    Large files are read in blocks by many tasks.  A line's number is its
    place in its block plus the lines of the file's earlier blocks, so no
    file is held in one row and nothing is sorted.
    """
    raw = _text_below(spark, prefix, lineSep="\n")
    blocks = raw.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file_path", "block",
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return (raw.join(before, ["file_path", "block"])
               .select("file_path", (F.col("at") + F.col("shift")).cast("int").alias("line_no"),
                       F.regexp_replace("value", r"\r$", "").alias("line")))


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    """The key paths of a manifest file ``{"jsonpaths": ["$['artist']", ...]}``, in column order."""
    return spark.read.schema("jsonpaths array<string>").json(path, multiLine=True, mode="FAILFAST").first()["jsonpaths"]


def read_json_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Whole bodies of every file under a storage prefix, at any depth and of any name."""
    return _text_below(spark, prefix, wholetext=True).select("file_path", F.col("value").alias("body"))
