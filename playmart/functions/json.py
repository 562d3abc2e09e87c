"""JSON helpers for loading raw log lines and song files.

Spark's ``from_json`` re-renders a bare number bound for a string field
(``1754000000000.0`` becomes ``1.754E12``).  The loaders need the written
text, so before parsing they wrap every bare number that follows one of the
expected keys in quotes.  A key followed by an unescaped quote and a colon can
only be a real key: inside a JSON string both quotes would be escaped.
"""
from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON number grammar: optional minus, integer part, optional fraction and exponent.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_PATH_RE = re.compile(r"""^\$(?:\[\s*'((?:[^'\\]|\\.)*)'\s*\]|\[\s*"((?:[^"\\]|\\.)*)"\s*\]|\.([A-Za-z_][A-Za-z0-9_]*))$""")


def json_path_key(path: str) -> str:
    """Top-level key named by a manifest path such as ``$['firstName']`` or ``$.ts``."""
    m = _PATH_RE.match(path.strip())
    if not m:
        raise ValueError(f"unsupported JSON path {path!r}: only top-level keys are allowed")
    key = next(g for g in m.groups() if g is not None)
    return re.sub(r"\\(.)", r"\1", key)


def quote_bare_numbers(text: Column, keys: list[str]) -> Column:
    """Wrap bare numeric values of the given keys in quotes, keeping their text."""
    alternation = "|".join(re.escape(json_escape(k)) for k in sorted(set(keys), key=len, reverse=True))
    pattern = r'("(?:' + alternation + r')"\s*:\s*)(' + _NUMBER + r')(?=\s*[,}])'
    return F.regexp_replace(text, pattern, '$1"$2"')


def json_escape(key: str) -> str:
    """A key as it is written between quotes in JSON text (no escapes needed for plain names)."""
    return key.replace("\\", "\\\\").replace('"', '\\"')


def json_path_values(df: DataFrame, text_col: str, paths: list[str]) -> DataFrame:
    """Add the value at each top-level manifest path, as written, parsing every text once."""
    keys = [json_path_key(p) for p in paths]
    schema = T.StructType([T.StructField(k, T.StringType()) for k in dict.fromkeys(keys)])
    parsed = df.withColumn("__j", F.from_json(quote_bare_numbers(F.col(text_col), keys), schema))
    return parsed.select(*df.columns, *(F.col("__j").getField(k).alias(k) for k in keys))
