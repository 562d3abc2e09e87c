"""JSON loading: Spark results against a brute-force Python loader, plus hand-made edge cases."""
import json
import os
import re

import pytest
from pyspark.sql import types as T

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources import json_load, tables
from tests.helpers import explained

INT_RE = re.compile(r"\s*[+-]?\d+\s*")


def _convert(value, dtype):
    """(typed value, ok) for one JSON value bound to a column type, by the loader's rules."""
    if value is None:
        return None, True
    if isinstance(value, bool):
        text = "true" if value else "false"
    elif isinstance(value, (dict, list)):
        text = json.dumps(value, separators=(",", ":"))
    else:
        text = value  # strings, and numbers kept as their written text
    if isinstance(dtype, T.StringType):
        return text, True
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        if not INT_RE.fullmatch(text):
            return None, False
        v = int(text)
        bound = 2**31 if isinstance(dtype, T.IntegerType) else 2**63
        return (v, True) if -bound <= v < bound else (None, False)
    try:
        return float(text), True
    except ValueError:
        return None, False


def brute_force(text, keys, spec):
    """(row or None) for one record: the reference loader written with Python's json module."""
    try:
        obj = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    row = []
    for field, key in zip(spec.schema.fields, keys):
        v, ok = _convert(obj.get(key), field.dataType)
        if not ok:
            return None
        width = spec.max_bytes.get(field.name)
        if width is not None and v is not None and len(v.encode("utf-8")) > width:
            return None
        row.append(v)
    return tuple(row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_lines_match_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    paths = json_load.manifest_paths(tables.log_manifest(spark, d))
    keys = [json_load.json_path_key(p) for p in paths]
    lines = tables.log_lines(spark, d)
    parsed = json_load.parse_log_lines(lines, paths)
    got = {(r["file_path"], r["line_no"]): (None if r["reason"] else tuple(r[c] for c in STAGING_EVENTS.columns))
           for r in parsed.collect()}
    want = {(r["file_path"], r["line_no"]): brute_force(r["line"], keys, STAGING_EVENTS)
            for r in lines.collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]
    assert any(v is None for v in want.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_song_files_match_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    files = tables.song_files(spark, d)
    parsed = json_load.parse_song_files(files)
    got = {r["file_path"]: (None if r["reason"] else tuple(r[c] for c in STAGING_SONGS.columns))
           for r in parsed.collect()}
    want = {r["file_path"]: brute_force(r["body"], STAGING_SONGS.columns, STAGING_SONGS)
            for r in files.collect()}
    assert got == want


def _lines(spark, texts):
    return spark.createDataFrame([("f.json", i + 1, t) for i, t in enumerate(texts)],
                                 "file_path string, line_no int, line string")


def test_number_text_quoted_digits_missing_and_extra_keys(spark):
    paths = [f"$['{c}']" for c in ["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                                    "length", "level", "location", "method", "page", "registration",
                                    "sessionId", "song", "status", "ts", "userAgent", "userId"]]
    # A made-up log line for the test.
    line = ('{"auth":"Logged In","gender":"F","itemInSession":"42","registration":1600000000123.0,'
            '"userAgent":"\\"Mozilla\\/5.0\\"","userId":7,"extra":1,"ts":1700000000001}')
    row = json_load.parse_log_lines(_lines(spark, [line]), paths).first()
    assert row["reason"] is None
    assert row["itemInSession"] == 42
    assert row["registration"] == "1600000000123.0"
    assert row["userAgent"] == '"Mozilla/5.0"'
    assert row["userId"] == "7"
    assert row["location"] is None and row["ts"] == 1700000000001


def test_bad_values_and_truncated_lines_fail(spark):
    paths = ["$['sessionId']", "$['gender']"]
    spec = T.StructType([T.StructField("sessionId", T.IntegerType()), T.StructField("gender", T.StringType())])
    from playmart.schemas import TableSpec
    s = TableSpec("t", spec, max_bytes={"gender": 1})
    # Made-up records for the test, most of them deliberately broken.
    texts = ['{"sessionId":"abc","gender":"F"}', '{"sessionId":3,"gender":"F"',
             '{"sessionId":3,"gender":"XY"}', '{"sessionId":3,"gender":"é"}', '[1]',
             '{"sessionId":3,"gender":"M"}']
    rows = json_load.parse_log_lines(_lines(spark, texts), paths, spec=s).orderBy("line_no").collect()
    assert [r["reason"] is None for r in rows] == [False, False, False, False, False, True]


def test_manifest_binds_by_position(spark):
    spec = STAGING_EVENTS
    paths = [f"$['{c}']" for c in spec.columns]
    paths[2], paths[5] = paths[5], paths[2]  # swap firstName and lastName
    line = '{"firstName":"Ann","lastName":"Lee","gender":"F"}'
    row = json_load.parse_log_lines(_lines(spark, [line]), paths).first()
    assert (row["firstName"], row["lastName"]) == ("Lee", "Ann")


def test_pretty_printed_song_file_loads(spark):
    body = json.dumps({"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
                       "artist_location": "", "artist_name": "A", "song_id": "SO1", "title": "T",
                       "duration": 200.5, "year": 0}, indent=4)
    files = spark.createDataFrame([("song-data/A/B/C/TR1.json", body)], "file_path string, body string")
    row = json_load.parse_song_files(files).first()
    assert row["reason"] is None and row["artist_location"] == "" and row["year"] == 0


def test_reads_nested_files_from_a_prefix(spark, scratch):
    songs = os.path.join(scratch, "songs")
    for sub in ["a/b/c", "d"]:
        os.makedirs(os.path.join(songs, sub))
        with open(os.path.join(songs, sub, "x.json"), "w") as f:
            json.dump({"num_songs": 1, "song_id": "S" + sub[0]}, f, indent=2)  # spread over lines
    files = json_load.parse_song_files(json_load.read_json_files(spark, songs))
    assert sorted((r["song_id"], r["reason"]) for r in files.collect()) == [("Sa", None), ("Sd", None)]
    logs = os.path.join(scratch, "logs", "2024", "01")
    os.makedirs(logs)
    with open(os.path.join(logs, "2024-01-01-events-0000.json"), "w") as f:
        f.write('{"ts":1}\n{"ts":2}\n\n{"ts":4}\n')
    lines = json_load.read_json_lines(spark, os.path.join(scratch, "logs"))
    assert sorted((r["line_no"], r["line"]) for r in lines.collect()) == [
        (1, '{"ts":1}'), (2, '{"ts":2}'), (3, ""), (4, '{"ts":4}')]


def test_reads_files_whose_names_spark_hides(spark, scratch):
    names = ["a.json", "_b.json", "sub/_c/_d/e f.json", "sub/.g.json", "_h.json"]
    for i, name in enumerate(names):
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(f"{i}\n" * (i + 1))
    lines = json_load.read_json_lines(spark, scratch).collect()
    assert sorted((r["file_path"].split(scratch)[1][1:].replace("%20", " "), r["line_no"], r["line"]) for r in lines) == sorted(
        (name, n + 1, str(i)) for i, name in enumerate(names) for n in range(i + 1))
    assert {r["file_path"].split("/")[0] for r in lines} == {"file:"}
    files = json_load.read_json_files(spark, scratch).collect()
    assert sorted(r["body"] for r in files) == [f"{i}\n" * (i + 1) for i in range(5)]


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, scratch):
    lines = [str(i) * (i % 7) for i in range(2000)]  # every seventh line is blank
    os.makedirs(scratch, exist_ok=True)
    for name in ("a", "b"):
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write("\r\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = json_load.read_json_lines(spark, scratch)
        got = sorted((r["file_path"][-1], r["line_no"], r["line"]) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted((name, i + 1, line) for name in "ab" for i, line in enumerate(lines))


def test_manifest_paths_parse():
    assert json_load.json_path_key("$['itemInSession']") == "itemInSession"
    assert json_load.json_path_key("$.ts") == "ts"
    with pytest.raises(ValueError):
        json_load.json_path_key("$.a.b")


def test_only_one_complete_json_object_loads(spark):
    """Made-up damaged records: each holds more, less or other than one JSON object."""
    from playmart.schemas import STAGING_SONGS
    bad = ['{"year":1}{"year":2}', '{"year":1} x}', '{"year":1}}', "{'year':1}", '{"year":1}],"x":[{}', '[{"year":1}]',
           '{"year":1', "", "1"]
    rows = [(t,) for t in [*bad, '{"year":1}', ' {"year":\n1} ', '{}']]
    found = json_load.parse_song_files(spark.createDataFrame(rows, "body string"), STAGING_SONGS).collect()
    assert {r["body"] for r in found if r["reason"]} == set(bad)
    assert sorted(r["year"] or 0 for r in found if not r["reason"]) == [0, 1, 1]


def test_only_refused_data_counts_as_a_refusal():
    assert json_load.is_refusal(RuntimeError("[USER_RAISED_EXCEPTION] cannot load record"))
    assert not json_load.is_refusal(OSError("no space left on device"))


def test_manifest_values_keep_their_written_text(spark):
    from playmart.functions.json import json_path_values
    rows = spark.createDataFrame([('{"ts":1,"registration":1739055280698.0,"page":"a\\/b"}',)], "line string")
    got = json_path_values(rows, "line", ["$['registration']", "$['page']", "$['ts']", "$['none']"]).first()
    assert tuple(got)[1:] == ("1739055280698.0", "a/b", "1", None)


def test_objects_over_several_lines_load_by_a_cheap_pattern(spark):
    """Made-up song files; a class such as [\\s\\S] took most of the time of a load."""
    files = spark.createDataFrame([("a", '\n {"song_id":\n"S",\r\n"title":"x y"}\n\t'), ("b", '["S"]\n'), ("c", None), ("d", "")], "file_path string, body string")
    parsed = json_load.parse_song_files(files)
    assert r"[\s\S]" not in explained(parsed)
    assert {r["file_path"]: (r["title"], r["reason"] is None) for r in parsed.collect()} == {
        "a": ("x y", True), "b": (None, False), "c": (None, False), "d": (None, False)}
