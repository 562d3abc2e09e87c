"""Warehouse lifecycle and the batch job on small hand-made raw inputs."""
import json

import pytest
from pyspark.sql import functions as F

from playmart.plans import etl
from playmart.warehouse import Warehouse
from playmart.schemas import STAGING_EVENTS
from tests.builders import EVENT_DEFAULTS, ms

PATHS = [f"$['{c}']" for c in STAGING_EVENTS.columns]


def _line(**kw):
    return json.dumps({**EVENT_DEFAULTS, **kw})


def _song(**kw):
    base = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
            "artist_location": "", "artist_name": "A", "song_id": "SO1", "title": "T", "duration": 1.0,
            "year": 0}
    return json.dumps({**base, **kw})


def _sources(spark, lines, bodies):
    ll = spark.createDataFrame([("log-data/2024-01-01-events-0000.json", i + 1, t) for i, t in enumerate(lines)],
                               "file_path string, line_no int, line string")
    sf = spark.createDataFrame([(f"song-data/{i}.json", b) for i, b in enumerate(bodies)],
                               "file_path string, body string")
    return etl.RawSources(ll, PATHS, sf)


def test_reset_leaves_seven_empty_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.drop_tables()  # nothing exists yet: not an error
    wh.reset()
    assert {t: wh.count(t) for t in etl.WAREHOUSE_TABLES} == {t: 0 for t in etl.WAREHOUSE_TABLES}
    wh.append("users", spark.createDataFrame([("1", "a", "b", "F", "free")], "a string, b string, c string, d string, e string"))
    assert wh.count("users") == 1
    wh.reset()
    assert wh.count("users") == 0
    assert Warehouse(spark, scratch).count("users") == 0  # a new handle finds the same generation


def test_refused_write_adds_no_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.reset()
    rows = spark.createDataFrame([("1", "a", "b", "F", "free"), ("2", "a", "b", "XY", "free")],
                                 "a string, b string, c string, d string, e string")
    with pytest.raises(Exception):
        wh.append("users", rows)
    assert wh.count("users") == 0


def test_strict_job_stops_at_first_refused_step(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines = [_line(artist="A", song="T", ts=ms("2024-01-01 20:00:00")),
             _line(artist="A", song="T", ts=ms("2024-01-01 21:00:00"), userId=None)]
    result, error = etl.run_etl(wh, _sources(spark, lines, [_song()]))
    assert error is not None
    written = {r["table_name"]: r["rows_appended"] for r in result.collect()}
    assert written == {"staging_events": 2, "staging_songs": 1, "users": 1, "artists": 1, "time": 2,
                       "songs": 1}
    assert wh.count("songplays") == 0


def test_bad_line_fails_strict_load_and_writes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    # The second made-up line has text where a number belongs.
    result, error = etl.run_etl(wh, _sources(spark, [_line(), '{"sessionId":"x"}'], [_song()]))
    assert error is not None and result.count() == 0 and wh.count("staging_events") == 0


def test_quarantine_job_and_rerun_double_everything(spark, scratch):
    wh = Warehouse(spark, scratch)
    # Made-up lines for the test: one cut off on purpose, one with a two-byte gender.
    lines = [_line(artist="A", song="T", ts=ms("2024-01-01 20:00:00")),
             _line(artist="A", song="T", ts=ms("2024-01-01 21:00:00"), userId=None),
             '{"artist":"A","song"', _line(gender="XY", userId="5")]
    src = _sources(spark, lines, [_song(), _song(song_id="SO2", artist_location=None), '{"duration":"x"}'])
    out = etl.rerun_etl_append(wh, src)
    got = {r["table_name"]: (r["rows_after_first"], r["rows_after_second"], r["distinct_ids"]) for r in out.collect()}
    assert got["staging_events"] == (2, 4, None)  # the cut-off and XY-gender lines are quarantined
    assert got["staging_songs"] == (2, 4, None)
    assert got["songplays"] == (2, 4, 4)
    assert wh.count("staging_events_quarantine") == 4 and wh.count("staging_songs_quarantine") == 2
    assert wh.count("songplays_rejects") == 4 and wh.count("artists_rejects") == 2
    assert wh.count("users_rejects") == 0
    ids = wh.read("songplays").agg(F.min("songplay_id"), F.count_distinct("songplay_id")).first()
    assert ids[0] >= 0 and ids[1] == 4


def test_full_refresh_is_repeatable(spark, scratch):
    wh = Warehouse(spark, scratch)
    src = _sources(spark, [_line(artist="A", song="T", ts=ms("2024-01-01 20:00:00"))], [_song()])
    first = {r["table_name"]: r["row_count"] for r in etl.full_refresh(wh, src).collect()}
    etl.run_etl_quarantine(wh, src)  # a later partial run, then a restart
    again = {r["table_name"]: r["row_count"] for r in etl.full_refresh(wh, src).collect()}
    assert first == again and first["songplays"] == 1


def test_stored_reports_multiply_after_a_second_run(spark, scratch):
    """Appending twice duplicates artist and time rows, so evening counts grow 8x and gender counts 4x."""
    wh = Warehouse(spark, scratch)
    lines = [_line(artist="A", song="T", ts=ms("2024-01-01 20:00:00")),
             _line(artist="A", song="T", ts=ms("2024-01-01 21:00:00"), userId="2", gender="M")]
    src = _sources(spark, lines, [_song()])
    etl.run_etl_quarantine(wh, src)
    once = {r["report"] + str(r["position"]): r["songplays"] for r in etl.run_stored_reports(wh).collect()}
    etl.run_etl_quarantine(wh, src)
    twice = {r["report"] + str(r["position"]): r["songplays"] for r in etl.run_stored_reports(wh).collect()}
    assert once == {"top_evening_artists1": 2, "plays_by_gender_level1": 1, "plays_by_gender_level2": 1}
    assert twice == {"top_evening_artists1": 16, "plays_by_gender_level1": 4, "plays_by_gender_level2": 4}


def test_ids_continue_after_a_stop_before_the_ledger_note(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.reset()
    fact = spark.createDataFrame([(5, None, "1", "free", "S", "A", 1, "L", "U")],
                                 "a bigint, b timestamp_ntz, c string, d string, e string, f string, g int, h string, i string")
    wh.append("songplays", fact, validate=False)
    assert wh.next_songplay_id() == 6
    # A batch whose data committed but whose ledger note never came: only its folder is scanned.
    wh._ledger_note("lost", None)
    wh._write_batch(wh.current(), "songplays", wh.read("songplays").withColumn("songplay_id", F.lit(41).cast("long"))
                    .select("*", F.lit(None).cast("string").alias("rule"), F.lit(True).alias("accepted")), "lost")
    assert wh.next_songplay_id() == 42
    wh._ledger_note("failed", None)  # a write that failed leaves no folder
    assert wh.next_songplay_id() == 42


def test_quarantine_job_counts_match_the_transforms(spark, sf0001, scratch):
    from playmart import jobs
    from playmart.operators.constraints import split_rejects
    from playmart.plans import star
    from playmart.schemas import SPECS
    src = jobs.raw_sources(spark, sf0001)
    got = {r["table_name"]: (r["rows_appended"], r["rows_rejected"])
           for r in etl.run_etl_quarantine(Warehouse(spark, scratch), src).collect()}
    parsed = etl.parsed_sources(src)
    loaded = {n: p.where("reason IS NULL").select(*SPECS[n].columns) for n, p in parsed.items()}
    want = {n: (loaded[n].count(), p.where("reason IS NOT NULL").count()) for n, p in parsed.items()}
    frames = {"users": star.dim_users(loaded["staging_events"]), "artists": star.dim_artists(loaded["staging_songs"]),
              "time": star.dim_time(loaded["staging_events"]), "songs": star.dim_songs(loaded["staging_songs"]),
              "songplays": star.songplay_rows(loaded["staging_events"], loaded["staging_songs"])}
    for name, df in frames.items():
        good, bad = split_rejects(df, SPECS[name])
        want[name] = (good.count(), bad.count())
    assert got == want


def test_files_to_stored_reports_round_trip(spark, scratch):
    """Made-up raw files in nested folders go through load, star build and the stored reports."""
    import os
    from playmart.plans import star
    from playmart.sources import json_load
    logs = os.path.join(scratch, "raw", "log-data", "2024", "01")
    songs = os.path.join(scratch, "raw", "song-data", "A", "B", "C")
    os.makedirs(logs)
    os.makedirs(songs)
    plays = [_line(artist="A", song="T", ts=ms(f"2024-01-0{d} {h}:00:00"), userId=str(u), gender=g, level=lv)
             for d, h, u, g, lv in [(1, 19, 1, "F", "free"), (1, 20, 2, "M", "paid"), (2, 8, 1, "F", "paid"),
                                    (2, 22, 3, "F", "free"), (3, 23, 2, "M", "paid")]]
    with open(os.path.join(logs, "2024-01-01-events-0000.json"), "w") as f:
        f.write("\n".join(plays[:3]) + "\n")
    with open(os.path.join(logs, "2024-01-02-events-0000.json"), "w") as f:
        f.write("\n".join(plays[3:] + ['{"artist":"cut off']) + "\n")  # last line cut off on purpose
    for i, (sid, title) in enumerate([("SO1", "T"), ("SO2", "U")]):
        with open(os.path.join(songs, f"TR{i}.json"), "w") as f:
            f.write(_song(song_id=sid, title=title))
    manifest = os.path.join(scratch, "paths.json")
    with open(manifest, "w") as f:
        json.dump({"jsonpaths": PATHS}, f, indent=4)
    src = etl.file_sources(spark, os.path.join(scratch, "raw", "log-data"), os.path.join(scratch, "raw", "song-data"),
                           manifest)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    counts = {r["table_name"]: (r["rows_appended"], r["rows_rejected"]) for r in etl.run_etl_quarantine(wh, src).collect()}
    assert counts["staging_events"] == (5, 1) and counts["staging_songs"] == (2, 0) and counts["songplays"] == (5, 0)
    stored = [tuple(r) for r in etl.run_stored_reports(wh).collect()]
    loaded = json_load.parse_log_lines(src.log_lines, PATHS).where("reason IS NULL")
    catalog = json_load.parse_song_files(src.song_files)
    memory = [tuple(r) for r in etl.run_reports(star.songplay_rows(loaded, catalog), star.dim_artists(catalog),
                                                star.dim_time(loaded), star.dim_users(loaded)).collect()]
    assert sorted(stored, key=repr) == sorted(memory, key=repr)
    assert ("top_evening_artists", 1, "A", None, None, 4) in stored
    reports = etl.sql_reports(wh, {
        "listeners": "SELECT count(DISTINCT user_id) AS n FROM songplays",
        "plays_by_title": "SELECT title, count(*) AS n FROM songplays JOIN songs USING (song_id) GROUP BY title"})
    assert {name: [tuple(r) for r in df.collect()] for name, df in reports.items()} == {
        "listeners": [(3,)], "plays_by_title": [("T", 5)]}
    assert not spark.catalog.tableExists("songplays")


def test_sql_reports_give_the_stored_reports_cell_by_cell(spark, sf0001):
    from playmart import jobs
    cells = {}
    for r in jobs.run_sql_reports(spark, sf0001).collect():
        cells.setdefault((r["report"], r["position"]), {})[r["column_name"]] = r["value"]
    stored = {(r["report"], r["position"]): {c: None if r[c] is None else str(r[c]) for c in ("name", "gender", "level", "songplays")}
              for r in jobs.stored_reports(spark, sf0001).collect()}
    assert len(stored) > 10 and {k: {**dict.fromkeys(["name", "gender", "level"]), **v} for k, v in cells.items()
                                 if k[0] != "top_titles"} == stored
    assert sorted(k[1] for k in cells if k[0] == "top_titles") == list(range(1, 11))


def test_stored_reports_equal_reports_over_the_loaded_rows(spark, sf0001):
    from playmart import jobs
    from playmart.plans import star
    from playmart.sources import json_load
    src = jobs.raw_sources(spark, sf0001)
    loaded = json_load.parse_log_lines(src.log_lines, src.manifest_paths).where("reason IS NULL")
    catalog = json_load.parse_song_files(src.song_files).where("reason IS NULL")
    memory = etl.run_reports(star.songplay_rows(loaded, catalog), star.dim_artists(catalog),
                             star.dim_time(loaded), star.dim_users(loaded))
    stored = jobs.stored_reports(spark, sf0001)
    assert [tuple(r) for r in stored.orderBy("report", "position").collect()] == \
        [tuple(r) for r in memory.orderBy("report", "position").collect()]
