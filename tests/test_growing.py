"""A warehouse loaded file by file holds what one load of all files stores."""
import json
from collections import Counter

import pytest

from playmart.plans import etl, growing
from playmart.plans.etl import RawSources
from playmart.schemas import APPEND_ORDER, SPECS, STAGING_EVENTS
from playmart.warehouse import Warehouse


def line(user, song, ts, level="free", gender="F", page="NextSong", **more):
    """One made-up log record."""
    return json.dumps({"artist": f"A{song}", "auth": "Logged In", "firstName": f"F{user}", "gender": gender, "itemInSession": 1,
                       "lastName": "L", "length": 1.5, "level": level, "location": "X, Y", "method": "PUT", "page": page,
                       "registration": 1.0, "sessionId": 7, "song": f"T{song}", "status": 200, "ts": ts, "userAgent": "ua",
                       "userId": user, **more})


def song(k, song_id=None, location="here"):
    """One made-up song record."""
    return json.dumps({"num_songs": 1, "artist_id": f"AR{k}", "artist_latitude": None, "artist_longitude": 1.5,
                       "artist_location": location, "artist_name": f"A{k}", "song_id": song_id or f"SO{k}", "title": f"T{k}",
                       "duration": 9.5, "year": 0})


# Made-up deliveries: late songs, a second song for a play already stored, a repeated play, a level that changes at one
# and the same moment, a user whose last play breaks a rule, and records that cannot load.
LOGS = [[("d1/a.json", [line("1", 1, 1000), line("1", 2, 2000), "cut {"]), ("d1/b.json", [line("2", 1, 5000, level="paid")])],
        [("d2/a.json", [line("1", 1, 1000), line("2", 1, 5000), line("3", 3, 9000), line("3", 3, 500, userAgent=None)])],
        [("d0/late.json", [line("3", 2, 9500, gender=None), line("1", 9, 100), line("4", 9, 100, page="Home")])]]
SONGS = [[("s/1.json", song(1))], [("s/2.json", song(2)), ("s/1b.json", song(1, "SOother")), ("s/1c.json", song(1))],
         [("s/3.json", song(3, location=None)), ("s/4.json", "[]")]]


def sources(spark, upto):
    lines = [(path, i + 1, text) for part in LOGS[:upto] for path, rows in part for i, text in enumerate(rows)]
    return RawSources(spark.createDataFrame(lines, "file_path string, line_no int, line string"),
                      [f"$['{c}']" for c in STAGING_EVENTS.columns],
                      spark.createDataFrame([r for part in SONGS[:upto] for r in part], "file_path string, body string"))


def contents(read):
    """Rows of every table, without the plays' ids."""
    return {name: Counter(map(repr, read(name).drop("songplay_id", "line", "body", "latest_ts").collect()))
            for name in ("staging_events", "staging_songs", *APPEND_ORDER)}


def test_runs_with_a_stop_equal_one_load(spark, scratch, monkeypatch):
    once = Warehouse(spark, f"{scratch}/once")
    once.reset()
    etl.run_etl_quarantine(once, sources(spark, 3))
    wh, ids = growing.GrowingWarehouse(spark, f"{scratch}/grown"), {}
    for upto in (1, 2, 3):
        if upto == 2:  # stops after everything but the last table is written
            with monkeypatch.context() as m:
                m.setattr(growing, "fast_ids", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    growing.load_new_files(wh, sources(spark, upto))
        growing.load_new_files(wh, sources(spark, upto))
        now = {r["songplay_id"]: repr(r) for r in wh.read("songplays").collect()}
        assert len(now) == wh.read("songplays").count() and ids.items() <= now.items()
        ids = now
    growing.load_new_files(wh, sources(spark, 3))  # nothing new
    assert contents(wh.read) == contents(lambda n: once.read(n).select(*SPECS[n].columns))
    rejects = {n: once.read(f"{n}_rejects") for n in APPEND_ORDER}
    assert {n: Counter(map(repr, wh.rejected(n).drop("songplay_id", "latest_ts").collect())) for n in APPEND_ORDER} == {
        n: Counter(map(repr, rows.drop("songplay_id").collect())) for n, rows in rejects.items()}
    assert wh.rejected("staging_events").count() == wh.rejected("staging_songs").count() == 1
    assert {r["table_name"]: r["row_count"] for r in growing.table_sizes(wh).collect()}["songplays"] == len(ids) > 4
