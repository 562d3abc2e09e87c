"""Erased listeners are in no stored file, also after a stop."""
import os

import pytest

from playmart.plans import erasure, etl
from playmart.schemas import SPECS
from playmart.warehouse import Warehouse
from tests.test_growing import contents, line, sources


def test_no_file_holds_an_erased_listener(spark, scratch, monkeypatch):
    """Made-up records: listener 3 cancels, also has rejected rows, and shares songs with the others."""
    src = sources(spark, 3)
    leaves = [("d3/x.json", i + 1, text) for i, text in enumerate(
        [line("3", 1, 50, page="Cancellation Confirmation"), line("", 1, 60, page="Cancellation Confirmation"),
         line("33", 1, 70, userAgent=None)])]
    src.log_lines = src.log_lines.unionByName(spark.createDataFrame(leaves, src.log_lines.schema))
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.reset()
    etl.run_etl_quarantine(wh, src)
    tables = [*erasure.LISTENER, "users_rejects", "songplays_rejects"]
    before = {t: [r for r in wh.read(t).collect()] for t in tables}
    rest, next_id = contents(lambda n: wh.read(n).select(*SPECS[n].columns)), wh.next_songplay_id()

    with monkeypatch.context() as m:  # stops when the last table is about to be written
        write = Warehouse._write_batch
        m.setattr(Warehouse, "_write_batch", lambda self, g, name, *a: 1 / 0 if name == "songplays" else write(self, g, name, *a))
        with pytest.raises(ZeroDivisionError):
            erasure.erase_cancelled_listeners(wh)
    found = {r["table_name"]: tuple(r[1:]) for r in erasure.erase_cancelled_listeners(wh).collect()}

    def who(table, row):
        return row["userId" if table == "staging_events" else "user_id"]
    fewer = set()
    for t in tables:
        kept = [r for r in before[t] if who(t, r) != "3"]
        assert sorted(map(repr, wh.read(t).collect())) == sorted(map(repr, kept))
        fewer |= {t} if len(kept) < len(before[t]) else set()
        if t in found:
            assert found[t] == (len(before[t]), len(before[t]) - len(kept), len(kept))
    assert fewer == {"staging_events", "songplays", "users_rejects", "songplays_rejects"}
    now = contents(lambda n: wh.read(n).select(*SPECS[n].columns))
    assert all(now[n] == rest[n] for n in ("staging_songs", "songs", "artists", "time"))
    assert wh.next_songplay_id() == next_id
    files = [os.path.join(folder, f) for folder, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")]
    for path in files:
        rows = spark.read.parquet(path)
        for column in {"userId", "user_id"} & set(rows.columns):
            assert rows.where(f"{column} = '3'").isEmpty()


def test_files_of_an_earlier_run_are_named_and_left(spark, scratch):
    first = Warehouse(spark, scratch)
    first.reset()
    etl.run_etl_quarantine(first, sources(spark, 1))
    old, later = first.current(), Warehouse(spark, scratch)
    later.rewrite(lambda name, rows: rows)
    assert later.remove_superseded() == [f"{scratch}/{old}"] and os.path.isdir(f"{scratch}/{old}")
    assert first.remove_superseded() == [] and not os.path.isdir(f"{scratch}/{old}")
