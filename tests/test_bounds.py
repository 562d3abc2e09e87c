"""Approximate and brute-force-checked reports."""
import datetime as dt
import json
from collections import defaultdict

from playmart import jobs
from playmart.schemas import STAGING_EVENTS
from playmart.sources import json_load, tables
from tests.helpers import duck_rows
from tests.test_loaders import brute_force


def test_approx_daily_listeners_within_five_percent(spark, sf001):
    _, exact = duck_rows(sf001, """SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE),
        count(DISTINCT CASE WHEN userId <> '' THEN userId END) FROM listen_log GROUP BY 1""")
    got = {r[0]: r[1] for r in jobs.approx_daily_listeners(spark, sf001).collect()}
    assert got.keys() == {d for d, _ in exact}
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact)


def test_approx_artist_listeners_within_five_percent(spark, sf001):
    exact = {r["artist_id"]: r["listeners"] for r in jobs.artist_play_counts(spark, sf001).collect()}
    got = {r["artist_id"]: r["listeners"] for r in jobs.approx_artist_listeners(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[a] - n) <= 0.05 * n for a, n in exact.items())


def test_play_length_quantiles_within_rank_error(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT length FROM listen_log WHERE page = 'NextSong' AND length IS NOT NULL")
    values = sorted(r[0] for r in rows)
    n = len(values)
    for r in jobs.approx_play_length_quantiles(spark, sf001).collect():
        lo = sum(1 for v in values if v < r["length_seconds"])
        hi = sum(1 for v in values if v <= r["length_seconds"])
        assert lo - 0.001 * n <= r["q"] * n <= hi + 0.001 * n


def test_frequent_songs_support_bounds(spark, sf001):
    counts = defaultdict(int)
    for r in jobs.fact_songplays(spark, sf001).select("song_id").collect():
        counts[r[0]] += 1
    total = sum(counts.values())
    got = {r["song_id"]: r for r in jobs.frequent_songs(spark, sf001).collect()}
    assert {s for s, c in counts.items() if c >= 0.001 * total} <= got.keys()
    assert all(counts[s] >= 0.0005 * total for s in got)
    assert all(abs(r["songplays"] - counts[s]) <= 0.01 * counts[s] for s, r in got.items())


def _parse_all(spark, d):
    paths = json_load.manifest_paths(tables.log_manifest(spark, d))
    keys = [json_load.json_path_key(p) for p in paths]
    out = []
    for r in tables.log_lines(spark, d).collect():
        out.append((r["file_path"], r["line"], brute_force(r["line"], keys, STAGING_EVENTS)))
    return out


def _utc_day(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()


def test_log_file_inventory_matches_brute_force(spark, sf001):
    want = defaultdict(lambda: [0, 0, None, None, 0])
    ts_i, page_i = STAGING_EVENTS.columns.index("ts"), STAGING_EVENTS.columns.index("page")
    for path, _, row in _parse_all(spark, sf001):
        w = want[path]
        w[0] += 1
        if row is None:
            w[1] += 1
            continue
        ts = row[ts_i]
        if ts is not None:
            w[2] = ts if w[2] is None else min(w[2], ts)
            w[3] = ts if w[3] is None else max(w[3], ts)
        w[4] += row[page_i] == "NextSong"
    got = {r["file_path"]: [r["lines"], r["bad_lines"], r["min_ts"], r["max_ts"], r["plays"]]
           for r in jobs.log_file_inventory(spark, sf001).collect()}
    assert got == dict(want)


def test_late_arrivals_match_brute_force(spark, sf001):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for path, line, _ in _parse_all(spark, sf001):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        ts = obj.get("ts") if isinstance(obj, dict) else None
        if isinstance(ts, str) and ts.strip().lstrip("+-").isdigit():
            ts = int(ts)
        if not isinstance(ts, int) or isinstance(ts, bool):
            continue
        import re
        fday = dt.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", path).group(0))
        eday = _utc_day(ts)
        w = want[fday]
        w[0] += 1
        w[1] += eday < fday
        w[2] = max(w[2], (fday - eday).days if eday < fday else 0)
        w[3] += eday > fday
    got = {r["file_day"]: [r["records"], r["late_records"], r["max_days_late"], r["early_records"]]
           for r in jobs.late_arrivals_by_file_day(spark, sf001).collect()}
    assert got == dict(want)
