"""Edge cases of the star transforms and reports on small hand-made inputs."""
import datetime as dt
import re

from playmart.plans import reports, star
from playmart.operators.constraints import orphan_keys
from playmart.operators.keys import dense_ids, fast_ids
from pyspark.sql import functions as F
from tests.builders import events, ms, songs
from tests.helpers import explained


def test_milliseconds_drop_before_dedup_and_zone_is_ignored(spark):
    ev = events(spark, [dict(artist="A", song="T", ts=1700000000001), dict(artist="A", song="T", ts=1700000000999)])
    sg = songs(spark, [{}])
    fact = star.songplay_rows(ev, sg).collect()
    time = star.dim_time(ev).collect()
    assert len(fact) == 1 and len(time) == 1
    assert time[0]["start_time"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert time[0]["hour"] == 22  # the test session runs in America/Los_Angeles


def test_weekday_and_iso_week(spark):
    days = ["2018-11-03 12:00:00", "2018-11-04 12:00:00", "2018-11-05 12:00:00",
            "2018-12-31 12:00:00", "2021-01-01 12:00:00"]
    ev = events(spark, [dict(ts=ms(d)) for d in days])
    got = {r["start_time"].date().isoformat(): r for r in star.dim_time(ev).collect()}
    assert [got[d[:10]]["weekday"] for d in days[:3]] == [True, False, True]
    assert (got["2018-12-31"]["week"], got["2018-12-31"]["year"]) == (1, 2018)
    assert (got["2021-01-01"]["week"], got["2021-01-01"]["year"]) == (53, 2021)


def test_latest_play_wins_and_non_plays_are_ignored(spark):
    ev = events(spark, [dict(ts=1, level="free"), dict(ts=2, level="paid"),
                        dict(ts=3, level="free", page="Home"),
                        dict(userId=None, ts=5), dict(userId="", ts=5), dict(userId="9", page="Home")])
    users = {r["user_id"]: r["level"] for r in star.dim_users(ev).collect()}
    assert users == {"1": "paid", "": "free"}


def test_tied_latest_plays_give_one_row(spark):
    ev = events(spark, [dict(ts=7, level="paid"), dict(ts=7, level="free")])
    rows = star.dim_users(ev).collect()
    assert len(rows) == 1 and rows[0]["level"] == "free"


def test_two_locations_double_evening_counts(spark):
    ev = events(spark, [dict(artist="A", song="T", ts=ms("2024-01-01 20:00:00"))])
    sg = songs(spark, [dict(artist_location="X"), dict(artist_location="Y")])
    artists = star.dim_artists(sg)
    assert artists.count() == 2
    top = reports.top_evening_artists(star.songplay_rows(ev, sg), artists).collect()
    assert [(r["name"], r["songplays"]) for r in top] == [("A", 2)]


def test_case_and_blank_differences_do_not_match(spark):
    ev = events(spark, [dict(artist="A", song="t"), dict(artist="A", song="T ")])
    sg = songs(spark, [{}])
    assert star.songplay_rows(ev, sg).count() == 0
    assert star.dim_time(ev).count() == 1 and star.dim_users(ev).count() == 1


def test_two_song_ids_with_one_title_give_two_rows(spark):
    ev = events(spark, [dict(artist="A", song="T")])
    sg = songs(spark, [dict(song_id="SO1"), dict(song_id="SO2"), dict(song_id="SO2")])
    assert sorted(r["song_id"] for r in star.songplay_rows(ev, sg).collect()) == ["SO1", "SO2"]


def test_evening_bounds_and_name_ties(spark):
    times = ["2024-01-01 17:59:59", "2024-01-01 18:00:00", "2024-01-01 23:59:59", "2024-01-02 00:00:00"]
    ev = events(spark, [dict(artist="A", song="T", ts=ms(t)) for t in times])
    top = reports.top_evening_artists(star.songplay_rows(ev, songs(spark, [{}])),
                                      star.dim_artists(songs(spark, [{}]))).collect()
    assert [(r["name"], r["songplays"]) for r in top] == [("A", 2)]
    names = [f"N{i:02d}" for i in range(11)]
    ev = events(spark, [dict(artist=n, song="T", ts=ms("2024-01-01 19:00:00")) for n in names])
    sg = songs(spark, [dict(artist_name=n, artist_id=n) for n in names])
    top = reports.top_evening_artists(star.songplay_rows(ev, sg), star.dim_artists(sg)).collect()
    assert [r["name"] for r in top] == names[:10]


def test_gender_level_counts_level_at_play_time(spark):
    ev = events(spark, [dict(artist="A", song="T", ts=1000, level="free"),
                        dict(artist="A", song="T", ts=2000, level="paid")])
    sg = songs(spark, [{}])
    out = reports.plays_by_gender_level(star.songplay_rows(ev, sg), star.dim_users(ev)).collect()
    assert [(r["gender"], r["level"], r["songplays"]) for r in out] == [("F", "free", 1), ("F", "paid", 1)]


def test_dense_ids_follow_the_order_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    out = dense_ids(df, "id", [F.col("v")], start=10).collect()
    assert sorted((r["id"], r["v"]) for r in out) == [(10 + i, i) for i in range(1000)]
    fast = fast_ids(df, "id", 5).select("id").distinct().count()
    assert fast == 1000


def test_placeholders_pass_through_unchanged(spark):
    sg = songs(spark, [dict(year=0, artist_location="", artist_latitude=None, artist_longitude=None)])
    a = star.dim_artists(sg).first()
    s = star.dim_songs(sg).first()
    assert (a["location"], a["latitude"], a["longitude"], s["year"]) == ("", None, None, 0)


def test_fact_row_without_its_song_is_reported_as_orphan(spark):
    from playmart.plans import checks
    ev = events(spark, [dict(artist="A", song="T", ts=ms("2024-01-01 20:00:00"))])
    sg = songs(spark, [{}])
    rows = {"songplays": star.fact_songplays(ev, sg), "users": star.dim_users(ev),
            "songs": star.dim_songs(sg).where("false"), "artists": star.dim_artists(sg), "time": star.dim_time(ev)}
    orphans = [(r["table_name"], r["column_name"], r["key_value"], r["rows"])
               for r in checks.orphan_key_report(rows).collect()]
    assert orphans == [("songplays", "song_id", "SO1", 1)]


def test_plays_of_one_song_are_not_collected_in_the_task_that_joins_them(spark):
    ev = events(spark, [dict(artist="A", song="T", ts=i * 1000) for i in range(50)] * 2)
    fact = star.songplay_rows(ev, songs(spark, [{}, {}]))
    assert fact.count() == 50
    steps = re.findall(r"^[ :+*()\d-]*([A-Z]\w+)", explained(fact), re.M)
    join = next(i for i, step in enumerate(steps) if step.endswith("Join"))
    shuffle = max(i for i, step in enumerate(steps[:join]) if step == "Exchange")
    assert "HashAggregate" not in steps[shuffle:join]


def test_orphans_of_all_keys_come_from_one_pass_over_the_child_rows(spark):
    child = spark.range(6).selectExpr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id div 2) as at",
                                      "if(id = 0, null, id % 3) as n")
    times = spark.createDataFrame([("2024-01-01 00:00:01",)], "t string").selectExpr("cast(t as timestamp_ntz) as t")
    numbers = spark.createDataFrame([(1,), (None,)], "m bigint")
    found = orphan_keys(child, "plays", [("at", times, "t"), ("n", numbers, "m")])
    assert len(re.findall(r"\bRange \(", explained(found))) == 1
    assert sorted(map(tuple, found.collect())) == [
        ("plays", "at", "2024-01-01 00:00:00", 2), ("plays", "at", "2024-01-01 00:00:02", 2),
        ("plays", "n", "0", 1), ("plays", "n", "2", 2)]
