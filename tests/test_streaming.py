"""Streaming pipelines: files arrive over two runs that share a checkpoint (restart)."""
import os

from pyspark.sql import functions as F

from playmart.operators.joins import spread_join
from playmart.plans import reports, star
from playmart.sources import tables
from playmart.streaming import pipelines


def _write_parts(events, folder, parts):
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _sorted(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


def test_restart_resumes_without_duplicates(spark, sf0001, scratch):
    ev = tables.listen_log(spark, sf0001)
    sg = tables.song_catalog(spark, sf0001)
    mid = ev.approxQuantile("ts", [0.5], 0.0)[0]
    early, late = ev.where(F.col("ts") < mid), ev.where(F.col("ts") >= mid)
    src = os.path.join(scratch, "in")
    # First arrival: the early half.  Second arrival: the late half plus a late copy of the early half.
    hourly_src = os.path.join(scratch, "hourly_in")
    _write_parts(ev, os.path.join(src, "a"), [early])
    _write_parts(ev, os.path.join(hourly_src, "a"), [early])
    runs = {name: (os.path.join(scratch, name, "out"), os.path.join(scratch, name, "ck"))
            for name in ["fact", "dedup", "evening", "hourly"]}

    def run_all():
        return {
            "fact": pipelines.run_songplays(spark, src + "/*/*", sg, *runs["fact"]),
            "dedup": pipelines.run_dedup_records(spark, src + "/*/*", *runs["dedup"]),
            "evening": pipelines.run_evening_artist_counts(spark, src + "/*/*", sg, *runs["evening"]),
            "hourly": pipelines.run_hourly_plays(spark, hourly_src + "/*/*", *runs["hourly"]),
        }

    run_all()
    _write_parts(ev, os.path.join(src, "b"), [late, early])
    _write_parts(ev, os.path.join(hourly_src, "b"), [late])
    out = run_all()

    fact = star.songplay_rows(ev, sg)
    assert _sorted(out["fact"]) == _sorted(fact, star.FACT_COLUMNS)
    assert _sorted(out["dedup"]) == _sorted(ev.distinct())
    evening = reports.evening_counts_by_name(fact, star.dim_artists(sg))
    assert _sorted(out["evening"]) == _sorted(evening, ["name", "songplays"])
    want = (star.plays(ev).groupBy(F.floor(F.col("ts") / 3600000).alias("h"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners")))
    assert _sorted(out["hourly"], ["plays", "listeners"]) == _sorted(want, ["plays", "listeners"])
    assert out["hourly"].count() == want.count()


def test_hourly_counts_late_records_within_four_days_only(spark, scratch):
    from tests.builders import events, ms
    src = os.path.join(scratch, "in")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = events(spark, [dict(ts=ms("2024-01-10 12:00:00"), userId="1")])
    # Arrives after the clock reached 2024-01-10: one play three days late, one six days late.
    second = events(spark, [dict(ts=ms("2024-01-07 12:10:00"), userId="2"),
                            dict(ts=ms("2024-01-04 12:10:00"), userId="3")])
    _write_parts(None, os.path.join(src, "a"), [first])
    pipelines.run_hourly_plays(spark, src + "/*/*", out, ck)
    _write_parts(None, os.path.join(src, "b"), [second])
    got = pipelines.run_hourly_plays(spark, src + "/*/*", out, ck)
    assert sorted(r["window_start"].day for r in got.collect()) == [7, 10]


def test_log_ingest_quarantines_and_resumes(spark, sf001, scratch):
    from playmart.sources import json_load
    lines = tables.log_lines(spark, sf001).select("file_path", "line_no", "line")
    paths = json_load.manifest_paths(tables.log_manifest(spark, sf001))
    src = os.path.join(scratch, "in")
    files = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    half = files[len(files) // 2]
    lines.where(F.col("file_path") < half).coalesce(1).write.parquet(os.path.join(src, "a"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    pipelines.run_log_ingest(spark, src + "/*/*", paths, out, ck)
    lines.where(F.col("file_path") >= half).coalesce(1).write.parquet(os.path.join(src, "b"))
    got = pipelines.run_log_ingest(spark, src + "/*/*", paths, out, ck)
    parsed = json_load.parse_log_lines(lines, paths)
    want = parsed.where("reason IS NULL").select(*got.columns)
    assert _sorted(got) == _sorted(want)


def test_log_in_arrival_order_over_two_runs(spark, sf001, scratch):
    """The event log, split in arrival order into four files delivered over two runs."""
    ev = tables.listen_log(spark, sf001)
    sg = tables.song_catalog(spark, sf001)
    numbered = ev.coalesce(1).withColumn("__rid", F.monotonically_increasing_id())
    cuts = numbered.approxQuantile("__rid", [0.25, 0.5, 0.75], 0.0)
    bounds = [float("-inf"), *cuts, float("inf")]
    parts = [numbered.where((F.col("__rid") > lo) & (F.col("__rid") <= hi)).drop("__rid")
             for lo, hi in zip(bounds, bounds[1:])]
    src = os.path.join(scratch, "in")
    dirs = {n: (os.path.join(scratch, n, "out"), os.path.join(scratch, n, "ck")) for n in ["fact", "dedup"]}
    for run, chunk in enumerate([parts[:2], parts[2:]]):
        _write_parts(None, os.path.join(src, f"run{run}"), chunk)
        fact = pipelines.run_songplays(spark, src + "/*/*", sg, *dirs["fact"])
        dedup = pipelines.run_dedup_records(spark, src + "/*/*", *dirs["dedup"])
    assert _sorted(fact) == _sorted(star.songplay_rows(ev, sg), star.FACT_COLUMNS)
    assert _sorted(dedup) == _sorted(ev.distinct())
    assert dedup.count() == ev.distinct().count() < ev.count()


def test_plays_of_one_song_spread_over_tasks(spark):
    """Made-up rows, half of them of one song."""
    rows = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 'hit', cast(id % 50 as string)) as song")
    songs = spark.createDataFrame([("hit", 1), ("hit", 2), *((str(i), i) for i in range(0, 40))], "title string, n int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_join(rows, songs, [("song", "title")])
        want = rows.join(songs, F.col("song") == F.col("title"))
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, want.collect()))
        tasks = joined.where("song = 'hit'").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) >= 4 and max(r["count"] for r in tasks) < 2000


def test_files_that_wait_are_read_in_one_batch(spark, scratch):
    from tests.builders import events
    src, out, ck = (os.path.join(scratch, name) for name in ("in", "out", "ck"))
    _write_parts(None, src, [events(spark, [dict(ts=i), dict(ts=0)]) for i in range(4)])
    assert pipelines.run_dedup_records(spark, src + "/*", out, ck).count() == 4
    assert [name for name in os.listdir(os.path.join(ck, "commits")) if name.isdigit()] == ["0"]


def test_seen_rows_are_kept_as_digests_on_disk(spark, scratch):
    """Rows that differ only in where a NULL stands are distinct; the caller's settings stay as they were."""
    from tests.builders import events
    src, out, ck = (os.path.join(scratch, name) for name in ("in", "out", "ck"))
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    rows = [dict(artist="a", song=None), dict(artist=None, song="a"), dict(artist=None, song=None), dict(artist="a" * 9000)]
    _write_parts(None, src, [events(spark, rows * 2)])
    assert pipelines.run_dedup_records(spark, src + "/*", out, ck).count() == 4
    assert spark.conf.get(key, None) == before
    with open(os.path.join(ck, "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    kept = spark.read.format("statestore").load(ck).select("key.*")
    assert [kind for _, kind in kept.dtypes] == ["bigint", "bigint"] and kept.count() == 4
