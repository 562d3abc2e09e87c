"""Incremental loads equal their one-shot versions, including after a stopped run."""
import datetime as dt

from pyspark.sql import functions as F

from playmart import jobs
from playmart.plans import incremental, star
from playmart.sources import json_load
from playmart.warehouse import Warehouse


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_log_files_load_once_across_runs(spark, sf001, scratch):
    src = jobs.raw_sources(spark, sf001)
    intake = f"{scratch}/intake"
    # A first run that only reached February, then a restart that takes the rest.
    incremental.load_new_log_files(spark, intake, src.log_lines, src.manifest_paths,
                                   through_day=dt.date(2026, 2, 28))
    got = incremental.load_log_files_monthly(spark, intake, src.log_lines, src.manifest_paths)
    want = jobs.load_staging_events_quarantine(spark, sf001)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    lines = src.log_lines.count()
    assert got.count() + incremental.quarantined_lines(spark, intake).count() == lines


def test_fact_batches_append_each_row_once(spark, sf001, scratch):
    events, songs = jobs._events(spark, sf001), jobs._songs(spark, sf001)
    wh = Warehouse(spark, scratch)
    wh.reset()
    start, end = incremental.month_bounds(events)[0]
    first = events.where(F.col("ts") < int(end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
    incremental.append_new_songplays(wh, first, songs, start, end)  # the run that stopped after one month
    got = incremental.load_songplays_monthly(wh, events, songs)
    want = star.songplay_rows(events, songs)
    assert _rows(got, star.FACT_COLUMNS) == _rows(want, star.FACT_COLUMNS)
    assert got.select("songplay_id").distinct().count() == got.count()


def test_users_merge_equals_one_shot_dimension(spark, sf001, scratch):
    events = jobs._events(spark, sf001)
    root = f"{scratch}/users"
    dim = incremental.UsersDimension(spark, root)
    first_start, first_end = incremental.month_bounds(events)[0]
    dim.merge(first_start.strftime("%Y-%m"), events.where(
        F.col("ts") < int(first_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)))
    got = incremental.merge_users_monthly(spark, root, events)  # restart: the first month is skipped
    want = star.dim_users(events)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    assert got.select("user_id").distinct().count() == got.count()


def test_what_a_stopped_run_wrote_is_ignored(spark, sf0001, scratch):
    src = jobs.raw_sources(spark, sf0001)
    intake = f"{scratch}/stopped"
    rows = incremental.intake_rows(json_load.parse_log_lines(src.log_lines, src.manifest_paths))
    rows.where("line_no = 1").write.partitionBy("outcome", "file_day").parquet(f"{intake}/rows/run=stopped")
    for _ in range(2):
        incremental.load_new_log_files(spark, intake, src.log_lines, src.manifest_paths)
    assert (incremental.staged_lines(spark, intake).count() + incremental.quarantined_lines(spark, intake).count()
            == src.log_lines.count())


def test_months_do_not_depend_on_the_time_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    events = spark.createDataFrame([(1769904000000,), (1772323199999,)], "ts bigint")  # first and last of February, UTC
    assert [(str(a), str(b)) for a, b in incremental.month_bounds(events)] == [
        ("2026-02-01 00:00:00", "2026-03-01 00:00:00")]
