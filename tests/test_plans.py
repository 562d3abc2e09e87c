"""Plan checks: results do not depend on partitioning, and plans stay inside the JVM with equi-joins."""
import pytest

from playmart import jobs, operator_jobs
from tests.helpers import explained, rows_of

LAZY_JOBS = [
    jobs.dim_users, jobs.dim_artists, jobs.dim_songs, jobs.dim_time, jobs.top_evening_artists,
    jobs.plays_by_gender_level, jobs.top_songs, jobs.plays_by_hour, jobs.plays_by_day_of_week,
    jobs.plays_by_location, jobs.artist_play_counts, jobs.approx_artist_listeners, jobs.weekly_top_artists,
    jobs.frequent_songs, jobs.daily_plays_by_level, jobs.daily_listening_time, jobs.daily_active_listeners,
    jobs.approx_daily_listeners, jobs.top_listeners, jobs.session_summary, jobs.user_level_history,
    jobs.first_and_last_play_per_user, jobs.page_counts, jobs.peak_concurrent_listeners, jobs.approx_play_length_quantiles,
    jobs.catalog_by_year, jobs.namesake_artists, jobs.unmatched_song_plays, jobs.song_match_rate_by_day,
    jobs.ambiguous_song_matches, jobs.log_duplicate_summary, jobs.staging_null_profile,
    jobs.late_arrivals_by_file_day, jobs.log_file_inventory, jobs.constraint_violations,
    jobs.duplicate_key_report, jobs.orphan_key_report, jobs.run_reports,
    operator_jobs.join_composite_key, operator_jobs.join_star, operator_jobs.window_row_number,
    operator_jobs.json_path_extract, operator_jobs.cte_subquery,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_has_no_python_or_pair_joins(spark, sf0001, job):
    plan = explained(job(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("job", [jobs.user_level_history, jobs.fact_songplays, jobs.dim_users,
                                 jobs.log_duplicate_summary, operator_jobs.window_row_number],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = sorted(rows_of(job(spark, sf001)), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = sorted(rows_of(job(spark, sf001)), key=repr)
    assert one == many


def _plan(df) -> str:
    return explained(df)


def test_play_filter_and_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.dim_time(spark, sf0001))
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan


def test_latest_play_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.dim_users(spark, sf0001))
    # The partial limit sits below the exchange: it appears after it in the printed tree.
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")
    assert plan.count("WindowGroupLimit") == 2


def test_reports_count_per_key_before_joining_the_dimension(spark, sf0001):
    plan = _plan(jobs.plays_by_gender_level(spark, sf0001))
    assert "partial_count" in plan
