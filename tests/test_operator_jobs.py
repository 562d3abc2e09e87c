"""Single-operator jobs: expected-result SQL where it exists, properties elsewhere."""
import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart import operator_jobs as oj
from playmart.plans import reports, star
from tests.helpers import assert_same, rows_of

CASES = [
    ("filter_equals", oj.filter_equals, oj.FILTER_EQUALS_SQL),
    ("filter_not_null", oj.filter_not_null, oj.FILTER_NOT_NULL_SQL),
    ("project_rename", oj.project_rename, oj.PROJECT_RENAME_SQL),
    ("distinct_rows", oj.distinct_rows, oj.DISTINCT_ROWS_SQL),
    ("distinct_expression", oj.distinct_expression, oj.DISTINCT_EXPRESSION_SQL),
    ("join_composite_key", oj.join_composite_key, oj.JOIN_COMPOSITE_KEY_SQL),
    ("epoch_ms_to_timestamp", oj.epoch_ms_to_timestamp_job, oj.EPOCH_MS_TO_TIMESTAMP_SQL),
    ("extract_date_parts", oj.extract_date_parts, oj.EXTRACT_DATE_PARTS_SQL),
    ("extract_day_of_week", oj.extract_day_of_week, oj.EXTRACT_DAY_OF_WEEK_SQL),
    ("cast_int_to_boolean", oj.cast_int_to_boolean, oj.CAST_INT_TO_BOOLEAN_SQL),
    ("cte_subquery", oj.cte_subquery, star.DIM_USERS_SQL),
    ("sort_multi_key", oj.sort_multi_key, reports.PLAYS_BY_GENDER_LEVEL_SQL),
    ("filter_between", oj.filter_between, oj.FILTER_BETWEEN_SQL),
    ("group_count", oj.group_count, oj.GROUP_COUNT_SQL),
    ("join_dimension", oj.join_dimension, oj.JOIN_DIMENSION_SQL),
    ("join_star", oj.join_star, oj.JOIN_STAR_SQL),
    ("check_not_null", oj.check_not_null, oj.CHECK_NOT_NULL_SQL),
    ("check_max_length", oj.check_max_length, oj.CHECK_MAX_LENGTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_operator_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql, ordered=name == "sort_multi_key")


def test_insert_append_holds_every_row_twice(spark, sf001):
    stored = oj.insert_append(spark, sf001)
    once = star.dim_songs(jobs._songs(spark, sf001))
    assert stored.count() == 2 * once.count()
    assert stored.distinct().count() == once.count()


def test_rank_one_is_the_latest_play(spark, sf001):
    ranked = oj.window_row_number(spark, sf001).where("rank = 1").drop("rank")
    assert sorted(rows_of(ranked), key=repr) == sorted(rows_of(oj.latest_per_key(spark, sf001)), key=repr)


def test_coercion_failures_are_the_quarantined_records(spark, sf001):
    bad = oj.load_coerce_types(spark, sf001)
    parsed = oj.load_json_paths(spark, sf001)
    assert bad.where("source = 'log_lines'").count() == parsed.where("reason IS NOT NULL").count()


def test_json_path_extract_agrees_with_loader_on_text_columns(spark, sf001):
    raw = oj.json_path_extract(spark, sf001).select("file_path", "line_no", "auth", "page")
    typed = oj.load_json_paths(spark, sf001).where("reason IS NULL").select("file_path", "line_no", "auth", "page")
    assert typed.join(raw, ["file_path", "line_no"]).where(
        (typed["auth"] != raw["auth"]) | (typed["page"] != raw["page"])).count() == 0


def test_top_k_is_the_head_of_group_count(spark, sf001):
    full = rows_of(oj.group_count(spark, sf001).orderBy(F.col("songplays").desc(), F.col("name")))
    assert rows_of(oj.top_k(spark, sf001)) == full[:10]


def test_bucketed_numbering_equals_plain_numbering(spark, sf001):
    from playmart.operators.windows import number_rows
    p = star.plays(jobs._events(spark, sf001)).where(F.col("userId").isNotNull())
    order = oj._play_order()
    plain = number_rows(p, ["userId"], order, "rank")
    bucketed = number_rows(p, ["userId"], order, "rank", bucket=F.floor(F.col("ts") / 3_600_000), descending=True)
    assert sorted(rows_of(plain), key=repr) == sorted(rows_of(bucketed), key=repr)


def test_reset_and_drop_after_a_load(spark, sf0001):
    reset = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in oj.reset_warehouse(spark, sf0001).collect()}
    assert reset["staging_events"][0] > 0 and all(after == 0 for _, after in reset.values())
    dropped = oj.drop_tables(spark, sf0001).collect()
    assert len(dropped) == 7 and not any(r["exists_after"] for r in dropped)
