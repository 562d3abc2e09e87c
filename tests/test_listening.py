"""Small made-up logs for reports whose rows plain SQL over the sample data cannot settle."""

from playmart.operators.windows import latest_so_far
from playmart.plans import accounting, etl
from tests.helpers import explained
from tests.test_growing import sources


def test_latest_so_far_crosses_time_buckets(spark):
    rows = [("a", t, (t, "x") if t % 7 == 0 else None) for t in range(5, 60)] + [("b", 3, None), (None, 4, (4, "n")), (None, 9, None)]
    df = spark.createDataFrame(rows, "k string, ts long, v struct<since:long,level:string>")
    found = {(r["k"], r["ts"]): r["now"] and r["now"]["since"] for r in latest_so_far(df, "k", "ts", "v", "now", bucket_size=10).collect()}
    assert found == {**{("a", t): t // 7 * 7 if t >= 7 else None for t in range(5, 60)}, ("b", 3): None, (None, 4): 4, (None, 9): 4}


def test_every_line_has_one_fate(spark):
    found = {r["file_path"]: tuple(r[1:]) for r in accounting.line_fates(etl.parsed_sources(sources(spark, 3))).collect()}
    assert found == {"d0/late.json": (3, 0, 1, 1, 0, 0, 1), "d1/a.json": (3, 1, 0, 0, 0, 0, 2), "d1/b.json": (1, 0, 0, 0, 0, 0, 1),
                     "d2/a.json": (4, 0, 0, 0, 1, 1, 2)}


def test_lines_are_parsed_once_to_find_their_fates(spark):
    src = sources(spark, 3)
    assert "userAgent" not in explained(accounting.line_fates(etl.parsed_sources(src)))  # a key of the raw lines only
    src.log_lines = spark.createDataFrame([("x.json", 1, None), ("x.json", 1, None), (None, None, "{}")], src.log_lines.schema)
    assert {tuple(r) for r in accounting.line_fates(etl.parsed_sources(src)).collect()} == {
        ("x.json", 2, 2, 0, 0, 0, 0, 0), (None, 1, 0, 1, 0, 0, 0, 0)}
    src.log_lines = src.log_lines.where("false")
    assert accounting.line_fates(etl.parsed_sources(src)).count() == 0
