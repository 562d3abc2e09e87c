"""Listening-activity reports read straight from the event log.

These count every logged event or play, matched to a catalog song or not.
Dates are UTC calendar dates of the epoch-millisecond event time.  All
groupings are partial aggregations, so a listener holding a large share of
the log costs one row per map task before the shuffle.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_date, epoch_ms_to_timestamp, floor_seconds
from playmart.operators.topk import top_k
from playmart.operators.windows import value_runs
from playmart.plans.star import plays

def _identified():
    """userId when it is neither NULL nor '', else NULL."""
    return F.when(F.col("userId").isNotNull() & (F.col("userId") != F.lit("")), F.col("userId"))


def daily_plays_by_level(events: DataFrame) -> DataFrame:
    return (plays(events)
            .groupBy(epoch_ms_to_date("ts").alias("play_date"), "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners")))


def daily_listening_time(events: DataFrame) -> DataFrame:
    return (plays(events)
            .groupBy(epoch_ms_to_date("ts").alias("play_date"), "level")
            .agg(F.sum("length").cast("double").alias("seconds"), F.count(F.lit(1)).alias("plays")))


def daily_active_listeners(events: DataFrame) -> DataFrame:
    return (events.groupBy(epoch_ms_to_date("ts").alias("activity_date"))
                  .agg(F.count_distinct(_identified()).alias("listeners"),
                       F.count(F.lit(1)).alias("events")))


def approx_daily_listeners(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL sketch estimate of identified listeners per day.

    DataSketches HLL keeps small sets almost exactly and has a relative
    standard error of about 1.04 / sqrt(2**lg_k) (0.8% at 14) beyond that;
    sketches are small, built map-side and mergeable.
    """
    return (events.groupBy(epoch_ms_to_date("ts").alias("activity_date"))
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_identified(), lg_k)).cast("double")
                       .alias("listeners")))


def top_listeners(events: DataFrame, k: int = 10) -> DataFrame:
    counts = (plays(events).where(_identified().isNotNull())
              .groupBy(F.col("userId").alias("user_id")).agg(F.count(F.lit(1)).alias("plays")))
    return top_k(counts, [F.col("plays").desc(), F.col("user_id").asc()], k)


def session_summary(events: DataFrame) -> DataFrame:
    is_play = F.col("page") == F.lit("NextSong")
    pair = F.when(is_play & F.col("artist").isNotNull() & F.col("song").isNotNull(),
                  F.struct("artist", "song"))
    return (events.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id"))
                  .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_play).alias("plays"),
                       F.count_distinct(pair).alias("distinct_songs"),
                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def user_level_history(events: DataFrame) -> DataFrame:
    """Runs of consecutive plays at one level per identified listener, in time order."""
    p = plays(events).where(_identified().isNotNull()).select("userId", "ts", "level")
    runs = value_runs(p, "userId", "ts", "level", "level")
    return runs.select(F.col("userId").alias("user_id"), "run_no", "level", "first_ts", "last_ts",
                       F.col("rows").alias("plays"))


def first_and_last_play_per_user(events: DataFrame) -> DataFrame:
    agg = (plays(events).where(F.col("userId").isNotNull())
           .groupBy(F.col("userId").alias("user_id"))
           .agg(F.min("ts").alias("__min"), F.max("ts").alias("__max"),
                F.count(F.lit(1)).alias("plays"), F.count_distinct("level").alias("levels")))
    return agg.select("user_id", epoch_ms_to_timestamp("__min").alias("first_play"),
                      epoch_ms_to_timestamp("__max").alias("last_play"), "plays", "levels")


def page_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("page", "auth").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(_identified()).alias("users"))


def approx_play_length_quantiles(events: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantiles (``percentile_approx``); rank error at most n / accuracy."""
    est = plays(events).where(F.col("length").isNotNull()).agg(
        F.percentile_approx("length", list(qs), accuracy).alias("v"))
    zipped = est.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                               F.col("v").alias("x"))).alias("z"))
    return zipped.select(F.col("z.q").cast("double").alias("q"),
                         F.col("z.x").cast("double").alias("length_seconds"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Cohort retention: listeners first seen in a week, and how many are active each later week.

    Weeks start on Monday (UTC).  Each listener's active weeks are found with a
    distinct over (listener, week), so no listener's events gather in one task.
    """
    week = F.date_trunc("week", epoch_ms_to_timestamp("ts")).cast("date")
    active = events.where(_identified().isNotNull()).select(F.col("userId"), week.alias("week")).distinct()
    cohorts = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    joined = active.join(cohorts, "userId")
    return (joined.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
                  .agg(F.count(F.lit(1)).alias("listeners")))


def listener_churn(events: DataFrame, quiet_days: int = 14) -> DataFrame:
    """Per level at each identified listener's last event: listeners, churned ones and the rate.

    A listener has churned when their last event is more than ``quiet_days``
    days before the last event in the log.
    """
    last = (events.where(_identified().isNotNull())
                  .groupBy("userId")
                  .agg(F.max("ts").alias("last_ts"), F.max_by("level", F.struct("ts", "level")).alias("level")))
    end = events.agg(F.max("ts")).scalar()
    churned = F.col("last_ts") < end - F.lit(quiet_days * 86_400_000)
    out = last.groupBy("level").agg(F.count(F.lit(1)).alias("listeners"), F.count_if(churned).alias("churned"))
    return out.withColumn("churn_rate", (F.col("churned") / F.col("listeners")).cast("double"))


# Expected-result SQL (DuckDB) over the view listen_log.
_DATE = "CAST(make_timestamp((ts // 1000) * 1000000) AS DATE)"
_PLAYS = "(SELECT * FROM listen_log WHERE page = 'NextSong')"

DAILY_PLAYS_BY_LEVEL_SQL = f"""
SELECT {_DATE} AS play_date, level, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM {_PLAYS} GROUP BY 1, 2
"""

DAILY_LISTENING_TIME_SQL = f"""
SELECT {_DATE} AS play_date, level, sum(length) AS seconds, count(*) AS plays FROM {_PLAYS} GROUP BY 1, 2
"""

DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT {_DATE} AS activity_date, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(*) AS events
FROM listen_log GROUP BY 1
"""

TOP_LISTENERS_SQL = f"""
SELECT userId AS user_id, count(*) AS plays FROM {_PLAYS}
WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1 ORDER BY plays DESC, user_id ASC LIMIT 10
"""

SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, userId AS user_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
                           THEN struct_pack(a := artist, s := song) END) AS distinct_songs,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM listen_log GROUP BY 1, 2
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH p AS (SELECT userId, ts, level FROM {_PLAYS} WHERE userId IS NOT NULL AND userId <> ''),
s AS (SELECT *, CASE WHEN lag(level) OVER w IS NOT DISTINCT FROM level
                      AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS st
      FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts, level ASC NULLS FIRST)),
r AS (SELECT *, CAST(sum(st) OVER (PARTITION BY userId ORDER BY ts, level ASC NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS run_no FROM s)
SELECT userId AS user_id, run_no, max(level) AS level, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS plays
FROM r GROUP BY 1, 2
"""

FIRST_AND_LAST_PLAY_PER_USER_SQL = f"""
SELECT userId AS user_id, make_timestamp((min(ts) // 1000) * 1000000) AS first_play,
       make_timestamp((max(ts) // 1000) * 1000000) AS last_play, count(*) AS plays,
       count(DISTINCT level) AS levels
FROM {_PLAYS} WHERE userId IS NOT NULL GROUP BY 1
"""

PAGE_COUNTS_SQL = """
SELECT page, auth, count(*) AS events, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM listen_log GROUP BY 1, 2
"""

WEEKLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp((ts // 1000) * 1000000)) AS DATE) AS week
           FROM listen_log WHERE userId IS NOT NULL AND userId <> ''),
c AS (SELECT userId, min(week) AS cohort_week FROM a GROUP BY 1)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS listeners
FROM a JOIN c USING (userId) GROUP BY 1, 2
"""

LISTENER_CHURN_SQL = """
WITH u AS (SELECT userId, max(ts) AS last_ts, arg_max(level, (ts, level)) AS level
           FROM listen_log WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1)
SELECT level, count(*) AS listeners,
       count(*) FILTER (WHERE last_ts < (SELECT max(ts) FROM listen_log) - 14 * 86400000) AS churned,
       CAST(count(*) FILTER (WHERE last_ts < (SELECT max(ts) FROM listen_log) - 14 * 86400000) AS DOUBLE)
         / count(*) AS churn_rate
FROM u GROUP BY level
"""


def peak_concurrent_listeners(events: DataFrame) -> DataFrame:
    """activity_date, listeners, peak_time: the most listeners with a running play at any second of a UTC day.

    Plays are cut at midnight, and each listener's day is swept by itself, so
    no window holds more rows than a day has seconds.
    """
    day_s = 86_400
    begin = floor_seconds("ts")
    heard = (plays(events).where((F.col("userId") != "") & (F.col("length") > 0) & (F.col("length") <= day_s))
             .select("userId", begin.alias("s"), (begin + F.ceil("length")).alias("e"))
             .select("*", F.explode(F.sequence(F.floor(F.col("s") / day_s), F.floor((F.col("e") - 1) / day_s))).alias("day"))
             .groupBy("userId", "day", F.greatest("s", F.col("day") * day_s).alias("s"))
             .agg(F.max(F.least("e", (F.col("day") + 1) * day_s)).alias("e")))
    earlier = Window.partitionBy("userId", "day").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    # Of overlapping plays, each counts only from where the listener's earlier ones end.
    own = (heard.withColumn("s", F.greatest("s", F.max("e").over(earlier))).where(F.col("s") < F.col("e"))
           .select("day", F.inline(F.array(F.struct(F.col("s").alias("at"), F.lit(1).alias("change")),
                                           F.struct(F.col("e").alias("at"), F.lit(-1).alias("change"))))))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    counts = own.groupBy("day", "at").agg(F.sum("change").alias("change")).select("day", "at", running.alias("n"))
    peak = counts.groupBy("day").agg(F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("peak"))
    return peak.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("activity_date"),
                       F.col("peak.n").alias("listeners"),
                       epoch_ms_to_timestamp(-F.col("peak.before") * 1000).alias("peak_time"))


PEAK_CONCURRENT_LISTENERS_SQL = """
WITH plays AS (
  SELECT DISTINCT "userId" AS u, ts // 1000 AS s, ts // 1000 + CAST(ceil(length) AS BIGINT) AS e
  FROM listen_log WHERE page = 'NextSong' AND "userId" <> '' AND length > 0 AND length <= 86400),
moments AS (SELECT s AS moment FROM plays UNION SELECT (e - 1) // 86400 * 86400 FROM plays
            WHERE (e - 1) // 86400 > s // 86400),
counts AS (SELECT moment, count(DISTINCT u) AS n FROM moments JOIN plays ON s <= moment AND moment < e GROUP BY moment),
best AS (SELECT *, row_number() OVER (PARTITION BY moment // 86400 ORDER BY n DESC, moment) AS place FROM counts)
SELECT CAST(TIMESTAMP '1970-01-01' + to_seconds(moment) AS DATE) AS activity_date, n AS listeners,
       TIMESTAMP '1970-01-01' + to_seconds(moment) AS peak_time
FROM best WHERE place = 1
"""
