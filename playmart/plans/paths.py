"""Which sequences of pages lead to an upgrade."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.schemas import PLAY_PAGE
from playmart.session import ensure_checkpoint_dir

UPGRADE = "Submit Upgrade"
_SESSION = ["sessionId", "userId"]


def paths_to_upgrade(events: DataFrame, least_sessions: int = 2, least_share: float = 0.02) -> DataFrame:
    """Page sequences after which at least ``least_sessions`` sessions upgrade, and ``least_share`` of all that do.

    A session holds a path if its pages come in that order, whatever lies
    between them.  Paths grow page by page: only a path that is frequent enough
    is extended, by pages that are so themselves, and of each session only the
    earliest place where the path ends is kept, since any later page follows
    that one too.

    Columns: ``path``, ``upgrades``, ``sessions`` that hold it, and their ``rate``.
    """
    ensure_checkpoint_dir(events.sparkSession)
    pages = (events.where((F.col("userId") != "") & (F.col("page") != PLAY_PAGE))
             .select(*_SESSION, "ts", "itemInSession", "page").distinct())
    order = Window.partitionBy(*_SESSION).orderBy("ts", "itemInSession", "page")
    placed = pages.select(*_SESSION, "page", F.row_number().over(order).alias("place")).checkpoint()
    upgraded = placed.where(F.col("page") == UPGRADE).groupBy(*_SESSION).agg(F.max("place").alias("upgrade"))
    least = max(least_sessions, least_share * upgraded.count())
    steps = placed.where(F.col("page") != UPGRADE)

    ends = (steps.groupBy(*_SESSION, F.array("page").alias("path")).agg(F.min("place").alias("place"))
            .join(upgraded, _SESSION, "left"))
    found = []
    while True:
        ends = ends.checkpoint()
        frequent = (ends.groupBy("path").agg(F.count_if(F.col("upgrade") > F.col("place")).alias("upgrades"),
                                             F.count(F.lit(1)).alias("sessions"))
                    .where(F.col("upgrades") >= least).checkpoint())
        found.append(frequent)
        if frequent.isEmpty():
            break
        if len(found) == 1:
            steps = steps.join(frequent.select(F.col("path")[0].alias("page")), "page", "left_semi")
        later = steps.select(*_SESSION, "page", F.col("place").alias("next"))
        ends = (ends.join(frequent.select("path"), "path", "left_semi").join(later, _SESSION).where(F.col("next") > F.col("place"))
                .groupBy(*_SESSION, F.concat("path", F.array("page")).alias("path"))
                .agg(F.min("next").alias("place"), F.max("upgrade").alias("upgrade")))
    return reduce(DataFrame.unionByName, found).withColumn("rate", F.col("upgrades") / F.col("sessions"))
