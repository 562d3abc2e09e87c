"""Connected components of links between texts, without gathering any component."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import stored, with_group_min


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with ``low``: the smallest node linked to ``a``, or ``a`` itself."""
    return (with_group_min(links, "a", "b", least=1)
            .select("a", "b", F.least("a", "group_min").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` is connected to.

    Rounds of star contraction: every node first hands its larger neighbours,
    then its smaller ones, over to its smallest neighbour.  The number of
    links never grows, and rounds grow with the logarithm of the longest path.
    Each round's links are written, so a lost executor repeats one round at most.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        large = stored(large, "links")
        small = _smallest_neighbour(large)
        links = stored(small.select("b", "low").union(small.select("a", "low")).toDF("a", "b")
                       .where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
