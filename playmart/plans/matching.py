"""Which catalog song was meant by plays that match none."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.plans.star import plays

# The i-th of tau + 1 nearly equal parts of a text of m characters: where it begins, and its length.
_START = "(i * (m div (tau + 1)) + greatest(0, i - (tau + 1 - m % (tau + 1))))"
_LENGTH = "(m div (tau + 1) + if(i >= tau + 1 - m % (tau + 1), 1, 0))"


def _plain(artist: str, title: str) -> list[Column]:
    """Both names without outer spaces and in lower case, and the two as one text."""
    a, t = F.lower(F.trim(artist)), F.lower(F.trim(title))
    return [a.alias("a"), t.alias("t"), F.concat(a, F.lit("\u0000"), t).alias("text")]


def suggested_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The catalog song nearest to each artist and title that match none, if few characters differ.

    At most a tenth of the characters of both names may have to be inserted,
    deleted or replaced.  Candidates come from an equality join: a catalog text
    is cut into one part more than edits are allowed, so one part is left as it
    was, and the play's text holds it near its old place.

    Columns: ``artist``, ``song``, ``plays``, ``suggested_artist``, ``suggested_title``, ``distance``.
    """
    catalog = songs.select("artist_name", "title").where("artist_name is not null and title is not null").distinct()
    typed = (plays(events).where("artist is not null and song is not null").groupBy("artist", "song")
             .agg(F.count(F.lit(1)).alias("plays")))
    unmatched = typed.join(catalog, (F.col("artist") == F.col("artist_name")) & (F.col("song") == F.col("title")), "left_anti")
    # Few bytes, but each row is compared with many songs: spread over all tasks, which adaptive execution then leaves apart.
    unmatched = unmatched.repartition(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    parts = (catalog.select("*", *_plain("artist_name", "title")).withColumn("m", F.length("text"))
             .withColumn("tau", F.explode(F.expr("sequence((m - 1) div 11, (m - 1) div 9)")))  # edits that texts of near length allow
             .withColumn("i", F.explode(F.expr("sequence(0L, tau)")))
             .select("m", "tau", "i", F.expr(f"substring(text, int({_START}) + 1, int({_LENGTH}))").alias("part"),
                     F.struct("artist_name", "title").alias("found"), F.col("a").alias("found_a"), F.col("t").alias("found_t")))
    shift = f"({_START} + n - m)"
    places = (f"sequence(greatest(0, {_START} - i, {shift} - (tau - i)), "
              f"least(n - {_LENGTH}, {_START} + i, {shift} + (tau - i)), 1L)")
    wanted = (unmatched.select("artist", "song", "plays", *_plain("artist", "song")).withColumn("n", F.length("text"))
              .withColumn("tau", F.expr("(n - 1) div 10"))
              .withColumn("m", F.explode(F.expr("sequence(n - tau, n + tau)")))
              .withColumn("i", F.explode(F.expr("sequence(0L, tau)")))
              .where(f"greatest(0, {_START} - i, {shift} - (tau - i)) <= least(n - {_LENGTH}, {_START} + i, {shift} + (tau - i))")
              .withColumn("place", F.explode(F.expr(places)))
              .withColumn("part", F.expr(f"substring(text, int(place) + 1, int({_LENGTH}))")))
    # With a limit, only edits near the diagonal are tried; beyond the limit the distance is -1.
    near = (wanted.join(parts, ["m", "tau", "i", "part"])
            .withColumn("of_title", F.expr("levenshtein(t, found_t, int(tau))")).where("of_title >= 0")
            .withColumn("of_artist", F.expr("levenshtein(a, found_a, int(tau - of_title))")).where("of_artist >= 0")
            .withColumn("distance", F.col("of_title") + F.col("of_artist")))
    best = near.groupBy("artist", "song").agg(F.max("plays").alias("plays"), F.min(F.struct("distance", "found")).alias("best"))
    return best.select("artist", "song", "plays", F.col("best.found.artist_name").alias("suggested_artist"),
                       F.col("best.found.title").alias("suggested_title"), F.col("best.distance").alias("distance"))
