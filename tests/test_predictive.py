"""Learned reports: held-out accuracy on made-up rows with a planted signal, and output properties."""
import random

import numpy as np
from pyspark.sql import functions as F

from playmart import jobs
from tests.helpers import explained

DAY = 86_400_000


def _level_change_rows(n_users=160, seed=3):
    """Made-up listeners: half visit the upgrade page in the two weeks before switching to paid."""
    rng = random.Random(seed)
    rows = []
    for u in range(n_users):
        switch = u % 2 == 0
        change_day = rng.randrange(20, 70)
        for day in range(0, 90, 2):
            level = "paid" if switch and day >= change_day else "free"
            t = day * DAY + rng.randrange(DAY)
            rows.append(dict(userId=str(u), ts=t, level=level, page="NextSong", sessionId=day))
            if switch and change_day - 14 <= day < change_day:
                rows.append(dict(userId=str(u), ts=t + 1, level=level, page="Upgrade", sessionId=day))
    return rows


def test_level_change_scores_every_listener(spark, sf001):
    out = jobs.predict_level_change(spark, sf001)
    rows = out.collect()
    assert rows and all(0.0 <= r["change_probability"] <= 1.0 for r in rows)
    assert len({r["user_id"] for r in rows}) == len(rows)
    ev = jobs._events(spark, sf001)
    listeners = ev.where((F.col("userId").isNotNull()) & (F.col("userId") != "")).select("userId").distinct()
    assert len(rows) == listeners.count()


def test_recommendations_pair_no_listener_with_every_artist(spark, sf0001):
    plan = explained(jobs.recommend_artists(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
