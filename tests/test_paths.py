"""Paths to an upgrade, against trying every subsequence of every session."""
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from playmart import jobs
from playmart.plans.paths import paths_to_upgrade


def expected(rows):
    sessions = defaultdict(set)
    for session, user, ts, item, page in rows:
        if user and page != "NextSong":
            sessions[session, user].add((ts, item, page))
    held, upgrades, buying = Counter(), Counter(), 0
    for steps in sessions.values():
        pages = [page for *_, page in sorted(steps)]
        last = max((i for i, p in enumerate(pages) if p == "Submit Upgrade"), default=-1)
        buying += last >= 0

        def paths(own):
            own = [p for p in own if p != "Submit Upgrade"]
            return {c for n in range(1, min(len(own), 6) + 1) for c in combinations(own, n)}
        held.update(paths(pages))
        upgrades.update(paths(pages[:last + 1]))
    return {p: (n, held[p]) for p, n in upgrades.items() if n >= max(2, 0.02 * buying)}


def test_paths_of_made_up_sessions(spark):
    draw = random.Random(9)
    rows = [(s % 50, draw.choice(["a", "b"]), draw.randint(0, 5), draw.randint(0, 3),
             draw.choice(["Home", "Help", "NextSong", "Submit Upgrade", "Error", "Home"])) for s in range(400)]
    rows += rows[:50] + [(1, None, 1, 1, "Home"), (1, "", 2, 1, "Submit Upgrade")]
    found = paths_to_upgrade(spark.createDataFrame(rows, "sessionId int, userId string, ts long, itemInSession int, page string"))
    want = {p: n for p, n in expected(rows).items()}
    got = {tuple(r["path"]): (r["upgrades"], r["sessions"]) for r in found.collect() if len(r["path"]) <= 6}
    assert got == want and max(map(len, want)) >= 3


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_paths_of_the_sample_log(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/listen_log.parquet").select(
        "sessionId", "userId", "ts", "itemInSession", "page").collect()
    found = jobs.paths_to_upgrade(spark, f"{data_root}/{folder}")
    got = {tuple(r["path"]): (r["upgrades"], r["sessions"], r["rate"]) for r in found.collect()}
    assert got == {p: (u, n, u / n) for p, (u, n) in expected(rows).items()}
