"""Suggestions for mistyped songs, against comparing each play with the whole catalog."""
import random

from playmart.plans.matching import suggested_songs
from tests.builders import events
from tests.helpers import explained


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_song(spark):
    """Made-up names over few letters, from very short to long, with up to a few more edits than are allowed."""
    draw = random.Random(2)

    def name(most):
        return "".join(draw.choices("aÉb é", k=draw.randint(1, most)))
    catalog = [(name(n), name(n)) for n in (6, 12, 25, 60) for _ in range(15)]
    played = list(catalog[:5])
    for artist, title in catalog * 3:
        text = list(artist + "\n" + title)
        for _ in range(draw.randint(0, 1 + len(text) // 9)):
            at = draw.randrange(len(text))
            text[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "É"])
        if text.count("\n") == 1:
            played.append(tuple("".join(text).split("\n")))
    played += [(a.upper(), f" {t} ") for a, t in catalog[:9]] + [(None, "a"), ("a", None), ("", "")]
    rows = [dict(artist=a, song=t, page="NextSong", ts=1) for a, t in played] + [dict(artist="q", song="q", page="Home", ts=1)]
    songs = spark.createDataFrame([*catalog, catalog[0], (None, "a")], "artist_name string, title string")
    want = {}
    for a, t in set(played) - set(catalog):
        if a is not None and t is not None:
            x, y = a.strip(" ").lower(), t.strip(" ").lower()
            best = min((edits(x, c.strip(" ").lower()) + edits(y, d.strip(" ").lower()), c, d) for c, d in catalog)
            if 10 * best[0] <= len(x + y):
                want[a, t] = (played.count((a, t)), best[1], best[2], best[0])
    found = suggested_songs(events(spark, rows), songs).collect()
    assert {(r["artist"], r["song"]): tuple(r[2:]) for r in found} == want and len(found) == len(want) > 40


def test_comparisons_are_spread_over_all_tasks(spark):
    rows = events(spark, [dict(artist=f"Artist {i}", song="Midnigt train") for i in range(100)])  # made-up typing error
    catalog = spark.createDataFrame([(f"Artist {i}", "Midnight train") for i in range(100)], "artist_name string, title string")
    found = suggested_songs(rows, catalog)
    assert "REPARTITION_BY_NUM" in explained(found) and found.where("distance = 1").count() == 100
