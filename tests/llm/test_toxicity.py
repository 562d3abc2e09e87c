"""The convolutional classifier: slices of text, gradients, accuracy on held-out made-up texts, thresholds."""
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm.text import text_bytes
from playmart.llm.toxicity import TextNet, WordRows, fit, language_thresholds, scored, trained
from tests.llm.conftest import prose

RUDE = {"en": ["zzgrok", "zzgrim", "zzgrunt"], "fr": ["évilà", "évilou", "évilette"]}  # made-up insults


def made_up_rows(n: int) -> list[tuple]:
    draw, rows = random.Random(8), []
    for i in range(n):
        lang, toxic = draw.choice(["en", "fr"]), int(draw.random() < 0.25)
        words = prose(i, draw.randint(5, 200)).split()
        for _ in range(toxic * draw.randint(2, 5)):
            word = draw.choice(RUDE[lang])
            words.insert(draw.randint(0, len(words)), draw.choice([word, word.upper(), word + "!"]))
        rows.append((i, " ".join(words), lang, toxic))
    return rows


def test_rows_and_scores_of_a_text_do_not_depend_on_the_texts_around_it():
    texts = ["one Two", "", "two three, one" * 40, None, "ÉTÉ été", "x"]
    words, net = WordRows(), TextNet.new()
    rows, first = words(*text_bytes(pa.array(texts)))
    scores = net.scores(rows, first, block=16)
    for i, text in enumerate(texts):
        own, ends = words(*text_bytes(pa.array([text], pa.string())))
        assert np.array_equal(rows[first[i]:first[i + 1]], own)
        assert net.scores(own, ends)[0] == pytest.approx(scores[i], abs=1e-6)
    assert np.array_equal(rows[first[4]], rows[first[4] + 1])


def test_gradients_equal_differences_of_the_loss():
    draw = np.random.default_rng(2)
    texts = [draw.integers(1, 50, (n, 3)).astype(np.uint16) for n in (7, 0, 1, 12)]
    labels, net = np.array([1, 0, 1, 0], np.float32), TextNet.new()
    net.table = net.table.astype(np.float64) * 10
    net.taps, net.weights = net.taps.astype(np.float64), net.weights + draw.normal(size=len(net.weights))

    def loss():
        p = net.scores(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
        return -np.mean(np.where(labels == 1, np.log(p), np.log(1 - p)))
    found, _ = net.gradients(texts, labels)
    for p, g in zip(net.parameters(), found):
        for at in [tuple(x) for x in np.argwhere(np.abs(g) > np.abs(g).max() / 3)[:4]]:
            p[at] += 1e-3
            up = loss()
            p[at] -= 2e-3
            down = loss()
            p[at] += 1e-3
            assert (up - down) / 2e-3 == pytest.approx(g[at], rel=0.05, abs=1e-4)


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_rows(1500)
    docs = spark.createDataFrame([(*r[:3], "clash", r[0]) for r in rows] + [(None, "zzgrok", "en", None, 1), (-1, None, None, None, 1)],
                                 "doc_id int, text string, lang string, score string, label int").repartition(4)
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(-1, 1), (0, None)], "doc_id int, toxic int")
    model = fit(docs, labels, F.col("doc_id") % 4 != 0)
    found = {r["id"]: r for r in scored(docs, model).collect()}
    assert len(found) == 1502 and found[-1]["score"] < 0.5
    held = [(r[3], found[r[0]]) for r in rows if r[0] % 4 == 0]
    assert np.mean([(f["score"] >= 0.5) == toxic for toxic, f in held]) > 0.95
    assert np.mean([f["flagged"] == toxic for toxic, f in held]) > 0.95


def test_all_labelled_texts_are_learned(spark):
    # Made-up texts of one word each, so that the net learns each word that it is shown.
    docs = spark.range(12000).selectExpr("id as doc_id", "concat('zz', id, 'x') as text", "'en' as lang", "int(id % 8 = 0) as toxic")
    start, table = TextNet.new().table, fit(docs, docs.select("doc_id", "toxic"), F.lit(True)).net.table
    shown = docs.where("pmod(xxhash64(doc_id), 6) <> 5").toPandas()["text"]
    rows, _ = WordRows()(*text_bytes(pa.array(shown)))
    assert len(rows) == len(shown) > 9000
    assert np.mean((table[rows[:, :2]] != start[rows[:, :2]]).any(axis=(1, 2))) > 0.9


def test_gradients_of_long_texts_do_not_depend_on_the_blocks():
    draw = np.random.default_rng(4)
    texts = [draw.integers(1, 5000, (n, 3)).astype(np.uint16) for n in (70, 0, 3, 16, 1)]
    labels, net = np.array([1, 0, 1, 0, 1], np.float32), TextNet.new()
    (whole, offset), (parts, other) = net.gradients(texts, labels), net.gradients(texts, labels, block=16)
    assert offset == pytest.approx(other, abs=1e-6)
    assert all(np.allclose(a, b, atol=1e-6) for a, b in zip(whole, parts))


def test_thresholds_by_language():
    scores = np.array([0.9, 0.8, 0.3, 0.2, 0.4, 0.35, 0.1, 0.05])
    labels = np.array([1, 1, 0, 0, 1, 1, 0, 0])
    found = language_thresholds(scores, labels, ["en"] * 4 + ["fr"] * 4, least=2)
    assert 0.3 < found["en"] < 0.8 and 0.1 < found["fr"] < 0.35
    assert language_thresholds(scores, labels, ["en"] * 8, least=9) == {None: 0.5}


def test_without_texts_or_labels(no_docs, docs, spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = fit(docs, labels, F.lit(True))
    assert scored(docs, model).count() == docs.count()
    assert scored(no_docs, model).collect() == []
    assert trained([], np.zeros(0)).offset == TextNet.new().offset
