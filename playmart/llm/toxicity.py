"""Toxic texts by a small convolutional classifier.

A word's vector is the sum of three rows of one hashed table: two for the whole
word and one for its beginning, by which unseen forms of a known word are
recognised.  Two rows for each word make it unlikely that an unknown word looks
like a toxic one.  Filters of several widths pass over the word vectors, the
highest answer of each filter anywhere in the text counts, and a logistic layer
weighs these answers.  The table starts at zero, so words never seen in training
say nothing.

The net learns from the whole text of every labelled document.  In each pass
all tasks start from the same net, train it on their own documents, and what
they changed is averaged.  Scoring runs in Spark over whole texts too.
"""
from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import stored
from playmart.llm.text import NOT_ALPHANUMERIC, WordHasher, text_slices

WIDTHS = (1, 2, 3)
FILTERS = 8
ROWS = 1 << 16
DIMENSIONS = 8
_PAD = max(WIDTHS) - 1
_TAPS = [(width, tap) for width in WIDTHS for tap in range(width)]


class WordRows:
    """The three table rows of every word of a block of texts."""

    def __init__(self, beginning: int = 5):
        self.hasher, self.beginning = WordHasher(NOT_ALPHANUMERIC, fold_case=True), beginning
        self.hasher.values[0x80:0x9F] = self.hasher.values[0xA0:0xBF]  # in UTF-8, accented Latin capitals and their small letters

    def __call__(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (words x 3), and the number of words before each text (one more entry than texts)."""
        hashes, first = self.hasher(data, at)
        values = self.hasher.values[np.r_[data, np.zeros(self.beginning, np.uint8)]]
        is_word = values != 0
        begins = is_word[:len(data)].copy()
        begins[1:] &= ~is_word[:len(data)][:-1]
        edges = at[:-1][at[:-1] < len(data)]
        begins[edges] = is_word[edges]
        start = np.flatnonzero(begins)
        text_end = at[np.searchsorted(at, start, "right")]
        part, inside = np.zeros(len(start), np.uint64), np.ones(len(start), bool)
        for k in range(self.beginning):
            inside &= is_word[start + k] & (start + k < text_end)
            part = part * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, values[start + k], np.uint64(0))
        rows = np.stack([hashes, hashes >> np.uint64(32), part >> np.uint64(40)], axis=1) % np.uint64(ROWS - 1)
        return (rows + np.uint64(1)).astype(np.uint16), first  # row 0 stays zero: it stands between texts


def _spaced(rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``rows`` with empty words after each text, where each text begins, and where filters would see only gaps."""
    n = np.diff(first)
    begin = first[:-1] + max(WIDTHS) * np.arange(len(n))
    out = np.zeros((len(rows) + max(WIDTHS) * len(n), 3), np.uint16)
    at = np.arange(len(rows)) + max(WIDTHS) * np.repeat(np.arange(len(n)), n)
    out[at] = rows
    gap = np.ones(len(out), bool)
    gap[at] = gap[begin] = False
    return out, begin, gap


@dataclass
class TextNet:
    """Hashed table, filters (one matrix for each width and place), and the logistic layer."""

    table: np.ndarray
    taps: np.ndarray
    weights: np.ndarray
    offset: float = -2.0

    @classmethod
    def new(cls, seed: int = 7) -> TextNet:
        draw = np.random.default_rng(seed)
        table = draw.normal(0, 0.02, (ROWS, DIMENSIONS)).astype(np.float32)
        table[0] = 0
        return cls(table, draw.normal(0, DIMENSIONS ** -0.5, (len(_TAPS), DIMENSIONS, FILTERS)).astype(np.float32),
                   np.full(len(WIDTHS) * FILTERS, 0.5, np.float32))

    def filtered(self, rows: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Every filter's answer at every word but the last ``_PAD``; none in a ``gap``."""
        vectors, n = self.table[rows[:, 0]], len(rows) - _PAD
        vectors += self.table[rows[:, 1]]
        vectors += self.table[rows[:, 2]]
        out = np.zeros((n, len(WIDTHS) * FILTERS), np.float32)
        for (width, tap), weights in zip(_TAPS, self.taps):
            k = WIDTHS.index(width) * FILTERS
            out[:, k:k + FILTERS] += vectors[tap:tap + n] @ weights
        out[gap[:n]] = -np.inf
        return out

    def scores(self, rows: np.ndarray, first: np.ndarray, block: int = 1 << 15) -> np.ndarray:
        """Probability of label 1 for each text; long texts are read in blocks."""
        rows, begin, gap = _spaced(rows, first)
        highest = np.full((len(begin), len(self.weights)), -np.inf, np.float32)
        for a in range(0, len(rows) - _PAD if len(begin) else 0, block):
            found = self.filtered(rows[a:a + block + _PAD], gap[a:a + block + _PAD])
            texts = np.arange(np.searchsorted(begin, a, "right") - 1, np.searchsorted(begin, a + len(found)))
            part = np.maximum.reduceat(found, np.maximum(begin[texts] - a, 0))
            highest[texts] = np.maximum(highest[texts], part)
        return _logistic(highest @ self.weights + self.offset)

    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.taps, self.weights]

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray, block: int = 1 << 17) -> tuple[list[np.ndarray], float]:
        """Gradients of the mean log loss over some texts, for ``parameters`` and the offset; long texts are read in blocks."""
        rows, begin, gap = _spaced(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
        ends = np.r_[begin[1:], len(rows) - _PAD]
        highest = np.full((len(begin), len(self.weights)), -np.inf, np.float32)
        place = np.repeat(begin[:, None], len(self.weights), axis=1)
        for a in range(0, len(rows) - _PAD, block):
            found = self.filtered(rows[a:a + block + _PAD], gap[a:a + block + _PAD])
            for i in range(np.searchsorted(begin, a, "right") - 1, np.searchsorted(begin, a + len(found))):
                low = max(begin[i] - a, 0)
                part = found[low:ends[i] - a]
                if len(part):
                    at, best = part.argmax(axis=0), part.max(axis=0)
                    place[i] = np.where(best > highest[i], a + low + at, place[i])
                    highest[i] = np.maximum(best, highest[i])
        error = ((_logistic(highest @ self.weights + self.offset) - labels) / len(texts)).astype(np.float32)
        back = error[:, None] * self.weights
        table, taps = np.zeros_like(self.table), np.zeros_like(self.taps)
        for i, (width, tap) in enumerate(_TAPS):
            k = WIDTHS.index(width) * FILTERS
            g, used = back[:, k:k + FILTERS], rows[place[:, k:k + FILTERS] + tap]
            taps[i] = np.einsum("tf,tfd->df", g, self.table[used].sum(axis=2))
            step = (g[:, :, None] * self.taps[i].T).reshape(-1, DIMENSIONS)
            for part in range(3):
                np.add.at(table, used[:, :, part].ravel(), step)
        table[0] = 0
        return [table, taps, error @ highest], float(error.sum())


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Course:
    """A net in training, with the means of its gradients and of their squares."""

    net: TextNet
    mean: list[np.ndarray]
    square: list[np.ndarray]
    steps: float = 0

    @classmethod
    def new(cls) -> Course:
        net = TextNet.new()
        return cls(net, [np.zeros_like(p) for p in net.parameters()], [np.zeros_like(p) for p in net.parameters()])

    def packed(self) -> np.ndarray:
        """All of it as one vector."""
        arrays = [*self.net.parameters(), *self.mean, *self.square, np.array([self.net.offset, self.steps])]
        return np.concatenate([x.ravel() for x in arrays]).astype(np.float32)

    @classmethod
    def unpacked(cls, values: np.ndarray) -> Course:
        shapes = [p.shape for p in TextNet.new().parameters()] * 3
        parts = np.split(values, np.cumsum([math.prod(s) for s in shapes]))
        arrays = [part.reshape(shape).copy() for part, shape in zip(parts, shapes)]
        return cls(TextNet(*arrays[:3], float(parts[-1][0])), arrays[3:6], arrays[6:], float(parts[-1][1]))

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, draw: np.random.Generator, batch: int = 64,
              rate: float = 0.02, unseen: float = 0.6) -> None:
        """One pass of Adam over the texts' word rows.

        A random share of the words is left ``unseen``, so that the net does
        not rely on the few strongest of them.
        """
        order = draw.permutation(len(texts))
        for a in range(0, len(order), batch):
            chosen = order[a:a + batch]
            seen = [texts[i] * (draw.random((len(texts[i]), 1)) > unseen).astype(np.uint16) for i in chosen]
            found, offset = self.net.gradients(seen, labels[chosen])
            self.steps += 1
            for p, g, m, s in zip(self.net.parameters(), found, self.mean, self.square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.99 ** self.steps)) + 1e-6)
            self.net.offset -= 5 * rate * offset


def trained(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6) -> TextNet:
    """A net fitted to the texts' word rows; without texts, one that has learned nothing."""
    course, draw = Course.new(), np.random.default_rng(11)
    for _ in range(epochs if len(texts) else 0):
        course.learn(texts, labels, draw)
    return course.net


def language_thresholds(scores: np.ndarray, labels: np.ndarray, languages: list, least: int = 10,
                        texts: np.ndarray | None = None) -> dict:
    """For each language the score from which texts are best called toxic, by the F1 measure.

    An entry stands for one text, or for as many as ``texts`` says.

    The threshold under None holds for languages with fewer than ``least``
    toxic texts; it is the best one over all texts, or 0.5 without enough.
    """
    def best(chosen: np.ndarray) -> float:
        s, y, n = scores[chosen], labels[chosen] * texts[chosen], texts[chosen]
        order = np.argsort(-s, kind="stable")
        f1 = 2 * np.cumsum(y[order]) / (np.cumsum(n[order]) + y.sum())
        f1[:-1][s[order][1:] == s[order][:-1]] = -1  # equal scores stay on one side
        k = int(f1.argmax())
        around = np.clip(s[order][[k, min(k + 1, len(s) - 1)]], 0.001, 0.999)
        return float(_logistic(np.log(around / (1 - around)).mean()))  # halfway to the next text, in log odds

    texts = np.ones(len(scores)) if texts is None else texts
    languages = np.array([x or "" for x in languages], object)
    groups = {None: np.ones(len(scores), bool)} | {x: languages == x for x in set(languages) if x}
    return {None: 0.5} | {x: best(chosen) for x, chosen in groups.items() if labels[chosen] @ texts[chosen] >= least}


@dataclass
class ToxicityModel:
    net: TextNet
    thresholds: dict = field(default_factory=lambda: {None: 0.5})


_BLOCK = 1 << 15  # values of a packed course that are averaged together


def _pass(start, number: int, most_words: int = 1 << 22):
    """What one pass over a task's texts changes in the packed course ``start``, in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, course = WordRows(), Course.unpacked(start.value)
        draw = np.random.default_rng((number, TaskContext.get().partitionId()))
        texts, labels = [], []

        def learn() -> None:
            course.learn(texts, np.array(labels, np.float32), draw)
            texts.clear()
            labels.clear()

        for batch in batches:
            for i, j, data, at in text_slices(batch.column("text"), 1 << 20):
                rows, first = words(data, at)
                texts += [rows[a:b] for a, b in zip(first[:-1], first[1:])]
                labels += batch.column("label").slice(i, j - i).to_pylist()
                if sum(map(len, texts)) > most_words:
                    learn()
        if texts:
            learn()
        change = course.packed() - start.value
        for k, a in enumerate(range(0, len(change), _BLOCK)):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([change[a:a + _BLOCK].tobytes()])],
                                             names=["block", "change"])
    return run


def _mean_change(group: pa.Table) -> pa.Table:
    """Each value's mean change over the tasks that changed it: a rare word is known to few of them."""
    total = changed = 0
    for change in group.column("change"):
        values = np.frombuffer(change.as_buffer(), np.float32)
        total, changed = total + values.astype(np.float64), changed + (values != 0)
    mean = (total / np.maximum(changed, 1)).astype(np.float32)
    return pa.table({"block": group.column("block")[:1], "change": pa.array([mean.tobytes()])})


def fit(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", label_col: str = "toxic", task_texts: int = 1 << 14) -> ToxicityModel:
    """A net trained on the whole texts of all labelled documents, about ``task_texts`` of them in a task.

    ``training`` says which ids may be used.  A sixth of the documents does
    not train the net but sets the threshold of each language.  Null labels
    and null texts are left out.
    """
    spark = docs.sparkSession
    known = (labels.where(training & F.col(label_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
             .hint("merge"))  # labels grow with the documents, so no task holds all of them
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    found = stored(texts.join(known, "id").select(
        "label", "lang", "text", (F.pmod(F.xxhash64("id"), F.lit(6)) == 5).alias("aside")), "labelled-texts")

    learned = found.where("not aside").select("label", "text")
    n = learned.count()
    learned = learned.coalesce(math.ceil(n / task_texts) or 1)
    course = Course.new().packed()
    for number in range(0 if not n else 6 if n <= task_texts else 3):  # many texts need fewer passes
        start = spark.sparkContext.broadcast(course)
        blocks = (learned.mapInArrow(_pass(start, number), "block int, change binary")
                  .groupBy("block").applyInArrow(_mean_change, "block int, change binary").collect())
        course = course + np.concatenate([np.frombuffer(r["change"], np.float32) for r in sorted(blocks)])
    net = Course.unpacked(course).net

    # Scores to four places: their number does not grow with the documents.
    held = scored(found.where("aside").select(F.struct("label", "lang").alias("known"), "text", "lang"), ToxicityModel(net), "known")
    counts = held.groupBy("id.label", "id.lang", F.round("score", 4).alias("score")).count().collect()
    return ToxicityModel(net, language_thresholds(
        np.array([r["score"] for r in counts]), np.array([r["label"] for r in counts]), [r["lang"] for r in counts],
        texts=np.array([r["count"] for r in counts], float)))


def scored(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
           lang_col: str = "lang") -> DataFrame:
    """``id``, ``score`` (0 to 1, the higher the likelier toxic) and ``flagged`` for every document.

    The score comes from the whole text alone.  The language only chooses the
    threshold from which a text is flagged.  Null and empty texts have no
    words and get the score of a text that says nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordRows()
        for batch in batches:
            for i, j, data, at in text_slices(batch.column("text"), 1 << 20):
                scores = shared.value.scores(*words(data, at)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), batch.column("lang").slice(i, j - i),
                                                  pa.array(scores)], names=["id", "lang", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    threshold = F.lit(model.thresholds[None])
    for language, value in model.thresholds.items():
        if language is not None:
            threshold = F.when(F.col("lang") == language, value).otherwise(threshold)
    return (texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, lang string, score double")
            .select("id", "score", (F.col("score") >= threshold).alias("flagged")))
