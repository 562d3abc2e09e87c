"""Spelling variants: which words of a corpus are one edit apart, and which of them is the usual form.

Words are near if one inserted, deleted or replaced character turns one into
the other.  They are found by composing three finite-state machines: the
minimised acceptor of the vocabulary, a transducer that makes one edit, and the
acceptor again.  The composition is never built; its accepted pairs are
enumerated from an initial state.

Spark deals the vocabulary out by initial state.  Of two near words, the edit
lies in one half of the shorter one and the other half is common, so each word
goes to the machines of its first and of its last half, once as the shorter or
equally long word and once as the longer one.  A machine holds only words of
two neighbouring lengths with a common half of at least three characters, which
bounds it, however large the corpus.
"""
from __future__ import annotations

import sys
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class EditMachine:
    """Minimised acceptors of equally long words, in one register, and their composition with one edit.

    A state is known by the words it accepts, so equal sets are one state.
    Words are given by their place in the sorted list of what a state accepts.
    """

    def __init__(self):
        self.steps: list[dict[str, tuple[int, int]]] = [{}]  # by letter: next state, place of its first word
        self.accepted = [1]  # state 0 accepts the empty word alone
        self._register: dict[tuple, int] = {}
        self._same: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._replaced: dict[int, list[tuple[int, int]]] = {}

    def acceptor(self, words: list[str], start: int = 0, end: int | None = None, depth: int = 0) -> int:
        """The state that accepts the rest of ``words`` (sorted, equally long) after ``depth`` letters."""
        end = len(words) if end is None else end
        if depth == len(words[start]):
            return 0
        steps, at = [], start
        while at < end:
            letter, to = words[at][depth], at + 1
            while to < end and words[to][depth] == letter:
                to += 1
            steps.append((letter, self.acceptor(words, at, to, depth + 1), at - start))
            at = to
        key = tuple(steps)
        state = self._register.get(key)
        if state is None:
            state = self._register[key] = len(self.steps)
            self.steps.append({letter: (then, first) for letter, then, first in steps})
            self.accepted.append(end - start)
        return state

    def same(self, p: int, r: int, but: str = "") -> list[tuple[int, int]]:
        """After the edit: places of the words that both states accept, without those that begin with ``but``."""
        if p == r and not but:
            return [(i, i) for i in range(self.accepted[p])]
        found = self._same.get((p, r)) if not but else None
        if found is None:
            found = [] if p or r else [(0, 0)]
            there = self.steps[r]
            for letter, (then, first) in self.steps[p].items():
                if letter in there and letter != but:
                    other, second = there[letter]
                    found += [(first + i, second + j) for i, j in self.same(then, other)]
            if not but:
                self._same[p, r] = found
        return found

    def replaced(self, q: int) -> list[tuple[int, int]]:
        """Before the edit: pairs of words of one state that differ in one letter."""
        found = self._replaced.get(q)
        if found is None:
            found, steps = [], list(self.steps[q].values())
            for k, (then, first) in enumerate(steps):
                found += [(first + i, first + j) for i, j in self.replaced(then)]
                for other, second in steps[k + 1:]:
                    found += [(first + i, second + j) for i, j in self.same(then, other)]
            self._replaced[q] = found
        return found

    def inserted(self, p: int, r: int) -> list[tuple[int, int]]:
        """Before the edit: words of ``p`` with those of ``r`` that have one letter more.

        In a run of equal letters, the last is taken to be the inserted one,
        so each pair is found once.
        """
        found, shorter = [], self.steps[p]
        for letter, (then, second) in self.steps[r].items():
            found += [(i, second + j) for i, j in self.same(p, then, but=letter)]
            if letter in shorter:
                other, first = shorter[letter]
                found += [(first + i, second + j) for i, j in self.inserted(other, then)]
        return found


def near_pairs(short: list[str], long: list[str]) -> Iterator[tuple[str, str]]:
    """Near pairs among ``short``, and of ``short`` with ``long``; both sorted, the latter one letter longer."""
    words = short + long
    if len(words) < 2 or not short:
        return
    begin = len(commonprefix(words))
    begin = min(begin, len(short[0]))
    end = len(commonprefix([w[begin:][::-1] for w in words]))
    cut = [[w[begin:len(w) - end] for w in side] for side in (short, long)]
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * len(words[-1]) + 1000))
    machine = EditMachine()
    first = machine.acceptor(cut[0])
    yield from ((short[i], short[j]) for i, j in machine.replaced(first))
    if long:
        yield from ((short[i], long[j]) for i, j in machine.inserted(first, machine.acceptor(cut[1])))


def _near_in_group(key: str, counts: dict[str, int]) -> dict[str, list]:
    """For each word with near words in its group: their number, the largest count, and the first word that has it."""
    length, by_first_half = int(key[:-len(key.lstrip("0123456789"))]), "<" in key
    half, sides = length // 2, ([], [])
    for word in counts:
        sides[len(word) - length].append(word)
    found: dict[str, list] = {}
    for a, b in near_pairs(*sides):
        if by_first_half or a[:half] != b[:half]:  # a pair with both halves in common counts with the first
            for word, other in ((a, b), (b, a)):
                n, known = counts[other], found.setdefault(word, [0, 0, ""])
                known[0] += 1
                if n > known[1] or n == known[1] and other < known[2]:
                    known[1:] = n, other
    return found


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of a stream sorted by group and word."""
    key, counts, out = None, {}, []

    def rows() -> pa.RecordBatch:
        columns = zip(*((word, *known) for word, known in out))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "n_near", "most", "best"])

    for batch in batches:
        for group, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if group != key:
                if len(counts) > 1:
                    out += _near_in_group(key, counts).items()
                key, counts = group, {}
            counts[word] = n
        if len(out) > 10_000:
            yield rows()
            out.clear()
    if len(counts) > 1:
        out += _near_in_group(key, counts).items()
    if out:
        yield rows()


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``word`` of every occurrence of a run of Latin letters, A to Z in lower case.

    Null texts have no words.
    """
    text = F.translate(text_col, _UPPER, _UPPER.lower())
    return docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Distinct words of at least ``least_length`` characters with their number of occurrences ``n``."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def near_words(words: DataFrame, least_length: int = 7) -> DataFrame:
    """``words`` (``word``, ``n``) with their number of near words, and the most frequent of them.

    Of equally frequent ones, the first in code-point order is taken; words
    without any have 0 and nulls.  No word may be shorter than ``least_length``,
    which must be at least 2.
    """
    groups = []
    for longer in (0, 1):
        length = F.length("word") - longer
        half = (length / 2).cast("int")
        groups += [F.concat(length, F.lit("<"), F.substring("word", F.lit(1), half)),
                   F.concat(length, F.lit(">"), F.right("word", length - half))]
    dealt = (words.select(F.explode(F.when(F.length("word") > least_length, F.array(*groups))
                                    .otherwise(F.array(*groups[:2]))).alias("group"), "word", "n")
             .repartition("group").sortWithinPartitions("group", "word"))
    found = dealt.mapInArrow(_near, "word string, n_near bigint, most bigint, best string")
    best = F.when(F.col("best").isNotNull(), F.struct((-F.col("most")).alias("less"), "best"))
    return (words.unionByName(found, allowMissingColumns=True).groupBy("word")
            .agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), F.min(best).alias("best"))
            .select("word", "n", "n_near", (-F.col("best.less")).alias("best_n"), F.col("best.best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms; every pass doubles the way that has been followed."""
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual ``form`` of every word of a corpus, and the ``root`` to which its forms lead.

    ``words`` has a row for each occurrence of a ``word``; nulls do not count.
    A word's form is its most frequent near word, if that is at least ``ratio``
    times as frequent as the word itself, else null.  A word without a form is
    its own root.  Columns: ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.
    """
    if least_length < 2 or ratio < 2:
        raise ValueError("least_length and ratio must be at least 2")
    known = stored(vocabulary(words, least_length, least_count), "vocabulary")
    is_form = F.col("best_n") >= ratio * F.col("n")
    forms = stored(near_words(known, least_length).select(
        "word", "n", "n_near", F.when(is_form, F.col("best")).alias("form"),
        F.when(is_form, F.col("best_n")).alias("form_n")), "near-words")
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))
