"""Near-duplicate documents by order MinHash.

A document is its sequence of three-word shingles, each labelled with its
occurrence number.  A sketch takes the shingles with the smallest values under
one random order and keeps them in text order, so two documents agree in a
sketch when they share those shingles *and* hold them in the same order.
Documents that agree in any of several sketches are candidates.  A candidate
pair is a link when a banded alignment of its words gives an edit similarity of
0.8 or more, and linked documents form one class.

Within a group, every document is first compared with the group's smallest and
largest member, which joins most of a large class.  All pairs that are not yet
in one class follow; of these, only pairs that have enough words in common,
whatever their order, are aligned.  Counts of hashed words bound that from
above, so no link is lost.  They come in two passes: first so few pairs that
each could join two classes, then all that are still apart.

Equal texts are one node throughout, so thousands of copies cost one sketch.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.components import components
from playmart.llm.tables import as_rows, stored, text_digest, with_group_min
from playmart.llm.text import WordHasher, mixed, shingles, text_bytes, text_slices

_PLACE = np.uint64((1 << 28) - 1)  # low bits that hold a shingle's place; the high bits hold its value
_LAST = np.uint64((1 << 64) - 1)
_BINS = 128  # counts of hashed words in a text's profile
_PART = 8192  # documents of a group that are compared in one piece


def _occurrence_numbers(s: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How many equal shingles come before each one in its own text."""
    s = mixed(s ^ mixed(owner.astype(np.uint64) + np.uint64(1)))
    number = np.zeros(len(s), np.uint64)
    in_order = np.sort(s)
    again = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if len(again):
        at = np.flatnonzero(np.isin(s, again))
        at = at[np.argsort(s[at], kind="stable")]
        new = np.r_[True, s[at][1:] != s[at][:-1]]
        number[at] = np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return number


def order_sketches(words: np.ndarray, first: np.ndarray, k: int, sketches: int, picks: int) -> np.ndarray:
    """A row of ``sketches`` values for each text that has a word.

    ``first`` has the number of words before each text.  A text of fewer than
    ``k`` words is one shingle.
    """
    n = np.diff(first)
    begin, n = first[:-1][n > 0], n[n > 0]
    if not len(n):
        return np.zeros((0, sketches), np.int64)
    count = np.maximum(n - k + 1, 1)
    b = np.cumsum(count) - count
    owner = np.repeat(np.arange(len(n)), count)
    s = shingles(np.concatenate([words, np.zeros(k, np.uint64)]), k)[np.arange(len(owner)) - (b - begin)[owner]]
    for i in np.flatnonzero(n < k):
        s[b[i]] = shingles(words[begin[i]:begin[i] + n[i]], int(n[i]))[0]
    number = _occurrence_numbers(s, owner)
    s = np.where(number > 0, mixed(s + number), s)

    places = np.arange(len(s), dtype=np.uint64)
    out = np.zeros((len(n), sketches), np.uint64)
    for j in range(sketches):
        factor = mixed(np.array([j + 1], np.uint64)) | np.uint64(1)
        v = ((s * factor) & ~_PLACE) | places
        taken = []
        for _ in range(picks):
            low = np.minimum.reduceat(v, b)
            # a text with fewer shingles than picks takes its last one again
            taken.append(np.where(low == _LAST, taken[-1], (low & _PLACE).astype(np.int64)) if taken
                         else (low & _PLACE).astype(np.int64))
            v[taken[-1]] = _LAST
        key = np.full(len(n), j, np.uint64)
        for row in np.sort(taken, axis=0):
            key = mixed(key * np.uint64(31) + s[row])
        out[:, j] = key
    return out.view(np.int64)


def word_profiles(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, how many of its words fall into each of 128 bins, counted up to 255."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bins = owner * _BINS + (words % np.uint64(_BINS)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=(len(first) - 1) * _BINS), 255).astype(np.uint8).reshape(-1, _BINS)


def possible_links(profiles: np.ndarray, n: np.ndarray, group: np.ndarray, part: np.ndarray,
                   least: float, spanning: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts of unlike ``group`` whose words, in any order, allow a similarity of ``least``.

    ``n`` has the texts' numbers of words.  If there are two values of
    ``part``, only texts of unlike parts are paired.  With ``spanning``, each
    pair found counts as joining its groups, so there are fewer pairs than texts.
    """
    order = np.argsort(n, kind="stable")
    n, group, part = n[order].astype(np.int64), group[order], part[order]
    counts = np.ascontiguousarray(profiles[order].T)
    uncounted = n - counts.sum(axis=0, dtype=np.int64)
    last = np.searchsorted(n, n * (2 - least) / least + 1e-6, "right")
    across = len(part) > 0 and part.min() < part.max()
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(len(n)):
        others = group[i + 1:last[i]] != group[i]
        if across:
            others &= part[i + 1:last[i]] != part[i]
        j = np.flatnonzero(others) + i + 1
        if len(j):
            common = np.minimum(counts[:, j], counts[:, i:i + 1]).sum(axis=0, dtype=np.int64)
            common += np.minimum(uncounted[j], uncounted[i])
            enough = 2 * common >= least * (n[j] + n[i]) - 1e-6
            j, common = j[enough], common[enough]
            if spanning:
                chosen = []
                for k in np.argsort(-common / np.maximum(n[j] + n[i], 1), kind="stable"):
                    if group[j[k]] != group[i]:
                        chosen.append(j[k])
                        group[group == group[j[k]]] = group[i]
                j = np.array(chosen, np.int64)
            left.append(np.full(len(j), i))
            right.append(j)
    return order[np.concatenate(left)], order[np.concatenate(right)]


def edit_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """2 L / (words of both), L being the words that a banded alignment matches in order; 0 if below ``least``.

    A similarity of ``least`` bounds how far the alignment can stray from the
    diagonal, so only words within that band may match.  The alignment keeps
    one bit per word of ``a`` and takes a few integer operations per word of ``b``.
    """
    n, m = len(a), len(b)
    if n + m == 0:
        return 1.0
    band = int((1 - least) * (n + m) + 1e-9)
    if abs(n - m) > band:
        return 0.0
    where: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    within, row = (1 << 2 * band + 1) - 1, (1 << n) - 1
    for j, w in enumerate(b.tolist()):
        hits = where.get(w, 0) & (within << j - band if j >= band else within >> band - j)
        if hits:
            hits &= row
            row = row + hits | row - hits
    matched = n - (row & (1 << n) - 1).bit_count()
    similarity = 2 * matched / (n + m)
    return similarity if similarity >= least - 1e-9 else 0.0


def _sketch(k: int, sketches: int, picks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i, j, data, at in text_slices(batch.column("text")):
                words, first = hasher(data, at)
                found = order_sketches(words, first, k, sketches, picks)
                ends = np.cumsum(np.r_[0, np.diff(first) > 0]) * sketches
                at_bin = np.arange(j - i + 1, dtype=np.int32) * _BINS
                profiles = pa.Array.from_buffers(pa.binary(), j - i, [
                    None, pa.py_buffer(at_bin), pa.py_buffer(word_profiles(words, first))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, j - i), batch.column("node").slice(i, j - i),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel())),
                     pa.array(np.diff(first), pa.int64()), profiles],
                    names=["id", "node", "sketches", "words", "profile"])
    return run


def _pair(least: float, spanning: bool):
    def run(members: pa.Table) -> pa.Table:
        node, root = members["node"].combine_chunks(), members["root"].combine_chunks().dictionary_encode()
        if len(root.dictionary) < 2:
            return pa.table({"a": node[:0], "b": node[:0]})
        i, j = possible_links(text_bytes(members["profile"])[0].reshape(-1, _BINS), members["words"].to_numpy(),
                              root.indices.to_numpy(), members["part"].to_numpy(), least, spanning)
        return pa.table({"a": node.take(pa.array(i)), "b": node.take(pa.array(j))})
    return run


def _crowded(groups: DataFrame, sketched: DataFrame) -> DataFrame:
    """The texts of groups of four or more, with their profiles.

    A large group is dealt into parts, and each two parts are compared on their own.
    """
    profiles = sketched.select("node", "words", "profile").dropDuplicates(["node"])
    parts = F.ceil(F.col("group_rows") / _PART).cast("int")
    return (groups.where("group_rows > 3").select("sketch", "node", "group_rows").distinct().join(profiles, "node")
            .withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn("parts", parts))


def _unlinked_pairs(crowded: DataFrame, roots: DataFrame, least: float, spanning: bool) -> DataFrame:
    """Pairs ``(a, b)`` that share a group and may be links, but are not in one class."""
    members = (crowded.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    found = (members.groupBy("sketch", F.least("part", "other"), F.greatest("part", "other"))
             .applyInArrow(_pair(least, spanning), "a binary, b binary"))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verify(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            alike = []
            both = [hasher(*text_bytes(batch.column(c))) for c in ("text_a", "text_b")]
            (wa, fa), (wb, fb) = both
            for i in range(batch.num_rows):
                alike.append(edit_similarity(wa[fa[i]:fa[i + 1]], wb[fb[i]:fb[i + 1]], least))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.float64())],
                                             names=["a", "b", "similarity"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    similarity: float = 0.8, sketches: int = 40, picks: int = 2) -> DataFrame:
    """Each document's class: ``id``, ``node`` (its text's digest), ``class_id``, ``class_size`` and ``keeper``.

    ``class_id`` is the smallest id of the class and ``keeper`` marks the one
    text and id that stands for it.  Equal texts, empty ones included, are of
    one class.  A document with a null text is a class of its own; so is one
    unlike all others.  Rows that repeat an id each get a row.

    Two texts whose similarity is 0.8 because a fifth of their words differ
    share about a third of their three-word shingles.  Forty sketches of two
    picks make candidates of 99% of such pairs, and of more the closer they are.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_digest(text_col).alias("node"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketched = stored(texts.mapInArrow(_sketch(shingle, sketches, picks),
                                       f"id {id_type}, node binary, sketches array<bigint>, words bigint, "
                                       "profile binary"), "sketches")

    groups = stored(with_group_min(sketched.select("node", F.explode("sketches").alias("sketch")), "sketch", "node")
                    .where("group_min < group_max"), "groups")
    pairs = stored(groups
                   .select("node", F.explode(F.array("group_min", "group_max")).alias("other"))
                   .where("node <> other")
                   .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(),
                   "candidates")
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    held = stored(texts.select("node", "text").join(named, "node").dropDuplicates(["node"]), "candidate-texts")
    side = {c: held.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"}

    def links(candidates: DataFrame) -> DataFrame:
        return (candidates.join(side["a"], "a").join(side["b"], "b")
                .mapInArrow(_verify(similarity), "a binary, b binary, similarity double")
                .where("similarity > 0").select("a", "b"))

    roots = components(links(pairs))
    crowded = stored(_crowded(groups, sketched), "crowded")
    for spanning in (True, False):
        more = links(_unlinked_pairs(crowded, roots, similarity, spanning))
        roots = components(roots.toDF("a", "b").union(more))
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "node")
    members = (sketched.where("node is not null").select("id", "node").join(roots, "node", "left")
               .select("id", "node", F.coalesce("root", "node").alias("root"), order.alias("order")))
    classes = with_group_min(members, "root", "order", least=1).select(
        "id", "node", F.col("group_min.id").alias("class_id"), F.col("group_rows").alias("class_size"),
        (F.col("order") == F.col("group_min")).alias("keeper"))
    alone = sketched.where("node is null").select(
        "id", "node", F.col("id").alias("class_id"), F.lit(1).cast("bigint").alias("class_size"),
        F.lit(True).alias("keeper"))
    return classes.unionByName(alone)


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of near duplicates; documents without a text stay."""
    keepers = (near_duplicates(docs, id_col, text_col, **options).where("keeper and node is not null")
               .select("node", F.col("id").alias("keeper_id")).distinct())
    rows = as_rows(docs, node=text_digest(text_col), id=F.col(id_col))
    kept = rows.join(keepers, "node").where(F.col("id").eqNullSafe(F.col("keeper_id"))).dropDuplicates(["node"])
    return kept.select("row").union(rows.where("node is null").select("row")).select("row.*")
