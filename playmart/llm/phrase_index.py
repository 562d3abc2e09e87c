"""A positional inverted index of a corpus, and the benchmark phrases found in it.

The corpus is cut into blocks of a few megabytes.  Each row of the index is one
block: its distinct words, and for each word the ascending places where it
stands.  The index is written once and serves any number of searches.

A search breaks each benchmark item into windows of ten words.  Within a block
it takes a window's rarest word, shifts that word's places to where the window
would begin, and keeps those that the next rarest word confirms, and so on.
Most windows end at once, because one of their words is missing.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import as_rows, stored, text_digest
from playmart.llm.text import NOT_ALPHANUMERIC, WordHasher, text_slices

GAP = 64  # places left free between texts, so that no match runs from one into the next

_INDEX = ("rows array<bigint>, ids array<{id}>, nodes array<binary>, n_words array<bigint>, begins array<bigint>, "
          "words binary, ends binary, places binary")


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, row = WordHasher(NOT_ALPHANUMERIC, fold_case=True), TaskContext.get().partitionId() << 32
    for batch in batches:
        for i, j, data, at in text_slices(batch.column("text"), 2 << 20):
            hashes, first = hasher(data, at)
            n = np.diff(first)
            begins = first[:-1] + GAP * np.arange(len(n))
            places = np.arange(len(hashes)) + np.repeat(GAP * np.arange(len(n)), n)
            order = np.argsort(hashes, kind="stable")
            words, counts = np.unique(hashes, return_counts=True)
            one = lambda x: pa.array([x])
            yield pa.RecordBatch.from_arrays(
                [one(np.arange(row, row + j - i)),
                 *(pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), batch.column(c).slice(i, j - i))
                   for c in ("id", "node")),
                 one(n), one(begins), one(words.tobytes()), one(np.cumsum(counts).astype(np.int64).tobytes()),
                 one(places[order].astype(np.int64 if places.size and places[-1] >> 31 else np.int32).tobytes())],
                names=["rows", "ids", "nodes", "n_words", "begins", "words", "ends", "places"])
            row += j - i


def phrase_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all words of ``docs``; a null text has no words.

    Words are longest runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lower-cased.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_digest(text_col).alias("node"))
    kind = texts.schema["id"].dataType.simpleString()
    return stored(texts.mapInArrow(_index_blocks, _INDEX.format(id=kind)), "phrase-index")


def item_windows(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows of each item: word hashes (0 beyond a short item's end), their number, the item's row."""
    hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True, piece=1 << 16)
    words, lengths, items = [np.zeros((0, size), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        h, _ = hasher(data, np.array([0, len(data)]))
        if not len(h):
            continue
        own = (np.lib.stride_tricks.sliding_window_view(h, size) if len(h) >= size
               else np.pad(h, (0, size - len(h)))[None])
        own = np.unique(own, axis=0)
        words.append(own)
        lengths.append(np.full(len(own), min(len(h), size)))
        items.append(np.full(len(own), i))
    return np.concatenate(words), np.concatenate(lengths), np.concatenate(items)


def find_windows(words: np.ndarray, ends: np.ndarray, places: np.ndarray, windows: np.ndarray, lengths: np.ndarray,
                 slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows found in one block: window, place where it begins, whether it is exact.

    A word may stand up to ``slack`` words off its place; an exact match has none off.
    """
    none = np.zeros(0, np.int64)
    if not len(words) or not len(windows):
        return none, none, none.astype(bool)
    begins = np.r_[0, ends[:-1]]
    at = np.minimum(np.searchsorted(words, windows), len(words) - 1)
    used = np.arange(windows.shape[1]) < lengths[:, None]
    count = np.where(words[at] == windows, ends[at] - begins[at], 0)
    alive = np.flatnonzero(np.where(used, count, 1).all(axis=1))
    by_rarity = np.argsort(np.where(used, count, np.iinfo(np.int64).max)[alive], axis=1, kind="stable")
    rarest = by_rarity[:, 0]
    n = count[alive, rarest]
    which = np.repeat(np.arange(len(alive)), n)
    listed = np.repeat(begins[at[alive, rarest]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    start = places[listed].astype(np.int64) - rarest[which]
    width = int(places.max()) + GAP
    postings = np.repeat(np.arange(len(words)), ends - begins) * width + places
    exact = np.ones(len(which), bool)
    for level in range(1, windows.shape[1]):
        offset = by_rarity[which, level]
        checked = level < lengths[alive[which]]
        wanted = at[alive[which], offset] * width + start + offset
        near = postings[np.minimum(np.searchsorted(postings, wanted - slack), len(postings) - 1)]
        keep = ~checked | ((near >= wanted - slack) & (near <= wanted + slack))
        here = postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted
        exact = (exact & (~checked | here))[keep]
        which, start = which[keep], start[keep]
    return alive[which], start, exact


def _search(texts: list[str | None], ids: list[str], size: int, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, lengths, items = item_windows(texts, size)
        for batch in batches:
            for b in batch.to_pylist():
                words, ends = np.frombuffer(b["words"], np.uint64), np.frombuffer(b["ends"], np.int64)
                total = int(ends[-1]) if len(ends) else 0
                places = np.frombuffer(b["places"], np.int64 if len(b["places"]) == 8 * total else np.int32)
                window, start, exact = find_windows(words, ends, places, windows, lengths, slack)
                begins = np.array(b["begins"])
                doc = np.searchsorted(begins, start + slack, "right") - 1
                found = pa.table({"row": np.array(b["rows"], np.int64)[doc], "item": items[window],
                                  "from": start - begins[doc], "to": start - begins[doc] + lengths[window],
                                  "exact": exact})
                found = found.set_column(1, "item", pa.array(ids, pa.string()).take(found["item"].combine_chunks()))
                yield from found.to_batches()
    return run


#: Words in the union of spans (from, to), taken in order.
_COVERED = """aggregate(array_sort(spans), named_struct('end', 0L, 'n', 0L),
    (a, s) -> named_struct('end', greatest(a.end, s.`to`),
                           'n', a.n + greatest(0L, s.`to` - greatest(a.end, s.`from`))), a -> a.n)"""


def benchmark_matches(index: DataFrame, benchmark: DataFrame, item_id_col: str = "item_id", text_col: str = "text",
                      size: int = 10, slack: int = 2, items_at_once: int = 20_000) -> DataFrame:
    """What each indexed document shares with ``benchmark``.

    ``id``, ``node`` (the text's digest), ``n_words``, ``n_hit`` (words inside an
    exact match of ``size`` words, or of a whole shorter item), ``items`` (ids
    as text, sorted) and ``near_items`` (those matched with words up to
    ``slack`` places off, exact ones included).  Every document gets a row.
    Items without a word match nothing; a null item id counts as ''.

    A pass over the index carries up to ``items_at_once`` items; a larger
    benchmark takes several passes.
    """
    items = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("id"),
                             F.col(text_col).alias("text"))
    parts = items.count() // items_at_once + 1
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        hits = (index.select("rows", "begins", "words", "ends", "places")
                .mapInArrow(_search([r["text"] for r in own], [r["id"] for r in own], size, slack),
                            "row bigint, item string, from bigint, to bigint, exact boolean"))
        found = hits if found is None else found.union(hits)
    exact = F.col("exact")
    per_doc = found.groupBy("row").agg(
        F.collect_set(F.when(exact, F.struct("from", "to"))).alias("spans"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item")))).alias("items"),
        F.array_sort(F.collect_set("item")).alias("near_items"))
    docs = index.select(F.explode(F.arrays_zip("rows", "ids", "nodes", "n_words")).alias("d")).select(
        F.col("d.rows").alias("row"), F.col("d.ids").alias("id"), F.col("d.nodes").alias("node"), "d.n_words")
    none = F.array().cast("array<string>")
    return docs.join(per_doc.withColumn("n_hit", F.expr(_COVERED)), "row", "left").select(
        "id", "node", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents that hold an exact match."""
    found = benchmark_matches(phrase_index(docs, id_col, text_col), benchmark, **options)
    bad = found.where("n_hit > 0").select("node").distinct()
    return as_rows(docs, node=text_digest(text_col)).join(bad, "node", "left_anti").select("row.*")
