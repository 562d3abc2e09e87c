"""Removing every long byte string that occurs more than once in a corpus.

All suffixes of all texts are ordered by their first ``length`` bytes only, one
digit after the other as a most-significant-digit radix sort does, and a suffix
leaves the sort as soon as its group has no other member.  The groups left at
the end are exactly the repeated strings.

* The first digit of a suffix is a hash of one shorter string inside its
  window, the one whose hash is smallest.  Equal windows choose equally, and a
  hundred neighbouring suffixes share one choice, so this pass moves one row
  for each such run and not one for each suffix.
* The second digit is a 64-bit hash of the whole window, for the suffixes that
  the first digit left in company.

Passages can be counted in words as well, whatever blanks stand between the
words.  Both kinds go through the same passes, and a text loses what either
finds.  Bytes are then searched only where a window holds too few words for the
words to find it, as in texts of long words or without blanks.

Equal texts are one text throughout.  A text with a copy is repeated as a
whole if it is long enough.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import as_rows, stored, text_digest, with_group_min
from playmart.llm.text import SPACES, WordHasher, mixed, text_bytes, text_slices

_STEP = 0xD6E8FEB86659FD93
_PLACE = np.uint64((1 << 24) - 1)  # low bits that hold a string's place; the high bits hold its hash
_PIECE = 1 << 20
_BLANK = np.isin(np.arange(256), list(SPACES))


class RollingHash:
    """Hashes of all strings of one length in up to ``most`` bytes or words, a word being given by its hash."""

    def __init__(self, most: int):
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = np.full(most, _STEP, np.uint64)
        self.inverses = np.full(most, pow(_STEP, -1, 1 << 64), np.uint64)
        self.powers[0] = self.inverses[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        np.multiply.accumulate(self.inverses, out=self.inverses)

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        n = len(data) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.values[data] if data.dtype == np.uint8 else data) * self.powers[:len(data)], out=total[1:])
        return mixed((total[length:] - total[:n]) * self.inverses[:n])


def _sliding_min(x: np.ndarray, w: int) -> np.ndarray:
    """The smallest of each ``w`` neighbouring values."""
    n = len(x) - w + 1
    blocks = np.full(-(-len(x) // w) * w, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, w)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[w - 1:w - 1 + n])


def _pieces(column: pa.Array, length: int,
            hasher: WordHasher | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Bytes of whole texts, or of part of one long text, such that each window lies in exactly one piece.

    Gives the first text's row, the bytes, where each text begins and the
    place of the first byte in its text.  With a ``hasher``, words take the
    place of bytes.
    """
    for i, _, data, at in text_slices(column, _PIECE):
        if hasher:
            data, at = hasher(data, at)
        if len(data) <= _PIECE:
            yield i, data, at, 0
        else:
            for base in range(0, len(data) - length + 1, _PIECE):
                part = data[base:base + _PIECE + length - 1]
                yield i, part, np.array([0, len(part)]), base


def _few_words(data: np.ndarray, length: int, words: int) -> np.ndarray:
    """For each window, whether it may hold fewer than ``words`` whole words."""
    begun = np.zeros(len(data), np.int64)
    blank = _BLANK[data]
    np.cumsum(blank[:-1] & ~blank[1:], out=begun[1:])
    return begun[length - 1:] - begun[:len(data) - length + 1] <= words  # the last word may be cut


def _first_digits(length: int, words: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(_PIECE + max(length, words or 0))
        kinds = [(length, None), (words, WordHasher())] if words else [(length, None)]
        for batch in batches:
            for size, hasher in kinds:
                gram = max(size // 3, 1)
                for i, data, at, base in _pieces(batch.column("text"), size, hasher):
                    if len(data) < size:
                        continue
                    inside = np.zeros(len(data) - size + 2, np.int64)  # windows that end in the text they begin in
                    sizes = np.diff(at)
                    np.add.at(inside, at[:-1][sizes >= size], 1)
                    np.add.at(inside, (at[1:] - size + 1)[sizes >= size], -1)
                    inside = np.cumsum(inside[:-1]) > 0
                    if words and not hasher:
                        inside &= _few_words(data, size, words)
                    if not inside.any():
                        continue
                    h = rolling(data, gram)
                    place = np.arange(len(h), dtype=np.uint64)
                    chosen = (_sliding_min((h & ~_PLACE) | place, size - gram + 1) & _PLACE).astype(np.int64)
                    new = inside.copy()
                    new[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1])
                    begins = at[:-1][sizes >= size]
                    new[begins] = inside[begins]
                    start = np.flatnonzero(new)
                    ends = np.cumsum(inside)
                    stop = np.searchsorted(ends, np.r_[ends[start][1:] - 1, ends[-1]])  # a run's last window
                    text = np.searchsorted(at, start, "right") - 1
                    found = {"node": batch.column("node").take(pa.array(text + i)),
                             "digit": pa.array(h[chosen[start]].view(np.int64)),
                             "start": pa.array(start - at[text] + base), "stop": pa.array(stop - at[text] + base)}
                    if words:
                        found["by_word"] = pa.array(np.full(len(start), hasher is not None))
                    yield pa.RecordBatch.from_pydict(found)
    return run


def _windows(rolling: RollingHash, data: np.ndarray, runs: list[dict], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows of one text that begin within ``runs``."""
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    edge = np.zeros(len(data) + 2, np.int32)
    np.add.at(edge, [r["start"] for r in runs], 1)
    np.add.at(edge, [r["stop"] + 1 for r in runs], -1)
    places = np.flatnonzero(np.cumsum(edge) > 0)
    hashes = []
    for base in range(0, len(data), _PIECE):
        own = places[np.searchsorted(places, base):np.searchsorted(places, base + _PIECE)] - base
        if len(own):
            hashes.append(rolling(data[base:base + _PIECE + length - 1], length)[own])
    return places, np.concatenate(hashes)


_Windows = tuple[np.ndarray, np.ndarray]


def _of_texts(texts: pa.Table, length: int, words: int | None) -> Iterator[tuple[np.ndarray, _Windows, _Windows]]:
    """The bytes of each text, and the places and hashes of its windows of bytes and of words."""
    rolling, hasher = RollingHash(_PIECE + max(length, words or 0)), WordHasher(piece=1 << 16) if words else None
    data, at = text_bytes(texts.column("text"))
    for i, runs in enumerate(texts.column("runs").to_pylist()):
        own = data[at[i]:at[i + 1]]
        in_words = [r for r in runs if r["by_word"]] if words else []
        in_bytes = [r for r in runs if not r["by_word"]] if words else runs
        yield (own, _windows(rolling, own, in_bytes, length),
               _windows(rolling, hasher(own, np.array([0, len(own)]))[0] if in_words else own, in_words, words or 0))


def _second_digits(length: int, words: int | None):
    def run(texts: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([h for _, *both in _of_texts(texts, length, words) for _, h in both]))
        return pa.table({"digit": keys.view(np.int64),
                         "block": pa.array(np.full(len(keys), texts.column("block")[0].as_py()), pa.int64())})
    return run


def _by_block(digits: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
    """A row for each block, with its digits end to end."""
    order = np.argsort(blocks, kind="stable")
    own, begins = np.unique(blocks[order], return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(own), pa.array([x.tobytes() for x in np.split(digits[order], begins[1:])][:len(own)], pa.binary())],
        names=["block", "digits"])


def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of their digit, those whose digit the row before or after has too."""
    digit, block, paired = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    found, n = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        digit = np.concatenate([digit[-1:], batch.column("digit").to_numpy()])
        block = np.concatenate([block[-1:], batch.column("block").to_numpy()])
        same = digit[1:] == digit[:-1]
        keep = np.r_[paired, same] | np.r_[same, False]
        paired, keep[-1] = bool(same[-1]) if len(same) else False, False  # the next batch may pair the last row
        found.append((digit[keep], block[keep]))
        n += len(found[-1][0])
        if n > 1 << 20:
            yield _by_block(*map(np.concatenate, zip(*found)))
            found, n = [], 0
    if paired:
        found.append((digit[-1:], block[-1:]))
    if found:
        yield _by_block(*map(np.concatenate, zip(*found)))


def spans_of(places: np.ndarray, length: int) -> np.ndarray:
    """Longest runs of bytes covered by the windows at the given ascending places, as rows (from, to)."""
    if not len(places):
        return np.zeros((0, 2), np.int64)
    gap = np.flatnonzero(np.diff(places) > length)
    return np.stack([places[np.r_[0, gap + 1]], places[np.r_[gap, len(places) - 1]] + length], axis=1)


def word_spans(data: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The bytes from the first to the last word of each span of words."""
    word = np.r_[False, ~_BLANK[data], False]
    begins, ends = np.flatnonzero(word[1:-1] & ~word[:-2]), np.flatnonzero(word[1:-1] & ~word[2:]) + 1
    return np.stack([begins[spans[:, 0]], ends[spans[:, 1] - 1]], axis=1)


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Longest runs of bytes covered by any of the spans, ascending."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    gap = np.flatnonzero(spans[1:, 0] > reach[:-1])
    return np.stack([spans[np.r_[0, gap + 1], 0], reach[np.r_[gap, len(spans) - 1]]], axis=1)


def cut_bytes(data: np.ndarray, spans: np.ndarray) -> tuple[bytes, str]:
    """What is left without the spans: the bytes, and the text of all characters that are left whole."""
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, spans[:, 0], 1)
    np.add.at(edge, spans[:, 1], -1)
    keep = np.cumsum(edge[:-1]) == 0
    rest = data[keep].tobytes()
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    if len(begins):
        whole = np.logical_and.reduceat(keep, begins)
        keep = np.repeat(whole, np.diff(np.r_[begins, len(data)]))
    return rest, data[keep].tobytes().decode("utf-8", "ignore")


_CUT = "node binary, spans array<struct<from:bigint,to:bigint>>, kept_sha256 string, text string"


def _cut(length: int, words: int | None):
    def run(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        out: dict[str, list] = {"node": [], "spans": [], "kept_sha256": [], "text": []}
        if texts.num_rows:
            found = list(_of_texts(texts, length, words))
            keys, n = np.unique(np.concatenate([h for _, *both in found for _, h in both]), return_counts=True)
            elsewhere = np.frombuffer(b"".join(repeated.column("digits").to_pylist()), np.uint64)
            keys = np.union1d(keys[n > 1], elsewhere)
            keys = np.r_[keys, np.uint64(0)]  # so that every search ends on an entry
            for node, (data, *both) in zip(texts.column("node").to_pylist(), found):
                spans, in_words = (spans_of(places[keys[np.searchsorted(keys[:-1], h)] == h], size)
                                   for (places, h), size in zip(both, (length, words)))
                if len(in_words):
                    spans = joined_spans(np.concatenate([spans, word_spans(data, in_words)]))
                if len(spans):
                    rest, text = cut_bytes(data, spans)
                    out["node"].append(node)
                    out["spans"].append([{"from": int(a), "to": int(b)} for a, b in spans])
                    out["kept_sha256"].append(hashlib.sha256(rest).hexdigest())
                    out["text"].append(text)
        return pa.table(out, schema=pa.schema([
            ("node", pa.binary()), ("spans", pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
            ("kept_sha256", pa.string()), ("text", pa.string())]))
    return run


def repeated_passages(docs: DataFrame, text_col: str = "text", length: int = 400, words: int | None = None,
                      block_bytes: int = 2 << 20) -> DataFrame:
    """Texts that hold a string of ``length`` bytes which also begins anywhere else in ``docs``.

    With ``words``, runs of that many words that also begin elsewhere count
    too, and a string that holds more words than that is cut at whole words.

    For each such distinct text: ``node`` (its digest), ``spans`` (the longest
    runs of repeated bytes, ascending), ``kept_sha256`` of the other bytes and
    ``text`` without the spans and without characters cut by them.  Null,
    empty and short texts repeat nothing.  Strings do not run from one text
    into the next.
    """
    long_enough = F.octet_length("text") >= length
    run = ["start", "stop"]
    schema = "node binary, digit bigint, start bigint, stop bigint"
    if words:
        long_enough |= F.regexp_count("text", F.lit(r"\S+")) >= words
        run, schema = [*run, "by_word"], schema + ", by_word boolean"
    texts = docs.select(F.col(text_col).alias("text"), text_digest(text_col).alias("node")).where(long_enough)
    first = stored(texts.mapInArrow(_first_digits(length, words), schema), "first-digits")
    company = with_group_min(first.withColumn("place", F.xxhash64("node", "start")), "digit", "place").where(
        "group_min < group_max")
    runs = company.groupBy("node").agg(F.collect_set(F.struct(*run)).alias("runs"))
    left = stored(texts.join(runs, "node").dropDuplicates(["node"]), "second-digit-texts")

    size = left.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocked = left.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(size // block_bytes + 1)))
    second = blocked.groupBy("block").applyInArrow(_second_digits(length, words), "digit bigint, block bigint")
    repeated = second.repartition("digit").sortWithinPartitions("digit").mapInArrow(
        _in_company, "block bigint, digits binary")
    cut = blocked.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(_cut(length, words), _CUT)

    copied = (texts.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).alias("size"))
              .where("n > 1"))
    whole = copied.select("node", F.array(F.struct(F.lit(0).cast("bigint").alias("from"),
                                                   F.col("size").cast("bigint").alias("to"))).alias("spans"),
                          F.sha2(F.lit(b""), 256).alias("kept_sha256"), F.lit("").alias("text"))
    return stored(cut.join(copied, "node", "left_anti").unionByName(whole), "repeated-passages")


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = 400,
                    words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from its texts; documents of which nothing is left go."""
    cut = repeated_passages(docs, text_col, length, words).select("node", F.col("text").alias("rest"))
    rows = as_rows(docs, node=text_digest(text_col), text=F.col(text_col)).join(cut, "node", "left")
    rest = F.col("row").withField(f"`{text_col}`", F.coalesce("rest", "text"))
    return rows.where(F.col("rest").isNull() | F.col("rest").rlike(r"\S")).select(rest.alias("row")).select("row.*")
