"""Tokenised documents in files compressed with a grammar (Re-Pair).

Documents lie in the order of their ids.  A file's rows are shards of a few
megabytes of text.  Within a shard, the most frequent pairs of neighbouring
symbols are replaced by new symbols, again and again.  The shard stores the
remaining symbols, the pair behind each new symbol, and how many token ids each
symbol stands for, so any range of ids can be decoded without the rest.
"""
from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from playmart.llm.text import mixed, text_slices

#: Characters on whose class all Unicode versions agree; a text with any other is left to the tokenizer whole.
_USUAL = r"\t-\r -~¡-ɏ‐-‧€"
_UNUSUAL = regex.compile(f"[^{_USUAL}]")
#: No word of a byte-level vocabulary reaches from other characters into white space.
_BREAK = regex.compile(r"(?<=\S)(?=\s)")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def _character_classes() -> np.ndarray:
    """The class of each usual character, by code point."""
    classes = np.full(0x2100, _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\s"), (_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        classes[[ord(c) for c in map(chr, range(0x2100)) if regex.match(pattern, c)]] = kind
    return classes


_CLASSES = _character_classes()


def word_starts(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the words of usual texts begin, given their code points end to end and where each text begins.

    A word is a run of letters, of digits or of other marks, with the one
    blank before it, or white space.  An English ending such as ``'s`` or
    ``'ll`` is a word if no blank or mark stands before it.
    """
    kind = _CLASSES[codes]
    space, edge = kind == _SPACE, np.zeros(len(codes) + 4, bool)
    edge[texts] = edge[len(codes)] = True
    start = np.r_[True, kind[1:] != kind[:-1]] | edge[:len(codes)]
    ends = np.r_[start[1:], True]  # the last character of a run
    start |= space & ends & ~edge[1:len(codes) + 1]  # the last white space before a word stands by itself
    after_blank = np.r_[False, codes[:-1] == 0x20] & ~space & ~edge[:len(codes)]
    start &= ~after_blank
    quote = np.flatnonzero(start & (codes == ord("'")))
    near = np.r_[codes, np.zeros(2, codes.dtype)]
    one, two = near[quote + 1], near[np.minimum(quote + 2, len(codes))]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~edge[quote + 1]
    long = np.isin(one.astype(np.int64) << 16 | two, [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")])
    long &= ~edge[quote + 1] & ~edge[quote + 2]
    start[quote[short | long] + 1] = False
    nexts = np.concatenate([quote[short] + 2, quote[long] + 3])
    start[nexts[nexts < len(codes)]] = True
    return np.flatnonzero(start)


def _byte_letters() -> list[str]:
    """The printable letter that a byte-level vocabulary writes for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(other)) for b in range(256)]


class DocumentEncoder(dict):
    """Token ids of texts; as a mapping, the ids of single words (as bytes), encoded once while they are held."""

    def __init__(self, tokenizer_json: str, most_words: int = 400_000, piece: int = 2 << 20):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.most_words, self.piece = self.tokenizer.model, most_words, piece
        self.letters = dict(enumerate(_byte_letters()))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.values = mixed(np.arange(1, len(_CLASSES) + 1, dtype=np.uint64))
        self.places = mixed(np.arange(1 << 20, (1 << 20) + 4096, dtype=np.uint64))

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():  # of these, only the blank has another letter
            letters = word.replace(" ", self.letters[0x20])
        else:
            letters = word.encode().decode("latin-1").translate(self.letters)
        found = self[word] = array("i", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return found

    def _usual(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts of usual characters: each different word is looked up once."""
        whole = "".join(texts)
        at = np.cumsum([0, *map(len, texts)])
        if not whole:
            return [np.zeros(0, np.int32) for _ in texts]
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        first = word_starts(codes, at[:-1])
        size = np.diff(np.r_[first, len(codes)])
        place = np.arange(len(codes), dtype=np.int32) - np.repeat(first.astype(np.int32), size)
        key = np.add.reduceat(self.values[codes] * self.places[np.minimum(place, len(self.places) - 1)], first)
        order = np.argsort(key)
        new = np.r_[True, key[order[1:]] != key[order[:-1]]]
        example, word = order[new], np.empty(len(order), np.int64)
        word[order] = np.cumsum(new) - 1
        if not (np.array_equal(size[example][word], size)
                and np.array_equal(codes[np.repeat(first[example][word].astype(np.int32), size) + place], codes)):
            example = word = np.arange(len(first))  # two different words share a key: look up each by itself
        if len(self) > self.most_words:
            self.clear()
        ids = [self[whole[a:b]] for a, b in zip(first[example].tolist(), (first + size)[example].tolist())]
        n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        out = _runs(np.frombuffer(b"".join(ids), np.int32), (np.cumsum(n) - n)[word], n[word])
        cut = np.r_[0, np.cumsum(n[word])][np.searchsorted(first, at)]
        return [out[a:b] for a, b in zip(cut[:-1], cut[1:])]

    def _pieces(self, text: str) -> list[str]:
        """A long text in pieces that end where a word ends."""
        out, a = [], 0
        while len(text) - a > self.piece and (found := _BREAK.search(text, a + self.piece)):
            out.append(text[a:found.start()])
            a = found.start()
        return [*out, text[a:]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        out, usual = [np.zeros(0, np.int32)] * len(texts), []
        for i, text in enumerate(texts):
            if _UNUSUAL.search(text) or any(s in text for s in self.special):
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
            elif len(text) > self.piece:
                out[i] = np.concatenate([self._usual([part])[0] for part in self._pieces(text)])
            else:
                usual.append(i)
        for i, ids in zip(usual, self._usual([texts[i] for i in usual])):
            out[i] = ids
        return out


def _runs(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``begin`` and have ``size`` members, end to end."""
    before = np.cumsum(size, dtype=np.int64) - size
    return values[np.arange(int(size.sum())) + np.repeat(begin - before, size)]


@cache
def _encoder(tokenizer_json: str) -> DocumentEncoder:
    """One encoder for all tasks of a worker process, so that known words stay known."""
    return DocumentEncoder(tokenizer_json)


def compress(ids: np.ndarray, first_new: int, end_id: int, rounds: int = 8, per_round: int = 512,
             least: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, the pairs behind symbols from ``first_new`` on, and the ids that each of those stands for.

    Each round replaces the most frequent pairs together.  No pair holds
    ``end_id``, so no symbol reaches from one document into the next.
    """
    # Two symbols that fit in 16 bits each make a key of 32 bits, which sorts faster than one of 64.
    half, kind = (16, np.uint32) if first_new + rounds * per_round <= 1 << 16 else (32, np.uint64)
    s, pairs, sizes = ids.astype(kind), [np.zeros((0, 2), np.int64)], np.zeros(0, np.int64)
    size_of = lambda x: np.where(x < first_new, 1, sizes[np.maximum(x - first_new, 0)] if len(sizes) else 1)
    for _ in range(rounds):
        key = s[:-1] << kind(half) | s[1:]
        inner = (s[:-1] != end_id) & (s[1:] != end_id)
        in_order = np.sort(key[inner])
        if not len(in_order):
            break
        new = np.flatnonzero(np.r_[True, in_order[1:] != in_order[:-1]])
        count = np.diff(np.r_[new, len(in_order)])
        often = np.flatnonzero(count >= least)
        often = often[np.argsort(-count[often], kind="stable")[:per_round]]
        if not len(often):
            break
        chosen = np.sort(in_order[new[often]])
        symbol = first_new + len(sizes)
        both = np.stack([chosen >> kind(half), chosen & kind((1 << half) - 1)], axis=1).astype(np.int64)
        # Number the first and the second symbols of the chosen pairs; a small table then finds each pair's slot.
        numbers = []
        for side in both.T:
            different = np.unique(side)
            numbers.append(np.zeros(symbol, np.int32))
            numbers[-1][different] = np.arange(1, len(different) + 1)
        width = per_round + 1
        table = np.full(width * width, -1, np.int32)
        table[numbers[0][both[:, 0]] * width + numbers[1][both[:, 1]]] = np.arange(len(both))
        slot = table[numbers[0][s[:-1]] * np.int32(width) + numbers[1][s[1:]]]
        at = np.flatnonzero(slot >= 0)
        slot = slot[at]
        run = np.r_[True, np.diff(at) > 1]  # of overlapping pairs, every second one counts
        kept = (np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0
        s[at[kept]] = symbol + slot[kept]
        left = np.ones(len(s), bool)
        left[at[kept] + 1] = False
        s = s[left]
        sizes = np.concatenate([sizes, size_of(both).sum(axis=1)])
        pairs.append(both)
    return s.astype(np.int64), np.concatenate(pairs), sizes


def expand(symbols: np.ndarray, pairs: np.ndarray, sizes: np.ndarray, first_new: int) -> np.ndarray:
    """The token ids that a run of symbols stands for."""
    inner = np.arange(first_new, first_new + len(sizes))
    while len(deep := np.flatnonzero(inner >= first_new)):  # first what each new symbol stands for, one after another
        out = np.repeat(inner, np.where(inner >= first_new, 2, 1))
        left = deep + np.arange(len(deep))
        out[left], out[left + 1] = pairs[inner[deep] - first_new].T
        inner = out
    begin = np.r_[np.arange(first_new), first_new + np.cumsum(sizes, dtype=np.int64) - sizes]
    size = np.r_[np.ones(first_new, np.int64), sizes]
    return _runs(np.r_[np.arange(first_new), inner], begin[symbols], size[symbols])


def ids_between(shard: dict, start: int, stop: int) -> np.ndarray:
    """Token ids ``start`` to ``stop`` of one shard, decoding only the symbols that hold them."""
    symbols, pairs, sizes = (np.frombuffer(shard[c], shard["kind"]) for c in ("symbols", "pairs", "sizes"))
    first, pairs = shard["first_new"], pairs.reshape(-1, 2)
    size = np.ones(len(symbols), np.int64)
    size[symbols >= first] = sizes[symbols[symbols >= first] - first]
    ends = np.cumsum(size)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], pairs, sizes, first)[start - skipped:stop - skipped]


_FILE = ("part int, shard int, doc_ids array<{id}>, n_tokens array<bigint>, first_new int, kind string, "
         "symbols binary, pairs binary, sizes binary")


def _write(tokenizer_json: str, end_id: int, shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        first_new = encoder.tokenizer.get_vocab_size()
        for batch in batches:
            for i, j, _, _ in text_slices(batch.column("text"), shard_bytes):
                texts = [t or "" for t in batch.column("text").slice(i, j - i).to_pylist()]
                own = [np.append(ids, np.int32(end_id)) for ids in encoder.encode(texts)]
                symbols, pairs, sizes = compress(np.concatenate(own), first_new, end_id)
                kind = "uint16" if max(first_new + len(sizes), sizes.max(initial=0)) < 1 << 16 else "uint32"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([shard], pa.int32()),
                     pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), batch.column("id").slice(i, j - i)),
                     pa.array([[len(x) for x in own]], pa.list_(pa.int64())), pa.array([first_new], pa.int32()),
                     pa.array([kind]), *(pa.array([x.astype(kind).tobytes()]) for x in (symbols, pairs, sizes))],
                    names=[c.split()[0] for c in _FILE.split(", ")])
                shard += 1
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", shard_bytes: int = 2 << 20) -> None:
    """Write the token ids of all documents in ascending order of their ids, each followed by ``end_id``.

    A null text is an empty one.  Null ids come first; rows that repeat an id
    follow each other in any order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (texts.repartitionByRange(parts, "id").sortWithinPartitions("id")
     .mapInArrow(_write(tokenizer_json, end_id, shard_bytes), _FILE.format(id=kind)).write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            s = {c: batch.column(c)[k].as_py() for c in ("n_tokens", "first_new", "kind", "symbols", "pairs", "sizes")}
            n = np.array(s["n_tokens"], np.int64)
            ends = np.cumsum(n)
            ids = ids_between(s, 0, int(ends[-1])).astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - n, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), batch.column(c)[k].as_py(), np.int32)) for c in ("part", "shard")]
                + [batch.column("doc_ids")[k].values, pa.array(ends - n), pa.array(n), pa.array(crc, pa.int64())],
                names=["part", "shard", "id", "start", "n_tokens", "ids_crc32"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files: ``id``, ``start`` (ids before it), ``n_tokens`` and the CRC-32 of its ids."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    count = files.select("part", "shard", F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)").alias("n"))
    parts = count.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("parts_before"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("shard")) - F.col("n")
    before = count.withColumn("shards_before", within).join(earlier, "part").select(
        "part", "shard", (F.col("parts_before") + F.col("shards_before")).alias("before"))
    docs = files.mapInArrow(_read, f"part int, shard int, id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
    return docs.join(before, ["part", "shard"]).select(
        "id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
