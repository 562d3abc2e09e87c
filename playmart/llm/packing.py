"""Packing documents into training sequences of one fixed length.

Best fit, longest first: a piece goes into the sequence with the least room
left that still holds it.  Each open sequence carries a bitmap of the sources
and of the groups of equal texts already in it; the search goes on from the
tightest sequence to roomier ones until one shares no bit with the piece.
"""
from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import stored


def best_fit(lengths: list[int], labels: list[tuple], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence of each piece and where it begins there; pieces that share a label stay apart.

    Every length lies between 1 and ``capacity``.
    """
    bit: dict = {}
    marks = [sum({1 << bit.setdefault(x, len(bit)) for x in own}) for own in labels]
    room: list[tuple[int, int]] = []  # (characters left, sequence), ascending
    held: list[int] = []
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], -1))
        while at < len(room) and held[room[at][1]] & marks[i]:
            at += 1
        if at < len(room):
            left, s = room.pop(at)
            held[s] |= marks[i]
        else:
            left, s = capacity, len(held)
            held.append(marks[i])
        sequence[i], offset[i] = s, capacity - left
        if left > lengths[i]:
            insort(room, (left - lengths[i], s))
    return sequence, offset


def _pack(capacity: int):
    def run(pieces: pa.Table) -> pa.Table:
        sources, copies = pieces.column("source").to_pylist(), pieces.column("copies").to_pylist()
        labels = [(("text", c),) if s is None else (("source", s), ("text", c)) for s, c in zip(sources, copies)]
        sequence, offset = best_fit(pieces.column("length").to_pylist(), labels, capacity)
        part = np.int64(pieces.column("part")[0].as_py()) << 32
        return (pieces.select(["id", "start", "length"]).append_column("sequence", pa.array(part + np.array(sequence)))
                .append_column("offset", pa.array(offset, pa.int64())))
    return run


def packed_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     capacity: int = 16_384, pieces_at_once: int = 4096) -> DataFrame:
    """Where each document's characters go: ``id``, ``start``, ``length``, ``sequence``, ``offset``.

    Characters ``start`` to ``start + length`` of the text stand at ``offset``
    of ``sequence``.  A text longer than ``capacity`` is cut into full pieces
    and a rest.  No sequence holds two pieces of one source or of equal texts;
    documents without a source only keep apart from equal texts.  Null and
    empty texts take no room: their length is 0 and their sequence null.

    Pieces are dealt evenly to parts of about ``pieces_at_once``, each packed
    on its own, whatever source or text they have.
    """
    n = F.coalesce(F.length(text_col), F.lit(0)).cast("bigint")
    pieces = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                    F.xxhash64(text_col).alias("copies"), n.alias("n"))
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("n") - 1, F.lit(0)),
                                                  F.lit(capacity).cast("bigint"))))
        .withColumn("length", F.least(F.col("n") - F.col("start"), F.lit(capacity))), "pieces")
    parts = pieces.count() // pieces_at_once + 1
    kind = pieces.schema["id"].dataType.simpleString()
    packed = (pieces.where("length > 0")
              .withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
              .groupBy("part").applyInArrow(
                  _pack(capacity), f"id {kind}, start bigint, length bigint, sequence bigint, offset bigint"))
    nothing = F.lit(None).cast("bigint")
    return packed.unionByName(pieces.where("length = 0").select(
        "id", "start", "length", nothing.alias("sequence"), nothing.alias("offset")))
