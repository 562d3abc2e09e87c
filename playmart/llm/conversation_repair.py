"""Repair of chat conversations: the cheapest edits that leave turns in a trainable order.

A conversation is in order if it is empty or an optional system turn is
followed by pairs of a user and an assistant turn.  An edit drops a turn
(``D``, cost 2), inserts an empty one (``I``, 5), keeps one (``K``, 0) or gives
it the role that fits (``R``, 1).  Blank and repeated turns must go; a turn
that breaks off in mid-sentence costs 5 more unless it goes.

The edits are searched by iterative-deepening A*: depth first, in the ASCII
order of the edits' letters, under a cost bound that grows by 1, with a table
of states from which a remaining budget has failed.  The first path that ends
in order is therefore the cheapest and, of those, the ASCII-least.  Long
conversations are searched in blocks of turns from the end, so that a search
never goes beyond the next block whose costs are known, and time grows with
the number of turns.

Only the turns' roles and faults are gathered for the search, never their
texts.  The texts are then edited as a sorted stream, row by row, so a
conversation may be longer than memory.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tables import stored, text_digest

#: What may follow each state, by a role's initial: nothing yet, system, user, user and assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_WHOLE = {0: 0, 3: 0}
_ROLES = {"u": "user", "a": "assistant"}
_BLANK = r"\x20\x09-\x0D"
_LEGAL = {"su", "ua", "au"}
NO_FAULT, MUST_GO, TRUNCATED = range(3)


def _fitting(state: int) -> str:
    """Initial of the role that an inserted or re-labelled turn takes."""
    return "a" if state == 2 else "u"


def _search(turns: list[tuple[str, int]], start: int, end: int, state: int, finish: dict[int, int]):
    """Cheapest edits of the turns from ``start`` to ``end``: cost with what follows, letters, last state.

    ``finish`` has the cost of all later turns by the state in which they are met.
    """
    last = end == len(turns)
    least = [min(finish.values())]  # what the turns from i on cost at least
    for _, fault in reversed(turns[start:end]):
        least.append(least[-1] + (2 if fault else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def edits(i: int, state: int, budget: int):
        if i == end:
            if finish.get(state, budget + 1) <= budget:
                return "", state
            if not last:  # an insertion here is one of the next block's edits
                return None
        if budget < least[i - start] or failed.get((i, state), -1) >= budget:
            return None
        steps = [("I", i, _NEXT[state][_fitting(state)], 5)]
        if i < end:
            role, fault = turns[i]
            steps.insert(0, ("D", i + 1, state, 2))
            if fault != MUST_GO:
                more = 5 if fault == TRUNCATED else 0
                if role in _NEXT[state]:
                    steps.append(("K", i + 1, _NEXT[state][role], more))
                steps.append(("R", i + 1, _NEXT[state][_fitting(state)], more + 1))
        for letter, j, then, cost in steps:
            if cost <= budget and (rest := edits(j, then, budget - cost)):
                return letter + rest[0], rest[1]
        failed[i, state] = budget
        return None

    bound = least[0]
    while not (found := edits(start, state, bound)):
        bound += 1
    return bound, *found


def cheapest_edits(turns: list[tuple[str, int]], block: int = 32) -> tuple[int, str]:
    """Cost and letters of the cheapest, then ASCII-least, edits of ``(role's initial, fault)`` turns."""
    finish, solved = _WHOLE, []
    for start in reversed(range(0, max(len(turns), 1), block)):
        end = min(start + block, len(turns))
        solved.append({s: _search(turns, start, end, s, finish) for s in (range(4) if start else [0])})
        finish = {s: found[0] for s, found in solved[-1].items()}
    state, letters = 0, []
    for found in reversed(solved):
        _, part, state = found[state]
        letters.append(part)
    return finish[0], "".join(letters)


def _ordered(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns under fixed names, with what decides their order."""
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.col(role_col).cast("string").alias("role"), F.col(text_col).alias("text"),
                        text_digest(text_col).alias("digest"))


def _report(rows: list[tuple]) -> tuple:
    """Measures and edits of one conversation's ``(turn, role, digest, blank, truncated)`` rows in order."""
    counts, seen, turns, edited, illegal = [0, 0, 0], set(), [], [], 0
    for turn, role, digest, blank, truncated in rows:
        again = (role, digest) in seen
        seen.add((role, digest))
        fault = NO_FAULT
        for k, (is_so, then) in enumerate(((blank, MUST_GO), (again, MUST_GO), (truncated, TRUNCATED))):
            if is_so:
                counts[k] += 1
                fault = then
                break
        initial = (role or "")[:1]
        illegal += bool(edited) and edited[-1][0] + initial not in _LEGAL
        edited.append((initial, fault))
        if turn is not None and (not turns or turns[-1] != turn):
            turns.append(turn)
    gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
    return gaps, *counts, illegal, *cheapest_edits(edited)


_MEASURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation of a stream sorted by conversation."""
    now, rows, done, kind = None, [], [], None

    def table() -> pa.RecordBatch:
        columns = list(zip(*done))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:-1]), pa.array(columns[-1], pa.string())],
            names=["id", *_MEASURES, "audit"])

    for batch in batches:
        kind = batch.column("id").type
        for id_, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and id_ != now:
                done.append((now, *_report(rows)))
                rows = []
            now = id_
            rows.append(row)
        if len(done) >= 1000:
            yield table()
            done.clear()
    if rows:
        done.append((now, *_report(rows)))
    if done:
        yield table()


def conversation_repairs(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row for each conversation: ``id``, its faults, and the ``cost`` and letters (``audit``) of its edits.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, and ``illegal`` neighbouring roles that never belong together.

    Turns are taken by number, those without one first, and equal numbers by
    role and text.  A null text is blank, a null or empty role fits nowhere,
    and turns without a conversation are one conversation.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _ordered(turns, id_col, turn_col, role_col, text_col).select(
        "id", "turn", "role", "digest", (~text.rlike(f"[^{_BLANK}]")).alias("blank"),
        (~text.rlike(rf"[.!?][{_BLANK}]*\z")).alias("truncated"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "digest")
            .mapInArrow(_reports, f"id {kind}, {', '.join(f'{m} bigint' for m in _MEASURES)}, audit string"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edited turns of a stream in which each conversation's letters come before its turns."""
    letters, at, position, state = "", 0, 0, 0
    for batch in batches:
        out: list[tuple] = []

        def put(letter: str, role: str, text: str, initial: str) -> None:
            nonlocal position, state
            out.append((id_, position, letter, role, text))
            position, state = position + 1, _NEXT[state][initial]

        def insert() -> None:
            nonlocal at
            while letters[at:at + 1] == "I":
                put("I", _ROLES[_fitting(state)], "", _fitting(state))
                at += 1

        for id_, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "audit", "role", "text"))):
            if audit is not None:
                letters, at, position, state = audit, 0, 0, 0
            else:
                letter, at = letters[at], at + 1
                if letter == "K":
                    put(letter, role, text, role[0])
                elif letter == "R":
                    put(letter, _ROLES[_fitting(state)], text, _fitting(state))
            insert()
        if out:
            columns = list(zip(*out))
            kinds = [batch.column("id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["id", "position", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns that ``repairs`` leaves: ``id``, ``position`` from 0, ``edit``, ``role`` and ``text``.

    Each partition holds whole conversations, one after the other and in order.
    """
    rows = _ordered(turns, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    both = repairs.select("id", "audit").unionByName(rows, allowMissingColumns=True)
    kind = rows.schema["id"].dataType.simpleString()
    return (both.repartition("id")
            .sortWithinPartitions("id", F.col("audit").isNull(), "turn", "role", "digest")
            .select("id", "audit", "role", "text")
            .mapInArrow(_edited, f"id {kind}, position bigint, edit string, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([digest.hexdigest()])], names=["id", "sha256"])

    for batch in batches:
        kind = batch.column("id").type
        for id_, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "position", "role", "text"))):
            if position == 0:
                if digest:
                    yield row()
                now, digest = id_, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text or ''}".encode())
    if digest:
        yield row()


def repair_summary(turns: DataFrame) -> DataFrame:
    """``conversation_repairs`` with the SHA-256 of each repaired conversation's ``role:text`` lines."""
    repairs = stored(conversation_repairs(turns), "repairs")
    kind = repairs.schema["id"].dataType.simpleString()
    digests = repaired_turns(turns, repairs).mapInArrow(_digests, f"id {kind}, sha256 string")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (repairs.join(digests.withColumnRenamed("id", "of"), F.col("id").eqNullSafe(F.col("of")), "left")
            .select("id", *_MEASURES, "audit", F.coalesce("sha256", nothing).alias("repaired_sha256")))
