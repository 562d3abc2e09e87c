"""Conversation repair on small made-up chats, and its search against trying everything."""
import random
from functools import cache

from playmart.llm.conversation_repair import (MUST_GO, NO_FAULT, TRUNCATED, cheapest_edits, conversation_repairs,
                                              repair_summary, repaired_turns)

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, audit string"
AFTER = {"": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}


def by_trying(turns):
    @cache
    def best(i, state, inserted):
        fit, ways = "a" if state == "u" else "u", []
        if i == len(turns) and state in ("", "a"):
            ways.append((0, ""))
        steps = [("I", 5, i, fit, inserted + 1)] if inserted < 3 else []
        if i < len(turns):
            role, fault = turns[i]
            steps.append(("D", 2, i + 1, state, 0))
            if fault != MUST_GO:
                more = 5 * (fault == TRUNCATED)
                steps.append(("R", more + 1, i + 1, fit, 0))
                if role in AFTER[state]:
                    steps.append(("K", more, i + 1, role, 0))
        for letter, cost, *then in steps:
            if rest := best(*then):
                ways.append((cost + rest[0], letter + rest[1]))
        return min(ways, default=None)
    return best(0, "", 0)


def test_search_finds_the_cheapest_and_first_edits():
    draw = random.Random(3)
    for _ in range(3000):
        turns = [(draw.choice("suauax"), draw.choice([NO_FAULT, NO_FAULT, NO_FAULT, MUST_GO, TRUNCATED]))
                 for _ in range(draw.randint(0, 10))]
        assert cheapest_edits(turns, draw.choice([1, 2, 4, 32])) == by_trying(tuple(turns))


def test_long_conversations_are_repaired():
    cost, audit = cheapest_edits([("u", NO_FAULT), ("a", NO_FAULT), ("a", MUST_GO)] * 20_000)
    assert (cost, audit) == (40_000, "KKD" * 20_000)


def chats(spark):
    """Made-up chats with nulls, repeats, a chat without a number, and columns named like the result's."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
            (1, 5, "user", "And"), (2, None, "user", None), (2, 3, None, "So."), (2, 4, "assistant", "Yes! \n"),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "x" * 200_000 + "."), (3, 0, "tool", "\t")]
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)


def test_faults_edits_and_repaired_turns(spark):
    turns = chats(spark)
    repairs = conversation_repairs(turns)
    found = {r["id"]: tuple(r[1:]) for r in repairs.collect()}
    assert found == {1: (2, 0, 1, 1, 1, 4, "KKKDD"), 2: (0, 1, 0, 0, 2, 3, "DRK"), None: (0, 0, 0, 0, 0, 0, "KK"),
                     3: (0, 1, 0, 0, 0, 2, "D")}
    kept = {}
    for r in repaired_turns(turns, repairs).collect():
        kept.setdefault(r["id"], []).append((r["position"], r["edit"], r["role"], len(r["text"])))
    assert kept == {1: [(0, "K", "system", 8), (1, "K", "user", 6), (2, "K", "assistant", 3)],
                    2: [(0, "R", "user", 3), (1, "K", "assistant", 6)],
                    None: [(0, "K", "user", 4), (1, "K", "assistant", 200_001)]}


def test_empty_table(spark):
    assert repair_summary(chats(spark).limit(0)).collect() == []
