"""Conversation repair against an exhaustive search over edits."""

from __future__ import annotations

import itertools
import re

from ivrlake.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, signs string, cost string, id long, turns int"
SOUND = re.compile("(s?(ua)+)?")
#: Invented turns: sound, out of turn, blank, repeated and breaking off.
TURNS = [("user", "Hi."), ("assistant", "Yes?"), ("system", "Be brief!"), ("user", "and then"), ("tool", "42."), ("user", " \t"), ("assistant", "Yes?")]


def _cheapest(turns: list[tuple]) -> tuple[int, str]:
    """Try every edit of every turn, with up to two insertions in each gap."""
    seen, choices = set(), [["", "u", "a", "ua", "au"]]
    for role, text in turns:
        bare = text.strip()
        options = [("D", "", 3)]
        if bare and (role, text) not in seen:
            cut = bare[-1] not in ".!?"
            options += [("K", role[0], cut), ("R", "u", 2 + cut), ("R", "a", 2 + cut)]
        seen.add((role, text))
        choices += [options, ["", "u", "a", "ua", "au"]]
    best = []
    for pick in itertools.product(*choices):
        roles = "".join(p if isinstance(p, str) else p[1] for p in pick)
        if SOUND.fullmatch(roles):
            cost = sum(2 * len(p) if isinstance(p, str) else p[2] for p in pick)
            best.append((int(cost), "".join("I" * len(p) if isinstance(p, str) else p[0] for p in pick)))
    return min(best)


def test_equals_exhaustive_search(spark):
    talks = [list(t) for n in range(1, 4) for t in itertools.product(TURNS, repeat=n)]
    rows = [(i, k, role, text, "x", "x", 0, 0) for i, talk in enumerate(talks) for k, (role, text) in enumerate(talk)]
    got = {r.conv_id: (r.cost, r.audit) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: _cheapest(talk) for i, talk in enumerate(talks)}


def test_counts_and_repaired_turns(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "So"), (1, 5, None, None),
        (2, None, "assistant", "Well."), (2, None, None, "?"),
        (None, 7, "user", "Eh?"), (None, 9, "assistant", "No."),
    ]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_conversations(given).collect()}
    one, two, null = got[1], got[2], got[None]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 3)
    assert (one.cost, one.audit, [tuple(t) for t in one.repaired]) == (9, "KDRD", [("user", "Hi."), ("assistant", "So")])
    assert (two.gaps, two.illegal, two.cost, two.audit) == (0, 1, 2, "RK")
    assert (null.gaps, null.cost, null.audit) == (1, 0, "KK")


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_long_conversation(spark):
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(20_001)]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (got.cost, got.audit) == (2, "K" * 20_001 + "I")
