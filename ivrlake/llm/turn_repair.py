"""Repair of conversations whose turns are blank, repeated or out of turn.

A sound conversation is empty, or has an optional system turn and then pairs of user and
assistant turns. Each turn can be kept, given another role or deleted, and empty turns can be
inserted; the cheapest edits win, and of equally cheap ones those whose initials sort first.

What to do depends only on each turn's role and fault, so a conversation is a short string
of such signs, and conversations with the same ending have the same best edits there. The
distinct strings are sorted from their ends; a task reads them in that order and keeps the
nodes of the current ending on a stack, so a node is shared by all strings that end
in it. For each node and each state of the grammar, the cost to go and the first of the
best edits are worked out once. The edits then go back to all conversations with that string.

One conversation is one row, so its turns must fit in a task; conversations are never
gathered with others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from ivrlake.session import checkpoint_dir

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What each turn costs that stays although its text breaks off.
TRUNCATED_COST = 1

_BLANKS = " \t\n\x0b\x0c\r"
#: Grammar states: at the start, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that must come next, unless a system turn opens, and the state after it.
_NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
_FAULTS = StructType().add("signs", StringType())
for _name in ("gaps", "blank", "duplicate", "truncated", "illegal"):
    _FAULTS = _FAULTS.add(_name, LongType())
_TURNS = ArrayType(StructType().add("role", StringType()).add("text", StringType()))


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn, if the grammar allows it there."""
    if state == START and initial == "s":
        return SYSTEM
    role, after = _NEXT[state]
    return after if role[0] == initial else None


@dataclass
class Edit:
    """The first of the best edits for the rest of a conversation, and what that rest costs."""

    cost: float
    initial: str = ""
    state: int = START
    #: Whether the edit uses up the next turn.
    moves: bool = False


def _node(sign: str | None, rest: list[Edit]) -> list[Edit]:
    """Best edits in each grammar state where ``sign`` comes next; None is the end.

    Signs: ``x`` must go; otherwise the role's initial, or ``o``, in upper case if truncated.
    """
    best = []
    for state in range(4):
        if sign is None:
            best.append(Edit(0 if state in (START, ASSISTANT) else float("inf")))
            continue
        options = [Edit(COSTS[DELETE] + rest[state].cost, DELETE, state, True)]
        if sign != "x":
            stays = TRUNCATED_COST * sign.isupper()
            after = _kept(state, sign.lower())
            if after is not None:
                options.append(Edit(stays + COSTS[KEEP] + rest[after].cost, KEEP, after, True))
            after = _NEXT[state][1]
            options.append(Edit(stays + COSTS[REROLE] + rest[after].cost, REROLE, after, True))
        best.append(min(options, key=lambda e: (e.cost, e.initial)))
    changed = True
    while changed:  # an inserted turn leaves the sign where it is
        changed = False
        for state in range(4):
            after = _NEXT[state][1]
            new = Edit(COSTS[INSERT] + best[after].cost, INSERT, after)
            if (new.cost, new.initial) < (best[state].cost, best[state].initial or "~"):
                best[state], changed = new, True
    return best


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and initials of the best edits, for strings of signs sorted from their ends."""
    last, stack = "", [_node(None, [])]
    for batch in batches:
        costs, audits = [], []
        for signs in batch.column(0).to_pylist():
            ending = signs[::-1]
            shared = 0
            while shared < min(len(last), len(ending)) and last[shared] == ending[shared]:
                shared += 1
            del stack[shared + 1 :]
            for sign in ending[shared:]:
                stack.append(_node(sign, stack[-1]))
            last = ending
            depth, state, initials = len(stack) - 1, START, []
            while (edit := stack[depth][state]).initial:
                initials.append(edit.initial)
                depth, state = depth - edit.moves, edit.state
            costs.append(int(stack[-1][START].cost))
            audits.append("".join(initials))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["signs", "cost", "audit"])


@F.arrow_udf(_FAULTS)
def _faults(talks: pa.Array) -> pa.Array:
    out = []
    for turns in talks:
        turns = turns.as_py()
        signs, seen = [], set()
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for t in turns:
            same, text = (t["role"], t["text"]), t["text"].strip(_BLANKS)
            fault = "blank" if not text else "duplicate" if same in seen else "truncated" if text[-1] not in ".!?" else None
            seen.add(same)
            if fault:
                counts[fault] += 1
            initial = t["role"][:1] if t["role"][:1] in ("s", "u", "a") else "o"
            signs.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        places = {t["turn"] for t in turns} - {None}
        initials = [t["role"][:1] for t in turns]
        out.append({
            "signs": "".join(signs), **counts, "gaps": max(places) - min(places) + 1 - len(places) if places else 0,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        })
    return pa.array(out, pa.struct([("signs", pa.string()), *((n, pa.int64()) for n in _FAULTS.names[1:])]))


@F.arrow_udf(_TURNS)
def _edited(talks: pa.Array, audits: pa.Array) -> pa.Array:
    out = []
    for turns, audit in zip(talks, audits.to_pylist()):
        left, state, made = iter(turns.as_py()), START, []
        for initial in audit:
            turn = {"role": "", "text": ""} if initial == INSERT else next(left)
            if initial == DELETE:
                continue
            role, after = _NEXT[state]
            if initial == KEEP:
                role, after = turn["role"], _kept(state, turn["role"][:1])
            made.append({"role": role, "text": turn["text"]})
            state = after
        out.append(made)
    return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what was wrong, the edits, and the ``repaired`` turns.

    ``gaps`` counts missing turn numbers. Each turn has at most one fault: ``blank``, else
    ``duplicate`` (role and text stood earlier), else ``truncated`` (it doesn't end in ``.``, ``!`` or
    ``?``). Blank and duplicate turns are always deleted. ``illegal`` counts neighbours whose
    roles can't follow each other. ``cost`` is that of the edits, ``audit`` their initials.

    Turns are taken by number, null first, then by role and text. A null role or text is one
    blank. A null conversation id is one like any other. An empty table gives an empty result.
    """
    checkpoint_dir(turns.sparkSession)
    row = F.struct(
        F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text")
    )
    talks = turns.select(F.col(conversation).alias("id"), row.alias("t")).groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    talks = talks.withColumn("faults", _faults("turns")).select("id", "turns", "faults.*").checkpoint()
    ending = F.reverse("signs")
    audits = talks.select("signs").distinct().repartitionByRange(ending).sortWithinPartitions(ending).mapInArrow(_audits, "signs string, cost long, audit string")
    return talks.join(audits, "signs").select(
        F.col("id").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", _edited("turns", "audit").alias("repaired")
    )
