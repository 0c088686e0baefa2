"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of
a user's and an assistant's turn.  Turns can be kept, get the role of user or
assistant, be deleted, and empty turns can be inserted.  Blank turns and repeats
must go.  Of the cheapest repairs, that whose letters (Delete, Insert, Keep,
Rerole) come first in ASCII order is taken.

The repair is found by divide and conquer.  Costs of the four states that a
conversation can be in are carried forward from its start and backward from its
end.  They meet in the middle, where the state on the best path is picked, and
both halves are solved in the same way.  So only a byte for each turn is held in
memory, and never a table of choices.

Turns are in order of ``turn``, nulls first, ties in order of role and text.
Null roles and texts count as empty; rows with a null conv_id are one
conversation.  The texts of a conversation pass through one task, turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.llm.text import record_batches, rows_of, stored

SPACE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
STATES = range(4)
EMPTY, SYSTEM, USER, ASSISTANT = STATES
#: The state after a turn that is kept, by the state before it and the initial of its role.
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after an inserted turn or a new role, and that role.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert at the end, by the last state.
CLOSING = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: A state that costs this much more than another can't be on a best path: three inserted
#: turns and a deleted one lead from any state to all that another one can reach.
HOPELESS = 3 * INSERT + DELETE + TRUNCATED + 1

#: For each state, the cost of reaching it, and its place in the ASCII order of the edits that do.
Front = tuple[tuple[float, int], ...]
NEVER = (float("inf"), 0)

AUDITS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string")
TURNS = "conv_id long, place long, edit string, role string, text string"


@lru_cache(maxsize=None)
def edits(kind: str) -> list[tuple[int, int, int, str]]:
    """All ways past a turn: state before, state after, cost and letters.

    A turn's kind is the initial of its role, in upper case if it is truncated,
    or ``-`` if it has to go.
    """
    found = []
    for before in STATES:
        state = before
        for inserted in range(len(STATES)):
            letters, cost = "I" * inserted, INSERT * inserted
            found.append((before, state, cost + DELETE, letters + "D"))
            if kind != "-":
                kept = cost + (TRUNCATED if kind.isupper() else 0)
                found.append((before, NEXT[state], kept + REROLE, letters + "R"))
                if (state, kind.lower()) in KEPT:
                    found.append((before, KEPT[state, kind.lower()], kept, letters + "K"))
            state = NEXT[state]
    return found


def start(state: int) -> Front:
    return tuple((0, 0) if s == state else NEVER for s in STATES)


@lru_cache(maxsize=None)
def forward(front: Front, kind: str) -> Front:
    """The front after one more turn, with costs above the least one."""
    best = {}
    for before, after, cost, letters in edits(kind):
        reached, place = front[before]
        best[after] = min(best.get(after, (float("inf"),)), (reached + cost, place, letters))
    least = min(b[0] for b in best.values())
    best = {s: b for s, b in best.items() if b[0] - least < HOPELESS}
    order = sorted(b[1:] for b in best.values())
    return tuple((best[s][0] - least, order.index(best[s][1:])) if s in best else NEVER for s in STATES)


@lru_cache(maxsize=None)
def backward(costs: tuple[float, ...], kind: str) -> tuple[float, ...]:
    """For each state before a turn, the cost of going on from there, above the least one."""
    found = [float("inf")] * len(STATES)
    for before, after, cost, _ in edits(kind):
        found[before] = min(found[before], cost + costs[after])
    least = min(found)
    return tuple(f - least for f in found)


def crossing(front: Front, costs: tuple[float, ...]) -> int:
    """The state on the best path where both sides meet."""
    return min(STATES, key=lambda s: (front[s][0] + costs[s], front[s][1]))


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """The cost and the letters of the best repair of turns of these kinds."""
    front = start(EMPTY)
    for kind in kinds:
        front = forward(front, kind)
    last = crossing(front, tuple(INSERT * len(CLOSING[s]) for s in STATES))
    total, letters = INSERT * len(CLOSING[last]), []
    parts = [(0, len(kinds), EMPTY, last)] if kinds else []
    while parts:
        low, high, first, last_state = parts.pop()
        if high - low == 1:
            cost, found = min((cost, way) for before, after, cost, way in edits(kinds[low])
                              if (before, after) == (first, last_state))
            total += cost
            letters.append(found)
            continue
        middle = (low + high) // 2
        front = start(first)
        for k in range(low, middle):
            front = forward(front, kinds[k])
        costs = tuple(0 if s == last_state else float("inf") for s in STATES)
        for k in range(high - 1, middle - 1, -1):
            costs = backward(costs, kinds[k])
        met = crossing(front, costs)
        parts += [(middle, high, met, last_state), (low, middle, first, met)]
    return total, "".join(letters) + CLOSING[last]


def examine(turns: Iterator[tuple]) -> tuple:
    """Faults of one conversation's turns (conv_id, turn, role, text), and its best repair."""
    seen, kinds, initials, numbers = set(), [], [], []
    blank = duplicate = truncated = distinct = 0
    for _, turn, role, text in turns:
        if turn is not None and (not numbers or turn != numbers[-1]):
            numbers = [*numbers[:1], turn]
            distinct += 1
        initial, solid = role[:1], text.rstrip(SPACE)
        name = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        initials.append(initial if initial in ("s", "u", "a") else "-")
        kind = initial if initial in ("s", "u", "a") else "x"
        if not solid:
            blank, kind = blank + 1, "-"
        elif name in seen:
            duplicate, kind = duplicate + 1, "-"
        elif solid[-1] not in ".!?":
            truncated, kind = truncated + 1, kind.upper()
        seen.add(name)
        kinds.append(kind)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
    gaps = numbers[-1] - numbers[0] + 1 - distinct if numbers else 0
    return (gaps, blank, duplicate, truncated, illegal, *cheapest_edits("".join(kinds)))


def plain_turns(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and best repair of each conversation in ``conversations`` (conv_id, turn, role, text).

    Returns conv_id; gaps, the numbers missing between the first and the last turn;
    the turns whose first fault is to be blank, a duplicate or truncated; illegal,
    the neighbours whose roles don't follow each other; cost; and audit, a letter
    for each edit.
    """
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *examine(turns)) for conv_id, turns in groupby(rows_of(batches), itemgetter(0)))
        return record_batches(found, AUDITS)

    return (plain_turns(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(audit, AUDITS))


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply the edits of ``audits``: the turns of sound conversations (conv_id, place, edit, role, text).

    Each partition has the turns of its conversations one after the other.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
                letters, state, place = next(rows)[-1], EMPTY, 0
                for edit in letters:
                    role, text = (None, "") if edit == "I" else next(rows)[-2:]
                    if edit == "D":
                        continue
                    state = KEPT[state, role[0]] if edit == "K" else NEXT[state]
                    yield conv_id, place, edit, role if edit == "K" else ROLES[state], text
                    place += 1
        return record_batches(repaired(), TURNS)

    # A conversation's edits come before its turns.
    edits_first = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                                F.lit("").alias("role"), F.col("audit").alias("text"))
    turns = plain_turns(conversations).withColumn("kind", F.lit(1))
    return (edits_first.unionByName(turns).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(repair, TURNS))


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The audit of each conversation and the SHA-256 of its repaired turns (``role:text``, a line each).

    ``conv_ids`` names all conversations, also those that have no turns left.
    """
    audits = stored(audit_conversations(conversations), "conversation-audits")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, turns in groupby(rows_of(batches), itemgetter(0)):
                state = hashlib.sha256()
                for _, place, _, role, text in turns:
                    state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv_id, state.hexdigest()
        return record_batches(digests(), "conv_id long, repaired_sha256 string")

    digests = repair_conversations(conversations, audits).mapInArrow(digest, "conv_id long, repaired_sha256 string")
    counts = [f.split()[0] for f in AUDITS.split(", ")][1:-1]
    ids = conv_ids.select(F.col("conv_id").alias("id")).distinct()
    found = audits.join(digests.withColumnRenamed("conv_id", "id"), F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("id")
    return (ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
