"""The cheapest repair of conversations against a search of all repairs."""

from __future__ import annotations

import hashlib
import itertools
import random
from functools import lru_cache

from quillstone.llm.turn_repair import audit_conversations, cheapest_edits, repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit long, place long"


def searched_edits(kinds):
    """The least (cost, letters) over all repairs with at most three insertions in a row."""
    @lru_cache(maxsize=None)
    def best(k, last, inserted):
        follows = "a" if last == "u" else "u"
        found = [(0, "")] if k == len(kinds) and last in ("", "a") else []
        if inserted < 3:
            found.append((3, "I", *best(k, follows, inserted + 1)))
        if k < len(kinds):
            kind = kinds[k]
            found.append((4, "D", *best(k + 1, last, 0)))
            if kind != "-":
                late = 3 if kind.isupper() else 0
                found.append((3 + late, "R", *best(k + 1, follows, 0)))
                if kind.lower() == follows or (kind.lower() == "s" and last == ""):
                    found.append((late, "K", *best(k + 1, kind.lower(), 0)))
        return min(((f[0] + (f[2] if f[2:] else 0), f[1] + (f[3] if f[2:] else "")) for f in found),
                   default=(float("inf"), ""))
    return best(0, "", 0)


def test_cheapest_edits():
    for size in range(4):
        for kinds in itertools.product("suaxSUAX-", repeat=size):
            assert cheapest_edits("".join(kinds)) == searched_edits("".join(kinds))
    rng = random.Random(5)
    for _ in range(500):
        parts = [rng.choice(["ua", "uA", "s", "ss-", "-", "a", "Uxa"]) for _ in range(rng.randint(2, 25))]
        assert cheapest_edits("".join(parts)) == searched_edits("".join(parts))


def turns(spark):
    # Made-up chat turns: conversation 1 is sound, the others have faults.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 5, "assistant", "First."), (2, 7, "user", "Then?"), (2, 7, "user", "Then?"), (2, None, "tool", " \n"),
            (3, 1, "user", None), (None, 1, None, "What?"), (None, 2, "assistant", "cut off")]
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)


def test_faults_and_repairs(spark):
    conversations = turns(spark)
    audits = audit_conversations(conversations)
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 0, 2, 4 + 3 + 3 + 4, "DIKKDI"), 3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 1, 1, 3 + 3, "RK")}
    repaired = {}
    for r in sorted(repair_conversations(conversations, audits).collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")],
                        2: [("user", ""), ("assistant", "First."), ("user", "Then?"), ("assistant", "")],
                        None: [("user", "What?"), ("assistant", "cut off")]}


def test_digests_cover_conversations_without_turns(spark):
    ids = spark.createDataFrame([(k,) for k in (1, 1, 3, 9, None)], "conv_id long")
    rows = {r.conv_id: r for r in repair_digests(turns(spark), ids).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert set(rows) == {1, 3, 9, None}
    assert tuple(rows[9]) == (9, 0, 0, 0, 0, 0, 0, "", empty)
    assert rows[3].repaired_sha256 == empty
    assert rows[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:Hello.").hexdigest()
    assert repair_digests(turns(spark).limit(0), ids.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    n = 60_000
    rows = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                     "concat('Turn ', id, '.') AS text")
    (row,) = repair_digests(rows, rows).collect()
    text = "\n".join(f"{'assistant' if k % 2 else 'user'}:Turn {k}." for k in range(n))
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "K" * n, hashlib.sha256(text.encode()).hexdigest())
