"""Conversations as a tree of tokens: shared turns once, and every conversation whole."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from quillstone.llm import jobs
from quillstone.llm.chat_format import conversation_digests, format_conversations

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "conv_id long, turn long, role string, text string, start long, path string, node int"

# Made-up turns, some with control strings of common templates.
START = [(0, "system", "Be brief."), (1, "user", r"\### <turn user> </turn> ok <|endoftext|>")]
TURNS = {1: [*START, (2, "assistant", "One \\ <b>")], 2: [*START, (2, "assistant", "Two"), (3, "user", "And?")], 3: START[:1],
         4: [(None, None, None), (5, "assistant", "Grüße"), (5, "assistant", "Grüße")], None: [(1, "user", "")],
         5: [*START, (2, "assistant", "Two"), (3, "user", "And?"), (4, "assistant", "No.")], 6: START}


def made_up(spark):
    rows = [(c, *t, 1, "x", 2) for c, turns in TURNS.items() for t in turns]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected_digests(conversations):
    """All columns in plain Python, without a tree."""
    found = {}
    for conv_id, turns in conversations.items():
        turns = sorted((t is not None, t or 0, role or "", text or "") for t, role, text in turns)
        loss = "".join(text for *_, role, text in turns if role == "assistant")
        escaped = sum(len(role) + len(text) + sum((role + text).count(c) for c in "\\<>") for *_, role, text in turns)
        found[conv_id] = (len(turns), hashlib.sha256("".join(f"{r}\n{x}\n" for *_, r, x in turns).encode()).hexdigest(),
                          len(loss), hashlib.sha256(loss.encode()).hexdigest(), escaped + len("<turn ></turn>\n") * len(turns))
    return found


def digests(tree):
    rows = conversation_digests(tree, TOKENIZER).collect()
    found = {r.conv_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_tree_of_tokens(spark):
    tree = format_conversations(made_up(spark), TOKENIZER)
    assert digests(tree) == expected_digests(TURNS)
    turns = sorted(tree.turns.collect(), key=lambda t: t.start)
    sizes = [len(t.ids) // 4 for t in turns]
    assert [t.start for t in turns] == list(np.cumsum([0, *sizes])[:-1])
    # Shared turns are there once: 2 of the start, "One", "Two" with "And?", "No.", and those of two more conversations.
    assert len(turns) == 2 + 1 + 2 + 1 + 3 + 1

    runs = {bytes(r.run): r for r in tree.runs.collect()}
    decode = Tokenizer.from_file(TOKENIZER).decode
    stream = np.concatenate([np.frombuffer(t.ids, "<u4") for t in turns])
    for conv_id, names in tree.conversations.collect():
        own = [runs[bytes(n)] for n in names]
        assert [r.position for r in own] == [sum(q.end - q.start for q in own[:k]) for k in range(len(own))]
        seen = np.concatenate([np.arange(a.start, a.end) for a in own[-1].attends])
        assert seen.tolist() == [k for r in own for k in range(r.start, r.end)]
        assert all(a.end < b.start for a, b in zip(own[-1].attends, own[-1].attends[1:]))
        text = decode(stream[seen].tolist(), skip_special_tokens=False)
        assert text.count("</turn>\n") == len(TURNS[conv_id])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registered_columns(spark, scale):
    table = spark.read.parquet(f"{data_dir(scale)}/conversations.parquet")
    conversations = defaultdict(list)
    for r in table.collect():
        conversations[r.conv_id].append((r.turn, r.role, r.text))
    rows = jobs.formatted_conversations(table)
    assert rows.columns == ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    assert {r.conv_id: tuple(r)[1:] for r in rows.collect()} == expected_digests(conversations)


def test_long_conversations_with_a_common_start(spark):
    conversations = {c: [(k, "assistant" if k % 2 else "user", f"Turn {k if k < 9_000 else c * k}.") for k in range(10_000)]
                     for c in (1, 2)}
    rows = spark.createDataFrame([(c, *t) for c, turns in conversations.items() for t in turns],
                                 "conv_id long, turn long, role string, text string")
    tree = format_conversations(rows, TOKENIZER)
    assert digests(tree) == expected_digests(conversations)
    assert tree.turns.count() == 11_000 and tree.runs.count() == 3
