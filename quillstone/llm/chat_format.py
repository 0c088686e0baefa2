"""Formatting conversations as a prefix tree of tokens.

Conversations that begin with the same turns share them: every distinct sequence
of initial turns is written once.  Turns that all their conversations pass one
after the other form a run.  Runs are laid out depth-first in one long stream of
tokens.  Each has the position id of its first token, which goes on from its
ancestors, and the intervals of the stream that it attends to: its ancestors and
itself.  So a model reads shared turns once and still sees every conversation by
itself.

A turn is written as ``<turn role>text</turn>`` and a line feed.  Backslashes
and angle brackets inside role and text are escaped with a backslash, so no text
can end a turn or hold an added token.  The text of a turn has tokens of its own,
and the loss covers those of the trained role.

Turns are in order of ``turn``, nulls first, ties in order of role and text.
Null roles and texts count as empty; rows with a null conv_id are one
conversation; repeated rows are turns like any other.  Conversations pass through
tasks turn by turn, so long ones take no more memory; a turn's name grows only
with the branches before it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstone.llm.text import record_batches, rows_of, stored, text_slices
from quillstone.llm.tokenizing import piece_encoder

NAMED = "conv_id long, place long, node binary, role string, text string"
PATHS = "conv_id long, node binary, path binary, last boolean"
PLACED = "path binary, part int, start long, length long, ids binary, loss_start long, loss_end long"
READ = "run binary, start long, formatted string, trained string"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")

#: Bytes of the name of a run; its path has those of its ancestors first.
STEP = 16

ESCAPED = re.compile(r"[\\<>]")
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a turn."""
    role, text = TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


@dataclass
class ConversationTree:
    """``turns``: run, start (in the stream), ids (unsigned 32-bit, little-endian), and between which of them the
    loss lies.  ``runs``: run, start, end, position, attends.  ``conversations``: conv_id and its runs."""

    turns: DataFrame
    runs: DataFrame
    conversations: DataFrame


def named_turns(conversations: DataFrame) -> DataFrame:
    """All turns with a name that stands for the turn and all before it."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def named() -> Iterator[tuple]:
            for conv_id, turns in groupby(rows_of(batches), itemgetter(0)):
                node = b""
                for place, (_, role, text) in enumerate(turns):
                    turn = f"{len(role)} {role}{text}".encode()
                    node = hashlib.blake2b(node + turn, digest_size=STEP).digest()
                    yield conv_id, place, node, role, text
        return record_batches(named(), NAMED)

    turns = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(name, NAMED))


def paths(turns: DataFrame, visits: DataFrame) -> DataFrame:
    """The path of each turn, given by one conversation, and that of each conversation (``last``).

    A run goes on as long as every conversation that passes a turn passes the next one too.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def followed() -> Iterator[tuple]:
            for conv_id, turns in groupby(rows_of(batches), itemgetter(0)):
                path, before = b"", None
                for _, node, passing, first in turns:
                    if passing != before:
                        path, before = path + node, passing
                    if first == conv_id:
                        yield conv_id, node, path, False
                yield conv_id, node, path, True
        return record_batches(followed(), PATHS)

    return stored(turns.select("conv_id", "place", "node").join(visits, "node")
                  .repartition("conv_id").sortWithinPartitions("conv_id", "place")
                  .select("conv_id", "node", "passing", "first")
                  .mapInArrow(follow, PATHS), "turn-paths")


def laid_out(turns: DataFrame, tokenizer_path: str, trained_role: str) -> DataFrame:
    """Distinct turns (path, place, role, text) as tokens, one after the other, with their starts in the stream."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, encoder = TaskContext.get().partitionId(), 0, piece_encoder(tokenizer_path)
        for batch in text_slices(batches):
            roles, rows = batch.column("role").to_pylist(), []
            parts = [encoder.encode(pa.array(texts, pa.string()), 0) for texts in (
                [f"<turn {escape(role)}>" for role in roles], map(escape, batch.column("text").to_pylist()), ["</turn>\n"])]
            (heads, head_ends), (bodies, body_ends), (tail, _) = parts
            for k, (path, role) in enumerate(zip(batch.column("path").to_pylist(), roles)):
                # The encoder ends each text with a token that isn't wanted here.
                head, body = heads[head_ends[k]:head_ends[k + 1] - 1], bodies[body_ends[k]:body_ends[k + 1] - 1]
                ids = np.concatenate([head, body, tail[:-1]]).astype("<u4")
                end = len(head) + (len(body) if role == trained_role else 0)
                rows.append((path, part, start, len(ids), ids.tobytes(), len(head), end))
                start += len(ids)
            yield from record_batches(rows, PLACED)

    return stored(turns.repartitionByRange("path", "place").sortWithinPartitions("path", "place").mapInArrow(
        encode, PLACED), "placed-turns")


def runs_on(path: str) -> F.Column:
    """The names of the runs on a path, from the root."""
    steps = F.sequence(F.lit(0), (F.octet_length(path) / STEP).cast("int") - 1)
    return F.transform(steps, lambda k: F.substring(F.col(path), k * STEP + 1, F.lit(STEP)))


def joined_intervals(intervals: str) -> F.Column:
    """Sorted intervals, where those that touch become one."""
    def add(done: F.Column, one: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        longer = F.array(F.struct(last["start"].alias("start"), one["end"].alias("end")))
        touching = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] == one["start"])
        return F.when(touching, F.concat(F.slice(done, 1, F.size(done) - 1), longer)).otherwise(F.concat(done, F.array(one)))

    return F.aggregate(intervals, F.array().cast("array<struct<start: bigint, end: bigint>>"), add)


def format_conversations(conversations: DataFrame, tokenizer_path: str,
                         trained_role: str = "assistant") -> ConversationTree:
    """Format ``conversations`` (conv_id, turn, role, text) as a tree of tokens."""
    named = stored(named_turns(conversations), "named-turns")
    visits = named.groupBy("node").agg(F.count("*").alias("passing"), F.min("conv_id").alias("first"))
    found = paths(named, visits)
    distinct = named.groupBy("node").agg(*(F.any_value(c).alias(c) for c in ("place", "role", "text")))
    placed = laid_out(distinct.join(found.where("NOT last").select("node", "path"), "node"), tokenizer_path, trained_role)

    # One row per task that laid out turns.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (placed.groupBy("part").agg(F.sum("length").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    placed = placed.join(bases, "part").withColumn("start", F.col("start") + F.col("base"))

    run = F.substring("path", -STEP, STEP).alias("run")
    spans = stored(placed.groupBy("path").agg(F.min("start").alias("start"), F.sum("length").alias("length"))
                   .select("path", run, "start", (F.col("start") + F.col("length")).alias("end")), "conversation-runs")
    ancestors = spans.select("run", F.explode(runs_on("path")).alias("ancestor")).join(
        spans.select(F.col("run").alias("ancestor"), F.struct("start", "end").alias("span")), "ancestor")
    runs = ancestors.groupBy("run").agg(F.sort_array(F.collect_list("span")).alias("spans")).select(
        "run", F.element_at("spans", -1)["start"].alias("start"), F.element_at("spans", -1)["end"].alias("end"),
        F.aggregate(F.slice("spans", 1, F.size("spans") - 1), F.lit(0).cast("long"),
                    lambda n, s: n + s["end"] - s["start"]).alias("position"),
        joined_intervals("spans").alias("attends"))
    return ConversationTree(placed.select(run, "start", "ids", "loss_start", "loss_end"), runs,
                            found.where("last").select("conv_id", runs_on("path").alias("runs")))


def read_turns(tree: ConversationTree, tokenizer_path: str) -> DataFrame:
    """The distinct turns as text again (run, start, formatted), with the text that the loss covers (trained)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_encoder(tokenizer_path).tokenizer
        for batch in text_slices(batches, "ids"):
            run, start, ids, first, last = (batch.column(k).to_pylist() for k in range(5))
            ids = [np.frombuffer(i, "<u4") for i in ids]
            formatted = tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)
            trained = tokenizer.decode_batch([i[a:b].tolist() for i, a, b in zip(ids, first, last)], skip_special_tokens=False)
            yield from record_batches(zip(run, start, formatted, trained), READ)

    return tree.turns.mapInArrow(decode, READ)


def conversation_digests(tree: ConversationTree, tokenizer_path: str) -> DataFrame:
    """Put every conversation together again: digests of its turns and of the text that the loss covers, and sizes."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
                turns, loss, count, chars, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for _, formatted, trained in rows:
                    role, text = parse_turn(formatted)
                    turns.update(f"{role}\n{text}\n".encode())
                    covered = unescape(trained)
                    loss.update(covered.encode())
                    count, chars, size = count + 1, chars + len(covered), size + len(formatted)
                yield conv_id, count, turns.hexdigest(), chars, loss.hexdigest(), size
        return record_batches(digests(), DIGESTS)

    # Turns of a conversation lie in its order in the stream.
    return (tree.conversations.select("conv_id", F.explode("runs").alias("run")).join(read_turns(tree, tokenizer_path), "run")
            .repartition("conv_id").sortWithinPartitions("conv_id", "start").select("conv_id", "formatted", "trained")
            .mapInArrow(digest, DIGESTS))
