"""Packing whole documents into as few training sequences as possible, in one pass.

Each task packs its documents as they come.  It keeps a fixed number of
sequences open; a document goes where it leaves the least space.  If none has
room for it, a new sequence is opened, and beyond the limit the fullest one is
closed.  A bitset tells which amounts of free space are on offer, so finding the
best one takes a shift and a look at the lowest bit.

What is still open when a task ends is packed once more, together with that of
other tasks.

Only documents longer than a sequence are cut: into full sequences, after a first
piece with what is left over.  Null texts count as empty and give their end token
alone; rows that repeat an id are packed like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.llm.text import stored, text_slices
from quillstone.llm.tokenizing import piece_encoder

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])

#: Open sequences that one task packs again at the end.
REPACKED = 100_000


class OpenBins:
    """Bins that still take items, by the space that is left in them."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit, self.count = size, limit, 0
        #: Bit f is set while a bin with f places left is open.
        self.spaces = 0
        self.bins: list[list[list]] = [[] for _ in range(size + 1)]

    def take(self, space: int) -> list:
        """Remove a bin with so much space left."""
        found = self.bins[space].pop()
        if not self.bins[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return found

    def lowest(self, spaces: int) -> int:
        return (spaces & -spaces).bit_length() - 1

    def add(self, item: Any, length: int) -> Iterator[list]:
        """Put an item where it fits best; yields the bins that this closes."""
        fitting = self.spaces >> length
        if fitting:
            space = length + self.lowest(fitting)
            chosen = self.take(space)
        else:
            if self.count == self.limit:
                yield self.take(self.lowest(self.spaces))
            space, chosen = self.size, []
        chosen.append(item)
        if space == length:
            yield chosen
            return
        self.bins[space - length].append(chosen)
        self.spaces |= 1 << (space - length)
        self.count += 1

    def rest(self) -> Iterator[list]:
        """Remove all bins, the fullest first."""
        while self.spaces:
            yield self.take(self.lowest(self.spaces))


def packed_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, sequence: int, open_bins: int) -> DataFrame:
    """The documents of each task, packed; ``open`` marks the sequences that were open at its end."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = piece_encoder(tokenizer_path), OpenBins(sequence, open_bins)
        number, rows = TaskContext.get().partitionId() << 36, []

        def write(pieces: list[tuple], is_open: bool) -> None:
            nonlocal number
            offset = 0
            for piece in pieces:
                rows.append((*piece, number, offset, is_open))
                offset += piece[3]
            number += 1

        def written() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
            rows.clear()
            return batch

        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            ids = memoryview(ids.astype("<u4")).cast("B")
            bounds = bounds.tolist()
            for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                start, piece = 0, 0
                length = (end - begin) % sequence or sequence
                while begin + start < end:
                    own = (doc_id, piece, start, length, bytes(ids[4 * (begin + start):4 * (begin + start + length)]))
                    for closed in bins.add(own, length):
                        write(closed, False)
                    start, piece, length = start + length, piece + 1, sequence
            if rows:
                yield written()
        for left in bins.rest():
            write(left, True)
        if rows:
            yield written()

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean")


def merged_sequences(pieces: DataFrame, sequence: int, open_bins: int) -> DataFrame:
    """Where the content of each open sequence goes when they are packed again (old, sequence_id, base)."""
    left = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used"))
    tasks = 1 + left.count() // REPACKED

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(sequence, open_bins)

        def places(merged: list[tuple[int, int]]) -> pa.RecordBatch:
            bases = [sum(used for _, used in merged[:k]) for k in range(len(merged))]
            return pa.RecordBatch.from_arrays([
                pa.array([old for old, _ in merged]), pa.array([merged[0][0]] * len(merged)), pa.array(bases)],
                ["old", "sequence_id", "base"])

        for batch in batches:
            for old, used in zip(batch.column("sequence_id").to_pylist(), batch.column("used").to_pylist()):
                for closed in bins.add((old, used), used):
                    yield places(closed)
        for merged in bins.rest():
            yield places(merged)

    return (left.repartition(tasks, F.hash("sequence_id")).sortWithinPartitions(F.desc("used"), "sequence_id")
            .mapInArrow(merge, "old long, sequence_id long, base long"))


def pack_best_fit(docs: DataFrame, tokenizer_path: str, end_id: int, sequence: int = 2048,
                  open_bins: int = 256) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``sequence`` tokens.

    Returns a row per piece of a document: doc_id, piece (from 0), start (its first
    token within the document), length, ids (unsigned 32-bit, little-endian),
    sequence_id and offset within the sequence.
    """
    pieces = stored(packed_pieces(docs, tokenizer_path, end_id, sequence, open_bins), "best-fit-pieces")
    columns = [f.name for f in PIECES if f.name != "open"]
    left = pieces.where("open")
    moved = left.withColumnRenamed("sequence_id", "old").join(merged_sequences(left, sequence, open_bins), "old")
    return pieces.where("NOT open").select(*columns).unionByName(
        moved.withColumn("offset", F.col("offset") + F.col("base")).select(*columns))
