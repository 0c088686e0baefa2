"""Packing documents into training sequences whose mixture of sources is controlled.

Every source is a queue of documents.  While sequences are filled, each queue
earns credit in proportion to its share of the mixture; once its credit covers
one grain of tokens, that grain is due, and what is left over is carried on.
So every window holds the target proportions to within a grain of each source,
and no window waits for another one: credits follow from a window's place
alone, which lets any task lay out any stretch of the sequences by itself.

The stream of grains is cut into sequences of equal length, without padding;
only the last one can be shorter.  Null texts count as empty, a null source is
a source of its own, and rows that repeat an id are packed like any other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstone.llm.text import ragged_ranges, stored, text_slices
from quillstone.llm.tokenizing import piece_encoder

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


@dataclass(frozen=True)
class Phase:
    """A stretch of the stream in which the mixture stays the same.

    Source i gives its tokens ``first[i]`` to ``first[i] + tokens[i]``.
    """

    begin: int
    first: tuple[int, ...]
    tokens: tuple[int, ...]


def mixture_phases(totals: list[int], weights: list[float] | None) -> list[Phase]:
    """Split the stream wherever a source runs out.

    Without weights every source has its share of all tokens, and all run out
    together.  With weights the rest share the place of a source that has run
    out; sources without weight come last.
    """
    left, first, begin, phases = list(totals), [0] * len(totals), 0, []
    weights = [float(t) for t in totals] if weights is None else list(weights)
    while any(left):
        active = [w if n else 0.0 for w, n in zip(weights, left)]
        if not any(active):
            active = [float(n) for n in left]
        time = min(n / w for n, w in zip(left, active) if w)
        taken = [min(n, int(w * time)) if w and n > w * time * (1 + 1e-12) else n if w else 0
                 for n, w in zip(left, active)]
        phases.append(Phase(begin, tuple(first), tuple(taken)))
        begin += sum(taken)
        first = [a + b for a, b in zip(first, taken)]
        left = [a - b for a, b in zip(left, taken)]
    return phases


class Layout:
    """Where the tokens of each source lie in the stream."""

    def __init__(self, phases: list[Phase], grain: int, stretch: int = 1 << 19):
        self.phases, self.grain, self.stretch = phases, grain, stretch
        self.places = lru_cache(maxsize=256)(self.place_grains)

    def credit(self, phase: Phase, source: int, k: int) -> int:
        """Tokens that a source has given when stretch k of a phase begins."""
        total = sum(phase.tokens)
        return phase.tokens[source] * min(k * self.stretch, total) // total

    def place_grains(self, number: int, k: int) -> list[tuple[int, np.ndarray]]:
        """For each source: its first token in a stretch, and where in the stream its grains begin."""
        phase = self.phases[number]
        begins = [self.credit(phase, s, k) for s in range(len(phase.tokens))]
        counts = np.array([self.credit(phase, s, k + 1) - b for s, b in enumerate(begins)])
        grains = -(-counts // self.grain)
        source = np.repeat(np.arange(len(counts)), grains)
        nth = ragged_ranges(np.zeros(len(counts), np.int64), grains)
        sizes = np.minimum(self.grain, counts[source] - nth * self.grain)
        due = (nth * self.grain + sizes) / counts[source]
        order = np.lexsort((source, due))
        places = np.empty(len(order), np.int64)
        places[order] = np.cumsum(sizes[order]) - sizes[order]
        places += phase.begin + sum(begins)
        return list(zip(begins, np.split(places, np.cumsum(grains)[:-1])))

    def pieces(self, source: int, start: int, length: int, sequence: int) -> list[tuple[int, int, int]]:
        """Place in the stream, token and length of each piece of ``length`` tokens from ``start``."""
        found: list[tuple[int, int, int]] = []
        at, end = start, start + length
        for number, phase in enumerate(self.phases):
            low, own = phase.first[source], phase.tokens[source]
            k = (max(at - low, 0) * sum(phase.tokens) // own) // self.stretch if own else 0
            while own and at < min(end, low + own):
                while self.credit(phase, source, k + 1) <= at - low:
                    k += 1
                begin, places = self.places(number, k)[source]
                stop = min(end, low + self.credit(phase, source, k + 1))
                while at < stop:
                    grain, inside = divmod(at - low - begin, self.grain)
                    place = int(places[grain]) + inside
                    size = min(self.grain - inside, stop - at, sequence - place % sequence)
                    if found and found[-1][0] + found[-1][2] == place and place % sequence:
                        last = found.pop()
                        found.append((last[0], last[1], last[2] + size))
                    else:
                        found.append((place, at, size))
                    at += size
                k += 1
        return found


def queued_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, width: int) -> DataFrame:
    """Documents as ids, with each one's place in the queue of its source.

    Queues follow the partitions of ``docs``, so no text is moved.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        part, given = TaskContext.get().partitionId(), {}
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            ids = ids.astype(f"<u{width}")
            counts, starts = np.diff(bounds).tolist(), []
            for source, count in zip(batch.column("source").to_pylist(), counts):
                starts.append(given.get(source, 0))
                given[source] = starts[-1] + count
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("source"), pa.array([part] * len(counts)),
                pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["doc_id", "source", "part", "start", "n_tokens", "ids"])

    tokens = stored(docs.select("doc_id", "source", "text").mapInArrow(
        encode, "doc_id long, source string, part long, start long, n_tokens long, ids binary"),
        "packing-tokens")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (tokens.groupBy("part", "source").agg(F.sum("n_tokens").alias("n"))
             .select(F.col("part").alias("of_part"), F.col("source").alias("of_source"), "n",
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    here = (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source"))
    return tokens.join(parts, here).select(
        "doc_id", "source", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, sequence: int = 2048, grain: int = 256,
         weights: dict[str | None, float] | None = None, width: int = 2) -> DataFrame:
    """Pack ``docs`` (doc_id, source, text) into sequences of ``sequence`` tokens.

    ``weights`` gives the target share of each source; by default sources keep
    their shares of all tokens.  Returns a row per piece of a document: doc_id,
    start (its first token within the document), length, ids (unsigned 32-bit,
    little-endian), doc_tokens, sequence_id and offset within the sequence.
    """
    queued = queued_tokens(docs, tokenizer_path, end_id, width)
    # One row per source of the mixture.
    totals = {row.source: row.n for row in queued.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    number = {source: k for k, source in enumerate(sources)}
    phases = mixture_phases([totals[s] for s in sources],
                            None if weights is None else [weights.get(s, 0.0) for s in sources])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = Layout(phases, grain)
        for batch in text_slices(batches, "ids", 8 << 20):
            rows: list[tuple] = []
            for doc_id, source, start, count, ids in zip(*(batch.column(c).to_pylist() for c in (
                    "doc_id", "source", "start", "n_tokens", "ids"))):
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()
                for place, token, size in layout.pieces(number[source], start, count, sequence):
                    token -= start
                    rows.append((doc_id, token, size, ids[4 * token:4 * (token + size)], count,
                                 *divmod(place, sequence)))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), [
                pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PIECES.split(", ")])

    return queued.mapInArrow(cut, PIECES)
