"""Splitting Arrow columns of text into words, and storing intermediate tables.

Words are the runs of characters other than ``[\\x20\\x09-\\x0D]``, with A-Z
lower-cased.  A batch is split on its UTF-8 bytes as a whole; every distinct
word is then hashed once, so that frequent words cost next to nothing.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.session import fresh_dir

#: Bytes of text that one vectorised step works on.
SLICE_BYTES = 1 << 20

#: Bytes of rows that Spark hands to a Python worker at a time.
BATCH_BYTES = 8 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@lru_cache(maxsize=1)
def resident(make: Callable[..., Any], *arguments: Any) -> Any:
    """An object that a worker process keeps from task to task.

    Another one takes its place, so that what one kind of work has gathered
    doesn't stay in memory during the next.
    """
    return make(*arguments)


@dataclass
class Words:
    """The words of several texts: text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of every word of the vocabulary, equal in every process."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """The hash of every word of the texts."""
        return self.word_hashes()[self.codes]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    # Workers live on between tasks; what Arrow has freed goes back to the machine.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and the bounds of each text; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def spans_as_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Neighbouring byte spans as an Arrow array that shares their memory."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)])


def split_words(texts: pa.Array) -> Words:
    """The lower-cased words of all texts, as codes into their common vocabulary."""
    data, text_bounds = text_bytes(texts)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = text_bounds[:-1][text_bounds[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    kept_before = np.concatenate([[0], np.cumsum(inside)])
    word_bounds = np.append(kept_before[starts], kept_before[-1])
    words = spans_as_array(LOWER[data[inside]], word_bounds).dictionary_encode()
    return Words(words.indices.to_numpy(), words.dictionary, np.searchsorted(starts, text_bounds))


#: Arrow types by the names that Spark gives them.
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary()}


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches, one at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def record_batches(rows: Iterable[tuple], schema: str, size: int = 4000) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of a schema such as ``id long, text string``; few at a time where texts are long."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    fields = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in zip(names, kinds)])
    texts = [k for k, kind in enumerate(kinds) if kind in ("string", "binary")]

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)

    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(row[k] or "") for k in texts)
        if len(held) == size or length > 1 << 23:
            yield batch(held)
            held, length = [], 0
    if held:
        yield batch(held)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, as SplitMix64 does."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; fewer words count as one run, none as no run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    hashes = words[:len(words) - size + 1]
    for k in range(1, size):
        hashes = mixed(hashes * np.uint64(3) + words[k:len(words) - size + 1 + k])
    return mixed(hashes + np.uint64(size))


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def hand_over_in_small_batches(spark: SparkSession) -> None:
    """Make Spark hand rows to Python workers a few megabytes at a time.

    By default a batch holds 10,000 rows, which for texts is often a whole partition,
    once in Spark's memory and once in the worker's.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


#: The folders that ``stored`` has made for the result that ``settled`` is waiting for.
FOLDERS: ContextVar[list[str]] = ContextVar("folders")


def stored(rows: DataFrame, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` below the shared folder and read them back, which cuts their lineage."""
    path = fresh_dir(rows.sparkSession, label)
    FOLDERS.get([]).append(path)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settled(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store the rows that ``make`` returns, and remove all that it has stored on the way to them."""
    outer = FOLDERS.set([])
    try:
        rows = make()
        on_the_way = list(FOLDERS.get())
        rows = stored(rows, label)
    finally:
        FOLDERS.reset(outer)
    for folder in on_the_way:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    # Spark removes the files of a shuffle once the driver has collected its plan.
    gc.collect()
    spark._jvm.System.gc()
    return rows


def id_remainder(column: str, divisor: int) -> F.Column:
    """The CRC-32 of an id written as text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor
