"""Token-id files: one Zstandard frame per document, all with one shared dictionary.

A shard file holds a header, one frame per document and an index::

    b"TOKENS01" | dictionary hash, 8 bytes | id width, 1 byte | frames ... |
    index (Arrow: doc_id, offset, n_tokens) | offset of the index, 8 bytes | b"TOKENS01"

The dictionary is trained on serialised id arrays, so that even a document of a
few dozen tokens compresses well by itself and can be read alone: its frame's
place is in the index.  The header's hash tells a reader which dictionary the
frames need.

Null texts count as empty: they hold the end id only.  Rows are in ascending
order of doc_id, null ids first; rows that repeat an id are all kept.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstone.llm.text import text_slices
from quillstone.llm.tokenizing import piece_encoder
from quillstone.session import fresh_dir

MAGIC = b"TOKENS01"
#: Layout of the header and of the footer.
HEADER, FOOTER = "<8sQB", "<Q8s"

#: Bytes of text that are encoded together; pieces that repeat among them are looked up once.
ENCODED_BYTES = 4 << 20

#: Bytes that a reader takes from a shard at once.
READ_BYTES = 8 << 20


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int, width: int,
                     size: int = 64 << 10, documents: int = 1500,
                     longest: int = 20_000) -> bytes:
    """A Zstandard dictionary for serialised id arrays; empty if there is too little text.

    It is trained on at most ``documents`` documents of up to ``longest``
    characters, drawn evenly from all of them by a hash.  It only changes how
    well frames compress, never what they hold.
    """
    sample = (docs.where(F.char_length("text") <= longest)
              .orderBy(F.xxhash64("doc_id", "text")).limit(documents))

    def serialised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            ids = ids.astype(f"<u{width}")
            arrays = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(arrays, pa.binary())], ["ids"])

    samples = [row.ids for row in sample.mapInArrow(serialised, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, width: int = 2,
                      folder: str | None = None) -> str:
    """Encode ``docs`` (doc_id, text) into shard files in ascending order of doc_id.

    Returns the folder, which gets the tables ``shards`` (one row per file) and
    ``dictionary`` beside the files.  ``width`` is the size of a stored id in
    bytes.  A task that is run again writes another file; only the files that
    ``shards`` names belong to the result.
    """
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "token-files")
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer_path, end_id, width)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        part = TaskContext.get().partitionId()
        system, path = FileSystem.from_uri(folder)
        name = f"{part:07d}-{uuid.uuid4().hex[:12]}.tokens"
        system.create_dir(path, recursive=True)
        doc_ids, offsets, counts, place = [], [], [], struct.calcsize(HEADER)
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(struct.pack(HEADER, MAGIC, xxhash.xxh3_64_intdigest(dictionary), width))
            for batch in text_slices(batches, limit=ENCODED_BYTES):
                ids, bounds = encoder.encode(batch.column("text"), end_id)
                ids = ids.astype(f"<u{width}")
                frames = [compressor.compress(ids[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
                out.write(b"".join(frames))
                sizes = np.fromiter(map(len, frames), np.int64, len(frames))
                doc_ids.append(batch.column("doc_id"))
                offsets.append(place + np.cumsum(sizes) - sizes)
                counts.append(np.diff(bounds))
                place += int(sizes.sum())
            if not doc_ids:
                return
            index = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(doc_ids), pa.array(np.concatenate(offsets)),
                 pa.array(np.concatenate(counts))], ["doc_id", "offset", "n_tokens"])
            with pa.ipc.new_stream(out, index.schema) as stream:
                stream.write_batch(index)
            out.write(struct.pack(FOOTER, place, MAGIC))
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "documents": [len(index)],
                                          "tokens": [int(np.concatenate(counts).sum())]})

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write_shard, "part long, file string, documents long, tokens long")
     .write.parquet(f"{folder}/shards"))
    spark.createDataFrame([(dictionary,)], "dictionary binary").coalesce(1).write.parquet(
        f"{folder}/dictionary")
    return folder


class TokenShard:
    """One open shard file; ``shard[k]`` reads the ids of its k-th document alone."""

    def __init__(self, folder: str, name: str, dictionary: bytes):
        system, path = FileSystem.from_uri(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        size = self.file.size()
        self.end, magic = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        first, digest, self.width = struct.unpack(HEADER, self.file.read_at(struct.calcsize(HEADER), 0))
        if magic != MAGIC or first != MAGIC:
            raise ValueError(f"{name} is not a whole token file")
        if digest != xxhash.xxh3_64_intdigest(dictionary):
            raise ValueError(f"{name} was written with another dictionary")
        index = self.file.read_at(size - struct.calcsize(FOOTER) - self.end, self.end)
        self.index = pa.ipc.open_stream(index).read_next_batch()
        self.bounds = np.append(self.index.column("offset").to_numpy(), self.end)
        self.decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, frame: bytes) -> np.ndarray:
        return np.frombuffer(self.decompressor.decompress(frame), f"<u{self.width}").astype("<u4")

    def __getitem__(self, k: int) -> np.ndarray:
        return self.ids(self.file.read_at(int(self.bounds[k + 1] - self.bounds[k]), int(self.bounds[k])))

    def runs(self) -> Iterator[tuple[int, list[np.ndarray]]]:
        """All documents in order, read in runs of neighbours: the first one's number and ids."""
        start = 0
        while start < len(self.index):
            limit = self.bounds[start] + READ_BYTES
            stop = max(start + 1, int(np.searchsorted(self.bounds, limit, "right")) - 1)
            base = int(self.bounds[start])
            data = self.file.read_at(int(self.bounds[stop]) - base, base)
            yield start, [self.ids(data[a - base:b - base])
                          for a, b in zip(self.bounds[start:stop], self.bounds[start + 1:stop + 1])]
            start = stop


def read_dictionary(spark: SparkSession, folder: str) -> bytes:
    """The dictionary that all frames of a folder share."""
    return bytes(spark.read.parquet(f"{folder}/dictionary").first().dictionary)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds them as
    little-endian unsigned 32-bit integers.
    """
    dictionary = read_dictionary(spark, folder)
    shards = spark.read.parquet(f"{folder}/shards")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    files = max(1, shards.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(folder, row["file"], dictionary)
                start = row["start"]
                for first, documents in shard.runs():
                    counts = np.fromiter(map(len, documents), np.int64, len(documents))
                    yield pa.RecordBatch.from_arrays([
                        shard.index.column("doc_id").slice(first, len(documents)),
                        pa.array(start + np.cumsum(counts) - counts), pa.array(counts),
                        pa.array([d.tobytes() for d in documents], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    start += int(counts.sum())

    return (shards.select("file", "start").repartition(files)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
