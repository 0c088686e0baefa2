"""WARC archives of web pages with a two-level capture index.

Every record is a gzip member of its own, so it can be read by its byte range.
Captures are indexed by URL with the host reversed (``com,example)/path``), so
that a site's pages are neighbours.  Index lines are sorted and kept in
compressed blocks; each index file ends with a sparse directory that holds the
first key of every block.  A lookup searches the directory, then one block, and
then reads only the records it found.

Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with
the smallest page_id is stored in full, the others as revisits that refer to it.
Null html counts as an empty payload, a null URL has the empty key; pages that
repeat an id or a URL are all archived.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.llm.text import stored, text_slices
from quillstone.session import fresh_dir

REVISIT_BYTES = 100

#: Index lines in a compressed block.
BLOCK_LINES = 2000

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: str | None) -> str:
    """The URL with its host reversed and without scheme, user, ``www.`` and fragment."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def urn_page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or with a revisit if there is a page to refer to."""
    revisit = refers_to is not None
    body = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {page_urn(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {page_urn(refers_to)}"]
    data = "\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of a record."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of all pages whose payload an earlier page has too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = stored(pages.where(F.octet_length("html") >= REVISIT_BYTES)
                     .select("page_id", F.sha2(payload, 256).alias("digest")), "page-digests")
    first = stored(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                                 F.count(F.lit(1)).alias("pages"))
                   .where("pages > 1").drop("pages"), "repeated-payloads")
    return (digests.join(first, "digest").where("page_id != refers_to")
            .select("page_id", "refers_to").distinct())


def write_archive(pages: DataFrame, folder: str | None = None,
                  date: str = "1970-01-01T00:00:00Z") -> str:
    """Archive ``pages`` (page_id, url, html) and index the captures; returns the folder.

    A task that is run again writes another file; only files that the index or
    the table ``index`` name belong to the archive.
    """
    folder = folder or fresh_dir(pages.sparkSession, "web-archive")
    rows = pages.select("page_id", "url", "html").join(revisits(pages).hint("merge"), "page_id", "left")

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, place = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in text_slices(batches, "html"):
                lines = []
                for row in batch.to_pylist():
                    payload = (row["html"] or "").encode()
                    member = record(row["page_id"], row["url"], payload,
                                    hashlib.sha256(payload).hexdigest(), row["refers_to"], date)
                    out.write(member)
                    lines.append({"key": url_key(row["url"]), "page_id": row["page_id"], "file": name,
                                  "offset": place, "length": len(member)})
                    place += len(member)
                yield pa.RecordBatch.from_pylist(lines, pa.schema([
                    ("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                    ("offset", pa.int64()), ("length", pa.int64())]))

    captures = stored(rows.mapInArrow(
        write_records, "key string, page_id long, file string, offset long, length long"), "captures")

    def write_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        name, place, lines, directory = f"{uuid.uuid4().hex}.index", 0, [], []
        last = ""
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            def flush() -> None:
                nonlocal place
                block = zlib.compress("\n".join(json.dumps(line) for line in lines).encode())
                directory.append([lines[0][0], place, len(block)])
                place += out.write(block)
                lines.clear()

            for batch in batches:
                for row in batch.to_pylist():
                    lines.append([row["key"], row["file"], row["offset"], row["length"]])
                    last = row["key"]
                    if len(lines) == BLOCK_LINES:
                        flush()
            if lines:
                flush()
            if not directory:
                return
            sparse = zlib.compress(json.dumps(directory).encode())
            out.write(sparse + struct.pack("<QQ", place, len(sparse)))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name],
                                          "first_key": [directory[0][0]], "last_key": [last]})

    (captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(write_index, "part long, file string, first_key string, last_key string")
     .write.parquet(f"{folder}/index"))
    return folder


#: Captures that a lookup holds at once.
CAPTURES = 10_000


class IndexFile:
    """One index file, of which only the directory and the blocks asked for are read."""

    def __init__(self, folder: str, name: str):
        system, path = FileSystem.from_uri(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        size = self.file.size()
        place, length = struct.unpack("<QQ", self.file.read_at(16, size - 16))
        self.directory = json.loads(zlib.decompress(self.file.read_at(length, place)))
        self.firsts = [first for first, _, _ in self.directory]
        self.number, self.lines = -1, []

    def block(self, number: int) -> list[list]:
        if number != self.number:
            _, place, length = self.directory[number]
            text = zlib.decompress(self.file.read_at(length, place)).decode()
            self.number, self.lines = number, [json.loads(line) for line in text.split("\n")]
        return self.lines

    def find(self, key: str) -> Iterator[list]:
        """All captures of a key: file, offset and length."""
        for number in range(max(0, bisect_left(self.firsts, key) - 1), len(self.firsts)):
            if self.firsts[number] > key:
                return
            lines = self.block(number)
            for line in lines[bisect_left(lines, key, key=lambda x: x[0]):]:
                if line[0] != key:
                    return
                yield line[1:]


def capture_batches(captures: Iterator[list]) -> Iterator[pa.RecordBatch]:
    """Captures as they are found, a bounded number at a time, however many one key has."""
    while found := list(islice(captures, CAPTURES)):
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
            ["file", "offset", "length"])


def find_captures(keys: DataFrame, folder: str) -> DataFrame:
    """The captures (file, offset, length) of every distinct ``key``."""
    # One row per index file.
    parts = keys.sparkSession.read.parquet(f"{folder}/index").orderBy("part").collect()
    files, lasts = [(p.file, p.first_key) for p in parts], [p.last_key for p in parts]

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        opened: dict[str, IndexFile] = {}
        for batch in batches:
            for key in batch.column("key").to_pylist():
                for name, first in files[bisect_left(lasts, key):]:
                    if first > key:
                        break
                    if name not in opened:
                        opened = {name: IndexFile(folder, name)}
                    yield from opened[name].find(key)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return capture_batches(captures(batches))

    return (keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
            .mapInArrow(search, "file string, offset long, length long"))


def page_keys(pages: DataFrame) -> DataFrame:
    """The index key of every page's URL."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(url_key, batch.column("url").to_pylist()), pa.string())], ["key"])

    return pages.select("url").mapInArrow(keys, "key string")


def read_captures(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read records by their ranges: page_id, url, record_type, refers_to, digest, size and payload."""
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        name, file = "", None
        for batch in text_slices(batches, "file", 16 << 10):
            rows = []
            for capture in batch.to_pylist():
                if capture["file"] != name:
                    name = capture["file"]
                    file = system.open_input_file(f"{path}/{name}")
                fields, payload = parse_record(file.read_at(capture["length"], capture["offset"]))
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{name} is damaged at {capture['offset']}")
                refers = fields.get("WARC-Refers-To")
                rows.append((urn_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"),
                             int(fields["X-Payload-Length"]), digest, kind,
                             urn_page(refers) if refers else None,
                             payload if payloads and kind == "response" else None))
            columns = zip(*rows)
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                             [f.split()[0] for f in schema.split(", ")])

    return captures.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def read_archive(pages: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Look up the URLs of ``pages`` and read all their captures back."""
    return read_captures(find_captures(page_keys(pages), folder), folder, payloads)
