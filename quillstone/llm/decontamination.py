"""Finding passages of benchmark items in documents.

A window as long as the item slides over a document.  Windows and items are
compared by SimHash fingerprints of their word shingles.  The 64 bits are cut
into blocks, and a table says for every value of a block which items are near it
there; a fingerprint within the radius of an item's must be near it in at least
one block, so no such item is missed.  What is found is then confirmed by the
weighted similarity of the shingles themselves: the sum of the smaller counts
over the sum of the larger ones.

Windows that share no shingle with any item have similarity 0 and aren't
fingerprinted.  Upper and lower case count as equal.  Null and empty texts match nothing; items of fewer words than a
shingle are one shingle; repeated items and documents are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.llm.text import shingle_hashes, split_words, text_slices

#: Fingerprints of similar texts differ in at most this many of 64 bits.
RADIUS = 20

#: Blocks that a fingerprint is cut into, of eight bits each.
BLOCKS = 8

#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 10_000

BITS = np.arange(64, dtype=np.uint64)


def bit_votes(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle."""
    return ((shingles[:, None] >> BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(votes: np.ndarray) -> np.ndarray:
    """The fingerprint of each row of summed votes, as the values of its blocks."""
    return np.packbits(votes > 0, 1, "little")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted similarity of two bags of shingles."""
    keys, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(inverse[:len(a)], minlength=len(keys))
    in_b = np.bincount(inverse[len(a):], minlength=len(keys))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class ItemIndex:
    """Fingerprints of benchmark items, searchable by block."""

    def __init__(self, item_ids: list[int | None], words: list[np.ndarray], size: int):
        self.size, self.item_ids = size, item_ids
        self.shingles = [shingle_hashes(w, size) for w in words]
        self.lengths = np.array([len(w) for w in words])
        self.known = np.unique(np.concatenate(self.shingles))
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.known & np.uint64(len(self.filter) - 1)] = True
        self.prints = np.concatenate([fingerprints(bit_votes(s).sum(0)[None]) for s in self.shingles])
        #: For each length: its items, and for each value of each block which of them are near.
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        values = np.arange(256, dtype=np.uint8)[:, None]
        for length in np.unique(self.lengths).tolist():
            items = np.flatnonzero(self.lengths == length)
            near = [np.bitwise_count(values ^ self.prints[items, b]) <= RADIUS // BLOCKS for b in range(BLOCKS)]
            self.by_length[length] = items, np.stack(near)

    def known_places(self, shingles: np.ndarray) -> np.ndarray:
        """Where shingles stand that some item has too."""
        places = np.flatnonzero(self.filter[shingles & np.uint64(len(self.filter) - 1)])
        nearest = np.minimum(np.searchsorted(self.known, shingles[places]), len(self.known) - 1)
        return places[self.known[nearest] == shingles[places]]

    def search(self, words: np.ndarray, threshold: float) -> dict[int, tuple[float, int]]:
        """The best similarity and its place for each item found in a text."""
        found: dict[int, tuple[float, int]] = {}
        for size in sorted({min(self.size, length) for length in self.by_length}):
            counts = [n - size + 1 for n in self.by_length if min(self.size, n) == size <= n <= len(words)]
            shingles = shingle_hashes(words, size)
            places = self.known_places(shingles)
            if not counts or len(places) == 0:
                continue
            # Stretches of text that windows with a known shingle can reach.
            reach = max(counts)
            for run in np.split(places, np.flatnonzero(np.diff(places) > reach) + 1):
                first = max(0, int(run[0]) - reach + 1)
                last = min(len(shingles), int(run[-1]) + reach)
                for low in range(first, last, 20_000):
                    part = shingles[low:min(last, low + 20_000 + reach)]
                    votes = np.concatenate([np.zeros((1, 64), np.int32), bit_votes(part).cumsum(0, np.int32)])
                    for count in counts:
                        if count <= len(part):
                            self.compare(part, low, votes, count, count + size - 1, threshold, found)
        return found

    def compare(self, shingles: np.ndarray, low: int, votes: np.ndarray, count: int, length: int,
                threshold: float, found: dict[int, tuple[float, int]]) -> None:
        """Compare all windows of ``count`` shingles with the items of their length."""
        prints = fingerprints(votes[count:] - votes[:-count])
        items, near = self.by_length[length]
        close = reduce(np.logical_or, (near[b][prints[:, b]] for b in range(BLOCKS)))
        windows, which = np.nonzero(close)
        apart = np.bitwise_count(prints[windows] ^ self.prints[items[which]]).sum(1)
        for k in np.flatnonzero(apart <= RADIUS):
            item, start = int(items[which[k]]), int(windows[k])
            best = found.get(item, (0.0, 0))[0]
            if best < 1:
                match = similarity(shingles[start:start + count], self.shingles[item])
                if match >= threshold and match > best:
                    found[item] = match, low + start


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) with passages of ``items`` (item_id, text).

    Returns doc_id, item_id, similarity, and the passage's first word and its
    number of words.  Items are taken in passes of bounded size, so any number
    of them can be searched for.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long, words long"
    items = items.select("item_id", "text")
    passes = -(-items.count() // ITEMS_PER_PASS)
    results = [docs.sparkSession.createDataFrame([], schema)]
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        words = split_words(pc.utf8_lower(pa.array([row.text for row in rows], pa.string())))
        hashes = words.hashes()
        texts = [hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        kept = [k for k, text in enumerate(texts) if len(text)]
        if not kept:
            continue
        results.append(search_pass(docs, [rows[k].item_id for k in kept], [texts[k] for k in kept],
                                   threshold, size, schema))
    return reduce(DataFrame.unionByName, results)


def search_pass(docs: DataFrame, item_ids: list[int | None], texts: list[np.ndarray],
                threshold: float, size: int, schema: str) -> DataFrame:
    """Search all documents for one bounded set of items."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(item_ids, texts, size)
        sizes = {min(size, n) for n in index.by_length}
        for batch in text_slices(batches):
            words = split_words(pc.utf8_lower(batch.column("text")))
            hashes, rows = words.hashes(), []
            hits = np.zeros(len(hashes) + 1, np.int64)
            for n in sizes if len(hashes) else ():
                # Shingles that span two texts only cost a needless look.
                hits[1 + index.known_places(shingle_hashes(hashes, n))] = 1
            per_text = np.diff(np.cumsum(hits)[words.bounds])
            for k in np.flatnonzero(per_text):
                text = hashes[words.bounds[k]:words.bounds[k + 1]]
                for item, (match, start) in index.search(text, threshold).items():
                    rows.append((batch.column("doc_id")[int(k)].as_py(), item_ids[item], match, start,
                                 int(index.lengths[item])))
            if rows:
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)],
                                                 [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(search, schema)
