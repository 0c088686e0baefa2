"""Near duplicates by similarity sketches, banding and exact verification.

A document's sketch has a fixed number of coordinates.  In each round every
shingle is thrown into one of them by a hash, and an empty coordinate keeps the
smallest value it gets; after as many rounds as there are coordinates, round k
throws all shingles into coordinate k.  So every coordinate fills, however short
the text, and two sketches agree in a share of coordinates that is concentrated
around the similarity of their texts.

Documents that agree in a whole band of coordinates are candidates.  Each band's
group is first compared with its smallest document.  Where that leaves several
components in a group, members of different components are compared with each
other, the most similar sketches first.  All links are confirmed on full shingle
sets.

Documents with equal sets are linked without comparison.  Null and empty texts
have no shingles and are linked with nothing; texts shorter than a shingle are
one shingle.  Of rows that repeat an id with different texts one takes part in
links; rows with a null id have no component and are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.llm.text import mixed, shingle_hashes, split_words, stored, text_slices
from quillstone.operators.graph import member_components

#: Bands of a sketch, and coordinates in each.  Texts with similarity 0.8 share
#: a band with a probability of 0.999997.
BANDS, BAND_SIZE = 32, 5
COORDINATES = BANDS * BAND_SIZE

#: Sketches may agree in this much less than the similarity asked for, which is about four
#: standard deviations.
SLACK = 0.13

#: Members of a band's group that are compared in one task.
TILE = 1000


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in ascending order, and the bounds of each text's."""
    words = split_words(texts)
    hashes = words.hashes()
    sets = [np.unique(shingle_hashes(hashes[a:b], size)) for a, b in zip(words.bounds, words.bounds[1:])]
    return (np.concatenate([*sets, np.zeros(0, np.uint64)]),
            np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]))


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``COORDINATES`` values per set; rows of empty sets are zero."""
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    sketch = np.zeros((count, COORDINATES), np.uint64)
    empty = np.repeat(np.diff(bounds)[:, None] > 0, COORDINATES, 1)
    for turn in range(2 * COORDINATES):
        if len(owner) == 0:
            break
        thrown = mixed(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        places = ((thrown >> np.uint64(40)) % np.uint64(COORDINATES)).astype(np.int64)
        if turn >= COORDINATES:
            places[:] = turn - COORDINATES
        open_places = np.flatnonzero(empty[owner, places])
        # Written in descending order, so that the smallest value stays.
        order = open_places[np.argsort(thrown[open_places])[::-1]]
        sketch[owner[order], places[order]] = thrown[order]
        empty[owner[order], places[order]] = False
        unfinished = empty.any(1)[owner]
        shingles, owner = shingles[unfinished], owner[unfinished]
    return sketch


def describe(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a name of the shingle set, band keys, and the sketch in short form."""
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, bounds = distinct_shingles(batch.column("text"), size)
            sketch = sketches(shingles, bounds)
            keys = np.zeros((len(sketch), BANDS), np.uint64)
            for k in range(BAND_SIZE):
                keys = mixed(keys * np.uint64(3) + sketch[:, k::BAND_SIZE])
            short = mixed(sketch).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(bounds)),
                pa.array([xxhash.xxh3_128_digest(shingles[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])],
                         pa.binary()),
                pa.array([k.tobytes() for k in keys], pa.binary()),
                pa.array([s.tobytes() for s in short], pa.binary())],
                ["doc_id", "n_shingles", "set_name", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        summary, "doc_id long, n_shingles long, set_name binary, bands binary, sketch binary")


def band_groups(sets: DataFrame) -> DataFrame:
    """(band, doc_id) wherever at least two sets agree in a band."""
    bands = sets.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.concat(F.chr(k + 32).cast("binary"), F.substring("bands", k * 8 + 1, F.lit(8))))).alias("band"))
    shared = stored(bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
                    .where("n > 1"), "shared-bands")
    return stored(bands.join(shared, "band"), "band-groups")


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles) with the full shingle sets of the documents in ``ids``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, bounds = distinct_shingles(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["doc_id", "shingles"])

    return stored(docs.join(ids.hint("merge"), "doc_id", "left_semi").select("doc_id", "text")
                  .mapInArrow(sets, "doc_id long, shingles binary"), "shingle-sets")


def similar(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two sorted sets have ``percent`` percent of their elements in common."""
    both = np.frombuffer(a + b, np.uint64)
    both = np.sort(both, kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "in_a"):
            linked = [similar(a, b, percent) for a, b in zip(batch.column("in_a").to_pylist(),
                                                             batch.column("in_b").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(linked, pa.bool_()))

    return stored(pairs.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
                  .mapInArrow(compare, "a long, b long"), "links")


def links_between_components(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of a band's group that are in different components.

    ``members`` has band, doc_id, component, n_shingles, sketch, shingles and the
    number of tiles of the group.  Every pair of tiles is compared in a task of its
    own, and every pair of documents only in the first band that they share.  Pairs
    whose components have been linked meanwhile need no comparison.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    others = F.sequence(F.lit(0), F.col("tiles") - 1)
    tiled = (members.withColumn("own", own).withColumn("other", F.explode(others))
             .select("band", "doc_id", "component", "n_shingles", "sketch", "shingles",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    least = (percent / 100 - SLACK) * COORDINATES

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, component = group["doc_id"].to_numpy(), group["component"].to_numpy().copy()
        counts, shingles = group["n_shingles"].to_numpy(), group["shingles"].to_pylist()
        band = group["band"][0].as_py()[0] - 32
        sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
        links = []
        for k in range(1, len(ids)):
            possible = np.flatnonzero((component[:k] != component[k]) & (100 * counts[:k] >= percent * counts[k])
                                      & (100 * counts[k] >= percent * counts[:k]))
            equal = sketch[possible] == sketch[k]
            agree = equal.sum(1)
            near = np.flatnonzero(agree >= least)
            first = equal[near].reshape(-1, BANDS, BAND_SIZE).all(2).argmax(1) == band
            near = near[first]
            for other in possible[near[np.argsort(-agree[near], kind="stable")]]:
                if component[other] != component[k] and similar(shingles[other], shingles[k], percent):
                    links.append((ids[other], ids[k]))
                    component[component == component[k]] = component[other]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return stored(tiled.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long"), "more-links")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component) of all linked documents."""
    edges = links.select(F.explode(F.array("a", "b")).alias("doc_id"), F.col("a").alias("hub"))
    return member_components(edges, "doc_id", ["hub"]).select("doc_id", "component")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of ``size``-word shingles are similar.

    Two documents are linked if their shingles in common are at least ``percent``
    percent of all their shingles.  Returns doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to) and kept (whether that is the document).
    """
    rows = stored(describe(docs, size), "document-sketches")
    filled = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(filled.groupBy("set_name").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"))
        .groupBy("doc_id").agg(F.min(F.struct("set_name", "n_shingles", "bands", "sketch")).alias("s"))
        .select("doc_id", "s.*"), "distinct-sets")
    groups = band_groups(sets)
    sizes = sets.select("doc_id", "n_shingles")
    near = (groups.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
            .join(sizes.toDF("a", "in_a"), "a").join(sizes.toDF("b", "in_b"), "b")
            .where(100 * F.least("in_a", "in_b") >= percent * F.greatest("in_a", "in_b")).select("a", "b"))
    full = full_sets(docs, groups.select("doc_id").distinct(), size)
    links = confirmed(near, full, percent)
    found = stored(components(links), "components")
    labelled = (groups.join(found, "doc_id", "left")
                .select("band", "n", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    open_bands = stored(labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low < high").select("band"), "open-bands")
    members = (labelled.join(open_bands, "band").join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
               .join(full, "doc_id").withColumn("tiles", F.ceil(F.col("n") / TILE).cast("int")))
    more = links_between_components(members, percent)
    if not more.isEmpty():
        found = stored(components(links.union(more)), "components")
    names = stored(sets.select("set_name", F.col("doc_id").alias("first"))
                   .join(found.withColumnRenamed("doc_id", "first"), "first", "left")
                   .select("set_name", F.coalesce("component", "first").alias("component")), "set-components")
    linked = filled.select("doc_id", "n_shingles", "set_name").join(names, "set_name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    alone = rows.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
