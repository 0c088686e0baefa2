"""How much the sources of each language differ in the words they use.

A term is a run of letters: A to Z in either case, which count as one, and all
characters beyond ASCII.  Every (language, source) gives each term of the
language a smoothed share in billionths; two sources differ by the sum of the
differences of their shares.  All figures are whole numbers and exact.

Terms are counted inside the tasks.  Up to 16 bytes they are packed into one or
two 64-bit words, which a radix sort orders; longer ones are sorted as bytes, in
a bucket for each length.  Runs of equal terms are then counted.

Null languages, sources and texts count as empty text.  Rows that repeat count
each time.  A language without a common term gives sources that don't differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstone.llm.text import LOWER, ragged_ranges, stored, text_bytes, text_slices

IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

#: Shares are counted in parts of this.
WHOLE = 1_000_000_000

#: Bytes of text whose terms are sorted at once.
SORTED_BYTES = 4 << 20


def term_spans(data: np.ndarray, text_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms of all texts start, and their lengths in bytes."""
    inside = np.append(IS_TERM[data], False)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # A text's first byte never continues the text before it.
    begins = text_bounds[1:-1]
    first[begins] = inside[begins]
    last[begins[begins > 0] - 1] = inside[begins[begins > 0] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) - starts + 1


def packed_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Spans of up to eight bytes as 64-bit words that sort like the bytes; no term holds a zero byte."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[starts].view(">u8")[:, 0].astype(np.uint64)
    unused = (8 * (8 - np.clip(lengths, 0, 8))).astype(np.uint64)
    # A shift by 64 bits isn't defined, so it goes in two steps.
    half = unused >> np.uint64(1)
    return words >> half >> (unused - half) << half << (unused - half)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of 64-bit words, found 16 bits at a time from the last ones."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digits = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digits) and (digits != digits[0]).any():
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first one does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def sorted_terms(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Terms in buckets by length: their order, and whether each is another one than that before it."""
    for low, high in ((1, 8), (9, 16)):
        chosen = np.flatnonzero((lengths >= low) & (lengths <= high))
        words = [packed_words(data, starts[chosen] + k, lengths[chosen] - k) for k in range(0, high, 8)]
        order = radix_order(words)
        yield chosen[order], changes(*(word[order] for word in words))
    long = np.flatnonzero(lengths > 16)
    long = long[np.argsort(lengths[long], kind="stable")]
    for chosen in np.split(long, np.flatnonzero(changes(lengths[long]))[1:]):
        if len(chosen):
            size = int(lengths[chosen[0]])
            terms = data[ragged_ranges(starts[chosen], lengths[chosen])].view(f"S{size}")
            order = np.argsort(terms, kind="stable")
            yield chosen[order], changes(terms[order])


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each (lang, source), and in how many documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SORTED_BYTES):
            codes = [batch.column(c).dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
            groups = codes[0].astype(np.int64) * (codes[1].max() + 1) + codes[1]
            # With documents in order of their group, equal terms stay in that order too.
            by_group = np.argsort(groups, kind="stable")
            batch, groups = batch.take(pa.array(by_group)), groups[by_group]
            data, text_bounds = text_bytes(batch.column("text"))
            data = LOWER[data]
            starts, lengths = term_spans(data, text_bounds)
            doc = np.searchsorted(text_bounds, starts, "right") - 1
            found, counts, documents = [], [], []
            for order, new_term in sorted_terms(data, starts, lengths):
                own = doc[order]
                runs = np.flatnonzero(new_term | changes(groups[own]))
                if len(runs):
                    found.append(order[runs])
                    counts.append(np.diff(np.append(runs, len(order))))
                    documents.append(np.add.reduceat((new_term | changes(own)).astype(np.int64), runs))
            if not found:
                continue
            found = np.concatenate(found)
            bounds = np.concatenate([[0], np.cumsum(lengths[found])])
            terms = data[ragged_ranges(starts[found], lengths[found])]
            owners = pa.array(doc[found])
            yield pa.RecordBatch.from_arrays([
                batch.column("lang").take(owners), batch.column("source").take(owners),
                pa.Array.from_buffers(pa.large_string(), len(found), [
                    None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(terms)]).cast(pa.string()),
                pa.array(np.concatenate(counts), pa.int64()), pa.array(np.concatenate(documents), pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    return (docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(n: str, total: str, terms: str) -> F.Column:
    """The smoothed share of a term, in billionths, as a whole number from 1."""
    return F.expr(f"1 + (CAST({n} + 5 AS DECIMAL(19, 0)) * {WHOLE}) DIV CAST({total} + 5 * {terms} AS DECIMAL(19, 0))")


def pair_differences(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language, the summed differences of their shares (lang, source, item, value).

    The report has a row for every pair of sources, so the sources fit in memory.
    """
    places: dict[str, dict[str, int]] = {}
    absent: dict[str, list[int]] = {}
    for row in groups.where("terms > 0").withColumn("p", share("0", "total", "terms")).collect():
        places.setdefault(row.lang, {})[row.source] = len(places.get(row.lang, {}))
        absent.setdefault(row.lang, []).append(row.p)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in set(langs):
                    rows = part.filter(pa.array(langs == lang)).column("shares")
                    shares = np.tile(np.array(absent[lang]), (len(rows), 1))
                    entries = rows.flatten()
                    at = [places[lang][source] for source in entries.field("source").to_pylist()]
                    shares[np.repeat(np.arange(len(rows)), np.diff(rows.offsets.to_numpy())), at] = entries.field("p")
                    total = sums.setdefault(lang, np.zeros((len(absent[lang]),) * 2, np.int64))
                    for k in range(len(total)):
                        total[k] += np.abs(shares - shares[:, k:k + 1]).sum(axis=0)
        for lang, total in sums.items():
            names = list(places[lang])
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * total.size), pa.array([a for a in names for _ in names]), pa.array(names * len(names)),
                pa.array(total.ravel())], ["lang", "source", "item", "value"])

    shares = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("shares"))
    return (shares.select("lang", "shares").mapInArrow(add, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source).

    Only terms in at least ``least_docs`` documents of a language count.  Returns
    (lang, source, part, item, value, rank).  In part ``pair`` the item is another
    source of the language and the value how much the two differ.  In part
    ``term`` it is one of the ``top_terms`` terms whose share in the source exceeds
    that in the whole language most, and by how much.  Ranks start at 1, ties in
    order of the item's UTF-8 bytes.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    of_term = Window.partitionBy("lang", "term")
    terms = stored(term_counts(texts).select(
        "lang", "source", "term", "n", F.sum("docs").over(of_term).alias("lang_docs"),
        F.sum("n").over(of_term).alias("lang_n")).where(F.col("lang_docs") >= least_docs), "common-terms")

    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = terms.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = stored(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["total", "lang_total", "terms"]), "source-totals")
    shares = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total", "terms").alias("p"),
        share("lang_n", "lang_total", "terms").alias("q"))

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source != item")
             .join(pair_differences(shares, groups), ["lang", "source", "item"], "left").na.fill(0, ["value"]))
    typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(*columns)
            .unionByName(typical.withColumn("part", F.lit("term")).withColumn("rank", rank)
                         .where(F.col("rank") <= top_terms).select(*columns)))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                     coalesce(text, '') AS text FROM documents),
     found AS (SELECT id, lang, source, unnest(regexp_extract_all(
                 translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                 '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
     kept AS (SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT id) >= 30),
     sizes AS (SELECT lang, count(*) AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY ALL),
     sources AS (SELECT DISTINCT lang, source FROM docs),
     counts AS (SELECT lang, source, term, count(*) AS n FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL),
     totals AS (SELECT lang, source, sum(n)::HUGEINT AS total FROM counts GROUP BY ALL),
     p AS (SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n,
                  1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 5)) // (coalesce(t.total, 0) + 5 * z.v) AS p,
                  1 + (1000000000::HUGEINT * (k.n + 5)) // (z.total + 5 * z.v) AS q
           FROM sources s JOIN kept k USING (lang) JOIN sizes z USING (lang)
           LEFT JOIN totals t ON t.lang = s.lang AND t.source = s.source
           LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
     sums AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
              FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL),
     items AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
               FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
               LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
               UNION ALL
               SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(row_number() OVER (
         PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS INTEGER) AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
