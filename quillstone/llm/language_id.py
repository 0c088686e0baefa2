"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A run of three letters is
the product of its letters' vectors, each rotated by its place in the run; a
text is the sum of its runs; a language is the sum of its labelled texts.  A
text gets the language whose vector has the largest cosine with its own.

Texts are lower-cased; all but letters counts as one gap between words, and texts
begin and end with one.  A text that is null or has no letter gets ``und`` and the
score 0; of equally close languages the first in alphabetical order is taken.  Rows
without a language or a letter teach nothing.

Texts of any length are read whole.  Vectors of runs are made for a few thousand
runs at a time, so texts with very many different runs take no more memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillstone.llm.text import resident, text_slices

#: Length of the vectors.
DIMENSIONS = 1024

#: Letters beyond this many share vectors by their code point's remainder.
LETTER_VECTORS = 1 << 13

UNKNOWN = "und"


#: Distinct runs whose vectors are in memory at once, and texts whose sums are.
GROUP = 4096


class Letters:
    """Which characters are letters, and three tables of their vectors: rotated twice, once and not at all."""

    def __init__(self):
        self.known = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
        vectors = np.random.default_rng(20).integers(0, 2, (LETTER_VECTORS, DIMENSIONS), np.int8) * 2 - 1
        self.rotated = [np.roll(vectors, turns, 1).astype(np.int8) for turns in (2, 1, 0)]

    def runs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All runs of three letters, with gaps as letters but in the middle, and the text of each."""
        lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
        points = np.frombuffer("\0".join(["", *lowered.to_pylist(), ""]).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(-1, len(texts)), np.append(1, pc.utf8_length(lowered).to_numpy() + 1))
        letter = self.known[points]
        kept = letter | np.concatenate([[True], letter[:-1]])
        codes = np.where(letter, points % (LETTER_VECTORS - 1) + 1, 0).astype(np.int64)[kept]
        whole = codes[1:-1] > 0
        runs = (codes[:-2] * LETTER_VECTORS + codes[1:-1]) * LETTER_VECTORS + codes[2:]
        return runs[whole], owner[kept][1:-1][whole]

    def sums(self, runs: np.ndarray, owner: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
        """The summed vectors of the runs of each of ``size`` owners; ``owner`` ascends."""
        total = np.zeros((size, DIMENSIONS), np.float32)
        distinct, numbers = np.unique(runs, return_inverse=True)
        for low in range(0, len(distinct), GROUP):
            some = distinct[low:low + GROUP]
            vectors = (self.rotated[0][some // LETTER_VECTORS ** 2] * self.rotated[1][some // LETTER_VECTORS % LETTER_VECTORS]
                       * self.rotated[2][some % LETTER_VECTORS]).astype(np.float32)
            inside = np.flatnonzero((numbers >= low) & (numbers < low + GROUP))
            places, own = numbers[inside] - low, owner[inside]
            bounds = np.searchsorted(own, np.arange(size + 1))
            for k in np.flatnonzero(np.diff(bounds)):
                at = slice(bounds[k], bounds[k + 1])
                counts = np.bincount(places[at], None if weights is None else weights[inside[at]])
                used = np.flatnonzero(counts)
                total[k] += counts[used].astype(np.float32) @ vectors[used]
        return total


def letters() -> Letters:
    """This process's letter tables."""
    return resident(Letters)


def language_vectors(docs: DataFrame) -> dict[str, np.ndarray]:
    """The unit vector of every language in ``docs`` (text, lang), learned from all its texts.

    Tasks add up their texts, and Spark adds up the tasks' sums; the result is
    as large as the number of languages.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            runs, owner = letters().runs(batch.column("text"))
            if len(runs) == 0:
                continue
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()[owner]
            order = np.argsort(codes, kind="stable")
            # Every text counts the same, however long it is.
            weights = 1 / np.bincount(owner)[owner]
            found = letters().sums(runs[order], codes[order], len(langs.dictionary), weights[order])
            for lang, total in zip(langs.dictionary.to_pylist(), found):
                sums[lang] = sums.get(lang, 0) + total.astype(np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)],
                ["lang", "place", "value"])

    sums = (docs.select("text", "lang").where(F.col("lang").isNotNull())
            .mapInArrow(add_up, "lang string, place long, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    vectors: dict[str, np.ndarray] = {}
    for row in sums:
        vectors.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(vectors.items()) if v.any()}


def identify(docs: DataFrame, languages: dict[str, np.ndarray], *columns: str) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with the language of each text.

    Adds lang_pred, score (the cosine with that language, 0 to 1), match (how well a
    run fits the language on average) and evidence (how many different runs the text's
    are worth, fewer if some repeat a lot).  These take the place of columns with the
    same names.
    """
    added = {"lang_pred": "string", "score": "double", "match": "double", "evidence": "double"}
    columns = [c for c in columns or docs.columns if c not in added]
    schema = StructType(docs.select(*columns).schema.fields)
    for name, kind in added.items():
        schema = schema.add(name, kind)
    rows = docs.select(F.col("text").alias("__text"), *columns)
    names = np.array([*languages, UNKNOWN], object)
    prototypes = np.array([*languages.values()], np.float32).reshape(-1, DIMENSIONS).T

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in text_slices(batches, "__text"):
            for first in range(0, whole.num_rows, GROUP):
                batch = whole.slice(first, GROUP)
                runs, owner = letters().runs(batch.column("__text"))
                counts = np.bincount(owner, minlength=batch.num_rows)
                best = np.full(len(counts), len(names) - 1)
                fits, norms = np.zeros(len(counts)), np.ones(len(counts))
                if len(languages) and len(runs):
                    vectors = letters().sums(runs, owner, len(counts))
                    each = vectors @ prototypes
                    best, fits = np.where(counts > 0, each.argmax(1), best), each.max(1).astype(float)
                    norms = np.maximum(np.linalg.norm(vectors, axis=1).astype(float), 1e-9)
                out = batch.drop_columns(["__text"])
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(names[best], pa.string()),
                     pa.array(np.where(counts > 0, np.clip(fits / norms, 0, 1), 0.0)),
                     pa.array(fits / np.maximum(counts, 1)), pa.array(DIMENSIONS * (counts / norms) ** 2)],
                    [*out.schema.names, *added])

    return rows.mapInArrow(predict, schema)


@dataclass(frozen=True)
class UsualMatch:
    """How well texts fit their own language: the mean, and variances between texts and between the runs of one."""

    mean: float
    of_texts: float
    of_runs: float


def usual_matches(docs: DataFrame, languages: dict[str, np.ndarray]) -> dict[str, UsualMatch]:
    """How well labelled ``docs`` (text, lang), which ``languages`` weren't learned from, fit their language."""
    found = identify(docs.where(F.col("lang").isNotNull()).select("text", "lang"), languages, "lang")
    match, few = F.col("match"), 1 / F.col("evidence")
    # A text's variance is that between texts and, the shorter it is, the more of that between runs.
    sums = found.where("lang = lang_pred AND evidence > 0").groupBy("lang").agg(
        F.count("*").alias("n"), F.avg(match).alias("m"), F.avg(match ** 2).alias("mm"), F.avg(few).alias("x"),
        F.avg(few ** 2).alias("xx"), F.avg(match * few).alias("mx"), F.avg(match ** 2 * few).alias("mmx")).collect()
    usual = {}
    for s in sums:
        spread, with_x = s.mm - s.m ** 2, s.mmx - 2 * s.m * s.mx + s.m ** 2 * s.x
        varied = s.xx - s.x ** 2
        of_runs = max((with_x - spread * s.x) / varied, 0.0) if varied > 1e-12 else 0.0
        usual[s.lang] = UsualMatch(s.m, max(spread - of_runs * s.x, 0.0), of_runs)
    return usual


def unlike_known_languages(usual: dict[str, UsualMatch], deviations: float = 6.0) -> F.Column:
    """Whether an identified text fits its language too badly to be in it, judged by its evidence.

    That is when its match lies more than so many standard deviations below the
    usual one.  Languages without a usual match reject nothing.
    """
    unlike = F.lit(False)
    for lang, u in usual.items():
        least = u.mean - deviations * F.sqrt(u.of_texts + u.of_runs / F.col("evidence"))
        unlike = F.when(F.col("lang_pred") == lang, F.col("match") < least).otherwise(unlike)
    return unlike
