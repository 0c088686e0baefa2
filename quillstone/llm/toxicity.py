"""Toxic text: a small convolutional classifier over hashed words.

A word's embedding is the scaled sum of those of the whole word and of its letter
n-grams, all hashed into one table, so that inflected forms have much in common
but words that only begin alike don't.  Characters of scripts without spaces are
words of their own.  Filters of several widths slide over a text, each keeps its
largest response, and a logistic unit weighs these into a score from 0 to 1.

Every labelled text is learned from, whole.  Training goes in rounds: the texts are
dealt out in parts, each part trains a copy of the model by itself, and the average of
the copies is where the next round starts.  A part has a bounded number of texts, so
more texts mean more parts, not longer ones.

What score counts as toxic may differ between languages, so a threshold is
calibrated for each language, on texts that the model hasn't seen until then.  The
language never enters a score.

A null or empty text is scored like a text without any known word.  Labels that
repeat a doc_id, and rows that do, count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstone.llm.text import Words, mixed, ragged_ranges, split_words, stored, text_bytes, text_slices

BUCKETS = 1 << 17

#: Sizes of letter n-grams in bytes, with a mark at both ends of the word.
GRAMS = (4, 6)

WIDTHS = (1, 2, 3)
FILTERS = 12
EMBEDDING = 12

#: The model's parameters.  The first has a row for each bucket; the others follow it in rows of the same length.
SHAPES = {"table": (BUCKETS, EMBEDDING), **{w: (w, EMBEDDING, FILTERS) for w in WIDTHS},
          "bias": (len(WIDTHS) * FILTERS,), "weights": (len(WIDTHS) * FILTERS,), "intercept": (1,)}
ROWS = -(-sum(int(np.prod(shape)) for shape in SHAPES.values()) // EMBEDDING)

#: Labelled texts are dealt into slices by a hash.  The last ones are kept for calibration at first.
SLICES, HELD = 15, 3

#: Rounds of training before calibration; one more follows it.
ROUNDS = 4

#: About how many texts, and bytes of text, a part has in a round.
PART_TEXTS = 2000
PART_BYTES = 16 << 20

#: Han, kana and hangul, which are written without spaces.
UNSPACED = r"([\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7AF}])"


@dataclass
class HashedWords:
    """Texts as places in their vocabulary, each text followed by padding (the empty word 0).

    Word k has the hashed features ``features[bounds[k]:bounds[k + 1]]``.
    """

    ids: np.ndarray
    text_bounds: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    def embedded(self, table: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
        """The embedding of each word, for all words or those given: that of its features, whatever their number."""
        starts, counts = self.bounds[:-1], np.diff(self.bounds)
        if words is not None:
            starts, counts = starts[words], counts[words]
        rows = table[self.features[ragged_ranges(starts, counts)]]
        return np.add.reduceat(rows, np.cumsum(counts) - counts, 0) / np.sqrt(counts[:, None]).astype(np.float32)


def common_words(texts: pa.Array) -> Words:
    """The words of all texts; only a slice of the texts is split at a time."""
    slices = text_slices(iter([pa.record_batch([texts], ["text"])]))
    parts = [split_words(part.column("text")) for part in slices] or [split_words(texts)]
    coded = pa.chunked_array([pa.DictionaryArray.from_arrays(part.codes, part.vocabulary) for part in parts])
    chunks = coded.unify_dictionaries().chunks
    sizes = np.concatenate([np.diff(part.bounds) for part in parts])
    return Words(np.concatenate([chunk.indices.to_numpy() for chunk in chunks]), chunks[0].dictionary,
                 np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))


def word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every word as a whole and of its n-grams, and how many each word has."""
    before, after, nothing = (pa.scalar(mark, pa.large_binary()) for mark in (b"<", b">", b""))
    data, bounds = text_bytes(pc.binary_join_element_wise(before, vocabulary, after, nothing).view(pa.large_string()))
    data, sizes = data.astype(np.uint64), np.diff(bounds)
    owners = [np.arange(len(vocabulary))]
    hashes = [Words(owners[0], vocabulary, owners[0]).word_hashes()]
    for size in GRAMS:
        code = np.zeros(max(len(data) - size + 1, 0), np.uint64)
        for k in range(size):
            code = code << np.uint64(8) | data[k:len(data) - size + 1 + k]
        counts = np.maximum(sizes - size + 1, 0)
        owners.append(np.repeat(np.arange(len(vocabulary)), counts))
        hashes.append(mixed(code[ragged_ranges(bounds[:-1], counts)] + np.uint64(size)))
    owners = np.concatenate(owners)
    features = (np.concatenate(hashes)[np.argsort(owners, kind="stable")] % np.uint64(BUCKETS)).astype(np.int32)
    return features, np.bincount(owners, minlength=len(vocabulary))


def hashed_words(texts: pa.Array) -> HashedWords:
    """Split texts into words and hash every distinct one as a whole and by its n-grams."""
    texts = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), UNSPACED, r" \1 ")
    words = common_words(texts)
    # Word 0 is empty and stands for padding.
    vocabulary = pa.concat_arrays([pa.array([b""], pa.large_binary()), words.vocabulary.cast(pa.large_binary())])
    features, counts = zip(*(word_features(vocabulary.slice(k, 50_000)) for k in range(0, len(vocabulary), 50_000)))
    padding = max(WIDTHS)
    return HashedWords(
        np.insert(words.codes.astype(np.int32) + 1, np.repeat(words.bounds[1:], padding), 0),
        words.bounds + padding * np.arange(len(words.bounds)),
        np.concatenate(features), np.concatenate([[0], np.cumsum(np.concatenate(counts))]))


@dataclass
class ToxicityModel:
    """The embeddings, the filters, and the weights of the pooled responses."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def scores(self, texts: HashedWords) -> np.ndarray:
        words, pooled = texts.embedded(self.table), []
        for width in WIDTHS:
            response = (words @ self.filters[width][0])[texts.ids]
            for tap in range(1, width):
                response[:-tap] += (words @ self.filters[width][tap])[texts.ids[tap:]]
            pooled.append(np.maximum.reduceat(response, texts.text_bounds[:-1], 0))
        hidden = np.maximum(np.concatenate(pooled, 1) + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights + self.intercept, -30, 30)))


def parameters(rows: np.ndarray) -> dict[str | int, np.ndarray]:
    """The parameters by name, as views of the rows that hold them."""
    flat, found, start = rows.reshape(-1), {}, 0
    for name, shape in SHAPES.items():
        found[name] = flat[start:start + int(np.prod(shape))].reshape(shape)
        start += found[name].size
    return found


def untrained(toxic: float, seed: int = 5) -> np.ndarray:
    """Where training starts if a share ``toxic`` of the texts is: the parameters, and Adagrad's sums of squared slopes."""
    rng = np.random.default_rng(seed)
    base = float(np.clip(toxic, 1e-3, 1 - 1e-3))
    state = np.stack([np.zeros((ROWS, EMBEDDING), np.float32), np.full((ROWS, EMBEDDING), 1e-4, np.float32)])
    p = parameters(state[0])
    p["table"][:] = rng.normal(0, 0.2, p["table"].shape)
    p["weights"][:] = rng.normal(0.3, 0.1, p["weights"].shape)
    p["intercept"][:] = np.log(base / (1 - base))
    for w in WIDTHS:
        p[w][:] = rng.normal(0, 0.3, p[w].shape)
    return state


def train(texts: HashedWords, toxic: np.ndarray, order: np.ndarray, state: np.ndarray, batch: int = 32,
          rate: float = 0.1) -> None:
    """Improve ``state`` by stochastic gradient descent with Adagrad over the texts in the given order."""
    p, seen = parameters(state[0]), parameters(state[1])
    starts, lengths = texts.text_bounds[:-1], np.diff(texts.text_bounds)
    for start in range(0, len(order), batch):
        some = order[start:start + batch]
        vocabulary, ids = np.unique(texts.ids[ragged_ranges(starts[some], lengths[some])], return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(lengths[some])])
        words = texts.embedded(p["table"], vocabulary)
        pooled, places = [], []
        for w in WIDTHS:
            response = (words @ p[w][0])[ids]
            for tap in range(1, w):
                response[:-tap] += (words @ p[w][tap])[ids[tap:]]
            place = np.stack([a + response[a:b - w + 1].argmax(0) for a, b in zip(bounds, bounds[1:])])
            places.append(place)
            pooled.append(np.take_along_axis(response, place, 0))
        hidden = np.maximum(np.concatenate(pooled, 1) + p["bias"], 0)
        score = 1 / (1 + np.exp(-np.clip(hidden @ p["weights"] + p["intercept"], -30, 30)))
        error = ((score - toxic[some]) / len(some)).astype(np.float32)
        back = error[:, None] * p["weights"] * (hidden > 0)
        slopes = {"weights": error @ hidden, "intercept": error.sum(keepdims=True), "bias": back.sum(0)}
        touched, pulls = [], []
        for k, w in enumerate(WIDTHS):
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            slopes[w] = np.stack([np.einsum("nf,nfd->df", part, words[ids[places[k] + tap]]) for tap in range(w)])
            for tap in range(w):
                touched.append(ids[places[k] + tap].ravel())
                pulls.append((part[..., None] * p[w][tap].T).reshape(-1, EMBEDDING))
        # Each feature of a word takes its part of the word's slope.
        own, which = np.unique(np.concatenate(touched), return_inverse=True)
        pull = np.zeros((len(own), EMBEDDING), np.float32)
        np.add.at(pull, which, np.concatenate(pulls))
        first, counts = texts.bounds[vocabulary[own]], np.diff(texts.bounds)[vocabulary[own]]
        rows, which = np.unique(texts.features[ragged_ranges(first, counts)], return_inverse=True)
        slope = np.zeros((len(rows), EMBEDDING), np.float32)
        np.add.at(slope, which, np.repeat(pull / np.sqrt(counts[:, None]).astype(np.float32), counts, 0))
        seen["table"][rows] += slope ** 2
        p["table"][rows] -= rate * slope / np.sqrt(seen["table"][rows])
        for name, slope in slopes.items():
            seen[name] += slope ** 2
            p[name] -= rate * slope / np.sqrt(seen[name])


def model_of(state: np.ndarray, limits: dict[str | None, float] | None = None) -> ToxicityModel:
    """The model that training has come to."""
    p = parameters(state[0])
    return ToxicityModel(p["table"], {w: p[w] for w in WIDTHS}, p["bias"], p["weights"], float(p["intercept"][0]),
                         limits or {})


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text (key, slice, text, lang, toxic), stored for the rounds of training."""
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
             .join(docs.select("doc_id", "text", "lang"), "doc_id"))
    key = F.xxhash64("doc_id", "text")
    return stored(known.select(key.alias("key"), F.pmod(key, F.lit(SLICES)).cast("int").alias("slice"),
                               "text", "lang", "toxic"), "toxicity-texts")


def train_in_parts(texts: DataFrame, state: np.ndarray, times: dict[int, int], parts: int) -> np.ndarray:
    """One round: go through each slice so many ``times``, in so many parts at once, and average what they have learned.

    Most words are rare, so a row of the parameters is averaged over the parts that have changed it.
    """
    columns = [f"{kind}{k}" for kind in ("value", "slopes") for k in range(EMBEDDING)]

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by([("key", "ascending"), ("toxic", "ascending")]).combine_chunks()
        repeats = [times[k] for k in part["slice"].to_pylist()]
        order = np.random.default_rng(5).permutation(np.repeat(np.arange(len(part)), repeats))
        learned = state.copy()
        train(hashed_words(pa.concat_arrays(part["text"].chunks)), part["toxic"].to_numpy().astype(float), order, learned)
        changed = np.flatnonzero((learned[1] != state[1]).any(1))
        return pa.table([pa.array(changed, pa.int32()), *(pa.array(c) for half in learned for c in half[changed].T)],
                        names=["row", *columns])

    averages = (texts.where(F.col("slice").isin([k for k, n in times.items() if n]))
                .groupBy(F.pmod(F.shiftright("key", 20), F.lit(parts)).alias("part"))
                .applyInArrow(learn, ", ".join(["row int", *(f"{c} float" for c in columns)]))
                .groupBy("row").agg(*(F.avg(c).cast("float").alias(c) for c in columns)).toArrow())
    state, rows = state.copy(), averages["row"].to_numpy()
    for k, column in enumerate(columns):
        state[k // EMBEDDING, rows, k % EMBEDDING] = averages[column].to_numpy()
    return state


def with_scores(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``texts`` (lang, toxic, text) with a score in the place of the text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = model.scores(hashed_words(batch.column("text"))).astype(float)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)], ["lang", "toxic", "score"])

    return texts.mapInArrow(score, "lang string, toxic boolean, score double")


def thresholds(scored: DataFrame, default: float) -> dict[str | None, float]:
    """For each language the score, to three digits, from which on calling texts toxic gives the best F1 measure."""
    counts = (scored.groupBy("lang", (F.floor(F.col("score") * 1000) / 1000).alias("score"))
              .agg(F.sum(F.col("toxic").cast("long")).alias("hits"), F.count("*").alias("texts")))
    language = Window.partitionBy("lang")
    above = language.orderBy(F.desc("score"))
    f1 = 2 * F.sum("hits").over(above) / (F.sum("texts").over(above) + F.sum("hits").over(language))
    best = counts.select("lang", "score", f1.alias("f1")).groupBy("lang").agg(F.max(F.struct("f1", "score")).alias("best"))
    return {row.lang: row.best.score if row.best.f1 > 0 else default for row in best.collect()}


def fit(docs: DataFrame, labels: DataFrame, default: float = 0.7, shown: int = 40_000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text, lang) and ``labels`` (doc_id, toxic).

    Every labelled text counts.  Few texts are gone through more often than many: until
    ``shown`` have been, but at most twelve times.  Thresholds come from a fifth of the texts,
    which the model learns from only after that.
    """
    texts = labelled_texts(docs, labels)
    count, size, toxic = texts.agg(F.count("*"), F.sum(F.octet_length("text")), F.avg(F.col("toxic").cast("int"))).first()
    passes = min(12, -(-shown // max(count, 1)))
    learned, state = SLICES - HELD, untrained(toxic or 0)

    def one_round(state: np.ndarray, times: dict[int, int]) -> np.ndarray:
        share = sum(n > 0 for n in times.values()) / SLICES
        parts = max(1, round(share * max(count / PART_TEXTS, (size or 0) / PART_BYTES)))
        return train_in_parts(texts, state, times, parts)

    steps = [k % learned for k in range(learned * passes)]
    for k in range(ROUNDS):
        some = steps[k * len(steps) // ROUNDS:(k + 1) * len(steps) // ROUNDS]
        state = one_round(state, {k: some.count(k) for k in range(SLICES)})
    unseen = texts.where(F.col("slice") >= learned).select("lang", "toxic", "text")
    limits = thresholds(with_scores(unseen, model_of(state)), default)
    state = one_round(state, {k: max(passes // ROUNDS, int(k >= learned)) for k in range(SLICES)})
    return model_of(state, limits)


def score_documents(docs: DataFrame, model: ToxicityModel, default: float = 0.7) -> DataFrame:
    """doc_id, score, and whether the score reaches the threshold of the row's language."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = model.scores(hashed_words(batch.column("text"))).astype(float)
            limits = [model.thresholds.get(lang, default) for lang in batch.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(scores >= np.array(limits))],
                ["doc_id", "score", "toxic_for_language"])

    return (docs.select("doc_id", "text", "lang")
            .mapInArrow(score, "doc_id long, score double, toxic_for_language boolean"))
