"""A Katz backoff language model over words.

Seen word pairs are discounted by Good-Turing estimates; what that frees is
shared among the words that never followed a context, in proportion to their own
probability.  Backoff weights are exact, so the probabilities of all words and of
one unknown word add up to one after every context.

Every word and every pair of words has its own count, however rare it is.  The
counts are kept in tables of sorted arrays, one row for each range of keys, so no
task needs to know all of them.  Texts are worked on in blocks, and each block asks
the ranges for what is known of its own words and pairs.  A text is either learned from
or not, and so are blocks.  Both kinds can be scored; those learned from know the counts
of their pairs already.  There are twice as many ranges as shuffle partitions, so that
setting keeps a range's keys small enough for one task.

Words are lower-cased runs without white space; each text ends with one end
token and begins after one.  Null texts count as empty.  Every row is scored by
itself, also where rows repeat an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.llm.text import mixed, split_words, stored, text_slices

#: The end token; no word hashes to it but by chance.
END = np.uint64(1)

#: Counts up to this one are discounted.
DISCOUNTED = 5

#: Bytes of text whose words and pairs are counted together before they are shuffled.
COUNTED_BYTES = 16 << 20

BLOCKS = "block long, ids array<long>, bounds binary, words binary, tokens binary"
COUNTS = "bucket long, block long, keys binary, counts binary, entries long, total long, having array<long>"
CONTEXTS = "bucket long, keys binary, free binary, covered binary"
WORDS = "bucket long, keys binary, counts binary, sizes binary, weights binary"


def pack(values: np.ndarray) -> bytes:
    """Compress numbers of 64 bits, all their first bytes first."""
    octets = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)
    return zstandard.compress(octets.T.tobytes(), 1)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    octets = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(octets.T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def tokenized(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words, ascending, every token's place among them, and the texts' bounds."""
    words = split_words(texts)
    size = len(words.vocabulary)
    hashes, places = np.unique(np.append(replace(words, codes=np.arange(size)).hashes(), END), return_inverse=True)
    return (hashes, places[np.insert(words.codes.astype(np.int64), words.bounds[1:], size)],
            words.bounds + np.arange(len(texts) + 1))


def numbered(docs: DataFrame, learned: F.Column) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) in blocks: their words, and every token as a place among these.

    ``learned`` tells which rows a model may learn from.  Their blocks have numbers
    from 0, those of the others negative ones.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for whole in text_slices(batches, limit=COUNTED_BYTES):
            for own in (True, False):
                batch = whole.filter(pc.equal(whole.column("learned"), own))
                if batch.num_rows == 0:
                    continue
                words, tokens, bounds = tokenized(batch.column("text"))
                yield pa.record_batch([
                    pa.array([block if own else ~block], pa.int64()), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([pack_sorted(bounds)], pa.binary()), pa.array([pack_sorted(words)], pa.binary()),
                    pa.array([pack(tokens)], pa.binary())], ["block", "ids", "bounds", "words", "tokens"])
                block += 1

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    return stored(rows.mapInArrow(number, BLOCKS), "numbered-texts")


@dataclass
class Pairs:
    """The distinct pairs of a block, by ascending key; ``context`` and ``word`` are places among its words."""

    keys: np.ndarray
    context: np.ndarray
    word: np.ndarray
    counts: np.ndarray
    of_token: np.ndarray


def token_pairs(words: np.ndarray, tokens: np.ndarray) -> Pairs:
    """Every token with the one before it; the first comes after an end token."""
    before = np.concatenate([np.searchsorted(words, [END]), tokens[:-1]])
    codes, of_token, counts = np.unique(before * len(words) + tokens, return_inverse=True, return_counts=True)
    context, word = np.divmod(codes, len(words))
    keys = mixed(mixed(words)[context] + words[word])
    order = np.argsort(keys)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return Pairs(keys[order], context[order], word[order], counts[order], place[of_token])


def key_ranges(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Every bucket that has some of the ascending ``keys``, and where; buckets are equal ranges of keys."""
    edges = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    bounds = np.append(np.searchsorted(keys, edges), len(keys))
    for b in np.flatnonzero(np.diff(bounds)):
        yield int(b), slice(bounds[b], bounds[b + 1])


def block_keys(blocks: DataFrame, buckets: int, counted: bool) -> DataFrame:
    """The words (in the first ``buckets``) and pairs (in as many more) of every block.

    They come with their counts in the block, if these are to be ``counted``.
    Otherwise blocks that are learned from leave out their pairs, whose counts they have.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, tokens in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "tokens")), strict=True):
                words = unpack_sorted(words)
                parts = [(0, words, None)]
                if counted or block < 0:
                    tokens = unpack(tokens)
                    pairs = token_pairs(words, tokens)
                    parts = [(0, words, np.bincount(tokens, minlength=len(words))), (buckets, pairs.keys, pairs.counts)]
                for first, keys, counts in parts:
                    rows = [(block, first + b, pack_sorted(keys[at]), pack(counts[at]) if counted else None)
                            for b, at in key_ranges(keys, buckets)]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["block", "bucket", "keys", "counts"])

    return blocks.select("block", "words", "tokens").mapInArrow(ask, "block long, bucket long, keys binary, counts binary")


def added_up(keys: DataFrame) -> DataFrame:
    """The counts of each bucket's keys in all blocks: one row without a block, and for each block those of its keys."""
    def add(rows: pa.Table) -> pa.Table:
        parts = [unpack_sorted(k) for k in rows["keys"].to_pylist()]
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, place, np.concatenate([unpack(c) for c in rows["counts"].to_pylist()]))
        having = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        answers = np.split(counts[place], np.cumsum([len(p) for p in parts])[:-1])
        n = len(parts)
        return pa.table({
            "bucket": pa.array([rows["bucket"][0].as_py()] * (n + 1), pa.int64()),
            "block": pa.array([None, *rows["block"].to_pylist()], pa.int64()),
            "keys": pa.array([pack_sorted(keys), *[None] * n], pa.binary()),
            "counts": pa.array([pack(counts), *(pack(a) for a in answers)], pa.binary()),
            "entries": pa.array([len(keys), *[None] * n], pa.int64()),
            "total": pa.array([int(counts.sum()), *[None] * n], pa.int64()),
            "having": pa.array([having[1:DISCOUNTED + 2].tolist(), *[None] * n], pa.list_(pa.int64()))})

    return stored(keys.groupBy("bucket").applyInArrow(add, COUNTS), "counts")


def kept_shares(counts: DataFrame) -> tuple[np.ndarray, int, int, float]:
    """The Good-Turing share that is kept of each count (the last is for all higher ones), the sum of all
    counts, how many there are, and how much is taken off them."""
    total, entries, *having = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (
        "total", "entries", *(F.col("having")[k] for k in range(DISCOUNTED + 1))))).first()
    rest = (DISCOUNTED + 1) * having[DISCOUNTED] / max(having[0], 1)
    shares = np.ones(DISCOUNTED + 2)
    for n in range(1, DISCOUNTED + 1):
        ratio = (n + 1) * having[n] / (n * max(having[n - 1], 1))
        kept = (ratio - rest) / (1 - rest) if rest < 1 else 1.0
        # Sparse counts can give estimates outside of (0, 1); half a count is then taken off.
        shares[n] = kept if 0 < kept < 1 else 1 - 0.5 / n
    return shares, total, entries, sum(n * (1 - shares[n]) * having[n - 1] for n in range(1, DISCOUNTED + 1))


def kept_share(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    return shares[np.minimum(counts, DISCOUNTED + 1)]


@dataclass
class Rates:
    """How counts become probabilities: a word's discounted count times ``scale``; the unknown word has ``unknown``."""

    word_shares: np.ndarray
    pair_shares: np.ndarray
    scale: float
    unknown: float

    def words(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, kept_share(counts, self.word_shares) * counts * self.scale, self.unknown)


@dataclass
class BackoffModel:
    """``words`` and ``pairs`` have a row for each of ``buckets`` ranges of keys; those of pairs are numbered on.

    ``own_pairs`` has the counts of the pairs of each block that was learned from.

    As a context, a word has a size, which the discounted counts of its pairs are divided by, and a weight,
    which the probabilities of all other words are multiplied by.
    """

    words: DataFrame
    pairs: DataFrame
    own_pairs: DataFrame
    buckets: int
    rates: Rates
    tokens: int
    types: int


def in_order(answers: pa.Table, column: str, buckets: range, kind: type = np.int64) -> np.ndarray:
    """What a block's keys in ``buckets`` were answered, in order of the keys."""
    found = sorted((b, a) for b, a in zip(answers["bucket"].to_pylist(), answers[column].to_pylist(), strict=True)
                   if b in buckets)
    return np.concatenate([unpack(a, kind) for _, a in found])


def context_words(blocks: DataFrame, counts: DataFrame, buckets: int, rates: Rates) -> DataFrame:
    """The words with their counts, and their sizes and weights as contexts.

    What is taken off a context's pairs, and the probability of all words seen after it, are added up token by
    token: each token has its part in its pair, so that pairs needn't be gathered by context.
    """
    def share(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, tokens = unpack_sorted(block["words"][0].as_py()), unpack(block["tokens"][0].as_py())
        pairs = token_pairs(words, tokens)
        own = rates.words(in_order(answers, "counts", range(buckets)))
        seen = in_order(answers, "counts", range(buckets, 2 * buckets))
        free = np.bincount(pairs.context, pairs.counts * (1 - kept_share(seen, rates.pair_shares)), len(words))
        covered = np.bincount(pairs.context, pairs.counts / seen * own[pairs.word], len(words))
        rows = [(b, pack_sorted(words[at]), pack(free[at]), pack(covered[at])) for b, at in key_ranges(words, buckets)]
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "keys", "free", "covered"])

    def weigh(words: pa.Table, parts: pa.Table) -> pa.Table:
        keys, counts = unpack_sorted(words["keys"][0].as_py()), unpack(words["counts"][0].as_py())
        free, covered = np.zeros(len(keys)), np.zeros(len(keys))
        for row in parts.to_pylist():
            at = np.searchsorted(keys, unpack_sorted(row["keys"]))
            free[at] += unpack(row["free"], float)
            covered[at] += unpack(row["covered"], float)
        # Where no count was low, one more is taken for the words that are left.
        sizes = np.where(free > 0, counts, counts + 1)
        weights = np.where(free > 0, free, 1) / sizes / np.maximum(1 - covered, rates.unknown)
        return pa.table({"bucket": words["bucket"], "keys": words["keys"], "counts": words["counts"],
                         "sizes": pa.array([pack(sizes)], pa.binary()), "weights": pa.array([pack(weights)], pa.binary())})

    answers = counts.where("block IS NOT NULL").select(F.col("block").alias("of"), "bucket", "counts")
    parts = (blocks.select("block", "words", "tokens").groupBy("block").cogroup(answers.groupBy("of"))
             .applyInArrow(share, CONTEXTS))
    words = counts.where(f"block IS NULL AND bucket < {buckets}").select("bucket", "keys", "counts")
    return stored(words.groupBy("bucket").cogroup(parts.groupBy("bucket")).applyInArrow(weigh, WORDS), "context-words")


def fit(blocks: DataFrame) -> BackoffModel:
    """Learn from the ``numbered`` blocks that are there for it."""
    buckets = 2 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.where("block >= 0")
    counts = added_up(block_keys(blocks, buckets, counted=True))
    sums = counts.where("block IS NULL")
    shares, tokens, types, freed = kept_shares(sums.where(F.col("bucket") < buckets))
    pairs = sums.where(F.col("bucket") >= buckets)
    # Without words of low counts nothing is freed; then one token more is taken for the unknown word.
    size = max(tokens if freed > 0 else tokens + 1, 1)
    rates = Rates(shares, kept_shares(pairs)[0], 1 / size, (freed or 1) / size)
    return BackoffModel(context_words(blocks, counts, buckets, rates), pairs.select("bucket", "keys", "counts"),
                        counts.where(f"block IS NOT NULL AND bucket >= {buckets}")
                        .select(F.col("block").alias("of"), "bucket", "counts"), buckets, rates, tokens, types)


def score(blocks: DataFrame, model: BackoffModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10) of all texts in ``numbered`` blocks.

    Blocks with texts to learn from must be those that the model has learned from.

    The base score is that of single words with a tenth added to each count.
    """
    buckets, rates, tokens_learned, types = model.buckets, model.rates, model.tokens, model.types
    # What is asked about words, and what holds of those that the model doesn't know; of pairs, only the count is.
    unseen = {"counts": np.int64(0), "sizes": np.int64(1), "weights": np.float64(1)}

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        bucket = (asked if asked.num_rows else known)["bucket"][0].as_py()
        row = known.to_pylist()[0] if known.num_rows else None
        keys = unpack_sorted(row["keys"]) if row else np.zeros(0, np.uint64)
        places = []
        for wanted in asked["keys"].to_pylist():
            wanted = unpack_sorted(wanted)
            at = np.searchsorted(keys, wanted)
            # The place after the last one has what holds of unknown keys.
            places.append(np.where(np.append(keys, ~wanted[-1])[at] == wanted, at, len(keys)))
        answers = {}
        for name, default in unseen.items():
            if name == "counts" or bucket < buckets:
                values = np.append(unpack(row[name], default.dtype) if row else np.zeros(0, default.dtype), default)
                answers[name] = pa.array([pack(values[at]) for at in places], pa.binary())
            else:
                answers[name] = pa.nulls(len(places), pa.binary())
        return pa.table({"of": asked["block"], "bucket": asked["bucket"]} | answers)

    scores = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])

    def add(block: pa.Table, answers: pa.Table) -> pa.Table:
        if block.num_rows == 0:
            # Only the model has this block.
            return scores.empty_table()
        row = block.to_pylist()[0]
        words, tokens = unpack_sorted(row["words"]), unpack(row["tokens"])
        starts = unpack_sorted(row["bounds"])[:-1].astype(np.int64)
        pairs = token_pairs(words, tokens)
        counts, sizes, weights = (in_order(answers, c, range(buckets), d.dtype) for c, d in unseen.items())
        seen = in_order(answers, "counts", range(buckets, 2 * buckets))
        p = np.where(seen > 0, kept_share(seen, rates.pair_shares) * seen / sizes[pairs.context],
                     weights[pairs.context] * rates.words(counts)[pairs.word])
        base = np.log10((counts + 0.1) / (tokens_learned + 0.1 * (types + 1)))
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "n_tokens": np.diff(starts, append=len(tokens)),
            "n_known": np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts),
            "base_score": np.add.reduceat(base[tokens], starts),
            "score": np.add.reduceat(np.log10(p)[pairs.of_token], starts)})

    known = model.words.unionByName(model.pairs, allowMissingColumns=True)
    answers = (block_keys(blocks, buckets, counted=False).drop("counts").groupBy("bucket").cogroup(known.groupBy("bucket"))
               .applyInArrow(answer, "of long, bucket long, counts binary, sizes binary, weights binary")
               .unionByName(model.own_pairs, allowMissingColumns=True))
    return (blocks.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(
        add, "doc_id long, n_tokens long, n_known long, base_score double, score double"))
